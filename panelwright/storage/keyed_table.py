"""A merge-on-read Parquet table that supports upserts and deletes by key.

Parquet files are immutable, and rewriting a large table for a small change is wasteful. Each
update is therefore written to its own directory, and a read returns the rows from the latest
update for each key. A directory is visible only once Spark has written its ``_SUCCESS`` marker, so
a partial write leaves the table unchanged. Files are never overwritten or deleted. Concurrent
writers are not supported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.storage.workspace import empty_table, exists, list_names

_FOLDER_NAME = re.compile(r"v(\d+)-(\d+)-(update|snapshot)(?:-in-(\d+))?")
_BUCKET = "_bucket"


class _Write(NamedTuple):
    version: int
    attempt: int
    kind: str
    n_buckets: int

    @property
    def folder(self) -> str:
        bucket_suffix = f"-in-{self.n_buckets}" if self.n_buckets > 1 else ""
        return f"v{self.version:08d}-{self.attempt:03d}-{self.kind}{bucket_suffix}"

    def part(self, bucket: int) -> str:
        return (
            f"{self.folder}/{_BUCKET}={bucket}" if self.n_buckets > 1 else self.folder
        )


class KeyedTable:
    """A versioned table whose ``keys`` define the unit of replacement: a row, a series or a whole cross-section.

    Keys must not be null. If ``bucket_by`` (a subset of the keys) is set, rows are hash-partitioned into buckets so
    readers can scan only those an update touched. The bucket count is ``spark.sql.shuffle.partitions`` at the first write.
    Each bucket is compacted into a snapshot after ``max_updates`` updates, which limits read amplification;
    its earlier directories are then used only to read old versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        max_updates: int = 16,
        bucket_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.max_updates = max_updates
        self.bucket_by = list(bucket_by)
        self._n_buckets_if_new = (
            int(spark.conf.get("spark.sql.shuffle.partitions")) if bucket_by else 1
        )
        self._known_buckets: dict[_Write, set[int]] = {}

    def version(self) -> int:
        """Return the latest committed version, starting at 0, or -1 if nothing has been committed."""
        return next((write.version for write in self._writes_in_force()), -1)

    def read(
        self,
        version: int | None = None,
        buckets: Collection[int] | None = None,
        *,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally restricted to ``buckets``.

        ``only`` filters rows by key. It is applied at scan time, so excluded rows are never shuffled.
        """
        histories = self._histories(version, buckets).values()
        df = only(self._load([subdir for history in histories for subdir in history]))
        if update_subdirs := [
            subdir for history in histories for subdir in history[:-1]
        ]:
            # Aggregate only the updates, so the base data is not shuffled as long as they are small.
            latest_df = (
                only(self._load(update_subdirs))
                .groupBy(*self.keys)
                .agg(F.max("_version").alias("_newest"))
            )
            df = df.join(latest_df, self.keys, "left").filter(
                "_newest IS NULL OR _version = _newest"
            )
        return df.filter("_present").select(*self.schema.names)

    def read_since(
        self,
        start_version: int,
        version: int,
        *,
        only: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Like ``read``, but skip files written before ``start_version``. Later snapshots still include older rows."""
        is_recent = (
            F.col("_version") >= start_version
            if version >= start_version
            else F.lit(False)
        )
        return self.read(version, only=lambda df: only(df.filter(is_recent)))

    def rows_updated(self, version: int) -> DataFrame:
        """Return the rows written by an update without scanning the rest of the table."""
        return (
            self._load(self._parts_updated(version).values())
            .filter("_present")
            .select(*self.schema.names)
        )

    def buckets_updated(self, version: int) -> list[int]:
        return sorted(self._parts_updated(version))

    def update(
        self,
        df: DataFrame,
        *,
        clear: DataFrame | None = None,
        version: int | None = None,
    ) -> int:
        """Upsert ``df`` by key, delete keys that appear only in ``clear``, and return the version written.

        Passing the latest version again supersedes that update, so replaying a streaming
        batch or resuming a load is idempotent.
        """
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version}, so update {version} comes from a stale writer."
            )
        if version > latest_version:
            self._compact(latest_version)

        changes_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema),
            F.lit(True).alias("_present"),
        )
        if clear is not None:
            tombstones_df = clear.select(*self.keys, F.lit(False).alias("_present"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, version, "update")
        return version

    def _compact(self, latest_version: int) -> None:
        histories = self._histories(
            latest_version, self.buckets_updated(latest_version)
        )
        if buckets := [
            bucket
            for bucket, history in histories.items()
            if len(history) > self.max_updates
        ]:
            # Include the latest tombstones so that a bucket with no remaining rows still gets a snapshot.
            tombstones_df = (
                self._load([histories[bucket][0] for bucket in buckets])
                .filter("NOT _present")
                .drop("_version")
            )
            self._write(
                self.read(latest_version, buckets)
                .withColumn("_present", F.lit(True))
                .union(tombstones_df),
                latest_version,
                "snapshot",
            )

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        prior_writes = self._writes_begun()
        attempt = sum(write.version == version for write in prior_writes)
        write = _Write(
            version,
            attempt,
            kind,
            prior_writes[0].n_buckets if prior_writes else self._n_buckets_if_new,
        )
        df = df.withColumn("_version", F.lit(version).cast("long"))
        partition_by = []
        if write.n_buckets > 1:
            bucket = F.pmod(F.xxhash64(*self.bucket_by), F.lit(write.n_buckets))
            df = df.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET)
            partition_by = [_BUCKET]
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_by).parquet(f"{self.path}/{write.folder}")

    def _writes_begun(self) -> list[_Write]:
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, list_names(self.spark, self.path))
        )
        return sorted(
            _Write(int(match[1]), int(match[2]), match[3], int(match[4] or 1))
            for match in matches
        )

    def _writes_in_force(self, max_version: int | None = None) -> Iterator[_Write]:
        """Yield each version's last committed update and any snapshots committed after it, newest first."""
        for write in reversed(self._writes_begun()):
            if (max_version is None or write.version <= max_version) and exists(
                self.spark, f"{self.path}/{write.folder}/_SUCCESS"
            ):
                yield write
                max_version = write.version - (write.kind == "update")

    def _buckets_of(self, write: _Write) -> set[int]:
        if write.n_buckets == 1:
            return {0}
        if write not in self._known_buckets:
            names = list_names(self.spark, f"{self.path}/{write.folder}")
            self._known_buckets[write] = {
                int(name.partition("=")[2])
                for name in names
                if name.startswith(_BUCKET)
            }
        return self._known_buckets[write]

    def _parts_updated(self, version: int) -> dict[int, str]:
        update = next(
            (
                write
                for write in self._writes_in_force(version)
                if write.kind == "update"
            ),
            None,
        )
        return (
            {bucket: update.part(bucket) for bucket in self._buckets_of(update)}
            if update
            else {}
        )

    def _histories(
        self, max_version: int | None, buckets: Collection[int] | None
    ) -> dict[int, list[str]]:
        """Map each non-empty bucket to its directories, from the newest back to its latest snapshot."""
        histories = defaultdict(list)
        pending_buckets = None if buckets is None else set(buckets)
        for write in self._writes_in_force(max_version):
            pending_buckets = (
                set(range(write.n_buckets))
                if pending_buckets is None
                else pending_buckets
            )
            if not pending_buckets:
                break
            for bucket in pending_buckets & self._buckets_of(write):
                histories[bucket].append(write.part(bucket))
                if write.kind == "snapshot":
                    pending_buckets.remove(bucket)
        return histories

    def _load(self, subdirs: Collection[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_present", "boolean")
            .add("_version", "long")
        )
        if not subdirs:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{subdir}" for subdir in subdirs)
        )
