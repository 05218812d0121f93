"""A sorted two-level index for looking up a few captures among billions, with one small read per lookup.

Entries are sorted by key and stored in compressed blocks. A sparse index holds the first and last key of each block.
A lookup binary-searches the sparse index, reads only the blocks that may contain the key, and binary-searches those.

The sparse index is itself stored in pages, one per key range written by a task. Only the page bounds are collected
and sent to the lookup tasks, so no process ever holds the entire sparse index in memory.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.frames import map_partitions
from panelwright.llm.members import MemberReader, MemberWriter
from panelwright.operators.slicing import get_shuffle_partitions
from panelwright.storage.workspace import qualify_path

ENTRIES_PER_BLOCK = 1_000
TARGET_FILE_BYTES = 1 << 30
EXTENT_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)


@dataclass(frozen=True)
class CaptureIndex:
    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, entries: DataFrame, folder: str, entries_per_block: int = ENTRIES_PER_BLOCK
    ) -> CaptureIndex:
        """Index string columns ``key`` and ``value`` in a new folder. Keys may repeat; null keys become empty strings."""
        index = cls(entries.sparkSession, folder)
        blocks_folder = index._blocks_folder()

        def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
            with MemberWriter(blocks_folder, ".json.gz", TARGET_FILE_BYTES) as writer:
                page = []
                while block := list(islice(rows, entries_per_block)):
                    page.append(
                        (
                            block[0][0],
                            block[-1][0],
                            *writer.append(json.dumps(block).encode()),
                        )
                    )
                if page:
                    yield page[0][0], page[-1][1], *writer.append(
                        json.dumps(page).encode()
                    )

        keyed_df = entries.select(F.coalesce("key", F.lit("")).alias("key"), "value")
        sorted_df = keyed_df.repartitionByRange("key", "value").sortWithinPartitions(
            "key", "value"
        )
        map_partitions(sorted_df, write_partition, EXTENT_SCHEMA).write.parquet(
            f"{folder}/pages"
        )
        return index

    def search(self, prefixes: DataFrame) -> DataFrame:
        """Return ``prefix``, ``key`` and ``value`` for the entries whose key starts with each distinct ``prefix``.

        Reads are partitioned by block, so a prefix that matches many entries is spread across many tasks.
        """
        blocks_folder = self._blocks_folder()

        def read_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
            with MemberReader(blocks_folder) as reader:
                load_block = lru_cache(1)(
                    lambda *extent: json.loads(reader.read(*extent))
                )
                for prefix, *extent in rows:
                    for key, value in _filter_by_prefix(
                        load_block(*extent), prefix, last_key=0
                    ):
                        yield prefix, key, value

        partitioned_df = self.locate(prefixes).repartition(
            get_shuffle_partitions(self.spark), "file", "offset"
        )
        sorted_df = partitioned_df.sortWithinPartitions("file", "offset")
        return map_partitions(
            sorted_df, read_blocks, "prefix string, key string, value string"
        )

    def locate(self, prefixes: DataFrame) -> DataFrame:
        """Return each ``prefix`` with the ``file``, ``offset`` and ``length`` of every block that may contain a match."""
        blocks_folder = self._blocks_folder()
        pages = sorted(
            map(
                tuple,
                self.spark.read.schema(EXTENT_SCHEMA)
                .parquet(f"{self.folder}/pages")
                .collect(),
            )
        )

        def find_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
            with MemberReader(blocks_folder) as reader:
                load_page = lru_cache(2)(
                    lambda *extent: json.loads(reader.read(*extent))
                )
                for (prefix,) in rows:
                    for page in _filter_by_prefix(pages, prefix, last_key=1):
                        for block in _filter_by_prefix(
                            load_page(*page[2:]), prefix, last_key=1
                        ):
                            yield prefix, *block[2:]

        distinct_prefixes = prefixes.select("prefix").dropna().distinct()
        sorted_df = distinct_prefixes.repartitionByRange("prefix").sortWithinPartitions(
            "prefix"
        )
        return map_partitions(
            sorted_df,
            find_blocks,
            "prefix string, file string, offset long, length long",
        )

    def _blocks_folder(self) -> str:
        return qualify_path(self.spark, f"{self.folder}/blocks")


def _filter_by_prefix(
    items: Sequence[Sequence], prefix: str, last_key: int
) -> Iterator[Sequence]:
    """Yield the items whose key range may contain a key starting with ``prefix``. Items must be sorted, and each
    covers the range from ``item[0]`` to ``item[last_key]``."""
    for i in range(bisect_left(items, prefix, key=itemgetter(last_key)), len(items)):
        if items[i][0][: len(prefix)] > prefix:
            return
        yield items[i]
