"""Exactly-once streaming sinks that append to a table or upsert into it by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelwright.storage.keyed_table import KeyedTable
from panelwright.storage.workspace import materialise, scratch_scope

Transform = Callable[[DataFrame], DataFrame]

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class LiveTable:
    """An unstarted streaming query and the table it maintains.

    The checkpoint is stored next to the table, so a job recreated on the same folder resumes from it.
    Spark fixes the number of ``state_partitions`` at the first start (default: the session's shuffle partitions).
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(
        self, every: str = "1 minute", state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start a query that updates the table on a processing-time trigger until stopped."""
        return self._start(self.writer.trigger(processingTime=every), state_partitions)

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the table."""
        self._start(
            self.writer.trigger(availableNow=True), state_partitions
        ).awaitTermination()
        return self.read()

    def viewed_as(self, transform: Transform) -> LiveTable:
        return replace(self, read=lambda: transform(self.read()))

    def _start(
        self, writer: DataStreamWriter, state_partitions: int | None
    ) -> StreamingQuery:
        # A query copies the session config on start, so the original value can be restored immediately.
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
        self.spark.conf.set(
            _SHUFFLE_PARTITIONS_CONF, state_partitions or original_partitions
        )
        try:
            return writer.start()
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS_CONF, original_partitions)


def build_append_table(
    stream_df: DataFrame, folder: str, *partition_by: str
) -> LiveTable:
    """Append each row to ``<folder>/table``. Spark's file sink commits a batch's files atomically."""
    path = f"{folder}/table"
    writer = stream_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{folder}/checkpoint"
    )
    return LiveTable(
        stream_df.sparkSession,
        writer.partitionBy(*partition_by),
        lambda: stream_df.sparkSession.read.schema(stream_df.schema)
        .parquet(path)
        .select(*stream_df.columns),
    )


def _build_update_writer(
    agg_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    writer = agg_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{folder}/checkpoint")


def build_upsert_table(
    agg_df: DataFrame, folder: str, keys: Sequence[str]
) -> LiveTable:
    """Upsert a streaming aggregate into ``<folder>/table``. Each micro-batch writes only the keys it updated."""
    table = KeyedTable(agg_df.sparkSession, f"{folder}/table", agg_df.schema, keys)
    writer = _build_update_writer(
        agg_df,
        folder,
        lambda batch_df, batch_id: table.update(batch_df, version=batch_id),
    )
    return LiveTable(agg_df.sparkSession, writer, table.read)


def build_derived_table(
    agg_df: DataFrame,
    folder: str,
    keys: Sequence[str],
    *,
    scope: Sequence[str],
    derive: Transform,
    schema: str,
) -> LiveTable:
    """Maintain ``derive(agg_df)`` in ``<folder>/table``, for a batch transform that works within each ``scope`` group.

    Window and ranking functions cannot follow a streaming aggregation, so the aggregate is upserted into
    an intermediate table and, after each micro-batch, the transform is rerun on the changed groups only.
    Both tables are bucketed by ``scope``, so a micro-batch reads and compacts only the buckets of those groups.
    """
    spark, scope = agg_df.sparkSession, list(scope)
    input_table = KeyedTable(
        spark, f"{folder}/inputs", agg_df.schema, keys, bucket_by=scope
    )
    output_table = KeyedTable(spark, f"{folder}/table", schema, scope, bucket_by=scope)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_table.update(batch_df, version=batch_id)
        changed_groups = input_table.rows_updated(batch_id).select(*scope).distinct()
        bucket_rows = input_table.read(buckets=input_table.buckets_updated(batch_id))
        with scratch_scope(spark):
            output_table.update(
                derive(
                    materialise(bucket_rows.join(changed_groups, scope, "left_semi"))
                ),
                clear=changed_groups,
                version=batch_id,
            )

    return LiveTable(
        spark, _build_update_writer(agg_df, folder, process_batch), output_table.read
    )
