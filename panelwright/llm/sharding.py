"""Split a corpus into contiguous shards of nearly equal size, using global prefix sums of the row sizes.

To avoid sending all rows to a single task, the rows are range-partitioned. Each partition's offset is computed from
the partition totals and added to a running sum within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.frames import (
    broadcast_if_small,
    unused_column_name,
    stage,
    text_bytes,
    with_lookup,
)
from panelwright.storage.workspace import new_scratch_path, scratch_scope

ROW_OVERHEAD_BYTES = 8


def stored_size() -> Column:
    """Return the row size in bytes: the UTF-8 length of the text (0 if null) plus a fixed overhead for the ID."""
    return text_bytes() + ROW_OVERHEAD_BYTES


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """Add ``shard``, in ``[0, num_shards)``, and ``slot``, a consecutive 0-based row index within each shard.

    Rows are sorted by ``order``, which defaults to ``doc_id`` and then a hash of the text. The cumulative size is
    split into equal ranges and each row is assigned by its midpoint, so no shard deviates from the target size by
    more than the largest row. A row larger than the target size can leave shards empty.

    Null IDs sort first. Tied rows, including duplicates, get distinct slots in read order and may span a shard
    boundary. A null or negative ``size`` is treated as zero.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    spark = documents.sparkSession
    size = stored_size() if size is None else size
    order = [F.col("doc_id"), F.xxhash64("text")] if order is None else order

    # Materialize the row IDs so that they distinguish any number of duplicates and stay stable across task retries.
    row_id_col = unused_column_name(documents)
    staged = stage(
        documents.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias(row_id_col),
        )
    )
    indexed = staged.select("row.*", row_id_col)

    sizes = indexed.select(
        F.struct(*order).alias("order"),
        F.col(row_id_col).alias("key"),
        F.greatest(size, F.lit(0)).alias("size"),
    )
    result_path = new_scratch_path(spark, "placements")
    with scratch_scope(spark):
        assignments = broadcast_if_small(
            stage(
                _with_slots(stage(_split_into_shards(sizes, num_shards))), result_path
            )
        )
    return with_lookup(
        indexed, F.col(row_id_col), assignments, lambda match: match.dropFields("key")
    ).drop(row_id_col)


def with_prefix_sums(df: DataFrame, *order: str) -> DataFrame:
    """Add the 1-based row ``position``, the inclusive prefix sum of ``size`` (``reached``), and the grand ``total``."""
    partitioned = stage(
        df.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    )

    # One row per shuffle partition, so these windows and the broadcast are small.
    totals = partitioned.groupBy("range").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    global_window = Window.orderBy("range")
    range_offsets = totals.select(
        "range",
        (F.sum("bytes").over(global_window) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(global_window) - F.col("rows")).alias("rows_before"),
        F.sum("bytes")
        .over(
            global_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("total"),
    )

    partition_window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(F.broadcast(range_offsets), "range").select(
        *df.columns,
        (F.col("rows_before") + F.row_number().over(partition_window)).alias(
            "position"
        ),
        (F.col("bytes_before") + F.sum("size").over(partition_window)).alias("reached"),
        "total",
    )


def _split_into_shards(sizes: DataFrame, num_shards: int) -> DataFrame:
    midpoint_shard = F.expr(
        f"CAST(2 * reached - size AS DECIMAL(20)) * {num_shards:d} DIV greatest(2 * total, 1)"
    )
    shard = F.least(midpoint_shard, F.lit(num_shards - 1)).cast("int").alias("shard")
    return with_prefix_sums(sizes, "order", "key").select("key", "position", shard)


def _with_slots(assignments: DataFrame) -> DataFrame:
    shard_starts = assignments.groupBy("shard").agg(F.min("position").alias("first"))
    slot = F.col("position") - F.col("first")
    return assignments.join(F.broadcast(shard_starts), "shard").select(
        "key", "shard", slot.alias("slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. A large shard is written by several tasks; reading its
    files in filename order returns the rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
