"""Size shuffle partitions by row count.

The session's partition count does not scale with the data, and Spark coalesces partitions by compressed size.
Panel data compresses so well that a coalesced task would sort millions of rows and spill to disk.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from panelwright.operators.slicing import get_shuffle_partitions

TASK_ROWS_CONF = "spark.panelwright.taskRows"
ROWS_PER_TASK = 500_000


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the number of partitions needed for ``n_rows``, or None if Spark's defaults keep them small enough."""
    n_partitions = math.ceil(
        n_rows / int(spark.conf.get(TASK_ROWS_CONF, str(ROWS_PER_TASK)))
    )
    return (
        n_partitions
        if n_partitions
        > min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_hash(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Hash-partition a large table so that a window, join or aggregate on ``keys`` needs no further shuffle."""
    n_partitions = estimate_num_partitions(df.sparkSession, n_rows)
    return df.repartition(n_partitions, *keys) if n_partitions else df


def repartition_by_range(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Range-partition a table of any size by ``keys`` in ascending order."""
    n_partitions = estimate_num_partitions(df.sparkSession, n_rows)
    return (
        df.repartitionByRange(n_partitions, *keys)
        if n_partitions
        else df.repartitionByRange(*keys)
    )
