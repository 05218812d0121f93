"""Run a streaming job over a stored table, to backfill it from an archive."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelwright.operators.slicing import get_shuffle_partitions
from panelwright.sources.tables import Tables
from panelwright.storage.exports import overwrite_output
from panelwright.storage.workspace import exists
from panelwright.streaming.live_table import LiveTable


def replay(
    tables: Tables, table_name: str, staging_dir: str, batches: int = 3
) -> DataFrame:
    """Read ``table_name`` as a stream of about ``batches`` micro-batches.

    The file source reads whole files per trigger. A table with enough files is streamed in place;
    one with too few is first repartitioned into ``staging_dir``, which a resumed job reuses.
    """
    spark = tables.spark
    path = tables.path(table_name)
    df = tables.read(table_name)
    if len(df.inputFiles()) < batches:
        path = staging_dir
        if not exists(spark, f"{path}/_SUCCESS"):
            n_partitions = max(1, df.rdd.getNumPartitions())
            overwrite_output(df.repartition(batches * n_partitions), path, "parquet")
        df = spark.read.schema(df.schema).parquet(path)
    files_per_batch = math.ceil(len(df.inputFiles()) / batches)
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def backfill(
    tables: Tables,
    table_name: str,
    job: Callable[[DataFrame, str], LiveTable],
    folder: str,
) -> DataFrame:
    """Run ``job(stream, folder)`` to completion on a replay of ``table_name`` and return its output table.

    Every state partition costs a commit per micro-batch, so for a small table their number is capped at the core count.
    """
    spark = tables.spark
    max_partitions = max(
        spark.sparkContext.defaultParallelism,
        tables.read(table_name).rdd.getNumPartitions(),
    )
    live_table = job(replay(tables, table_name, f"{folder}/replay"), folder)
    return live_table.catch_up(
        state_partitions=min(max_partitions, get_shuffle_partitions(spark))
    )
