"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwright.llm.texts import iter_chunks
from panelwright.storage.workspace import save_table, new_scratch_path

MAX_BROADCAST_ROWS = 500_000
MAX_BATCH_ROWS = 256
MAX_BATCH_BYTES = 8_000_000

# Applied while staging a table: clean up shuffle files as soon as the write ends, and send Python small Arrow batches.
STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES),
}


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_bytes(column: str = "text") -> Column:
    return F.coalesce(F.octet_length(column), F.lit(0)).cast("long")


def total_text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(text_bytes())).first()[0] or 0


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1), so that task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the given DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = "working"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_name = unused_column_name(df)
    struct_df = df.withColumn(temp_name, struct_expr)
    return struct_df.withColumns(
        {
            name: F.col(temp_name)[name]
            for name in struct_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left join to ``lookup_df`` on its unique ``key`` column and add the fields of ``build_result(match)``.

    ``match`` is the lookup row as a struct, or null if unmatched. Adaptive query execution splits skewed join keys.
    """
    temp_name = unused_column_name(df)
    matches = lookup_df.select(
        F.col("key").alias(f"{temp_name}_key"), F.struct("*").alias(temp_name)
    )
    joined_df = df.join(matches, join_key == matches[f"{temp_name}_key"], "left").drop(
        matches[f"{temp_name}_key"]
    )
    return with_struct_fields(joined_df, build_result(F.col(temp_name))).drop(temp_name)


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by one column, for joining back to rows that may be heavily skewed on that key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. Grouping by a struct
    hides the result's existing partitioning from the planner, which forces that shuffle on this smaller side.
    """
    return (
        df.groupBy(F.struct(key).alias(key))
        .agg(*aggregates)
        .withColumn(key, F.col(key)[key])
    )


def make_text_udf(
    func: Callable[..., Sequence], schema_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a text column, plus any extra columns, and returns a struct.

    ``func`` receives a bounded list of texts, plus a list for each extra column, and returns one sequence per field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        result_chunks = [pa.array([], pa.struct(arrow_fields))]
        for row_slice, chunk in iter_chunks(texts):
            values = func(
                chunk,
                *(
                    extra_column[row_slice].to_pylist()
                    for extra_column in extra_columns
                ),
            )
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(values, arrow_fields, strict=True)
            ]
            result_chunks.append(
                pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            )
        return pa.concat_arrays(result_chunks)

    return F.arrow_udf(apply, schema)


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through ``transform`` as tuples, for steps that read or write files record by record."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, MAX_BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), MAX_BATCH_ROWS)
        )
        output_rows = transform(
            row
            for chunk in chunks
            for row in zip(*(column.to_pylist() for column in chunk.columns))
        )
        while output_batch := _next_batch(output_rows):
            yield pa.record_batch(
                [list(column) for column in zip(*output_batch)], schema=arrow_schema
            )

    return df.mapInArrow(apply, schema)


def _next_batch(rows: Iterator[tuple]) -> list[tuple]:
    batch, batch_bytes = [], 0
    for row in islice(rows, MAX_BATCH_ROWS):
        batch.append(row)
        batch_bytes += sum(map(sys.getsizeof, row))
        if batch_bytes >= MAX_BATCH_BYTES:
            break
    return batch


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to shared storage and read it back to truncate its lineage."""
    spark = df.sparkSession
    original_conf = {name: spark.conf.get(name) for name in STAGE_SETTINGS}
    try:
        for name, value in STAGE_SETTINGS.items():
            spark.conf.set(name, value)
        return save_table(df, path or new_scratch_path(spark, "stage"))
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def broadcast_if_small(
    staged_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow staged table with at most ``max_rows`` rows. Larger tables use a shuffle join."""
    return F.broadcast(staged_df) if staged_df.count() <= max_rows else staged_df
