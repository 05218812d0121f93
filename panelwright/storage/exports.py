"""JSON and CSV writers with matching readers for round-tripping data.

An export is a directory of part files written in parallel. Writers overwrite a previous export at the
same path and raise if the path contains anything else. Text exports are many times larger than the source
table, so writers accept a ``compression`` codec such as ``gzip``; readers infer it from the file extension.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from panelwright.functions.values import finite_or_null, nan_to_null
from panelwright.storage.workspace import list_names

RECORDS_PER_FILE = 500_000
TEXT_BYTES_PER_FILE = 128_000_000
RECORDS_PER_ARRAY_FILE = 5_000

_RECORDS_PER_CHUNK = 8_192
_EXPLICIT_NULLS = {"ignoreNullFields": "false"}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_COMMITTER_PREFIXES = (
    "_SUCCESS",
    "._SUCCESS",
    "_temporary",
    ".part-",
    ".spark-staging-",
    "__magic",
)
_EXTENSIONS = {"json": ".json", "csv": ".csv", "text": ".txt", "parquet": ".parquet"}


def require_replaceable(spark: SparkSession, path: str, file_format: str) -> None:
    """Raise if the path contains anything other than complete or partial output in the given format."""
    for name in list_names(spark, path):
        is_part_file = name.startswith("part-") and _EXTENSIONS[file_format] in name
        if not is_part_file and not name.startswith(_COMMITTER_PREFIXES):
            raise FileExistsError(
                f"{path} holds {name}, so it is no earlier {file_format} output; not replacing it."
            )


def overwrite_output(
    rows: DataFrame, path: str, file_format: str, **options: str
) -> None:
    """Overwrite the output at ``path`` after validating it with ``require_replaceable``."""
    require_replaceable(rows.sparkSession, path, file_format)
    rows.write.format(file_format).options(**options).mode("overwrite").save(path)


def sort_for_write(rows: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Sort globally so that part files read in name order follow ``sort_keys``. No-op without sort keys.

    The input partition ID is the final sort key, which lets a skewed key be split across several tasks.
    """
    if not sort_keys:
        return rows
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .orderBy(*sort_keys, "_origin")
        .drop("_origin")
    )


def _get_double_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "double"]


def _nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null. JSON does not support them, so Spark would write them as strings."""
    return rows.withColumns(
        {name: finite_or_null(name) for name in _get_double_columns(rows)}
    )


def _row_text_bytes(rows: DataFrame) -> Column:
    """Return the byte size of a row's non-numeric values. Numbers are short, so the record limit bounds their size."""
    names = [
        field.name.replace("`", "``")
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return sum(
        (
            F.zeroifnull(F.octet_length(F.col(f"`{name}`").cast("string")))
            for name in names
        ),
        F.lit(0),
    )


def records_that_fit(rows: DataFrame, text_bytes: int = TEXT_BYTES_PER_FILE) -> int:
    """Estimate the ``records_per_file`` that limits a part file to about ``text_bytes`` of text. Triggers a full scan.

    The estimate uses the largest chunk of consecutive rows by byte size. The average row size would miss clustered
    long values, and the maximum would let a few outliers make every file too small.
    """
    row_id = F.monotonically_increasing_id()
    row_sizes_df = rows.select(
        (row_id - row_id % _RECORDS_PER_CHUNK).alias("stretch"),
        _row_text_bytes(rows).alias("n_bytes"),
    )
    chunk_sizes_df = row_sizes_df.groupBy("stretch").agg(
        F.count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
    )
    # A partition's trailing partial chunk is unrepresentative, so treat it as full unless it exceeds the byte limit.
    n_rows = F.when(F.col("n_bytes") > text_bytes, F.col("n_rows")).otherwise(
        _RECORDS_PER_CHUNK
    )
    estimated_limit = F.min(F.floor(F.try_divide(n_rows * text_bytes, "n_bytes")))
    limit_df = chunk_sizes_df.agg(F.least(estimated_limit, F.lit(RECORDS_PER_FILE)))
    [(n_records,)] = limit_df.collect()
    limit_df.rdd.cleanShuffleDependencies(blocking=True)
    return max(1, n_records)


def _build_write_options(compression: str, records_per_file: int) -> dict[str, str]:
    """Build writer options that keep files small, since compressed files and multiline CSV are not splittable.

    Names repeat in every record, so even the fastest compression level removes most of the bytes.
    """
    return {
        "maxRecordsPerFile": str(records_per_file),
        "compression": compression,
        "zlib.compress.level": "BEST_SPEED",
    }


def write_json(
    rows: DataFrame,
    path: str,
    compression: str = "none",
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write UTF-8 JSON Lines with every field present, using null for missing and non-finite numbers."""
    overwrite_output(
        _nullify_non_finite(rows),
        path,
        "json",
        **_EXPLICIT_NULLS,
        **_build_write_options(compression, records_per_file),
    )


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).options(mode="FAILFAST").json(path)


def write_csv(
    rows: DataFrame,
    path: str,
    compression: str = "none",
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write UTF-8 CSV with a header per file. Null, NaN and empty strings become empty fields; infinity is kept."""
    cleaned_df = rows.withColumns(
        {name: nan_to_null(name) for name in _get_double_columns(rows)}
    )
    overwrite_output(
        cleaned_df,
        path,
        "csv",
        emptyValue="",
        **_CSV_DIALECT,
        **_build_write_options(compression, records_per_file),
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(multiLine="true", mode="FAILFAST", **_CSV_DIALECT)
        .csv(path)
    )


def write_json_arrays(
    rows: DataFrame, path: str, records_per_file: int = RECORDS_PER_ARRAY_FILE
) -> None:
    """Write one JSON array of records per file, the input format for offline runs.

    JSON arrays are not splittable on read, so files are kept small. Row order is preserved.
    """

    def build_json_arrays(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, records_per_file):
                records = batch.column(0).slice(start, records_per_file).to_pylist()
                yield pa.record_batch({"text": ["[\n" + ",\n".join(records) + "\n]"]})

    json_df = _nullify_non_finite(rows).select(
        F.to_json(F.struct("*"), _EXPLICIT_NULLS).alias("record")
    )
    overwrite_output(
        json_df.mapInArrow(build_json_arrays, "text string"),
        path,
        "text",
        maxRecordsPerFile="1",
    )
