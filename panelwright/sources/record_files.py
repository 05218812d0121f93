"""Read the input files for offline runs, each containing a JSON array of normalised records.

A JSON array is not splittable, so reads are parallelised across files, not within a file.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.documents import json_type, with_parsed_records
from panelwright.schema import RECORD_COLUMNS, RECORD_TYPES
from panelwright.sources.ingestion import Ingestion
from panelwright.sources.responses import explode_records
from panelwright.storage.workspace import list_hidden_paths

_FILE_RECORD_SCHEMA = "struct<{}>".format(
    ", ".join(
        f"{name} {data_type}"
        for name, data_type in (RECORD_TYPES | {"obs_value": "variant"}).items()
    )
)

# Prefixes of the commit markers and staging directories that Spark writes alongside its output.
_COMMIT_MARKERS = (
    "_SUCCESS",
    "_temporary",
    "_committed",
    "_started",
    ".spark-staging-",
)


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a directory recursively, as ``file_path`` and ``file_text``. Path order defines arrival order.

    Spark cannot read a file or directory whose name starts with an underscore or a dot. Unless it is a commit marker
    or a checksum, it is listed with a null ``file_text``, so ingestion reports it as missing.
    """
    try:
        text_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No record files at {path}.") from None
        raise
    contents_df = text_df.select(
        F.input_file_name().alias("file_path"), F.col("value").alias("file_text")
    )

    # Scans skip zero-byte files. Find them by anti-joining Spark's file listing against a scan of the file sizes.
    sizes_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "length"
    )
    empty_files_df = _list_input_files(text_df).join(
        sizes_df.select(F.input_file_name().alias("file_path")),
        "file_path",
        "left_anti",
    )

    hidden_paths = [
        uri
        for name, uri in list_hidden_paths(spark, path)
        if not _is_metadata_file(name)
    ]
    hidden_paths_df = spark.tvf.explode(F.lit(hidden_paths).cast("array<string>")).toDF(
        "file_path"
    )
    return contents_df.union(
        empty_files_df.withColumn("file_text", F.lit(""))
    ).unionByName(hidden_paths_df, allowMissingColumns=True)


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each input file of ``df``. The list stays in the JVM, which already holds it.

    The paths are distributed as an RDD. A literal would embed them in the plan, and every task would deserialise them all.
    """
    spark = df.sparkSession
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_rdd = spark._jsc.sc().parallelize(
        paths, spark.sparkContext.defaultParallelism, string_encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, string_encoder).toDF(), spark
    ).toDF("file_path")


def _is_metadata_file(name: str) -> bool:
    return name.startswith(_COMMIT_MARKERS) or name.endswith(".crc")


def _get_file_key_columns(files_df: DataFrame) -> list[str]:
    """Return the columns that identify a file, with the sort key first."""
    return [name for name in ("file_id", "file_path") if name in files_df.columns]


def file_records(files_df: DataFrame) -> DataFrame:
    """Parse files into one row per record. A file with no records yields one row with a null ``record_no``.

    ``reason`` is ``missing`` or ``unreadable`` for a file that is not a JSON array of objects. Missing
    fields are null, as is an ``obs_value`` that is not a JSON number.
    """
    text, record = F.col("file_text"), F.col("record")
    reason = F.when(text.isNull(), "missing").when(
        F.col("records").isNull(), "unreadable"
    )
    parsed_df = with_parsed_records(files_df, text, _FILE_RECORD_SCHEMA).withColumn(
        "reason", reason
    )
    value = F.when(
        json_type(record["obs_value"]) == "number", record["obs_value"].cast("double")
    )
    columns = [
        (value if name == "obs_value" else record[name]).alias(name)
        for name in RECORD_COLUMNS
    ]
    return explode_records(parsed_df, keep_empty=True).select(
        *_get_file_key_columns(files_df), "record_no", *columns, "reason"
    )


def ingest_files(files_df: DataFrame, *, strict: bool = False) -> Ingestion:
    """Ingest all records from readable files without filtering. Malformed files are never partially ingested.

    Unreadable files are listed as failures; ``strict`` raises ``DataError`` instead.
    """
    records_df = file_records(files_df).dropna(
        how="all", subset=["record_no", "reason"]
    )
    source_id_column, *context_columns = _get_file_key_columns(files_df)
    ingestion = Ingestion.of(records_df, source_id_column, context_columns)
    return ingestion.require_clean() if strict else ingestion
