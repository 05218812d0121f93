"""Directories on the cluster's shared file system, for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, so it resolves identically on every node."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_hidden_paths(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Return the name and URI of each path at or under ``root`` that Spark's readers skip (``_`` or ``.`` prefix)."""

    def glob_status(pattern: str):
        file_system, hadoop_path = _get_fs_and_path(spark, pattern)
        return file_system.globStatus(hadoop_path) or []

    def is_hidden(name: str) -> bool:
        # Spark still reads partition directories and Parquet summary files that start with an underscore.
        is_partition_or_summary = "=" in name or name.startswith(
            ("_metadata", "_common_metadata")
        )
        return name.startswith(".") or (
            name.startswith("_") and not is_partition_or_summary
        )

    level_glob = root.rstrip("/")
    statuses = (
        [status for status in glob_status(level_glob) if status.isFile()]
        if is_hidden(level_glob.rpartition("/")[2])
        else []
    )
    while len(glob_status(level_glob)):
        statuses += glob_status(f"{level_glob}/[_.]*")
        level_glob += "/[^_.]*"
    paths = (status.getPath() for status in statuses)
    return [
        (path.getName(), path.toUri().toString())
        for path in paths
        if is_hidden(path.getName())
    ]


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions may fall back to a temporary directory."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not context.getCheckpointDir():
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach."
            )
        context.setCheckpointDir(configured_dir or _get_local_root(spark))
    return configured_dir or context.getCheckpointDir()


def _get_local_root(spark: SparkSession) -> str:
    directory = tempfile.mkdtemp(prefix="panelwright-")
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    file_system.deleteOnExit(hadoop_path)
    return directory


def _register_cleanup(spark: SparkSession, directory: str) -> None:
    """Mark a directory created by this run for deletion when the enclosing ``scratch_scope`` or the application exits."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    file_system.deleteOnExit(hadoop_path)
    _scoped_paths.get([]).append(directory)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new directory under the shared root, deleted on scope or application exit."""
    directory = f"{get_shared_root(spark).rstrip('/')}/panelwright-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    file_system.mkdirs(hadoop_path)
    _register_cleanup(spark, directory)
    return f"{directory}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created within the block on exit, so they do not accumulate in long-running jobs."""
    scratch_dirs: list[str] = []
    token = _scoped_paths.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for directory in scratch_dirs:
            file_system, hadoop_path = _get_fs_and_path(spark, directory)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def new_run_path(parent: str) -> str:
    """Return a unique run path under ``parent``. Run paths sort by start time."""
    return f"{parent}/run-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"


def save_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Raises if the path already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialise(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage by writing it to a table in shared storage.

    Downstream queries get consistent rows, column pruning and accurate size statistics, which
    let Spark broadcast the result automatically if it is small enough.
    """
    return save_table(rows, new_scratch_path(rows.sparkSession, "stage"))


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Like ``materialise``, but use a checkpoint to preserve partitioning and order. Best for data read in full.

    Upstream shuffle files are removed immediately. Spark would otherwise keep them until garbage collection.
    """
    get_shared_root(rows.sparkSession)
    # A new DataFrame gets its own shuffle dependencies, so the caller's DataFrame stays usable after cleanup.
    copy_df = rows.select("*")
    checkpointed_df = copy_df.checkpoint()
    _register_cleanup(
        rows.sparkSession,
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )
    copy_df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )
