"""Streaming jobs over API responses."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.sources.responses import ingest_each_response
from panelwright.sources.service import MIN_ERROR_STATUS
from panelwright.streaming.live_table import (
    LiveTable,
    build_append_table,
    build_upsert_table,
)


def landed_records(
    responses: DataFrame, folder: str, periods: Collection[str] | None = None
) -> LiveTable:
    """Parse and normalise responses as they arrive.

    The table is partitioned by ``disposition``: ``kept`` records, records ``quarantined`` for an invalid
    value and ``failed`` responses, the last two with a ``reason``. A single sink commits all three.
    """
    return build_append_table(
        ingest_each_response(responses, periods).rows, folder, "disposition"
    )


def fetch_health(
    responses: DataFrame, folder: str, length: str = "1 hour", every: str = "15 minutes"
) -> LiveTable:
    """Aggregate attempts, errors, timeouts and latency over sliding windows of request time."""
    n_attempts = F.count("*")
    n_errors = n_attempts - F.count_if(F.col("http_status") < MIN_ERROR_STATUS)
    windowed_df = responses.groupBy(F.window("requested_at", length, every)).agg(
        n_attempts.alias("n_attempts"),
        n_errors.alias("n_errors"),
        F.count_if(F.col("error_kind") == "timeout").alias("n_timeouts"),
        (n_errors / n_attempts * 100).alias("error_pct"),
        F.avg("elapsed_ms").alias("mean_elapsed_ms"),
        F.max("elapsed_ms").cast("long").alias("max_elapsed_ms"),
    )
    metrics_df = windowed_df.select(
        F.col("window.start").alias("window_start"), *windowed_df.columns[1:]
    )
    return build_upsert_table(metrics_df, folder, ["window_start"])
