"""Streaming jobs, each backfilled by replaying a stored table in several micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.plans.settings import Settings
from panelwright.schema import PANEL_KEY
from panelwright.sources.ingestion import KEPT
from panelwright.sources.tables import Tables
from panelwright.streaming import feed, fetches
from panelwright.streaming.live_table import LiveTable
from panelwright.streaming.replay import backfill


def _run_backfill(
    tables: Tables, name: str, job: Callable[..., LiveTable], **options: object
) -> DataFrame:
    return backfill(
        tables,
        name,
        partial(job, **options),
        Settings(tables.spark).store_path(f"stream_{job.__name__}"),
    )


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the 2018-2023 records from accepted responses, appending each exactly once."""
    settings = Settings(spark)
    landed_df = _run_backfill(
        Tables(spark, data_dir),
        "api_responses",
        fetches.landed_records,
        periods=settings.periods,
    )
    valid_df = landed_df.filter(F.col("disposition") == KEPT)
    return valid_df.select(
        "response_id", "record_no", "requested_at", *PANEL_KEY, "obs_value"
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute API attempt counts, error rate and latency over one-hour windows sliding every 15 minutes."""
    return _run_backfill(Tables(spark, data_dir), "api_responses", fetches.fetch_health)


def stream_upsert_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current panel values, handling late, duplicate and withdrawn revisions."""
    return _run_backfill(Tables(spark, data_dir), "revisions", feed.current_values)


def stream_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update growth rates from the current values after each batch."""
    return _run_backfill(Tables(spark, data_dir), "revisions", feed.growth)


def stream_shock_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the shock size and recovered flag per series after each batch."""
    tables = Tables(spark, data_dir)
    return _run_backfill(
        tables, "revisions", feed.impact, lower_is_better=tables.indicators
    )


def stream_section_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the top ten areas and their scores per indicator and year after each batch."""
    tables = Tables(spark, data_dir)
    return _run_backfill(
        tables, "revisions", feed.leaders, lower_is_better=tables.indicators
    )


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per revision with an unknown indicator or an out-of-range value."""
    tables = Tables(spark, data_dir)
    return _run_backfill(tables, "revisions", feed.alerts, indicators=tables.indicators)


def stream_release_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the feed into releases per indicator, counting revisions, withdrawals and late arrivals."""
    return _run_backfill(Tables(spark, data_dir), "revisions", feed.releases)
