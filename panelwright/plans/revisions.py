"""Batch queries on the revision feed: upserts, history and refreshes of stored results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelwright.jobs.loads import MonthlyLoader, RevisablePanel
from panelwright.jobs.refresh import StoredGrowth, StoredRankings
from panelwright.operators import revisions
from panelwright.plans.settings import Settings
from panelwright.sources.tables import Tables
from panelwright.storage.workspace import save_table

VINTAGE_DATES = [date(2025, 4, 1), date(2025, 10, 1)]


def upsert_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel, merge the revision feed into it, and return the merged table."""
    tables = Tables(spark, data_dir)
    store = RevisablePanel(spark, Settings(spark).store_path("upsert_revisions"))
    store.create(tables.panel)
    store.merge(tables.revisions)
    return store.read()


def incremental_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed incrementally by month, resuming from the last run, and return the full load log."""
    loader = MonthlyLoader(spark, Settings(spark).store_path("incremental_load_resume"))
    loader.run(Tables(spark, data_dir).revisions, max_months=None)
    return loader.log().drop("watermark")


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each published value with its validity interval (SCD Type 2), and return the history table."""
    settings = Settings(spark)
    return save_table(
        revisions.build_history(Tables(spark, data_dir).revisions),
        settings.run_path("revision_history"),
    )


def panel_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time snapshots of the panel as of 1 April and 1 October 2025."""
    tables = Tables(spark, data_dir)
    return revisions.build_vintages(tables.panel, tables.revisions, VINTAGE_DATES)


def revision_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the frequency and magnitude of revisions to each indicator's first published values."""
    return revisions.summarise_revision_sizes(Tables(spark, data_dir).revisions)


def refresh_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel's growth rates, refresh them from the feed, and return the rows that changed."""
    tables = Tables(spark, data_dir)
    store = StoredGrowth(spark, Settings(spark).store_path("refresh_growth_rates"))
    store.create(tables.panel_by_series)
    return store.refresh(tables.revisions)


def refresh_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the panel's rankings, refresh them from the feed, and return the rows whose rank changed."""
    tables = Tables(spark, data_dir)
    store = StoredRankings(
        spark, Settings(spark).store_path("refresh_rankings"), tables.indicators
    )
    store.create(tables.panel_by_series)
    return store.refresh(tables.revisions)
