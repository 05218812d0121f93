"""Profiling and data quality queries for the stored observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.values import nan_to_null
from panelwright.jobs import publish
from panelwright.operators import panel, quality
from panelwright.operators.catalogue import indicator_ids
from panelwright.plans.settings import Settings
from panelwright.schema import LABEL_COLUMNS
from panelwright.sources.tables import Tables


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter observations to the configured database and periods and the tracked indicators and areas."""
    tables = Tables(spark, data_dir)
    settings = Settings(spark)
    selected = panel.select_series(
        panel.filter_periods(tables.observations, settings.periods),
        database_id=settings.database_id,
        indicators=tables.indicators.filter("tracked"),
        areas=tables.areas.filter("tracked"),
    )
    return selected.withColumn("obs_value", nan_to_null("obs_value"))


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of rows, indicators, areas, series and missing values, plus the year range."""
    return panel.summarise_observations(Tables(spark, data_dir).observations)


def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the observations into clean and quarantine tables, and return each record's rule violations."""
    tables = Tables(spark, data_dir)
    path = Settings(spark).run_path("validate_observations")
    _, quarantine = publish.validate(
        tables.observations, tables.indicators, tables.areas, path
    )
    return quarantine.select(
        "obs_id", F.explode("broken_rules").alias("rule_name")
    ).distinct()


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, distinguishing repeated values from conflicting ones."""
    return quality.find_duplicate_keys(Tables(spark, data_dir).observations)


def canonical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical name for each area and indicator code, with a count of mismatched records."""
    return quality.get_canonical_labels(Tables(spark, data_dir).observations)


def harmonise_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's codes and names, with misspellings corrected using the catalogues."""
    tables = Tables(spark, data_dir)
    labels = tables.observations.select("obs_id", *LABEL_COLUMNS)
    return quality.harmonise_codes(
        labels, tables.indicators, tables.areas, drop_copies=True
    )


def polarity_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records matching each lower-is-better indicator ID, and warn about unmatched IDs."""
    tables = Tables(spark, data_dir)
    return publish.check_polarity(tables.observations, tables.indicators)


def panel_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of tracked areas with a value, per tracked indicator, year and region."""
    tables = Tables(spark, data_dir)
    tracked = indicator_ids(tables.indicators.filter("tracked"))
    return quality.compute_completeness(
        tables.observations,
        tracked,
        tables.areas.filter("tracked"),
        Settings(spark).years,
    )
