"""Derive current values, change history and point-in-time snapshots from the revision feed.

The most recently published revision of a key takes precedence regardless of when it was received,
with ``revision_id`` breaking ties. A revision without a finite value withdraws the key's value.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.values import finite_or_null, range_violation
from panelwright.operators.groups import Groups, median_of_ranked
from panelwright.operators.screening import ALL_CHECKS, KEY_CHECKS, cast_period_to_year
from panelwright.operators.sieve import KeyFilter
from panelwright.schema import PANEL_KEY, PANEL_SCHEMA

CURRENT_REVISIONS_SCHEMA = (
    f"{PANEL_SCHEMA}, revision_id bigint, published_at timestamp_ntz"
)


def revision_version() -> Column:
    """Return a struct that sorts by precedence, so ``max`` selects the current revision regardless of arrival order."""
    return F.struct(
        "published_at", "revision_id", finite_or_null("obs_value").alias("obs_value")
    )


def get_current_revisions(revisions: DataFrame) -> DataFrame:
    """Return the current revision per key of a batch or stream. Withdrawals are kept as null-valued tombstones."""
    current = (
        cast_period_to_year(revisions, KEY_CHECKS)
        .groupBy(*PANEL_KEY)
        .agg(F.max(revision_version()).alias("current"))
    )
    return current.select(
        *PANEL_KEY, "current.obs_value", "current.revision_id", "current.published_at"
    )


def to_initial_revisions(panel: DataFrame) -> DataFrame:
    """Convert a panel to the output format of ``get_current_revisions``, with lower precedence than any revision."""
    return panel.select(
        *PANEL_KEY,
        "obs_value",
        F.lit(None).alias("revision_id"),
        F.lit(None).alias("published_at"),
    )


def build_revised_key_filter(revisions: DataFrame) -> KeyFilter:
    """Build a key filter that selects the stored rows needed by ``filter_newer_revisions``."""
    return KeyFilter(cast_period_to_year(revisions, KEY_CHECKS), PANEL_KEY)


def filter_newer_revisions(revisions: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the current revisions that are new or supersede those in ``stored``, each with its ``old_value``."""
    stored_version = F.col("old")
    candidates = get_current_revisions(revisions).join(
        stored.select(*PANEL_KEY, revision_version().alias("old")), PANEL_KEY, "left"
    )
    newer = candidates.filter(
        stored_version.isNull() | (revision_version() > stored_version)
    )
    return newer.withColumn("old_value", stored_version["obs_value"]).drop("old")


def without_withdrawals(values: DataFrame) -> DataFrame:
    return values.filter(F.col("obs_value").isNotNull())


def apply_revisions(panel: DataFrame, current_revisions: DataFrame) -> DataFrame:
    """Upsert the output of ``get_current_revisions`` into the panel and delete withdrawn values."""
    unchanged = panel.select(*PANEL_KEY, "obs_value").join(
        current_revisions, PANEL_KEY, "left_anti"
    )
    return unchanged.unionByName(
        without_withdrawals(current_revisions).select(*PANEL_KEY, "obs_value")
    )


def build_vintages(
    panel: DataFrame, revisions: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Build a snapshot of the panel as of the start of each date, using only revisions *received* by then."""
    as_of_dates = sorted(set(as_of_dates))
    received_date = F.col("received_at").cast("date")
    versions_by_date = (
        cast_period_to_year(revisions, KEY_CHECKS)
        .groupBy(*PANEL_KEY)
        .agg(
            F.array(
                *(
                    F.max(F.when(received_date < as_of, revision_version()))
                    for as_of in as_of_dates
                )
            ).alias("known")
        )
    )
    revision = F.col("known")[F.col("date_no")]
    value = F.when(revision.isNull(), F.col("obs_value")).otherwise(
        revision["obs_value"]
    )
    snapshots = panel.join(versions_by_date, PANEL_KEY, "full").select(
        "*", F.posexplode(F.lit(as_of_dates)).alias("date_no", "as_of")
    )
    return without_withdrawals(
        snapshots.select(
            "as_of",
            *PANEL_KEY,
            value.alias("obs_value"),
            revision["revision_id"].alias("revision_id"),
        )
    )


def build_history(revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of published values. Republishing the same value does not start a new version."""
    key_groups = Groups.measure(revisions, PANEL_KEY)
    publications = (
        cast_period_to_year(revisions, KEY_CHECKS)
        .groupBy(*PANEL_KEY, F.col("published_at").alias("valid_from"))
        .agg(
            F.max("revision_id").alias("revision_id"),
            F.max_by(finite_or_null("obs_value"), "revision_id").alias("obs_value"),
        )
    )
    changes = key_groups.lag(
        publications, "obs_value", "replaced", "valid_from"
    ).filter("obs_value IS DISTINCT FROM replaced")
    validity_intervals = without_withdrawals(
        key_groups.lead(changes, "valid_from", "valid_to", "valid_from")
    )
    return key_groups.rank(validity_intervals, "valid_from").select(
        *PANEL_KEY,
        F.col("rank").alias("version_no"),
        "revision_id",
        "obs_value",
        "valid_from",
        "valid_to",
    )


def summarise_revision_sizes(revisions: DataFrame) -> DataFrame:
    """Summarise per indicator how often the last published value differs from the first, and by how much."""
    endpoints = (
        cast_period_to_year(revisions, ALL_CHECKS)
        .groupBy(*PANEL_KEY)
        .agg(
            F.min(revision_version()).alias("first"),
            F.max(revision_version()).alias("last"),
        )
    )
    first_value = F.col("first.obs_value")
    last_value = F.col("last.obs_value")
    abs_change_pct = F.col("change")
    is_measurable = (F.col("first.revision_id") != F.col("last.revision_id")) & (
        first_value != 0
    )
    changes = endpoints.select(
        "indicator_id",
        is_measurable.alias("measurable"),
        (last_value > first_value).alias("raised"),
        (last_value < first_value).alias("lowered"),
        F.when(
            is_measurable, F.abs((last_value - first_value) / first_value * 100)
        ).alias("change"),
    )
    # Rank keys without a measurable change separately, so that they are counted but excluded from the median.
    groups = Groups.measure(revisions, ["indicator_id"]).subdivided("measurable")
    return (
        groups.rank(changes, abs_change_pct)
        .groupBy("indicator_id")
        .agg(
            F.count("*").alias("n_keys"),
            F.count_if("raised").alias("n_raised"),
            F.count_if("lowered").alias("n_lowered"),
            F.avg(abs_change_pct).alias("mean_abs_change_pct"),
            median_of_ranked(abs_change_pct).alias("median_abs_change_pct"),
        )
    )


def find_range_alerts(revisions: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return the revisions in a batch or stream that have an unknown indicator or an out-of-range value."""
    indicator_lookup = indicators.select(
        "indicator_id", "valid_min", "valid_max", F.lit(True).alias("listed")
    )
    alert_kind = F.when(
        F.col("listed"), range_violation("obs_value", "valid_min", "valid_max")
    ).otherwise("unknown_indicator")
    alerts = revisions.join(indicator_lookup, "indicator_id", "left").select(
        "revision_id",
        alert_kind.alias("alert_kind"),
        "published_at",
        *PANEL_KEY,
        finite_or_null("obs_value").alias("obs_value"),
    )
    return alerts.filter(F.col("alert_kind").isNotNull())
