"""Streaming jobs over revisions. They use the same operators as their batch counterparts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.periods import in_years
from panelwright.functions.values import finite_or_null
from panelwright.operators.catalogue import Polarity
from panelwright.operators.growth import PANEL_GROWTH_SCHEMA, panel_growth
from panelwright.operators.ranking import SECTION_LEADERS_SCHEMA, get_section_leaders
from panelwright.operators.revisions import (
    get_current_revisions,
    find_range_alerts,
    without_withdrawals,
)
from panelwright.operators.shock import PANEL_IMPACT_SCHEMA, Shock, compute_panel_impact
from panelwright.schema import PANEL_KEY, SECTION_KEY, SERIES_KEY
from panelwright.streaming.live_table import (
    LiveTable,
    Transform,
    build_append_table,
    build_derived_table,
    build_upsert_table,
)

_RELEASE_COUNT_COLUMNS = ["n_revisions", "n_withdrawn", "n_late"]
_RELEASES_SCHEMA = (
    "indicator_id string, first_published_at timestamp_ntz, last_published_at timestamp_ntz, "
    "n_revisions bigint, n_withdrawn bigint, n_late bigint"
)


def current_values(revisions: DataFrame, folder: str) -> LiveTable:
    """Maintain the current value per key. A late-arriving older revision never overwrites or restores a value."""
    return build_upsert_table(
        get_current_revisions(revisions), folder, PANEL_KEY
    ).viewed_as(without_withdrawals)


def _derive_from_panel(
    revisions: DataFrame,
    folder: str,
    scope: list[str],
    transform: Transform,
    schema: str,
) -> LiveTable:
    def derive(current_df: DataFrame) -> DataFrame:
        return transform(without_withdrawals(current_df))

    return build_derived_table(
        get_current_revisions(revisions),
        folder,
        PANEL_KEY,
        scope=scope,
        derive=derive,
        schema=schema,
    )


def growth(revisions: DataFrame, folder: str) -> LiveTable:
    """Maintain growth rates of the current values. An insert, update or withdrawal also corrects the following year."""
    return _derive_from_panel(
        revisions, folder, SERIES_KEY, panel_growth, PANEL_GROWTH_SCHEMA
    )


def impact(
    revisions: DataFrame,
    folder: str,
    lower_is_better: Polarity = None,
    shock: Shock = Shock(),
) -> LiveTable:
    """Maintain the shock size and recovered flag per series. Only the years of ``shock`` are kept in state."""
    shock_revisions = revisions.filter(in_years(shock.years))
    return _derive_from_panel(
        shock_revisions,
        folder,
        SERIES_KEY,
        lambda panel: compute_panel_impact(panel, lower_is_better, shock),
        PANEL_IMPACT_SCHEMA,
    )


def leaders(
    revisions: DataFrame,
    folder: str,
    lower_is_better: Polarity = None,
    places: int = 10,
) -> LiveTable:
    """Maintain the top areas per indicator and year. All values stay in state, so a withdrawn leader can be replaced."""
    return _derive_from_panel(
        revisions,
        folder,
        SECTION_KEY,
        lambda panel: get_section_leaders(panel, lower_is_better, places),
        SECTION_LEADERS_SCHEMA,
    )


def _deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Deduplicate by ``revision_id``, regardless of how many duplicates arrive or how far apart.

    On a stream, Spark shuffles all duplicates before dropping any. Deduplicating each Arrow batch
    first keeps a frequently redelivered revision from skewing one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["revision_id"]
            yield batch.take(pc.index_in(pc.unique(ids), ids))

    return revisions.mapInArrow(deduplicate_batches, revisions.schema).dropDuplicates(
        ["revision_id"]
    )


def alerts(revisions: DataFrame, folder: str, indicators: DataFrame) -> LiveTable:
    """Append one alert per distinct revision with an unknown indicator or an out-of-range value."""
    # Deduplicate last, so only the revisions that raised an alert are kept in state.
    return build_append_table(
        _deduplicate_revisions(find_range_alerts(revisions, indicators)), folder
    )


def releases(
    revisions: DataFrame, folder: str, pause_minutes: int = 30, late_minutes: int = 60
) -> LiveTable:
    """Sessionise each indicator's revisions into releases, separated by gaps longer than ``pause_minutes``.

    A session window would send all of an indicator's revisions to one task. Instead they are
    pre-aggregated in tumbling windows of ``pause_minutes``, too short to contain such a gap, and only the
    windows are merged. A late-arriving revision that bridges a gap therefore merges two releases.
    """
    published_at = F.col("published_at")
    session_gap = F.make_dt_interval(mins=F.lit(pause_minutes))
    is_late = F.col("received_at") > published_at + F.make_dt_interval(
        mins=F.lit(late_minutes)
    )
    projected_df = revisions.select(
        "revision_id", "indicator_id", published_at, "received_at", "obs_value"
    )
    windowed_df = (
        _deduplicate_revisions(projected_df.filter(F.col("indicator_id").isNotNull()))
        .groupBy("indicator_id", F.window(published_at, f"{pause_minutes} minutes"))
        .agg(
            F.min(published_at).alias("first_published_at"),
            F.max(published_at).alias("last_published_at"),
            F.count("*").alias("n_revisions"),
            F.count_if(finite_or_null("obs_value").isNull()).alias("n_withdrawn"),
            F.count_if(is_late).alias("n_late"),
        )
        .withColumn("slot", F.col("window.start"))
        .drop("window")
    )

    def merge_windows(df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("indicator_id").orderBy("slot")
        first_published_at = F.col("first_published_at")
        is_same_release = (
            first_published_at
            <= F.lag("last_published_at").over(window_spec) + session_gap
        )
        return (
            df.withColumn(
                "opens", F.when(is_same_release, None).otherwise(first_published_at)
            )
            .withColumn("first_published_at", F.max("opens").over(window_spec))
            .groupBy("indicator_id", "first_published_at")
            .agg(
                F.max("last_published_at").alias("last_published_at"),
                *(F.sum(c).alias(c) for c in _RELEASE_COUNT_COLUMNS),
            )
        )

    return build_derived_table(
        windowed_df,
        folder,
        ["indicator_id", "slot"],
        scope=["indicator_id"],
        derive=merge_windows,
        schema=_RELEASES_SCHEMA,
    )
