"""Rank and score areas within each indicator and year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.periods import in_years
from panelwright.functions.values import meets_target, best_first_sort_key, minmax_score
from panelwright.operators.catalogue import Polarity, with_polarity
from panelwright.operators.groups import Groups
from panelwright.operators.panel import value_in, values_by_year, previous_year_value
from panelwright.operators.screening import cast_period_to_year
from panelwright.operators.shock import Shock
from panelwright.schema import (
    PANEL_KEY,
    LABEL_COLUMNS,
    PANEL_SCHEMA,
    SECTION_KEY,
    SERIES_KEY,
)

RANKING_CHECKS = ("bad_period", "no_value", "no_indicator")
RANKING_COLUMNS = [
    *LABEL_COLUMNS,
    "time_period",
    "obs_value",
    "rank",
    "normalised_score",
]
PANEL_RANKS_SCHEMA = f"{PANEL_SCHEMA}, rank bigint"
SECTION_LEADERS_SCHEMA = "indicator_id string, time_period bigint, ref_area string, obs_value double, rank bigint, normalised_score double"
COMPOSITE_DECIMALS = 6


def rank_records(
    observations: DataFrame, lower_is_better: Polarity = None, *, strict: bool = False
) -> DataFrame:
    """Add each record's ``rank`` in its cross-section and that section's ``group_min`` and ``group_max``.

    Duplicate records are all ranked. Records without an indicator, a year or a finite value are
    dropped, or raise an error if ``strict`` is set. ``screening.set_aside`` lists the dropped records.
    """
    records = with_polarity(
        cast_period_to_year(observations, RANKING_CHECKS, strict=strict),
        lower_is_better,
    )
    section_groups = Groups.measure(observations, SECTION_KEY)
    return section_groups.rank(
        records, best_first_sort_key("obs_value"), bounds_of="obs_value", stored=True
    )


def with_section_bounds(observations: DataFrame) -> DataFrame:
    """Add only the ``group_min`` and ``group_max`` columns of ``rank_records``, avoiding the sort by value."""
    records = cast_period_to_year(observations, RANKING_CHECKS)
    section_groups = Groups.measure(observations, SECTION_KEY)
    return section_groups.attach(
        records, group_min=F.min("obs_value"), group_max=F.max("obs_value")
    )


def rank_and_score(
    observations: DataFrame, lower_is_better: Polarity = None, *, strict: bool = False
) -> DataFrame:
    """Rank records per indicator and year, with gaps after ties (1, 1, 3), and add a min-max score from 0 to 100.

    Polarity reverses the rank but not the score: the lowest value always scores 0.
    """
    ranked = rank_records(observations, lower_is_better, strict=strict)
    scored = ranked.withColumn(
        "normalised_score", minmax_score("obs_value", "group_min", "group_max")
    )
    return scored.select(*RANKING_COLUMNS)


def panel_ranks(
    panel: DataFrame,
    lower_is_better: Polarity = None,
    *,
    sized_by: DataFrame | None = None,
    keep: Sequence[str] = (),
    years_first: bool = False,
) -> DataFrame:
    """Return each panel value with its ``rank`` among the ``n_areas`` that report its indicator and year.

    ``keep`` lists additional panel columns to retain. ``years_first`` sorts each partition by year rather than
    by indicator, so that scans of the stored result can skip years. It does not apply if skewed groups need slicing.
    """
    section_groups = Groups.measure(sized_by or panel, SECTION_KEY)
    values = panel.select(*PANEL_KEY, "obs_value", *keep)
    if years_first:
        section_groups = section_groups.sorted_by("time_period", "indicator_id")
    ranked = section_groups.rank(
        with_polarity(values, lower_is_better), best_first_sort_key("obs_value")
    )
    return ranked.select(*values.columns, "rank", F.col("group_size").alias("n_areas"))


def rank_movements(ranks: DataFrame) -> DataFrame:
    """Compute year-over-year rank changes from the output of ``panel_ranks``; positive means an improvement."""
    lagged = ranks.withColumns(
        {
            "prev_rank": previous_year_value("rank"),
            "prev_n_areas": previous_year_value("n_areas"),
        }
    )
    rank_change = (F.col("prev_rank") - F.col("rank")).alias("places_gained")
    return lagged.dropna(subset="prev_rank").select(
        *PANEL_KEY, "rank", "prev_rank", rank_change, "n_areas", "prev_n_areas"
    )


def quintile_transitions(ranks: DataFrame) -> DataFrame:
    """Compute each indicator's year-over-year quintile transition matrix from the output of ``panel_ranks``."""
    transitions = (
        ranks.withColumn("to_quintile", F.expr("1 + 5 * (rank - 1) DIV n_areas"))
        .withColumn("from_quintile", previous_year_value("to_quintile"))
        .dropna(subset="from_quintile")
        .groupBy("indicator_id", "from_quintile", "to_quintile")
        .agg(F.count("*").alias("n_moves"))
    )
    from_quintile_total = F.sum("n_moves").over(
        Window.partitionBy("indicator_id", "from_quintile")
    )
    return transitions.withColumn(
        "share_pct", F.col("n_moves") / from_quintile_total * 100
    )


def get_section_leaders(
    panel: DataFrame, lower_is_better: Polarity = None, places: int = 10
) -> DataFrame:
    """Return the top-ranked areas per indicator and year, including ties, scored against the full cross-section."""
    values = with_polarity(panel.select(*PANEL_KEY, "obs_value"), lower_is_better)
    leaders = Groups.measure(panel, SECTION_KEY).top(
        values, best_first_sort_key("obs_value"), places
    )
    bounds = panel.groupBy(*SECTION_KEY).agg(
        F.min("obs_value").alias("low"), F.max("obs_value").alias("high")
    )
    score = minmax_score("obs_value", "low", "high").alias("normalised_score")
    return leaders.join(bounds, SECTION_KEY).select(
        *SECTION_KEY, "ref_area", "obs_value", "rank", score
    )


def peer_group_ranks(
    panel: DataFrame,
    areas: DataFrame,
    lower_is_better: Polarity = None,
    attribute: str = "income_group",
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Rank and score areas within peer groups defined by a catalogue attribute, and add each group's exact median."""
    with_peer_group = panel.join(
        areas.select("ref_area", attribute).dropna(), "ref_area"
    )
    peer_groups = Groups.measure(sized_by or panel, SECTION_KEY).subdivided(attribute)
    with_sort_key = with_polarity(with_peer_group, lower_is_better).withColumn(
        "sort_key", best_first_sort_key("obs_value")
    )
    with_median = peer_groups.attach_median(with_sort_key, "sort_key", "median_key")
    # The sort key is the value or its negation, so applying it to the median key recovers the median value.
    return peer_groups.rank(
        with_median, "sort_key", bounds_of="obs_value", stored=True
    ).select(
        *PANEL_KEY,
        attribute,
        F.col("group_size").alias("n_peers"),
        F.col("rank").alias("peer_rank"),
        minmax_score("obs_value", "group_min", "group_max").alias("peer_score"),
        best_first_sort_key("median_key").alias("peer_median"),
    )


def composite_index(
    panel: DataFrame,
    lower_is_better: Polarity = None,
    *,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Rank areas per year by their mean min-max score (0 to 100), inverting scores where lower is better."""
    year_groups = Groups.measure(sized_by or panel, ["time_period"])
    with_bounds = year_groups.subdivided("indicator_id").attach(
        panel, low=F.min("obs_value"), high=F.max("obs_value")
    )
    score = minmax_score("obs_value", "low", "high")
    composite_scores = (
        with_polarity(with_bounds, lower_is_better)
        .groupBy("ref_area", "time_period")
        .agg(
            F.count("*").alias("n_indicators"),
            F.avg(F.when(F.col("lower_is_better"), 100 - score).otherwise(score)).alias(
                "composite_score"
            ),
        )
    )
    # Round so that floating-point differences caused by summation order do not break ties.
    ranked = year_groups.rank(
        composite_scores, -F.round("composite_score", COMPOSITE_DECIMALS)
    )
    return ranked.drop("group_size")


def area_scorecard(
    observations: DataFrame, lower_is_better: Polarity = None, shock: Shock = Shock()
) -> DataFrame:
    """Count each area's improved and recovered indicators in the recovery year, and find its best relative rank."""
    year = shock.recovery_year
    series = (
        values_by_year(observations, [*shock.years, year - 1])
        .select(*SERIES_KEY, *shock.readings(), value_in(year - 1).alias("prev_value"))
        .dropna(subset="recovery_value")
    )
    indicator_groups = Groups.measure(
        observations.filter(in_years([year])), ["indicator_id"]
    )
    ranked = indicator_groups.rank(
        with_polarity(series, lower_is_better), best_first_sort_key("recovery_value")
    )
    relative_rank = F.struct(
        (F.col("rank") / F.col("group_size")).alias("share"), "indicator_id", "rank"
    )
    return ranked.groupBy("ref_area").agg(
        F.count("*").alias("n_indicators"),
        F.count_if(
            best_first_sort_key("recovery_value") < best_first_sort_key("prev_value")
        ).alias("n_improved"),
        F.count_if(meets_target("recovery_value", "baseline_avg")).alias("n_recovered"),
        F.min(relative_rank)["indicator_id"].alias("best_indicator"),
        F.min(relative_rank)["rank"].alias("best_rank"),
    )


def compute_inequality(
    panel: DataFrame, *, sized_by: DataFrame | None = None
) -> DataFrame:
    """Compute the Gini coefficient and top-decile share per indicator and year, over non-negative values.

    The sum of pairwise differences is derived from ranks, avoiding a self-join: each value is added
    once for every area ranked below it and subtracted once for every area ranked above it.
    """
    value = F.col("obs_value")
    n_tied = F.col("ties")
    group_size = F.col("group_size")
    ranked = Groups.measure(sized_by or panel, SECTION_KEY).rank(
        panel.filter(value >= 0).select(*SECTION_KEY, value), -value
    )
    rank_counts = ranked.groupBy(*SECTION_KEY, "rank").agg(
        F.max(value).alias("obs_value"),
        F.max(group_size).alias("group_size"),
        F.count("*").alias("ties"),
    )
    n_above = F.col("rank") - 1
    n_below = group_size - n_above - n_tied
    n_in_top_decile = F.greatest(
        F.least(F.expr("(group_size + 9) DIV 10") - n_above, n_tied), F.lit(0)
    )
    total = F.sum(value * n_tied)
    return rank_counts.groupBy(*SECTION_KEY).agg(
        F.max(group_size).alias("n_areas"),
        F.try_divide(
            F.sum(value * n_tied * (n_below - n_above)), F.max(group_size) * total
        ).alias("gini"),
        (F.try_divide(F.sum(value * n_in_top_decile), total) * 100).alias(
            "top_tenth_share_pct"
        ),
    )
