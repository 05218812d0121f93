"""Area profiles: vectors of percentile ranks across several indicators, which are robust to outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.periods import in_years
from panelwright.operators.groups import Groups
from panelwright.operators.panel import latest_values, select_series

DEFAULT_PERCENTILE = 0.5


def standings(observations: DataFrame, year: int) -> DataFrame:
    """Return each panel value in ``year`` with ``standing``: the fraction of its indicator's values strictly below it."""
    year_observations = observations.filter(in_years([year]))
    ranked = Groups.measure(year_observations, ["indicator_id"]).rank(
        latest_values(year_observations), "obs_value"
    )
    percentile_rank = (F.col("rank") - 1) / F.col("group_size")
    return ranked.select(
        "ref_area", "indicator_id", "obs_value", percentile_rank.alias("standing")
    )


def filter_reported_indicators(
    indicators: DataFrame, observations: DataFrame, year: int
) -> DataFrame:
    """Filter the catalogue to indicators with a record in ``year``, since only those can distinguish areas."""
    reported = observations.filter(in_years([year])).select("indicator_id").distinct()
    return indicators.join(reported, "indicator_id", "left_semi")


def area_profiles(
    observations: DataFrame, indicator_ids: Sequence[str], year: int
) -> DataFrame:
    """Return ``n_reported`` and a ``profile`` array of percentile ranks per area with any of the indicators in ``year``.

    Indicators that an area does not report are filled with ``DEFAULT_PERCENTILE``.
    """
    percentiles = [
        F.coalesce(
            F.max(F.when(F.col("indicator_id") == indicator_id, F.col("standing"))),
            F.lit(DEFAULT_PERCENTILE),
        )
        for indicator_id in indicator_ids
    ]
    return (
        standings(select_series(observations, indicators=indicator_ids), year)
        .groupBy("ref_area")
        .agg(
            F.count("*").alias("n_reported"),
            F.array(*percentiles).cast("array<double>").alias("profile"),
        )
    )
