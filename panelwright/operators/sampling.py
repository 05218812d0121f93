"""Deterministic sampling of whole series, to provide small but realistic input for offline and test runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.groups import Groups
from panelwright.operators.screening import SERIES_CHECKS, filter_valid_records
from panelwright.schema import SERIES_KEY


def draw_series(
    observations: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(n / downsample_factor)`` of each indicator's ``n`` series, without replacement.

    Series are ordered by a seeded hash of their key, so each is equally likely to be selected
    and the sample is independent of row order and partitioning.
    """
    series = (
        filter_valid_records(observations, SERIES_CHECKS)
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("n_rows"))
    )
    seeded_hash = F.xxhash64(F.lit(seed), *SERIES_KEY)
    ranked = Groups.measure(observations, ["indicator_id"]).rank(
        series, seeded_hash, "ref_area"
    )
    return ranked.filter(
        (F.col("rank") - 1) * downsample_factor < F.col("group_size")
    ).select(
        "indicator_id",
        F.col("rank").alias("draw_no"),
        F.col("group_size").alias("n_series"),
        "ref_area",
        "n_rows",
    )


def get_series_records(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Return all records of the given series, including invalid and duplicate records."""
    return observations.join(series, SERIES_KEY, "left_semi").select(
        *observations.columns
    )
