"""Approximate aggregations with documented error, using fixed-size sketches that merge without a sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.values import best_first_sort_key
from panelwright.operators.catalogue import Polarity, with_polarity
from panelwright.operators.ranking import RANKING_CHECKS
from panelwright.operators.screening import filter_valid_records, cast_period_to_year
from panelwright.operators.slicing import with_bucket_index
from panelwright.schema import PANEL_KEY, SECTION_KEY
from panelwright.storage.workspace import materialise

# 2**12 registers give a standard error of about 1.6 percent.
HLL_PRECISION = 12


def compute_section_quantiles(
    observations: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles per indicator and year. Each is an observed value within ``n_values / accuracy`` ranks."""
    quantiles = F.percentile_approx(
        "obs_value", [percentile / 100 for percentile in percentiles], accuracy
    )
    sections = (
        cast_period_to_year(observations, RANKING_CHECKS)
        .groupBy(*SECTION_KEY)
        .agg(F.count("*").alias("n_values"), quantiles.alias("quantiles"))
    )
    columns = [
        F.col("quantiles")[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]
    return sections.select(*SECTION_KEY, "n_values", *columns)


def compute_approximate_ranks(
    panel: DataFrame,
    lower_is_better: Polarity = None,
    n_buckets: int = 128,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate each value's rank from its quantile bucket within its cross-section.

    The error is at most ``n_areas * (1 / n_buckets + 1 / accuracy) + 1``. Equal values get equal ranks,
    and a better value never ranks behind a worse one.
    """
    values = with_polarity(materialise(panel), lower_is_better).withColumn(
        "sort_key", best_first_sort_key("obs_value")
    )
    probabilities = F.expr(
        f"array({', '.join(f'{bucket / n_buckets}D' for bucket in range(1, n_buckets))})"
    )
    quantiles = values.groupBy(*SECTION_KEY).agg(
        F.count("*").alias("n_areas"),
        F.percentile_approx("sort_key", probabilities, accuracy).alias("ladder"),
    )
    # Materialise the quantiles so that Spark knows their size and broadcasts them instead of shuffling the values.
    with_quantiles = values.join(materialise(quantiles), SECTION_KEY)
    bucketed = with_bucket_index(
        with_quantiles, "ladder", "sort_key", "rungs_below", n_buckets - 1
    )
    rank = F.expr(f"1 + rungs_below * n_areas DIV {n_buckets}")
    return bucketed.select(
        *PANEL_KEY, "obs_value", "n_areas", rank.alias("approx_rank")
    )


def build_coverage_sketches(observations: DataFrame) -> DataFrame:
    """Count the valid records and build a HyperLogLog sketch of their areas, per indicator and year."""
    # Hash the area codes first: the sketch ignores empty strings, which are valid codes here.
    area_sketch = F.hll_sketch_agg(F.xxhash64("ref_area"), HLL_PRECISION)
    return (
        filter_valid_records(observations)
        .groupBy(*SECTION_KEY)
        .agg(F.count("*").alias("n_rows"), area_sketch.alias("areas"))
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct reporting areas per indicator and year, per indicator, per year and overall.

    ``sketches`` may hold ``build_coverage_sketches`` output from multiple loads; an area in several is counted once.
    """
    grain = F.lit(["indicator_year", "indicator", "year", "all"])[
        F.grouping_id().cast("int")
    ]
    estimates = sketches.cube(*SECTION_KEY).agg(
        grain.alias("grain"),
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("areas")).alias("approx_areas"),
    )
    return estimates.fillna("*", SECTION_KEY).select(
        "grain", *SECTION_KEY, "n_rows", "approx_areas"
    )
