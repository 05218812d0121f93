"""Compute pairwise Pearson correlations between indicators, across areas, for each year.

A self-join of the panel would produce one row per area, year and indicator pair. Instead, matrix
products reduce each block of areas to pairwise moments, which are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.values import clamp
from panelwright.models.blocks import pivot_by_area
from panelwright.operators.groups import Groups
from panelwright.schema import PANEL_KEY

_PAIR_KEY = ["time_period", "indicator_a", "indicator_b"]
_MOMENTS_SCHEMA = (
    "time_period long, indicator_a string, indicator_b string, n long, "
    "mean_a double, mean_b double, squares_a double, squares_b double, products double"
)
CANCELLATION_LIMIT = 1e-6


def _centre_values(values: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean and the deviations from it. Both are exact for constant input."""
    shifted = values - values[0]
    return values[0] + shifted.mean(), shifted - shifted.mean()


def _pair_moments(block: pa.Table) -> pa.Table:
    """Compute the count, means and centred sums of each indicator pair over the block's areas that report both.

    Matrix entry ``[a, b]`` describes indicator ``a`` over the areas that also report ``b``.
    """
    indicators, values = pivot_by_area(block, "indicator_id")
    values = values[np.count_nonzero(~np.isnan(values), axis=1) > 1]
    is_observed = ~np.isnan(values)
    observed_rows = [np.flatnonzero(column) for column in is_observed.T]
    medians = np.array(
        [
            np.median(values[rows, a]) if len(rows) else 0.0
            for a, rows in enumerate(observed_rows)
        ]
    )
    mask = is_observed.astype(float)
    shifted = np.where(is_observed, values - medians, 0.0)
    counts = mask.T @ mask
    sums = shifted.T @ mask
    raw_sum_squares = (shifted**2).T @ mask
    offsets = sums / np.maximum(counts, 1)
    means = medians[:, None] + offsets
    sum_squares = raw_sum_squares - sums * offsets
    cross_products = shifted.T @ shifted - sums * offsets.T

    is_singleton = counts == 1
    means[is_singleton], sum_squares[is_singleton], cross_products[is_singleton] = (
        (np.nan_to_num(values).T @ mask)[is_singleton],
        0.0,
        0.0,
    )

    # Recompute pairs hit by catastrophic cancellation: their shared areas have low variance but are far from the median.
    is_unstable = ~is_singleton & (sum_squares < CANCELLATION_LIMIT * raw_sum_squares)
    for a, b in zip(*np.nonzero(np.triu(is_unstable | is_unstable.T, 1))):
        candidate_rows = min(observed_rows[a], observed_rows[b], key=len)
        shared_rows = candidate_rows[
            is_observed[candidate_rows, a] & is_observed[candidate_rows, b]
        ]
        (means[a, b], centred_a), (means[b, a], centred_b) = _centre_values(
            values[shared_rows, a]
        ), _centre_values(values[shared_rows, b])
        sum_squares[a, b], sum_squares[b, a], cross_products[a, b] = (
            centred_a @ centred_a,
            centred_b @ centred_b,
            centred_a @ centred_b,
        )

    a, b = np.nonzero(np.triu(counts, 1))
    return pa.table(
        {
            "time_period": pa.repeat(block["time_period"][0], len(a)),
            "indicator_a": indicators.take(a),
            "indicator_b": indicators.take(b),
            "n": counts[a, b].astype(np.int64),
            "mean_a": means[a, b],
            "mean_b": means[b, a],
            "squares_a": sum_squares[a, b],
            "squares_b": sum_squares[b, a],
            "products": cross_products[a, b],
        }
    )


def indicator_correlations(
    panel: DataFrame, min_areas: int = 10, *, sized_by: DataFrame | None = None
) -> DataFrame:
    """Return yearly correlations of indicator pairs sharing at least ``min_areas`` areas; null if either is constant."""
    year_groups = Groups.measure(sized_by or panel, ["time_period"])
    blocks_df = panel.select(
        *PANEL_KEY, "obs_value", year_groups.block_of("ref_area").alias("block")
    )
    moments_df = blocks_df.groupBy("time_period", "block").applyInArrow(
        _pair_moments, _MOMENTS_SCHEMA
    )

    n = F.col("n")
    pair_window = Window.partitionBy(*_PAIR_KEY)
    mean_offsets = {}
    norms = []
    both_vary = F.lit(True)
    for side in "ab":
        mean = F.col(f"mean_{side}")
        sum_squares = F.col(f"squares_{side}")
        mean_offsets[f"drift_{side}"] = mean - F.sum(n * mean).over(
            pair_window
        ) / F.sum(n).over(pair_window)
        norms.append(F.sqrt(F.sum(sum_squares + n * F.pow(f"drift_{side}", 2))))
        both_vary &= (F.max(sum_squares) > 0) | (F.min(mean) < F.max(mean))
    correlation = (
        F.sum(F.col("products") + n * F.col("drift_a") * F.col("drift_b"))
        / norms[0]
        / norms[1]
    )
    is_defined = both_vary & (F.least(*norms) > 0)
    return (
        moments_df.withColumns(mean_offsets)
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum(n).alias("n_areas"),
            F.when(is_defined, clamp(correlation, 1.0)).alias("correlation"),
        )
        .filter(F.col("n_areas") >= min_areas)
    )
