"""Estimate each indicator's common yearly trend, controlling for which areas report in which years.

Fits the two-way fixed effects model ``ln(value) = area effect + year effect``. Demeaning by area removes
the area effects and leaves normal equations in the year effects only. These are sums over areas, so they are
accumulated per block. The resulting year-by-year system for each indicator is solved directly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.models.blocks import pivot_by_area
from panelwright.operators.groups import Groups
from panelwright.schema import PANEL_KEY

_EQUATIONS_SCHEMA = "indicator_id string, year_a long, year_b long, n_areas long, coefficient double, target double"
_TREND_SCHEMA = "indicator_id string, time_period long, n_areas long, base_year long, trend_index double"


def _normal_equations(block: pa.Table) -> pa.Table:
    """Compute a block's contribution to the normal equations, with one row per pair of years that share an area."""
    years, log_values = pivot_by_area(block, "time_period")
    observed_mask = (~np.isnan(log_values)).astype(float)
    overlap_counts = observed_mask.T @ observed_mask
    coefficients = (
        np.diag(overlap_counts.diagonal())
        - (observed_mask / observed_mask.sum(axis=1, keepdims=True)).T @ observed_mask
    )
    targets = np.diag(
        np.nansum(log_values - np.nanmean(log_values, axis=1, keepdims=True), axis=0)
    )
    a, b = np.nonzero(np.triu(overlap_counts))
    return pa.table(
        {
            "indicator_id": pa.repeat(block["indicator_id"][0], len(a)),
            "year_a": years.take(a),
            "year_b": years.take(b),
            "n_areas": overlap_counts[a, b].astype(np.int64),
            "coefficient": coefficients[a, b],
            "target": targets[a, b],
        }
    )


def _earliest_connected_year(adjacency: np.ndarray) -> np.ndarray:
    """Return the index of the earliest year in each year's connected component."""
    labels = np.arange(len(adjacency))
    prev_labels = None
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels
        labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
    return labels


def _solve_normal_equations(equations: pa.Table) -> pa.Table:
    year_a = equations["year_a"].to_numpy()
    year_b = equations["year_b"].to_numpy()
    diagonal = equations.filter(year_a == year_b).sort_by("year_a")
    years = diagonal["year_a"].to_numpy()
    a = np.searchsorted(years, year_a)
    b = np.searchsorted(years, year_b)
    coefficients = np.zeros((len(years), len(years)))
    coefficients[a, b] = coefficients[b, a] = equations["coefficient"].to_numpy()

    base_idx = _earliest_connected_year(coefficients != 0)
    is_free = base_idx != np.arange(len(years))
    effects = np.zeros(len(years))
    effects[is_free] = np.linalg.solve(
        coefficients[np.ix_(is_free, is_free)], diagonal["target"].to_numpy()[is_free]
    )
    return pa.table(
        {
            "indicator_id": diagonal["indicator_id"],
            "time_period": years,
            "n_areas": diagonal["n_areas"],
            "base_year": years[base_idx],
            "trend_index": 100 * np.exp(effects),
        }
    )


def common_trend(panel: DataFrame, *, sized_by: DataFrame | None = None) -> DataFrame:
    """Estimate each indicator's year effects from its positive values and return them as an index.

    Years are only comparable if connected through shared areas, so each connected component uses its
    earliest year as ``base_year``, where the index is 100.
    """
    block_id = Groups.measure(sized_by or panel, ["indicator_id"]).block_of("ref_area")
    return (
        panel.filter(F.col("obs_value") > 0)
        .select(
            *PANEL_KEY, F.ln("obs_value").alias("obs_value"), block_id.alias("block")
        )
        .groupBy("indicator_id", "block")
        .applyInArrow(_normal_equations, _EQUATIONS_SCHEMA)
        .groupBy("indicator_id", "year_a", "year_b")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_areas", "coefficient", "target"))
        )
        .groupBy("indicator_id")
        .applyInArrow(_solve_normal_equations, _TREND_SCHEMA)
    )
