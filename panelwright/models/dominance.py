"""Rank areas into unweighted Pareto tiers on two indicators: tier 1 is non-dominated, tier 2 is dominated only by tier 1.

Both axes are oriented so that lower is better. Each year's points are swept in ``x`` order while a
*front* tracks the lowest ``y`` seen in each tier. A point replaces the first entry greater than
its ``y``, and that position is its tier (patience sorting).

A year too large for one task is partitioned into a grid of ``x`` strips and ``y`` bands. Each band
holds the front entries in its range. A point with no greater entry in its own band displaces one in a
higher band by emitting a displacement record. Each cell therefore depends only on its left and lower
neighbours, so all cells on a diagonal, across all years, are swept in parallel. Strips and bands are as
large as a task can hold, which keeps the number of diagonals low regardless of cluster parallelism.
"""

from __future__ import annotations

from array import array
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.groups import Groups
from panelwright.operators.panel import select_series
from panelwright.operators.screening import ALL_CHECKS, cast_period_to_year
from panelwright.storage.workspace import materialise, save_table, new_scratch_path

POINT, DISPLACEMENT, FRONT_ENTRY, TIERS_BELOW = range(4)

POINTS_PER_TASK = 2_000_000

_CELL = ["time_period", "strip", "band"]
_ITEMS = (
    "time_period long, strip int, band int, kind int, x double, y double, tier long"
)


def _sweep_cell(cell: pd.DataFrame) -> pd.DataFrame:
    """Assign tiers to the cell's points; emit its front to the next strip and its displacements to the next band."""
    front = array("d", np.sort(cell.y[cell.kind == FRONT_ENTRY]))
    tiers_below = int(cell.tier[cell.kind == TIERS_BELOW].sum())
    n_displaced = 0
    events = cell[cell.kind.isin([POINT, DISPLACEMENT])].sort_values(["x", "y"])

    is_point = (events.kind == POINT).to_numpy()
    tiers = np.zeros(len(events), np.int64)
    is_resolved = np.zeros(len(events), bool)
    for i, y in enumerate(events.y.tolist()):
        if is_point[i]:
            pos = bisect_right(front, y, lo=n_displaced)
            tiers[i], is_resolved[i] = tiers_below + pos - n_displaced + 1, pos < len(
                front
            )
            if pos < len(front):
                front[pos] = y
            else:
                front.append(y)
        else:
            is_resolved[i] = displaces_entry = n_displaced < len(front)
            tiers_below = tiers_below + 1
            n_displaced = n_displaced + displaces_entry

    year, strip, band = (cell[name].iloc[0] for name in _CELL)
    next_cell = {
        "time_period": year,
        "strip": strip + 1,
        "band": band,
        "x": 0.0,
        "y": 0.0,
        "tier": 0,
    }
    outputs = [
        events.assign(tier=tiers)[is_point],
        events[~is_resolved].assign(band=band + 1, kind=DISPLACEMENT),
        pd.DataFrame(
            next_cell | {"kind": FRONT_ENTRY, "y": np.array(front[n_displaced:])}
        ),
        pd.DataFrame(next_cell | {"kind": TIERS_BELOW, "tier": [tiers_below]}),
    ]
    return pd.concat(outputs, ignore_index=True)


def _sweep_diagonals(points: DataFrame, years: Groups) -> DataFrame:
    spark = points.sparkSession
    scratch_path = new_scratch_path(spark, "tiers")
    strips_df = years.slicer("x", "y").numbered(materialise(points), "strip")
    bucketed_df = years.slicer("y", "x").numbered(strips_df, "band")
    grid_df = save_table(
        bucketed_df.withColumn("diagonal", F.col("strip") + F.col("band")),
        f"{scratch_path}/grid",
        "diagonal",
    )
    bounds = grid_df.agg(
        *(
            F.zeroifnull(F.max(name)).alias(name)
            for name in ("diagonal", "strip", "band")
        )
    ).first()
    within_grid = (F.col("strip") <= bounds.strip) & (F.col("band") <= bounds.band)

    carryover_df = grid_df.drop("diagonal").limit(0)
    for diagonal in range(bounds.diagonal + 1):
        cells_df = (
            grid_df.where(F.col("diagonal") == diagonal)
            .drop("diagonal")
            .unionByName(carryover_df)
        )
        swept_df = save_table(
            cells_df.groupBy(*_CELL).applyInPandas(_sweep_cell, _ITEMS),
            f"{scratch_path}/swept/diagonal={diagonal}",
        )
        carryover_df = swept_df.where((F.col("kind") != POINT) & within_grid)
    return spark.read.schema(_ITEMS).parquet(f"{scratch_path}/swept")


def _assign_tiers(distinct_points: DataFrame, years: Groups) -> DataFrame:
    points_df = distinct_points.withColumns(
        {"kind": F.lit(POINT), "tier": F.lit(0).cast("long")}
    )
    if years.need_slicing:
        swept_df = _sweep_diagonals(points_df, years)
    else:
        swept_df = (
            points_df.withColumns({"strip": F.lit(0), "band": F.lit(0)})
            .groupBy(*_CELL)
            .applyInPandas(_sweep_cell, _ITEMS)
        )
    return swept_df.where(F.col("kind") == POINT).select(
        "time_period", "x", "y", "tier"
    )


def dominance_tiers(
    observations: DataFrame, higher_is_better: str, lower_is_better: str
) -> DataFrame:
    """Return the ``tier`` of each area and year with panel values for both indicators (``higher_value``, ``lower_value``).

    An area dominates another if it is at least as good on both indicators and strictly better on one. Its tier is
    1 plus the maximum tier of the areas that dominate it, so areas with identical values share a tier.
    """
    records_df = cast_period_to_year(
        select_series(observations, indicators=[higher_is_better, lower_is_better]),
        ALL_CHECKS,
    )
    latest_values = [
        F.max_by(
            "obs_value", F.when(F.col("indicator_id") == indicator_id, F.col("obs_id"))
        ).alias(name)
        for name, indicator_id in (
            ("higher_value", higher_is_better),
            ("lower_value", lower_is_better),
        )
    ]
    pairs_df = materialise(
        records_df.groupBy("ref_area", "time_period").agg(*latest_values).dropna()
    )
    points_df = pairs_df.withColumns(
        {"x": -F.col("higher_value"), "y": F.col("lower_value")}
    )
    point_key = ["time_period", "x", "y"]
    year_groups = Groups.measure(pairs_df, ["time_period"], task_rows=POINTS_PER_TASK)
    tiers_df = _assign_tiers(points_df.select(*point_key).distinct(), year_groups)
    return points_df.join(tiers_df, point_key).select(*pairs_df.columns, "tier")
