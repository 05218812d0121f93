"""Regional aggregation: per-capita rates, weighted averages and area hierarchy rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.codes import fill_unknown
from panelwright.operators.catalogue import leaf_areas
from panelwright.operators.panel import union_batches
from panelwright.schema import PANEL_KEY, SECTION_KEY
from panelwright.storage.workspace import materialise


def _positive_headcounts(headcounts: DataFrame) -> DataFrame:
    headcount = F.col("obs_value")
    return headcounts.filter(headcount > 0).select(
        "ref_area", "time_period", headcount.alias("headcount")
    )


def compute_per_resident_values(totals: DataFrame, headcounts: DataFrame) -> DataFrame:
    """Convert the ``totals`` panel to rates per 1,000 residents, using the area's latest headcount as of each year.

    The as-of join is a union followed by a window per area, which holds at most one row per indicator and year.
    """
    valid_headcounts = _positive_headcounts(headcounts).withColumn(
        "headcount_year", F.col("time_period")
    )
    as_of_window = Window.partitionBy("ref_area").orderBy("time_period")
    forward_fill_columns = {
        name: F.last(name, ignorenulls=True).over(as_of_window)
        for name in ("headcount_year", "headcount")
    }
    with_headcount = (
        union_batches(totals, valid_headcounts)
        .withColumns(forward_fill_columns)
        .dropna(subset="indicator_id")
    )
    rate = F.col("obs_value") / F.col("headcount") * 1000
    return with_headcount.select(
        *PANEL_KEY, "obs_value", *forward_fill_columns, rate.alias("per_thousand")
    )


def compute_weighted_averages(
    rates: DataFrame, headcounts: DataFrame, areas: DataFrame
) -> DataFrame:
    """Average the ``rates`` panel over each region's leaf areas, weighted by that year's headcount.

    ``coverage_pct`` is the share of the region's population that lives in an area with a value.
    """
    leaves = leaf_areas(areas).select(
        "ref_area", fill_unknown("macro_region").alias("macro_region")
    )
    weights = materialise(_positive_headcounts(headcounts).join(leaves, "ref_area"))
    region_headcounts = weights.groupBy("macro_region", "time_period").agg(
        F.sum("headcount").alias("residents")
    )
    averages = (
        rates.join(weights, ["ref_area", "time_period"])
        .groupBy("macro_region", *SECTION_KEY)
        .agg(
            F.count("*").alias("n_areas"),
            (F.sum(F.col("headcount") * F.col("obs_value")) / F.sum("headcount")).alias(
                "weighted_avg"
            ),
            F.sum("headcount").alias("covered"),
        )
    )
    coverage = (F.col("covered") / F.col("residents") * 100).alias("coverage_pct")
    return averages.join(region_headcounts, ["macro_region", "time_period"]).select(
        "macro_region", *SECTION_KEY, "n_areas", "weighted_avg", coverage
    )


def _extend_paths(paths: DataFrame, hops: DataFrame) -> DataFrame:
    """Extend each (``area``, ``above``) path by one hop."""
    next_hops = hops.select(F.col("area").alias("via"), "above")
    return paths.withColumnRenamed("above", "via").join(next_hops, "via").drop("via")


def find_ancestors(start_areas: DataFrame, parent_edges: DataFrame) -> DataFrame:
    """Return distinct (``area``, ``above``) pairs linking each of ``start_areas`` to itself and all its ancestors.

    Uses pointer doubling over ``parent_edges``, so the number of iterations is logarithmic in the depth.
    Iteration stops when no new pairs are found, so it also terminates on cycles.
    """
    # Ancestor pairs and hops are extended by the same join, so they share one DataFrame.
    paths = start_areas.selectExpr("area", "area AS above", "false AS is_jump").union(
        parent_edges.selectExpr("*", "true")
    )
    n_pairs = None
    while True:
        hops = paths.filter("is_jump")
        ancestor_pairs = paths.filter("NOT is_jump")
        paths = materialise(
            ancestor_pairs.unionByName(_extend_paths(paths, hops)).distinct()
        )
        prev_n_pairs = n_pairs
        n_pairs = paths.filter("NOT is_jump").count()
        if n_pairs == prev_n_pairs:
            return ancestor_pairs.drop("is_jump")


def roll_up_hierarchy(totals: DataFrame, areas: DataFrame) -> DataFrame:
    """Sum the ``totals`` panel from leaf areas into every ancestor, alongside the ancestor's own reported value.

    Leaves are pre-aggregated by direct parent, so only those subtotals fan out to the ancestors.
    """
    known_areas = areas.select(F.col("ref_area").alias("parent_area"))
    child_areas = areas.filter(F.col("parent_area") != F.col("ref_area")).join(
        known_areas, "parent_area", "left_semi"
    )
    parent_edges = child_areas.select(
        F.col("ref_area").alias("area"), F.col("parent_area").alias("above")
    )
    leaves = materialise(
        leaf_areas(child_areas).select("ref_area", F.col("parent_area").alias("area"))
    )
    leaf_counts = leaves.groupBy("area").count()
    ancestors = find_ancestors(leaf_counts, parent_edges).withColumnRenamed(
        "above", "ref_area"
    )

    subtree_leaf_counts = (
        leaf_counts.join(ancestors, "area")
        .groupBy("ref_area")
        .agg(F.sum("count").alias("n_leaves"))
    )
    rolled_up = (
        totals.join(leaves, "ref_area")
        .groupBy("area", *SECTION_KEY)
        .agg(F.count("*").alias("n_reporting"), F.sum("obs_value").alias("leaf_total"))
        .join(ancestors, "area")
        .groupBy(*PANEL_KEY)
        .agg(
            F.sum("n_reporting").alias("n_reporting"),
            F.sum("leaf_total").alias("leaf_total"),
        )
    )
    reported_values = totals.select(
        *PANEL_KEY, F.col("obs_value").alias("reported_value")
    )
    return (
        rolled_up.join(reported_values, PANEL_KEY, "left")
        .join(subtree_leaf_counts, "ref_area")
        .select(*PANEL_KEY, "n_leaves", "n_reporting", "leaf_total", "reported_value")
    )
