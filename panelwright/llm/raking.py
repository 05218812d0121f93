"""Iterative proportional fitting (raking) of a contingency table, using only DataFrame operations.

Each iteration (sweep) visits the margins in turn, sums the expected tokens per category, and rescales that
category's cell factors to match its target. Large tables use aggregations and joins. These cost several jobs per
iteration, so a table that fits in one task runs the same iterations on arrays, in a single expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.frames import aggregate_by_key, stage
from panelwright.storage.workspace import new_scratch_path, scratch_scope

ONE_TASK_CELLS = 100_000
MAX_SWEEPS = 300
MAX_FACTOR = 1e12
TOLERANCE = 1e-7


def rake(cells: DataFrame, columns: Sequence[str], start: float) -> DataFrame:
    """Add each cell's ``probability``: ``start`` multiplied by one factor per margin, capped at 1.

    Each cell must have a ``tokens`` count, a nullable category in each of ``columns``, and that category's target
    token count in ``<column>_target``.
    """
    cells = stage(cells.withColumn("factor", F.lit(float(start))))
    fit_factors = (
        _sweep_as_arrays if cells.count() <= ONE_TASK_CELLS else _sweep_by_joins
    )
    return (
        fit_factors(cells, columns)
        .withColumn("probability", _capped_probability(F.col("factor")))
        .drop("factor")
    )


def _capped_probability(factor: Column) -> Column:
    return F.least(factor, F.lit(1.0))


def _rescale_factor(factor: Column, target: Column, current_total: Column) -> Column:
    return F.when(
        current_total > 0, F.least(factor * (target / current_total), F.lit(MAX_FACTOR))
    ).otherwise(0.0)


def _exceeds_tolerance(before: Column, after: Column) -> Column:
    return F.abs(_capped_probability(after) - _capped_probability(before)) > TOLERANCE


def _sweep_by_joins(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    spark = cells.sparkSession
    factor = F.col("factor")
    # Overwrite a single checkpoint so that scratch space does not grow with the number of iterations.
    checkpoint_path = new_scratch_path(spark, "sweep")
    for _ in range(MAX_SWEEPS):
        cells = cells.withColumn("before", factor)
        with scratch_scope(spark):
            for column in columns:
                totals = aggregate_by_key(
                    cells, column, F.sum(_capped_probability(factor) * F.col("tokens"))
                ).toDF("value", "reached")
                joined = cells.join(totals, F.col(column).eqNullSafe(F.col("value")))
                rescaled = _rescale_factor(
                    factor, F.col(f"{column}_target"), F.col("reached")
                )
                cells = stage(
                    joined.withColumn("factor", rescaled).drop("value", "reached")
                )
            cells.write.mode("overwrite").parquet(checkpoint_path)
        cells = spark.read.schema(cells.schema).parquet(checkpoint_path)
        if cells.filter(_exceeds_tolerance(F.col("before"), factor)).isEmpty():
            break
    return cells.drop("before")


def _sweep_as_arrays(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    def fit_margin(factors: Column, margin: Column) -> Column:
        def add_expected_tokens(acc: Column, cell: Column) -> Column:
            return acc + _capped_probability(factors[cell["number"]]) * cell["tokens"]

        def rescale(totals: Column) -> Column:
            return F.zip_with(
                factors,
                margin["cells"],
                lambda factor, cell: _rescale_factor(
                    factor, cell["target"], totals[cell["place"]]
                ),
            )

        return _evaluate_once(
            F.transform(
                margin["members"],
                lambda group: F.aggregate(group, F.lit(0.0), add_expected_tokens),
            ),
            rescale,
        )

    def run_iteration(state: Column, _: Column) -> Column:
        def build_state(factors: Column) -> Column:
            has_changed = F.array_contains(
                F.zip_with(state["factors"], factors, _exceeds_tolerance), True
            )
            return F.struct(factors.alias("factors"), has_changed.alias("moved"))

        next_state = _evaluate_once(
            F.aggregate("margins", state["factors"], fit_margin), build_state
        )
        return F.when(state["moved"], next_state).otherwise(state)

    indexed_cells = cells.coalesce(1).withColumn(
        "number", F.row_number().over(Window.orderBy(*columns)) - 1
    )
    packed = indexed_cells.agg(_collect_sorted("number", *cells.columns).alias("cells"))
    for column in columns:
        packed = packed.crossJoin(_pack_margin(indexed_cells, column))
    initial_state = F.struct(
        F.col("cells.factor").alias("factors"), F.lit(True).alias("moved")
    )
    final_state = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_SWEEPS)), initial_state, run_iteration
    )
    raked = F.zip_with(
        "cells",
        final_state["factors"],
        lambda cell, factor: cell.withField("factor", factor),
    )
    return (
        packed.withColumn("margins", F.array(*columns))
        .select(F.inline(raked))
        .drop("number")
    )


def _pack_margin(indexed_cells: DataFrame, column: str) -> DataFrame:
    """Pack a margin into one struct: each category's ``members``, and all ``cells`` with category index and target."""
    ranked = indexed_cells.withColumns(
        {
            "place": F.dense_rank().over(Window.orderBy(column)) - 1,
            "target": F.col(f"{column}_target"),
        }
    )
    categories = ranked.groupBy("place").agg(
        _collect_sorted("number", "tokens", "place", "target").alias("members")
    )
    packed = categories.agg(
        _collect_sorted("place", "members")["members"].alias("members")
    )
    return packed.select(
        F.struct("members", F.sort_array(F.flatten("members")).alias("cells")).alias(
            column
        )
    )


def _collect_sorted(*fields: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(*fields)))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]
