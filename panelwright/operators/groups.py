"""Skew-aware rank, lag/lead and median operations over groups of any size.

A window function processes each group in a single task. That is the cheapest plan for small groups,
but becomes a bottleneck when one indicator, year or hot key holds a large share of the table.

``Groups.measure`` detects skew from a sample. It returns either ``Groups``, which uses plain windows,
or ``SlicedGroups``, which runs the window per slice (a range partition of a group) and combines the
results through a summary table with one row per slice. Both give the same, exact results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.values import as_column
from panelwright.operators import slicing, tasks
from panelwright.storage.workspace import materialise

SLICE_ROWS_CONF = "spark.panelwright.sliceRows"
SMALL_GROUP_ROWS = 50_000
HUGE_GROUP_ROWS = 5_000_000
BLOCK_ROWS = 100_000

SortKey = Column | str


def _middle_values(value: SortKey) -> tuple[Column, Column]:
    """Return aggregates for the two middle values of rows ranked by ``value``; they are equal for an odd count."""
    value = as_column(value)
    rank = F.col("rank")
    size = F.col("group_size")
    return F.max(F.when(2 * rank <= size + 1, value)), F.max(
        F.when(2 * rank <= size + 2, value)
    )


def median_of_ranked(value: SortKey) -> Column:
    """Return an aggregate for the exact median of rows that ``Groups.rank`` has ranked by ``value``."""
    lower, upper = _middle_values(value)
    return (lower + upper) / 2


def _group_aggregates(bounds_of: str | None) -> dict[str, Column]:
    bounds = (
        {"group_min": F.min(bounds_of), "group_max": F.max(bounds_of)}
        if bounds_of
        else {}
    )
    return {"group_size": F.count("*"), **bounds}


@dataclass(frozen=True)
class Groups:
    """A grouping of a table by ``keys``, which must not be null, with estimated row counts.

    Slicing reads its input more than once and therefore materialises it first. Where a method takes
    ``stored``, pass true to skip that step for input read directly from files.
    """

    keys: list[str]
    total: int
    largest: int
    slice_rows: int
    need_slicing: ClassVar[bool] = False

    @staticmethod
    def measure(df: DataFrame, keys: Sequence[str], task_rows: int = 0) -> Groups:
        """Estimate group sizes from a sample of the key columns. This triggers one lightweight Spark job.

        ``df`` need not contain the rows that will be ordered, only groups at least as large. Slicing
        is worth its extra passes once a group is very large, or holds more than one core's share of the
        rows. ``task_rows`` replaces that heuristic with a fixed threshold, and the session setting
        ``spark.panelwright.sliceRows`` overrides both.
        """
        spark = df.sparkSession
        fixed_size = int(spark.conf.get(SLICE_ROWS_CONF, "0")) or task_rows
        fraction = min(
            1.0, slicing.SAMPLES_PER_SLICE / (fixed_size or SMALL_GROUP_ROWS)
        )
        sampled = df.sample(fraction, slicing.SAMPLE_SEED).select(
            F.xxhash64(*keys).alias("group")
        )
        top_counts = sampled.rollup("group").count().orderBy(F.desc("count")).take(2)
        total, largest = [math.ceil(row["count"] / fraction) for row in top_counts] or (
            0,
            0,
        )

        n_partitions = max(
            slicing.get_shuffle_partitions(spark),
            tasks.estimate_num_partitions(spark, total) or 0,
        )
        rows_per_core = total // min(
            n_partitions, spark.sparkContext.defaultParallelism
        )
        slice_rows = fixed_size or max(
            SMALL_GROUP_ROWS // 2,
            total // (slicing.SLICES_PER_PARTITION * n_partitions),
        )
        skew_threshold = fixed_size or max(
            2 * slice_rows, min(rows_per_core, HUGE_GROUP_ROWS)
        )
        return (SlicedGroups if largest > skew_threshold else Groups)(
            list(keys), total, largest, slice_rows
        )

    def subdivided(self, *extra_keys: str) -> Groups:
        """Add grouping keys. Subgroups are never larger than their parent groups, so the size estimates are reused."""
        return replace(self, keys=[*self.keys, *extra_keys])

    def sorted_by(self, *keys: str) -> Groups:
        """Keep the same groups and partitioning, but sort by the keys in the given order. No-op for sliced groups."""
        if self.need_slicing:
            return self
        return _ResortedGroups(
            list(keys), self.total, self.largest, self.slice_rows, self.keys
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Hash-partition by the group keys ahead of a window, with a partition count based on the row count."""
        return tasks.repartition_by_hash(df, self.total, *self.keys)

    def slicer(self, *order: SortKey) -> slicing.Slicer:
        return slicing.Slicer(self.keys, order, self.slice_rows, self.total)

    def block_of(self, column: str, block_rows: int = BLOCK_ROWS) -> Column:
        """Return a hash bucket of ``column`` that divides every group into blocks small enough to fit in memory."""
        return F.pmod(
            F.xxhash64(column),
            F.lit(self.largest // min(block_rows, 2 * self.slice_rows) + 1),
        )

    def rank(
        self,
        df: DataFrame,
        *order: SortKey,
        bounds_of: str | None = None,
        stored: bool = False,
    ) -> DataFrame:
        """Add ``rank`` (1 plus the number of strictly preceding rows, so ties leave gaps) and ``group_size``.

        ``bounds_of`` also adds that column's ``group_min`` and ``group_max``.
        """
        window = Window.partitionBy(*self.keys).orderBy(*order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        aggregates = {
            name: aggregate.over(unbounded_window)
            for name, aggregate in _group_aggregates(bounds_of).items()
        }
        return self.spread(df).withColumns(
            {"rank": F.rank().over(window).cast("long"), **aggregates}
        )

    def top(self, df: DataFrame, order: SortKey, max_rank: int) -> DataFrame:
        """Keep the rows ranked up to ``max_rank`` in each group, including ties, and add their ``rank``."""
        ranked = df.withColumn(
            "rank", F.rank().over(Window.partitionBy(*self.keys).orderBy(order))
        )
        return ranked.filter(F.col("rank") <= max_rank).withColumn(
            "rank", F.col("rank").cast("long")
        )

    def lag(
        self,
        df: DataFrame,
        column: str,
        output_col: str,
        *order: SortKey,
        stored: bool = False,
    ) -> DataFrame:
        """Add ``output_col`` with the value of ``column`` from the previous row in the group."""
        return self._neighbour(df, column, output_col, order, offset=1, stored=stored)

    def lead(
        self,
        df: DataFrame,
        column: str,
        output_col: str,
        *order: SortKey,
        stored: bool = False,
    ) -> DataFrame:
        """Add ``output_col`` with the value of ``column`` from the next row in the group."""
        return self._neighbour(df, column, output_col, order, offset=-1, stored=stored)

    def attach(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add group-level aggregates to each row."""
        window = Window.partitionBy(*self.keys)
        return self.spread(df).withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    def attach_median(
        self, df: DataFrame, value: SortKey, output_col: str, *, stored: bool = False
    ) -> DataFrame:
        """Add the group's exact median of ``value``. Downstream steps can treat the result as ``stored``."""
        lower, upper = (
            middle.over(Window.partitionBy(*self.keys))
            for middle in _middle_values(value)
        )
        return self.rank(df, value).select(
            *df.columns, ((lower + upper) / 2).alias(output_col)
        )

    def left_join(self, left: DataFrame, *right_dfs: DataFrame) -> DataFrame:
        """Left-join each of ``right_dfs`` on the group keys. This grouping must describe the right sides."""
        for right in right_dfs:
            left = left.join(right, self.keys, "left")
        return left

    def _neighbour(
        self,
        df: DataFrame,
        column: str,
        output_col: str,
        order: Sequence[SortKey],
        offset: int,
        stored: bool,
    ) -> DataFrame:
        return df.withColumn(
            output_col,
            F.lag(column, offset).over(Window.partitionBy(*self.keys).orderBy(*order)),
        )


@dataclass(frozen=True)
class _ResortedGroups(Groups):
    spread_by: list[str]

    def spread(self, df: DataFrame) -> DataFrame:
        return tasks.repartition_by_hash(df, self.total, *self.spread_by)


def _join_summary(df: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Join a summary back to ``df``. Materialising tells Spark its size, so a small one is broadcast to avoid a shuffle."""
    return df.join(materialise(summary), keys).select(
        *dict.fromkeys([*df.columns, *summary.columns])
    )


class SlicedGroups(Groups):
    """A skewed grouping, in which at least one group is too large for a single task."""

    need_slicing = True

    def spread(self, df: DataFrame) -> DataFrame:
        """Return ``df`` unchanged, since repartitioning by key would send an oversized group to a single task."""
        return df

    def rank(
        self,
        df: DataFrame,
        *order: SortKey,
        bounds_of: str | None = None,
        stored: bool = False,
    ) -> DataFrame:
        """Rank each row within its slice, then add the row count of the preceding slices."""
        sliced = self._pieces(df, order, stored)
        aggregates = _group_aggregates(bounds_of)
        group_window = Window.partitionBy(*self.keys)
        combiners = {"group_size": F.sum, "group_min": F.min, "group_max": F.max}
        preceding_window = group_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        group_stats = F.struct(
            F.sum("group_size").over(preceding_window).alias("rows_before"),
            *(
                combiners[name](name).over(group_window).alias(name)
                for name in aggregates
            ),
        )
        slice_stats = (
            sliced.filter("_is_cut")
            .groupBy(*self.keys, "_slice")
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .select(*self.keys, "_slice", group_stats.alias("_of_group"))
        )
        locally_ranked = self._by_piece().rank(sliced, *order, bounds_of=bounds_of)
        # Safe to broadcast: there are at most three slices per boundary, and at most MAX_BOUNDARIES boundaries.
        joined = locally_ranked.join(
            F.broadcast(slice_stats), [*self.keys, "_slice"], "left"
        )
        output_cols = {
            name: F.coalesce(f"_of_group.{name}", name) for name in aggregates
        }
        output_cols["rank"] = F.col("rank") + F.zeroifnull("_of_group.rows_before")
        return joined.withColumns(output_cols).select(
            *dict.fromkeys([*df.columns, "rank", *aggregates])
        )

    def top(self, df: DataFrame, order: SortKey, max_rank: int) -> DataFrame:
        """Find the top values with a ``row_number`` limit, then join back to get all rows with those values.

        Spark applies that limit before the shuffle, and unlike a ``rank`` limit, ties do not inflate its output.
        """
        df = df.withColumn("_order", as_column(order))
        window = Window.partitionBy(*self.keys).orderBy("_order")
        top_rows = df.withColumn("_row", F.row_number().over(window)).filter(
            F.col("_row") <= max_rank
        )
        top_values = (
            super()
            .top(top_rows.select(*self.keys, "_order"), "_order", max_rank)
            .distinct()
        )
        return _join_summary(df, top_values, [*self.keys, "_order"]).drop("_order")

    def attach(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        group_stats = df.groupBy(*self.keys).agg(
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        return _join_summary(df, group_stats, self.keys)

    def attach_median(
        self, df: DataFrame, value: SortKey, output_col: str, *, stored: bool = False
    ) -> DataFrame:
        df = df if stored else materialise(df)
        medians = (
            self.rank(df, value, stored=True)
            .groupBy(*self.keys)
            .agg(median_of_ranked(value).alias(output_col))
        )
        return _join_summary(df, medians, self.keys)

    def left_join(self, left: DataFrame, *right_dfs: DataFrame) -> DataFrame:
        """Salt each right side, and join on the keys plus the combinations of salts that occur in each group.

        Spark's skew join optimisation can split only the left side of a left join. Using the same salted
        key for every join also keeps the rows that one join fans out distributed for the next.
        """
        salted_keys = left.select(*self.keys).distinct()
        salted_dfs = {}
        for i, right in enumerate(right_dfs):
            salt_col = f"_salt_{i}"
            salted_dfs[salt_col] = materialise(
                slicing.with_salt(right).withColumnRenamed("_salt", salt_col)
            )
            salted_keys = salted_keys.join(
                salted_dfs[salt_col].select(*self.keys, salt_col).distinct(),
                self.keys,
                "left",
            )
        salted_keys = materialise(salted_keys.fillna(0, list(salted_dfs)))

        joined = left.join(salted_keys, self.keys)
        for salt_col, right in salted_dfs.items():
            # Force a sort-merge join: duplicates compress so well that Spark would underestimate a materialised side and broadcast it.
            replicated = right.hint("merge").join(salted_keys, [*self.keys, salt_col])
            joined = joined.join(replicated.hint("merge"), salted_keys.columns, "left")
        return joined.drop(*salted_dfs)

    def _neighbour(
        self,
        df: DataFrame,
        column: str,
        output_col: str,
        order: Sequence[SortKey],
        offset: int,
        stored: bool,
    ) -> DataFrame:
        """Compute lag or lead within each salted slice, using the adjacent one's nearest value at the boundary."""
        sliced = self._pieces(df, order, stored)
        slice_groups = self._by_piece()
        split_rows = sliced.filter("_is_cut")
        if stored:
            # Materialise split groups so that both reads see the same salts. Other groups have no salts to preserve.
            split_rows = materialise(split_rows)
            sliced = split_rows.union(sliced.filter("NOT _is_cut"))
        boundary_agg = F.max_by if offset > 0 else F.min_by
        cross_slice_window = Window.partitionBy(*self.keys).orderBy("_slice", "_salt")
        boundary_values = (
            split_rows.groupBy(*slice_groups.keys)
            .agg(boundary_agg(column, "_order").alias("_edge"))
            .select(
                *slice_groups.keys,
                F.lag("_edge", offset).over(cross_slice_window).alias("_handed_over"),
            )
        )
        # The struct distinguishes "no adjacent row in this salted slice" from "an adjacent row whose value is null".
        local_lag = F.lag(F.struct(column), offset).over(
            Window.partitionBy(*slice_groups.keys).orderBy(*order)
        )
        value = F.when(F.col("_inside").isNull(), F.col("_handed_over")).otherwise(
            F.col("_inside")[column]
        )
        joined = sliced.withColumn("_inside", local_lag).join(
            boundary_values, slice_groups.keys, "left"
        )
        return joined.select(*df.columns, value.alias(output_col))

    def _pieces(
        self, df: DataFrame, order: Sequence[SortKey], stored: bool
    ) -> DataFrame:
        salted = slicing.with_salt(df)
        return self.slicer(*order).pieces(salted if stored else materialise(salted))

    def _by_piece(self) -> Groups:
        return Groups(
            [*self.keys, "_slice", "_salt"],
            self.total,
            self.slice_rows,
            self.slice_rows,
        )
