"""Build a panel from observations by filtering, unioning, deduplicating and pivoting."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelwright.errors import DataError
from panelwright.functions.periods import in_years, is_year
from panelwright.functions.values import finite_or_null
from panelwright.operators import tasks
from panelwright.operators.catalogue import collect_if_small
from panelwright.operators.groups import Groups
from panelwright.operators.screening import ALL_CHECKS, cast_period_to_year
from panelwright.schema import PANEL_KEY, LABEL_COLUMNS, SERIES_KEY


def series_window() -> WindowSpec:
    """Return a window over each series, ordered by year. A panel series has at most one row per four-digit year."""
    return Window.partitionBy(*SERIES_KEY).orderBy("time_period")


def full_series_window() -> WindowSpec:
    return series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def previous_year_value(column: str) -> Column:
    """Return a panel column's value in the series' previous calendar year, or null if that year is missing."""
    is_consecutive = (
        F.lag("time_period").over(series_window()) == F.col("time_period") - 1
    )
    return F.when(is_consecutive, F.lag(column).over(series_window()))


def value_for_year(year: int) -> Column:
    """Return an aggregate expression that selects a panel series' value for ``year``."""
    return F.max(F.when(F.col("time_period") == year, F.col("obs_value")))


def series_median(value: Column) -> Column:
    """Return an aggregate expression for the exact median of a panel series, which is small enough to sort in memory."""
    sorted_values = F.sort_array(F.collect_list(value))
    size = F.array_size(sorted_values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def latest_values(observations: DataFrame) -> DataFrame:
    """Build the panel by keeping the last finite value received for each area, indicator and year.

    Most keys are unique, so partial aggregation of an input split would only spill; large tables are repartitioned first.
    If a key is too skewed for one task, repartitioning is skipped so that duplicates are combined before the shuffle.
    """
    valid_records = Groups.measure(observations, PANEL_KEY).spread(
        cast_period_to_year(observations, ALL_CHECKS)
    )
    return valid_records.groupBy(*PANEL_KEY).agg(
        F.max_by("obs_value", "obs_id").alias("obs_value")
    )


def latest_values_by_series(observations: DataFrame) -> DataFrame:
    """Build the same panel as ``latest_values``, partitioned so that per-series analyses need no further shuffle.

    Deduplication reuses the sort by series. If a series is too skewed for one task, records are
    deduplicated by aggregation instead and then repartitioned by series.
    """
    series_groups = Groups.measure(observations, SERIES_KEY)
    if series_groups.need_slicing:
        return tasks.repartition_by_hash(
            latest_values(observations), series_groups.total, *SERIES_KEY
        )
    next_year = F.lead("time_period").over(
        Window.partitionBy(*SERIES_KEY).orderBy("time_period", "obs_id")
    )
    with_next_year = series_groups.spread(
        cast_period_to_year(observations, ALL_CHECKS)
    ).withColumn("next_year", next_year)
    return with_next_year.filter("next_year IS DISTINCT FROM time_period").select(
        *PANEL_KEY, "obs_value"
    )


def latest_records(observations: DataFrame) -> DataFrame:
    """Deduplicate like ``latest_values``, but keep all columns and range-partition by year and series."""
    row_number = F.row_number().over(
        Window.partitionBy(*PANEL_KEY).orderBy(F.desc("obs_id"))
    )

    def deduplicate(records: DataFrame) -> DataFrame:
        return records.withColumn("age", row_number).filter("age = 1").drop("age")

    records = cast_period_to_year(observations, ALL_CHECKS)
    if Groups.measure(observations, PANEL_KEY).need_slicing:
        # When Spark plans the shuffle itself, it drops older records before shuffling, which skewed keys require.
        records = deduplicate(records)
    return deduplicate(records.repartitionByRange("time_period", *SERIES_KEY))


def value_in(year: int) -> Column:
    """Return the pivoted column that ``values_by_year`` creates for ``year``."""
    return F.col(f"y{year}")


def values_by_year(
    observations: DataFrame, years: Iterable[int], *extra_aggregates: Column
) -> DataFrame:
    """Pivot panel values into ``y<year>`` columns, with one row per series that has a value in any of ``years``.

    Deduplication and pivoting share one aggregation, so only one shuffle is needed.
    """
    years = sorted(set(years))
    valid_records = cast_period_to_year(
        observations.filter(in_years(years)), ALL_CHECKS
    )
    year_columns = [
        F.max_by(
            "obs_value", F.when(F.col("time_period") == year, F.col("obs_id"))
        ).alias(f"y{year}")
        for year in years
    ]
    return valid_records.groupBy(*SERIES_KEY).agg(*year_columns, *extra_aggregates)


def wide_panel(observations: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot to one row per series and one column per year, using the labels of the series' latest value."""
    latest_labels = F.max(
        F.struct("time_period", "obs_id", "ref_area_name", "indicator_name")
    ).alias("latest")
    pivoted = values_by_year(observations, years, latest_labels).select(
        "*", "latest.ref_area_name", "latest.indicator_name"
    )
    return pivoted.select(*LABEL_COLUMNS, *map(value_in, years))


def filter_periods(records: DataFrame, periods: Collection[str]) -> DataFrame:
    """Keep records whose period is in ``periods``, which is a list of strings rather than a range."""
    return records.filter(F.col("time_period").isin(list(periods)))


def select_series(
    records: DataFrame,
    *,
    database_id: str | None = None,
    indicators: Collection[str] | DataFrame | None = None,
    areas: Collection[str] | DataFrame | None = None,
) -> DataFrame:
    """Filter records to one database and to the given indicators and areas, each a list of codes or a catalogue.

    Omitted arguments apply no filter. A small indicator catalogue is collected into a list,
    which, unlike a join, allows predicate pushdown and data skipping.
    """
    if (
        isinstance(indicators, DataFrame)
        and (rows := collect_if_small(indicators.select("indicator_id"))) is not None
    ):
        indicators = [row.indicator_id for row in rows]
    selected = (
        records
        if database_id is None
        else records.filter(F.col("database_id") == database_id)
    )
    for column, allowed_codes in (("indicator_id", indicators), ("ref_area", areas)):
        if isinstance(allowed_codes, DataFrame):
            selected = selected.join(allowed_codes.select(column), column, "left_semi")
        elif allowed_codes is not None:
            selected = selected.filter(F.col(column).isin(list(allowed_codes)))
    return selected.select(*records.columns)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def require_rows(records: DataFrame) -> DataFrame:
    """Return the DataFrame unchanged, or raise ``DataError`` if it is empty."""
    if records.isEmpty():
        raise DataError("There are no records to analyse.")
    return records


def summarise_observations(observations: DataFrame) -> DataFrame:
    """Return one row with exact counts of rows, indicators, areas, series and missing values, and the year range."""
    year = F.when(is_year(), F.col("time_period").try_cast("long"))
    # Distinct counts multiply the rows they shuffle, so pre-aggregate by series.
    series_stats = observations.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count(finite_or_null("obs_value")).alias("n_values"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
    )
    return series_stats.agg(
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.count_distinct("indicator_id").alias("n_indicators"),
        F.count_distinct("ref_area").alias("n_areas"),
        F.count_if(
            F.col("ref_area").isNotNull() & F.col("indicator_id").isNotNull()
        ).alias("n_series"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.zeroifnull(F.sum(F.col("n_rows") - F.col("n_values"))).alias(
            "n_missing_values"
        ),
    )
