"""Time series trend analyses and aggregations across series or areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators import panel, regions, series
from panelwright.operators.shock import Shock
from panelwright.plans.settings import Settings
from panelwright.sources.tables import Tables


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of missing years within each series, with the values before and after each gap."""
    return series.find_gaps(Tables(spark, data_dir).panel_by_series)


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate gaps in each series and forward-fill the last value through 2023."""
    return series.fill_gaps(
        Tables(spark, data_dir).panel_by_series, Settings(spark).latest_year
    )


def rebased_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each series so that its 2018-2019 mean equals 100."""
    return series.rebased_index(Tables(spark, data_dir).panel_by_series)


def rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-year moving average and growth volatility of each series."""
    return series.rolling_trend(Tables(spark, data_dir).panel_by_series)


def improvement_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series into streaks of consecutive improving, worsening or unchanged values."""
    tables = Tables(spark, data_dir)
    return series.improvement_streaks(tables.panel_by_series, tables.indicators)


def trend_counterfactual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare values from 2020 onwards with each series' pre-2020 linear trend."""
    return series.trend_counterfactual(
        Tables(spark, data_dir).panel_by_series, Shock().shock_year
    )


def series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year and size of the best-fitting level shift in each series."""
    return series.detect_level_breaks(Tables(spark, data_dir).panel_by_series)


def growth_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate beta convergence per indicator: whether areas with lower starting values grow faster."""
    return series.growth_convergence(Tables(spark, data_dir).panel_by_series)


def wide_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the panel for spreadsheets, with one row per series and one column per year from 2018 to 2023."""
    return panel.wide_panel(Tables(spark, data_dir).observations, Settings(spark).years)


def _select_indicators(tables: Tables, indicators: list[str] | DataFrame) -> DataFrame:
    return panel.select_series(tables.panel, indicators=indicators)


def per_resident_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additive indicator values per 1,000 residents."""
    tables = Tables(spark, data_dir)
    settings = Settings(spark)
    additive_df = tables.indicators.filter(
        F.col("additive") & (F.col("indicator_id") != settings.headcount_id)
    )
    return regions.compute_per_resident_values(
        _select_indicators(tables, additive_df),
        _select_indicators(tables, [settings.headcount_id]),
    )


def weighted_region_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute population-weighted regional averages of non-additive indicators."""
    tables = Tables(spark, data_dir)
    settings = Settings(spark)
    non_additive_df = tables.indicators.filter("NOT additive")
    return regions.compute_weighted_averages(
        _select_indicators(tables, non_additive_df),
        _select_indicators(tables, [settings.headcount_id]),
        tables.areas,
    )


def area_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up additive indicators from leaf areas, returning each ancestor's total and its own reported value."""
    tables = Tables(spark, data_dir)
    return regions.roll_up_hierarchy(
        _select_indicators(tables, tables.indicators.filter("additive")), tables.areas
    )
