"""Growth, shock and ranking analyses of the stored observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.operators import growth, ranking, shock
from panelwright.operators.panel import latest_values, select_series
from panelwright.sources.tables import Tables


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's percent change from the previous one in its series."""
    return growth.growth_rates(Tables(spark, data_dir).observations, arrival=["obs_id"])


def compound_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the compound annual growth rate from each series' first value to its latest."""
    return growth.compound_growth(Tables(spark, data_dir).panel_by_series)


def growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten areas by growth rate for each indicator and year."""
    tables = Tables(spark, data_dir)
    return growth.growth_leaders(tables.panel_by_series, sized_by=tables.observations)


def growth_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find yearly growth rates that are outliers relative to other areas and are likely data errors."""
    tables = Tables(spark, data_dir)
    return growth.growth_anomalies(tables.panel_by_series, sized_by=tables.observations)


def shock_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' 2020 value with its 2018-2019 mean, and flag whether it had recovered in 2023."""
    tables = Tables(spark, data_dir)
    return shock.shock_impact(tables.observations, tables.indicators)


def shock_impact_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shock impact for each stored scenario of baseline, shock and recovery years."""
    tables = Tables(spark, data_dir)
    scenarios = shock.read_scenarios(tables.shock_scenarios)
    return shock.compute_impact_by_scenario(
        tables.observations, scenarios, tables.indicators
    )


def recovery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trough, recovery year and relapse flag for each series worse than its baseline in 2020."""
    tables = Tables(spark, data_dir)
    return shock.compute_recovery_time(tables.panel, tables.indicators)


def shock_summary_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median shock and the recovery count per indicator: by region, by income group and overall."""
    tables = Tables(spark, data_dir)
    return shock.summarise_by_group(
        tables.observations, tables.areas, tables.indicators
    )


def rank_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's rank and 0 to 100 score within its indicator and year."""
    tables = Tables(spark, data_dir)
    return ranking.rank_and_score(tables.observations, tables.indicators)


def _panel_ranks(tables: Tables) -> DataFrame:
    return ranking.panel_ranks(
        tables.panel, tables.indicators, sized_by=tables.observations
    )


def rank_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year rank change for each area and indicator."""
    return ranking.rank_movements(_panel_ranks(Tables(spark, data_dir)))


def quintile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the year-over-year transitions between rank quintiles for each indicator."""
    return ranking.quintile_transitions(_panel_ranks(Tables(spark, data_dir)))


def peer_group_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's rank and score within its income group, along with the group median."""
    tables = Tables(spark, data_dir)
    return ranking.peer_group_ranks(
        tables.panel, tables.areas, tables.indicators, sized_by=tables.observations
    )


def composite_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and rank the mean score across tracked indicators for each area and year."""
    tables = Tables(spark, data_dir)
    tracked = select_series(
        tables.observations, indicators=tables.indicators.filter("tracked")
    )
    return ranking.composite_index(
        latest_values(tracked), tables.indicators, sized_by=tracked
    )


def area_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per area for 2023, with its counts of improved and recovered indicators and its best rank."""
    tables = Tables(spark, data_dir)
    return ranking.area_scorecard(tables.observations, tables.indicators)


def cross_section_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient and top-decile share across areas for each indicator and year."""
    tables = Tables(spark, data_dir)
    return ranking.compute_inequality(tables.panel, sized_by=tables.observations)
