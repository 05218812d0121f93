"""Measure the impact of a shock year on each series relative to a baseline, and whether the series recovered."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.functions.codes import fill_unknown
from panelwright.functions.periods import in_years
from panelwright.functions.values import (
    meets_target,
    best_first_sort_key,
    array_literal,
    finite_or_null,
    mean_ignore_nulls,
    percent_change,
    recovery_flag,
)
from panelwright.operators.catalogue import Polarity, with_polarity
from panelwright.operators.groups import Groups, median_of_ranked
from panelwright.operators.panel import (
    value_in,
    value_for_year,
    values_by_year,
    full_series_window,
)
from panelwright.operators.screening import SERIES_CHECKS, filter_valid_records
from panelwright.schema import LABEL_COLUMNS, SERIES_KEY
from panelwright.storage.workspace import empty_table

IMPACT_MEASURES = [
    "baseline_avg",
    "shock_value",
    "recovery_value",
    "shock_change_pct",
    "recovered",
]
PANEL_IMPACT_SCHEMA = (
    "ref_area string, indicator_id string, baseline_avg double, shock_value double, recovery_value double, "
    "shock_change_pct double, recovered boolean"
)
BASELINE_EPSILON = 1e-9


@dataclass(frozen=True)
class Shock:
    """The years used in a shock analysis. ``baseline_years`` is not a range: ``(2015, 2019)`` means two years."""

    baseline_years: tuple[int, ...] = (2018, 2019)
    shock_year: int = 2020
    recovery_year: int = 2023

    @property
    def years(self) -> list[int]:
        return sorted({*self.baseline_years, self.shock_year, self.recovery_year})

    def readings(self) -> list[Column]:
        """Return the baseline, shock and recovery columns to select from the output of ``values_by_year``."""
        return [
            mean_ignore_nulls(*map(value_in, sorted(set(self.baseline_years)))).alias(
                "baseline_avg"
            ),
            value_in(self.shock_year).alias("shock_value"),
            value_in(self.recovery_year).alias("recovery_value"),
        ]

    def baseline_of_panel(self) -> Column:
        """Return an aggregate expression for the baseline mean over the panel rows of a series."""
        return F.avg(
            F.when(
                F.col("time_period").isin(list(self.baseline_years)), F.col("obs_value")
            )
        )


def with_impact(period_values: DataFrame, lower_is_better: Polarity) -> DataFrame:
    """Add ``shock_change_pct`` and ``recovered`` to rows with a baseline, a shock and a recovery value."""
    return with_polarity(period_values, lower_is_better).select(
        *period_values.columns,
        percent_change("shock_value", "baseline_avg").alias("shock_change_pct"),
        recovery_flag("recovery_value", "baseline_avg").alias("recovered"),
    )


def compute_baseline_means(
    observations: DataFrame, baseline_years: tuple[int, ...]
) -> DataFrame:
    """Average the finite values in the baseline years, grouped by area, indicator *and their names*.

    A name change between those years splits the series, and records with a null name are dropped.
    """
    records = observations.filter(in_years(baseline_years)).dropna(subset=LABEL_COLUMNS)
    return records.groupBy(*LABEL_COLUMNS).agg(
        F.avg(finite_or_null("obs_value")).alias("baseline_avg")
    )


def select_period(observations: DataFrame, year: int, output_col: str) -> DataFrame:
    """Select the series key and value (as ``output_col``) of each record in ``year``. Non-finite values become null."""
    records = filter_valid_records(observations.filter(in_years([year])), SERIES_CHECKS)
    return records.select(*SERIES_KEY, finite_or_null("obs_value").alias(output_col))


def join_periods(
    baselines: DataFrame, observations: DataFrame, **years: int
) -> DataFrame:
    """Left join the baselines to each named year's records on the series key. A missing year yields null."""
    series_groups = Groups.measure(
        observations.filter(in_years(years.values())), SERIES_KEY
    )
    period_dfs = [
        select_period(observations, year, output_col)
        for output_col, year in years.items()
    ]
    return series_groups.left_join(baselines, *period_dfs).select(
        *baselines.columns, *years
    )


def shock_impact(
    observations: DataFrame, lower_is_better: Polarity = None, shock: Shock = Shock()
) -> DataFrame:
    """Compute the shock-year percent change and the recovery flag for each series with a baseline.

    This operates on raw records, so duplicates in the shock or recovery year fan out the rows
    of their series. ``compute_panel_impact`` is the same analysis on deduplicated data.
    """
    baselines = compute_baseline_means(observations, shock.baseline_years)
    period_values = join_periods(
        baselines,
        observations,
        shock_value=shock.shock_year,
        recovery_value=shock.recovery_year,
    )
    return with_impact(period_values, lower_is_better).select(
        *LABEL_COLUMNS, *IMPACT_MEASURES
    )


def compute_panel_impact(
    panel: DataFrame, lower_is_better: Polarity = None, shock: Shock = Shock()
) -> DataFrame:
    """Compute the shock impact on a panel, returning exactly one row per series with a baseline."""
    period_values = (
        panel.filter(F.col("time_period").isin(shock.years))
        .groupBy(*SERIES_KEY)
        .agg(
            shock.baseline_of_panel().alias("baseline_avg"),
            value_for_year(shock.shock_year).alias("shock_value"),
            value_for_year(shock.recovery_year).alias("recovery_value"),
        )
    )
    return with_impact(period_values.dropna(subset="baseline_avg"), lower_is_better)


def read_scenarios(scenarios: DataFrame) -> dict[int, Shock]:
    """Collect a table of scenario parameters into ``Shock`` objects keyed by ``scenario_id``."""
    return {
        row.scenario_id: Shock(
            tuple(year for year in row.baseline_years if year is not None),
            row.shock_year,
            row.recovery_year,
        )
        for row in scenarios.collect()
    }


def compute_impact_by_scenario(
    observations: DataFrame,
    scenarios: Mapping[int, Shock],
    lower_is_better: Polarity = None,
) -> DataFrame:
    """Compute the panel's shock impact for all scenarios with a single scan and a single shuffle."""
    if not scenarios:
        return empty_table(
            observations.sparkSession,
            StructType.fromDDL(f"scenario_id bigint, {PANEL_IMPACT_SCHEMA}"),
        )
    years = sorted({year for shock in scenarios.values() for year in shock.years})
    year_to_index = {year: index for index, year in enumerate(years)}
    scenario_rows = [
        {
            "scenario_id": scenario_id,
            "baseline": sorted({year_to_index[year] for year in shock.baseline_years}),
            "shock": year_to_index[shock.shock_year],
            "recovery": year_to_index[shock.recovery_year],
        }
        for scenario_id, shock in scenarios.items()
    ]
    scenario_cols = F.inline(
        array_literal(
            scenario_rows,
            "array<struct<scenario_id long, baseline array<int>, shock int, recovery int>>",
        )
    )
    series = values_by_year(observations, years).select(
        *SERIES_KEY, F.array(*map(value_in, years)).alias("values")
    )
    values = F.col("values")
    baseline_values = F.array_compact(
        F.transform("baseline", lambda index: values[index])
    )
    period_values = series.select("*", scenario_cols).select(
        *SERIES_KEY,
        "scenario_id",
        F.try_divide(
            F.aggregate(baseline_values, F.lit(0.0), lambda acc, x: acc + x),
            F.size(baseline_values),
        ).alias("baseline_avg"),
        values[F.col("shock")].alias("shock_value"),
        values[F.col("recovery")].alias("recovery_value"),
    )
    # Three or more values that cancel can leave a floating-point residue. Treat it as zero to avoid dividing by it.
    baseline = F.when(F.abs("baseline_avg") <= BASELINE_EPSILON, 0.0).otherwise(
        F.col("baseline_avg")
    )
    impact = with_impact(
        period_values.dropna(subset="baseline_avg").withColumn(
            "baseline_avg", baseline
        ),
        lower_is_better,
    )
    return impact.select("scenario_id", *SERIES_KEY, *IMPACT_MEASURES)


def compute_recovery_time(
    panel: DataFrame, lower_is_better: Polarity = None, shock: Shock = Shock()
) -> DataFrame:
    """Compute the trough, recovery year and relapse flag for each series worse than its baseline in the shock year."""
    year = F.col("time_period")
    is_worse = F.col("worse")
    recovery_year = F.col("recovery_year")
    filtered_panel = panel.filter(
        (year >= shock.shock_year) | year.isin(list(shock.baseline_years))
    )
    post_shock = (
        with_polarity(filtered_panel, lower_is_better)
        .withColumn(
            "baseline_avg", shock.baseline_of_panel().over(full_series_window())
        )
        .filter(year >= shock.shock_year)
        .withColumn("worse", ~meets_target("obs_value", "baseline_avg"))
        .withColumn(
            "recovery_year", F.min(F.when(~is_worse, year)).over(full_series_window())
        )
    )
    is_pre_recovery = recovery_year.isNull() | (year < recovery_year)
    trough_sort_key = F.struct(
        (-best_first_sort_key("obs_value")).alias("goodness"), year, F.col("obs_value")
    )
    series_summary = post_shock.groupBy(*SERIES_KEY).agg(
        F.bool_or(is_worse & (year == shock.shock_year)).alias("hit"),
        F.max("baseline_avg").alias("baseline_avg"),
        F.min(F.when(is_pre_recovery, trough_sort_key)).alias("trough"),
        F.max(recovery_year).alias("recovery_year"),
        F.bool_or(is_worse & ~is_pre_recovery).alias("relapsed"),
    )
    return series_summary.filter("hit").select(
        *SERIES_KEY,
        "baseline_avg",
        F.col("trough.time_period").alias("trough_year"),
        F.col("trough.obs_value").alias("trough_value"),
        "recovery_year",
        "relapsed",
    )


def summarise_by_group(
    observations: DataFrame,
    areas: DataFrame,
    lower_is_better: Polarity = None,
    shock: Shock = Shock(),
) -> DataFrame:
    """Compute the exact median shock and the recovery count per indicator: by region, by income group and overall."""
    period_values = values_by_year(observations, shock.years).select(
        *SERIES_KEY, *shock.readings()
    )
    valid_series = period_values.filter(
        (F.col("baseline_avg") != 0) & F.col("shock_value").isNotNull()
    )
    groupings = {
        "region": fill_unknown("macro_region"),
        "income": fill_unknown("income_group"),
        "all": F.lit("all"),
    }
    memberships = [
        F.struct(F.lit(kind).alias("group_kind"), name.alias("group_name"))
        for kind, name in groupings.items()
    ]
    group_members = (
        with_impact(valid_series, lower_is_better)
        .join(
            areas.select("ref_area", "macro_region", "income_group"), "ref_area", "left"
        )
        .select(
            "indicator_id",
            "shock_change_pct",
            "recovered",
            F.inline(F.array(*memberships)),
        )
    )
    indicator_groups = Groups.measure(
        observations.filter(in_years(shock.years)), ["indicator_id"]
    )
    groups = indicator_groups.subdivided("group_kind", "group_name")
    return (
        groups.rank(group_members, "shock_change_pct")
        .groupBy(*groups.keys)
        .agg(
            F.count("*").alias("n_series"),
            F.count_if("recovered").alias("n_recovered"),
            median_of_ranked("shock_change_pct").alias("median_shock_pct"),
        )
    )
