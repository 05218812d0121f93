"""Period-over-period growth rates and comparisons of growth between areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.values import finite_or_null, percent_change
from panelwright.operators import tasks
from panelwright.operators.groups import Groups
from panelwright.operators.panel import series_window, previous_year_value
from panelwright.operators.screening import (
    SERIES_CHECKS,
    filter_valid_records,
    cast_period_to_year,
)
from panelwright.schema import (
    PANEL_KEY,
    LABEL_COLUMNS,
    PANEL_SCHEMA,
    SECTION_KEY,
    SERIES_KEY,
)

GROWTH_COLUMNS = [
    *LABEL_COLUMNS,
    "time_period",
    "obs_value",
    "prev_value",
    "growth_rate_pct",
]
PANEL_GROWTH_SCHEMA = (
    f"{PANEL_SCHEMA}, prev_year bigint, prev_value double, growth_rate_pct double"
)

# Scale factor and conventional outlier threshold for the Iglewicz and Hoaglin modified z-score.
MAD_TO_Z = 0.6745
OUTLIER_Z = 3.5
MIN_MAD = 1e-9


def with_previous_value(
    observations: DataFrame,
    arrival: Sequence[str] = (),
    *,
    strict: bool = False,
    for_sorting: bool = False,
) -> DataFrame:
    """Add ``prev_value``, the value of the preceding record in the series, regardless of gaps between years.

    Records within a year are ordered by the ``arrival`` columns or, if none are given, by value and
    names, so that results are deterministic. Non-finite values become null. Records without a series
    key are dropped. Records whose period is not a year are also dropped, or raise an error if
    ``strict`` is set. ``screening.set_aside`` lists the dropped records.

    ``for_sorting`` range-partitions by series, so that sorting the result by key needs no second shuffle.
    """
    valid_records = filter_valid_records(
        cast_period_to_year(observations, strict=strict), SERIES_CHECKS
    )
    values = valid_records.withColumn("obs_value", finite_or_null("obs_value"))
    tiebreak_columns = arrival or ("obs_value", "ref_area_name", "indicator_name")
    series_groups = Groups.measure(observations, SERIES_KEY)
    if for_sorting and not series_groups.need_slicing:
        values = tasks.repartition_by_range(values, series_groups.total, *SERIES_KEY)
    else:
        values = series_groups.spread(values)
    return series_groups.lag(
        values, "obs_value", "prev_value", "time_period", *tiebreak_columns, stored=True
    )


def with_growth(df: DataFrame) -> DataFrame:
    """Add ``growth_rate_pct``, the percent change from ``prev_value`` to ``obs_value``, or null if undefined."""
    return df.withColumn("growth_rate_pct", percent_change("obs_value", "prev_value"))


def drop_undefined_growth(df: DataFrame) -> DataFrame:
    """Drop rows without a growth rate. Rows with infinite growth from a zero base are kept."""
    return df.dropna(subset="growth_rate_pct")


def growth_rates(
    observations: DataFrame,
    arrival: Sequence[str] = (),
    *,
    strict: bool = False,
    for_sorting: bool = False,
) -> DataFrame:
    """Compute each record's percent change from the previous record in its series.

    Records for the same year are not deduplicated. A missing value also causes the next record to be dropped.
    See ``with_previous_value`` for the options.
    """
    projected = observations.select(
        *LABEL_COLUMNS, "time_period", "obs_value", *arrival
    )
    lagged = with_previous_value(
        projected, arrival, strict=strict, for_sorting=for_sorting
    )
    return drop_undefined_growth(with_growth(lagged)).select(*GROWTH_COLUMNS)


def panel_growth(panel: DataFrame) -> DataFrame:
    """Compute each panel value's percent change from the previous available year, returned as ``prev_year``."""
    lagged = panel.select(
        *PANEL_KEY,
        "obs_value",
        F.lag("time_period").over(series_window()).alias("prev_year"),
        F.lag("obs_value").over(series_window()).alias("prev_value"),
    )
    return drop_undefined_growth(with_growth(lagged))


def with_yearly_growth(panel: DataFrame) -> DataFrame:
    """Add year-over-year growth, comparable between areas; null unless the prior calendar year's value is positive."""
    lagged = panel.withColumn("prev_value", previous_year_value("obs_value"))
    return with_growth(
        lagged.withColumn(
            "prev_value", F.when(F.col("prev_value") > 0, F.col("prev_value"))
        )
    )


def _yearly_growth(panel: DataFrame) -> DataFrame:
    return drop_undefined_growth(with_yearly_growth(panel)).select(
        *PANEL_KEY, "growth_rate_pct"
    )


def compound_growth(panel: DataFrame) -> DataFrame:
    """Return each series' first and last value and, if both are positive, its compound annual growth rate (CAGR)."""
    endpoints = panel.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_years"),
        F.min("time_period").alias("start_year"),
        F.max("time_period").alias("end_year"),
        F.min_by("obs_value", "time_period").alias("start_value"),
        F.max_by("obs_value", "time_period").alias("end_value"),
    )
    start = F.col("start_value")
    end = F.col("end_value")
    elapsed_years = F.col("end_year") - F.col("start_year")
    cagr_pct = (F.pow(end / start, 1 / elapsed_years) - 1) * 100
    return endpoints.withColumn(
        "annual_growth_pct",
        F.when((elapsed_years > 0) & (start > 0) & (end > 0), cagr_pct),
    )


def growth_leaders(
    panel: DataFrame, places: int = 10, *, sized_by: DataFrame | None = None
) -> DataFrame:
    """Return the areas with the ``highest`` and ``lowest`` growth per indicator and year, including ties."""
    growth = F.col("growth_rate_pct")
    candidates = _yearly_growth(panel).withColumn(
        "board", F.explode(F.lit(["highest", "lowest"]))
    )
    leaderboard_groups = Groups.measure(sized_by or panel, SECTION_KEY).subdivided(
        "board"
    )
    leaders = leaderboard_groups.top(
        candidates,
        F.when(F.col("board") == "highest", -growth).otherwise(growth),
        places,
    )
    return leaders.select(*SECTION_KEY, "board", "ref_area", "rank", growth)


def growth_anomalies(
    panel: DataFrame, threshold: float = OUTLIER_Z, *, sized_by: DataFrame | None = None
) -> DataFrame:
    """Detect year-over-year growth outliers relative to other areas, such as unit errors and spurious zeros.

    The modified z-score uses the median and the median absolute deviation (MAD), because the
    outliers themselves would distort the mean and standard deviation.
    """
    section_groups = Groups.measure(sized_by or panel, SECTION_KEY)
    growth = F.col("growth_rate_pct")
    deviation = growth - F.col("median_growth_pct")
    with_median = section_groups.attach_median(
        _yearly_growth(panel), growth, "median_growth_pct"
    )
    with_mad = section_groups.attach_median(
        with_median, F.abs(deviation), "mad", stored=True
    )
    robust_z = F.when(F.col("mad") >= MIN_MAD, MAD_TO_Z * deviation / F.col("mad"))
    scored = with_mad.select(
        *PANEL_KEY, growth, "median_growth_pct", robust_z.alias("robust_z")
    )
    return scored.filter(F.abs("robust_z") > threshold)
