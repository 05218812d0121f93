"""Time series analyses of a panel. Each needs one shuffle on the series key, shared by all its window functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.values import best_first_sort_key
from panelwright.operators.catalogue import Polarity, with_polarity
from panelwright.operators.growth import with_yearly_growth
from panelwright.operators.panel import (
    series_window,
    full_series_window,
    previous_year_value,
)
from panelwright.operators.shock import Shock
from panelwright.schema import PANEL_KEY, SERIES_KEY

FIT_TOLERANCE = 1e-9


def _with_next_value(panel: DataFrame) -> DataFrame:
    window = series_window()
    return panel.withColumns(
        {
            "next_year": F.lead("time_period").over(window),
            "next_value": F.lead("obs_value").over(window),
        }
    )


def find_gaps(panel: DataFrame) -> DataFrame:
    """Find the ranges of missing years within each series, where a growth rate would span more than one year."""
    gap_lengths = _with_next_value(panel).withColumn(
        "n_years", F.col("next_year") - F.col("time_period") - 1
    )
    return gap_lengths.filter(F.col("n_years") > 0).select(
        *SERIES_KEY,
        (F.col("time_period") + 1).alias("gap_start"),
        (F.col("next_year") - 1).alias("gap_end"),
        "n_years",
        F.col("obs_value").alias("value_before"),
        F.col("next_value").alias("value_after"),
    )


def fill_gaps(panel: DataFrame, through_year: int | None = None) -> DataFrame:
    """Linearly interpolate the missing years of each series, and forward-fill to ``through_year`` if given."""
    observed_year = F.col("time_period")
    next_year = F.col("next_year")
    year = F.col("year")
    value = F.col("obs_value")
    is_observed = year == observed_year
    fill_end_year = F.coalesce(
        next_year - 1, F.greatest(observed_year, F.lit(through_year))
    )
    interpolated = value + (F.col("next_value") - value) * (year - observed_year) / (
        next_year - observed_year
    )
    fill_kind = (
        F.when(is_observed, "observed")
        .when(next_year.isNull(), "carried")
        .otherwise("interpolated")
    )
    return (
        _with_next_value(panel)
        .withColumn("year", F.explode(F.sequence(observed_year, fill_end_year)))
        .select(
            *SERIES_KEY,
            year.alias("time_period"),
            F.when(is_observed | next_year.isNull(), value)
            .otherwise(interpolated)
            .alias("filled_value"),
            fill_kind.alias("fill_kind"),
        )
    )


def rebased_index(panel: DataFrame, shock: Shock = Shock()) -> DataFrame:
    """Rebase each series with a positive baseline to a unitless index (baseline = 100)."""
    with_baseline = panel.withColumn(
        "baseline_avg", shock.baseline_of_panel().over(full_series_window())
    )
    index = (F.col("obs_value") / F.col("baseline_avg") * 100).alias("index_value")
    return with_baseline.filter(F.col("baseline_avg") > 0).select(
        *PANEL_KEY, "obs_value", "baseline_avg", index
    )


def rolling_trend(panel: DataFrame, span_years: int = 5) -> DataFrame:
    """Compute the moving average and yearly growth volatility over a calendar-year range, which gaps don't widen."""
    rolling_window = series_window().rangeBetween(1 - span_years, 0)
    return with_yearly_growth(panel).select(
        *PANEL_KEY,
        F.count("*").over(rolling_window).alias("n_values"),
        F.avg("obs_value").over(rolling_window).alias("moving_avg"),
        F.count("growth_rate_pct").over(rolling_window).alias("n_growths"),
        F.stddev_samp("growth_rate_pct")
        .over(rolling_window)
        .alias("growth_volatility"),
    )


def improvement_streaks(
    panel: DataFrame, lower_is_better: Polarity = None
) -> DataFrame:
    """Split each series into streaks of consecutive ``better``, ``worse`` or ``flat`` years. A gap ends a streak."""
    current = best_first_sort_key("obs_value")
    previous = best_first_sort_key("prev_value")
    direction = (
        F.when(current < previous, "better")
        .when(current > previous, "worse")
        .when(current == previous, "flat")
    )
    is_streak_start = ~F.col("direction").eqNullSafe(
        F.lag("direction").over(series_window())
    )
    yearly_changes = (
        with_polarity(panel, lower_is_better)
        .withColumn("prev_value", previous_year_value("obs_value"))
        .withColumn("direction", direction)
        .withColumn("opened_in", F.when(is_streak_start, F.col("time_period") - 1))
        .withColumn("start_year", F.max("opened_in").over(series_window()))
        .dropna(subset="direction")
    )
    streaks = yearly_changes.groupBy(*SERIES_KEY, "start_year", "direction").agg(
        F.max("time_period").alias("end_year"),
        F.count("*").alias("n_steps"),
        F.min_by("prev_value", "time_period").alias("start_value"),
        F.max_by("obs_value", "time_period").alias("end_value"),
    )
    return streaks.select(
        *SERIES_KEY,
        "start_year",
        "end_year",
        "direction",
        "n_steps",
        "start_value",
        "end_value",
    )


def _with_trend(panel: DataFrame, fit_condition: Column) -> DataFrame:
    """Fit a least-squares line to each series, using the rows that match ``fit_condition``.

    Adds ``n_fitted``, ``slope``, ``year_offset`` (from the mean fitted year), ``mean_value`` and ``expected_value``.
    """
    window = full_series_window()
    year = F.col("time_period")
    value = F.when(fit_condition, F.col("obs_value"))
    fitted = panel.withColumns(
        {
            "n_fitted": F.count(value).over(window),
            "slope": F.regr_slope(value, year).over(window),
            "year_offset": year - F.regr_avgx(value, year).over(window),
            "mean_value": F.avg(value).over(window),
        }
    )
    return fitted.withColumn(
        "expected_value", F.col("mean_value") + F.col("slope") * F.col("year_offset")
    )


def trend_counterfactual(
    panel: DataFrame, shock_year: int, min_values: int = 5
) -> DataFrame:
    """Compare the values from the shock year onward with the extrapolated pre-shock linear trend."""
    is_pre_shock = F.col("time_period") < shock_year
    gap = (F.col("obs_value") - F.col("expected_value")).alias("gap_to_trend")
    post_shock = _with_trend(panel, is_pre_shock).filter(
        ~is_pre_shock & (F.col("n_fitted") >= min_values)
    )
    return post_shock.select(
        *PANEL_KEY, "n_fitted", "slope", "obs_value", "expected_value", gap
    )


def detect_level_breaks(
    panel: DataFrame, min_values: int = 10, min_segment_size: int = 3
) -> DataFrame:
    """Find the year of the best-fitting level shift in each series, controlling for a linear trend.

    By the Frisch-Waugh-Lovell theorem, the fit with a step dummy at a given year can be derived from the
    cumulative trend-only residuals before that year. Running sums therefore score every candidate in one pass.
    """
    full_window = full_series_window()
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    value = F.col("obs_value")
    n = F.col("n_fitted")
    n_before = F.col("n_before")
    residual = value - F.col("expected_value")
    centred = value - F.col("mean_value")
    year_offset = F.col("year_offset")
    sums = _with_trend(panel, F.lit(True)).withColumns(
        {
            "varies": F.min(value).over(full_window) < F.max(value).over(full_window),
            "total_squares": F.sum(centred * centred).over(full_window),
            "residual_squares": F.sum(residual * residual).over(full_window),
            "year_squares": F.sum(year_offset * year_offset).over(full_window),
            "n_before": F.count("*").over(preceding_window),
            "residuals_before": F.sum(residual).over(preceding_window),
            "offsets_before": F.sum(year_offset).over(preceding_window),
        }
    )
    candidates = sums.filter(
        F.col("varies")
        & (n >= min_values)
        & n_before.between(min_segment_size, n - min_segment_size)
    )

    step_sum_squares = n_before * (n - n_before) / n - F.pow(
        "offsets_before", 2
    ) / F.col("year_squares")
    shift = -F.col("residuals_before") / step_sum_squares
    break_rss = F.col("residual_squares") + shift * F.col("residuals_before")
    fits = candidates.select(
        *PANEL_KEY,
        shift.alias("level_shift"),
        (1 - F.try_divide(break_rss, F.col("total_squares"))).alias("r_squared"),
    )
    with_best_fit = fits.withColumn("best", F.max("r_squared").over(full_window))
    return (
        with_best_fit.filter(F.col("r_squared") >= F.col("best") - FIT_TOLERANCE)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("time_period").alias("break_year"),
            F.min_by("level_shift", "time_period").alias("level_shift"),
            F.min_by("r_squared", "time_period").alias("r_squared"),
        )
    )


def growth_convergence(panel: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Regress yearly log growth on the lagged log level per indicator. A negative slope indicates beta convergence."""
    value = F.col("obs_value")
    prev_value = F.col("prev_value")
    pairs = panel.withColumn("prev_value", previous_year_value("obs_value")).filter(
        (value > 0) & (prev_value > 0)
    )
    log_pairs = pairs.select(
        "indicator_id",
        prev_value,
        F.ln(prev_value).alias("x"),
        F.ln(value / prev_value).alias("y"),
    )
    moments = log_pairs.groupBy("indicator_id").agg(
        F.count("*").alias("n_pairs"),
        (F.min(prev_value) < F.max(prev_value)).alias("varies"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.var_pop("x").alias("var_x"),
        F.var_pop("y").alias("var_y"),
        F.covar_pop("x", "y").alias("covariance"),
    )
    slope = F.try_divide("covariance", "var_x")
    residual_variance = F.greatest(
        F.col("var_y") - slope * F.col("covariance"), F.lit(0.0)
    )
    return moments.filter(F.col("varies") & (F.col("n_pairs") >= min_pairs)).select(
        "indicator_id",
        "n_pairs",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_x")).alias("intercept"),
        F.sqrt(
            F.try_divide(residual_variance, (F.col("n_pairs") - 2) * F.col("var_x"))
        ).alias("slope_std_error"),
    )
