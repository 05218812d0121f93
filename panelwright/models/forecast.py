"""Forecast each series one year ahead and compare the errors with a naive last-value baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.periods import in_years
from panelwright.functions.values import clamp, finite_or_null, symmetric_change
from panelwright.operators.groups import Groups, median_of_ranked
from panelwright.operators.panel import (
    series_median,
    value_for_year,
    previous_year_value,
)
from panelwright.schema import SERIES_KEY

# Weight of the indicator-level prior, as an equivalent number of yearly changes observed in the series.
PRIOR_WEIGHT = 2.0
# A symmetric change of 1/3 doubles or halves a value.
MAX_DRIFT = 1 / 3


def forecast(
    panel: DataFrame, year: int, *, sized_by: DataFrame | None = None
) -> DataFrame:
    """Forecast ``year`` for each series with a value in the previous year, using only earlier data.

    Each series is extrapolated by its median yearly change, which is robust to shocks and unit errors.
    That drift is shrunk toward the median across the indicator's series, more strongly for shorter histories.
    """
    past_change = F.when(F.col("time_period") < year, F.col("change"))
    series_df = (
        panel.filter(F.col("time_period") <= year)
        .withColumn("prev_value", previous_year_value("obs_value"))
        .withColumn("change", symmetric_change("obs_value", "prev_value"))
        .groupBy(*SERIES_KEY)
        .agg(
            value_for_year(year - 1).alias("prev_value"),
            value_for_year(year).alias("actual_value"),
            F.count(past_change).alias("n_changes"),
            F.zeroifnull(series_median(past_change)).alias("own_drift"),
        )
        .dropna(subset="prev_value")
    )
    sizing_df = (sized_by or panel).filter(in_years([year - 1]))
    with_prior_df = Groups.measure(sizing_df, ["indicator_id"]).attach_median(
        series_df, "own_drift", "typical_drift"
    )

    n_changes = F.col("n_changes")
    prev_value = F.col("prev_value")
    shrunk_drift = (
        n_changes * F.col("own_drift") + PRIOR_WEIGHT * F.col("typical_drift")
    ) / (n_changes + PRIOR_WEIGHT)
    magnitude_drift = F.signum(prev_value) * clamp(shrunk_drift, MAX_DRIFT)
    prediction = F.coalesce(
        finite_or_null(prev_value * (1 + magnitude_drift) / (1 - magnitude_drift)),
        prev_value,
    )
    return with_prior_df.select(
        *SERIES_KEY, prev_value, prediction.alias("forecast_value"), "actual_value"
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the exact median symmetric error of the forecast and the last-value baseline for each indicator."""
    prediction_cols = {
        "forecast_error": "forecast_value",
        "last_value_error": "prev_value",
    }
    with_actuals_df = forecasts.dropna(subset="actual_value")
    error_exprs = {
        name: F.abs(symmetric_change(prediction_col, "actual_value"))
        for name, prediction_col in prediction_cols.items()
    }
    errors_df = with_actuals_df.withColumns(error_exprs).unpivot(
        "indicator_id", list(prediction_cols), "measure", "error"
    )
    groups = Groups.measure(with_actuals_df, ["indicator_id"]).subdivided("measure")
    medians_df = (
        groups.rank(errors_df, "error")
        .groupBy(*groups.keys)
        .agg(F.count("*").alias("n_tested"), median_of_ranked("error").alias("median"))
    )
    return medians_df.groupBy("indicator_id", "n_tested").agg(
        *(
            F.max(F.when(F.col("measure") == name, F.col("median"))).alias(name)
            for name in prediction_cols
        )
    )
