"""Predict whether a series recovers, using only features available up to the shock year."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.values import (
    meets_target,
    best_first_sort_key,
    symmetric_change,
)
from panelwright.operators.catalogue import Polarity, with_polarity
from panelwright.operators.panel import (
    series_median,
    value_for_year,
    previous_year_value,
)
from panelwright.operators.shock import Shock
from panelwright.schema import SERIES_KEY
from panelwright.storage.workspace import materialise

INDICATOR_SLOTS = 4096
L2_PENALTY = 0.01
MAX_ITERATIONS = 30
TOLERANCE = 1e-4
# Symmetric changes are scaled linearly up to about this size, and logarithmically beyond it.
TYPICAL_CHANGE = 0.005

_NUMERIC_FEATURES = [
    "shock_gain",
    "usual_gain",
    "last_gain",
    "unmoved",
    "lower_is_better",
]


def _gain_feature(change: Column | str) -> Column:
    """Convert a symmetric change to an asinh-scaled feature: positive for an improvement, zero if null."""
    return F.asinh(F.zeroifnull(-best_first_sort_key(change)) / TYPICAL_CHANGE)


def _build_examples(
    panel: DataFrame, lower_is_better: Polarity, shock: Shock
) -> DataFrame:
    """Build the features up to the shock year and the label for each series with a baseline and a shock value."""
    year = F.col("time_period")
    change = F.col("change")
    series = (
        panel.filter((year <= shock.shock_year) | (year == shock.recovery_year))
        .withColumn("prev_value", previous_year_value("obs_value"))
        .withColumn("change", symmetric_change("obs_value", "prev_value"))
        .groupBy(*SERIES_KEY)
        .agg(
            shock.baseline_of_panel().alias("baseline_avg"),
            value_for_year(shock.shock_year).alias("shock_value"),
            value_for_year(shock.recovery_year).alias("recovery_value"),
            series_median(F.when(year < shock.shock_year, change)).alias(
                "usual_change"
            ),
            F.max(F.when(year == shock.shock_year - 1, change)).alias("last_change"),
        )
        .dropna(subset=["baseline_avg", "shock_value"])
    )
    return with_polarity(series, lower_is_better).select(
        *SERIES_KEY,
        _gain_feature(symmetric_change("shock_value", "baseline_avg")).alias(
            "shock_gain"
        ),
        _gain_feature("usual_change").alias("usual_gain"),
        _gain_feature("last_change").alias("last_gain"),
        (F.col("shock_value") == F.col("baseline_avg")).alias("unmoved"),
        "lower_is_better",
        # Slots start at 1, because OneHotEncoder rejects an all-zero column.
        (1 + F.pmod(F.hash("indicator_id"), F.lit(INDICATOR_SLOTS))).alias(
            "indicator_slot"
        ),
        meets_target("recovery_value", "baseline_avg").alias("recovered"),
    )


def _fit_logistic_regression(training: DataFrame) -> Column:
    """Fit the regression and return its predicted probability as a native column expression.

    This scores without UDFs, and avoids serialising the fitted model, which references the session, into tasks.
    """
    encoder = OneHotEncoder(
        inputCol="indicator_slot", outputCol="indicator", dropLast=False
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "indicator"], outputCol="features"
    )
    regression = LogisticRegression(
        regParam=L2_PENALTY, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    model = Pipeline(stages=[encoder, assembler, regression]).fit(training).stages[-1]

    weights = model.coefficients.toArray().tolist()
    indicator_weights = F.from_json(
        F.lit(json.dumps(weights[len(_NUMERIC_FEATURES) :])), "array<double>"
    )
    offset = model.intercept + F.zeroifnull(F.get(indicator_weights, "indicator_slot"))
    log_odds = sum(
        (
            F.col(name).cast("double") * weight
            for name, weight in zip(_NUMERIC_FEATURES, weights)
        ),
        offset,
    )
    return 1 / (1 + F.exp(-log_odds))


def recovery_probabilities(
    panel: DataFrame,
    training_areas: DataFrame,
    lower_is_better: Polarity = None,
    shock: Shock = Shock(),
) -> DataFrame:
    """Fit a logistic regression on the series of ``training_areas`` and score those of all other areas.

    ``recovered`` is the actual outcome, null if the recovery year has no value. If the training set
    does not contain both classes, every series gets the Laplace-smoothed training recovery rate.
    """
    training_flags = training_areas.select("ref_area", F.lit(True).alias("trains"))
    examples = materialise(
        _build_examples(panel, lower_is_better, shock).join(
            training_flags, "ref_area", "left"
        )
    )
    training = examples.filter("trains AND recovered IS NOT NULL").withColumn(
        "label", F.col("recovered").cast("double")
    )
    holdout = examples.filter("trains IS NULL")

    n_examples, n_recovered = training.agg(
        F.count("*"), F.count_if("recovered")
    ).first()
    has_both_classes = 0 < n_recovered < n_examples
    probability = (
        _fit_logistic_regression(training)
        if has_both_classes
        else F.lit((n_recovered + 1) / (n_examples + 2))
    )
    return holdout.select(
        *SERIES_KEY, probability.alias("recovery_probability"), "recovered"
    )
