"""Approximate aggregations, statistical models and predictions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from panelwright.models import (
    clubs,
    clusters,
    common_trend,
    components,
    correlations,
    dominance,
    evaluation,
    forecast,
    imputation,
    neighbours,
    recovery,
)
from panelwright.models.profiles import area_profiles, filter_reported_indicators
from panelwright.operators import sketches
from panelwright.operators.catalogue import indicator_ids
from panelwright.plans.settings import Settings
from panelwright.sources.tables import Tables
from panelwright.storage.workspace import materialise, save_table

logger = logging.getLogger(__name__)


def _report_metrics(name: str, metrics_df: DataFrame) -> None:
    """Save a table of evaluation metrics and log every row."""
    saved_df = save_table(metrics_df, Settings(metrics_df.sparkSession).run_path(name))
    for row in saved_df.toLocalIterator() if logger.isEnabledFor(logging.INFO) else ():
        logger.info("%s: %s", name, row.asDict())


def _tracked_profiles(tables: Tables) -> tuple[DataFrame, list[str]]:
    """Return the latest year's area profiles and the IDs of the tracked indicators used as features."""
    year = Settings(tables.spark).latest_year
    tracked_ids = indicator_ids(
        filter_reported_indicators(
            tables.indicators.filter("tracked"), tables.observations, year
        )
    )
    return area_profiles(tables.observations, tracked_ids, year), tracked_ids


def approx_section_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per indicator and year."""
    return sketches.compute_section_quantiles(Tables(spark, data_dir).observations)


def approx_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each panel value's rank to within 1% of its cross-section size, without sorting."""
    tables = Tables(spark, data_dir)
    return sketches.compute_approximate_ranks(tables.panel, tables.indicators)


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a sketch of reporting areas per indicator and year, and estimate distinct counts at four grains."""
    sketches_df = sketches.build_coverage_sketches(Tables(spark, data_dir).observations)
    return sketches.estimate_coverage(
        save_table(sketches_df, Settings(spark).run_path("approx_distinct_coverage"))
    )


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise indicator correlations across areas for each year."""
    tables = Tables(spark, data_dir)
    return correlations.indicator_correlations(
        tables.panel, sized_by=tables.observations
    )


def coverage_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each indicator's common yearly trend, adjusted for changes in area coverage."""
    tables = Tables(spark, data_dir)
    return common_trend.common_trend(tables.panel, sized_by=tables.observations)


def dominance_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign areas to Pareto dominance tiers by output and unemployment for each year."""
    settings = Settings(spark)
    tiers_df = dominance.dominance_tiers(
        Tables(spark, data_dir).observations, settings.output_id, settings.jobless_id
    )
    return tiers_df.withColumnsRenamed(
        {"higher_value": "output_value", "lower_value": "jobless_value"}
    )


def convergence_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas into convergence clubs over each indicator's full history. Some may remain unassigned."""
    return clubs.convergence_clubs(Tables(spark, data_dir).panel)


def similar_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's five nearest neighbours by its 2023 profile of tracked indicators."""
    profiles_df, _ = _tracked_profiles(Tables(spark, data_dir))
    return neighbours.nearest_areas(profiles_df)


def area_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group areas into six clusters by their 2023 profiles of tracked indicators."""
    profiles_df, _ = _tracked_profiles(Tables(spark, data_dir))
    return clusters.cluster_areas(profiles_df)


def principal_component_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a PCA index of the tracked indicators in 2023, oriented to increase with output, and log its weights."""
    index = components.first_principal_component(
        *_tracked_profiles(Tables(spark, data_dir)), Settings(spark).output_id
    )
    for indicator_id, weight in index.weights.items():
        logger.info("Weight of %s: %+.4f", indicator_id, weight)
    return index.scores


def forecast_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' 2023 forecast and actual value, and report median errors per indicator."""
    tables = Tables(spark, data_dir)
    year = Settings(spark).latest_year
    forecasts_df = materialise(
        forecast.forecast(tables.panel_by_series, year, sized_by=tables.observations)
    )
    _report_metrics("forecast_errors", forecast.forecast_errors(forecasts_df))
    return forecasts_df


def recovery_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on tracked areas, predict recovery probabilities for untracked areas' series, and report ROC AUC."""
    tables = Tables(spark, data_dir)
    predictions_df = recovery.recovery_probabilities(
        tables.panel_by_series, tables.areas.filter("tracked"), tables.indicators
    )
    _report_metrics(
        "recovery_accuracy",
        evaluation.area_under_roc(predictions_df, "recovery_probability", "recovered"),
    )
    return predictions_df


def estimate_unreported_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tracked indicators for all areas in 2023 and report Spearman correlations with observed values."""
    tables = Tables(spark, data_dir)
    settings = Settings(spark)
    targets = indicator_ids(tables.indicators.filter("tracked"))
    predictors = indicator_ids(tables.indicators)
    estimates_df = imputation.estimate_values(
        tables.observations, tables.areas, targets, predictors, settings.latest_year
    )
    _report_metrics(
        "estimate_accuracy",
        evaluation.spearman(
            estimates_df, "indicator_id", "estimated_value", "reported_value"
        ),
    )
    return estimates_df
