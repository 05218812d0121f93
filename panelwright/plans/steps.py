"""Intermediate tables from ingestion and the three core analyses, for debugging unexpected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions import values
from panelwright.jobs import results
from panelwright.operators import growth, panel, ranking, screening, shock
from panelwright.operators.catalogue import with_polarity
from panelwright.operators.shock import Shock
from panelwright.plans.settings import Settings
from panelwright.schema import PANEL_KEY
from panelwright.sources import responses
from panelwright.sources.tables import Tables

_TRACED = ["obs_id", *PANEL_KEY, "obs_value"]


def _select_observation_values(tables: Tables) -> DataFrame:
    """Select each observation's ID, panel key and value, replacing NaN with null."""
    return tables.observations.withColumn(
        "obs_value", values.nan_to_null("obs_value")
    ).select(*_TRACED)


def unwrap_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten accepted responses into records with string columns named after the API keys. Missing fields are null."""
    raw_df = responses.explode_records(
        responses.parse_responses(Tables(spark, data_dir).api_responses)
    )
    string_fields = responses.fields_as_strings(F.col("record"))
    return raw_df.select(
        "response_id",
        "record_no",
        *(column.alias(key.lower()) for key, column in string_fields.items()),
    )


def normalise_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise valid records from accepted responses to the nine record columns, before period filtering."""
    return responses.ingest_each_response(Tables(spark, data_dir).api_responses).records


def cast_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched record's raw value and parsed numeric value."""
    return responses.extract_raw_values(Tables(spark, data_dir).api_responses)


def filter_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter observations to the periods 2018 to 2023."""
    return panel.filter_periods(
        _select_observation_values(Tables(spark, data_dir)), Settings(spark).periods
    )


def cast_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep observations whose period is a year and cast it to an integer."""
    return screening.cast_period_to_year(
        _select_observation_values(Tables(spark, data_dir))
    )


def set_aside_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations excluded from the panel, each with its first rejection reason."""
    return screening.set_aside(_select_observation_values(Tables(spark, data_dir)))


def require_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations that are valid for every analysis, raising an error if there are none."""
    return panel.require_rows(
        screening.filter_valid_records(
            _select_observation_values(Tables(spark, data_dir))
        )
    )


def polarity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the indicator's ``lower_is_better`` flag to each observation."""
    tables = Tables(spark, data_dir)
    return with_polarity(_select_observation_values(tables), tables.indicators)


def previous_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous value in the series to each observation."""
    return growth.with_previous_value(
        _select_observation_values(Tables(spark, data_dir)), arrival=["obs_id"]
    )


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each observation's growth rate within its series, or null where undefined."""
    return growth.with_growth(previous_value(spark, data_dir))


def drop_undefined_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null growth rates with their observation IDs."""
    return growth.drop_undefined_growth(percent_change(spark, data_dir))


def baseline_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 2018-2019 mean, grouped by series key, area name and indicator name."""
    return shock.compute_baseline_means(
        Tables(spark, data_dir).observations, Shock().baseline_years
    )


def period_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select all shock-year values with their series keys."""
    return shock.select_period(
        Tables(spark, data_dir).observations, Shock().shock_year, "shock_value"
    )


def join_shock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each baseline to all shock-year values of its series."""
    observations_df = Tables(spark, data_dir).observations
    return shock.join_periods(
        baseline_mean(spark, data_dir), observations_df, shock_value=Shock().shock_year
    )


def join_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each baseline to all recovery-year values of its series."""
    observations_df = Tables(spark, data_dir).observations
    return shock.join_periods(
        baseline_mean(spark, data_dir),
        observations_df,
        recovery_value=Shock().recovery_year,
    )


def recovery_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add indicator polarity and the resulting ``recovered`` flag to each pair of baseline and recovery values."""
    recovery_df = with_polarity(
        join_recovery(spark, data_dir), Tables(spark, data_dir).indicators
    )
    return recovery_df.withColumn(
        "recovered", values.recovery_flag("recovery_value", "baseline_avg")
    )


def rank_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank observations by descending value, ignoring indicator polarity."""
    return ranking.rank_records(
        _select_observation_values(Tables(spark, data_dir))
    ).select(*_TRACED, "rank")


def rank_by_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank observations from best to worst and include the polarity used."""
    tables = Tables(spark, data_dir)
    return ranking.rank_records(
        _select_observation_values(tables), tables.indicators
    ).select(*_TRACED, "lower_is_better", "rank")


def section_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the minimum and maximum value per indicator and year to each observation."""
    return ranking.with_section_bounds(
        _select_observation_values(Tables(spark, data_dir))
    )


def minmax_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's min-max score (0 to 100) and the bounds used to scale it."""
    score = values.minmax_score("obs_value", "group_min", "group_max")
    return section_bounds(spark, data_dir).withColumn("normalised_score", score)


def result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each of the three analyses would export."""
    tables = Tables(spark, data_dir)
    return results.count_rows(
        results.analyse(tables.observations, ["obs_id"], tables.indicators)
    )
