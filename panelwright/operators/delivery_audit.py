"""Audits of delivered data: request outcomes, run validation and record profiling."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.documents import json_type
from panelwright.functions.periods import is_year
from panelwright.functions.values import RELATIVE_TOLERANCE
from panelwright.operators.screening import ALL_CHECKS, cast_period_to_year
from panelwright.schema import PANEL_KEY
from panelwright.sources.record_files import file_records
from panelwright.sources.responses import (
    PERIOD_ONLY_SCHEMA,
    explode_records,
    get_final_attempts,
    in_periods,
    parse_responses,
    raw_period,
    raw_string,
    raw_value,
    build_record_schema,
)
from panelwright.sources.service import RetryPolicy
from panelwright.storage.workspace import materialise


def _n_records() -> Column:
    return F.array_size("records").cast("long")


def _first_matching_verdict(conditions: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(condition, verdict) for verdict, condition in conditions.items()),
        F.lit("ok"),
    )


def retry_outcomes(
    responses: DataFrame, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return the outcome, attempt count and total backoff of each logged request under a retry policy."""
    n_attempts = F.col("attempt_no").cast("long")
    return get_final_attempts(responses, policy, PERIOD_ONLY_SCHEMA).select(
        "request_id",
        "response_id",
        "indicator_id",
        "outcome",
        n_attempts.alias("n_attempts"),
        policy.total_wait(n_attempts).alias("backoff_seconds"),
        _n_records().alias("n_records"),
    )


def get_online_run_verdicts(
    responses: DataFrame, periods: Collection[str], policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return the first reason each logged run would have failed in strict mode, or ``ok``."""
    record = F.col("record")
    record_schema = build_record_schema(["INDICATOR", "TIME_PERIOD", "OBS_VALUE"])
    final_attempts = get_final_attempts(
        responses, policy, record_schema, request=("run_id", "request_id")
    )
    records = explode_records(final_attempts, keep_empty=True).withColumn(
        "kept", in_periods(record, periods)
    )
    verdict = _first_matching_verdict(
        {
            "fetch_failed": F.bool_or(
                F.col("outcome").isin("exhausted", "interrupted")
            ),
            "bad_shape": F.bool_or(F.col("outcome") == "bad_shape"),
            "bad_value": F.bool_or(
                record["OBS_VALUE"].isNotNull() & raw_value(record).isNull()
            ),
            "empty": F.count_if("kept") == 0,
            "no_indicator": F.bool_or(
                F.col("kept") & F.is_variant_null(record["INDICATOR"])
            ),
        }
    )
    runs = records.groupBy("run_id").agg(
        verdict.alias("verdict"),
        F.count_if(F.zeroifnull("record_no") == 0).alias("n_requests"),
        F.count_if("kept").alias("n_kept"),
    )
    return runs.withColumn("n_kept", F.when(F.col("verdict") == "ok", F.col("n_kept")))


def offline_run_verdicts(files: DataFrame) -> DataFrame:
    """Return the first reason each record file would fail in strict mode, and the record that causes it."""
    checks = {
        "bad_period": is_year(),
        "bad_value": F.col("obs_value").isNotNull(),
        "no_indicator": F.col("indicator_id").isNotNull(),
    }
    first_failures = [
        F.min(F.when(is_valid, None).otherwise(F.col("record_no"))).alias(name)
        for name, is_valid in checks.items()
    ]
    n_records = F.count("record_no").alias("n_records")
    file_stats = (
        file_records(files).groupBy("file_id", "reason").agg(n_records, *first_failures)
    )
    content_verdict = _first_matching_verdict(
        {"empty": F.col("n_records") == 0}
        | {name: F.col(name).isNotNull() for name in checks}
    )
    return file_stats.select(
        "file_id",
        F.coalesce("reason", content_verdict).alias("verdict"),
        F.when(F.col("reason").isNull(), F.col("n_records")).alias("n_records"),
        F.coalesce(*checks).alias("first_bad_record"),
    )


def count_received_records(responses: DataFrame, periods: Collection[str]) -> DataFrame:
    """Count attempts, accepted responses and records (before and after the period filter) per requested indicator."""
    n_in_periods = F.array_size(
        F.filter("records", lambda record: in_periods(record, periods))
    )
    return (
        parse_responses(responses, PERIOD_ONLY_SCHEMA)
        .groupBy("indicator_id")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count(_n_records()).alias("n_accepted"),
            F.zeroifnull(F.sum(_n_records())).alias("n_received"),
            F.zeroifnull(F.sum(n_in_periods)).alias("n_in_periods"),
        )
    )


def truncated_responses(responses: DataFrame) -> DataFrame:
    """Find responses whose received and declared record counts differ. This matters as the service does not paginate."""
    with_counts = parse_responses(responses, PERIOD_ONLY_SCHEMA).withColumn(
        "n_received", _n_records()
    )
    n_missing = F.col("n_declared") - F.col("n_received")
    return with_counts.filter(n_missing != 0).select(
        "response_id",
        "request_id",
        "indicator_id",
        "n_declared",
        "n_received",
        n_missing.alias("n_lacking"),
    )


def pending_refetches(responses: DataFrame) -> DataFrame:
    """Return the requested series that never got a complete response. A restart only needs to refetch these."""
    is_complete = F.coalesce(_n_records() >= F.zeroifnull("n_declared"), F.lit(False))
    requested = (
        parse_responses(responses, PERIOD_ONLY_SCHEMA)
        .withColumn("complete", is_complete)
        .withColumn(
            "ref_area", F.explode(F.array_distinct(F.array_compact("ref_areas")))
        )
    )
    series = requested.groupBy("database_id", "indicator_id", "ref_area").agg(
        F.bool_or("complete").alias("answered"),
        F.count("*").alias("n_attempts"),
        F.max("requested_at").alias("last_requested_at"),
    )
    return series.filter(~F.col("answered")).drop("answered")


def profile_fields(responses: DataFrame) -> DataFrame:
    """Report how often and when each field was seen with each JSON type, to reveal new, missing and retyped fields."""
    records = explode_records(parse_responses(responses, "map<string, variant>"))
    names = F.map_keys("record")
    names_if_duplicated = F.when(
        F.array_size(F.array_distinct(names)) < F.array_size(names), names
    )
    fields = records.withColumn("names", names_if_duplicated).select(
        "requested_at",
        "names",
        F.posexplode_outer("record").alias("position", "field_name", "member"),
    )
    later_names = F.slice("names", F.col("position") + 2, F.array_size("names"))
    is_overridden = F.array_contains(later_names, F.col("field_name"))
    field_stats = materialise(
        fields.withColumn(
            "json_type",
            F.when(is_overridden, None).otherwise(json_type(F.col("member"))),
        )
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.zeroifnull("position") == 0).alias("n_records_opened"),
            F.min("requested_at").alias("first_seen"),
            F.max("requested_at").alias("last_seen"),
        )
    )
    share_pct = (
        F.col("n_records")
        / field_stats.select(F.sum("n_records_opened")).scalar()
        * 100
    )
    return field_stats.dropna(subset="json_type").select(
        "field_name",
        "json_type",
        "n_records",
        share_pct.alias("share_pct"),
        "first_seen",
        "last_seen",
    )


def reconcile(responses: DataFrame, panel: DataFrame) -> DataFrame:
    """Return the latest fetched values that are missing from a stored panel (``new``) or differ from it (``changed``)."""
    record = F.col("record")
    record_schema = build_record_schema(
        ["REF_AREA", "INDICATOR", "TIME_PERIOD", "OBS_VALUE"]
    )
    records = explode_records(parse_responses(responses, record_schema)).select(
        F.struct("response_id", "record_no").alias("arrival"),
        raw_string(record["REF_AREA"]).alias("ref_area"),
        raw_string(record["INDICATOR"]).alias("indicator_id"),
        raw_period(record).alias("time_period"),
        raw_value(record).alias("obs_value"),
    )
    latest = (
        cast_period_to_year(records, ALL_CHECKS)
        .groupBy(*PANEL_KEY)
        .agg(F.max_by("obs_value", "arrival").alias("fetched_value"))
    )
    fetched = F.col("fetched_value")
    stored = F.col("stored_value")
    is_changed = F.abs(fetched - stored) > RELATIVE_TOLERANCE * F.greatest(
        F.abs(fetched), F.abs(stored)
    )
    finding = (
        F.when(stored.isNull(), "new").when(is_changed, "changed").alias("finding")
    )
    joined = latest.join(
        panel.select(*PANEL_KEY, F.col("obs_value").alias("stored_value")),
        PANEL_KEY,
        "left",
    )
    return joined.select(*PANEL_KEY, finding, fetched, stored).dropna(subset="finding")
