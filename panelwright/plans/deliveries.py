"""Queries that ingest API responses and record files and audit the deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.values import nan_to_null
from panelwright.operators import delivery_audit
from panelwright.operators.panel import union_batches
from panelwright.plans.settings import Settings
from panelwright.schema import RECORD_COLUMNS
from panelwright.sources.record_files import ingest_files
from panelwright.sources.responses import (
    extract_archived_records,
    ingest_final_responses,
)
from panelwright.sources.service import Service, fetch, simulate_fetch, plan_requests
from panelwright.sources.tables import Tables
from panelwright.storage.workspace import save_table


def fetch_live_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the tracked indicators for the tracked areas from the configured endpoint, and return the stored log."""
    tables = Tables(spark, data_dir)
    settings = Settings(spark)
    service = Service(settings.endpoint)
    requests = plan_requests(
        tables.indicators.filter("tracked"), tables.areas.filter("tracked")
    )
    return save_table(
        fetch(requests, service), settings.run_path("fetch_live_indicators")
    )


def fetch_recorded_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the live fetch using recorded service responses, and return every attempt with its raw body."""
    tables = Tables(spark, data_dir)
    return simulate_fetch(
        tables.indicators.filter("tracked"),
        tables.areas.filter("tracked"),
        tables.service_replies,
    )


def ingest_api_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each request's final response for the configured years, saving both the records and the rejects."""
    settings = Settings(spark)
    ingestion = ingest_final_responses(
        Tables(spark, data_dir).responses_by_request, settings.periods
    )
    return ingestion.save(settings.run_path("ingest_api_panel")).records


def ingest_file_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all readable files, saving both their records and the list of unreadable files."""
    settings = Settings(spark)
    return (
        ingest_files(Tables(spark, data_dir).record_files)
        .save(settings.run_path("ingest_file_panel"))
        .records
    )


def rejected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed requests, records with invalid values and unreadable files, each with its rejection reason."""
    tables = Tables(spark, data_dir)
    settings = Settings(spark)
    api_ingestion = ingest_final_responses(
        tables.responses_by_request, settings.periods
    )
    sources = {"api": api_ingestion, "file": ingest_files(tables.record_files)}
    rejected = (
        _with_origin(origin, source.rejected, source.delivery)
        for origin, source in sources.items()
    )
    return union_batches(*rejected).select("origin", "origin_id", "record_no", "reason")


def normalise_records_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all records from the archived responses, flagging missing values instead of defaulting to zero."""
    return extract_archived_records(Tables(spark, data_dir).api_responses)


def _with_origin(origin: str, records: DataFrame, id_column: str) -> DataFrame:
    return records.withColumnRenamed(id_column, "origin_id").withColumn(
        "origin", F.lit(origin)
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored, API and file records without deduplicating, and tag each with its origin."""
    tables = Tables(spark, data_dir)
    settings = Settings(spark)
    combined = union_batches(
        _with_origin(
            "store",
            tables.observations.withColumn("obs_value", nan_to_null("obs_value")),
            "obs_id",
        ),
        _with_origin(
            "api",
            ingest_final_responses(
                tables.responses_by_request, settings.periods
            ).records,
            "response_id",
        ),
        _with_origin("file", ingest_files(tables.record_files).records, "file_id"),
    )
    return combined.select("origin", "origin_id", "record_no", *RECORD_COLUMNS)


def fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each logged request under the standard retry policy."""
    return delivery_audit.retry_outcomes(Tables(spark, data_dir).responses_by_request)


def live_run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each logged run would fail strict validation, and why."""
    return delivery_audit.get_online_run_verdicts(
        Tables(spark, data_dir).responses_by_request, Settings(spark).periods
    )


def offline_run_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each record file would fail strict validation, and why."""
    return delivery_audit.offline_run_verdicts(Tables(spark, data_dir).record_files)


def received_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records received per requested indicator, in total and for the configured years."""
    return delivery_audit.count_received_records(
        Tables(spark, data_dir).api_responses, Settings(spark).periods
    )


def truncated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose actual record count differs from the declared count."""
    return delivery_audit.truncated_responses(Tables(spark, data_dir).api_responses)


def response_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names and JSON types in raw records, with their frequency and first and last seen times."""
    return delivery_audit.profile_fields(Tables(spark, data_dir).api_responses)


def reconcile_api_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetched values that are new or changed relative to the stored panel."""
    tables = Tables(spark, data_dir)
    return delivery_audit.reconcile(tables.api_responses, tables.panel)


def pending_refetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested series that never received a complete response."""
    return delivery_audit.pending_refetches(Tables(spark, data_dir).api_responses)
