"""Extract records from the fetch log: select each request's final response, parse it and normalise its records.

A body is ``{"count": N, "value": [record, ...]}`` or a top-level array of records. Fields are parsed as
variants to distinguish between a missing key, a null, a quoted number and an unquoted number.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.documents import (
    is_valid_json,
    json_type,
    extract_raw_member,
    with_parsed_records,
)
from panelwright.functions.values import parse_decimal
from panelwright.schema import RECORD_COLUMNS
from panelwright.sources.ingestion import Ingestion
from panelwright.sources.service import MIN_ERROR_STATUS, RetryPolicy

# Maps each record column to its API field. The API returns no area names, so the area code is used instead.
RAW_KEYS = {
    "database_id": "DATABASE_ID",
    "indicator_id": "INDICATOR",
    "indicator_name": "COMMENT_TS",
    "ref_area": "REF_AREA",
    "ref_area_name": "REF_AREA",
    "time_period": "TIME_PERIOD",
    "obs_value": "OBS_VALUE",
    "unit_measure": "UNIT_MEASURE",
    "freq": "FREQ",
}
DEFAULT_OBS_VALUE = 0.0


def build_record_schema(keys: Iterable[str]) -> str:
    """Build the DDL schema for a raw record, with one variant field for each of ``keys``."""
    return f"struct<{', '.join(f'{key} variant' for key in dict.fromkeys(keys))}>"


FULL_RECORD_SCHEMA = build_record_schema(RAW_KEYS.values())
PERIOD_ONLY_SCHEMA = build_record_schema(["TIME_PERIOD"])


def parse_responses(
    responses: DataFrame, record_schema: str = FULL_RECORD_SCHEMA
) -> DataFrame:
    """Replace ``body`` with the parsed ``records``, the declared record count (``n_declared``) and a ``status``.

    The status is ``ok``, ``no_reply``, ``http_error``, ``invalid_json`` or, for valid JSON that is not an
    array of records, ``bad_shape``. ``records`` is null unless the status is ``ok``.
    """
    is_success = F.col("http_status") < MIN_ERROR_STATUS
    parsed_df = with_parsed_records(
        responses, F.when(is_success, F.col("body")), record_schema, wrapped=True
    )
    count = F.col("declared")
    status = (
        F.when(F.col("records").isNotNull(), "ok")
        .when(is_success.isNull(), "no_reply")
        .when(~is_success, "http_error")
        .when(is_valid_json("body"), "bad_shape")
        .otherwise("invalid_json")
    )
    n_declared = F.when(F.schema_of_variant(count) == "BIGINT", count.cast("long"))
    return parsed_df.withColumns({"n_declared": n_declared, "status": status}).drop(
        "body", "declared"
    )


def get_final_attempts(
    responses: DataFrame,
    policy: RetryPolicy = RetryPolicy(),
    record_schema: str = FULL_RECORD_SCHEMA,
    request: Collection[str] = ("request_id",),
) -> DataFrame:
    """Return each request's final attempt under the retry policy, parsed, with its ``attempt_no`` and ``outcome``.

    The outcome is ``ok`` or ``bad_shape`` if the request got a successful response with valid JSON,
    ``exhausted`` if it ran out of attempts, and ``interrupted`` if the log ends before either.
    """
    return _filter_final_attempts(
        parse_responses(responses, record_schema), policy, request
    )


def _filter_final_attempts(
    parsed_df: DataFrame, policy: RetryPolicy, request: Collection[str]
) -> DataFrame:
    """Keep all rows of each request's final attempt. Takes parsed input to avoid shuffling raw bodies."""
    attempt_window = Window.partitionBy(*request).orderBy("response_id")
    request_window = attempt_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attempt_no = F.col("attempt_no")
    is_success = F.col("status").isin("ok", "bad_shape")

    # Spark also applies this limit before the shuffle, so a request with many logged attempts cannot cause skew.
    limited_df = parsed_df.withColumn(
        "attempt_no", F.dense_rank().over(attempt_window)
    ).filter(attempt_no <= policy.max_attempts)
    first_success_no = F.min(F.when(is_success, attempt_no)).over(request_window)
    final_attempt_no = F.coalesce(
        first_success_no, F.max(attempt_no).over(request_window)
    )
    outcome = F.when(is_success, F.col("status")).when(
        attempt_no == policy.max_attempts, "exhausted"
    )
    return (
        limited_df.withColumn("ended_on", final_attempt_no)
        .filter(attempt_no == F.col("ended_on"))
        .withColumn("outcome", outcome.otherwise("interrupted"))
        .drop("ended_on")
    )


def explode_records(parsed_df: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode ``records`` into ``record_no`` and ``record``. ``keep_empty`` keeps rows with a null or empty array."""
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded_df = parsed_df.select("*", explode("records").alias("record_no", "record"))
    return exploded_df.withColumn("record_no", F.col("record_no").cast("long")).drop(
        "records"
    )


def raw_period(record: Column) -> Column:
    """Return the period as a string. Preserves ``2020.0``, which is not a year but Spark would cast to ``2020``."""
    period = record["TIME_PERIOD"]
    period_str = record["TIME_PERIOD"].cast("string")
    return F.when(
        F.schema_of_variant(period) == "DECIMAL(4,0)", F.concat(period_str, F.lit(".0"))
    ).otherwise(period_str)


def fields_as_strings(record: Column) -> dict[str, Column]:
    """Return all record fields as strings, keyed by API field name. Missing fields and JSON nulls become null."""
    return {key: record[key].cast("string") for key in RAW_KEYS.values()} | {
        "TIME_PERIOD": raw_period(record)
    }


def raw_string(field: Column) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))


def raw_value(record: Column) -> Column:
    """Parse ``OBS_VALUE`` as a finite decimal number, quoted or unquoted. Return null for anything else."""
    return parse_decimal(record["OBS_VALUE"].cast("string"))


def value_or_default(record: Column) -> Column:
    """Like ``raw_value``, but default to zero when the ``OBS_VALUE`` key is missing."""
    return F.when(
        record.isNotNull() & record["OBS_VALUE"].isNull(), DEFAULT_OBS_VALUE
    ).otherwise(raw_value(record))


def in_periods(record: Column, periods: Collection[str]) -> Column:
    """Check whether the period is a JSON string in ``periods``. The number 2020 does not match ``"2020"``."""
    period = record["TIME_PERIOD"]
    return period.cast("string").isin(list(periods)) & (
        F.schema_of_variant(period) == "STRING"
    )


def normalise(raw_records: DataFrame) -> DataFrame:
    """Add the nine record columns from each raw ``record``, plus a ``value_status`` that explains null values.

    The status is ``ok``, ``absent``, ``json_null`` or ``unparsable``. A missing string field becomes an
    empty string, while JSON null stays null.
    """
    record = F.col("record")
    string_fields = fields_as_strings(record)
    columns = {
        name: F.when(record[key].isNull(), "").otherwise(string_fields[key])
        for name, key in RAW_KEYS.items()
    }
    columns["obs_value"] = raw_value(record)
    value_status = (
        F.when(F.col("obs_value").isNotNull(), "ok")
        .when(record["OBS_VALUE"].isNull(), "absent")
        .when(F.is_variant_null(record["OBS_VALUE"]), "json_null")
        .otherwise("unparsable")
    )
    return raw_records.withColumns(columns).withColumn("value_status", value_status)


def extract_archived_records(responses: DataFrame) -> DataFrame:
    """Extract all records from well-formed responses without filtering by period, raising or defaulting values."""
    records_df = normalise(explode_records(parse_responses(responses)))
    return records_df.select(
        "response_id", "record_no", *RECORD_COLUMNS, "value_status"
    )


def extract_raw_values(responses: DataFrame) -> DataFrame:
    """Return the raw text and JSON type of each record's value, along with the number it is ingested as."""
    raw_texts = extract_raw_member("body", "OBS_VALUE")
    parsed_df = parse_responses(
        responses.withColumn("texts", raw_texts), build_record_schema(["OBS_VALUE"])
    )
    exploded_df = explode_records(
        parsed_df.withColumn("records", F.arrays_zip("records", "texts"))
    )
    record = F.col("record.records")
    return exploded_df.select(
        "response_id",
        "record_no",
        F.col("record.texts").alias("sent_text"),
        json_type(record["OBS_VALUE"]).alias("json_type"),
        value_or_default(record).alias("obs_value"),
    )


def _get_candidate_records(
    responses: DataFrame, periods: Collection[str] | None
) -> DataFrame:
    """Return records in ``periods`` (``wanted``) or with an invalid value (``fault``), at least one row per response."""
    record = F.col("record")
    value_status = F.col("value_status")
    flagged_df = normalise(
        explode_records(parse_responses(responses), keep_empty=True)
    ).withColumns(
        {
            "fault": F.when(value_status.isin("json_null", "unparsable"), value_status),
            "wanted": (
                record.isNotNull() if periods is None else in_periods(record, periods)
            ),
            "obs_value": value_or_default(record),
        }
    )
    return flagged_df.filter("wanted OR fault IS NOT NULL OR zeroifnull(record_no) = 0")


def _ingest(candidates: DataFrame, status: Column) -> Ingestion:
    flagged_df = candidates.withColumn(
        "reason", F.when(status != "ok", status).otherwise(F.col("fault"))
    )
    return Ingestion.of(
        flagged_df.filter("wanted OR reason IS NOT NULL"),
        "response_id",
        ["request_id", "requested_at"],
    )


def ingest_final_responses(
    responses: DataFrame,
    periods: Collection[str] | None = None,
    policy: RetryPolicy = RetryPolicy(),
    *,
    strict: bool = False,
) -> Ingestion:
    """Ingest the records in ``periods`` (default: all) from each request's final response.

    A missing value key defaults to zero. A record with an invalid value is quarantined regardless of
    its period, and a request without a usable response is reported as failed; ``strict`` raises
    ``DataError`` in either case.
    """
    ingestion = _ingest(
        _filter_final_attempts(
            _get_candidate_records(responses, periods), policy, ["request_id"]
        ),
        F.col("outcome"),
    )
    return ingestion.require_clean() if strict else ingestion


def ingest_each_response(
    responses: DataFrame, periods: Collection[str] | None = None
) -> Ingestion:
    """Like ``ingest_final_responses``, but handle each response independently. Needs no shuffle and supports streaming."""
    return _ingest(_get_candidate_records(responses, periods), F.col("status"))
