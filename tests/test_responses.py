"""Tests for parsing the API response log. All bodies are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import pytest

from panelwright import DataError, RetryPolicy
from panelwright.operators import delivery_audit
from panelwright.schema import API_RESPONSES_SCHEMA
from panelwright.sources.responses import (
    extract_archived_records,
    ingest_final_responses,
    parse_responses,
    extract_raw_values,
)
from tests.support import make_raw_record, response, rows, table


def log(spark, *attempts):
    return table(spark, attempts, API_RESPONSES_SCHEMA)


def test_assigns_parse_status_to_each_body(spark):
    bodies_by_status = {
        "ok": [
            "[]",
            ' \n[{"a": 1}] ',
            '{"value": []}',
            '{"count": "x", "value": [{}], "more": [1]}',
        ],
        "bad_shape": [
            "{}",
            "null",
            "7",
            '"[]"',
            "[1]",
            "[{}, null]",
            '[{}, "{}"]',
            '{"Value": []}',
            '{"value": {}}',
        ],
        "invalid_json": [
            *[
                None,
                "",
                "<html>",
                "[{}",
                "[{}]]",
                "[{}] x",
                "[],[]",
                "[{},]",
                "[{'a': 1}]",
                '[{"a": NaN}]',
            ],
            *[
                '{"value": [{}]',
                '{"value": []}}',
                '[{"a": 01}]',
                '[{"a": "raw\nbreak"}]',
            ],
            *[
                '[{}]],"x":[1',
                '[{}]],"closed":true} junk',
                '[{}],"x":[]',
                '[{}]},"sealed":{"x":[{}]',
                "[{}]}}",
            ],
        ],
    }
    cases = [
        (body, status) for status, bodies in bodies_by_status.items() for body in bodies
    ]
    parsed = parse_responses(
        log(spark, *(response(i, body) for i, (body, _) in enumerate(cases)))
    )
    assert [
        (cases[i][0], status) for i, status in rows(parsed, "response_id", "status")
    ] == cases


def test_http_error_takes_precedence_over_valid_body(spark):
    parsed = parse_responses(
        log(spark, response(1, [], 399), response(2, [], 400), response(3, None, None))
    )
    assert rows(parsed, "response_id", "status") == [
        (1, "ok"),
        (2, "http_error"),
        (3, "no_reply"),
    ]


def test_parses_only_finite_decimals_quoted_or_unquoted(spark):
    cases = [
        *[
            ("1.5", 1.5, "ok"),
            (2, 2, "ok"),
            (-0.25, -0.25, "ok"),
            (" 7.5 ", 7.5, "ok"),
            ("1.5E+03", 1500, "ok"),
        ],
        *[(1e300, 1e300, "ok"), (..., None, "absent"), (None, None, "json_null")],
        *[
            (raw_value, None, "unparsable")
            for raw_value in (
                "",
                "n/a",
                "NaN",
                "Infinity",
                "1e999",
                "1,204.5",
                "1f",
                True,
                [1],
            )
        ],
    ]
    records = extract_archived_records(
        log(
            spark,
            response(
                1, [make_raw_record(OBS_VALUE=raw_value) for raw_value, _, _ in cases]
            ),
        )
    )
    assert [
        row[1:] for row in rows(records, "record_no", "obs_value", "value_status")
    ] == [case[1:] for case in cases]


def test_missing_string_field_defaults_to_empty_and_null_is_preserved(spark):
    body = [
        make_raw_record(COMMENT_TS=raw_value, comment_ts="other case")
        for raw_value in (..., None, ' é "x" ')
    ]
    records = extract_archived_records(log(spark, response(1, body)))
    assert rows(records, "record_no", "indicator_name", "ref_area_name") == [
        (0, "", "AAA"),
        (1, None, "AAA"),
        (2, ' é "x" ', "AAA"),
    ]


def test_duplicate_field_counts_once_and_keeps_last_value(spark):
    responses = log(
        spark, response(1, '[{"OBS_VALUE": "1", "FREQ": "A", "OBS_VALUE": 2}, {}]')
    )
    assert rows(extract_archived_records(responses), "obs_value") == [(None,), (2,)]
    assert rows(
        delivery_audit.profile_fields(responses),
        "field_name",
        "json_type",
        "n_records",
        "share_pct",
    ) == [
        ("FREQ", "string", 1, 50),
        ("OBS_VALUE", "number", 1, 50),
    ]


def test_nested_duplicate_key_drops_no_records_in_any_query(spark):
    duplicate_key_json = r'{"FREQ": {"a": 1, "a": 2}, "X": [{"b": ":", "b": "\""}], "COMMENT_TS": "{\"c\": \"d", "OBS_VALUE": 1.5}'
    unique_key_json = '{"TIME_PERIOD": "2020", "OBS_VALUE": "2", "INDICATOR": null}, {"TIME_PERIOD": 2020}'
    envelope = f'{{"count": 4, "note": "a", "value": [{duplicate_key_json}, {unique_key_json}]}}'
    responses = log(
        spark,
        response(1, envelope),
        response(2, f"[{duplicate_key_json}]"),
        response(3, f"[{duplicate_key_json}, null]"),
    )

    records = extract_archived_records(responses)
    assert rows(
        records,
        "response_id",
        "record_no",
        "indicator_id",
        "indicator_name",
        "obs_value",
    ) == [
        (1, 0, "", '{"c": "d', 1.5),
        (1, 1, None, "", 2),
        (1, 2, "", "", None),
        (2, 0, "", '{"c": "d', 1.5),
    ]
    assert rows(
        ingest_final_responses(responses, ["2020"]).records, "response_id", "record_no"
    ) == [(1, 1)]
    assert rows(delivery_audit.count_received_records(responses, ["2020"])) == [
        ("IND", 3, 2, 4, 1)
    ]
    assert rows(parse_responses(responses), "status", "n_declared") == [
        ("bad_shape", None),
        ("ok", None),
        ("ok", 4),
    ]
    assert rows(
        delivery_audit.profile_fields(responses), "field_name", "json_type", "n_records"
    ) == [
        ("COMMENT_TS", "string", 2),
        ("FREQ", "object", 2),
        ("INDICATOR", "json_null", 1),
        ("OBS_VALUE", "number", 2),
        ("OBS_VALUE", "string", 1),
        ("TIME_PERIOD", "number", 1),
        ("TIME_PERIOD", "string", 1),
        ("X", "array", 2),
    ]


def test_raw_values_preserve_source_representation(spark):
    body = [
        make_raw_record(OBS_VALUE=raw_value)
        for raw_value in (" 1.50", 2.0, None, ..., True)
    ]
    assert [
        row[2:] for row in rows(extract_raw_values(log(spark, response(1, body))))
    ] == [
        (" 1.50", "string", 1.5),
        ("2.0", "number", 2),
        (None, "json_null", None),
        (None, None, 0),
        ("true", "boolean", None),
    ]


def test_ingestion_separates_valid_records_quarantined_records_and_failures(spark):
    body = [
        make_raw_record(),
        make_raw_record(OBS_VALUE=...),
        make_raw_record(TIME_PERIOD=2020),
        make_raw_record(TIME_PERIOD="1999"),
        make_raw_record(TIME_PERIOD="1999", OBS_VALUE="n/a"),
    ]
    responses = log(
        spark,
        response(1, body),
        response(2, {"error": "no"}),
        response(3, "", 503),
        response(4, []),
    )
    ingestion = ingest_final_responses(responses, ["2020"])
    assert rows(ingestion.records, "record_no", "obs_value") == [(0, 1), (1, 0)]
    assert rows(ingestion.quarantined, "record_no", "reason") == [(4, "unparsable")]
    assert rows(ingestion.failures, "request_id", "reason") == [
        (2, "bad_shape"),
        (3, "interrupted"),
    ]
    assert ingest_final_responses(responses).records.count() == 4


@pytest.mark.parametrize(
    ("body", "reason"),
    [([make_raw_record(OBS_VALUE=None)], "json_null"), ({}, "bad_shape")],
)
def test_strict_ingestion_error_includes_response_id_and_reason(spark, body, reason):
    assert (
        ingest_final_responses(
            log(spark, response(1, [make_raw_record()])), strict=True
        ).records.count()
        == 1
    )
    with pytest.raises(DataError, match=f"response_id 2.*{reason}"):
        ingest_final_responses(
            log(spark, response(1, [make_raw_record()]), response(2, body)), strict=True
        )


def test_ingests_only_first_valid_response_within_max_attempts(spark):
    bodies = [
        "cut",
        "cut",
        "cut",
        [make_raw_record(OBS_VALUE=4)],
        [make_raw_record(OBS_VALUE=5)],
    ]
    responses = log(
        spark, *(response(i, body, request_id=9) for i, body in enumerate(bodies))
    )
    assert rows(
        ingest_final_responses(responses).failures, "response_id", "reason"
    ) == [(2, "exhausted")]
    assert rows(
        ingest_final_responses(responses, policy=RetryPolicy(max_attempts=5)).records,
        "obs_value",
    ) == [(4,)]
