"""Tests for API fetching with mock transports. All URLs and responses are synthetic."""

from __future__ import annotations

import http.client
import io
import urllib.error
import urllib.request
from functools import partial
from unittest import mock
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

import pytest

from panelwright import DataError, RetryPolicy, Service, plan_requests
from panelwright.operators.delivery_audit import retry_outcomes
from panelwright.plans import deliveries
from panelwright.sources.service import PersistentConnection, fetch, http_get
from panelwright.storage.workspace import materialise
from tests.support import configured, write_data_dir, rows, table

ENDPOINT = "https://statistics.invalid/data"
RESPONSES_BY_INDICATOR = {
    "FIRST_TRY": [(200, "[{}]")],
    "THIRD_TRY": [TimeoutError(), (200, "[{"), (200, '{"value": [{}, {}]}')],
    "NEVER": [(404, "[]"), ConnectionError(), (200, "[NaN]")],
    "MISSHAPEN": [(503, ""), (200, '{"error": "no"}')],
}


def make_mock_transport(responses_by_indicator):
    """Build a transport that replays each indicator's responses in order and raises once they are exhausted."""
    remaining = {
        indicator: list(responses)
        for indicator, responses in responses_by_indicator.items()
    }

    def transport(url, timeout_seconds):
        response = remaining[parse_qs(urlsplit(url).query)["INDICATOR"][0]].pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    return transport


def build_requests(spark, indicator_ids, area_codes, **options):
    indicators_df = table(
        spark,
        [("DB", name) for name in indicator_ids],
        "database_id string, indicator_id string",
    )
    return plan_requests(
        indicators_df,
        table(spark, [(code,) for code in area_codes], "ref_area string"),
        **options,
    )


def test_url_includes_database_indicator_and_areas_but_not_periods():
    url = Service(ENDPOINT).url("DB", "A&B", ["AAA", "B B"])
    assert url == f"{ENDPOINT}?DATABASE_ID=DB&INDICATOR=A%26B&REF_AREA=AAA,B+B"


@pytest.mark.parametrize(
    ("indicator", "waits"),
    [("FIRST_TRY", []), ("THIRD_TRY", [2, 4]), ("NEVER", [2, 4]), ("MISSHAPEN", [2])],
)
def test_exponential_backoff_applies_only_between_attempts(indicator, waits):
    delays = []
    service = Service(
        ENDPOINT,
        transport=make_mock_transport(RESPONSES_BY_INDICATOR),
        sleep=delays.append,
    )
    assert len(list(service.attempts(service.url("DB", indicator, ["AAA"])))) == len(
        RESPONSES_BY_INDICATOR[indicator]
    )
    assert delays == waits


def test_retry_policy_sets_timeout_and_max_attempts():
    timeouts = []

    def transport(url, timeout_seconds):
        timeouts.append(timeout_seconds)
        return 500, ""

    list(
        Service(
            ENDPOINT, RetryPolicy(5, 1.5), transport, sleep=lambda seconds: None
        ).attempts(ENDPOINT)
    )
    assert timeouts == [1.5] * 5
    with pytest.raises(ValueError, match="max_attempts"):
        RetryPolicy(max_attempts=0)


def test_retry_outcomes_match_logged_fetch_attempts(spark):
    service = Service(
        ENDPOINT,
        transport=make_mock_transport(RESPONSES_BY_INDICATOR),
        sleep=lambda seconds: None,
    )
    log_df = materialise(
        fetch(build_requests(spark, RESPONSES_BY_INDICATOR, ["AAA"]), service)
    )
    assert log_df.count() == log_df.select("response_id").distinct().count() == 9
    assert rows(
        log_df.dropna(subset="error_kind"), "indicator_id", "error_kind", "http_status"
    ) == [
        ("NEVER", "connection", None),
        ("THIRD_TRY", "timeout", None),
    ]
    assert rows(
        retry_outcomes(log_df),
        "indicator_id",
        "outcome",
        "n_attempts",
        "backoff_seconds",
        "n_records",
    ) == [
        ("FIRST_TRY", "ok", 1, 0, 1),
        ("MISSHAPEN", "bad_shape", 2, 2, None),
        ("NEVER", "exhausted", 3, 6, None),
        ("THIRD_TRY", "ok", 3, 6, 2),
    ]


def test_every_area_is_requested_once_per_indicator_in_small_batches(spark):
    codes = [f"A{i:03d}" for i in range(400)]
    requests = build_requests(
        spark, ["X", "Y", "X"], [*codes, "A000"], run_id=3, areas_per_request=50
    ).collect()
    assert len({request.request_id for request in requests}) == len(requests)
    assert max(len(request.ref_areas) for request in requests) < 100
    for indicator in "XY":
        requested = [
            code
            for request in requests
            if request.indicator_id == indicator
            for code in request.ref_areas
        ]
        assert sorted(requested) == codes


def mock_urlopen(monkeypatch, outcome):
    def urlopen(url, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)


def test_http_get_returns_status_and_body_on_success_and_http_error(monkeypatch):
    mock_urlopen(
        monkeypatch, addinfourl(io.BytesIO('\ufeff["é"]'.encode()), {}, ENDPOINT, 200)
    )
    assert http_get(ENDPOINT, 1) == (200, '["é"]')
    mock_urlopen(
        monkeypatch,
        urllib.error.HTTPError(ENDPOINT, 429, "Too many", {}, io.BytesIO(b"slow down")),
    )
    assert http_get(ENDPOINT, 1) == (429, "slow down")


@pytest.mark.parametrize(
    ("failure", "raised"),
    [
        (urllib.error.URLError(TimeoutError()), TimeoutError),
        (urllib.error.URLError("no such host"), ConnectionError),
        (http.client.IncompleteRead(b""), ConnectionError),
    ],
)
def test_http_get_distinguishes_timeouts_from_connection_errors(
    monkeypatch, failure, raised
):
    mock_urlopen(monkeypatch, failure)
    with pytest.raises(raised):
        http_get(ENDPOINT, 1)


def test_persistent_connection_is_reused_until_failure(monkeypatch):
    def make_response(status):
        return addinfourl(io.BytesIO(b"[]"), {}, ENDPOINT, status)

    mock_connect = mock.Mock()
    responses = [
        make_response(200),
        make_response(503),
        http.client.RemoteDisconnected(),
        make_response(200),
        TimeoutError(),
        make_response(302),
    ]
    mock_connect.return_value.getresponse.side_effect = responses
    monkeypatch.setattr(http.client, "HTTPSConnection", mock_connect)
    monkeypatch.setattr(urllib.request, "getproxies", dict)
    mock_urlopen(monkeypatch, make_response(201))

    get = partial(PersistentConnection(), f"{ENDPOINT}?a=b", 1)
    assert (get(), get(), mock_connect.call_count) == ((200, "[]"), (503, "[]"), 1)
    assert (get(), mock_connect.call_count) == ((200, "[]"), 2)
    with pytest.raises(TimeoutError):
        get()
    assert get() == (201, "[]")
    mock_connect.return_value.request.assert_called_with("GET", "/data?a=b")


def make_catalogues(tracked_areas):
    return {
        "indicators": [
            {"indicator_id": name, "database_id": "DB", "tracked": name == "THIRD_TRY"}
            for name in RESPONSES_BY_INDICATOR
        ],
        "areas": [
            {"ref_area": code, "tracked": code in tracked_areas} for code in "ABCDZ"
        ],
    }


def test_live_query_fetches_tracked_series_from_configured_endpoint(
    spark, tmp_path, monkeypatch
):
    data_dir = write_data_dir(tmp_path, **make_catalogues("AB"))
    with pytest.raises(DataError, match="spark.panelwright.endpoint"):
        deliveries.fetch_live_indicators(spark, data_dir)
    monkeypatch.setattr(
        deliveries,
        "Service",
        partial(
            Service,
            transport=make_mock_transport(RESPONSES_BY_INDICATOR),
            sleep=lambda _: None,
        ),
    )
    with configured(spark, {"spark.panelwright.endpoint": ENDPOINT}):
        log_df = deliveries.fetch_live_indicators(spark, data_dir)
    assert rows(log_df, "indicator_id", "ref_areas") == [("THIRD_TRY", ["A", "B"])] * 3


def test_recorded_responses_are_replayed_in_order_with_retry_policy(spark, tmp_path):
    responses = [
        ("A", 29_999, 200, "{}"),
        ("A", 1, 200, "[]"),
        ("B", 30_000, 200, "[]"),
        ("B", None, 200, "[] x"),
    ]
    responses += [
        ("B", 5, 503, "[]"),
        ("B", 5, 200, "[]"),
        ("C", 7, None, None),
        ("C", 8, 200, "[]"),
    ]
    responses = [
        (i, "DB", "THIRD_TRY", *response) for i, response in enumerate(responses)
    ]
    responses += [
        (20, "OTHER", "THIRD_TRY", "D", 1, 200, "[]"),
        (21, "DB", "THIRD_TRY", "Z", 1, 200, "[]"),
    ]
    data_dir = write_data_dir(
        tmp_path, service_replies=responses[::-1], **make_catalogues("ABCD")
    )
    assert [
        row[2:] for row in rows(deliveries.fetch_recorded_indicators(spark, data_dir))
    ] == [
        ("A", 1, 0, 29_999, 200, None, "{}"),
        ("B", 1, 0, 30_000, None, "timeout", None),
        ("B", 2, 2, 0, 200, None, "[] x"),
        ("B", 3, 6, 5, 503, None, "[]"),
        ("C", 1, 0, 7, None, "connection", None),
        ("C", 2, 2, 8, 200, None, "[]"),
        *[
            ("D", attempt, backoff, 0, None, "connection", None)
            for attempt, backoff in ((1, 0), (2, 2), (3, 6))
        ],
    ]
