"""Tests for the built-in queries on small inputs with hand-calculated expected results."""

from __future__ import annotations

import json
import math
from datetime import timedelta

import pytest

from panelwright.plans.registry import all_queries
from tests.support import (
    START_TIME,
    write_data_dir,
    make_raw_record,
    record,
    response,
    make_revision,
    rows,
    make_series,
)

QUERIES = all_queries()
INDICATORS = [
    {"indicator_id": "IND", "tracked": True},
    {"indicator_id": "LOW", "tracked": True, "lower_is_better": True},
    {"indicator_id": "OFF", "tracked": False},
]


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(name, *columns, indicators=INDICATORS, **tables):
        return rows(
            QUERIES[name](
                spark, write_data_dir(tmp_path, indicators=indicators, **tables)
            ),
            *columns,
        )

    return run_query


def make_cross_section(year, indicator="IND", **values_by_area):
    return [
        record(year, value, code, indicator) for code, value in values_by_area.items()
    ]


def area(code, region=None, income=None, tracked=True):
    return {
        "ref_area": code,
        "macro_region": region,
        "income_group": income,
        "tracked": tracked,
    }


def approx_rows(expected):
    return [pytest.approx(row) for row in expected]


def test_rank_movements_require_previous_calendar_year(result_of):
    records = (
        make_cross_section(2019, "LOW", A=1, B=2, C=2)
        + make_cross_section(2020, "LOW", A=9, B=3, D=1, E=3)
        + make_cross_section(2022, "LOW", A=1)
    )
    assert result_of("rank_movements", observations=records) == [
        ("A", "LOW", 2020, 4, 1, -3, 4, 3),
        ("B", "LOW", 2020, 2, 2, 0, 4, 3),
    ]


def test_quintile_transitions_assign_ties_to_same_quintile(result_of):
    records = make_cross_section(2019, A=5, B=5, C=3, D=2, E=1) + make_cross_section(
        2020, A=9, B=1, C=4
    )
    assert result_of("quintile_transitions", observations=records) == [
        ("IND", 1, 1, 1, 50),
        ("IND", 1, 4, 1, 50),
        ("IND", 3, 2, 1, 100),
    ]


def test_peer_group_ranks_exclude_areas_without_group(result_of):
    areas = [
        *(area(code, income="high") for code in "ABCD"),
        area("E", income="low"),
        area("F"),
    ]
    records = make_cross_section(2020, "LOW", A=1, B=1, C=4, D=5, E=7, F=0, G=0)
    assert [
        (row[0], *row[3:])
        for row in result_of("peer_group_ranks", observations=records, areas=areas)
    ] == [
        ("A", "high", 4, 1, 0, 2.5),
        ("B", "high", 4, 1, 0, 2.5),
        ("C", "high", 4, 3, 75, 2.5),
        ("D", "high", 4, 4, 100, 2.5),
        ("E", "low", 1, 1, 50, 7),
    ]


def test_composite_index_inverts_lower_is_better_scores_and_skips_missing_values(
    result_of,
):
    records = (
        make_cross_section(2020, A=10, B=0, C=5)
        + make_cross_section(2020, "LOW", A=8, B=4, D=5)
        + make_cross_section(2020, "OFF", B=99, E=1)
    )
    assert result_of(
        "composite_index", observations=records + make_cross_section(2021, "LOW", A=3)
    ) == [
        ("A", 2020, 2, 50, 2),
        ("A", 2021, 1, 50, 1),
        ("B", 2020, 2, 50, 2),
        ("C", 2020, 1, 50, 2),
        ("D", 2020, 1, 75, 1),
    ]


def test_area_scorecard_counts_equal_value_as_recovered_but_not_improved(result_of):
    records = make_series({2018: 4, 2019: 6, 2022: 5, 2023: 5}, "A") + make_series(
        {2019: 1, 2022: 3, 2023: 2}, "A", "LOW"
    )
    records += (
        make_series({2023: 1}, "B")
        + make_series({2023: 2}, "B", "LOW")
        + make_series({2022: 1}, "C")
    )
    assert result_of("area_scorecard", observations=records) == [
        ("A", 2, 1, 1, "IND", 1),
        ("B", 2, 0, 0, "LOW", 1),
    ]


def test_shock_summary_by_group_skips_zero_baseline(result_of):
    records = make_series(
        {2018: 90, 2019: 110, 2020: 80, 2023: 100}, "A"
    ) + make_series({2019: 10, 2020: 11}, "B")
    records += make_series({2019: 0, 2020: 1}, "C") + make_series(
        {2019: 1, 2023: 2}, "D"
    )
    assert result_of(
        "shock_summary_by_group", observations=records, areas=[area("A", "north")]
    ) == approx_rows(
        [
            ("IND", "all", "all", 2, 1, -5),
            ("IND", "income", "unknown", 2, 1, -5),
            ("IND", "region", "north", 1, 1, -20),
            ("IND", "region", "unknown", 1, 0, 10),
        ]
    )


def test_rebased_index_requires_positive_baseline(result_of):
    records = make_series({2000: 1, 2018: None, 2019: 4, 2020: -2}, "A") + make_series(
        {2018: -1, 2019: 1, 2020: 5}, "B"
    )
    assert result_of(
        "rebased_index", "ref_area", "time_period", "index_value", observations=records
    ) == [
        ("A", 2000, 25),
        ("A", 2019, 100),
        ("A", 2020, -50),
    ]


def test_growth_convergence_requires_at_least_ten_pairs(result_of):
    # Mean growth is 1 at x = 0 and 0 at x = 2. The residual sum of squares is 4; the centred sum of squares of x is 10.
    pairs = [(x, 1 - x / 2 + residual) for x in (0, 2) for residual in (-1, 0, 0, 0, 1)]
    records = make_series({2018: 1, 2020: 2, 2021: 0}, "GAPS")
    for indicator, indicator_pairs in (("IND", pairs), ("LOW", pairs[:9])):
        for i, (x, y) in enumerate(indicator_pairs):
            records += make_series(
                {2019: math.exp(x), 2020: math.exp(x + y)}, f"A{i}", indicator
            )
    assert result_of("growth_convergence", observations=records) == approx_rows(
        [("IND", 10, -0.5, 1, math.sqrt(4 / 8 / 10))]
    )


def test_wide_panel_uses_last_value_and_latest_names(result_of):
    records = [
        record(2020, 3, ref_area_name=None),
        record(2018, 1),
        record(2018, 2),
        record(2018, None),
    ]
    records += [record(2024, 9), record(2017, 1, "OLD")]
    assert result_of("wide_panel", observations=records) == [
        ("AAA", None, "IND", "An indicator", 2, None, 3, None, None, None)
    ]


def test_panel_completeness_distinguishes_missing_values_from_missing_records(
    result_of,
):
    areas = [
        *(area(code, "north") for code in "ABCD"),
        area("E"),
        area("F", "south", tracked=False),
    ]
    records = make_cross_section(2020, A=1, B=None, F=1) + make_cross_section(
        2020, A=None, B=math.nan
    )
    result = result_of(
        "panel_completeness",
        observations=records,
        areas=areas,
        indicators=INDICATORS[::2],
    )
    assert len(result) == 6 * 2
    assert [row[2:] for row in result if row[1] == 2020] == [
        ("north", 4, 1, 1, 25),
        ("unknown", 1, 0, 0, 0),
    ]


def test_revision_size_summary_compares_first_and_last_published_values(result_of):
    revisions = [
        make_revision(2, 1, 2018, -5),
        make_revision(1, 1, 2018, -10),
        make_revision(3, 2, 2018, None),
    ]
    revisions += [
        make_revision(4, 9, 2019, 9),
        make_revision(5, 1, 2019, 10),
        make_revision(6, 1, 2020, 0),
        make_revision(7, 2, 2020, 1),
    ]
    revisions += [make_revision(8, 1, 2020, 1, indicator="LOW")] * 2
    result = result_of("revision_size_summary", revisions=revisions)
    assert result == [("IND", 3, 2, 1, 30, 30), ("LOW", 1, 0, 0, None, None)]


def test_live_run_verdicts_report_first_error(result_of):
    runs = [
        ["[", {}],
        [{}, [make_raw_record(OBS_VALUE=None)]],
        [[make_raw_record(TIME_PERIOD="1990", OBS_VALUE="")]],
        [[make_raw_record(TIME_PERIOD=2020, INDICATOR=None)]],
        [[make_raw_record(INDICATOR=None)]],
        [[make_raw_record(INDICATOR=..., OBS_VALUE=...)] * 2, []],
    ]
    responses = [
        response(10 * run_id + i, body, run_id=run_id)
        for run_id, bodies in enumerate(runs)
        for i, body in enumerate(bodies)
    ]
    assert result_of("live_run_verdicts", api_responses=responses) == [
        (0, "fetch_failed", 2, None),
        (1, "bad_shape", 2, None),
        (2, "bad_value", 1, None),
        (3, "empty", 1, None),
        (4, "no_indicator", 1, None),
        (5, "ok", 2, 2),
    ]


def test_offline_run_verdicts_identify_failing_record(result_of):
    valid_record = record(2020, 1)
    no_indicator_record = record(2020, 1, indicator=None)
    payloads = [
        valid_record,
        [],
        [record(2020, None), record("20", 1)],
        [no_indicator_record, valid_record | {"obs_value": "1"}],
    ]
    file_texts = [
        None,
        *map(
            json.dumps,
            [
                *payloads,
                [valid_record, no_indicator_record],
                [valid_record | {"time_period": 2020}],
            ],
        ),
    ]
    assert result_of(
        "offline_run_verdicts",
        record_files=[(i, "f.json", text) for i, text in enumerate(file_texts)],
    ) == [
        (0, "missing", None, None),
        (1, "unreadable", None, None),
        (2, "empty", 0, None),
        (3, "bad_period", 2, 1),
        (4, "bad_value", 2, 1),
        (5, "no_indicator", 2, 1),
        (6, "ok", 1, None),
    ]


def test_received_record_counts_group_by_requested_indicator(result_of):
    body = {
        "count": 9,
        "value": [
            make_raw_record(TIME_PERIOD=period, INDICATOR="X")
            for period in ("2017", "2018", 2018)
        ],
    }
    responses = [
        response(1, body),
        response(2, body, 400),
        response(3, None, None, indicator_id="LOW"),
    ]
    assert result_of("received_record_counts", api_responses=responses) == [
        ("IND", 2, 1, 3, 1),
        ("LOW", 1, 0, 0, 0),
    ]


def test_truncated_responses_require_integer_count(result_of):
    responses = [
        response(i, {"count": count, "value": [{}, {}]})
        for i, count in enumerate([5, 0, 2, "5", None])
    ]
    responses += [response(8, {"count": 5, "value": []}, 500), response(9, [{}])]
    assert result_of("truncated_responses", api_responses=responses) == [
        (0, 0, "IND", 5, 2, 3),
        (1, 1, "IND", 0, 2, -2),
    ]


def test_pending_refetches_treat_empty_response_as_complete(result_of):
    responses = [
        response(1, "", 503, ref_areas=["A", "A", "B", None]),
        response(2, {"count": 2, "value": [{}]}, ref_areas=["A"]),
        response(3, [], ref_areas=["B"]),
        response(4, [], ref_areas=["A"], database_id="OTHER"),
    ]
    assert result_of("pending_refetches", api_responses=responses) == [
        ("DB", "IND", "A", 2, START_TIME + timedelta(minutes=2))
    ]


def test_reconciliation_ignores_differences_within_tolerance(result_of):
    api_values = [
        (2018, "1.0000000001"),
        ("2019", 2),
        ("2019", 3),
        ("2020", " 4 "),
        ("2021", ...),
    ]
    responses = [response(1, [make_raw_record(TIME_PERIOD="2018", OBS_VALUE=7)])]
    responses += [
        response(
            2,
            [
                make_raw_record(TIME_PERIOD=period, OBS_VALUE=value)
                for period, value in api_values
            ],
        )
    ]
    stored_records = make_series({2017: 1, 2018: 1, 2019: 2, 2020: None})
    assert result_of(
        "reconcile_api_with_store", api_responses=responses, observations=stored_records
    ) == [
        ("AAA", "IND", 2019, "changed", 3, 2),
        ("AAA", "IND", 2020, "new", 4, None),
    ]


def test_union_sources_preserves_duplicates_and_distinguishes_null_from_empty(
    result_of,
):
    tables = {
        "observations": [record(2020, math.nan, obs_id=7)] * 2,
        "api_responses": [
            response(8, [make_raw_record(TIME_PERIOD="1999"), make_raw_record()])
        ],
        "record_files": [(9, "f.json", '[{"time_period": "1999"}]')],
    }
    assert result_of(
        "union_sources",
        "origin",
        "origin_id",
        "record_no",
        "obs_value",
        "freq",
        **tables,
    ) == [
        ("api", 8, 1, 1, ""),
        ("file", 9, 0, None, None),
        *[("store", 7, None, None, "A")] * 2,
    ]


def test_result_counts_exclude_undefined_growth_and_series_without_baseline(result_of):
    records = make_series({2018: 0, 2019: 0, 2020: 5}, "A") + make_series(
        {2020: 1, 2021: 2, 2022: None}, "B"
    )
    result = result_of("result_counts", observations=records)
    assert result == [("covid_impact", 1), ("growth_rates", 2), ("rankings", 5)]
