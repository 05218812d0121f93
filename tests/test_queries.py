"""Check the registered queries against their reference SQL."""

from __future__ import annotations

import importlib
import inspect

import pytest

from panelwright.operators.groups import SLICE_ROWS_CONF
from panelwright.plans.registry import all_queries
from tests.support import assert_same_rows, configured, run_sql

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
# These queries subtract large, nearly equal numbers, so the last digits depend on summation order.
ABSOLUTE_TOLERANCE = {
    "rolling_trend": 1e-6,
    "series_breaks": 1e-6,
    "trend_counterfactual": 1e-6,
}
ORDERED_WITHIN_GROUPS = [
    "growth_rates",
    "shock_impact",
    "rank_and_score",
    "growth_leaders",
    "growth_anomalies",
    "shock_summary_by_group",
    "rank_movements",
    "peer_group_ranks",
    "composite_index",
    "area_scorecard",
    "cross_section_inequality",
    "series_gaps",
    "store_latest_panel",
    "revision_history",
    "revision_size_summary",
    "indicator_correlations",
]
QUERIES_WITHOUT_SQL = {
    "fetch_live_indicators",
    "fetch_recorded_indicators",
    "sample_series",
    "approx_section_quantiles",
    "approx_ranks",
    "approx_distinct_coverage",
    "coverage_adjusted_trend",
    "dominance_tiers",
    "convergence_clubs",
    "similar_areas",
    "area_clusters",
    "principal_component_index",
    "forecast_next_year",
    "recovery_classifier",
    "estimate_unreported_values",
}


def assert_query_matches_sql(spark, name, data_dir):
    expected = run_sql(SQL_BY_QUERY[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(
        QUERIES[name](spark, data_dir).toArrow(),
        expected,
        ABSOLUTE_TOLERANCE.get(name, 1e-9),
    )


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, name, data):
    assert_query_matches_sql(spark, name, request.getfixturevalue(data))


@pytest.mark.parametrize("name", ORDERED_WITHIN_GROUPS)
def test_results_are_unchanged_by_slicing_and_shuffle_joins(spark, awkward_data, name):
    with configured(
        spark, {SLICE_ROWS_CONF: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_query_matches_sql(spark, name, awkward_data)


def test_only_fetches_samples_sketches_and_models_lack_reference_sql():
    assert set(QUERIES) - set(SQL_BY_QUERY) == QUERIES_WITHOUT_SQL


def test_every_query_has_one_line_docstring():
    assert [
        name
        for name, query in QUERIES.items()
        if len((inspect.getdoc(query) or "").splitlines()) != 1
    ] == []
