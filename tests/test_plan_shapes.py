"""Physical plan regression tests: shuffle counts, predicate pushdown, column pruning and absence of Python UDFs."""

from __future__ import annotations

import re

import pytest

from panelwright import Tables
from panelwright.jobs import results
from panelwright.plans.registry import all_queries
from panelwright.storage.exports import sort_for_write
from tests.support import configured, get_physical_plan

QUERIES = all_queries()
EXPECTED_SHUFFLE_COUNTS = {
    "select_series": 0,
    "growth_rates": 1,
    "shock_impact": 1,
    "rank_and_score": 1,
    "shock_impact_by_scenario": 1,
    "wide_panel": 1,
    "compound_growth": 1,
    "rolling_trend": 1,
    "improvement_streaks": 1,
    "series_breaks": 1,
    "fetch_retry_outcomes": 1,
    "growth_anomalies": 2,
    "growth_leaders": 2,
    "cross_section_inequality": 2,
    "peer_group_ranks": 2,
}


@pytest.mark.parametrize(("name", "n_shuffles"), EXPECTED_SHUFFLE_COUNTS.items())
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    spark, small_data, name, n_shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    assert len(re.findall(r"\bExchange ", plan)) == n_shuffles
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_growth_is_computed_and_sorted_for_export_in_one_shuffle(spark, small_data):
    growth_df = results.analyse(Tables(spark, small_data).observations, ["obs_id"])[
        "growth_rates"
    ]
    assert (
        get_physical_plan(
            sort_for_write(growth_df, *results.EXPORT_ORDER["growth_rates"])
        ).count("Exchange ")
        == 1
    )


def test_year_filters_are_pushed_down_and_unused_columns_are_pruned(spark, small_data):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(QUERIES["shock_impact"](spark, small_data))
    assert (
        "In(time_period, [2018,2019])" in plan and "EqualTo(time_period,2020)" in plan
    )
    assert "unit_measure" not in plan


def test_growth_leaders_apply_window_group_limit_before_shuffle(spark, small_data):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(QUERIES["growth_leaders"](spark, small_data)),
    )


@pytest.mark.parametrize(
    "name", ["normalise_records", "truncated_responses", "live_run_verdicts"]
)
def test_response_body_is_parsed_into_records_once(spark, small_data, name):
    assert (
        get_physical_plan(QUERIES[name](spark, small_data)).count(
            "sealed,MapType(StringType,ArrayType(StructType"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    ["select_series", "harmonise_codes", "peer_group_ranks", "panel_completeness"],
)
def test_catalogue_joins_respect_broadcast_threshold(spark, small_data, name):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_physical_plan(QUERIES[name](spark, small_data))
