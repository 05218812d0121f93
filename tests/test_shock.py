from __future__ import annotations

import math

import pytest

from panelwright import Shock, shock_impact
from panelwright.operators import shock
from tests.support import observations, panel, record, rows, make_series


@pytest.mark.parametrize(
    ("values", "lower_is_better", "expected"),
    [
        pytest.param(
            {2018: 100, 2019: 100, 2020: 90, 2023: 105},
            None,
            (100, 90, 105, -10, True),
            id="recovered",
        ),
        pytest.param(
            {2018: 100, 2019: 100, 2020: 80, 2023: 95},
            None,
            (100, 80, 95, -20, False),
            id="not recovered",
        ),
        pytest.param(
            {2018: 5, 2019: 5, 2020: 8, 2023: 4},
            ["IND"],
            (5, 8, 4, 60, True),
            id="lower is better",
        ),
        pytest.param(
            {2018: 5, 2020: 8, 2023: 4},
            ["ind"],
            (5, 8, 4, 60, False),
            id="ids match exactly",
        ),
        pytest.param(
            {2018: 5, 2023: 5}, None, (5, None, 5, None, True), id="equal counts upward"
        ),
        pytest.param(
            {2018: 5, 2023: 5},
            ["IND"],
            (5, None, 5, None, True),
            id="equal counts downward",
        ),
        pytest.param(
            {2018: 0.1, 2019: 0.2, 2023: 0.15},
            None,
            (0.15, None, 0.15, None, True),
            id="last bits",
        ),
        pytest.param(
            {2018: 10}, None, (10, None, None, None, False), id="only a baseline"
        ),
        pytest.param(
            {2018: math.nan, 2019: 4, 2020: 2},
            None,
            (4, 2, None, -50, False),
            id="NaN is skipped",
        ),
        pytest.param(
            {2018: None, 2020: 2, 2023: 3},
            None,
            (None, 2, 3, None, False),
            id="baseline without values",
        ),
        pytest.param(
            {2018: 1, 2019: -1, 2020: -3},
            None,
            (0, -3, None, -math.inf, False),
            id="zero baseline",
        ),
        pytest.param(
            {2018: 0, 2020: 0}, None, (0, 0, None, None, False), id="zero to zero"
        ),
    ],
)
def test_shock_impact_for_single_series(spark, values, lower_is_better, expected):
    result = shock_impact(observations(spark, make_series(values)), lower_is_better)
    assert rows(result, *shock.IMPACT_MEASURES) == [pytest.approx(expected)]


def test_excludes_series_without_baseline(spark):
    assert shock_impact(observations(spark, make_series({2020: 1, 2023: 2}))).isEmpty()


def test_supports_custom_years_and_non_contiguous_baseline(spark):
    df = observations(
        spark, make_series({2005: 10, 2006: 99, 2007: 30, 2009: 15, 2012: 20})
    )
    result = shock_impact(df, shock=Shock((2005, 2007), 2009, 2012))
    assert rows(result, *shock.IMPACT_MEASURES) == [(20, 15, 20, -25, True)]


def test_duplicate_shock_and_recovery_records_produce_cartesian_product(
    spark, any_group_size
):
    records = [
        record(2019, 10),
        record(2020, 1),
        record(2020, 2),
        record(2023, 3),
        record(2023, 3),
    ]
    result = shock_impact(observations(spark, records).repartition(4))
    assert rows(result, "shock_value", "recovery_value") == [
        (1, 3),
        (1, 3),
        (2, 3),
        (2, 3),
    ]


def test_baseline_groups_by_name_and_drops_null_names(spark):
    records = [
        record(2018, 10, ref_area_name="Old"),
        record(2019, 20, ref_area_name="New"),
        record(2019, 99, indicator_name=None),
        record(2020, 5, ref_area_name=None),
    ]
    result = shock_impact(observations(spark, records))
    assert rows(result, "ref_area_name", "baseline_avg", "shock_value") == [
        ("New", 20, 5),
        ("Old", 10, 5),
    ]


def test_scenario_baseline_is_exactly_zero_when_values_cancel_out(spark):
    df = observations(spark, make_series({2001: 0.1, 2002: 0.2, 2003: -0.3, 2004: 1}))
    result = shock.compute_impact_by_scenario(
        df, {7: Shock((2001, 2002, 2003), 2004, 2030), 8: Shock((), 2004, 2005)}
    )
    assert rows(result, "scenario_id", "baseline_avg", "shock_change_pct") == [
        (7, 0, math.inf)
    ]


def test_recovery_time_finds_trough_recovery_and_relapse(spark):
    records = [
        *make_series(
            {2019: 10, 2020: 8, 2021: 6, 2022: 6, 2023: 10, 2024: 1}, "RELAPSE"
        ),
        *make_series({2018: 10, 2020: 9, 2024: 7}, "SLUMP"),
        *make_series({2019: 10, 2020: 10, 2021: 2}, "SPARED"),
    ]
    result = shock.compute_recovery_time(panel(spark, records))
    assert rows(
        result, "ref_area", "trough_year", "trough_value", "recovery_year", "relapsed"
    ) == [
        ("RELAPSE", 2021, 6, 2023, True),
        ("SLUMP", 2024, 7, None, False),
    ]
