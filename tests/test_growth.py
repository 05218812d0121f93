from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import SparkRuntimeException

from panelwright import growth_rates
from panelwright.operators import growth, screening
from tests.support import observations, panel, record, rows, make_series


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        pytest.param({2020: 100, 2021: 110}, [(2021, 10)], id="rise"),
        pytest.param({2020: 200, 2021: 180}, [(2021, -10)], id="fall"),
        pytest.param(
            {2021: 150, 2019: 100, 2020: 120},
            [(2020, 20), (2021, 25)],
            id="first year has no row",
        ),
        pytest.param(
            {2018: 100, 2021: 150}, [(2021, 50)], id="a gap is not annualised"
        ),
        pytest.param({2020: 0, 2021: 100}, [(2021, math.inf)], id="up from zero"),
        pytest.param({2020: 0, 2021: -5}, [(2021, -math.inf)], id="down from zero"),
        pytest.param({2020: 0, 2021: 0}, [], id="zero to zero"),
        pytest.param(
            {2020: -10, 2021: -5}, [(2021, -50)], id="the base keeps its sign"
        ),
        pytest.param(
            {2018: 10, 2019: None, 2020: 20, 2021: 30},
            [(2021, 50)],
            id="null costs two rows",
        ),
        pytest.param(
            {2018: 10, 2019: math.nan, 2020: 20, 2021: 30},
            [(2021, 50)],
            id="so does NaN",
        ),
        pytest.param(
            {2020: 5, "2020-Q1": 99, 2021: 10},
            [(2021, 100)],
            id="a quarter is no predecessor",
        ),
    ],
)
def test_growth_rates_for_single_series(spark, values, expected):
    result = growth_rates(observations(spark, make_series(values)))
    assert rows(result, "time_period", "growth_rate_pct") == [
        pytest.approx(row) for row in expected
    ]


def test_result_includes_labels_with_current_and_previous_values(spark):
    assert growth_rates(
        observations(spark, make_series({2020: 80, 2021: 100}))
    ).first().asDict() == {
        "ref_area": "AAA",
        "ref_area_name": "An area",
        "indicator_id": "IND",
        "indicator_name": "An indicator",
        "time_period": 2021,
        "obs_value": 100,
        "prev_value": 80,
        "growth_rate_pct": 25,
    }


def test_growth_is_computed_per_series_and_excludes_null_keys(spark):
    end_values = {
        ("AAA", "X"): 2,
        ("BBB", "X"): 3,
        ("AAA", "Y"): 4,
        ("", ""): 5,
        (None, "X"): 6,
        ("AAA", None): 7,
    }
    records = [
        row
        for series_key, end in end_values.items()
        for row in make_series({2020: 1, 2021: end}, *series_key)
    ]
    result = rows(
        growth_rates(observations(spark, records)),
        "ref_area",
        "indicator_id",
        "growth_rate_pct",
    )
    assert result == [
        ("", "", 400),
        ("AAA", "X", 100),
        ("AAA", "Y", 300),
        ("BBB", "X", 200),
    ]


def test_duplicate_years_are_ordered_by_arrival(spark):
    df = observations(spark, [record(2020, 8), record(2021, 4), record(2020, 2)])
    assert rows(growth_rates(df, arrival=["obs_id"]), "prev_value", "obs_value") == [
        (2, 4),
        (8, 2),
    ]


def test_result_is_independent_of_row_order_without_arrival_columns(spark):
    records = [record(year, value) for year in (2020, 2021) for value in (1, 2, 4)]
    shuffled = random.Random(1).sample(records, len(records))
    expected = rows(growth_rates(observations(spark, records)))
    assert rows(growth_rates(observations(spark, shuffled).repartition(5))) == expected


def test_accepts_numeric_years(spark):
    df = observations(spark, make_series({2020: 4, 2021: 5}))
    assert rows(growth_rates(screening.cast_period_to_year(df)), "growth_rate_pct") == [
        (25,)
    ]


@pytest.mark.parametrize("period", ["2020-Q1", "", None])
def test_invalid_period_is_quarantined_or_raises_in_strict_mode(spark, period):
    df = observations(spark, [record(2019, 1), record(period, 2)])
    assert rows(screening.set_aside(df), "obs_id", "reason") == [(2, "bad_period")]
    with pytest.raises(SparkRuntimeException, match="bad_period"):
        growth_rates(df, strict=True).count()


def test_compound_growth_counts_gaps_as_elapsed_time(spark):
    records = (
        make_series({2010: 100, 2012: 121})
        + make_series({2010: 5}, "ONE")
        + make_series({2010: -1, 2011: 4}, "SIGN")
    )
    result = rows(
        growth.compound_growth(panel(spark, records)), "ref_area", "annual_growth_pct"
    )
    assert result == [("AAA", pytest.approx(10)), ("ONE", None), ("SIGN", None)]


def test_growth_leaders_include_all_ties_at_cutoff(spark, any_group_size):
    end_values = {"A": 9, "B": 5, "C": 5, "D": 5, "E": 2, "F": 1}
    df = panel(
        spark,
        [
            row
            for area, end in end_values.items()
            for row in make_series({2020: 1, 2021: end}, area)
        ],
    )
    assert rows(growth.growth_leaders(df, places=2), "board", "rank", "ref_area") == [
        ("highest", 1, "A"),
        ("highest", 2, "B"),
        ("highest", 2, "C"),
        ("highest", 2, "D"),
        ("lowest", 1, "F"),
        ("lowest", 2, "E"),
    ]


def test_unit_error_and_spurious_zero_are_flagged_as_anomalies(spark):
    end_values = {
        "A": 101,
        "B": 102,
        "C": 103,
        "D": 104,
        "E": 105,
        "SLIP": 103_000,
        "ZERO": 0,
    }
    df = panel(
        spark,
        [
            row
            for area, end in end_values.items()
            for row in make_series({2020: 100, 2021: end}, area)
        ],
    )
    assert rows(growth.growth_anomalies(df), "ref_area") == [("SLIP",), ("ZERO",)]
