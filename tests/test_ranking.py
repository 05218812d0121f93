from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import SparkRuntimeException

from panelwright import Tables, rank_and_score
from panelwright.operators import ranking
from tests.support import observations, panel, record, rows


def make_cross_section(values):
    return [record(2020, value, f"A{i:03d}") for i, value in enumerate(values)]


@pytest.mark.parametrize(
    ("values", "lower_is_better", "ranks", "scores"),
    [
        pytest.param(
            [300, 100, 200], None, [1, 3, 2], [100, 0, 50], id="highest first"
        ),
        pytest.param(
            [0, 50, 100], [], [3, 2, 1], [0, 50, 100], id="scores span the range"
        ),
        pytest.param(
            [2, 8],
            ["IND"],
            [1, 2],
            [0, 100],
            id="polarity flips the rank but not the score",
        ),
        pytest.param([9, 9, 4], None, [1, 1, 3], [100, 100, 0], id="ties leave a gap"),
        pytest.param([7, 7], None, [1, 1], [50, 50], id="all equal"),
        pytest.param([0.0, -0.0], None, [1, 1], [50, 50], id="both zeros are equal"),
        pytest.param([-3], None, [1], [50], id="alone"),
    ],
)
def test_ranks_and_scores_single_cross_section(
    spark, values, lower_is_better, ranks, scores
):
    result = rank_and_score(
        observations(spark, make_cross_section(values)), lower_is_better
    )
    assert [
        row[1:] for row in rows(result, "ref_area", "rank", "normalised_score")
    ] == list(zip(ranks, scores))


def test_ranking_includes_duplicates_and_null_areas(spark):
    df = observations(
        spark,
        [record(2020, 5), record(2020, 5), record(2020, 9, None), record(2020, 1)],
    )
    assert rows(rank_and_score(df), "rank", "ref_area") == [
        (1, None),
        (2, "AAA"),
        (2, "AAA"),
        (4, "AAA"),
    ]


@pytest.mark.parametrize(
    ("faulty", "reason"),
    [
        (record(2020, None), "no_value"),
        (record(2020, math.inf), "no_value"),
        (record(2020, 1, indicator=None), "no_indicator"),
        (record("FY2020", 1), "bad_period"),
    ],
)
def test_invalid_record_is_dropped_or_raises_in_strict_mode(spark, faulty, reason):
    df = observations(spark, [record(2020, 5), faulty])
    assert rows(rank_and_score(df), "obs_value", "rank") == [(5, 1)]
    with pytest.raises(SparkRuntimeException, match=reason):
        rank_and_score(df, strict=True).count()


def test_lower_is_better_rejects_bare_string(spark):
    with pytest.raises(TypeError, match="collection"):
        rank_and_score(observations(spark, make_cross_section([1])), "IND")


def test_catalogue_and_list_give_same_polarity(spark, small_data):
    tables = Tables(spark, small_data)
    ids = [
        row.indicator_id for row in tables.indicators.collect() if row.lower_is_better
    ]
    from_catalogue = rows(rank_and_score(tables.observations, tables.indicators))
    assert (
        rows(rank_and_score(tables.observations.repartition(7), ids)) == from_catalogue
    )


def test_gini_matches_pairwise_difference_formula(spark, any_group_size):
    values = random.Random(3).choices([0, 0, 1, 2, 2, 5, 40, 40], k=31)
    abs_diff_sum = sum(abs(a - b) for a in values for b in values)
    expected = (
        31,
        abs_diff_sum / (2 * 31 * sum(values)),
        sum(sorted(values)[-4:]) / sum(values) * 100,
    )
    result = ranking.compute_inequality(panel(spark, make_cross_section([*values, -7])))
    assert rows(result, "n_areas", "gini", "top_tenth_share_pct") == [
        pytest.approx(expected)
    ]


def test_inequality_is_null_when_all_values_are_zero(spark):
    assert rows(
        ranking.compute_inequality(panel(spark, make_cross_section([0, 0]))),
        "gini",
        "top_tenth_share_pct",
    ) == [(None, None)]
