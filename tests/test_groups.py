"""Check ordered per-group operations against brute-force results, using both the unsliced and sliced plans."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelwright.operators.groups import Groups, median_of_ranked
from panelwright.operators.slicing import with_bucket_index
from tests.support import configured, rows, table

RNG = random.Random(5)
VALUES_BY_GROUP = {
    "large": [float(RNG.randrange(60)) for _ in range(150)],
    "tied": [7.0] * 60 + [1.0, 9.0],
    "pair": [2.0, -2.0],
    "single": [0.0],
}


@pytest.fixture
def members(spark):
    data = [
        (name, position, value)
        for name, values in VALUES_BY_GROUP.items()
        for position, value in enumerate(values)
    ]
    return table(spark, data, "name string, position int, value double").repartition(5)


@pytest.fixture
def groups(members, any_group_size, request):
    measured_groups = Groups.measure(members, ["name"])
    assert measured_groups.need_slicing == (
        request.node.callspec.params["any_group_size"] == "sliced"
    )
    return measured_groups


def test_rank_includes_group_size_and_bounds(members, groups):
    expected = [
        (
            name,
            position,
            value,
            1 + sum(other < value for other in values),
            len(values),
            min(values),
            max(values),
        )
        for name, values in VALUES_BY_GROUP.items()
        for position, value in enumerate(values)
    ]
    assert rows(groups.rank(members, "value", bounds_of="value")) == sorted(expected)
    assert rows(
        groups.rank(members, "value", bounds_of="value", stored=True)
    ) == sorted(expected)


def test_median(members, groups):
    expected = sorted(
        (name, statistics.median(values)) for name, values in VALUES_BY_GROUP.items()
    )
    ranked_df = groups.rank(members, "value")
    assert (
        rows(ranked_df.groupBy("name").agg(median_of_ranked("value").alias("median")))
        == expected
    )
    assert (
        rows(
            groups.attach_median(members, "value", "median")
            .select("name", "median")
            .distinct()
        )
        == expected
    )


def test_top_keeps_all_ties(members, groups):
    expected = [
        (name, value, rank)
        for name, values in VALUES_BY_GROUP.items()
        for value in values
        if (rank := 1 + sum(other > value for other in values)) <= 3
    ]
    assert rows(
        groups.top(members, -F.col("value"), 3), "name", "value", "rank"
    ) == sorted(expected)


def test_lag_and_lead_respect_nulls(members, groups):
    sparse_df = members.withColumn(
        "value", F.when(F.col("position") % 3 != 0, F.col("value"))
    )
    value_by_key = {(row.name, row.position): row.value for row in sparse_df.collect()}
    result = groups.lead(
        groups.lag(sparse_df, "value", "before", "position"),
        "value",
        "after",
        "position",
    ).collect()
    assert len(result) == len(value_by_key)
    for row in result:
        assert row.before == value_by_key.get((row.name, row.position - 1))
        assert row.after == value_by_key.get((row.name, row.position + 1))


@pytest.mark.parametrize("stored", [False, True])
def test_lag_assigns_previous_distinct_value_to_exactly_one_duplicate(
    members, groups, stored
):
    expected = Counter(
        (name, value, prev_value)
        for name, values in VALUES_BY_GROUP.items()
        for value, prev_value in zip(sorted(values), [None, *sorted(values)])
    )
    assert (
        Counter(
            rows(
                groups.lag(
                    members.drop("position"), "value", "before", "value", stored=stored
                )
            )
        )
        == expected
    )


def test_left_join_keeps_unmatched_row_once(spark, members, groups):
    left_df = table(
        spark, [("tied", 1), ("tied", 2), ("absent", 3)], "name string, label int"
    )
    extra_df = table(
        spark, [("tied", 7)] * 3 + [("absent", 8)] * 2, "name string, more int"
    ).repartition(4)
    assert rows(groups.left_join(left_df, members)) == rows(
        left_df.join(members, "name", "left")
    )
    expected = left_df.join(members, "name", "left").join(extra_df, "name", "left")
    assert rows(groups.left_join(left_df, members, extra_df)) == rows(expected)


def test_empty_table_needs_no_slicing(members):
    assert not Groups.measure(members.limit(0), ["name"]).need_slicing


def test_bucket_index_counts_boundaries_below_value(spark):
    cases = [
        (bounds, value)
        for bounds in ([], [2], [1, 2, 2, 2, 5], list(range(7)), None)
        for value in range(-1, 9)
    ]
    result = with_bucket_index(
        table(spark, cases, "cuts array<int>, value int"),
        "cuts",
        "value",
        "below",
        2**18 - 1,
    )
    assert [row.below for row in result.collect()] == [
        sum(b < value for b in bounds or []) for bounds, value in cases
    ]


@pytest.mark.parametrize(
    "hot_value", ["xxhash64(id)", "7"], ids=["distinct values", "identical values"]
)
def test_skewed_group_is_detected_and_split_across_partitions(spark, hot_value):
    n_rows = 900_000
    skewed_df = spark.range(0, n_rows, 1, 16).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS name",
        f"if(id % 3 = 0, {hot_value}, id) AS value",
    )
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        assert not Groups.measure(skewed_df.filter("name >= 0"), ["name"]).need_slicing
        ranked_df = Groups.measure(skewed_df, ["name"]).rank(
            skewed_df, "value", stored=True
        )
        stats_df = (
            ranked_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .agg(F.count("*"), F.max("rank"))
        )
        partition_sizes = [size for _, size, _ in stats_df.collect()]
    assert sum(partition_sizes) == n_rows
    assert max(partition_sizes) < n_rows / 8
