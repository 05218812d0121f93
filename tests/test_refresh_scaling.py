"""Tests that a refresh reads and shuffles only affected data, even when the revisions are too large to broadcast."""

from __future__ import annotations

from functools import partial

import pytest

from panelwright.jobs.refresh import StoredGrowth, StoredRankings
from panelwright.operators import sieve
from panelwright.operators.panel import latest_values
from panelwright.operators.ranking import panel_ranks
from panelwright.plans import revisions, revisions_sql
from panelwright.schema import REVISIONS_SCHEMA
from panelwright.storage.keyed_table import KeyedTable
from tests.support import (
    assert_same_rows,
    configured,
    observations,
    panel,
    record,
    make_revision,
    rows,
    run_sql,
    table,
)

N_VALUES = 20_000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def values(spark):
    return spark.range(N_VALUES).selectExpr(
        "concat('A', id DIV 10) AS ref_area",
        "'IND' AS indicator_id",
        "2010 + id % 10 AS time_period",
        "double(id + 1) AS obs_value",
    )


def collect_stage_metrics(spark, job_group, action):
    """Run ``action`` with automatic broadcast joins disabled and return its stage metrics and result."""
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with configured(spark, NO_BROADCAST_CONF):
            result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long-running session, Spark evicts skipped stages from the status store first.
    retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return [store.lastStageAttempt(stage_id) for stage_id in retained_stage_ids], result


def count_shuffled_rows(spark, job_group, action):
    """Run ``action`` and return its shuffle write record count and result."""
    stages, result = collect_stage_metrics(spark, job_group, action)
    return sum(stage.shuffleWriteRecords() for stage in stages), result


def test_growth_refresh_shuffles_only_revised_series(spark, values, tmp_path):
    store = StoredGrowth(spark, str(tmp_path))
    batch = table(spark, [make_revision(1, 1, 2014, 9, area="A0")], REVISIONS_SCHEMA)
    store.create(values)
    n_shuffled, changes = count_shuffled_rows(
        spark, "growth", lambda: rows(store.refresh(batch), "ref_area", "time_period")
    )
    assert changes == [("A0", 2014), ("A0", 2015)]
    assert 0 < n_shuffled < N_VALUES / 100


def test_rankings_refresh_shuffles_affected_cross_sections_once(
    spark, values, tmp_path
):
    store = StoredRankings(spark, str(tmp_path))
    store.create(values)
    batch = table(
        spark,
        [make_revision(year, 1, year, None, area="A1") for year in range(2010, 2020)],
        REVISIONS_SCHEMA,
    )
    n_shuffled, changes = count_shuffled_rows(
        spark,
        "rankings",
        lambda: rows(store.refresh(batch), "ref_area", "old_rank", "new_rank"),
    )
    assert changes == [("A0", 2_000, 1_999)] * 10 + [("A1", 1_999, None)] * 10
    assert 0 < n_shuffled < 1.05 * N_VALUES


def test_rankings_refresh_reads_only_revised_years_and_writes_them_once(
    spark, tmp_path
):
    n_values, rows_per_year = 400_000, 20_000
    store = StoredRankings(spark, str(tmp_path))
    input_df = spark.range(n_values).selectExpr(
        "concat('A', id DIV 400) AS ref_area",
        "concat('I', id DIV 20 % 20) AS indicator_id",
        "2000 + id % 20 AS time_period",
        "double(id) AS obs_value",
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        store.create(input_df)
    for day, (value, rank) in enumerate([(n_values, 1), (-1, 1_000)]):
        batch = [
            make_revision(20 * day + i, day, 2019, value, area="A0", indicator=f"I{i}")
            for i in range(20)
        ]
        stages, changes = collect_stage_metrics(
            spark,
            f"day {day}",
            partial(store.refresh, table(spark, batch, REVISIONS_SCHEMA)),
        )
        assert changes.count() == rows_per_year
        assert (
            rows(changes.filter("ref_area = 'A0'"), "new_value", "new_rank")
            == [(value, rank)] * 20
        )
        assert (
            rows_per_year
            <= sum(stage.inputRecords() for stage in stages)
            < n_values / 2
        )
        assert (
            rows_per_year
            <= sum(stage.outputRecords() for stage in stages)
            < 1.05 * rows_per_year
        )


def test_years_first_ranking_preserves_partition_assignment(spark, values):
    with configured(spark, {"spark.panelwright.taskRows": "1000"}):
        default_df, years_first_df = (
            panel_ranks(values, years_first=flag) for flag in (False, True)
        )
    assert rows(years_first_df.selectExpr("*", "spark_partition_id() AS task")) == rows(
        default_df.selectExpr("*", "spark_partition_id() AS task")
    )


def test_rankings_refresh_handles_edge_case_revisions_and_empty_batches(
    spark, tmp_path, monkeypatch, any_group_size
):
    monkeypatch.setattr(
        "panelwright.jobs.refresh.KeyedTable", partial(KeyedTable, max_updates=2)
    )
    store = StoredRankings(spark, str(tmp_path))
    undated = {"published_at": None}
    store.create(
        panel(
            spark,
            [
                record(2020, value, area)
                for area, value in zip("ABCD", (40, 30, 20, 10))
            ],
        )
    )
    first_batch = [
        # A revision with no publication date or ID takes precedence only if its value is higher.
        *[
            make_revision(None, 0, 2020, 1, area="A") | undated,
            make_revision(None, 0, 2020, 50, area="B") | undated,
        ],
        *[
            make_revision(1, 0, 2020, None, area="C") | undated,
            make_revision(None, 9, 2020, 15, area="E"),
        ]
        * 2,
        *[
            make_revision(2, 1, 2020, 99, area=None),
            make_revision(3, 1, None, 99),
            make_revision(4, 1, 2020, 99, indicator=None),
        ],
        make_revision(5, 1, 2020, None, area="F"),
    ]
    second_batch = [
        make_revision(6, 8, 2020, 99, area="E"),
        make_revision(7, 8, 2020, 45, area="C"),
    ]
    changes_per_batch = [
        store.refresh(table(spark, batch, REVISIONS_SCHEMA))
        for batch in (first_batch, second_batch, [], first_batch)
    ]
    assert [
        rows(changes.drop("indicator_id", "time_period"))
        for changes in changes_per_batch
    ] == [
        [
            ("A", 40, 40, 1, 2),
            ("B", 30, 50, 2, 1),
            ("C", 20, None, 3, None),
            ("E", None, 15, None, 3),
        ],
        [
            ("A", 40, 40, 2, 3),
            ("C", None, 45, None, 2),
            ("D", 10, 10, 4, 5),
            ("E", 15, 15, 3, 4),
        ],
        [],
        [],
    ]
    expected_panel = panel(
        spark,
        [
            record(2020, value, area)
            for area, value in zip("ABCDE", (40, 50, 45, 10, 15))
        ],
    )
    assert rows(store.read()) == rows(panel_ranks(expected_panel).drop("n_areas"))


def test_large_panel_is_deduplicated_in_small_partitions(spark):
    input_df = observations(spark, [record(2000 + i % 100, i) for i in range(200)])
    with configured(
        spark, {"spark.panelwright.taskRows": "10", "spark.panelwright.sliceRows": "64"}
    ):
        latest_df = latest_values(input_df)
        assert latest_df.rdd.getNumPartitions() == 20
        assert rows(latest_df, "obs_value") == [(i,) for i in range(100, 200)]


def test_overloaded_key_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "BLOCKS", 1)
    key_filter = sieve.KeyFilter(spark.range(0, 3_000, 5), ["id"])
    input_df = spark.range(3_000)
    candidates = rows(key_filter.candidates(input_df))
    non_candidates = rows(key_filter.others(input_df))
    assert set(candidates) > {(key,) for key in range(0, 3_000, 5)}
    assert non_candidates and sorted(candidates + non_candidates) == rows(input_df)


@pytest.mark.parametrize("name", ["refresh_growth_rates", "refresh_rankings"])
def test_key_filter_false_positives_do_not_affect_results(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(sieve, "BLOCKS", 1)
    monkeypatch.setattr(sieve, "WORDS_PER_BLOCK", 1)
    expected = run_sql(getattr(revisions_sql, name.upper()), awkward_data)
    assert expected.num_rows > 0
    assert_same_rows(getattr(revisions, name)(spark, awkward_data).toArrow(), expected)
