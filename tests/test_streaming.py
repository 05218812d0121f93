"""Tests for streaming jobs, run one batch at a time. Each batch restarts the job from its checkpoint."""

from __future__ import annotations

import itertools
from unittest import mock

import pytest

from panelwright import Tables
from panelwright.schema import API_RESPONSES_SCHEMA, INDICATORS_SCHEMA, REVISIONS_SCHEMA
from panelwright.storage.keyed_table import KeyedTable
from panelwright.streaming import feed, fetches
from panelwright.streaming.replay import replay
from tests.support import (
    make_raw_record,
    response,
    make_revision,
    rows,
    stopping_at,
    table,
    write_parquet,
)

MINUTE_IN_DAYS = 1 / 1440


@pytest.fixture
def fed(spark, tmp_path):
    """Wrap a streaming job in a function that processes a batch of rows and returns the job's output table."""
    file_ids = itertools.count()

    def make_runner(job_factory, schema=REVISIONS_SCHEMA):
        def run_batch(*records):
            if records:
                write_parquet(
                    tmp_path / "inbox" / f"{next(file_ids)}.parquet", records, schema
                )
            stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox")
            return job_factory(stream, f"{tmp_path}/job").catch_up(state_partitions=2)

        return run_batch

    return make_runner


def test_stale_revision_does_not_overwrite_or_restore_deleted_values(fed):
    run_batch = fed(feed.current_values)
    run_batch(make_revision(1, 5, 2020, 1), make_revision(2, 5, 2021, 2))
    run_batch(make_revision(3, 6, 2021, None))
    result = run_batch(make_revision(4, 1, 2020, 9), make_revision(2, 5, 2021, 2))
    assert rows(result, "time_period", "obs_value", "revision_id") == [(2020, 1, 1)]


def test_state_partitions_are_independent_of_session_shuffle_partitions(
    spark, fed, tmp_path
):
    fed(feed.current_values)(make_revision(1, 5, 2020, 1))
    assert sorted(
        path.name for path in tmp_path.glob("job/checkpoint/state/0/[0-9]*")
    ) == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_growth_updates_following_year_and_recovers_from_mid_batch_failure(fed):
    run_batch = fed(feed.growth)
    columns = ("time_period", "prev_year", "growth_rate_pct")
    assert rows(
        run_batch(make_revision(1, 1, 2018, 10), make_revision(2, 1, 2020, 40)),
        *columns,
    ) == [(2020, 2018, 300)]
    with stopping_at("table", version=1):
        run_batch(make_revision(3, 2, 2019, 20))
    assert rows(run_batch(), *columns) == [(2019, 2018, 100), (2020, 2019, 100)]
    assert (
        rows(
            run_batch(make_revision(4, 3, 2018, None), make_revision(5, 3, 2019, None))
        )
        == []
    )


def test_single_key_batch_reads_only_one_bucket(fed):
    run_batch = fed(feed.growth)
    run_batch(*(make_revision(i, 1, 2018, 10, area=f"A{i}") for i in range(40)))
    with mock.patch.object(
        KeyedTable, "_load", autospec=True, side_effect=KeyedTable._load
    ) as load_spy:
        result = run_batch(make_revision(40, 2, 2019, 15, area="A7"))
    loaded_parts = [
        part
        for call in load_spy.call_args_list
        if call.args[0].path.endswith("inputs")
        for part in call.args[1]
    ]
    assert len({part.partition("/")[2] for part in loaded_parts}) == 1
    assert rows(result, "ref_area", "growth_rate_pct") == [("A7", 50)]


def test_revisions_update_recovered_flag(fed):
    run_batch = fed(feed.impact)
    assert rows(
        run_batch(make_revision(1, 1, 2019, 10), make_revision(2, 1, 2023, 9)),
        "recovered",
    ) == [(False,)]
    assert rows(run_batch(make_revision(3, 2, 2018, 8)), "recovered") == [(True,)]
    assert rows(run_batch(make_revision(4, 3, 1999, 1)), "recovered") == [(True,)]


def test_withdrawing_top_value_promotes_next_ranked_area(fed):
    run_batch = fed(lambda stream, job_dir: feed.leaders(stream, job_dir, places=1))
    initial_df = run_batch(
        *(make_revision(value, 1, 2020, value, area=f"A{value}") for value in (1, 2, 3))
    )
    assert rows(initial_df, "ref_area", "normalised_score") == [("A3", 100)]
    assert rows(
        run_batch(make_revision(4, 2, 2020, None, area="A3")),
        "ref_area",
        "normalised_score",
    ) == [("A2", 100)]


def test_alerts_are_deduplicated_regardless_of_lateness(spark, fed):
    indicators_df = table(
        spark,
        [{"indicator_id": "IND", "valid_min": 0.0, "valid_max": 100.0}],
        INDICATORS_SCHEMA,
    )
    run_batch = fed(lambda stream, job_dir: feed.alerts(stream, job_dir, indicators_df))
    assert rows(run_batch(make_revision(1, 1, 2020, 100))) == []
    run_batch(
        make_revision(2, 1, 2020, 101), make_revision(3, 300, 2020, 1, indicator=None)
    )
    result = run_batch(make_revision(2, 1, 2020, 101))
    assert rows(result, "revision_id", "alert_kind") == [
        (2, "above_max"),
        (3, "unknown_indicator"),
    ]


def test_late_revision_merges_two_release_sessions(fed):
    run_batch = fed(feed.releases)
    count_columns = ("n_revisions", "n_withdrawn", "n_late")
    assert (
        rows(
            run_batch(
                make_revision(1, 0, 2020, 1),
                make_revision(2, 60 * MINUTE_IN_DAYS, 2020, 1),
            ),
            *count_columns,
        )
        == [(1, 0, 0)] * 2
    )
    late_revision = make_revision(3, 30 * MINUTE_IN_DAYS, 2020, None, delay_days=9)
    assert rows(
        run_batch(late_revision, make_revision(1, 0, 2020, 1)), *count_columns
    ) == [(3, 1, 1)]


def test_replayed_response_batch_is_not_appended_twice(fed, tmp_path):
    run_batch = fed(fetches.landed_records, API_RESPONSES_SCHEMA)
    run_batch(
        response(1, [make_raw_record(), make_raw_record(OBS_VALUE="n/a")]),
        response(2, "", 503),
    )
    for commit_file in (tmp_path / "job" / "checkpoint" / "commits").iterdir():
        commit_file.unlink()
    assert rows(
        run_batch(response(3, [make_raw_record()])),
        "response_id",
        "record_no",
        "disposition",
        "reason",
    ) == [
        (1, 0, "kept", None),
        (1, 1, "quarantined", "unparsable"),
        (2, None, "failed", "http_error"),
        (3, 0, "kept", None),
    ]


def test_fetch_health_windows_include_attempts_logged_days_late(fed):
    run_batch = fed(fetches.fetch_health, API_RESPONSES_SCHEMA)
    run_batch(response(1, "", elapsed_ms=10), response(9_000, ""))
    result = run_batch(response(2, None, None, error_kind="timeout", elapsed_ms=30))
    metrics = rows(result, "n_attempts", "n_timeouts", "error_pct", "mean_elapsed_ms")
    assert metrics == [(1, 0, 0, None)] * 4 + [(2, 1, 50, 20)] * 4


def test_replay_streams_entire_table_in_multiple_batches(spark, small_data, tmp_path):
    tables = Tables(spark, small_data)
    job = feed.current_values(
        replay(tables, "revisions", f"{tmp_path}/staging", batches=4), f"{tmp_path}/job"
    )
    query = job.start(every="0 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    batch_sizes = [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    assert (len(batch_sizes), sum(batch_sizes)) == (4, tables.revisions.count())
