"""Tests for jobs that persist tables, covering their output, failure recovery and idempotency."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest

from panelwright import Tables, read_folder
from panelwright.jobs import publish
from panelwright.jobs.loads import MonthlyLoader, RevisablePanel
from panelwright.jobs.refresh import StoredGrowth, StoredRankings
from panelwright.operators import sampling
from panelwright.operators.growth import panel_growth
from panelwright.operators.ranking import panel_ranks
from panelwright.operators.revisions import apply_revisions, get_current_revisions
from panelwright.schema import REVISIONS_SCHEMA, SERIES_KEY
from panelwright.sources.record_files import ingest_files
from panelwright.storage import exports
from tests.support import (
    configured,
    observations,
    panel,
    record,
    make_revision,
    rows,
    make_series,
    stopping_at,
    table,
)


@pytest.fixture
def tables(spark, awkward_data):
    return Tables(spark, awkward_data)


def feed(spark, *revisions):
    return table(spark, revisions, REVISIONS_SCHEMA)


def test_every_record_is_either_clean_or_quarantined(tables, tmp_path):
    clean_df, quarantine_df = publish.validate(
        tables.observations, tables.indicators, tables.areas, f"{tmp_path}/checked"
    )
    clean_ids = rows(clean_df, "obs_id")
    quarantined_ids = rows(quarantine_df, "obs_id")
    assert sorted(clean_ids + quarantined_ids) == rows(tables.observations, "obs_id")
    assert clean_ids and not set(clean_ids) & set(quarantined_ids)


def test_logs_warning_for_each_unmatched_polarity_id(tables, caplog):
    publish.check_polarity(tables.observations, tables.indicators)
    assert sorted(message.split()[0] for message in caplog.messages) == ["A_B", "PLAIN"]


def test_row_numbers_match_order_across_sorted_part_files(spark, tables, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = publish.write_sorted(tables.observations, f"{tmp_path}/sorted")
    paths = sorted((tmp_path / "sorted").glob("part-*"))
    written_ids = [
        obs_id for path in paths for obs_id in pq.read_table(path)["obs_id"].to_pylist()
    ]
    assert len(paths) > 1
    assert rows(numbered_df, "row_no", "obs_id") == list(enumerate(written_ids, 1))


def test_reload_year_overwrites_only_target_partition(spark, tmp_path):
    store = publish.YearlyPanel(spark, str(tmp_path))
    raw_df = observations(
        spark,
        [
            *make_series({2019: 1, 2020: 2, 2021: 3}),
            record(2021, None),
            record(2020, 4, "GONE"),
        ],
    )
    store.load(raw_df)
    store.load(raw_df)
    assert rows(store.read(), "time_period", "obs_value") == [
        (2019, 1),
        (2020, 2),
        (2020, 4),
        (2021, 3),
    ]
    assert rows(store.quarantine(), "obs_id", "reason") == [(4, "no_value")]

    files_before = sorted(tmp_path.glob("values/time_period=2019/*"))
    corrected_df = observations(spark, make_series({2019: 8, 2020: 9}))
    store.reload_year(corrected_df, 2020)
    store.reload_year(corrected_df, 2021)
    assert rows(store.read(), "time_period", "obs_value") == [(2019, 1), (2020, 9)]
    assert sorted(tmp_path.glob("values/time_period=2019/*")) == files_before


def test_merge_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    store = RevisablePanel(spark, str(tmp_path))
    store.create(panel(spark, make_series({2018: 1, 2019: 2, 2020: 3})))
    revisions_df = feed(
        spark,
        make_revision(1, 5, 2019, 20),
        make_revision(2, 5, 2020, None),
        make_revision(3, 5, 2021, 40),
        make_revision(4, 5, "Q1", 0),
    )
    with stopping_at("values", version=1):
        store.merge(revisions_df)
    assert rows(store.read(), "obs_value") == [(1,), (2,), (3,)]

    stale_df = feed(spark, make_revision(8, 1, 2019, 99), make_revision(9, 1, 2020, 99))
    for batch_df in (revisions_df, revisions_df, stale_df):
        store.merge(batch_df)
        assert rows(
            store.read(), "time_period", "obs_value", "merge_action", "revision_id"
        ) == [
            (2018, 1, "kept", None),
            (2019, 20, "updated", 1),
            (2021, 40, "inserted", 3),
        ]
    assert rows(store.quarantine(), "revision_id", "reason") == [(4, "bad_period")]


def test_monthly_load_recovers_from_failure_between_panel_and_log_writes(
    spark, tmp_path
):
    revisions_df = feed(
        spark,
        *[
            make_revision(1, 3, 2020, 1),
            make_revision(1, 3, 2020, 1),
            make_revision(2, 4, 2021, 2),
        ],
        *[make_revision(3, 35, 2020, None), make_revision(4, 36, 2021, 5)],
        *[make_revision(5, 10, 2020, 7, delay_days=85), make_revision(6, 96, 2022, 8)],
    )
    expected = [
        (date(2025, 1, 1), 2, 2, 0, 0, 2),
        (date(2025, 2, 1), 2, 0, 1, 1, 1),
        (date(2025, 4, 1), 2, 1, 0, 0, 2),
    ]
    loader = MonthlyLoader(spark, str(tmp_path))
    assert loader.run(revisions_df) == 1
    with stopping_at("log", version=1):
        loader.run(revisions_df, max_months=2)
    assert rows(loader.panel(), "time_period", "obs_value") == [(2020, 1), (2021, 2)]

    assert [
        MonthlyLoader(spark, str(tmp_path)).run(revisions_df) for _ in range(2)
    ] == [1, 1]
    assert rows(loader.log().drop("watermark")) == expected
    assert rows(loader.panel(), "time_period", "obs_value") == [(2021, 5), (2022, 8)]

    files_before = sorted(tmp_path.rglob("*"))
    assert loader.run(revisions_df) == 0
    assert sorted(tmp_path.rglob("*")) == files_before


def test_multi_month_run_commits_one_load_per_month(spark, tmp_path):
    loader = MonthlyLoader(spark, str(tmp_path))
    assert (
        loader.run(
            feed(
                spark,
                *(make_revision(month, 31 * month, 2020, month) for month in range(3)),
            ),
            None,
        )
        == 3
    )
    assert [rows(loader.panel(load_no), "obs_value") for load_no in range(3)] == [
        [(0,)],
        [(1,)],
        [(2,)],
    ]


@pytest.mark.parametrize(
    ("kind", "recompute"), [(StoredGrowth, panel_growth), (StoredRankings, panel_ranks)]
)
def test_incremental_refreshes_match_full_recomputation_after_failure(
    spark, tmp_path, kind, recompute
):
    other_series = make_series({2018: 150, 2019: 150, 2020: 150}, "BBB")
    store = kind(spark, str(tmp_path))
    store.create(
        panel(spark, make_series({2018: 100, 2019: 110, 2020: 120}) + other_series)
    )
    store.refresh(feed(spark, make_revision(1, 10, 2019, 200)))
    with stopping_at("table", version=2):
        store.refresh(feed(spark, make_revision(9, 90, 2019, 7)))
    store.refresh(
        feed(spark, make_revision(2, 20, 2020, 300), make_revision(3, 20, 2018, None))
    )
    store.refresh(
        feed(
            spark,
            make_revision(4, 5, 2020, 1),
            make_revision(5, 5, 2018, 1),
            make_revision(6, 30, 2021, 600),
        )
    )
    expected = recompute(
        panel(spark, make_series({2019: 200, 2020: 300, 2021: 600}) + other_series)
    )
    assert rows(store.read()) == rows(expected, *store.read().columns)


def test_refreshed_growth_matches_full_recomputation(spark, tables, tmp_path):
    store = StoredGrowth(spark, str(tmp_path))
    store.create(tables.panel)
    assert not store.refresh(tables.revisions).isEmpty()
    assert store.refresh(tables.revisions).isEmpty()
    assert rows(store.read()) == rows(
        panel_growth(
            apply_revisions(tables.panel, get_current_revisions(tables.revisions))
        )
    )


def test_refreshed_rankings_match_full_recomputation(spark, tables, tmp_path):
    store = StoredRankings(spark, str(tmp_path), tables.indicators)
    store.create(tables.panel)
    assert not store.refresh(tables.revisions).isEmpty()
    assert store.refresh(tables.revisions).isEmpty()
    revised_df = apply_revisions(tables.panel, get_current_revisions(tables.revisions))
    assert rows(store.read()) == rows(
        panel_ranks(revised_df, tables.indicators).drop("n_areas")
    )


def test_exported_series_sample_can_be_ingested_offline(spark, tables, tmp_path):
    sample_df = sampling.draw_series(tables.observations)
    exports.write_json_arrays(
        sampling.get_series_records(tables.observations, sample_df),
        str(tmp_path),
        records_per_file=100,
    )
    records_df = ingest_files(read_folder(spark, str(tmp_path)), strict=True).records
    assert rows(records_df.groupBy(*SERIES_KEY).count()) == rows(
        sample_df, *SERIES_KEY, "n_rows"
    )
