"""Tests for the built-in queries with non-default settings and unusually large catalogues."""

from __future__ import annotations

import logging
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelwright.plans.registry import all_queries
from panelwright.plans.settings import CONF_PREFIX
from panelwright.sources.tables import SCHEMAS
from panelwright.storage.workspace import list_names, get_shared_root
from tests.support import (
    configured,
    write_data_dir,
    record,
    make_revision,
    rows,
    make_series,
    write_parquet,
)

QUERIES = all_queries()
EXTRA_ROWS = 2_100


def test_database_and_years_are_configurable(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        observations=[
            *make_series({1998: 1, 1999: 2, 2020: 3}),
            record(1999, 4, database_id="OTHER"),
        ],
        indicators=[{"indicator_id": "IND", "tracked": True}],
        areas=[{"ref_area": "AAA", "tracked": True}],
    )
    with configured(
        spark, {f"{CONF_PREFIX}database": "DB", f"{CONF_PREFIX}years": "1999, 1998"}
    ):
        assert rows(QUERIES["select_series"](spark, data_dir), "obs_value") == [
            (1,),
            (2,),
        ]


def test_exports_and_reports_are_written_to_output_root(
    spark, small_data, tmp_path, caplog
):
    scratch_before = list_names(spark, get_shared_root(spark))
    with configured(
        spark, {f"{CONF_PREFIX}outputRoot": str(tmp_path)}
    ), caplog.at_level(logging.INFO, "panelwright"):
        output_names = rows(QUERIES["export_results"](spark, small_data), "output_name")
        assert list_names(spark, get_shared_root(spark)) == scratch_before
        QUERIES["forecast_next_year"](spark, small_data)
    assert output_names == sorted(
        (path.parent.name,) for path in tmp_path.glob("export_results/*/_SUCCESS")
    )
    (report_path,) = tmp_path.glob("forecast_errors/run-*")
    assert (
        pq.read_table(report_path).num_rows
        == caplog.text.count("forecast_errors: ")
        > 0
    )


def test_incremental_load_resumes_across_processes(spark, tmp_path):
    january = make_revision(1, 3, 2020, 1)
    february = make_revision(2, 35, 2020, 2)
    cli_args = [
        "query",
        "incremental_load_resume",
        "--output-root",
        f"{tmp_path}/kept",
        "--data-dir",
    ]
    script = (
        "import sys; from pyspark.sql import SparkSession; from panelwright import cli;"
        "SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate();"
        "sys.exit(cli.main())"
    )
    first_data_dir = write_data_dir(tmp_path / "first", revisions=[january])
    subprocess.run(
        [sys.executable, "-c", script, *cli_args, first_data_dir],
        cwd=Path(__file__).parents[1],
        check=True,
    )

    with configured(spark, {f"{CONF_PREFIX}outputRoot": f"{tmp_path}/kept"}):
        log_df = QUERIES["incremental_load_resume"](
            spark, write_data_dir(tmp_path / "second", revisions=[february])
        )
    assert [row[1:] for row in rows(log_df)] == [(1, 1, 0, 0, 1), (1, 0, 1, 0, 1)]


@pytest.fixture(scope="module")
def long_catalogues(spark, small_data, tmp_path_factory) -> str:
    """Extend the small dataset with many scenarios and many tracked lower-is-better indicators without observations."""
    data_dir = tmp_path_factory.mktemp("long")
    common_fields = {
        "database_id": "DB",
        "lower_is_better": True,
        "additive": False,
        "tracked": True,
    }
    extra_rows_by_table = {
        "indicators": [
            {"indicator_id": f"UNREPORTED_{i}"} | common_fields
            for i in range(EXTRA_ROWS)
        ],
        "shock_scenarios": [
            (100 + i, None, [1900 + i % 3], 2020, 2023) for i in range(EXTRA_ROWS)
        ],
    }
    for name, ddl in SCHEMAS.items():
        source_path = Path(small_data, f"{name}.parquet")
        target_path = data_dir / f"{name}.parquet"
        if name in extra_rows_by_table:
            write_parquet(
                target_path,
                pq.read_table(source_path).to_pylist() + extra_rows_by_table[name],
                ddl,
            )
        else:
            target_path.symlink_to(source_path)
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "live_run_export",
        "offline_run_export",
        "similar_areas",
        "area_clusters",
        "principal_component_index",
        "shock_impact_by_scenario",
    ],
)
def test_catalogue_entries_without_data_do_not_affect_results(
    spark, small_data, long_catalogues, name
):
    assert rows(QUERIES[name](spark, long_catalogues)) == rows(
        QUERIES[name](spark, small_data)
    )


@pytest.mark.parametrize(
    "name", ["polarity_list_check", "panel_completeness", "estimate_unreported_values"]
)
def test_reports_every_indicator_in_large_catalogue(spark, long_catalogues, name):
    unreported_df = QUERIES[name](spark, long_catalogues).filter(
        "indicator_id LIKE 'UNREPORTED%'"
    )
    assert unreported_df.select("indicator_id").distinct().count() == EXTRA_ROWS
