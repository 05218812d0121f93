"""Tests that large jobs limit memory and disk usage by bounding partition size, file size and shuffle volume."""

from __future__ import annotations

import gzip
import json
import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from panelwright import Tables
from panelwright.jobs import results
from panelwright.operators.groups import SLICE_ROWS_CONF, Groups
from panelwright.plans.registry import all_queries
from panelwright.schema import PANEL_KEY
from panelwright.storage.exports import sort_for_write, write_json
from tests.support import configured, write_data_dir, get_physical_plan, record, rows

QUERIES = all_queries()
RECORDS = [
    record(
        year,
        100 + (7 * area + year) % 13 + 900 * (area == year % 40),
        f"A{area:02d}",
        indicator,
    )
    for area in range(40)
    for indicator in ("ONE", "TWO")
    for year in range(2018, 2024)
]
# With 64-row slices, group sizes are counted exactly and no group in RECORDS is split. The records need 24 tasks.
SMALL_TASKS_CONF = {"spark.panelwright.taskRows": "20", SLICE_ROWS_CONF: "64"}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("scaling"), observations=RECORDS)


def get_shuffle_partition_counts(df):
    """Return the partition count of each shuffle, in reverse execution order."""
    return [
        int(count)
        for count in re.findall(
            r"Exchange \w+partitioning\(.*, (\d+)\), ", get_physical_plan(df)
        )
    ]


def read_gzip_part_files(folder):
    return [
        gzip.decompress(path.read_bytes()).decode().splitlines()
        for path in sorted(folder.glob("part-*"))
    ]


def test_exported_results_are_compressed_complete_and_sorted(spark, data, tmp_path):
    with configured(
        spark, SMALL_TASKS_CONF | {"spark.panelwright.outputRoot": str(tmp_path)}
    ):
        counts = dict(
            rows(QUERIES["export_results"](spark, data), "output_name", "n_rows")
        )
    for name, n_rows in (
        ("growth_rates", 400),
        ("covid_impact", 80),
        ("rankings", 480),
    ):
        json_parts, csv_parts = (
            read_gzip_part_files(tmp_path / "export_results" / f"{name}.{fmt}")
            for fmt in ("json", "csv")
        )
        assert sum(map(len, json_parts)) == counts[f"{name}.json"] == n_rows
        assert (
            sum(len(part) - 1 for part in csv_parts) == counts[f"{name}.csv"] == n_rows
        )
        assert all(part[0].startswith("ref_area,") for part in csv_parts)
    parts = read_gzip_part_files(tmp_path / "export_results" / "growth_rates.json")
    keys = [
        [json.loads(line)[column] for column in PANEL_KEY]
        for part in parts
        for line in part
    ]
    assert keys == sorted(keys)


@pytest.mark.parametrize("name", ["growth_rates", "rankings"])
def test_export_sort_partitions_scale_with_row_count(spark, data, name):
    with configured(spark, SMALL_TASKS_CONF):
        dataset = results.analyse(Tables(spark, data).observations, ["obs_id"])[name]
        assert get_shuffle_partition_counts(
            sort_for_write(dataset, *results.EXPORT_ORDER.get(name, ()))
        ) == [24]


@pytest.mark.parametrize(
    ("name", "widths"), [("growth_leaders", [8, 24]), ("compound_growth", [24])]
)
def test_series_sort_partitions_scale_with_row_count(spark, data, name, widths):
    expected = rows(QUERIES[name](spark, data))
    with configured(spark, SMALL_TASKS_CONF):
        result = QUERIES[name](spark, data)
        assert get_shuffle_partition_counts(result) == widths
        assert expected and rows(result) == expected


def test_anomaly_medians_share_one_shuffle_into_small_partitions(spark, data):
    expected = rows(QUERIES["growth_anomalies"](spark, data))
    with configured(spark, SMALL_TASKS_CONF):
        result = QUERIES["growth_anomalies"](spark, data)
        assert get_shuffle_partition_counts(result) == [24, 24]
        assert expected and rows(result) == expected


def test_large_group_slices_are_ranked_in_small_partitions(spark):
    input_df = spark.range(480).selectExpr("id DIV 1000 AS name", "id AS value")
    with configured(spark, SMALL_TASKS_CONF):
        ranked_df = Groups.measure(input_df, ["name"]).rank(input_df, "value")
        assert 24 in get_shuffle_partition_counts(ranked_df)
        assert rows(ranked_df, "value", "rank") == [
            (value, value + 1) for value in range(480)
        ]


def test_analysis_shuffle_files_are_cleaned_up_before_export_write(
    spark, data, tmp_path
):
    local_dirs = [
        str(local_dir)
        for local_dir in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    ]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    def write_json_spy(*args):
        leftover_files.append(list_shuffle_files() - existing_files)
        write_json(*args)

    datasets = results.analyse(Tables(spark, data).observations, ["obs_id"])
    existing_files = list_shuffle_files()
    leftover_files = []
    with mock.patch.dict(results.WRITERS, json=write_json_spy):
        results.export(datasets, str(tmp_path))
    assert leftover_files == [set()] * 3
    assert len(datasets["rankings"].collect()) == len(RECORDS)


def test_csv_export_of_large_input_split_is_read_in_multiple_partitions(
    spark, tmp_path
):
    input_df = spark.range(600_000, numPartitions=1).select(
        F.col("id").alias("obs_id"), F.lit("a\nb").alias("ref_area")
    )
    input_df.write.parquet(f"{tmp_path}/observations.parquet")
    reloaded_df = QUERIES["export_panel_csv"](spark, str(tmp_path)).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = reloaded_df.groupBy("task", "ref_area").count()
    assert rows(partition_counts, "ref_area", "count") == [
        ("a\nb", 100_000),
        ("a\nb", 500_000),
    ]


def make_large_records(spark):
    """Return 160 MB of synthetic text in one partition, with a row count well below the per-file limit."""
    return spark.range(40_000, numPartitions=1).selectExpr(
        "id AS obs_id", "repeat('a,b\\n', 1000) AS indicator_name"
    )


@pytest.mark.parametrize(
    ("name", "part"),
    [
        ("export_panel_csv", F.spark_partition_id),
        ("export_panel_json", F.input_file_name),
    ],
)
def test_panel_with_long_strings_is_read_back_in_bounded_parts(
    spark, tmp_path, name, part
):
    make_large_records(spark).write.parquet(f"{tmp_path}/observations.parquet")
    part_counts = (
        QUERIES[name](spark, str(tmp_path))
        .withColumn("part", part())
        .groupBy("part", "indicator_name")
        .count()
    )
    assert rows(part_counts, "count", "indicator_name") == [
        (8_000, "a,b\n" * 1000),
        (32_000, "a,b\n" * 1000),
    ]


def test_export_limits_file_size_for_long_strings(spark, tmp_path):
    json_output, csv_output = results.export(
        {"names": make_large_records(spark)}, str(tmp_path), "gzip"
    )
    for output in (json_output, csv_output):
        grouped_by_file = (
            output.read(spark).withColumn("file", F.input_file_name()).groupBy("file")
        )
        file_stats = (
            grouped_by_file.agg(F.min("obs_id"), F.max("obs_id"), F.count("*"))
            .orderBy("file")
            .drop("file")
        )
        assert file_stats.collect() == [(0, 31_999, 32_000), (32_000, 39_999, 8_000)]
        assert output.n_rows == 40_000


def test_series_keep_small_partitions_with_heavily_duplicated_record(
    spark, data, tmp_path
):
    skewed_data_dir = write_data_dir(tmp_path, observations=RECORDS + RECORDS[:1] * 120)
    expected = rows(QUERIES["growth_leaders"](spark, data))
    with configured(spark, SMALL_TASKS_CONF):
        assert (
            Tables(spark, skewed_data_dir).panel_by_series.rdd.getNumPartitions() == 30
        )
        assert (
            expected
            and rows(QUERIES["growth_leaders"](spark, skewed_data_dir)) == expected
        )


@pytest.mark.parametrize("name", ["rank_movements", "section_bounds"])
def test_cross_section_windows_use_small_partitions(spark, data, name):
    expected = rows(QUERIES[name](spark, data))
    with configured(spark, SMALL_TASKS_CONF):
        result = QUERIES[name](spark, data)
        assert re.search(
            r"Exchange hashpartitioning\(indicator_id#\d+, time_period#\d+L, 24\)",
            get_physical_plan(result),
        )
        assert expected and rows(result) == expected


def test_json_panel_export_is_compressed_unless_disabled(spark, data, tmp_path):
    export_dir = tmp_path / "export_panel_json"
    expected = rows(Tables(spark, data).observations)
    with configured(spark, {"spark.panelwright.outputRoot": str(tmp_path)}):
        assert rows(QUERIES["export_panel_json"](spark, data)) == expected
        gzip_parts = read_gzip_part_files(export_dir)
        with configured(spark, {"spark.panelwright.exportCompression": "none"}):
            assert rows(QUERIES["export_panel_json"](spark, data)) == expected
    assert [
        tuple(json.loads(line).values()) for part in gzip_parts for line in part
    ] == expected
    assert [
        path.read_text().splitlines() for path in sorted(export_dir.glob("part-*"))
    ] == gzip_parts


@pytest.mark.parametrize(
    ("n_areas", "dealt_by"),
    [(40, r"ref_area#\d+"), (1, "obs_id#.*")],
    ids=["even", "one area"],
)
def test_codes_are_harmonised_in_small_partitions(spark, tmp_path, n_areas, dealt_by):
    input_records = [
        record(2020, 1, f" a{i % n_areas}", obs_id=i) for i in range(240)
    ] * 2
    areas = [
        {"ref_area": f"A{i}", "area_name": "Listed", "tracked": True}
        for i in range(n_areas)
    ]
    with configured(spark, SMALL_TASKS_CONF):
        result = QUERIES["harmonise_codes"](
            spark, write_data_dir(tmp_path, observations=input_records, areas=areas)
        )
        assert re.search(
            rf"Exchange hashpartitioning\({dealt_by}, 24\)", get_physical_plan(result)
        )
        assert get_shuffle_partition_counts(result).count(24) == 1
        assert rows(result, "obs_id", "ref_area", "ref_area_name", "area_match") == [
            (i, f"A{i % n_areas}", "Listed", "repaired") for i in range(240)
        ]
