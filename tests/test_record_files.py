"""Tests for reading JSON array files. All files are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from panelwright import DataError, read_folder
from panelwright.schema import RECORD_COLUMNS, RECORD_FILES_SCHEMA
from panelwright.sources.record_files import ingest_files
from tests.support import configured, get_physical_plan, record, rows, table


def file_name():
    return F.substring_index("file_path", "/", -1)


def files(spark, *texts):
    return table(
        spark,
        [(file_id, f"{file_id}.json", text) for file_id, text in enumerate(texts)],
        RECORD_FILES_SCHEMA,
    )


def test_reads_single_file_intact(spark, tmp_path):
    input_record = record(2020, 67_000_000, ref_area_name='Côte, "x"')
    path = tmp_path / "records.json"
    path.write_text(
        json.dumps([input_record], indent=2, ensure_ascii=False), encoding="utf-8"
    )
    records = ingest_files(read_folder(spark, str(path)), strict=True).records
    assert [row.asDict() for row in records.select(*RECORD_COLUMNS).collect()] == [
        input_record
    ]


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_folder(spark, str(tmp_path / "nowhere.json"))


def test_reads_folder_in_path_order_and_reports_empty_files(spark, tmp_path):
    (tmp_path / "b desk").mkdir()
    (tmp_path / "b desk" / "é 100%.json").write_text(json.dumps([record(2020, 2)]))
    (tmp_path / "a.json").write_text(json.dumps([record(2020, 1)]))
    (tmp_path / "c.json").write_text("")
    ingestion = ingest_files(read_folder(spark, str(tmp_path)))
    assert [
        row[-1] for row in rows(ingestion.records, *ingestion.arrival, "obs_value")
    ] == [1, 2]
    assert rows(ingestion.failures, file_name(), "reason") == [("c.json", "unreadable")]


def test_reports_hidden_files_and_ignores_commit_markers(spark, tmp_path):
    for name in (
        "a.json",
        "_2020.json",
        "b/.c.json",
        "_old/d.json",
        "b/_SUCCESS",
        "_temporary/0/e.json",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(json.dumps([record(2020, 1)]))
    ingestion = ingest_files(read_folder(spark, str(tmp_path)))
    assert rows(ingestion.records, file_name()) == [("a.json",)]
    assert rows(ingestion.failures, file_name()) == [
        (".c.json",),
        ("_2020.json",),
        ("_old",),
    ]
    with pytest.raises(DataError, match="_2020.json"):
        ingest_files(read_folder(spark, str(tmp_path / "_2020.json")), strict=True)


def test_parses_file_contents_without_shuffle(spark, tmp_path):
    (tmp_path / "a.json").write_text("[]")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            ingest_files(read_folder(spark, str(tmp_path))).records
        )
    assert "Exchange" not in plan[: plan.index("FileScan text")]


def test_nested_duplicate_key_nulls_only_affected_field(spark):
    text = '[{"obs_value": {"a": 1, "a": 2}, "time_period": 2020}, {"obs_value": 3, "freq": "{}"}, {"obs_value": "4"}]'
    records = ingest_files(files(spark, text), strict=True).records
    assert rows(records, "record_no", "obs_value", "time_period", "freq") == [
        (0, None, "2020", None),
        (1, 3, None, "{}"),
        (2, None, None, None),
    ]


def test_unreadable_file_yields_no_partial_records(spark):
    record_json = json.dumps(record(2020, 1))
    files_df = files(
        spark,
        None,
        record_json,
        f"[{record_json}, {record_json[:-5]}",
        f"[{record_json}, 3]",
        f"[{record_json}] [{record_json}]",
        "[]",
    )
    ingestion = ingest_files(files_df)
    assert ingestion.records.isEmpty()
    assert rows(ingestion.failures, "file_id", "reason") == [(0, "missing")] + [
        (n, "unreadable") for n in range(1, 5)
    ]
    with pytest.raises(DataError, match="file_id"):
        ingest_files(files_df, strict=True)


def test_reads_fields_without_normalisation(spark):
    text = '[{"time_period": 2020, "obs_value": 1e2, "extra": {}}, {"obs_value": "3", "FREQ": "A", "ref_area": ""}]'
    records = ingest_files(files(spark, text)).records
    assert rows(
        records, "record_no", "time_period", "obs_value", "freq", "ref_area"
    ) == [
        (0, "2020", 100, None, None),
        (1, None, None, None, ""),
    ]


def test_query_plan_does_not_grow_with_file_count(spark, tmp_path):
    for i in range(50):
        (tmp_path / f"delivery-{i}.json").write_text(
            json.dumps([record(2020, i)]) if i else ""
        )
    ingestion = ingest_files(read_folder(spark, str(tmp_path)))
    assert "delivery-" not in get_physical_plan(ingestion.rows)
    assert rows(ingestion.records, "obs_value") == [(i,) for i in range(1, 50)]
    assert rows(ingestion.failures, file_name()) == [("delivery-0.json",)]
