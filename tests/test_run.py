"""End-to-end tests via the library and CLI. Files and responses are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from panelwright import (
    DataError,
    LiveService,
    RecordFiles,
    Service,
    Tables,
    cli,
    plan_requests,
    run,
)
from panelwright.jobs import results
from panelwright.schema import PANEL_KEY, LABEL_COLUMNS, RECORD_FILES_SCHEMA
from tests.support import configured, make_raw_record, record, rows, make_series, table

OUTPUT_NAMES = [
    f"{name}.{fmt}"
    for name in ("growth_rates", "covid_impact", "rankings")
    for fmt in ("json", "csv")
]
COMPLETE_PANEL = [
    record(year, 100 + 3 * area_index + year % 4, area, indicator)
    for indicator in ("PEOPLE", "OUTPUT", "JOBLESS")
    for area_index, area in enumerate(["AAA", "BBB", "CCC", "DDD", "EEE"])
    for year in range(2018, 2024)
]


def files(spark, *contents):
    texts = [
        content if isinstance(content, str) else json.dumps(content)
        for content in contents
    ]
    return RecordFiles(
        table(
            spark,
            [(n, f"{n}.json", text) for n, text in enumerate(texts)],
            RECORD_FILES_SCHEMA,
        )
    )


def read_json_lines(folder):
    return [
        json.loads(line)
        for path in sorted(folder.glob("part-*"))
        for line in path.read_bytes().splitlines()
    ]


def snapshot(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_run_writes_six_outputs_and_rerun_overwrites_only_those(spark, tmp_path):
    output_dir = tmp_path / "new" / "output"
    options = {"lower_is_better": ["JOBLESS"], "audit_dir": f"{tmp_path}/audit"}
    report = run(
        spark, files(spark, COMPLETE_PANEL), str(output_dir), strict=True, **options
    )
    assert (report.intake.n_records, report.intake.n_indicators) == (90, 3)
    assert [(output.name, output.n_rows) for output in report.outputs] == list(
        zip(OUTPUT_NAMES, [75, 75, 15, 15, 90, 90])
    )
    assert sorted(path.name for path in output_dir.iterdir()) == sorted(OUTPUT_NAMES)
    first_run_rows = [rows(output.read(spark)) for output in report.outputs]
    assert first_run_rows[0::2] == first_run_rows[1::2]

    (output_dir / "notes.txt").write_text("keep me")
    (output_dir / "rankings.csv" / "_temporary").mkdir()
    (output_dir / "rankings.csv" / "part-99999.csv").write_text(
        "left by a run that stopped"
    )
    rerun_report = run(spark, files(spark, COMPLETE_PANEL), str(output_dir), **options)
    assert [
        rows(output.read(spark)) for output in rerun_report.outputs
    ] == first_run_rows
    assert (output_dir / "notes.txt").read_text() == "keep me"


def test_non_strict_run_reports_failed_files_and_rejected_records(
    spark, tmp_path, caplog
):
    source = files(
        spark, [record(1990, 1), record("1991-Q1", 2), record(1992, None)], "[{"
    )
    report = run(
        spark,
        source,
        f"{tmp_path}/out",
        periods=["2020"],
        lower_is_better=["IND", "I.N.D"],
    )
    assert (report.intake.n_failed, report.intake.n_set_aside) == (1, 2)
    assert rows(report.ingestion.failures, "file_path", "reason") == [
        ("1.json", "unreadable")
    ]
    assert rows(report.set_aside, "record_no", "reason") == [
        (1, "bad_period"),
        (2, "no_value"),
    ]
    assert report.intake.unmatched_polarity == ["I.N.D"]
    assert "I.N.D" in caplog.text
    assert [output.n_rows for output in report.outputs] == [0, 0, 0, 0, 1, 1]
    assert [output.read(spark).count() for output in report.outputs] == [
        0,
        0,
        0,
        0,
        1,
        1,
    ]


@pytest.mark.parametrize(
    ("contents", "strict", "complaint"),
    [
        ([[]], False, "no records"),
        ([COMPLETE_PANEL, "{}"], True, "1.json: unreadable"),
        ([[*COMPLETE_PANEL, record(2020, None)]], True, "record 90: no_value"),
    ],
)
def test_run_writes_nothing_when_validation_fails(
    spark, tmp_path, contents, strict, complaint
):
    with pytest.raises(DataError, match=complaint):
        run(spark, files(spark, *contents), f"{tmp_path}/out", strict=strict)
    assert not (tmp_path / "out").exists()


def test_failure_in_one_dataset_preserves_all_existing_output(spark, tmp_path):
    results.export({"first": spark.range(1), "second": spark.range(2)}, str(tmp_path))
    before = snapshot(tmp_path)
    failing_df = spark.range(5).select(
        F.expr("if(id < 4, id, raise_error('stop')) AS id")
    )
    with pytest.raises(Exception, match="stop"):
        results.export({"first": spark.range(9), "second": failing_df}, str(tmp_path))
    assert snapshot(tmp_path) == before


def test_growth_and_impact_exports_are_sorted_across_part_files(
    spark, small_data, tmp_path
):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        results.export(
            results.analyse(Tables(spark, small_data).observations, ["obs_id"]),
            str(tmp_path),
        )
    for name, sort_columns in (
        ("growth_rates.json", PANEL_KEY),
        ("covid_impact.json", LABEL_COLUMNS),
    ):
        keys = [
            [row[column] for column in sort_columns]
            for row in read_json_lines(tmp_path / name)
        ]
        assert len(list((tmp_path / name).glob("part-*"))) > 1
        assert keys == sorted(keys)


def test_live_run_fetches_each_indicator_once_and_can_be_replayed_from_archive(
    spark, tmp_path
):
    call_log = tmp_path / "calls.log"
    body = json.dumps(
        {
            "value": [
                make_raw_record(TIME_PERIOD=str(year), OBS_VALUE=year)
                for year in range(2016, 2021)
            ]
        }
    )

    def fake_transport(url, timeout_seconds):
        with call_log.open("a") as log:
            log.write(f"{url}\n")
        return 200, body

    indicators = table(
        spark, [("DB", "IND")], "database_id string, indicator_id string"
    )
    requests = plan_requests(
        indicators, table(spark, [("BBB",), ("AAA",)], "ref_area string")
    )
    source = LiveService(
        Service("https://statistics.invalid/data", transport=fake_transport), requests
    )
    report = run(
        spark,
        source,
        f"{tmp_path}/live",
        periods=["2018", "2019", "2020"],
        audit_dir=f"{tmp_path}/audit",
    )
    assert (
        call_log.read_text()
        == "https://statistics.invalid/data?DATABASE_ID=DB&INDICATOR=IND&REF_AREA=AAA,BBB\n"
    )

    assert (
        cli.main(
            [
                "run",
                "--responses",
                f"{report.run_dir}/responses",
                "--output-dir",
                f"{tmp_path}/again",
            ]
        )
        == 0
    )
    growth = read_json_lines(tmp_path / "live" / "growth_rates.json")
    assert [row["time_period"] for row in growth] == [2019, 2020]
    assert read_json_lines(tmp_path / "again" / "growth_rates.json") == growth


def test_cli_forwards_year_and_polarity_options(spark, tmp_path):
    (tmp_path / "in.json").write_text(
        json.dumps(make_series({2007: 10, 2009: 12, 2012: 9}))
    )
    options = "--baseline-years 2007 --shock-year 2009 --recovery-year 2012 --lower-is-better IND".split()
    assert (
        cli.main(
            [
                "run",
                "--files",
                f"{tmp_path}/in.json",
                "--output-dir",
                f"{tmp_path}/out",
                *options,
            ]
        )
        == 0
    )
    (impact,) = read_json_lines(tmp_path / "out" / "covid_impact.json")
    assert (impact["shock_change_pct"], impact["recovered"]) == (20, True)


@pytest.mark.parametrize("source", ["--files", "--responses"])
def test_cli_fails_on_missing_input(spark, tmp_path, source):
    assert (
        cli.main(
            ["run", source, f"{tmp_path}/nowhere", "--output-dir", f"{tmp_path}/out"]
        )
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_cli_lists_and_runs_queries(spark, small_data, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "panel_summary" in capsys.readouterr().out
    command = [
        "query",
        "panel_summary",
        "--data-dir",
        small_data,
        "--output",
        str(tmp_path),
        "--format",
        "json",
    ]
    assert cli.main(command) == 0
    assert (
        read_json_lines(tmp_path)[0]["n_rows"]
        == Tables(spark, small_data).observations.count()
    )


@pytest.mark.parametrize(
    "arguments",
    [
        "run",
        "run --endpoint https://statistics.invalid",
        "run --endpoint nonsense --database DB --indicators IND --areas AAA",
        "run --responses log --max-attempts 0",
        "query nothing --data-dir .",
    ],
)
def test_cli_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments.split())
