"""Round-trip tests for the export formats. Strings that look corrupted are deliberate edge cases."""

from __future__ import annotations

import csv
import json
import math

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from panelwright.storage import exports
from tests.support import rows, table

EXPORT_SCHEMA = "name string, id bigint, value double, note string"
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        " padded ",
        'Côte, "x"',
        '"',
        '""',
        "\\",
        'end\\"',
        "#hash",
        "null",
        "NaN",
        "e\u0301",
        "😀",
    ],
    *[
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "\t",
        "\x00",
        "\ufeffmark",
        "\u2028",
        "word " * 50_000,
    ],
]
EDGE_CASE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.1 + 0.2,
    5e-324,
    1.7976931348623157e308,
    66_460_344.0,
]


def read_part_files(output_dir):
    return [path.read_bytes().decode() for path in sorted(output_dir.glob("part-*"))]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.none() | st.text() | st.text('",\\\r\n a'), st.none() | st.floats()
        ),
        max_size=80,
    )
)
@example(list(zip(EDGE_CASE_TEXTS, EDGE_CASE_VALUES * 3)))
def test_strings_and_numbers_round_trip_through_json_and_csv(
    spark, tmp_path_factory, text_value_pairs
):
    output_dir = tmp_path_factory.mktemp("export")
    input_rows = [
        (text, 2**62 + i, value, text)
        for i, (text, value) in enumerate(text_value_pairs)
    ]
    exports.write_json(table(spark, input_rows, EXPORT_SCHEMA), f"{output_dir}/json")
    exports.write_csv(table(spark, input_rows, EXPORT_SCHEMA), f"{output_dir}/csv")

    assert exports.read_json(spark, f"{output_dir}/json", EXPORT_SCHEMA).orderBy(
        "id"
    ).collect() == [
        (text, key, value if value is not None and math.isfinite(value) else None, text)
        for text, key, value, _ in input_rows
    ]
    assert exports.read_csv(spark, f"{output_dir}/csv", EXPORT_SCHEMA).orderBy(
        "id"
    ).collect() == [
        (
            text or None,
            key,
            None if value is None or math.isnan(value) else value,
            text or None,
        )
        for text, key, value, _ in input_rows
    ]


def test_json_has_explicit_nulls_and_unescaped_text(spark, tmp_path):
    exports.write_json(
        table(spark, [("Côte", 1, math.inf, None)], EXPORT_SCHEMA), str(tmp_path)
    )
    assert (
        "".join(read_part_files(tmp_path))
        == '{"name":"Côte","id":1,"value":null,"note":null}\n'
    )


def test_csv_part_files_have_headers_and_parse_with_stdlib_reader(spark, tmp_path):
    input_rows = [('a,"b"\nc\\', i, None, "") for i in range(20)]
    exports.write_csv(
        table(spark, input_rows, EXPORT_SCHEMA).repartition(3, "id"), str(tmp_path)
    )
    parts = [
        list(csv.reader(text.splitlines(keepends=True)))
        for text in read_part_files(tmp_path)
    ]
    assert [part[0] for part in parts] == [["name", "id", "value", "note"]] * 3
    parsed_rows = [row for part in parts for row in part[1:]]
    assert sorted(parsed_rows) == sorted(
        [row[0], str(row[1]), "", ""] for row in input_rows
    )


def test_large_partition_is_split_into_csv_files_for_parallel_reads(spark, tmp_path):
    exports.write_csv(spark.range(600_000, numPartitions=1), str(tmp_path))
    parts = [text.splitlines() for text in read_part_files(tmp_path)]
    assert [(part[0], len(part) - 1) for part in parts] == [
        ("id", 500_000),
        ("id", 100_000),
    ]
    assert [int(line) for part in parts for line in part[1:]] == list(range(600_000))
    assert exports.read_csv(spark, str(tmp_path), "id bigint").count() == 600_000


@pytest.mark.parametrize(
    ("n_rows", "cell", "expected"),
    [
        pytest.param(0, "'a'", 500_000, id="no rows"),
        pytest.param(100, "id", 500_000, id="no text"),
        pytest.param(100, "CAST(NULL AS string)", 500_000, id="nulls"),
        pytest.param(100_000, "'a'", 500_000, id="short values"),
        pytest.param(100_000, "repeat('é', 50)", 10_000, id="bytes, not characters"),
        pytest.param(100_000, "array(repeat('a', 98))", 10_000, id="nested values"),
        pytest.param(
            100_000,
            "if(id BETWEEN 50000 AND 70000, repeat('a', 100), NULL)",
            10_000,
            id="long together",
        ),
        pytest.param(
            8_193,
            "if(id = 8192, repeat('a', 10000), 'a')",
            500_000,
            id="one long value at the end",
        ),
        pytest.param(100, "repeat('a', 100000)", 10, id="few very long values"),
        pytest.param(2, "repeat('a', 2000000)", 1, id="values larger than a file"),
    ],
)
def test_records_per_file_depends_on_text_size(spark, n_rows, cell, expected):
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        f"{cell} AS `dotted.name`", "CAST(NULL AS string) AS note"
    )
    assert exports.records_that_fit(df, text_bytes=1_000_000) == expected


def test_overwrites_previous_export(spark, tmp_path):
    exports.write_json(spark.range(10), str(tmp_path))
    exports.write_json(spark.range(1), str(tmp_path))
    assert rows(exports.read_json(spark, str(tmp_path), "id bigint")) == [(0,)]


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        exports.write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_does_not_overwrite_table_in_another_format(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/table")
    with pytest.raises(FileExistsError):
        exports.write_json(spark.range(1), f"{tmp_path}/table")
    assert spark.read.parquet(f"{tmp_path}/table").count() == 3


def test_json_array_files_respect_record_limit_and_preserve_order(spark, tmp_path):
    sorted_df = exports.sort_for_write(spark.range(25).repartition(4), "id")
    exports.write_json_arrays(sorted_df, str(tmp_path), records_per_file=10)
    arrays = [json.loads(text) for text in read_part_files(tmp_path)]
    assert max(map(len, arrays)) <= 10
    assert [entry["id"] for array in arrays for entry in array] == list(range(25))
