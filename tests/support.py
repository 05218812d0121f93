"""Test data builders and assertion helpers. All codes, names and values in the tests are synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwright import schema
from panelwright.sources.tables import SCHEMAS
from panelwright.storage.keyed_table import KeyedTable

START_TIME = datetime(2025, 1, 1)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_at(table_name: str, version: int) -> Iterator[None]:
    """Inject a failure when the given keyed table version is written, and assert that the enclosed job raises it."""
    original_write = KeyedTable._write

    def write_or_fail(
        keyed_table: KeyedTable, df: DataFrame, write_version: int, kind: str
    ) -> None:
        if keyed_table.path.endswith(f"/{table_name}") and write_version == version:
            raise RuntimeError("stopped by the test")
        original_write(keyed_table, df, write_version, kind)

    with mock.patch.object(KeyedTable, "_write", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def make_arrow_table(
    records: Iterable[Mapping[str, Any] | tuple], ddl: str
) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def table(
    spark: SparkSession, records: Iterable[Mapping[str, Any] | tuple], ddl: str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(records, ddl), ddl)


def write_parquet(
    path: Path, records: Iterable[Mapping[str, Any] | tuple], ddl: str
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(records, ddl), path)


def write_data_dir(
    data_dir: Path, **tables: Iterable[Mapping[str, Any] | tuple]
) -> str:
    """Write all source tables as Parquet. Omitted tables are empty, and observation IDs are sequential by default."""
    tables["observations"] = [
        {"obs_id": obs_id} | row
        for obs_id, row in enumerate(tables.get("observations", ()), 1)
    ]
    for name, ddl in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, ()), ddl)
    return str(data_dir)


def record(
    period: Any,
    value: float | None,
    area: str | None = "AAA",
    indicator: str | None = "IND",
    **overrides,
) -> dict:
    return {
        "database_id": "DB",
        "indicator_id": indicator,
        "indicator_name": "An indicator",
        "ref_area": area,
        "ref_area_name": "An area",
        "time_period": None if period is None else str(period),
        "obs_value": None if value is None else float(value),
        "unit_measure": "units",
        "freq": "A",
    } | overrides


def observations(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    """Create an observations DataFrame. IDs are assigned in input order by default."""
    return table(
        spark,
        ({"obs_id": obs_id} | row for obs_id, row in enumerate(records, 1)),
        schema.OBSERVATIONS_SCHEMA,
    )


def make_series(
    values_by_period: Mapping[Any, float | None],
    area: str = "AAA",
    indicator: str = "IND",
) -> list[dict]:
    return [
        record(period, value, area, indicator)
        for period, value in values_by_period.items()
    ]


def panel(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return table(
        spark,
        (row | {"time_period": int(row["time_period"])} for row in records),
        schema.PANEL_SCHEMA,
    )


def make_revision(
    revision_id: int,
    day_offset: float,
    period: Any,
    value: float | None,
    delay_days: float = 0,
    **overrides,
) -> dict:
    """Build a revision published ``day_offset`` days after ``START_TIME``."""
    published_at = START_TIME + timedelta(days=day_offset)
    timestamps = {
        "published_at": published_at,
        "received_at": published_at + timedelta(days=delay_days),
    }
    return (
        {"revision_id": revision_id} | timestamps | record(period, value, **overrides)
    )


def make_raw_record(**overrides: Any) -> dict:
    """Build a raw API record. Pass ``...`` as a field's value to omit it."""
    defaults = {
        "INDICATOR": "IND",
        "COMMENT_TS": "A name",
        "REF_AREA": "AAA",
        "TIME_PERIOD": "2020",
        "OBS_VALUE": "1",
    }
    return {
        key: value for key, value in (defaults | overrides).items() if value is not ...
    }


def response(
    response_id: int, body: Any, status: int | None = 200, **overrides
) -> dict:
    """Build a response row. ``request_id`` defaults to ``response_id``; non-null, non-string bodies are JSON-encoded."""
    return {
        "response_id": response_id,
        "run_id": 1,
        "request_id": response_id,
        "database_id": "DB",
        "indicator_id": "IND",
        "ref_areas": ["AAA"],
        "requested_at": START_TIME + timedelta(minutes=response_id),
        "http_status": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    } | overrides


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first, so floating-point error cannot reorder rows that differ in those columns."""
    exact_values = [
        "number" if isinstance(value, float) else repr(value) for value in row
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls first."""
    collected = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(left: Any, right: Any, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, including duplicates and ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted(zip(*(column.to_pylist() for column in tbl)), key=_sort_key)
        for tbl in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in (
            name for name in SCHEMAS if Path(data_dir, f"{name}.parquet").exists()
        ):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
