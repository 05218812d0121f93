from __future__ import annotations

import pytest

from panelwright import DataError, Tables
from panelwright.operators import quality
from panelwright.operators.panel import (
    require_rows,
    select_series,
    summarise_observations,
)
from panelwright.schema import LABEL_COLUMNS
from tests.support import observations, record, rows


def test_duplicate_keys_are_classified(spark):
    records = [
        *[record(2018, 1, obs_id=100), record(2018, 1, obs_id=100)],
        *[record(2019, 1), record(2019, 1), record(2019, None)],
        *[record(2020, 1), record(2020, 2), record(2021, 1)],
    ]
    assert rows(
        quality.find_duplicate_keys(observations(spark, records)),
        "time_period",
        "n_rows",
        "repeat_kind",
    ) == [
        ("2018", 2, "redelivered"),
        ("2019", 3, "resent"),
        ("2020", 2, "conflict"),
    ]


def test_canonical_label_ties_resolve_to_most_recent_name(spark):
    records = [
        record(2020, 1, ref_area_name=name)
        for name in ("Zed", "Able", "AAA", "AAA", None)
    ]
    labels = quality.get_canonical_labels(observations(spark, records)).filter(
        "code_kind = 'area'"
    )
    assert rows(labels) == [("area", "AAA", "Able", 2, 5, 4)]


def test_harmonise_codes_is_idempotent(spark, awkward_data):
    tables = Tables(spark, awkward_data)
    first_pass_df = quality.harmonise_codes(
        tables.observations, tables.indicators, tables.areas
    )
    second_pass_df = quality.harmonise_codes(
        first_pass_df, tables.indicators, tables.areas
    )
    assert rows(second_pass_df, "obs_id", *LABEL_COLUMNS) == rows(
        first_pass_df, "obs_id", *LABEL_COLUMNS
    )
    assert rows(first_pass_df, "obs_id", *LABEL_COLUMNS) != rows(
        tables.observations, "obs_id", *LABEL_COLUMNS
    )


def test_select_series_filters_by_join_for_large_catalogue(spark):
    df = observations(
        spark, [record(2020, 1, indicator="4999"), record(2020, 2, indicator="5000")]
    )
    catalogue_df = spark.range(5000).selectExpr("string(id) AS indicator_id")
    assert rows(
        select_series(df, indicators=catalogue_df, areas=["AAA"]), "obs_value"
    ) == [(1,)]


def test_empty_table_has_zero_summary_counts_and_fails_validation(spark):
    assert rows(summarise_observations(observations(spark, []))) == [
        (0, 0, 0, 0, None, None, 0)
    ]
    with pytest.raises(DataError):
        require_rows(observations(spark, []))
