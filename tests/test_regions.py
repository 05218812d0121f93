from __future__ import annotations

from panelwright.operators import regions
from panelwright.schema import AREAS_SCHEMA
from tests.support import panel, record, rows, make_series, table


def make_area_catalogue(spark, parents):
    return table(
        spark,
        [{"ref_area": area, "parent_area": parent} for area, parent in parents.items()],
        AREAS_SCHEMA,
    )


def test_per_resident_values_use_latest_positive_headcount_as_of_year(spark):
    totals = panel(spark, make_series({2009: 1, 2010: 2, 2015: 3}))
    headcounts = panel(
        spark, make_series({2010: 500, 2014: 0, 2016: 9}, indicator="HEADS")
    )
    result = regions.compute_per_resident_values(totals, headcounts)
    assert rows(result, "time_period", "headcount_year", "per_thousand") == [
        (2009, None, None),
        (2010, 2010, 4),
        (2015, 2010, 6),
    ]


def test_regional_weighted_averages_use_only_leaf_areas(spark):
    areas = make_area_catalogue(
        spark, {"STATE": None, "A": "STATE", "B": "STATE", "SILENT": "STATE"}
    )
    populations = {"STATE": 500, "A": 100, "B": 300, "SILENT": 100}
    headcounts = panel(
        spark,
        [record(2020, count, area, "HEADS") for area, count in populations.items()],
    )
    rates = panel(
        spark, [record(2020, 99, "STATE"), record(2020, 8, "A"), record(2020, 4, "B")]
    )
    assert rows(regions.compute_weighted_averages(rates, headcounts, areas)) == [
        ("unknown", "IND", 2020, 2, 5, 80)
    ]


def test_rollup_handles_deep_hierarchy_and_traverses_cycle_once(spark):
    parents = {f"N{level:02d}": f"N{level + 1:02d}" for level in range(40)} | {
        "N40": "N35"
    }
    areas = make_area_catalogue(
        spark, parents | {"LOW": "N00", "HIGH": "N38", "SILENT": "N38"}
    )
    totals = panel(
        spark,
        [record(2020, 1, "LOW"), record(2020, 10, "HIGH"), record(2020, 777, "N05")],
    )
    result = regions.roll_up_hierarchy(totals, areas)
    assert rows(result, "ref_area", "n_leaves", "n_reporting", "leaf_total") == [
        (f"N{level:02d}", *((1, 1, 1) if level < 35 else (3, 2, 11)))
        for level in range(41)
    ]
    assert rows(result.dropna(), "ref_area", "reported_value") == [("N05", 777)]
