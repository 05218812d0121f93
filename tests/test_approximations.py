"""Check the error bounds of sketches and the guarantees of sampling against exact results from pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from panelwright import Tables, latest_values
from panelwright.operators import sampling, screening, sketches
from panelwright.plans import outputs, statistics
from panelwright.schema import SECTION_KEY, SERIES_KEY
from tests.support import observations, record, rows


@pytest.fixture(params=["generated", "awkward"])
def records(spark, request, awkward_data):
    """Return either long-tailed, heavily tied cross-sections that exceed sketch capacity, or small edge cases."""
    if request.param == "awkward":
        return Tables(spark, awkward_data).observations
    return spark.range(0, 120_000, 1, 12).selectExpr(
        "id AS obs_id",
        "string(id DIV 2) AS ref_area",
        "if(id % 2 = 0, 'UP', 'DB_A_B') AS indicator_id",
        "if(id % 7 = 0, '2020', '2021') AS time_period",
        "if(id % 3 = 0, 5, exp(pmod(hash(id), 100000) / 10000)) AS obs_value",
    )


def test_quantiles_are_observed_values_within_rank_tolerance(records):
    exact = (
        screening.cast_period_to_year(records, ["no_indicator", "no_value"])
        .toPandas()
        .groupby(SECTION_KEY)
        .obs_value
    )
    sections = sketches.compute_section_quantiles(records).collect()
    assert len(sections) == exact.ngroups
    for indicator_id, year, size, *quantiles in sections:
        values = exact.get_group((indicator_id, year))
        assert size == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.25, 0.5, 0.75, 0.95), quantiles):
            min_rank = (values < quantile).sum() + 1
            max_rank = (values <= quantile).sum()
            tolerance = size / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )


def test_approximate_ranks_are_within_tolerance_and_monotonic(records):
    ranks = sketches.compute_approximate_ranks(
        latest_values(records), ["DB_A_B"]
    ).toPandas()
    assert len(ranks) == latest_values(records).count()
    ranks["badness"] = ranks.obs_value.where(
        ranks.indicator_id == "DB_A_B", -ranks.obs_value
    )
    for _, section in ranks.sort_values("badness").groupby(SECTION_KEY):
        assert (section.n_areas == len(section)).all() and section.approx_rank.between(
            1, len(section)
        ).all()
        assert (
            section.approx_rank - section.badness.rank(method="min")
        ).abs().max() <= 0.01 * len(section) + 1
        assert section.approx_rank.is_monotonic_increasing
        assert section.groupby("badness").approx_rank.nunique().max() == 1


def test_merged_sketches_estimate_distinct_counts_across_overlapping_batches(records):
    batches = [
        sketches.build_coverage_sketches(records.where(f"obs_id % 5 {condition}"))
        for condition in ("< 3", ">= 3")
    ]
    estimates = (
        sketches.estimate_coverage(batches[0].union(batches[1]))
        .toPandas()
        .set_index(SECTION_KEY)
        .sort_index()
    )
    valid_pdf = screening.filter_valid_records(records).toPandas()
    rollups = [
        valid_pdf.assign(**dict.fromkeys(cols, "*"))
        for cols in ([], SECTION_KEY[:1], SECTION_KEY[1:], SECTION_KEY)
    ]
    exact = pd.concat(rollups).groupby(SECTION_KEY).ref_area
    assert estimates.n_rows.to_dict() == exact.size().to_dict()
    assert (
        (estimates.approx_areas - exact.nunique()).abs() <= 0.05 * exact.nunique()
    ).all()
    assert [
        estimates.grain[key]
        for key in [("*", "*"), ("*", "2020"), ("DB_A_B", "*"), ("DB_A_B", "2020")]
    ] == [
        "all",
        "year",
        "indicator",
        "indicator_year",
    ]


def test_empty_area_code_counts_as_distinct_area(spark):
    estimates = sketches.estimate_coverage(
        sketches.build_coverage_sketches(observations(spark, [record(2020, 1, "")]))
    )
    assert rows(estimates, "approx_areas") == [(1,)] * 4


def test_sketch_queries_cover_all_valid_records(spark, small_data):
    tables = Tables(spark, small_data)
    n_valid = screening.filter_valid_records(tables.observations).count()
    assert statistics.approx_ranks(spark, small_data).count() == tables.panel.count()
    assert (
        statistics.approx_distinct_coverage(spark, small_data)
        .where("grain = 'all'")
        .first()
        .n_rows
        == n_valid
    )
    assert (
        sum(
            row.n_values
            for row in statistics.approx_section_quantiles(spark, small_data).collect()
        )
        >= n_valid
    )


def test_stratified_sample_selects_ten_percent_of_series_per_indicator(
    spark, awkward_data
):
    row_counts = (
        Tables(spark, awkward_data).observations.toPandas().groupby(SERIES_KEY).size()
    )
    sample_pdf = outputs.sample_series(spark, awkward_data).toPandas()
    for indicator_id, n_series in row_counts.groupby("indicator_id").size().items():
        stratum = sample_pdf[sample_pdf.indicator_id == indicator_id]
        assert sorted(stratum.draw_no) == list(
            range(1, int(np.ceil(n_series / 10)) + 1)
        )
        assert stratum.ref_area.is_unique and set(stratum.n_series) == {n_series}
        assert list(stratum.n_rows) == [
            row_counts[area, indicator_id] for area in stratum.ref_area
        ]


def test_sampling_is_uniform_deterministic_and_seed_dependent(spark, any_group_size):
    df = observations(spark, [record(2020, 1, f"A{i:04d}") for i in range(2000)])
    sample = rows(sampling.draw_series(df), "ref_area", "draw_no")
    assert 0.4 < np.mean([area < "A1000" for area, _ in sample]) < 0.6
    assert (
        rows(sampling.draw_series(df.repartition(7)), "ref_area", "draw_no") == sample
    )
    assert rows(sampling.draw_series(df, seed=1), "ref_area", "draw_no") != sample
