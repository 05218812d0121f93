"""Check models against brute-force NumPy implementations, and predictions against held-out values."""

from __future__ import annotations

import math
import random
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from panelwright import Tables
from panelwright.models import (
    clubs,
    clusters,
    dominance,
    evaluation,
    forecast,
    imputation,
    neighbours,
    recovery,
)
from panelwright.models.common_trend import common_trend
from panelwright.models.correlations import indicator_correlations
from panelwright.operators.groups import SLICE_ROWS_CONF
from panelwright.plans import statistics
from panelwright.plans.settings import JOBLESS_ID, OUTPUT_ID
from panelwright.schema import SERIES_KEY
from tests.support import (
    configured,
    observations,
    panel,
    record,
    rows,
    make_series,
    table,
)


def compute_exact_profiles(spark, data_dir):
    tables = Tables(spark, data_dir)
    tracked_ids = sorted(
        row.indicator_id for row in tables.indicators.where("tracked").collect()
    )
    panel_pdf = tables.panel.where("time_period = 2023").toPandas()
    wide = panel_pdf.pivot(
        index="ref_area", columns="indicator_id", values="obs_value"
    ).reindex(columns=tracked_ids)
    wide = wide.dropna(how="all")
    return ((wide.rank(method="min") - 1) / wide.count()).fillna(0.5)


def make_profile_table(spark, points):
    profiles_pdf = pd.DataFrame(points, index=[f"A{i:04d}" for i in range(len(points))])
    profile_rows = [(area, list(point)) for area, point in profiles_pdf.iterrows()]
    return profiles_pdf, table(
        spark, profile_rows, "ref_area string, profile array<double>"
    )


def assert_exact_nearest_neighbours(result, profiles):
    points = profiles.to_numpy()
    distances = pd.DataFrame(
        np.linalg.norm(points[:, None] - points, axis=2), profiles.index, profiles.index
    )
    n_peers = min(5, len(profiles) - 1)
    assert len(result) == n_peers * len(profiles)
    for area, peers in result.sort_values("peer_no").groupby("ref_area"):
        candidate_distances = distances[area].drop(area)
        assert (
            list(peers.peer_no) == list(range(1, n_peers + 1))
            and peers.peer_area.is_unique
        )
        assert list(peers.distance) == pytest.approx(
            list(candidate_distances[peers.peer_area]), abs=1e-12
        )
        assert list(peers.distance) == pytest.approx(
            list(candidate_distances.nsmallest(n_peers)), abs=1e-9
        )


def test_similar_areas_are_exact_nearest_neighbours(spark, medium_data):
    assert_exact_nearest_neighbours(
        statistics.similar_areas(spark, medium_data).toPandas(),
        compute_exact_profiles(spark, medium_data),
    )


@pytest.mark.parametrize("n_areas", [1, 4, 900])
def test_neighbours_are_exact_across_cells_and_among_identical_profiles(spark, n_areas):
    points = np.random.default_rng(0).random((n_areas, 4))
    points[: n_areas // 3] = 0.5
    points[-n_areas // 3 :, 1:] = 0.5
    profiles, areas = make_profile_table(spark, points)
    assert_exact_nearest_neighbours(
        neighbours.nearest_areas(areas, cell_size=40).toPandas(), profiles
    )


def test_cell_size_is_bounded_when_initial_sample_is_too_small(spark):
    points = np.random.default_rng(0).random((3_000, 3))
    _, areas = make_profile_table(spark, points)
    tree = neighbours.fit_tree(
        areas.withColumnRenamed("profile", "place"), cell_size=20, trunk_sample=100
    )
    assert np.bincount(tree.cell_of(points)).max() <= 20


def test_jitter_spreads_identical_profiles_across_cells():
    points = 0.5 + np.random.default_rng(0).uniform(
        -1, 1, (1000, 1)
    ) * neighbours.JITTER_SCALE * np.ones(3)
    assert (
        np.bincount(neighbours.SplitTree.fit(points, per_cell=50).cell_of(points)).max()
        <= 50
    )


def test_clusters_converge_and_are_numbered_by_first_area(spark, medium_data):
    profiles = compute_exact_profiles(spark, medium_data)
    result = (
        statistics.area_clusters(spark, medium_data)
        .toPandas()
        .set_index("ref_area")
        .sort_index()
    )
    centroids = profiles.groupby(result.cluster_no).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(result.index) == list(profiles.index)
    assert list(result.cluster_no.unique()) == [1, 2, 3, 4, 5, 6]
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(result)), result.cluster_no - 1]
    )
    assert np.mean(result.distance <= distances.min(axis=1) + 1e-6) >= 0.99


@pytest.mark.parametrize(
    ("levels", "n_clusters"),
    [([0.1, 0.9], 2), ([0, 0.0001, 0.0002, 0.0003, 0.9, 0.9001, 1], 6)],
)
def test_no_empty_clusters_with_few_distinct_profiles(spark, levels, n_clusters):
    _, areas = make_profile_table(
        spark, [[float(level), 0.5] for level in levels + levels[:1] * 200]
    )
    assert rows(clusters.cluster_areas(areas).select("cluster_no").distinct()) == [
        (n + 1,) for n in range(n_clusters)
    ]


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_principal_component_index_matches_svd(spark, request, data):
    data_dir = request.getfixturevalue(data)
    centred = compute_exact_profiles(spark, data_dir).pipe(
        lambda profiles: profiles - profiles.mean()
    )
    weights = pd.Series(np.linalg.svd(centred).Vh[0], centred.columns)
    expected = centred @ (weights * np.sign(weights[OUTPUT_ID]))
    result = rows(
        statistics.principal_component_index(spark, data_dir), "ref_area", "index_value"
    )
    assert dict(result) == pytest.approx(expected.to_dict(), abs=1e-9)


def test_correlation_is_stable_with_large_offset_and_null_for_constant_overlap(
    spark, any_group_size
):
    noise = np.random.default_rng(1).integers(0, 50, (2, 12)) / 4
    records = [
        record(2020, i, f"ONLY{i}", name) for i in range(40) for name in ("FAR", "FLAT")
    ]
    for i, (near, far) in enumerate(noise.T):
        values = {"NEAR": near, "FAR": 1e9 + far, "FLAT": 0.1}
        records += [
            record(2020, value, f"A{i}", name) for name, value in values.items()
        ]
    correlations_df = indicator_correlations(panel(spark, records)).where(
        "indicator_b = 'NEAR'"
    )
    result = rows(correlations_df, "indicator_a", "correlation")
    assert result == [
        ("FAR", pytest.approx(np.corrcoef(noise)[0, 1], abs=1e-7)),
        ("FLAT", None),
    ]


def test_common_trend_matches_least_squares_fit(spark, awkward_data, any_group_size):
    panel_pdf = Tables(spark, awkward_data).panel.where("obs_value > 0").toPandas()
    trend = statistics.coverage_adjusted_trend(spark, awkward_data).toPandas()
    for indicator_id, group in panel_pdf.groupby("indicator_id"):
        result = (
            trend[trend.indicator_id == indicator_id]
            .set_index("time_period")
            .sort_index()
        )
        design = pd.get_dummies(
            group[["time_period", "ref_area"]],
            columns=["time_period", "ref_area"],
            dtype=float,
        )
        effects = pd.Series(
            np.linalg.lstsq(design, np.log(group.obs_value))[0][: len(result)],
            result.index,
        )
        assert result.n_areas.to_dict() == group.time_period.value_counts().to_dict()
        assert list(result.trend_index) == pytest.approx(
            list(100 * np.exp(effects - effects[result.base_year].values))
        )


def test_disconnected_year_groups_have_separate_base_years(spark):
    records = (
        make_series({2000: 1, 2002: 2})
        + make_series({2002: 30, 2005: 60}, "B")
        + make_series({2001: 5, 2003: 4, 2004: 0}, "C")
    )
    assert rows(
        common_trend(panel(spark, records)), "time_period", "base_year", "trend_index"
    ) == [
        pytest.approx(row)
        for row in [
            (2000, 2000, 100),
            (2001, 2001, 100),
            (2002, 2000, 200),
            (2003, 2001, 80),
            (2005, 2000, 400),
        ]
    ]


def assert_pareto_layers(tiers_df):
    """Assert that tiers match the layers found by repeatedly removing each year's non-dominated areas."""
    remaining, tier = tiers_df.collect(), 1
    while remaining:
        points = {(year, high, low) for _, year, high, low, _ in remaining}
        dominated = {
            a
            for a in points
            if any(
                b != a and b[0] == a[0] and b[1] >= a[1] and b[2] <= a[2]
                for b in points
            )
        }
        assert {row.tier for row in remaining if row[1:4] not in dominated} == {tier}
        remaining, tier = [row for row in remaining if row[1:4] in dominated], tier + 1


def test_dominance_tiers_match_brute_force_pareto_layers(spark, awkward_data):
    result = statistics.dominance_tiers(spark, awkward_data)
    objectives_df = Tables(spark, awkward_data).panel.where(
        F.col("indicator_id").isin(OUTPUT_ID, JOBLESS_ID)
    )
    assert (
        result.count()
        == objectives_df.groupBy("ref_area", "time_period")
        .count()
        .where("count = 2")
        .count()
    )
    assert_pareto_layers(result)


def test_dominance_tiers_are_unchanged_by_grid_partitioning(spark):
    rng = random.Random(2)
    point_generators = {
        2018: lambda i: (rng.random(), rng.random()),
        2019: lambda i: (rng.randrange(4), rng.randrange(60)),
        2020: lambda i: (rng.randrange(60), rng.randrange(3)),
        2021: lambda i: (i, -i),
        2022: lambda i: (i, i),
    }
    records = [
        record(year, value, f"A{i}", indicator)
        for year, make_point in point_generators.items()
        for i in range(150)
        for indicator, value in zip(("HIGH", "LOW"), make_point(i))
    ]
    with configured(spark, {SLICE_ROWS_CONF: "40"}):
        result = dominance.dominance_tiers(observations(spark, records), "HIGH", "LOW")
    assert result.count() == 750
    assert_pareto_layers(result)


def test_dominance_grid_does_not_grow_with_shuffle_partitions(spark):
    rng = random.Random(3)
    records = [
        record(2020, rng.random(), f"A{i}", indicator)
        for i in range(300)
        for indicator in ("HIGH", "LOW")
    ]
    write_counts = []
    for n_partitions in ("2", "40"):
        with (
            configured(spark, {"spark.sql.shuffle.partitions": n_partitions}),
            mock.patch.object(dominance, "POINTS_PER_TASK", 120),
            mock.patch.object(
                dominance, "save_table", side_effect=dominance.save_table
            ) as mock_save,
        ):
            assert_pareto_layers(
                dominance.dominance_tiers(observations(spark, records), "HIGH", "LOW")
            )
        write_counts.append(mock_save.call_count)
    assert 2 < write_counts[0] == write_counts[1] <= 8


def test_converging_areas_form_clubs_and_divergent_area_is_excluded(spark):
    years = range(2012, 2024)
    records = make_series(
        {year: math.exp(20 + year - 2012) for year in years}, "RUNAWAY"
    ) + make_series({2023: 5}, "SHORT")
    for level, club in ((9, "HIGH"), (2, "LOW")):
        for i in range(4):
            path = {
                year: math.exp(level + i * 0.7 ** (year - 2011))
                for year in years
                if year != 2015
            }
            records += make_series(
                path | ({2019: path[2019] * 1000} if i == 0 else {}), f"{club}{i}"
            )
    records = [
        row
        for row in records
        if row["ref_area"] != "LOW0" or "2014" <= row["time_period"] <= "2022"
    ]
    result = clubs.convergence_clubs(panel(spark, records))
    assert rows(result, "ref_area", "status", "club_no", "club_size") == [
        *[(f"HIGH{i}", "member", 1, 4) for i in range(4)],
        *[(f"LOW{i}", "member", 2, 4) for i in range(4)],
        ("RUNAWAY", "divergent", None, None),
        ("SHORT", "incomplete", None, None),
    ]


@pytest.mark.parametrize("slice_rows", ["0", "700"])
def test_clubs_exclude_only_the_divergent_area_in_large_panel(spark, slice_rows):
    rng, years = random.Random(0), range(2000, 2016)
    records = make_series(
        {year: math.exp(20 + (year - 2000) / 4) for year in years}, "RUNAWAY"
    )
    for club, level, size in (("HIGH", 9, 4_000), ("LOW", 2, 4)):
        for i in range(size):
            gap = rng.gauss(0, 1)
            records += make_series(
                {year: math.exp(level + gap * 0.8 ** (year - 2000)) for year in years},
                f"{club}{i}",
            )
    with configured(spark, {SLICE_ROWS_CONF: slice_rows}):
        result = clubs.convergence_clubs(panel(spark, records))
    area_prefix = F.left("ref_area", F.lit(3)).alias("kind")
    assert rows(
        result.groupBy(area_prefix, "status", "club_no", "club_size").count()
    ) == [
        ("HIG", "member", 1, 4_000, 4_000),
        ("LOW", "member", 2, 4, 4),
        ("RUN", "divergent", None, None, 1),
    ]


def test_noisy_clubs_converge_and_are_unchanged_by_slicing(spark):
    rng = np.random.default_rng(0)
    paths = rng.normal(size=(150, 1)) * 0.93 ** np.arange(14) + rng.normal(
        0, 0.15, (150, 14)
    ).cumsum(axis=1)
    records = [
        make_series(dict(enumerate(np.exp(path), 2000)), f"A{area}")
        for area, path in enumerate(paths)
    ]
    panel_df = panel(spark, sum(records, []))
    unsliced_df = clubs.convergence_clubs(panel_df)
    with configured(spark, {SLICE_ROWS_CONF: "11"}):
        sliced_df = clubs.convergence_clubs(panel_df)
    assert rows(sliced_df) == [pytest.approx(row) for row in rows(unsliced_df)]

    members = (
        unsliced_df.dropna(subset="club_no")
        .join(clubs._build_log_paths(panel_df), SERIES_KEY)
        .groupBy("club_no")
    )
    variances = rows(
        members.agg(
            F.var_pop(F.col("path")[0]).alias("first"),
            F.expr("var_pop(path[13]) AS last"),
        )
    )
    assert len(variances) > 1 and all(last < first for _, first, last in variances)


def test_club_output_has_one_row_per_series_and_consistent_sizes(spark, medium_data):
    result = statistics.convergence_clubs(spark, medium_data)
    assert rows(result, *SERIES_KEY) == rows(
        Tables(spark, medium_data).panel.select(*SERIES_KEY).distinct()
    )
    sizes = (
        result.where("status = 'member'")
        .groupBy("indicator_id", "club_no", "club_size")
        .count()
        .collect()
    )
    assert sizes and all(row["count"] == row.club_size > 1 for row in sizes)


def test_forecasts_outperform_naive_baseline_and_error_report_matches(
    spark, medium_data
):
    forecasts = statistics.forecast_next_year(spark, medium_data)
    assert (
        forecasts.count()
        == Tables(spark, medium_data).panel.where("time_period = 2022").count()
    )
    eval_pdf = forecasts.toPandas().dropna()
    for name, pred in (
        ("forecast_error", eval_pdf.forecast_value),
        ("last_value_error", eval_pdf.prev_value),
    ):
        eval_pdf[name] = (
            (pred - eval_pdf.actual_value).abs()
            / (pred.abs() + eval_pdf.actual_value.abs())
        ).fillna(0)
    assert eval_pdf.forecast_error.median() <= 0.8 * eval_pdf.last_value_error.median()

    expected = eval_pdf.groupby("indicator_id")[
        ["forecast_error", "last_value_error"]
    ].median()
    report = rows(
        forecast.forecast_errors(forecasts), "indicator_id", *expected.columns
    )
    assert report == [pytest.approx(row) for row in expected.itertuples(name=None)]


def scramble_values(df, condition):
    return df.withColumn(
        "obs_value", F.expr(f"if({condition}, pmod(hash(ref_area), 97), obs_value)")
    )


def test_forecasts_are_finite_and_do_not_leak_future_values(spark, awkward_data):
    panel_df = Tables(spark, awkward_data).panel
    baseline = rows(forecast.forecast(panel_df, 2023), *SERIES_KEY, "forecast_value")
    assert all(math.isfinite(value) for _, _, value in baseline)
    for modified_df in (
        scramble_values(panel_df, "time_period >= 2023"),
        panel_df.where("time_period < 2023"),
    ):
        assert (
            rows(forecast.forecast(modified_df, 2023), *SERIES_KEY, "forecast_value")
            == baseline
        )


def test_recovery_classifier_meets_auc_threshold_on_held_out_areas(spark, medium_data):
    scored_df = statistics.recovery_classifier(spark, medium_data)
    assert scored_df.join(
        Tables(spark, medium_data).areas.where("tracked"), "ref_area"
    ).isEmpty()
    labelled_pdf = scored_df.toPandas().dropna()
    negatives, positives = (
        group.to_numpy()
        for _, group in labelled_pdf.groupby("recovered").recovery_probability
    )
    auc = np.mean(np.sign(positives[:, None] - negatives) + 1) / 2
    assert auc >= 0.8
    assert evaluation.area_under_roc(
        scored_df, "recovery_probability", "recovered"
    ).first()[1] == pytest.approx(auc)


def test_recovery_probabilities_do_not_leak_future_values_of_scored_areas(
    spark, small_data
):
    tables = Tables(spark, small_data)
    training_areas = tables.areas.where("ref_area < 'XP'")
    modified_df = scramble_values(
        tables.panel, "time_period > 2020 AND (ref_area >= 'XP' OR time_period != 2023)"
    )
    baseline, result = (
        rows(
            recovery.recovery_probabilities(panel_df, training_areas),
            *SERIES_KEY,
            "recovery_probability",
        )
        for panel_df in (tables.panel, modified_df)
    )
    assert baseline and result == [pytest.approx(row, abs=1e-6) for row in baseline]


@pytest.mark.parametrize(
    "query", [statistics.recovery_classifier, statistics.area_clusters]
)
def test_fitted_models_work_with_non_serialisable_session(spark, small_data, query):
    # Using an Observation leaves non-serialisable state in the session, which cannot be sent to a task.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert query(spark, small_data).distinct().count() > 0


def test_recovery_probability_defaults_to_half_without_training_data(spark):
    empty_areas_df = table(spark, [], "ref_area string")
    scored_df = recovery.recovery_probabilities(
        panel(spark, make_series({2019: 1, 2020: 2})), empty_areas_df
    )
    assert rows(scored_df) == [("AAA", "IND", 0.5, None)]


def test_estimates_correlate_with_reported_values(spark, medium_data):
    estimates = statistics.estimate_unreported_values(spark, medium_data)
    estimates_pdf = estimates.toPandas()
    areas = (
        Tables(spark, medium_data)
        .panel.where("time_period = 2023")
        .select("ref_area")
        .distinct()
    )
    assert (
        len(estimates_pdf) == 8 * areas.count()
        and np.isfinite(estimates_pdf.estimated_value).all()
    )
    expected = {
        indicator_id: group.estimated_value.rank().corr(group.reported_value.rank())
        for indicator_id, group in estimates_pdf.dropna().groupby("indicator_id")
    }
    assert np.mean(list(expected.values())) >= 0.5
    report = evaluation.spearman(
        estimates, "indicator_id", "estimated_value", "reported_value"
    )
    assert dict(rows(report, "indicator_id", "correlation")) == pytest.approx(expected)


def test_estimate_is_unchanged_when_target_series_is_held_out(
    spark, small_data, any_group_size
):
    tables = Tables(spark, small_data)
    area = rows(
        tables.panel.where(f"time_period = 2023 AND indicator_id = '{OUTPUT_ID}'"),
        "ref_area",
    )[0][0]
    series_filter = f"ref_area <=> '{area}' AND indicator_id <=> '{OUTPUT_ID}'"
    reported, held_out = (
        imputation.estimate_values(df, tables.areas, [OUTPUT_ID, JOBLESS_ID], [], 2023)
        .where(series_filter)
        .first()
        for df in (
            tables.observations,
            tables.observations.where(f"NOT ({series_filter})"),
        )
    )
    assert reported.reported_value is not None and held_out.reported_value is None
    assert held_out.estimated_value == pytest.approx(reported.estimated_value, rel=1e-9)


def test_estimates_are_finite_for_indicator_with_no_reported_values(
    spark, awkward_data
):
    estimates = statistics.estimate_unreported_values(spark, awkward_data).toPandas()
    assert (estimates.indicator_id == "A_B").any() and np.isfinite(
        estimates.estimated_value
    ).all()
