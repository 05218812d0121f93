"""Find convergence clubs: groups of areas whose time paths for an indicator converge.

Follows Phillips and Sul (Econometrica, 2007): sort areas by latest level, descending, and add them
to a club one at a time while the log-t test accepts that its dispersion is shrinking. The test needs
only the members' yearly moments, which are computed from cumulative sums.

An indicator too large for one task is range-partitioned into slices in that order. Slices are scanned
in parallel, each starting from the open club carried over from earlier slices in the previous pass, until
the carryover reaches a fixed point. The result matches a single sequential scan.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwright.models.blocks import stack_vectors
from panelwright.operators.groups import Groups
from panelwright.operators.panel import series_window, series_median
from panelwright.operators.series import fill_gaps
from panelwright.schema import PANEL_KEY, SERIES_KEY
from panelwright.storage.workspace import empty_table, materialise

# One-sided 5% critical value of the log-t test, and the fraction of early years it discards.
CRITICAL_T = -1.65
TRIM_FRACTION = 0.3
MIN_YEARS = 6
NEGLIGIBLE_VARIANCE = 1e-12
# An area more than this many standard deviations from the club mean must itself be converging to that mean.
OUTLIER_DEVIATIONS = 5
AREAS_PER_TASK = 200_000
MAX_TESTS_PER_BATCH = 16_384

_OPEN_CLUB_SCHEMA = "slice long, size long, mean array<double>, variance array<double>"
_CARRYOVER_SCHEMA = f"indicator_id string, {_OPEN_CLUB_SCHEMA}"
# One row per area with its club's starting rank, plus one row per slice with the club still open at its end.
_SCAN_RESULT_SCHEMA = f"indicator_id string, ref_area string, rank long, first_rank long, rate double, {_OPEN_CLUB_SCHEMA}"


class _Moments(NamedTuple):
    """Count, yearly mean and yearly variance of a set of paths."""

    size: int
    mean: np.ndarray
    variance: np.ndarray

    @classmethod
    def of(cls, paths: np.ndarray) -> _Moments:
        return cls(len(paths), paths.mean(axis=0), paths.var(axis=0))

    @classmethod
    def from_row(cls, row: dict) -> _Moments:
        return cls(row["size"], np.array(row["mean"]), np.array(row["variance"]))

    def merged(self, other: _Moments) -> _Moments:
        weight = other.size / (self.size + other.size)
        delta = other.mean - self.mean
        variance = (
            (1 - weight) * self.variance
            + weight * other.variance
            + weight * (1 - weight) * delta**2
        )
        return _Moments(self.size + other.size, self.mean + weight * delta, variance)


def log_t_test(variances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the convergence rate of each row of yearly variances and whether it passes the log-t test.

    The rate is the slope of ``-ln(variance) - 2 ln(ln t)`` on ``ln t``. The second term is a penalty that
    prevents a constant variance from passing. Because the test can only fail to reject convergence, the final
    variance must also be below the initial one. Paths that already coincide always pass.
    """
    start = max(1, int(TRIM_FRACTION * variances.shape[1]))
    log_t = np.log(np.arange(start, variances.shape[1]) + 1)
    trimmed = variances[:, start:]
    response = -np.log(np.maximum(trimmed, NEGLIGIBLE_VARIANCE)) - 2 * np.log(log_t)
    x = log_t - log_t.mean()
    y = response - response.mean(axis=1, keepdims=True)
    rate = y @ x / (x @ x)
    std_error = np.sqrt(
        ((y - np.outer(rate, x)) ** 2).sum(axis=1) / (len(x) - 2) / (x @ x)
    )
    converges = (rate > CRITICAL_T * std_error) & (variances[:, -1] < variances[:, 0])
    return rate, converges | (trimmed <= NEGLIGIBLE_VARIANCE).all(axis=1)


def _extend_club(club: _Moments, paths: np.ndarray) -> np.ndarray:
    """Add paths in order until one is rejected; return the club's convergence rate after each addition."""
    deviations = paths - club.mean
    sizes = club.size + np.arange(len(paths) + 1)[:, None]
    sums, sum_squares = (
        np.pad(values, ((1, 0), (0, 0))).cumsum(axis=0)
        for values in (deviations, deviations**2)
    )
    means = sums / sizes
    variances = (club.size * club.variance + sum_squares) / sizes - means**2
    rates, converges = log_t_test(variances[1:])

    # A single outlier barely affects the variance of a large club, so also test its distance from the mean.
    squared_distances = (deviations - means[:-1]) ** 2
    is_inlier = squared_distances[:, -1] <= OUTLIER_DEVIATIONS**2 * variances[:-1, -1]
    return rates[
        np.logical_and.accumulate(
            converges & (is_inlier | log_t_test(squared_distances)[1])
        )
    ]


def _scan_clubs(
    paths: np.ndarray, club: _Moments | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each path's club start index (negative if it extends ``club``) and that club's running convergence rate."""
    start_indices = np.zeros(len(paths), np.int64)
    rates = np.zeros(len(paths))
    pos = 0
    while pos < len(paths):
        if club is None:
            club, start_indices[pos], pos = (
                _Moments.of(paths[pos : pos + 1]),
                pos,
                pos + 1,
            )
        candidates = paths[pos : pos + min(16 * club.size, MAX_TESTS_PER_BATCH)]
        accepted_rates = _extend_club(club, candidates)
        accepted_range = slice(pos, pos + len(accepted_rates))
        start_indices[accepted_range], rates[accepted_range], pos = (
            pos - club.size,
            accepted_rates,
            accepted_range.stop,
        )
        club = (
            club.merged(_Moments.of(candidates))
            if 0 < len(candidates) == len(accepted_rates)
            else None
        )
    return start_indices, rates


def _form_clubs(sliced_paths: DataFrame, has_multiple_slices: bool) -> DataFrame:
    """Return the ``first_rank`` of each area's candidate club and the club's ``rate`` up to and including that area."""
    scan_schema = StructType.fromDDL(_SCAN_RESULT_SCHEMA)
    carryover_schema = StructType.fromDDL(_CARRYOVER_SCHEMA)
    scan_arrow_schema = to_arrow_schema(scan_schema)
    carryover_arrow_schema = to_arrow_schema(carryover_schema)

    def scan_slice(areas: pa.Table, carryover: pa.Table) -> pa.Table:
        areas = areas.sort_by("rank")
        paths = stack_vectors(areas["path"])
        first_row = areas.slice(0, 1).to_pylist()[0]
        start_indices, rates = _scan_clubs(
            paths, next(map(_Moments.from_row, carryover.to_pylist()), None)
        )
        first_ranks = first_row["rank"] + start_indices
        open_club = {
            "indicator_id": first_row["indicator_id"],
            "slice": first_row["slice"],
            "rank": first_row["rank"],
        }
        open_club |= {"first_rank": first_ranks[-1]} | _Moments.of(
            paths[max(start_indices[-1], 0) :]
        )._asdict()
        members = areas.select(["indicator_id", "ref_area", "rank"])
        members = members.append_column("first_rank", [first_ranks]).append_column(
            "rate", [rates]
        )
        return pa.concat_tables(
            [pa.Table.from_pylist([open_club], scan_arrow_schema), members],
            promote_options="default",
        )

    def compute_carryover(open_clubs: pa.Table) -> pa.Table:
        club, carryover_rows = None, []
        for row in open_clubs.sort_by("slice").to_pylist()[:-1]:
            slice_moments = _Moments.from_row(row)
            # Assume a single-club slice extends the previous club. The next pass corrects this if it does not.
            extends_previous = row["first_rank"] < row["rank"] or (
                row["first_rank"] == row["rank"] and row["is_first_pass"]
            )
            club = (
                club.merged(slice_moments)
                if club and extends_previous
                else slice_moments
            )
            carryover_rows.append(
                {"indicator_id": row["indicator_id"], "slice": row["slice"] + 1}
                | club._asdict()
            )
        return pa.Table.from_pylist(carryover_rows, carryover_arrow_schema)

    slice_key = ["indicator_id", "slice"]
    carryover_df = empty_table(sliced_paths.sparkSession, carryover_schema)
    is_first_pass = True
    while True:
        cogrouped = sliced_paths.groupBy(*slice_key).cogroup(
            carryover_df.groupBy(*slice_key)
        )
        scanned_df = materialise(cogrouped.applyInArrow(scan_slice, scan_schema))
        if has_multiple_slices:
            open_clubs_df = scanned_df.where("ref_area IS NULL").withColumn(
                "is_first_pass", F.lit(is_first_pass)
            )
            next_carryover_df = open_clubs_df.groupBy("indicator_id").applyInArrow(
                compute_carryover, carryover_schema
            )
            prev_carryover_df = carryover_df
            carryover_df = materialise(next_carryover_df)
        if (
            not has_multiple_slices
            or carryover_df.join(
                prev_carryover_df, [*slice_key, "size"], "left_anti"
            ).isEmpty()
        ):
            return scanned_df.where("ref_area IS NOT NULL").select(
                *SERIES_KEY, "rank", "first_rank", "rate"
            )
        is_first_pass = False


def _build_log_paths(panel: DataFrame) -> DataFrame:
    """Build a log path over all of an indicator's years for each series that is positive in at least half of them.

    Gaps are interpolated, a three-point rolling median removes isolated spikes, and missing leading or
    trailing years are extrapolated using the series' median yearly change.
    """
    value = F.col("filled_value")
    year = F.col("time_period")
    window = series_window()
    positive_df = panel.where(F.col("obs_value") > 0)
    year_counts_df = positive_df.groupBy("indicator_id").agg(
        F.count_distinct(year).alias("n_years")
    )
    neighbours = [
        F.coalesce(F.lag(value, offset).over(window), value) for offset in (1, -1)
    ]
    series_df = materialise(
        fill_gaps(positive_df.withColumn("obs_value", F.ln("obs_value")))
        .withColumn("smooth", F.sort_array(F.array(value, *neighbours))[1])
        .withColumn("step", value - F.lag(value).over(window))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count_if(F.col("fill_kind") == "observed").alias("n_observed"),
            F.min(year).alias("start"),
            F.max(year).alias("end"),
            series_median(F.col("step")).alias("drift"),
            F.sort_array(F.collect_list(F.struct(year, "smooth")))["smooth"].alias(
                "levels"
            ),
        )
        .join(year_counts_df, "indicator_id")
        .where("2 * n_observed >= n_years AND n_observed > 1")
    )
    periods_df = series_df.groupBy("indicator_id").agg(
        F.sequence(F.min("start"), F.max("end")).alias("years")
    )

    def estimate_level(target_year: Column) -> Column:
        clamped_year = F.greatest("start", F.least("end", target_year))
        return F.col("levels")[clamped_year - F.col("start")] + F.col("drift") * (
            target_year - clamped_year
        )

    eligible_df = series_df.join(
        periods_df.where(F.size("years") >= MIN_YEARS), "indicator_id"
    )
    return eligible_df.select(
        *SERIES_KEY, F.transform("years", estimate_level).alias("path")
    )


def convergence_clubs(panel: DataFrame) -> DataFrame:
    """Return one row per series with its ``status`` and ``club_no`` (1 has the highest level), using all years.

    ``status`` is ``member``, ``divergent`` if the path fits no club, or ``incomplete`` if the series is
    positive in fewer than half of its indicator's years or the indicator has fewer than six years.
    """
    panel = materialise(panel.select(*PANEL_KEY, "obs_value"))
    paths_df = materialise(_build_log_paths(panel))
    groups = Groups.measure(paths_df, ["indicator_id"], task_rows=AREAS_PER_TASK)
    ranked_df = groups.rank(
        paths_df, -F.element_at("path", -1), "ref_area", stored=True
    )
    slice_no = (
        F.expr(f"(rank - 1) DIV {groups.slice_rows}")
        if groups.need_slicing
        else F.lit(0).cast("long")
    )
    sliced_df = ranked_df.select(*SERIES_KEY, "path", "rank", slice_no.alias("slice"))
    scanned_df = _form_clubs(
        materialise(sliced_df) if groups.need_slicing else sliced_df,
        groups.need_slicing,
    )

    candidate_clubs_df = scanned_df.groupBy("indicator_id", "first_rank").agg(
        F.count("*").alias("club_size"),
        F.max_by("rate", "rank").alias("convergence_rate"),
    )
    clubs_df = groups.rank(
        candidate_clubs_df.where("club_size > 1"), "first_rank"
    ).withColumnRenamed("rank", "club_no")
    assignments_df = scanned_df.join(clubs_df, ["indicator_id", "first_rank"], "left")
    status = F.when(F.col("club_no").isNotNull(), "member").when(
        F.col("rank").isNotNull(), "divergent"
    )
    output_cols = [
        status.otherwise("incomplete").alias("status"),
        "club_no",
        "club_size",
        "convergence_rate",
    ]
    return (
        panel.select(*SERIES_KEY)
        .distinct()
        .join(assignments_df, SERIES_KEY, "left")
        .select("indicator_id", "ref_area", *output_cols)
    )
