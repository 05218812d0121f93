"""Data quality checks for the assumptions that analyses make about observations, and safe corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.codes import to_dotted_id, fill_unknown, normalize_area_code
from panelwright.functions.periods import in_years, is_year
from panelwright.functions.values import (
    array_literal,
    finite_or_null,
    is_finite,
    range_violation,
)
from panelwright.operators.groups import Groups
from panelwright.operators.panel import select_series
from panelwright.operators.screening import cast_period_to_year
from panelwright.schema import PANEL_KEY, LABEL_COLUMNS, SECTION_KEY
from panelwright.storage.workspace import materialise


def _check_code(code_column: str, in_catalogue_column: str, code_kind: str) -> Column:
    is_blank = F.col(code_column).isNull() | (F.col(code_column) == "")
    return F.when(is_blank, f"no_{code_kind}").when(
        F.col(in_catalogue_column).isNull(), f"unknown_{code_kind}"
    )


def with_rule_violations(
    observations: DataFrame, indicators: DataFrame, areas: DataFrame
) -> DataFrame:
    """Add ``broken_rules``, an array of the validation rules that a record violates; empty for valid records."""
    indicator_lookup = indicators.select(
        "indicator_id", "valid_min", "valid_max", F.lit(True).alias("indicator_listed")
    )
    area_lookup = areas.select("ref_area", F.lit(True).alias("area_listed"))
    violations_csv = F.concat_ws(
        ",",
        _check_code("ref_area", "area_listed", "area"),
        _check_code("indicator_id", "indicator_listed", "indicator"),
        F.when(is_year(), None).otherwise("bad_period"),
        F.when(F.col("freq") == "A", None).otherwise("not_annual"),
        F.when(is_finite("obs_value"), None).otherwise("no_value"),
        F.when(
            range_violation("obs_value", "valid_min", "valid_max").isNotNull(),
            "out_of_range",
        ),
    )
    enriched = observations.join(indicator_lookup, "indicator_id", "left").join(
        area_lookup, "ref_area", "left"
    )
    violations = F.when(
        violations_csv == "", F.array().cast("array<string>")
    ).otherwise(F.split(violations_csv, ","))
    return enriched.select(*observations.columns, violations.alias("broken_rules"))


def find_duplicate_keys(observations: DataFrame) -> DataFrame:
    """Find duplicate keys, classified as ``redelivered`` (same id), ``resent`` (same value) or ``conflict``."""
    # Duplicates are rare, so find candidates by shuffling only key hashes. Exact counts then rule out hash collisions.
    hashed = observations.dropna(subset=PANEL_KEY).withColumn(
        "key_hash", F.xxhash64(*PANEL_KEY)
    )
    duplicate_hashes = materialise(
        hashed.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    # Records with the same obs_id are exact duplicates, so each id has one value and distinct id counts can be summed.
    value_counts = (
        hashed.join(duplicate_hashes, "key_hash", "left_semi")
        .groupBy(*PANEL_KEY, finite_or_null("obs_value").alias("value"))
        .agg(F.count("*").alias("n_rows"), F.count_distinct("obs_id").alias("n_ids"))
    )
    key_stats = value_counts.groupBy(*PANEL_KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_ids").alias("n_ids"),
        F.count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    duplicate_kind = (
        F.when(F.col("n_values") > 1, "conflict")
        .when(F.col("n_ids") > 1, "resent")
        .otherwise("redelivered")
    )
    return key_stats.filter(F.col("n_rows") > 1).withColumn(
        "repeat_kind", duplicate_kind
    )


def get_canonical_labels(observations: DataFrame) -> DataFrame:
    """Return the most frequent name for each area and indicator code, and the number of records that differ.

    Ties are broken by most recent use. A code with no valid name falls back to the code itself.
    """
    code = F.col("code")
    name = F.col("name")
    n_rows = F.col("n_rows")
    label_structs = [
        F.struct(
            F.lit(kind).alias("code_kind"),
            F.col(code_column).alias("code"),
            F.col(name_column).alias("name"),
        )
        for kind, code_column, name_column in (
            ("area", "ref_area", "ref_area_name"),
            ("indicator", "indicator_id", "indicator_name"),
        )
    ]
    name_counts = (
        observations.select("obs_id", *LABEL_COLUMNS)
        .distinct()
        .select("obs_id", F.inline(F.array(*label_structs)))
        .dropna(subset="code")
        .groupBy("code_kind", "code", "name")
        .agg(F.count("*").alias("n_rows"), F.max("obs_id").alias("last_used"))
    )
    is_valid_name = (name != "") & (name != code)
    code_stats = name_counts.groupBy("code_kind", "code").agg(
        F.max(F.when(is_valid_name, F.struct(n_rows, "last_used", name))).alias(
            "winner"
        ),
        F.count_if(is_valid_name).alias("n_names"),
        F.sum(n_rows).alias("n_rows"),
        F.sum(F.when(name == code, n_rows).otherwise(0)).alias("n_self_named"),
    )
    return code_stats.select(
        "code_kind",
        code,
        F.coalesce("winner.name", code).alias("canonical_name"),
        "n_names",
        n_rows,
        (n_rows - F.coalesce("winner.n_rows", "n_self_named")).alias("n_other_rows"),
    )


def _apply_code_mapping(
    records: DataFrame,
    mapping: DataFrame,
    code_column: str,
    name_column: str,
    match_column: str,
) -> DataFrame:
    """Standardise a code and its name using a mapping of ``spelling``, ``listed_code``, ``listed_name`` and ``match``."""
    replacements = {
        code_column: F.coalesce("listed_code", code_column),
        name_column: F.coalesce("listed_name", name_column),
        match_column: F.coalesce("match", F.lit("none")),
    }
    joined = records.join(mapping, F.col(code_column) == F.col("spelling"), "left")
    return joined.withColumns(replacements).drop(*mapping.columns)


def _build_code_mapping(canonical_codes: DataFrame, variants: DataFrame) -> DataFrame:
    """Map each spelling to one canonical code, preferring an exact match, then the first matching code in sort order."""
    exact_matches = canonical_codes.withColumns(
        {"spelling": F.col("listed_code"), "match": F.lit("exact")}
    )
    candidates = exact_matches.unionByName(
        variants.withColumn("match", F.lit("repaired"))
    )
    best_matches = candidates.groupBy("spelling").agg(
        F.min(F.struct("match", "listed_code", "listed_name")).alias("best")
    )
    return best_matches.select("spelling", "best.*")


def _repartition_by_area(records: DataFrame, drop_copies: bool) -> DataFrame:
    """Split a large table into small partitions by area. Duplicates share an area, so deduplication reuses the shuffle.

    If an area is too large for one task, join partitioning is left to Spark, which can split skewed partitions.
    """
    groups = Groups.measure(records, ["ref_area"])
    if drop_copies and groups.need_slicing:
        groups = Groups.measure(records, records.columns)
    return groups.spread(records).distinct() if drop_copies else groups.spread(records)


def harmonise_codes(
    records: DataFrame,
    indicators: DataFrame,
    areas: DataFrame,
    *,
    drop_copies: bool = False,
) -> DataFrame:
    """Map padded or lower-case area codes and dotted indicator ids to their catalogue codes and names.

    ``area_match`` and ``indicator_match`` are ``exact``, ``repaired`` or ``none``. The mapping is idempotent.
    With ``drop_copies``, exact duplicate rows are dropped before the mapping is applied.
    """
    canonical_areas = areas.select(
        F.col("ref_area").alias("listed_code"), F.col("area_name").alias("listed_name")
    )
    # Resolve each distinct variant once up front, so that the records need only one join for their areas.
    raw_code = F.col("spelling")
    area_variants = (
        records.select(F.col("ref_area").alias("spelling"))
        .filter(raw_code.rlike(r"[a-z ]"))
        .distinct()
        .join(canonical_areas, normalize_area_code(raw_code) == F.col("listed_code"))
    )
    indicator_variants = indicators.select(
        to_dotted_id("indicator_id", "database_id").alias("spelling"),
        F.col("indicator_id").alias("listed_code"),
        F.col("indicator_name").alias("listed_name"),
    )
    # Materialise the mapping so that Spark broadcasts it if small, and otherwise co-partitions it with the records.
    area_mapping = materialise(_build_code_mapping(canonical_areas, area_variants))
    indicator_mapping = _build_code_mapping(
        indicator_variants.drop("spelling"), indicator_variants
    )
    with_areas = _apply_code_mapping(
        _repartition_by_area(records, drop_copies),
        area_mapping,
        "ref_area",
        "ref_area_name",
        "area_match",
    )
    return _apply_code_mapping(
        with_areas,
        indicator_mapping,
        "indicator_id",
        "indicator_name",
        "indicator_match",
    )


def count_polarity_matches(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Count the records matching each lower-is-better indicator, by catalogue id and by dotted id.

    Polarity is looked up by exact id, so any other spelling is ranked as higher-is-better.
    """
    record_counts = observations.groupBy("indicator_id").count()
    lower_is_better_ids = indicators.filter("lower_is_better").select(
        "indicator_id", to_dotted_id("indicator_id", "database_id").alias("dotted_id")
    )
    id_variant = F.col("spelling")
    variant_counts = lower_is_better_ids.withColumn(
        "spelling", F.explode(F.array_distinct(F.array("indicator_id", "dotted_id")))
    ).join(
        record_counts.withColumnRenamed("indicator_id", "spelling"), "spelling", "left"
    )
    match_counts = variant_counts.groupBy("indicator_id", "dotted_id").agg(
        F.zeroifnull(
            F.sum(F.when(id_variant == F.col("indicator_id"), F.col("count")))
        ).alias("n_rows"),
        F.zeroifnull(
            F.sum(F.when(id_variant == F.col("dotted_id"), F.col("count")))
        ).alias("n_dotted_rows"),
    )
    return match_counts.withColumn("unmatched", F.col("n_rows") == 0)


def compute_completeness(
    observations: DataFrame,
    indicator_ids: Sequence[str],
    areas: DataFrame,
    years: Sequence[int],
) -> DataFrame:
    """Count the ``areas`` with a value per indicator, year and region, including combinations with no records."""
    area_regions = areas.select(
        "ref_area", fill_unknown("macro_region").alias("macro_region")
    )
    expected = (
        area_regions.groupBy("macro_region")
        .agg(F.count("*").alias("n_expected"))
        .withColumn(
            "indicator_id",
            F.explode(array_literal(list(indicator_ids), "array<string>")),
        )
        .withColumn("time_period", F.explode(F.lit(list(years)).cast("array<bigint>")))
    )
    reported = (
        cast_period_to_year(
            select_series(observations, indicators=indicator_ids).filter(
                in_years(years)
            )
        )
        .groupBy(*PANEL_KEY)
        .agg((F.count(finite_or_null("obs_value")) > 0).alias("has_value"))
        .join(area_regions, "ref_area")
        .groupBy(*SECTION_KEY, "macro_region")
        .agg(
            F.count_if("has_value").alias("n_present"),
            F.count_if(~F.col("has_value")).alias("n_valueless"),
        )
    )
    counts = expected.join(reported, [*SECTION_KEY, "macro_region"], "left").fillna(
        0, ["n_present", "n_valueless"]
    )
    return counts.withColumn(
        "coverage_pct", F.col("n_present") / F.col("n_expected") * 100
    )
