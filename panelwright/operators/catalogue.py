"""Lookups in the indicator and area catalogues.

Catalogue joins have no broadcast hint. Spark broadcasts a catalogue while it is small enough and
falls back to a shuffle join otherwise, which matters for the area catalogue, since it grows with the data.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

MAX_INLINE_ROWS = 2_000

Polarity = Collection[str] | DataFrame | None


def with_polarity(df: DataFrame, lower_is_better: Polarity) -> DataFrame:
    """Add the ``lower_is_better`` flag from a list of indicator ids or from the indicator catalogue.

    Ids must match exactly. Unlisted indicators default to higher is better.
    """
    if isinstance(lower_is_better, DataFrame):
        flags = lower_is_better.filter("lower_is_better").select(
            "indicator_id", "lower_is_better"
        )
        flagged = df.join(flags, "indicator_id", "left")
    else:
        flagged = df.withColumn(
            "lower_is_better",
            F.col("indicator_id").isin(lower_is_better_ids(lower_is_better)),
        )
    return flagged.select(
        *df.columns,
        F.coalesce("lower_is_better", F.lit(False)).alias("lower_is_better"),
    )


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect ``df`` if it is small enough to inline in a query plan instead of joining; otherwise return None."""
    rows = df.limit(MAX_INLINE_ROWS + 1).collect()
    return rows if len(rows) <= MAX_INLINE_ROWS else None


def indicator_ids(indicators: DataFrame) -> list[str]:
    """Collect the sorted ids from the indicator catalogue or a subset of it, for building a query plan or model."""
    return sorted(
        row.indicator_id for row in indicators.select("indicator_id").collect()
    )


def lower_is_better_ids(lower_is_better: Polarity) -> list[str]:
    """Return the sorted lower-is-better ids from a collection of ids or from the indicator catalogue."""
    if isinstance(lower_is_better, str):
        raise TypeError(
            "lower_is_better takes a collection of indicator ids, not a single id."
        )
    if isinstance(lower_is_better, DataFrame):
        return indicator_ids(lower_is_better.filter("lower_is_better"))
    return sorted(lower_is_better or ())


def leaf_areas(areas: DataFrame) -> DataFrame:
    """Return the areas that have no child areas, which can be summed without double counting."""
    parents = areas.filter(F.col("parent_area") != F.col("ref_area")).select(
        F.col("parent_area").alias("ref_area")
    )
    return areas.join(parents.distinct(), "ref_area", "left_anti")
