"""Helpers for time period strings. A valid year is exactly four ASCII digits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.values import as_column


def is_year(period: Column | str = "time_period") -> Column:
    """Return true for ``2020``, false for ``2020-Q1``, ``FY2020`` or ``2020.0``, and null for null."""
    return as_column(period).rlike(r"\A[0-9]{4}\z")


def format_period(year: int) -> str:
    return f"{year:04d}"


def in_years(years: Iterable[int]) -> Column:
    """Match years against the period string. Avoiding a cast allows predicate pushdown to the file scan."""
    return F.col("time_period").isin([format_period(year) for year in years])
