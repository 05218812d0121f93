"""Arithmetic on indicator values, with explicit handling of zero bases, zero-width ranges and NaN."""

from __future__ import annotations

import json
import math
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

RELATIVE_TOLERANCE = 1e-9
FLAT_RANGE_SCORE = 50.0
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def array_literal(values: list, data_type: str) -> Column:
    """Build an array of any length from a single literal. ``F.lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinite values, and null for null. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), as_column(value))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return F.nanvl(value, F.lit(None).cast("double"))


def parse_decimal(text: Column) -> Column:
    """Parse a string such as `` 7.5 `` or ``1.5E+03`` as a finite double; null for ``NaN``, ``1,204``, etc."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def percent_change(value: Column | str, base: Column | str) -> Column:
    """Compute the percent change relative to a signed base.

    If only the base is zero, the result is infinity with the sign of the value. If both operands
    are zero or either is null, the result is null.
    """
    value, base = as_column(value), as_column(base)
    return F.when(base != 0, (value - base) / base * 100).when(
        (base == 0) & (value != 0), F.signum(value) * math.inf
    )


def symmetric_change(value: Column | str, base: Column | str) -> Column:
    """Divide the difference by the sum of absolute values. The result is in [-1, 1], and 0 if both are zero."""
    value, base = as_column(value), as_column(base)
    return F.when(value == base, 0.0).otherwise(
        (value - base) / (F.abs(value) + F.abs(base))
    )


def clamp(value: Column, limit: float) -> Column:
    """Clamp a non-null value to ``[-limit, limit]``."""
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), value))


def minmax_score(value: Column | str, low: Column | str, high: Column | str) -> Column:
    """Min-max scale a value to 0-100, returning the midpoint score if the bounds are equal."""
    value = as_column(value)
    low = as_column(low)
    high = as_column(high)
    return F.when(high == low, FLAT_RANGE_SCORE).otherwise(
        (value - low) / (high - low) * 100
    )


def best_first_sort_key(
    value: Column | str, lower_is_better: Column | str = "lower_is_better"
) -> Column:
    """Build an ascending sort key that orders values from best to worst for either polarity."""
    value = as_column(value)
    return F.when(as_column(lower_is_better), value).otherwise(-value)


def meets_target(
    value: Column | str,
    target: Column | str,
    lower_is_better: Column | str = "lower_is_better",
) -> Column:
    """Check whether the value is at least as good as the target; null if either is null.

    Targets are usually means, whose floating-point rounding depends on summation order, so values
    within a relative tolerance are treated as equal.
    """
    value = as_column(value)
    target = as_column(target)
    shortfall = best_first_sort_key(value - target, lower_is_better)
    return shortfall <= RELATIVE_TOLERANCE * F.greatest(F.abs(value), F.abs(target))


def recovery_flag(value: Column | str, baseline: Column | str) -> Column:
    """Check whether a series has recovered to its baseline. False if either value is null."""
    return F.coalesce(meets_target(value, baseline), F.lit(False))


def mean_ignore_nulls(*values: Column) -> Column:
    """Compute the row-wise mean of the columns, ignoring nulls. Null if all are null."""
    total = reduce(add, (F.coalesce(value, F.lit(0.0)) for value in values), F.lit(0.0))
    non_null_count = reduce(
        add, (value.isNotNull().cast("int") for value in values), F.lit(0)
    )
    return F.try_divide(total, non_null_count)


def range_violation(
    value: Column | str, low: Column | str, high: Column | str
) -> Column:
    """Label finite values outside inclusive bounds ``below_min`` or ``above_max``, ignoring null or NaN bounds."""
    value = finite_or_null(value)
    return F.when(value < nan_to_null(low), "below_min").when(
        value > nan_to_null(high), "above_max"
    )
