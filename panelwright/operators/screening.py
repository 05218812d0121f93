"""Record-level validation checks, with options to quarantine invalid records or fail on them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.functions.periods import is_year
from panelwright.functions.values import is_finite
from panelwright.schema import PANEL_KEY

_CHECK_CONDITIONS: dict[str, Callable[[], Column]] = {
    "no_area": lambda: F.col("ref_area").isNotNull(),
    "no_indicator": lambda: F.col("indicator_id").isNotNull(),
    "bad_period": is_year,
    "no_value": lambda: is_finite("obs_value"),
}

SERIES_CHECKS = ("no_area", "no_indicator")
KEY_CHECKS = (*SERIES_CHECKS, "bad_period")
ALL_CHECKS = (*KEY_CHECKS, "no_value")


def first_failed_check(checks: Sequence[str] = ALL_CHECKS) -> Column:
    """Return the name of the first check that a record fails, or null if it passes all ``checks``."""
    return F.coalesce(
        *(F.when(_CHECK_CONDITIONS[check](), None).otherwise(check) for check in checks)
    )


def filter_valid_records(
    records: DataFrame, checks: Sequence[str] = ALL_CHECKS, *, strict: bool = False
) -> DataFrame:
    """Return the records that pass all ``checks``. With ``strict``, raise when an action evaluates an invalid one."""
    is_valid = reduce(and_, (_CHECK_CONDITIONS[check]() for check in checks))
    if not strict:
        return records.filter(is_valid)
    message = F.format_string(
        "Unusable record (%s): area %s, indicator %s, period %s",
        first_failed_check(checks),
        *PANEL_KEY,
    )
    return records.filter(F.when(is_valid, True).otherwise(F.raise_error(message)))


def set_aside(records: DataFrame, checks: Sequence[str] = ALL_CHECKS) -> DataFrame:
    """Return the records that ``filter_valid_records`` rejects, with the first failed check in ``reason``."""
    return records.withColumn("reason", first_failed_check(checks)).filter(
        F.col("reason").isNotNull()
    )


def cast_period_to_year(
    records: DataFrame, checks: Sequence[str] = (), *, strict: bool = False
) -> DataFrame:
    """Keep the records that have an annual period and pass ``checks``, and cast ``time_period`` to long."""
    valid_records = filter_valid_records(
        records, list(dict.fromkeys([*checks, "bad_period"])), strict=strict
    )
    return valid_records.withColumn(
        "time_period", F.col("time_period").try_cast("long")
    )
