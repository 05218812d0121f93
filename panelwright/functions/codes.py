"""Normalization and format conversion for area and indicator codes."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.values import as_column


def normalize_area_code(code: Column | str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters only."""
    return F.translate(F.trim(code), string.ascii_lowercase, string.ascii_uppercase)


def to_dotted_id(indicator_id: Column | str, database_id: Column | str) -> Column:
    """Convert an indicator id to its dotted alias, e.g. ``DB_WRK_JOBLESS`` in database ``DB`` to ``WRK.JOBLESS``."""
    indicator_id = as_column(indicator_id)
    prefix = F.concat(database_id, F.lit("_"))
    unprefixed_id = F.when(
        indicator_id.startswith(prefix), F.substr(indicator_id, F.length(prefix) + 1)
    )
    return F.translate(unprefixed_id.otherwise(indicator_id), "_", ".")


def fill_unknown(attribute: Column | str) -> Column:
    """Replace a null catalogue attribute with ``unknown``, so areas without one still form a group."""
    return F.coalesce(attribute, F.lit("unknown"))
