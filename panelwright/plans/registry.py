"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panelwright.plans import (
    analyses,
    deliveries,
    outputs,
    quality,
    revisions,
    statistics,
    steps,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in (
            outputs,
            deliveries,
            quality,
            analyses,
            trends,
            revisions,
            streams,
            statistics,
            steps,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
