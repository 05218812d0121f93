"""Load the revision feed into a stored panel, in a single merge or in monthly increments.

Both loaders track the latest revision per key, including tombstones for withdrawals. Late-arriving
older revisions and redelivered revisions are therefore no-ops.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelwright.operators.revisions import (
    CURRENT_REVISIONS_SCHEMA,
    to_initial_revisions,
    filter_newer_revisions,
    build_revised_key_filter,
    without_withdrawals,
)
from panelwright.operators.screening import KEY_CHECKS, set_aside, cast_period_to_year
from panelwright.schema import PANEL_KEY, REVISIONS_SCHEMA
from panelwright.storage.keyed_table import KeyedTable
from panelwright.storage.workspace import materialise, scratch_scope

_LOAD_LOG_SCHEMA = (
    "watermark timestamp_ntz, load_month date, n_revisions bigint, n_inserted bigint, n_updated bigint, "
    "n_deleted bigint, n_stored bigint"
)


def _timestamp_ntz_literal(value: datetime) -> Column:
    """Build a timestamp literal that is independent of the session time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


class RevisablePanel:
    """A stored panel that supports merging revisions. An interrupted merge has no effect and is safe to retry."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._values = KeyedTable(
            spark,
            f"{path}/values",
            f"{CURRENT_REVISIONS_SCHEMA}, merge_action string",
            PANEL_KEY,
        )
        self._quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            f"{REVISIONS_SCHEMA}, reason string",
            ["revision_id"],
        )

    def create(self, panel: DataFrame) -> None:
        """Write the initial panel if it does not already exist."""
        if self._values.version() < 0:
            self._values.update(
                to_initial_revisions(panel).withColumn("merge_action", F.lit("kept"))
            )

    def merge(self, revisions: DataFrame) -> None:
        """Apply upserts and withdrawals. Only changed keys are written."""
        self._quarantine.update(set_aside(revisions, KEY_CHECKS))
        action = F.when(F.col("old_value").isNull(), "inserted").otherwise("updated")
        existing = self._values.read(
            only=build_revised_key_filter(revisions).candidates
        )
        self._values.update(
            filter_newer_revisions(revisions, existing).withColumn(
                "merge_action", action
            )
        )

    def read(self) -> DataFrame:
        """Return the current values, each with its latest merge action and revision id."""
        return without_withdrawals(self._values.read()).select(
            *PANEL_KEY, "obs_value", "merge_action", "revision_id"
        )

    def quarantine(self) -> DataFrame:
        """Return the revisions rejected for an invalid key, each with its ``reason``."""
        return self._quarantine.read()


class MonthlyLoader:
    """Loads the feed incrementally by calendar month of ``received_at``, resuming from the last watermark.

    Each load writes its changes to the panel, then commits by writing a load log entry with the new
    watermark. The panel is always read at the log's version, so a load interrupted between the two
    writes is never visible. The feed must be complete up to its maximum ``received_at``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._values = KeyedTable(
            spark, f"{path}/values", CURRENT_REVISIONS_SCHEMA, PANEL_KEY
        )
        self._log = KeyedTable(spark, f"{path}/log", _LOAD_LOG_SCHEMA, ["watermark"])

    def panel(self, version: int | None = None) -> DataFrame:
        """Return the current panel, or its snapshot as of ``version`` (the zero-based load number)."""
        latest_version = self._log.version()
        return without_withdrawals(
            self._values.read(
                latest_version if version is None else min(version, latest_version)
            )
        )

    def log(self) -> DataFrame:
        """Return one row per load. A partially loaded month gets another row when the remainder is loaded."""
        return self._log.read()

    def run(self, revisions: DataFrame, max_months: int | None = 1) -> int:
        """Load up to ``max_months`` months after the watermark (all if ``None``) and return the number loaded.

        Each month is committed before the next one starts.
        """
        received_at = F.col("received_at")
        last_load = self.log().orderBy(F.desc("watermark")).first()
        pending = cast_period_to_year(revisions, KEY_CHECKS).withColumn(
            "load_month", F.trunc(received_at.cast("date"), "month")
        )
        if last_load:
            pending = pending.filter(
                received_at > _timestamp_ntz_literal(last_load.watermark)
            )
        monthly_stats = (
            pending.select("load_month", "revision_id", received_at)
            .distinct()
            .groupBy("load_month")
            .agg(
                F.min(received_at).alias("start"),
                F.max(received_at).alias("end"),
                F.count("*").alias("n_revisions"),
            )
        )
        months_to_load = sorted(monthly_stats.collect())[:max_months]
        for month in months_to_load:
            with scratch_scope(revisions.sparkSession):
                self._load(
                    revisions.filter(
                        received_at.between(
                            _timestamp_ntz_literal(month.start),
                            _timestamp_ntz_literal(month.end),
                        )
                    ),
                    month,
                )
        return len(months_to_load)

    def _load(self, revisions: DataFrame, month: Row) -> None:
        version = self._log.version()
        changes = materialise(
            filter_newer_revisions(revisions, self._values.read(version))
        )
        self._values.update(changes, version=version + 1)

        old_value = F.col("old_value")
        new_value = F.col("obs_value")
        prev_row_count = (
            self._log.rows_updated(version)
            .select(F.zeroifnull(F.max("n_stored")))
            .scalar()
        )
        log_entry = changes.agg(
            F.count_if(old_value.isNull() & new_value.isNotNull()).alias("n_inserted"),
            F.count_if(old_value != new_value).alias("n_updated"),
            F.count_if(old_value.isNotNull() & new_value.isNull()).alias("n_deleted"),
        ).withColumns(
            {
                "watermark": _timestamp_ntz_literal(month.end),
                "load_month": F.lit(month.load_month),
                "n_revisions": F.lit(month.n_revisions),
                "n_stored": prev_row_count + F.col("n_inserted") - F.col("n_deleted"),
            }
        )
        self._log.update(log_entry, version=version + 1)
