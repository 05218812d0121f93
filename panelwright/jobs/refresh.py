"""Incrementally refresh stored results by recomputing only the groups affected by revisions.

Each result is stored alongside its source values and their latest revisions, including withdrawal tombstones.
Refreshes are therefore idempotent and order-independent: the result is the same as applying all batches at once.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.operators import tasks
from panelwright.operators.catalogue import Polarity
from panelwright.operators.growth import PANEL_GROWTH_SCHEMA, panel_growth
from panelwright.operators.ranking import PANEL_RANKS_SCHEMA, panel_ranks
from panelwright.operators.revisions import (
    CURRENT_REVISIONS_SCHEMA,
    to_initial_revisions,
    filter_newer_revisions,
    build_revised_key_filter,
    without_withdrawals,
)
from panelwright.operators.sieve import KeyFilter
from panelwright.schema import PANEL_KEY, SECTION_KEY, SERIES_KEY
from panelwright.storage.keyed_table import KeyedTable
from panelwright.storage.workspace import materialise


def _join_versions(old: DataFrame, new: DataFrame, *columns: str) -> DataFrame:
    """Full outer join two table versions by key into ``old`` and ``new`` structs, null where the key is missing."""
    return old.select(*PANEL_KEY, F.struct(*columns).alias("old")).join(
        new.select(*PANEL_KEY, F.struct(*columns).alias("new")), PANEL_KEY, "full"
    )


class _StoredResult(ABC):
    """Base class for incrementally refreshed results. A refresh writes the source values, then the result. Values
    are always read at the result's version, so a refresh interrupted between the two writes is never visible.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: list[str]
    ) -> None:
        self._values = KeyedTable(
            spark, f"{path}/values", CURRENT_REVISIONS_SCHEMA, PANEL_KEY
        )
        self._table = KeyedTable(spark, f"{path}/table", schema, keys)

    def create(self, panel: DataFrame) -> None:
        """Compute and write the result table if it does not already exist."""
        if self._table.version() < 0:
            self._values.update(to_initial_revisions(panel), version=0)
            self._table.update(self._compute(self._values.read()), version=0)

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _compute(self, panel: DataFrame) -> DataFrame: ...

    def _revise(self, revisions: DataFrame) -> DataFrame:
        """Upsert newer revisions as the next version of the values table, and return the applied revisions."""
        version = self._table.version() + 1
        # A revision with a date or an id always supersedes an initial value, so skip version 0 if all have one.
        start_version = (
            1
            if revisions.filter(
                "published_at IS NULL AND revision_id IS NULL"
            ).isEmpty()
            else 0
        )
        existing = self._values.read_since(
            start_version,
            version - 1,
            only=build_revised_key_filter(revisions).candidates,
        )
        self._values.update(
            filter_newer_revisions(revisions, existing), version=version
        )
        return self._values.rows_updated(version)


class StoredGrowth(_StoredResult):
    """Materialised ``panel_growth`` output. A revision affects its own year and the next one in its series."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, PANEL_GROWTH_SCHEMA, PANEL_KEY)

    def _compute(self, panel: DataFrame) -> DataFrame:
        return panel_growth(
            tasks.repartition_by_hash(panel, panel.count(), *SERIES_KEY)
        )

    def refresh(self, revisions: DataFrame) -> DataFrame:
        """Apply a batch of revisions and return the inserted, updated and deleted rows."""
        # The key filter's few false positives are harmless: unrevised series recompute to the same rows.
        series_filter = KeyFilter(self._revise(revisions), SERIES_KEY).candidates
        values = materialise(
            without_withdrawals(self._values.read(only=series_filter)).select(
                *PANEL_KEY, "obs_value"
            )
        )
        n_values = values.count()
        existing = tasks.repartition_by_hash(
            self._table.read(only=series_filter), n_values, *PANEL_KEY
        )
        recomputed = tasks.repartition_by_hash(
            self._compute(values), n_values, *PANEL_KEY
        )
        change_kind = (
            F.when(F.col("old").isNull(), "inserted")
            .when(F.col("new").isNull(), "deleted")
            .when(
                F.expr(
                    "old.obs_value != new.obs_value OR old.prev_value != new.prev_value"
                ),
                "updated",
            )
        )
        joined = _join_versions(
            existing,
            recomputed,
            "obs_value",
            "prev_year",
            "prev_value",
            "growth_rate_pct",
        )
        changes = materialise(joined.filter("old IS DISTINCT FROM new"))
        self._table.update(
            changes.dropna(subset="new").select(*PANEL_KEY, "new.*"),
            clear=changes.filter("new IS NULL"),
        )
        # Rows where only prev_year changed are rewritten but not reported, since their growth rate is unchanged.
        return changes.select(
            *PANEL_KEY,
            change_kind.alias("change_kind"),
            F.col("old.growth_rate_pct").alias("old_growth_pct"),
            F.col("new.growth_rate_pct").alias("new_growth_pct"),
        ).dropna(subset="change_kind")


class StoredRankings(_StoredResult):
    """Materialised panel values and ranks. A revision can change every rank in its cross-section."""

    def __init__(
        self, spark: SparkSession, path: str, lower_is_better: Polarity = None
    ) -> None:
        super().__init__(spark, path, PANEL_RANKS_SCHEMA, SECTION_KEY)
        self._lower_is_better = lower_is_better
        # A view of the same files with two extra columns, where a refresh records the previous value and rank.
        extended_schema = f"{PANEL_RANKS_SCHEMA}, replaced double, old_rank bigint"
        self._with_old = KeyedTable(
            spark, self._table.path, extended_schema, SECTION_KEY
        )

    def _compute(
        self,
        panel: DataFrame,
        *passthrough_cols: str,
        sized_by: DataFrame | None = None,
    ) -> DataFrame:
        return panel_ranks(
            panel,
            self._lower_is_better,
            sized_by=sized_by,
            keep=passthrough_cols,
            years_first=True,
        ).drop("n_areas")

    def refresh(self, revisions: DataFrame) -> DataFrame:
        """Overwrite the cross-sections affected by a batch of revisions, and return every key whose rank changed.

        Each row keeps its previous rank through re-ranking, and revised rows also keep their previous value.
        This avoids joining the old and new rankings, since rank changes can be read from the stored output.
        """
        applied_revisions = self._revise(revisions)
        affected_sections = materialise(
            applied_revisions.select(*SECTION_KEY).distinct()
        )
        key_filter = KeyFilter(applied_revisions, PANEL_KEY)
        # Unlike a KeyFilter, an IN list enables data skipping. Years have four digits, so the list stays small.
        years = [
            row.time_period
            for row in affected_sections.select("time_period").distinct().collect()
        ]
        existing = self._table.read(
            only=KeyFilter(affected_sections, SECTION_KEY).candidates
        ).filter(F.col("time_period").isin(years))
        old_ranks = existing.withColumnRenamed("rank", "old_rank")
        # The struct distinguishes an unrevised key (null struct) from a withdrawal (null value).
        joined = key_filter.candidates(old_ranks).join(
            applied_revisions.select(*PANEL_KEY, F.struct("obs_value").alias("new")),
            PANEL_KEY,
            "full",
        )
        merged_value = F.when(F.col("new").isNull(), F.col("obs_value")).otherwise(
            F.col("new.obs_value")
        )
        revised = materialise(
            joined.withColumns(
                {"replaced": F.col("obs_value"), "obs_value": merged_value}
            ).drop("new")
        )

        values = key_filter.others(old_ranks).unionByName(
            without_withdrawals(revised), allowMissingColumns=True
        )
        sizing_keys = old_ranks.select(*SECTION_KEY).union(
            revised.filter("old_rank IS NULL").select(*SECTION_KEY)
        )
        ranked = self._compute(values, "replaced", "old_rank", sized_by=sizing_keys)
        new_ranks = self._with_old.rows_updated(
            self._with_old.update(ranked, clear=affected_sections)
        )

        rank_comparison = new_ranks.unionByName(
            revised.filter("obs_value IS NULL"), allowMissingColumns=True
        )
        old_value = F.when(
            F.col("old_rank").isNotNull(), F.coalesce("replaced", "obs_value")
        ).alias("old_value")
        return rank_comparison.filter("old_rank IS DISTINCT FROM rank").select(
            *PANEL_KEY,
            old_value,
            F.col("obs_value").alias("new_value"),
            "old_rank",
            F.col("rank").alias("new_rank"),
        )
