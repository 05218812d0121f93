"""End-to-end job: ingest from one source, run the three analyses and export the results."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import DataError
from panelwright.functions.values import array_literal
from panelwright.jobs import results
from panelwright.operators.catalogue import (
    MAX_INLINE_ROWS,
    Polarity,
    lower_is_better_ids,
)
from panelwright.operators.ranking import RANKING_CHECKS
from panelwright.operators.screening import first_failed_check, set_aside
from panelwright.operators.shock import Shock
from panelwright.sources.ingestion import FAILED, KEPT, QUARANTINED, Ingestion
from panelwright.sources.record_files import ingest_files
from panelwright.sources.responses import ingest_final_responses
from panelwright.sources.service import RetryPolicy, Service, fetch
from panelwright.storage.workspace import new_run_path, save_table, new_scratch_path

logger = logging.getLogger(__name__)


class Source(Protocol):
    """The input source for a run. The caller chooses one; a run never falls back to another."""

    def ingest(self, periods: Collection[str] | None, run_dir: str) -> Ingestion: ...


@dataclass(frozen=True)
class FetchLog:
    """A source that replays previously fetched responses."""

    responses: DataFrame
    policy: RetryPolicy = RetryPolicy()

    def ingest(self, periods: Collection[str] | None, run_dir: str) -> Ingestion:
        return ingest_final_responses(self.responses, periods, self.policy)


@dataclass(frozen=True)
class LiveService:
    """A source that sends the requests from ``plan_requests``. Raw responses are archived before parsing."""

    service: Service
    requests: DataFrame
    connections: int | None = None

    def ingest(self, periods: Collection[str] | None, run_dir: str) -> Ingestion:
        responses = save_table(
            fetch(self.requests, self.service, self.connections), f"{run_dir}/responses"
        )
        return ingest_final_responses(responses, periods, self.service.policy)


@dataclass(frozen=True)
class RecordFiles:
    """A source backed by a DataFrame of files, e.g. from ``read_folder``. Ingests whole files, ignoring ``periods``."""

    files: DataFrame

    def ingest(self, periods: Collection[str] | None, run_dir: str) -> Ingestion:
        return ingest_files(self.files)


@dataclass(frozen=True)
class IngestionSummary:
    """Ingestion metrics for a run. ``n_set_aside`` counts ingested records that at least one analysis cannot use."""

    n_records: int
    n_indicators: int
    n_failed: int
    n_quarantined: int
    n_set_aside: int
    unmatched_polarity: list[str]

    @classmethod
    def of(cls, ingestion: Ingestion, lower_is_better: list[str]) -> IngestionSummary:
        """Compute all metrics in a single pass over the landed rows."""
        disposition = F.col("disposition")
        indicator = F.col("indicator_id")
        is_accepted = disposition == KEPT
        count_conditions = {
            "n_records": is_accepted,
            "n_failed": disposition == FAILED,
            "n_quarantined": disposition == QUARANTINED,
            "n_set_aside": is_accepted & first_failed_check().isNotNull(),
        }
        indicator_counts = ingestion.rows.groupBy(
            F.when(is_accepted, indicator).alias("indicator_id")
        ).agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        configured_ids = array_literal(lower_is_better, "array<string>")
        matched_ids = F.collect_list(
            F.when(F.array_contains(configured_ids, indicator), indicator)
        )
        summary_df = indicator_counts.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in count_conditions),
            F.count(indicator).alias("n_indicators"),
            F.array_except(configured_ids, matched_ids).alias("unmatched_polarity"),
        )
        return cls(**summary_df.first().asDict())

    def log(self) -> None:
        logger.info(
            "Took in %d records of %d indicators", self.n_records, self.n_indicators
        )
        reject_counts = (self.n_failed, self.n_quarantined, self.n_set_aside)
        if any(reject_counts):
            logger.warning(
                "Failed deliveries: %d; records quarantined: %d, set aside: %d",
                *reject_counts,
            )
        if self.unmatched_polarity:
            logger.warning(
                "Listed as lower-is-better, but in no record: %s",
                ", ".join(self.unmatched_polarity),
            )


@dataclass(frozen=True)
class RunReport:
    """A run's metrics and outputs, plus the audit tables of ingested and rejected records stored in ``run_dir``."""

    intake: IngestionSummary
    outputs: list[results.Output]
    run_dir: str
    ingestion: Ingestion
    set_aside: DataFrame


def _new_run_dir(spark: SparkSession, audit_dir: str | None) -> str:
    if not audit_dir:
        return new_scratch_path(spark, "run")
    run_dir = new_run_path(audit_dir)
    logger.info("Keeping the input and all rejects in %s", run_dir)
    return run_dir


def _require_rankable(ingestion: Ingestion) -> None:
    invalid_row = set_aside(ingestion.kept, RANKING_CHECKS).first()
    if invalid_row:
        raise DataError(f"Strict run stopped at {ingestion.describe(invalid_row)}.")


def run(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    *,
    periods: Collection[str] | None = None,
    lower_is_better: Polarity = None,
    shock: Shock = Shock(),
    strict: bool = False,
    audit_dir: str | None = None,
    compression: str = "none",
) -> RunReport:
    """Write ``growth_rates``, ``covid_impact`` and ``rankings`` to ``output_dir``, each as JSON and as CSV.

    The source is read once and landed, together with all rejects, in a new directory under
    ``audit_dir`` (default: scratch space that lasts for the lifetime of the application). With
    ``strict``, a failed delivery or a record missing its indicator, year or value raises ``DataError``
    instead. A source with no records always raises it. In both cases nothing is exported.
    For a large run, set ``compression`` to ``gzip`` to compress the exported files.
    """
    run_dir = _new_run_dir(spark, audit_dir)
    lower_ids = lower_is_better_ids(lower_is_better)
    ingestion = source.ingest(periods, run_dir).save(f"{run_dir}/landed")
    summary = IngestionSummary.of(ingestion, lower_ids)
    summary.log()
    if summary.n_failed:
        logger.warning(
            "One failed delivery: %s", ingestion.describe(ingestion.failures.first())
        )
    if strict:
        _require_rankable(ingestion.require_clean())
    if not summary.n_records:
        raise DataError("The source gave no records to analyse.")

    excluded_df = save_table(set_aside(ingestion.kept), f"{run_dir}/set_aside")
    polarity = lower_ids if len(lower_ids) <= MAX_INLINE_ROWS else lower_is_better
    datasets = results.analyse(ingestion.records, ingestion.arrival, polarity, shock)
    outputs = results.export(datasets, output_dir, compression)
    return RunReport(summary, outputs, run_dir, ingestion, excluded_df)
