"""Read the Parquet tables in a data directory using explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelwright import schema
from panelwright.operators.panel import latest_values, latest_values_by_series

SCHEMAS = {
    "observations": schema.OBSERVATIONS_SCHEMA,
    "revisions": schema.REVISIONS_SCHEMA,
    "api_responses": schema.API_RESPONSES_SCHEMA,
    "service_replies": schema.SERVICE_REPLIES_SCHEMA,
    "record_files": schema.RECORD_FILES_SCHEMA,
    "areas": schema.AREAS_SCHEMA,
    "indicators": schema.INDICATORS_SCHEMA,
    "shock_scenarios": schema.SHOCK_SCENARIOS_SCHEMA,
}


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition to parallelise expensive parsing, but only if there are fewer partitions than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, partition_key)
        if df.rdd.getNumPartitions() < n_cores
        else df
    )


@dataclass
class Tables:
    """Reader for a data directory with one ``<name>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def observations(self) -> DataFrame:
        """Normalised, unvalidated records as ingested. ``obs_id`` gives the arrival order."""
        return self.read("observations")

    @cached_property
    def panel(self) -> DataFrame:
        """The observations deduplicated to one finite value per area, indicator and year."""
        return latest_values(self.observations)

    @cached_property
    def panel_by_series(self) -> DataFrame:
        """The same rows as ``panel``, partitioned so that per-series analyses reuse its shuffle."""
        return latest_values_by_series(self.observations)

    @cached_property
    def revisions(self) -> DataFrame:
        """The change feed of inserted, updated and deleted values, all newer than the observations."""
        return self.read("revisions")

    @cached_property
    def api_responses(self) -> DataFrame:
        """The fetch log: one row per HTTP attempt, with the raw body."""
        return spread(self.read("api_responses"), "response_id")

    @cached_property
    def responses_by_request(self) -> DataFrame:
        """The fetch log for per-request processing, repartitioned by ``request_id`` if it has too few partitions."""
        return spread(self.read("api_responses"), "request_id")

    @cached_property
    def service_replies(self) -> DataFrame:
        """Recorded service replies for each requested database, indicator and area."""
        return self.read("service_replies")

    @cached_property
    def record_files(self) -> DataFrame:
        """The input files of offline runs, one per row."""
        return spread(self.read("record_files"), "file_id")

    @cached_property
    def areas(self) -> DataFrame:
        """The area catalogue, with each area's parent, region and income group."""
        return self.read("areas")

    @cached_property
    def indicators(self) -> DataFrame:
        """The indicator catalogue, with each indicator's polarity and valid range."""
        return self.read("indicators")

    @cached_property
    def shock_scenarios(self) -> DataFrame:
        """Parameter sets for the shock analysis."""
        return self.read("shock_scenarios")
