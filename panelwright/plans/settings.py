"""Settings for the built-in queries, read from the Spark session config as ``spark.panelwright.<name>``."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from panelwright.errors import DataError
from panelwright.functions.periods import format_period
from panelwright.storage.workspace import new_run_path, new_scratch_path

logger = logging.getLogger(__name__)

CONF_PREFIX = "spark.panelwright."

DATABASE_ID = "ORB_CORE"

YEARS = [2018, 2019, 2020, 2021, 2022, 2023]
PERIODS = [format_period(year) for year in YEARS]

HEADCOUNT_ID = "ORB_CORE_PEO_HEADS_ALL"
OUTPUT_ID = "ORB_CORE_ECO_OUTPUT_ALL"
JOBLESS_ID = "ORB_CORE_WRK_JOBLESS_ALL"


@dataclass(frozen=True)
class Settings:
    spark: SparkSession

    def _get(self, name: str, default: str = "") -> str:
        return self.spark.conf.get(CONF_PREFIX + name, "") or default

    @property
    def database_id(self) -> str:
        return self._get("database", DATABASE_ID)

    @property
    def years(self) -> list[int]:
        """The configured years, parsed from a comma-separated list. Single-year queries use the latest."""
        return (
            sorted(
                {int(year) for year in self._get("years").split(",") if year.strip()}
            )
            or YEARS
        )

    @property
    def periods(self) -> list[str]:
        return [format_period(year) for year in self.years]

    @property
    def latest_year(self) -> int:
        return self.years[-1]

    @property
    def headcount_id(self) -> str:
        return self._get("headcountIndicator", HEADCOUNT_ID)

    @property
    def output_id(self) -> str:
        return self._get("outputIndicator", OUTPUT_ID)

    @property
    def jobless_id(self) -> str:
        return self._get("joblessIndicator", JOBLESS_ID)

    @property
    def export_compression(self) -> str:
        """The compression codec for exported part files; ``none`` disables compression."""
        return self._get("exportCompression", "gzip")

    @property
    def endpoint(self) -> str:
        if not self._get("endpoint"):
            raise DataError(
                f"Set {CONF_PREFIX}endpoint to the data endpoint of the service."
            )
        return self._get("endpoint")

    def store_path(self, name: str) -> str:
        """Return the path for output that later runs resume or overwrite, or a scratch path without ``outputRoot``."""
        return (
            self._announced(self._under_root(name))
            if self._get("outputRoot")
            else new_scratch_path(self.spark, name)
        )

    def run_path(self, name: str) -> str:
        """Return a new output path for each run, under ``outputRoot`` if set and in scratch space otherwise."""
        if not self._get("outputRoot"):
            return new_scratch_path(self.spark, name)
        return self._announced(new_run_path(self._under_root(name)))

    def _under_root(self, name: str) -> str:
        return f"{self._get('outputRoot').rstrip('/')}/{name}"

    @staticmethod
    def _announced(path: str) -> str:
        logger.info("Keeping the output in %s", path)
        return path
