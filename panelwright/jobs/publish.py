"""Jobs that publish observations for downstream use: validated, deduplicated and partitioned by year, or sorted."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwright.functions.periods import in_years
from panelwright.operators.panel import latest_records
from panelwright.operators.quality import count_polarity_matches, with_rule_violations
from panelwright.operators.screening import set_aside, cast_period_to_year
from panelwright.schema import OBSERVATIONS_SCHEMA, RECORD_COLUMNS, SERIES_KEY
from panelwright.storage.exports import sort_for_write, overwrite_output
from panelwright.storage.keyed_table import KeyedTable
from panelwright.storage.workspace import materialise, save_table

logger = logging.getLogger(__name__)


def validate(
    observations: DataFrame, indicators: DataFrame, areas: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Split the observations into a clean table and a quarantine table that includes ``broken_rules``.

    A single write to the new directory ``path`` produces both, as the partitions ``verdict=clean`` and
    ``verdict=quarantined``, so every record lands in exactly one of them.
    """
    status = F.when(F.array_size("broken_rules") == 0, "clean").otherwise("quarantined")
    validated = with_rule_violations(observations, indicators, areas).withColumn(
        "verdict", status
    )
    stored = save_table(validated, path, "verdict")
    is_clean = F.col("verdict") == "clean"
    return stored.filter(is_clean).select(*observations.columns), stored.filter(
        ~is_clean
    ).drop("verdict")


def check_polarity(observations: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return match counts for the lower-is-better indicators, logging a warning for each unmatched id."""
    report = materialise(count_polarity_matches(observations, indicators))
    for row in report.filter("unmatched").toLocalIterator():
        logger.warning(
            "%s is listed as lower-is-better but matches no record; %d records use the spelling %s",
            row.indicator_id,
            row.n_dotted_rows,
            row.dotted_id,
        )
    return report


def write_sorted(observations: DataFrame, path: str) -> DataFrame:
    """Write the yearly records to a new table sorted by area, indicator, year and arrival order, null codes last.

    Returns the records with a one-based ``row_no``, derived from each record's index within its file plus
    the row counts of all preceding files. Only the per-file counts are shuffled to a single partition.
    """
    records = cast_period_to_year(observations)
    sort_for_write(
        records, *map(F.asc_nulls_last, SERIES_KEY), "time_period", "obs_id"
    ).write.parquet(path)
    stored = (
        observations.sparkSession.read.schema(records.schema)
        .parquet(path)
        .select("*", "_metadata.file_name", "_metadata.row_index")
    )
    # Sort by name length first, because part numbers can exceed their zero padding in very large tables.
    file_window = Window.orderBy(F.length("file_name"), "file_name")
    first_row_no = (F.sum("count").over(file_window) - F.col("count") + 1).alias(
        "first_row_no"
    )
    file_offsets = materialise(
        stored.groupBy("file_name").count().select("file_name", first_row_no)
    )
    row_no = (F.col("first_row_no") + F.col("row_index")).alias("row_no")
    return stored.join(file_offsets, "file_name").select(row_no, *records.columns)


class YearlyPanel:
    """A stored panel of full records, partitioned by year so each year can be reloaded independently."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._values_path = f"{path}/values"
        self._quarantine = KeyedTable(
            spark,
            f"{path}/quarantine",
            f"{OBSERVATIONS_SCHEMA}, reason string",
            ["obs_id"],
        )

    def load(self, observations: DataFrame) -> None:
        """Overwrite only the year partitions that have valid values in ``observations``."""
        self._quarantine.update(set_aside(observations))
        writer = latest_records(observations).write.partitionBy("time_period")
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._values_path
        )

    def reload_year(self, observations: DataFrame, year: int) -> None:
        """Overwrite a single year partition, even if ``observations`` has no rows for that year."""
        year_records = observations.filter(in_years([year]))
        partition_path = f"{self._values_path}/time_period={year}"
        self._quarantine.update(set_aside(year_records))
        overwrite_output(
            latest_records(year_records).drop("time_period"), partition_path, "parquet"
        )

    def read(self) -> DataFrame:
        schema = OBSERVATIONS_SCHEMA.replace("time_period string", "time_period bigint")
        return (
            self._spark.read.schema(schema)
            .parquet(self._values_path)
            .select("obs_id", *RECORD_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the records rejected for an invalid key or value across all loads, each with its ``reason``."""
        return self._quarantine.read()
