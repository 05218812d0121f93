"""Run the three core analyses on a set of records and export the results as JSON and CSV."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.operators.catalogue import Polarity
from panelwright.operators.growth import growth_rates
from panelwright.operators.panel import union_batches
from panelwright.operators.ranking import rank_and_score
from panelwright.operators.shock import Shock, shock_impact
from panelwright.schema import PANEL_KEY, LABEL_COLUMNS
from panelwright.storage import exports
from panelwright.storage.workspace import checkpoint_dataframe, scratch_scope

logger = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

WRITERS = {"json": exports.write_json, "csv": exports.write_csv}
READERS = {"json": exports.read_json, "csv": exports.read_csv}
EXPORT_ORDER = {"growth_rates": PANEL_KEY, "covid_impact": LABEL_COLUMNS}


@dataclass(frozen=True)
class Output:
    """Metadata for one dataset exported in one file format."""

    dataset: str
    file_format: str
    path: str
    schema: StructType
    n_rows: int

    @property
    def name(self) -> str:
        return f"{self.dataset}.{self.file_format}"

    def read(self, spark: SparkSession) -> DataFrame:
        return READERS[self.file_format](spark, self.path, self.schema)


def _run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def analyse(
    records: DataFrame,
    arrival_columns: Sequence[str] = (),
    lower_is_better: Polarity = None,
    shock: Shock = Shock(),
) -> dict[str, DataFrame]:
    """Return the growth rate, shock impact and ranking DataFrames, keyed by export name."""
    analyses = {
        "growth_rates": lambda: growth_rates(
            records, arrival_columns, for_sorting=True
        ),
        "covid_impact": lambda: shock_impact(records, lower_is_better, shock),
        "rankings": lambda: rank_and_score(records, lower_is_better),
    }
    return dict(
        zip(
            analyses,
            _run_concurrently(
                records.sparkSession, lambda analysis: analysis(), analyses.values()
            ),
        )
    )


def count_rows(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each dataset without exporting it."""
    counts = (
        df.agg(F.lit(name).alias("dataset"), F.count("*").alias("n_rows"))
        for name, df in datasets.items()
    )
    return union_batches(*counts)


def export(
    datasets: Mapping[str, DataFrame], output_dir: str, compression: str = "none"
) -> list[Output]:
    """Write each dataset to ``<name>.json`` and ``<name>.csv`` in ``output_dir``, leaving other paths untouched.

    All paths are validated and all datasets materialised before the first write, so a data error leaves
    existing output intact. If the export is interrupted, a rerun overwrites the partial output.
    ``compression`` applies to the part files inside those directories.
    """
    spark = next(iter(datasets.values())).sparkSession
    paths = {
        (name, file_format): f"{output_dir}/{name}.{file_format}"
        for name in datasets
        for file_format in WRITERS
    }
    for (_, file_format), path in paths.items():
        exports.require_replaceable(spark, path, file_format)

    def checkpoint_dataset(name: str) -> DataFrame:
        return checkpoint_dataframe(
            exports.sort_for_write(datasets[name], *EXPORT_ORDER.get(name, ()))
        )

    def write_output(target: tuple[str, str]) -> Output:
        (name, file_format), observation = target, Observation()
        observed_df = checkpoints[name].observe(
            observation, F.count("*").alias("n_rows")
        )
        WRITERS[file_format](
            observed_df, paths[target], compression, records_per_file[name]
        )
        return Output(
            name,
            file_format,
            paths[target],
            checkpoints[name].schema,
            observation.get["n_rows"],
        )

    with scratch_scope(spark):
        checkpoints = dict(
            zip(datasets, _run_concurrently(spark, checkpoint_dataset, datasets))
        )
        records_per_file = dict(
            zip(
                checkpoints,
                _run_concurrently(
                    spark, exports.records_that_fit, checkpoints.values()
                ),
            )
        )
        outputs = _run_concurrently(spark, write_output, paths)
    for output in outputs:
        logger.info("Exported %d rows to %s", output.n_rows, output.path)
    return outputs


def build_manifest(spark: SparkSession, outputs: Sequence[Output]) -> DataFrame:
    """Build a manifest DataFrame with one row per exported output."""
    entries = [
        F.struct(
            F.lit(output_no).cast("long").alias("output_no"),
            F.lit(output.dataset).alias("dataset"),
            F.lit(output.file_format).alias("file_format"),
            F.lit(output.name).alias("output_name"),
            F.lit(output.n_rows).cast("long").alias("n_rows"),
        )
        for output_no, output in enumerate(outputs, 1)
    ]
    return spark.tvf.inline(F.array(*entries))


def read_headline_metrics(spark: SparkSession, outputs: Sequence[Output]) -> DataFrame:
    """Read the exported analyses back and union each row's headline metric into one DataFrame.

    CSV cannot distinguish an empty string from null, so empty codes are converted to null for both formats.
    """
    metric_exprs = {
        "growth_rates": ["time_period", "growth_rate_pct AS result_value"],
        "covid_impact": ["shock_change_pct AS result_value", "recovered"],
        "rankings": ["time_period", "normalised_score AS result_value", "rank"],
    }
    metric_dfs = (
        output.read(spark).selectExpr(
            f"'{output.dataset}' AS dataset",
            f"'{output.file_format}' AS file_format",
            "nullif(ref_area, '') AS ref_area",
            "nullif(indicator_id, '') AS indicator_id",
            *metric_exprs[output.dataset],
        )
        for output in outputs
    )
    return union_batches(*metric_dfs).select(
        "dataset", "file_format", *PANEL_KEY, "result_value", "rank", "recovered"
    )
