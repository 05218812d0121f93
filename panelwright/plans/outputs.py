"""End-to-end runs and exports. Each query writes its files and returns their contents or a summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright.functions.values import nan_to_null
from panelwright.jobs import publish, results
from panelwright.jobs.run import FetchLog, RecordFiles, Source, run
from panelwright.operators import sampling
from panelwright.plans.settings import Settings
from panelwright.schema import PANEL_KEY, RECORD_COLUMNS
from panelwright.sources.tables import Tables
from panelwright.storage import exports
from panelwright.storage.workspace import materialise


def _run_and_read_back(tables: Tables, source: Source, name: str) -> DataFrame:
    spark = tables.spark
    settings = Settings(tables.spark)
    output_dir = settings.store_path(name)
    report = run(
        spark,
        source,
        output_dir,
        periods=settings.periods,
        lower_is_better=tables.indicators,
        audit_dir=f"{output_dir}/audit",
        compression=settings.export_compression,
    )
    return results.read_headline_metrics(spark, report.outputs)


def live_run_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on the API responses, and return the headline metric for each row of its six outputs."""
    tables = Tables(spark, data_dir)
    return _run_and_read_back(
        tables, FetchLog(tables.responses_by_request), "live_run_export"
    )


def offline_run_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full job on the record files, and return the headline metric for each row of its six outputs."""
    tables = Tables(spark, data_dir)
    return _run_and_read_back(
        tables, RecordFiles(tables.record_files), "offline_run_export"
    )


def export_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three analyses of the stored observations as JSON and CSV, and return the output manifest."""
    tables = Tables(spark, data_dir)
    settings = Settings(spark)
    datasets = results.analyse(tables.observations, ["obs_id"], tables.indicators)
    outputs = results.export(
        datasets, settings.store_path("export_results"), settings.export_compression
    )
    return results.build_manifest(spark, outputs)


def export_panel_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all observations as JSON and read them back."""
    observations = Tables(spark, data_dir).observations
    settings = Settings(spark)
    path = settings.store_path("export_panel_json")
    exports.write_json(
        observations,
        path,
        settings.export_compression,
        exports.records_that_fit(observations),
    )
    return exports.read_json(spark, path, observations.schema)


def export_panel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all observations as CSV and read them back."""
    observations = Tables(spark, data_dir).observations
    path = Settings(spark).store_path("export_panel_csv")
    exports.write_csv(
        observations, path, records_per_file=exports.records_that_fit(observations)
    )
    return exports.read_csv(spark, path, observations.schema)


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the yearly observations sorted by area, indicator and year, and return them with row numbers."""
    values = Tables(spark, data_dir).observations.select(
        *PANEL_KEY, "obs_id", nan_to_null("obs_value").alias("obs_value")
    )
    return publish.write_sorted(values, Settings(spark).run_path("sort_panel"))


def store_latest_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest valid record for each key, partitioned by year, and read the table back."""
    store = publish.YearlyPanel(spark, Settings(spark).store_path("store_latest_panel"))
    store.load(Tables(spark, data_dir).observations)
    return store.read()


def sample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 10% of each indicator's series, write them as offline run input files, and list the sampled series."""
    observations = Tables(spark, data_dir).observations
    sampled = materialise(sampling.draw_series(observations))
    # The files have no obs_id column, so sort by it to preserve arrival order.
    records = exports.sort_for_write(
        sampling.get_series_records(observations, sampled), "obs_id"
    ).select(*RECORD_COLUMNS)
    exports.write_json_arrays(records, Settings(spark).store_path("sample_series"))
    return sampled
