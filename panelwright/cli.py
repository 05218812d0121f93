"""Command-line interface: ``run`` the full pipeline, ``list`` the built-in queries, or run a single ``query``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from panelwright.errors import DataError
from panelwright.jobs.results import WRITERS
from panelwright.jobs.run import FetchLog, LiveService, RecordFiles, Source, run
from panelwright.operators.shock import Shock
from panelwright.plans.registry import all_queries
from panelwright.plans.settings import PERIODS, CONF_PREFIX
from panelwright.schema import API_RESPONSES_SCHEMA
from panelwright.sources.record_files import read_folder
from panelwright.sources.service import RetryPolicy, Service, plan_requests
from panelwright.storage.workspace import save_table

logger = logging.getLogger(__name__)

_QUERY_WRITERS = {"parquet": save_table, **WRITERS}


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_argument_group(
        "source (choose one)"
    ).add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--files",
        metavar="PATH",
        help="a JSON array of records, or a folder of such files",
    )
    source.add_argument(
        "--responses",
        metavar="PATH",
        help="a Parquet fetch log, such as an earlier run archived",
    )
    source.add_argument(
        "--endpoint", metavar="URL", help="the data endpoint of the live service"
    )

    service = parser.add_argument_group("requests to the service")
    service.add_argument("--database", metavar="ID")
    service.add_argument("--indicators", nargs="+", metavar="ID")
    service.add_argument("--areas", nargs="+", metavar="CODE")
    service.add_argument(
        "--max-attempts", type=int, default=RetryPolicy.max_attempts, metavar="N"
    )
    service.add_argument(
        "--timeout", type=float, default=RetryPolicy.timeout_seconds, metavar="SECONDS"
    )
    service.add_argument(
        "--connections",
        type=int,
        metavar="N",
        help="parallel requests (default: one per core)",
    )

    analysis = parser.add_argument_group("analysis")
    analysis.add_argument(
        "--periods",
        nargs="+",
        default=PERIODS,
        metavar="YEAR",
        help="does not apply to --files",
    )
    analysis.add_argument("--lower-is-better", nargs="+", metavar="ID")
    analysis.add_argument(
        "--baseline-years",
        nargs="+",
        type=int,
        default=Shock.baseline_years,
        metavar="YEAR",
    )
    analysis.add_argument(
        "--shock-year", type=int, default=Shock.shock_year, metavar="YEAR"
    )
    analysis.add_argument(
        "--recovery-year", type=int, default=Shock.recovery_year, metavar="YEAR"
    )

    parser.add_argument(
        "--output-dir", default="output", metavar="PATH", help="default: %(default)s"
    )
    parser.add_argument(
        "--audit-dir",
        metavar="PATH",
        help="a new folder in which to keep the input and all rejects",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on a failed delivery or an unusable record",
    )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", help="see the command 'list'")
    parser.add_argument(
        "--data-dir",
        required=True,
        metavar="PATH",
        help="the folder that holds the Parquet tables",
    )
    parser.add_argument(
        "--output",
        metavar="PATH",
        help="where to write the result (default: show its first rows)",
    )
    parser.add_argument("--format", choices=_QUERY_WRITERS, default="parquet")

    settings = parser.add_argument_group("settings")
    settings.add_argument(
        "--output-root",
        metavar="PATH",
        help="where to keep exports, stored tables and reports",
    )
    settings.add_argument("--database", metavar="ID")
    settings.add_argument("--years", nargs="+", type=int, default=(), metavar="YEAR")
    settings.add_argument(
        "--endpoint", metavar="URL", help="the data endpoint of the live service"
    )


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="panelwright")
    subparsers = parser.add_subparsers(dest="command", required=True)
    _add_run_options(subparsers.add_parser("run", help="ingest, analyse and export"))
    _add_query_options(
        subparsers.add_parser("query", help="run a ready-made query on a data folder")
    )
    subparsers.add_parser("list", help="list the ready-made queries")

    options = parser.parse_args(argv)
    if options.command == "query" and options.name not in all_queries():
        parser.error(f"there is no query {options.name!r}; see the command 'list'")
    if options.command == "run":
        if options.endpoint and not (
            options.database and options.indicators and options.areas
        ):
            parser.error("--endpoint needs --database, --indicators and --areas")
        try:
            options.policy = RetryPolicy(options.max_attempts, options.timeout)
            options.service = options.endpoint and Service(
                options.endpoint, options.policy
            )
        except ValueError as error:
            parser.error(str(error))
    return options


def _create_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.files:
        return RecordFiles(read_folder(spark, options.files))
    if options.responses:
        return FetchLog(
            spark.read.schema(API_RESPONSES_SCHEMA).parquet(options.responses),
            options.policy,
        )
    indicator_rows = [
        (options.database, indicator_id) for indicator_id in options.indicators
    ]
    indicators = spark.createDataFrame(
        indicator_rows, "database_id string, indicator_id string"
    )
    areas = spark.createDataFrame(
        [(code,) for code in options.areas], "ref_area string"
    )
    return LiveService(
        options.service, plan_requests(indicators, areas), options.connections
    )


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    run(
        spark,
        _create_source(spark, options),
        options.output_dir,
        periods=options.periods,
        lower_is_better=options.lower_is_better,
        shock=Shock(
            tuple(options.baseline_years), options.shock_year, options.recovery_year
        ),
        strict=options.strict,
        audit_dir=options.audit_dir,
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = {
        "outputRoot": options.output_root,
        "database": options.database,
        "years": ",".join(map(str, options.years)),
        "endpoint": options.endpoint,
    }
    for name, value in settings.items():
        if value:
            spark.conf.set(CONF_PREFIX + name, value)
    result = all_queries()[options.name](spark, options.data_dir)
    if options.output:
        _QUERY_WRITERS[options.format](result, options.output)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return the exit code: 0 on success, 1 on an input data or path error."""
    options = _parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.builder.appName("panelwright").getOrCreate()
    try:
        (_run_pipeline if options.command == "run" else _run_query)(spark, options)
    except (DataError, FileNotFoundError, FileExistsError) as error:
        logger.error("%s", error)
        return 1
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        logger.error("%s", error.getMessage())
        return 1
    return 0
