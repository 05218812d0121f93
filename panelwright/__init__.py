"""Ingest, validate, analyse and export yearly area-level indicators with Apache Spark."""

import sys

from pyspark import cloudpickle

from panelwright.errors import DataError
from panelwright.jobs.run import FetchLog, LiveService, RecordFiles, RunReport, run
from panelwright.operators.growth import growth_rates
from panelwright.operators.panel import latest_values
from panelwright.operators.ranking import rank_and_score
from panelwright.operators.shock import Shock, shock_impact
from panelwright.sources.record_files import read_folder
from panelwright.sources.service import RetryPolicy, Service, plan_requests
from panelwright.sources.tables import Tables

__all__ = [
    "DataError",
    "FetchLog",
    "LiveService",
    "RecordFiles",
    "RetryPolicy",
    "RunReport",
    "Service",
    "Shock",
    "Tables",
    "growth_rates",
    "latest_values",
    "plan_requests",
    "rank_and_score",
    "read_folder",
    "run",
    "shock_impact",
]

# Pickle the few Python functions that run in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
