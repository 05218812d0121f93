"""Fetch indicators from the statistics service, in parallel on the executors.

The result is a fetch log with one row per HTTP attempt, including the raw response body. Record
parsing is left to ``sources.responses``, which can process the log immediately or at any later time.
"""

from __future__ import annotations

import http.client
import json
import math
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any
from urllib.parse import urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwright.functions.documents import is_valid_json
from panelwright.functions.values import array_literal
from panelwright.schema import API_RESPONSES_SCHEMA

MIN_ERROR_STATUS = 400
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
REQUESTS_PER_RUN = 10**10
ATTEMPTS_PER_REQUEST = 100

Transport = Callable[[str, float], tuple[int, str]]


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET on a new connection and return the status and body. Raises ``TimeoutError`` or another ``OSError``."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout_seconds)
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode(
                "utf-8-sig", errors="replace"
            )
    except urllib.error.URLError as error:
        raise (
            TimeoutError if isinstance(error.reason, TimeoutError) else ConnectionError
        )(url) from error
    except http.client.HTTPException as error:
        raise ConnectionError(url) from error


class PersistentConnection:
    """Default transport that reuses one connection for all requests in a task and reconnects after a failure.

    Falls back to ``http_get`` for redirects and proxies.
    """

    def __init__(self) -> None:
        self._connection: http.client.HTTPConnection | None = None

    def __call__(self, url: str, timeout_seconds: float) -> tuple[int, str]:
        parts = urlsplit(url)
        is_reused = self._connection is not None
        if parts.scheme in urllib.request.getproxies():
            return http_get(url, timeout_seconds)
        try:
            if not is_reused:
                connection_cls = (
                    http.client.HTTPSConnection
                    if parts.scheme == "https"
                    else http.client.HTTPConnection
                )
                self._connection = connection_cls(parts.netloc, timeout=timeout_seconds)
            self._connection.request("GET", f"{parts.path or '/'}?{parts.query}")
            response = self._connection.getresponse()
            status = response.status
            body = response.read().decode("utf-8-sig", errors="replace")
        except (OSError, http.client.HTTPException) as error:
            self.close()
            # Servers close idle connections, so reconnect without counting this as a failed attempt.
            if is_reused and isinstance(error, (ConnectionResetError, BrokenPipeError)):
                return self(url, timeout_seconds)
            raise (
                TimeoutError if isinstance(error, TimeoutError) else ConnectionError
            )(url) from error
        return (
            http_get(url, timeout_seconds)
            if status in REDIRECT_STATUSES
            else (status, body)
        )

    def close(self) -> None:
        if self._connection:
            self._connection.close()
        self._connection = None


def _is_json(body: str | None) -> bool:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return False
    return True


@dataclass(frozen=True)
class RetryPolicy:
    """Retry a request until it returns a status below 400 with a valid JSON body, regardless of its schema.

    ``max_attempts`` includes the first attempt. Retries use exponential backoff: 2 seconds, then 4, and so on.
    """

    max_attempts: int = 3
    timeout_seconds: float = 30.0

    def __post_init__(self) -> None:
        if not 0 < self.max_attempts < ATTEMPTS_PER_REQUEST:
            raise ValueError(
                f"max_attempts must be from 1 to {ATTEMPTS_PER_REQUEST - 1}."
            )

    @staticmethod
    def wait_after(attempt_no: int) -> int:
        return 2**attempt_no

    @staticmethod
    def total_wait(n_attempts: Column) -> Column:
        """Return the cumulative backoff in seconds for a request that made ``n_attempts`` attempts."""
        return (F.pow(2.0, n_attempts) - 2).cast("long")


@dataclass(frozen=True)
class Service:
    """HTTP client for a data endpoint. ``transport`` and ``sleep`` can be injected."""

    endpoint: str
    policy: RetryPolicy = RetryPolicy()
    transport: Transport = field(default_factory=PersistentConnection)
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if urlsplit(self.endpoint).scheme not in ("http", "https"):
            raise ValueError(
                f"The endpoint must be an http or https URL, not {self.endpoint!r}."
            )

    def url(self, database_id: str, indicator_id: str, ref_areas: list[str]) -> str:
        """Build the request URL. Periods are omitted because the service rejects long period lists."""
        query = {
            "DATABASE_ID": database_id,
            "INDICATOR": indicator_id,
            "REF_AREA": ",".join(ref_areas),
        }
        return f"{self.endpoint}?{urlencode(query, safe=',')}"

    def attempts(self, url: str) -> Iterator[dict[str, Any]]:
        """Send a request under the retry policy and yield a log entry for each attempt."""
        for attempts_made in range(self.policy.max_attempts):
            if attempts_made:
                self.sleep(self.policy.wait_after(attempts_made))
            attempt = self._try_once(url)
            yield attempt
            if attempt.get(
                "http_status", MIN_ERROR_STATUS
            ) < MIN_ERROR_STATUS and _is_json(attempt["body"]):
                return

    def _try_once(self, url: str) -> dict[str, Any]:
        attempt: dict[str, Any] = {
            "requested_at": datetime.now(UTC).replace(tzinfo=None)
        }
        start_time = time.monotonic()
        try:
            attempt["http_status"], attempt["body"] = self.transport(
                url, self.policy.timeout_seconds
            )
        except OSError as error:
            attempt["error_kind"] = (
                "timeout" if isinstance(error, TimeoutError) else "connection"
            )
        return attempt | {"elapsed_ms": int(1000 * (time.monotonic() - start_time))}


def plan_requests(
    indicators: DataFrame,
    areas: DataFrame,
    run_id: int = 0,
    areas_per_request: int = 100,
) -> DataFrame:
    """Build one request per indicator and batch of areas. Batching keeps URLs and responses small.

    Areas are hashed into batches, so ``areas_per_request`` is the average batch size. Request IDs are unique
    across runs with different ``run_id`` values, so their logs can be stored in one table.
    """
    indicator_keys = sorted(
        indicators.select("database_id", "indicator_id").distinct().collect()
    )
    n_batches = max(1, math.ceil(areas.count() / areas_per_request))
    batches_df = areas.groupBy(
        F.pmod(F.xxhash64("ref_area"), F.lit(n_batches)).alias("batch")
    ).agg(F.sort_array(F.collect_set("ref_area")).alias("ref_areas"))
    indicator_array = array_literal(
        [list(row) for row in indicator_keys], "array<array<string>>"
    )
    return batches_df.select(
        "*", F.posexplode(indicator_array).alias("subject_no", "subject")
    ).select(
        F.lit(run_id).cast("long").alias("run_id"),
        (
            run_id * REQUESTS_PER_RUN
            + F.col("batch") * len(indicator_keys)
            + F.col("subject_no")
        ).alias("request_id"),
        F.col("subject")[0].alias("database_id"),
        F.col("subject")[1].alias("indicator_id"),
        "ref_areas",
    )


def fetch(
    requests: DataFrame, service: Service, connections: int | None = None
) -> DataFrame:
    """Send planned requests using at most ``connections`` tasks (default: one per core) and log every attempt.

    Every action on the result resends the requests, so write it to a table before using it.
    """
    log_schema = StructType.fromDDL(API_RESPONSES_SCHEMA)
    arrow_schema = to_arrow_schema(log_schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in (request for batch in batches for request in batch.to_pylist()):
            url = service.url(
                request["database_id"], request["indicator_id"], request["ref_areas"]
            )
            first_response_id = request["request_id"] * ATTEMPTS_PER_REQUEST + 1
            log_entries = [
                request | attempt | {"response_id": response_id}
                for response_id, attempt in enumerate(
                    service.attempts(url), first_response_id
                )
            ]
            yield pa.RecordBatch.from_pylist(log_entries, arrow_schema)
        if isinstance(service.transport, PersistentConnection):
            service.transport.close()

    n_partitions = connections or requests.sparkSession.sparkContext.defaultParallelism
    return requests.repartition(n_partitions, "request_id").mapInArrow(
        fetch_partition, log_schema
    )


def simulate_fetch(
    indicators: DataFrame,
    areas: DataFrame,
    replies: DataFrame,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Simulate the fetch attempts for each indicator and area by replaying recorded service replies.

    Use this to evaluate a timeout and attempt limit offline. Each request consumes its replies in ``reply_id`` order.
    A delay at or above the timeout counts as a timeout, and an attempt with no remaining reply counts as a
    connection error. ``waited_seconds`` is the request's cumulative backoff before the attempt.
    """
    request_keys = ["database_id", "indicator_id", "ref_area"]
    requests_df = plan_requests(indicators, areas).select(
        *request_keys[:2], F.explode("ref_areas").alias("ref_area")
    )
    attempts_df = requests_df.withColumn(
        "attempt_no", F.explode(F.sequence(F.lit(1), F.lit(policy.max_attempts)))
    )
    matched_df = replies.join(indicators, request_keys[:2], "left_semi").join(
        areas, "ref_area", "left_semi"
    )
    ranked_df = matched_df.withColumn(
        "attempt_no",
        F.row_number().over(Window.partitionBy(*request_keys).orderBy("reply_id")),
    )
    limited_df = ranked_df.where(F.col("attempt_no") <= policy.max_attempts)

    delay = F.zeroifnull("delay_ms")
    timeout_ms = int(1000 * policy.timeout_seconds)
    error_kind = F.when(delay >= timeout_ms, "timeout").when(
        F.col("http_status").isNull(), "connection"
    )
    log_df = attempts_df.join(limited_df, [*request_keys, "attempt_no"], "left").select(
        *request_keys,
        "attempt_no",
        policy.total_wait(F.col("attempt_no")).alias("waited_seconds"),
        F.least(delay, F.lit(timeout_ms)).alias("elapsed_ms"),
        F.when(error_kind.isNull(), F.col("http_status")).alias("http_status"),
        error_kind.alias("error_kind"),
        F.when(error_kind.isNull(), F.col("body")).alias("body"),
    )
    is_success = (F.col("http_status") < MIN_ERROR_STATUS) & is_valid_json("body")
    candidate_final_attempt = F.when(is_success, F.col("attempt_no")).otherwise(
        policy.max_attempts
    )
    with_final_df = log_df.withColumn(
        "last", F.min(candidate_final_attempt).over(Window.partitionBy(*request_keys))
    )
    return with_final_df.where("attempt_no <= last").drop("last")
