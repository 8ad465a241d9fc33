"""App Store lookup API source: make rate-limited live requests or replay logged responses."""

import math
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscope.operators.store import HTTP_THROTTLED

DEFAULT_COUNTRY = "us"

# Takes an app ID and a country and returns the HTTP status and body. The caller handles authentication.
Fetch = Callable[[int, str], tuple[int, str | None]]

# Statuses that indicate a transient failure; None means the request raised an exception.
_RETRYABLE_STATUSES = (None, HTTP_THROTTLED, 500, 502, 503, 504)

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "app_id": pa.int64(),
        "country": pa.string(),
        "attempt": pa.int32(),
        "fetch_id": pa.int64(),
        "http_status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)
RESPONSE_SCHEMA = from_arrow_schema(_RESPONSE_ARROW_SCHEMA)


@dataclass(frozen=True)
class RateLimitConfig:
    """Rate limit, concurrency and retry settings for the lookup API.

    Each of the ``tasks`` tasks (one per core by default) runs up to ``calls_per_task``
    concurrent requests, and ``calls_per_second`` caps their combined rate. A request
    that is throttled, hits a server error or raises is retried up to ``retries``
    times, with exponential backoff that starts at ``backoff_seconds`` and doubles.
    """

    calls_per_second: float | None = None
    tasks: int | None = None
    calls_per_task: int = 1
    retries: int = 0
    backoff_seconds: float = 1.0

    def __post_init__(self):
        limits = [
            limit
            for limit in (self.calls_per_second, self.tasks, self.calls_per_task)
            if limit is not None
        ]
        if min(limits) <= 0 or min(self.retries, self.backoff_seconds) < 0:
            raise ValueError(
                f"Limits must be positive, and retries and their wait not negative: {self}"
            )


class _TaskRateLimiter:
    """One task's share of a token bucket with a capacity of one, requiring no coordination between tasks.

    Tokens are issued at fixed wall-clock intervals and assigned to tasks
    round-robin. Unused tokens expire, so a pause, a new wave of tasks or a
    task retry cannot cause a burst.
    """

    def __init__(self, calls_per_second: float | None, tasks: int, task_index: int):
        self._per_second = calls_per_second
        self._tasks = tasks
        self._task_no = task_index
        self._lock, self._last_turn = threading.Lock(), 0

    def take(self) -> None:
        if self._per_second is None:
            return
        with self._lock:
            next_slot = math.ceil(
                (time.time() * self._per_second - self._task_no) / self._tasks
            )
            slot = self._last_turn = max(next_slot, self._last_turn + 1)
        time.sleep(
            max(
                0.0,
                (slot * self._tasks + self._task_no) / self._per_second - time.time(),
            )
        )


def api_enrich(
    ids: DataFrame,
    fetch: Fetch,
    country: str = DEFAULT_COUNTRY,
    pace: RateLimitConfig = RateLimitConfig(),
) -> DataFrame:
    """Call ``fetch`` for each ``app_id``, rate-limited by ``pace``, and return the final response and its ``attempt`` number.

    A request that raises is recorded with a null status and its ``error``. With
    multiple calls per task, ``fetch`` must be thread-safe.
    Every action reissues the requests, so write the result before using it.
    Keep speculative execution off: a speculative copy would double a task's request rate.
    """
    tasks = pace.tasks or ids.sparkSession.sparkContext.defaultParallelism

    def fetch_once(app_id: int) -> dict:
        try:
            status, body = fetch(app_id, country)
        except Exception as error:
            return {"http_status": None, "error": repr(error)}
        return {"http_status": status, "body": body}

    def fetch_with_retries(rate_limiter: _TaskRateLimiter, app_id: int) -> dict:
        for retry in range(pace.retries + 1):
            if retry:
                time.sleep(pace.backoff_seconds * 2 ** (retry - 1))
            rate_limiter.take()
            response = fetch_once(app_id)
            if response["http_status"] not in _RETRYABLE_STATUSES:
                break
        return {"app_id": app_id, "country": country, "attempt": retry + 1} | response

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate_limited_fetch = partial(
            fetch_with_retries,
            _TaskRateLimiter(
                pace.calls_per_second, tasks, TaskContext.get().partitionId() % tasks
            ),
        )
        with ThreadPoolExecutor(pace.calls_per_task) as pool:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(pool.map(rate_limited_fetch, batch["app_id"].to_pylist())),
                    _RESPONSE_ARROW_SCHEMA,
                )

    return (
        ids.select("app_id")
        .repartition(tasks, "app_id")
        .mapInArrow(fetch_partition, RESPONSE_SCHEMA)
    )


def replay_answers(
    ids: DataFrame, calls: DataFrame, country: str = DEFAULT_COUNTRY
) -> DataFrame:
    """Left-join ``ids`` to the logged ``calls`` (one row per ``app_id``), returning the same schema as ``api_enrich``."""
    return ids.join(calls, "app_id", "left").select(
        "app_id",
        lit(country).alias("country"),
        lit(1).alias("attempt"),
        "fetch_id",
        "http_status",
        "body",
        when(col("http_status").isNull(), "no answer").alias("error"),
    )
