"""As-of join of lookup requests to the responses that served them.

Requests and successful calls are both *events* with an ``app_id`` and a timestamp
in ``micros``; a request has a ``request_id`` and a call has a ``fetch_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bitwise_not,
    col,
    explode,
    floor,
    lit,
    struct,
    when,
)

from shelfscope.operators.ranking import first_per_key
from shelfscope.operators.sequences import ordered_groups
from shelfscope.operators.store import HTTP_OK
from shelfscope.storage.pruning import in_any_range
from shelfscope.storage.scratch import materialize

MAX_WAIT_MICROS = 10 * 60 * 1_000_000

_DAY_MICROS = 24 * 60 * 60 * 1_000_000


def _epoch_micros(timestamp_col: str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (col(timestamp_col) - epoch).cast("decimal(19, 6)") * 1_000_000


def lookup_events(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Union requests that have an ``app_id`` and calls with status 200 into events. Supports streaming."""
    request_events = requests.dropna(subset="app_id").select(
        "app_id", col("requested_at").alias("time"), "request_id"
    )
    response_events = responses.filter(col("http_status") == HTTP_OK).select(
        "app_id", col("fetched_at").alias("time"), "fetch_id"
    )
    events = request_events.unionByName(response_events, allowMissingColumns=True)
    return events.withColumn("micros", _epoch_micros("time").cast("bigint")).drop(
        "time"
    )


def find_candidate_events(
    history: DataFrame, new_events: DataFrame, max_wait: int = MAX_WAIT_MICROS
) -> DataFrame:
    """Return the events in ``history`` that could match one of ``new_events``. May include false positives."""
    daily_bounds = (
        new_events.groupBy(floor(col("micros") / _DAY_MICROS))
        .agg(F.min("micros"), F.max("micros"))
        .collect()
    )
    time_bin = floor(col("micros") / max_wait)
    affected_bins = new_events.select(
        "app_id", explode(array(time_bin - 1, time_bin, time_bin + 1)).alias("slot")
    )
    # One range per calendar day lets the scan prune the data between a late-arriving event and the rest.
    range_filter = in_any_range(
        "micros",
        [
            (start - max_wait, end + max_wait)
            for day, start, end in daily_bounds
            if day is not None
        ],
    )
    pruned = history.filter(range_filter).withColumn("slot", time_bin)
    return pruned.join(
        materialize(affected_bins.distinct()), ["app_id", "slot"], "left_semi"
    ).drop("slot")


def match_requests(events: DataFrame, max_wait: int = MAX_WAIT_MICROS) -> DataFrame:
    """Match each request to the earliest call at most ``max_wait`` microseconds later.

    The match is returned as ``fetch_id`` and ``wait_micros``. A single pass over each app's
    events in reverse time order avoids a range join between requests and calls.
    """
    is_request = col("request_id").isNotNull()
    reverse_order = [-col("micros"), is_request, bitwise_not("fetch_id"), "request_id"]
    call = when(~is_request, struct("micros", "fetch_id"))
    with_next_call = (
        ordered_groups(events, ["app_id"], reverse_order)
        .with_preceding(answer=call)
        .rows()
    )
    wait = col("answer.micros") - col("micros")
    return with_next_call.filter(is_request).select(
        "request_id",
        "app_id",
        when(wait <= max_wait, col("answer.fetch_id")).alias("fetch_id"),
        when(wait <= max_wait, wait).alias("wait_micros"),
    )


def best_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches by ``request_id``, keeping the one with the shortest wait."""
    return first_per_key(
        matches, ["request_id"], [asc_nulls_last("wait_micros"), "fetch_id"]
    )
