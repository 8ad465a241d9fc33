"""Transformations for App Store records and the lookup API's response log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count_if,
    hour,
    inline,
    json_array_length,
    lit,
    max_by,
    posexplode_outer,
    struct,
    to_date,
    trunc,
    when,
)

from shelfscope.fields import STORE_FIELDS
from shelfscope.functions.arrays import expand_struct
from shelfscope.functions.columns import ColumnOrName, reusable
from shelfscope.functions.json_text import parse_tagged_json, get_json_text
from shelfscope.functions.numbers import null_to_zero, price_tier
from shelfscope.operators.conform import zero_fill
from shelfscope.operators.flatten import fields_and_extras, json_leaves
from shelfscope.operators.joins import salted_join
from shelfscope.operators.ranking import first_per_key, latest_first, top_per_group
from shelfscope.storage.scratch import checkpoint, materialize

HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_THROTTLED = 429

UNRESOLVED = "unresolved"

LISTING_COLUMNS = (
    "app",
    "category",
    "rating",
    "reviews",
    "installs",
    "price",
    "app_type",
)

_RECORD_FIELDS = (*STORE_FIELDS, "description")
_RECORD_SCHEMA = (
    "struct<" + ", ".join(f"{name}: string" for name in _RECORD_FIELDS) + ">"
)


def successful_response_body() -> Column:
    """Return the response body if the status is 200, else null. Error bodies are never treated as records."""
    return when(col("http_status") == HTTP_OK, col("body"))


def with_listing(df: DataFrame, record: ColumnOrName) -> DataFrame:
    """Add ``LISTING_COLUMNS`` and ``description`` parsed from a JSON store record. Supports streaming.

    Text that is not a JSON object is treated as an empty record: a free app with a null name.
    """
    parsed = df.select("*", expand_struct(parse_tagged_json(record, _RECORD_SCHEMA)))
    return _cast_listing_fields(parsed.withColumns(_field_texts()))


def with_full_listing(
    df: DataFrame, record: str, open_fields: bool = True
) -> DataFrame:
    """Replace a store record with ``LISTING_COLUMNS``, ``developer_name`` and an ``extras`` map, parsing it once.

    If ``open_fields`` is set, listing fields that hold an object are also flattened into ``extras``.
    """
    return _cast_listing_fields(
        df.select("*", _parse_full_record(record, open_fields)).drop(record)
    )


@reusable
def _field_texts() -> dict[str, Column]:
    return {name: get_json_text(col(name)) for name in _RECORD_FIELDS}


@reusable
def _parse_full_record(record: str, open_fields: bool) -> Column:
    field_paths = {name: [name] for name in STORE_FIELDS} | {
        "developer_name": ["developer", "name"]
    }
    return expand_struct(fields_and_extras(record, field_paths, open_fields))


def _cast_listing_fields(df: DataFrame) -> DataFrame:
    typed = zero_fill(
        df.withColumnRenamed("name", "app"), ["rating", "reviews", "price"]
    )
    return typed.withColumn("app_type", price_tier("price"))


def get_latest_per_app(listings: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Return each app's latest record and its record count per ``origin``. ``origins`` is ordered newest first."""
    origin_rank = array_position(lit(list(origins)), col("origin"))
    latest = max_by(
        struct(*listings.drop("app").columns),
        struct(-origin_rank, "source_id", "record_no"),
    )
    counts = {
        f"{origin}_records": count_if(col("origin") == origin) for origin in origins
    }
    per_app = listings.dropna(subset="app").groupBy("app")
    per_app = per_app.agg(
        latest.alias("newest"), *[count.alias(name) for name, count in counts.items()]
    )
    return per_app.select("app", "newest.*", *counts)


def is_valid_response() -> Column:
    """Return whether a call succeeded and its record has a name."""
    return parse_tagged_json(successful_response_body(), "struct<name: string>")[
        "name"
    ].isNotNull()


def lookup_outcome(is_valid: Column) -> Column:
    """Classify a lookup as 'good', 'not_found', or 'unresolved' if a retry might succeed."""
    return (
        when(is_valid, "good")
        .when(col("http_status") == HTTP_NOT_FOUND, "not_found")
        .otherwise(UNRESOLVED)
    )


def failure_reason(status: Column) -> Column:
    """Map a failed call's HTTP status to a failure reason."""
    return (
        when(status.isNull(), "timeout")
        .when(status == HTTP_OK, "bad_body")
        .otherwise("http_error")
    )


def call_outcomes(responses: DataFrame) -> DataFrame:
    """Return call metadata without bodies, with ``is_good`` flagging valid responses. Supports streaming."""
    return responses.select(
        "fetch_id",
        "app_id",
        "fetched_at",
        "http_status",
        is_valid_response().alias("is_good"),
    )


def first_calls(responses: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` distinct calls for each ``app_id``, numbered in ``attempt``."""
    calls = responses.dropDuplicates(["fetch_id"])
    return top_per_group(
        calls, ["app_id"], ["fetched_at", "fetch_id"], limit, "attempt"
    )


def get_last_attempts(responses: DataFrame) -> DataFrame:
    """Return the last response for each ``app_id``, with its total and throttled attempt counts."""
    attempts = responses.groupBy("app_id").agg(
        F.max("attempt").alias("attempts"),
        count_if(col("http_status") == HTTP_THROTTLED)
        .cast("int")
        .alias("throttled_attempts"),
        max_by(struct("fetch_id", "http_status", "body"), "attempt").alias("last"),
    )
    return attempts.select("app_id", "attempts", "throttled_attempts", "last.*")


def latest_calls(calls: DataFrame) -> DataFrame:
    """Return the most recent call for each ``app_id``."""
    return first_per_key(calls, ["app_id"], latest_first("fetched_at", "fetch_id"))


def hourly_health(outcomes: DataFrame) -> DataFrame:
    """Count calls per clock hour by outcome, deduplicated on ``fetch_id``. Supports streaming."""
    status = col("http_status")
    is_valid = col("is_good")
    call_count = col("call_count")
    counts = (
        outcomes.dropDuplicates(["fetch_id"])
        .groupBy(
            to_date("fetched_at").alias("fetch_date"),
            hour("fetched_at").alias("fetch_hour"),
        )
        .agg(
            F.count("*").alias("call_count"),
            count_if(is_valid).alias("good_calls"),
            count_if((status == HTTP_OK) & ~is_valid).alias("bad_bodies"),
            count_if(status == HTTP_THROTTLED).alias("throttled_calls"),
            count_if(status.isNull() | ~status.isin(HTTP_OK, HTTP_THROTTLED)).alias(
                "other_failures"
            ),
        )
    )
    return counts.withColumn(
        "failure_rate", (call_count - col("good_calls")) / call_count
    )


def build_refetch_queue(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requested app IDs that have no response or whose latest call failed, with the reason."""
    calls = checkpoint(call_outcomes(responses))
    sort_key = struct("fetched_at", "fetch_id")
    call_stats = calls.groupBy("app_id").agg(
        max_by(struct("http_status", "is_good"), sort_key).alias("last"),
        F.max(when(col("is_good"), sort_key)).alias("last_good"),
        count_if(~col("is_good")).alias("bad_calls"),
    )
    request_counts = (
        requests.dropna(subset="app_id")
        .groupBy("app_id")
        .agg(F.count("*").alias("request_count"))
    )
    queue = materialize(
        request_counts.join(call_stats, "app_id", "left").filter(
            ~col("last.is_good").eqNullSafe(True)
        )
    )
    failure_counts = (
        salted_join(
            calls.filter(~col("is_good")),
            queue,
            "app_id",
            matches="bad_calls",
            spread_by="fetch_id",
        )
        .filter(col("last_good").isNull() | (sort_key > col("last_good")))
        .dropDuplicates(["fetch_id"])
        .groupBy("app_id")
        .count()
    )
    status = col("last.http_status")
    reason = when(col("last").isNull(), "never_answered").otherwise(
        failure_reason(status)
    )
    return queue.join(failure_counts, "app_id", "left").select(
        "app_id",
        reason.alias("reason"),
        status.alias("last_status"),
        "request_count",
        null_to_zero(col("count")).alias("failed_calls"),
        col("last_good.fetch_id").alias("last_good_fetch_id"),
    )


def _parse_payloads(responses: DataFrame) -> DataFrame:
    ok_responses = responses.filter(col("http_status") == HTTP_OK).dropDuplicates(
        ["fetch_id"]
    )
    return ok_responses.withColumn("leaves", json_leaves("body")).filter(
        col("leaves").isNotNull()
    )


def flatten_payloads(responses: DataFrame) -> DataFrame:
    """Flatten each distinct call that returned a JSON object into one typed row per leaf field."""

    def text_if_type(*json_types: str) -> Column:
        return when(col("json_type").isin(*json_types), col("text"))

    return (
        _parse_payloads(responses)
        .select("fetch_id", "app_id", inline("leaves"))
        .select(
            "fetch_id",
            "field_path",
            "app_id",
            "json_type",
            text_if_type("string", "boolean").alias("text_value"),
            text_if_type("number").try_cast("double").alias("number_value"),
            json_array_length(text_if_type("array")).alias("array_length"),
            text_if_type("array").alias("array_json"),
        )
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count payloads per month, field path and JSON type, flagging the first month of each path and type pair."""
    counts = checkpoint(
        _parse_payloads(responses)
        .select(
            trunc("fetched_at", "month").alias("month_start"),
            posexplode_outer("leaves").alias("pos", "leaf"),
        )
        .groupBy("month_start", "leaf.field_path", "leaf.json_type")
        # Every payload, even an empty one, has exactly one first row, so these sum to the monthly call count.
        .agg(
            F.count("*").alias("payload_count"),
            count_if(null_to_zero(col("pos")) == 0).alias("first_rows"),
        )
    )
    monthly_totals = counts.groupBy("month_start").agg(
        F.sum("first_rows").alias("month_calls")
    )
    first_month = F.min("month_start").over(
        Window.partitionBy("field_path", "json_type")
    )
    return (
        counts.dropna(subset="field_path")
        # Safe to broadcast: one row per calendar month.
        .join(broadcast(monthly_totals), "month_start").select(
            "month_start",
            "field_path",
            "json_type",
            "payload_count",
            (col("payload_count") / col("month_calls")).alias("payload_share"),
            (col("month_start") == first_month).alias("is_new"),
        )
    )
