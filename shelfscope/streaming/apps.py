"""Streaming jobs on Play listings and on the App Store lookup service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfscope.operators import store, waits
from shelfscope.operators.listings import clean_light, first_listings
from shelfscope.operators.partitions import deduplicate_within_batches
from shelfscope.operators.store import LISTING_COLUMNS
from shelfscope.sources.tables import SCHEMAS
from shelfscope.storage.filesystem import join
from shelfscope.storage.scratch import materialize
from shelfscope.storage.sinks import resolve_output_dir
from shelfscope.storage.tables import UpsertTable
from shelfscope.streaming.runtime import (
    run_foreach_batch,
    upsert_aggregate,
    read_stream,
)

_MATCHES_SCHEMA = (
    "request_id bigint, app_id bigint, fetch_id bigint, wait_micros bigint"
)


def stream_first_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the Play catalogue in ``apps`` from a stream of scrapes, keeping the first listing per app name.

    Deduplication happens in the upsert table, so the streaming query itself is stateless.
    """
    output_path = resolve_output_dir(spark, output_dir)
    listings_df = clean_light(
        read_stream(spark, data_dir, "play_listings", output_path)
    ).select("app", "row_id", "category", "rating", "installs", "price")
    apps_table = UpsertTable(
        spark, join(output_path, "apps"), listings_df.schema, first_listings
    )
    run_foreach_batch(listings_df, output_path, apps_table.merge)
    return apps_table.read()


def stream_store_latest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each App Store id's latest successful response into ``listings``; failures go to ``failed_calls``."""
    output_path = resolve_output_dir(spark, output_dir)
    calls_df = store.with_listing(
        read_stream(spark, data_dir, "store_responses", output_path),
        store.successful_response_body(),
    )
    schema = calls_df.select(
        "app_id", "fetch_id", "fetched_at", *LISTING_COLUMNS
    ).schema
    listings_table = UpsertTable(
        spark, join(output_path, "listings"), schema, store.latest_calls
    )
    failed_calls_table = UpsertTable(
        spark,
        join(output_path, "failed_calls"),
        SCHEMAS["store_responses"],
        lambda df: df.dropDuplicates(["fetch_id"]),
    )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        has_listing = col("app").isNotNull()
        batch_df.persist()
        try:
            listings_table.merge(batch_df.filter(has_listing), batch_name)
            failed_calls_table.merge(batch_df.filter(~has_listing), batch_name)
        finally:
            batch_df.unpersist()

    run_foreach_batch(calls_df, output_path, upsert_batch)
    return listings_table.read().drop("fetched_at")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain deduplicated hourly counts of successful, empty, throttled and failed lookup calls in ``hours``."""
    output_path = resolve_output_dir(spark, output_dir)
    outcomes_df = store.call_outcomes(
        read_stream(spark, data_dir, "store_responses", output_path)
    )
    return upsert_aggregate(
        store.hourly_health(deduplicate_within_batches(outcomes_df)),
        ["fetch_date", "fetch_hour"],
        output_path,
        "hours",
    )


def stream_request_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match lookup requests to responses in ``matches``, to measure latency and find unanswered requests.

    A stream-stream join cannot emit an unmatched request without a watermark.
    Instead both streams are logged in ``events``, and each micro-batch
    recomputes the matches near its own events; a later match can only improve
    on the stored one.
    """
    output_path = resolve_output_dir(spark, output_dir)
    requests_df = read_stream(spark, data_dir, "store_requests", output_path)
    events_df = waits.lookup_events(
        requests_df, read_stream(spark, data_dir, "store_responses", output_path)
    )
    events_table = UpsertTable(
        spark,
        join(output_path, "events"),
        events_df.schema,
        lambda df: df.distinct(),
        sorted_by="micros",
    )
    matches_table = UpsertTable(
        spark, join(output_path, "matches"), _MATCHES_SCHEMA, waits.best_matches
    )

    def match_batch(batch_df: DataFrame, batch_name: str) -> None:
        new_events_df = materialize(batch_df.distinct())
        events_table.merge(new_events_df, batch_name)
        matches_table.merge(
            waits.match_requests(
                waits.find_candidate_events(events_table.read(), new_events_df)
            ),
            batch_name,
        )

    run_foreach_batch(events_df, output_path, match_batch)
    return matches_table.read()
