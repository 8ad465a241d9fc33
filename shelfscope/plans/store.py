"""App Store jobs: fetch and clean records, and monitor the lookup service."""

import time
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfscope.operators import store
from shelfscope.operators.flatten import spread_extras
from shelfscope.operators.matching import identity_groups
from shelfscope.operators.resumable import ROWS_PER_TASK, waves
from shelfscope.operators.store import LISTING_COLUMNS
from shelfscope.sources.json_files import read_json_records
from shelfscope.sources.lookup import (
    RESPONSE_SCHEMA,
    DEFAULT_COUNTRY,
    Fetch,
    RateLimitConfig,
    api_enrich,
    replay_answers,
)
from shelfscope.sources.tables import MissingInputError, read_table
from shelfscope.storage.filesystem import exists, join
from shelfscope.storage.scratch import checkpoint, materialize
from shelfscope.storage.sinks import (
    csv_sink,
    resolve_output_dir,
    table_sink,
    filter_parse_errors,
)
from shelfscope.storage.tables import AppendTable

DEFAULT_CRAWL = "default"

_FETCHED_COLUMNS = ["app_id", "http_status", *LISTING_COLUMNS]


def _publish_cleaned(
    listings_df: DataFrame, columns: list[str], output: str
) -> DataFrame:
    csv_sink(
        spread_extras(listings_df.select(*columns, "extras"), "extras"),
        join(output, "cleaned"),
    )
    return listings_df.select(*columns)


def _open_archive(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, RESPONSE_SCHEMA, "json")


def archive_folder(
    output: str, country: str = DEFAULT_COUNTRY, crawl: str = DEFAULT_CRAWL
) -> str:
    """Return the path of a crawl's raw response archive under the job's ``output`` directory."""
    return join(output, "raw", country, crawl)


def _read_requested_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "store_requests")
        .select("app_id")
        .dropna()
        .distinct()
    )


def _find_unarchived_ids(ids_df: DataFrame, archive: AppendTable) -> DataFrame:
    return ids_df.join(archive.read(), "app_id", "left_anti")


def _archive_missing_responses(
    archive: AppendTable,
    ids_df: DataFrame,
    get_responses: Callable[[DataFrame], DataFrame],
) -> None:
    """Append responses for unarchived IDs in a single batch, for sources that need no API calls."""
    unarchived_df = _find_unarchived_ids(ids_df, archive)
    if not archive.batches() or not unarchived_df.isEmpty():
        archive.append(get_responses(unarchived_df))


def populate_archive(
    spark: SparkSession,
    path: str,
    data_dir: str,
    fetch: Fetch | None = None,
    country: str = DEFAULT_COUNTRY,
    rate_limit: RateLimitConfig = RateLimitConfig(),
) -> None:
    """Archive a response for each unarchived requested ID, using ``fetch`` if given or else the response log."""
    ids_df = _read_requested_ids(spark, data_dir)
    archive = _open_archive(spark, path)
    if fetch is None:
        calls_df = store.latest_calls(read_table(spark, data_dir, "store_responses"))
        _archive_missing_responses(
            archive, ids_df, partial(replay_answers, calls=calls_df, country=country)
        )
    else:
        for batch_df in waves(
            _find_unarchived_ids(ids_df, archive), ["app_id"], rate_limit.tasks
        ):
            archive.append(api_enrich(batch_df, fetch, country, rate_limit))


def read_archived_responses(
    spark: SparkSession, data_dir: str, archive_path: str
) -> DataFrame:
    """Return the archived response for each requested ID, with its first ``request_id``."""
    first_requests = read_table(spark, data_dir, "store_requests").groupBy("app_id")
    first_requests = first_requests.agg(F.min("request_id").alias("request_id"))
    return _open_archive(spark, archive_path).read().join(first_requests, "app_id")


def _read_dumps(
    spark: SparkSession, data_dir: str, output: str, json_lines: bool
) -> DataFrame:
    parsed_df = read_json_records(spark, data_dir, "store_dumps", json_lines)
    return filter_parse_errors(
        store.with_full_listing(parsed_df, "record"),
        join(output, "problems"),
        "JSON files",
    )


def _parse_response_listings(responses_df: DataFrame) -> DataFrame:
    return store.with_full_listing(
        responses_df.withColumn("record", store.successful_response_body()), "record"
    )


def store_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fetch: Fetch | None = None,
    country: str = DEFAULT_COUNTRY,
    crawl: str = DEFAULT_CRAWL,
    parallel_calls: int | None = None,
    calls_per_task: int = 1,
    calls_per_second: float | None = None,
    retries: int = 0,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Fetch the App Store record of every requested id and publish it in the Play listing schema.

    Answers come from ``fetch``, or without it from the logged responses. It is
    called by ``parallel_calls`` tasks, at the pace that the further settings give
    (see ``Pace``). Answers are archived as JSON under ``raw`` before they are
    published as ``cleaned``. Within one ``crawl`` an archived id is not fetched
    again; name a new crawl to fetch everything anew.
    """
    output = resolve_output_dir(spark, output_dir)
    archive_path = archive_folder(output, country, crawl)
    rate_limit = RateLimitConfig(
        calls_per_second, parallel_calls, calls_per_task, retries, backoff_seconds
    )
    populate_archive(spark, archive_path, data_dir, fetch, country, rate_limit)
    listings_df = _parse_response_listings(
        read_archived_responses(spark, data_dir, archive_path)
    )
    return _publish_cleaned(
        checkpoint(listings_df.select(*_FETCHED_COLUMNS, "extras")),
        _FETCHED_COLUMNS,
        output,
    )


def store_dump_clean(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    json_lines: bool = False,
) -> DataFrame:
    """Map archived JSON files of App Store records to the Play listing schema.

    Publishes ``cleaned`` as CSV, and ``problems``: the files without usable
    records. ``json_lines`` also accepts files with one record per line.
    """
    output = resolve_output_dir(spark, output_dir)
    listings_df = _read_dumps(spark, data_dir, output, json_lines)
    return _publish_cleaned(
        listings_df,
        ["file_id", "record_no", *LISTING_COLUMNS, "developer_name"],
        output,
    )


def store_archive_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    archive_path: str | None = None,
    json_lines: bool = False,
) -> DataFrame:
    """Rebuild the App Store listings from raw archives, keeping the latest record per app name.

    Reads the dumps and the responses that ``store_ingest`` archived at
    ``archive_path``; responses take precedence over dumps. If no path is given,
    an archive is first built from the response log. The service is never called.
    Publishes ``cleaned`` and ``problems`` like ``store_dump_clean``.
    """
    output = resolve_output_dir(spark, output_dir)
    if archive_path is None:
        archive_path = archive_folder(output)
        populate_archive(spark, archive_path, data_dir)
    elif not exists(spark, archive_path):
        raise MissingInputError(f"The archive at {archive_path} is missing")
    columns = [
        "app",
        "origin",
        "source_id",
        "record_no",
        *LISTING_COLUMNS[1:],
        "developer_name",
    ]
    fetched_df = _parse_response_listings(_open_archive(spark, archive_path).read())
    dfs_by_origin = {
        "lookup": fetched_df.withColumns(
            {"source_id": col("app_id"), "record_no": lit(1)}
        ),
        "dump": _read_dumps(spark, data_dir, output, json_lines).withColumn(
            "source_id", col("file_id")
        ),
    }
    lookup_df, dump_df = (
        df.withColumn("origin", lit(origin)).select(*columns, "extras")
        for origin, df in dfs_by_origin.items()
    )
    latest_df = checkpoint(
        store.get_latest_per_app(lookup_df.union(dump_df), list(dfs_by_origin))
    )
    return _publish_cleaned(
        latest_df, [*columns, "lookup_records", "dump_records"], output
    )


def store_payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten App Store records with an unknown schema into one row per dotted field path."""
    return store.flatten_payloads(read_table(spark, data_dir, "store_responses"))


def store_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which fields and types the lookup service returns each month."""
    return store.detect_schema_drift(read_table(spark, data_dir, "store_responses"))


def store_refetch_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested IDs whose latest response is unusable."""
    requests_df = read_table(spark, data_dir, "store_requests")
    return store.build_refetch_queue(
        requests_df, read_table(spark, data_dir, "store_responses")
    )


def store_refetch_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fetch: Fetch | None = None,
    country: str = DEFAULT_COUNTRY,
    crawl: str = DEFAULT_CRAWL,
    archive_path: str | None = None,
    attempts: int = 4,
    wait_seconds: float = 5.0,
    calls_per_second: float | None = None,
    parallel_calls: int | None = None,
    calls_per_task: int = 1,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Retry IDs with unusable responses, within the rate limit, and merge in the recovered records.

    Each ID is requested until it returns a valid response or a 404, up to ``attempts``
    times, with ``wait_seconds`` between passes. Responses that ``store_ingest`` archived
    at ``archive_path`` count as the first attempt. Without ``fetch``, each ID's logged
    calls are replayed in order. Every response is archived under ``attempts``, so a
    restart within the same ``crawl`` does not refetch it. Publishes ``cleaned`` like
    ``store_ingest``, and the unresolved IDs as the next ``queue``.
    """
    if attempts < 1:
        raise ValueError("At least one attempt must be allowed")
    if archive_path and not exists(spark, archive_path):
        raise MissingInputError(f"The archive at {archive_path} is missing")
    output = resolve_output_dir(spark, output_dir)
    rate_limit = RateLimitConfig(calls_per_second, parallel_calls, calls_per_task)
    logged_calls_df = (
        None
        if fetch
        else materialize(
            store.first_calls(read_table(spark, data_dir, "store_responses"), attempts)
        )
    )

    def run_attempt(pending_df: DataFrame, attempt: int) -> DataFrame:
        archive = _open_archive(
            spark, join(output, "attempts", country, crawl, str(attempt))
        )
        attempt_col = lit(attempt)
        if archive_path and attempt == 1:
            ingested_df = (
                _open_archive(spark, archive_path)
                .read()
                .withColumn("attempt", attempt_col)
            )
            _archive_missing_responses(
                archive, pending_df, lambda ids_df: ingested_df.join(ids_df, "app_id")
            )
        if fetch is None:
            calls_df = logged_calls_df.filter(col("attempt") == attempt)
            _archive_missing_responses(
                archive,
                pending_df,
                lambda ids_df: replay_answers(ids_df, calls_df, country).withColumn(
                    "attempt", attempt_col
                ),
            )
        else:
            unarchived_df = _find_unarchived_ids(pending_df, archive)
            for batch_index, batch_df in enumerate(
                waves(unarchived_df, ["app_id"], rate_limit.tasks, rows_per_task)
            ):
                time.sleep(wait_seconds if attempt > 1 and batch_index == 0 else 0)
                archive.append(
                    api_enrich(batch_df, fetch, country, rate_limit).withColumn(
                        "attempt", attempt_col
                    )
                )
        return materialize(archive.read().join(pending_df, "app_id", "left_semi"))

    attempt_dfs = [run_attempt(_read_requested_ids(spark, data_dir), 1)]
    while len(attempt_dfs) < attempts and not attempt_dfs[-1].isEmpty():
        unresolved_df = attempt_dfs[-1].filter(
            store.lookup_outcome(store.is_valid_response()) == store.UNRESOLVED
        )
        attempt_dfs.append(
            run_attempt(
                materialize(unresolved_df.select("app_id")), len(attempt_dfs) + 1
            )
        )

    listings_df = _parse_response_listings(
        store.get_last_attempts(reduce(DataFrame.union, attempt_dfs))
    ).drop("body")
    listings_df = checkpoint(
        listings_df.withColumn("outcome", store.lookup_outcome(col("app").isNotNull()))
    )
    _publish_cleaned(listings_df, _FETCHED_COLUMNS, output)
    reason = store.failure_reason(col("http_status")).alias("reason")
    queue_df = listings_df.filter(col("outcome") == store.UNRESOLVED).select(
        "app_id", reason, "http_status", "attempts"
    )
    table_sink(queue_df, join(output, "queue"))
    return listings_df.select(
        "app_id",
        "attempts",
        "throttled_attempts",
        "outcome",
        "fetch_id",
        *_FETCHED_COLUMNS[1:],
    )


def app_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group App Store IDs that share a name, either directly or transitively through renames."""
    return identity_groups(
        store.with_listing(
            read_table(spark, data_dir, "store_responses"),
            store.successful_response_body(),
        )
    )
