"""Tests for API lookups under latency, throttling and errors. All services and responses are mocked."""

import fcntl
import json
import time
from collections import Counter

import pytest

from shelfscope.plans.store import archive_folder, store_ingest, store_refetch_merge
from shelfscope.sources.lookup import RateLimitConfig, api_enrich
from shelfscope.storage.tables import AppendTable
from tests.helpers import (
    read_published_csv,
    read_published_table,
    stop_at_call,
    collect_sorted_tuples,
    write_table,
)


def make_logging_service(log_file, handler, seconds=0.0):
    """Return a mock service whose ``handler`` receives the IDs and timestamps of all calls so far, across processes."""

    def fetch(app_id, country):
        with open(log_file, "a+") as log:
            fcntl.flock(log, fcntl.LOCK_EX)
            log.write(json.dumps([app_id, time.time()]) + "\n")
            log.seek(0)
            calls = list(map(json.loads, log))
        time.sleep(seconds)
        return handler(app_id, calls)

    return fetch


def make_scripted_service(log_file, statuses_by_app):
    def handle_request(app_id, calls):
        status = statuses_by_app[app_id][
            sum(called_id == app_id for called_id, _ in calls) - 1
        ]
        if status is None:
            raise TimeoutError
        return (
            (200, "{}")
            if status == "empty"
            else (status, json.dumps({"name": f"Äpp {app_id}"}))
        )

    return make_logging_service(log_file, handle_request)


def read_call_log(log_file):
    return list(map(json.loads, log_file.read_text().splitlines()))


@pytest.fixture
def log_file(tmp_path):
    return tmp_path / "calls.txt"


def test_rate_limit_avoids_throttling_by_slow_service(spark, log_file):
    def handle_request(app_id, calls):
        return (
            429
            if sum(timestamp > calls[-1][1] - 1 for _, timestamp in calls) > 50
            else 200
        ), "{}"

    ids_df = spark.range(160).toDF("app_id")
    fetch = make_logging_service(log_file, handle_request, seconds=0.5)
    assert (429,) in collect_sorted_tuples(
        api_enrich(ids_df, fetch, pace=RateLimitConfig(tasks=2, calls_per_task=40)),
        "http_status",
    )
    log_file.write_text("")
    responses_df = api_enrich(
        ids_df,
        fetch,
        pace=RateLimitConfig(calls_per_second=30, tasks=2, calls_per_task=40),
    )
    assert collect_sorted_tuples(responses_df, "app_id", "http_status") == [
        (app_id, 200) for app_id in range(160)
    ]
    timestamps = [timestamp for _, timestamp in read_call_log(log_file)]
    assert 5 < timestamps[-1] - timestamps[0] < 20


def test_transient_errors_are_retried_with_exponential_backoff_only_when_enabled(
    spark, log_file
):
    statuses_by_app = {0: [429, None, 503, 200], 1: [404], 2: [500] * 4, 3: [403]}
    ids_df = spark.range(4).toDF("app_id")
    fetch = make_scripted_service(log_file, statuses_by_app)
    assert collect_sorted_tuples(
        api_enrich(ids_df, fetch), "app_id", "http_status"
    ) == [(0, 429), (1, 404), (2, 500), (3, 403)]
    log_file.write_text("")
    responses_df = api_enrich(
        ids_df, fetch, pace=RateLimitConfig(retries=3, backoff_seconds=0.1)
    )
    assert collect_sorted_tuples(responses_df, "app_id", "attempt", "http_status") == [
        (0, 4, 200),
        (1, 1, 404),
        (2, 4, 500),
        (3, 1, 403),
    ]
    first, second, third, fourth = [
        timestamp for app_id, timestamp in read_call_log(log_file) if app_id == 0
    ]
    assert second - first >= 0.1 and third - second >= 0.2 and fourth - third >= 0.4


@pytest.mark.parametrize(
    "setting", [{"calls_per_second": 0}, {"calls_per_task": 0}, {"retries": -1}]
)
def test_invalid_rate_limit_config_is_rejected(setting):
    with pytest.raises(ValueError, match="must be positive"):
        RateLimitConfig(**setting)


def test_refetch_resumes_ingest_without_repeating_archived_requests(
    spark, tmp_path, output, log_file
):
    statuses_by_app = {
        1: [200],
        2: [429, 429, 200],
        3: [500, 404],
        4: ["empty", 503, None],
        5: [None, "empty", "empty"],
    }
    data_dir = write_table(
        tmp_path,
        "store_requests",
        [{"app_id": app_id} for app_id in [*statuses_by_app, 2, None]],
    )
    fetch = make_scripted_service(log_file, statuses_by_app)
    store_ingest(spark, data_dir, output, fetch=fetch)
    job_kwargs = {
        "archive_path": archive_folder(output),
        "attempts": 3,
        "wait_seconds": 0,
        "calls_per_second": 50,
    }
    with stop_at_call(AppendTable, "append", 2, after=True):
        store_refetch_merge(spark, data_dir, output, fetch=fetch, **job_kwargs)
    for _ in range(2):
        merged_df = store_refetch_merge(
            spark, data_dir, output, fetch=fetch, **job_kwargs
        )
        assert sorted(
            collect_sorted_tuples(
                merged_df, "app_id", "attempts", "throttled_attempts", "outcome", "app"
            )
        ) == [
            (1, 1, 0, "good", "Äpp 1"),
            (2, 3, 2, "good", "Äpp 2"),
            (3, 2, 0, "not_found", None),
            (4, 3, 0, "unresolved", None),
            (5, 3, 0, "unresolved", None),
        ]
    request_counts = Counter(app_id for app_id, _ in read_call_log(log_file))
    assert request_counts == {
        app_id: len(statuses) for app_id, statuses in statuses_by_app.items()
    }
    assert sorted(
        row["app"] for row in read_published_csv(spark, output, "cleaned")
    ) == ["", "", "", "Äpp 1", "Äpp 2"]
    assert collect_sorted_tuples(
        read_published_table(spark, output, "queue"), "app_id", "reason"
    ) == [(4, "timeout"), (5, "bad_body")]
    archived_df = (
        spark.read.option("recursiveFileLookup", True)
        .json(f"{output}/attempts")
        .filter("app_id = 2")
    )
    assert collect_sorted_tuples(archived_df, "attempt", "http_status") == [
        (1, 429),
        (2, 429),
        (3, 200),
    ]
