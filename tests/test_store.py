"""Tests for fetching, flattening and exporting App Store records, using a fake service with synthetic responses."""

import json
import random

from pyspark.sql.functions import coalesce, col
from shelfscope.plans.insights import fetched_app_analysis
from shelfscope.plans.store import (
    archive_folder,
    store_archive_rebuild,
    store_dump_clean,
    store_ingest,
    store_payload_flatten,
    store_refetch_queue,
)
from tests.helpers import (
    read_published_csv,
    read_published_table,
    read_published_text,
    collect_sorted_tuples,
    write_upload_table,
    write_table,
)


def make_recording_service(log_file):
    def fetch(app_id, country):
        with open(log_file, "a") as log:
            log.write(f"{app_id} {country}\n")
        if app_id == 2:
            raise TimeoutError
        return 500 if app_id == 3 else 200, json.dumps(
            {"name": f"Äpp {app_id}", "price": 1, "site": {"host": "h"}}
        )

    return fetch


def test_each_app_id_is_fetched_once_per_crawl(spark, tmp_path, output):
    log_file = tmp_path / "calls.txt"

    def ingest(app_ids, **options):
        data_dir = write_table(
            tmp_path, "store_requests", [{"app_id": app_id} for app_id in app_ids]
        )
        result_df = store_ingest(
            spark, data_dir, output, fetch=make_recording_service(log_file), **options
        )
        return sorted(
            collect_sorted_tuples(result_df, "app_id", "http_status", "app", "app_type")
        )

    first_run_rows = ingest([1, 1, None, 2, 3])
    assert first_run_rows == [
        (1, 200, "Äpp 1", "Paid"),
        (2, None, None, "Free"),
        (3, 500, None, "Free"),
    ]
    assert ingest([1, 2, 3, 4]) == [*first_run_rows, (4, 200, "Äpp 4", "Paid")]
    assert sorted(log_file.read_text().splitlines()) == ["1 us", "2 us", "3 us", "4 us"]
    hosts = {
        row["app_id"]: row["site.host"]
        for row in read_published_csv(spark, output, "cleaned")
    }
    assert hosts == {"1": "h", "2": "", "3": "", "4": "h"}
    assert ingest([1]) == ingest([1], crawl="again") == first_run_rows[:1]
    assert log_file.read_text().count("1 us") == 2


def test_response_log_replay_is_idempotent(spark, awkward_dir, output):
    assert collect_sorted_tuples(
        store_ingest(spark, awkward_dir, output)
    ) == collect_sorted_tuples(store_ingest(spark, awkward_dir, output))


def test_dump_export_flattens_extra_fields_to_dotted_columns(spark, tmp_path, output):
    record = {
        "name": "A",
        "developer": {"name": "D", "site": {"ok": True}},
        "languages": ["en", "é"],
        "size": 12,
    }
    data_dir = write_upload_table(
        tmp_path, "store_dumps", json.dumps([record]), "[{}]", "[]", "{}", None
    )
    assert sorted(collect_sorted_tuples(store_dump_clean(spark, data_dir, output))) == [
        (1, 1, "A", None, 0.0, 0.0, None, 0.0, "Free", "D"),
        (2, 1, None, None, 0.0, 0.0, None, 0.0, "Free", None),
    ]
    exported_row = {
        row["file_id"]: row for row in read_published_csv(spark, output, "cleaned")
    }["1"]
    expected_extras = {
        "developer.name": "D",
        "developer.site.ok": "true",
        "languages": '["en","é"]',
        "size": "12",
    }
    assert (
        expected_extras.items() <= exported_row.items() and "name" not in exported_row
    )
    assert collect_sorted_tuples(
        read_published_table(spark, output, "problems"), "file_id"
    ) == [(3,), (4,), (5,)]


def test_dump_export_flattens_hundreds_of_extra_fields(spark, tmp_path, output):
    extras = {f"f{i}": str(i) for i in range(230)}
    store_dump_clean(
        spark,
        write_upload_table(tmp_path, "store_dumps", json.dumps([{"more": extras}])),
        output,
    )
    (exported_row,) = read_published_csv(spark, output, "cleaned")
    assert {name: exported_row[f"more.{name}"] for name in extras} == extras


def test_json_lines_dumps_are_parsed_only_when_enabled(spark, tmp_path):
    jsonl_content = '{"name": "a"}\r\n{"name": \n7\n{"name": "b"}\n'
    data_dir = write_upload_table(
        tmp_path, "store_dumps", jsonl_content, '[\n{"name": "c"}\n]'
    )
    assert collect_sorted_tuples(store_dump_clean(spark, data_dir), "app") == [("c",)]
    records_df = store_dump_clean(spark, data_dir, json_lines=True)
    assert collect_sorted_tuples(records_df, "app", "record_no") == [
        ("a", 1),
        ("b", 4),
        ("c", 1),
    ]


def test_fetched_apps_are_ranked_and_rebuilt_without_refetching(
    spark, tmp_path, output
):
    log_file = tmp_path / "calls.txt"
    write_table(
        tmp_path,
        "play_listings",
        [{"app": "Äpp 4", "rating": "3", "description": "- Shine."}],
    )
    write_upload_table(
        tmp_path, "store_dumps", json.dumps([{"name": "Äpp 1"}, {"name": "Äpp 2"}])
    )
    data_dir = write_table(
        tmp_path, "store_requests", [{"app_id": app_id} for app_id in (4, 2, 1, 4)]
    )
    for _ in range(2):
        ranked_df = fetched_app_analysis(
            spark, data_dir, output, fetch=make_recording_service(log_file)
        )
        assert sorted(
            collect_sorted_tuples(ranked_df, "app_rank", "app_id", "failed")
        ) == [(1, None, False), (2, 4, True), (3, 1, True)]
    assert list(json.loads(read_published_text(spark, output, "insights"))) == [
        "Äpp 4",
        "Äpp 1",
    ]

    rebuilt_df = store_archive_rebuild(
        spark, data_dir, output, archive_path=archive_folder(output)
    )
    assert collect_sorted_tuples(rebuilt_df, "app", "origin") == [
        ("Äpp 1", "lookup"),
        ("Äpp 2", "dump"),
        ("Äpp 4", "lookup"),
    ]
    assert sorted(
        row["site.host"] for row in read_published_csv(spark, output, "cleaned")
    ) == ["", "h", "h"]
    assert sorted(log_file.read_text().splitlines()) == ["1 us", "2 us", "4 us"]


def test_flatten_handles_deep_nesting_and_path_collisions(spark, tmp_path):
    bodies = [
        '{"k":' * 60 + "1e2" + "}" * 60,
        '{"a.b": 1, "a": {"b": "2"}, "c": {"lost": 1}, "c": {}, "": {"": false}}',
        '{"half": "\\ud83d", "whole": "\\ud83c\\udf31"}',
        '{"a": NaN}',
        "[" * 100_000,
    ]
    data_dir = write_table(
        tmp_path,
        "store_responses",
        [{"http_status": 200, "body": body} for body in bodies],
    )
    value_col = coalesce("text_value", col("number_value").cast("string"))
    assert collect_sorted_tuples(
        store_payload_flatten(spark, data_dir),
        "fetch_id",
        "field_path",
        "json_type",
        value_col,
    ) == [
        (1, ".".join("k" * 60), "number", "100.0"),
        (2, ".", "boolean", "false"),
        (2, "a.b", "string", "2"),
        (3, "half", "string", "?"),
        (3, "whole", "string", "🌱"),
    ]


def test_store_jobs_preserve_json_number_literals(spark, tmp_path, output):
    bodies = {
        ("12345678.5", "1.50"): '{"name":12345678.5, "installs": 1.50}',
        ("long", "-0"): '{"name": "long", "installs": -0, "extra": ' + "7" * 5000 + "}",
        ("huge", "1e999"): '{"name": "huge", "installs": 1e999}',
        (
            '[1.0,"/2",{"k":"\\"/"}]',
            '"/3',
        ): '{"name": [1.0, "/2", {"k": "\\"/"}], "installs": "\\"/3"}',
    }
    responses = [
        {"app_id": app_id, "http_status": 200, "body": body}
        for app_id, body in enumerate(bodies.values())
    ]
    write_table(tmp_path, "store_responses", responses)
    write_table(
        tmp_path,
        "store_requests",
        [{"app_id": response["app_id"]} for response in responses],
    )
    write_table(tmp_path, "play_listings", [])
    data_dir = write_upload_table(
        tmp_path, "store_dumps", f"[{', '.join(bodies.values())}]"
    )
    for job in (store_ingest, store_dump_clean, store_archive_rebuild):
        assert collect_sorted_tuples(
            job(spark, data_dir, output), "app", "installs"
        ) == sorted(bodies)
        assert "7" * 5000 in [
            row["extra"] for row in read_published_csv(spark, output, "cleaned")
        ]
    assert collect_sorted_tuples(
        fetched_app_analysis(spark, data_dir), "app"
    ) == sorted((name,) for name, _ in bodies)
    assert store_refetch_queue(spark, data_dir).isEmpty()
