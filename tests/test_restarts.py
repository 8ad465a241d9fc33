"""Tests that streams, merges and the full refresh produce the same rows after a failure, a replay or late data."""

import math
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from shelfscope.plain_sql import load_statement
from shelfscope.plans.merges import StoredCampaigns, StoredCatalog
from shelfscope.plans.refresh import full_refresh
from shelfscope.plans.workbooks import workbook_rows_conformed
from shelfscope.registry import discover_jobs
from shelfscope.sources.tables import MissingInputError, read_table
from shelfscope.storage import filesystem
from shelfscope.storage.commits import CommitFolder
from shelfscope.streaming.campaigns import (
    stream_restated_totals,
    stream_workbook_ingest,
)
from tests.helpers import (
    assert_same_rows,
    make_failing_model,
    read_published_table,
    run_sql,
    stop_at_call,
    read_table_rows,
    collect_sorted_tuples,
    build_workbook,
    write_table,
)

STREAM_INPUTS = {
    "stream_campaign_metrics": ["campaigns"],
    "stream_category_scores": ["campaigns"],
    "stream_daily_funnel": ["campaigns"],
    "stream_restated_totals": ["campaigns"],
    "stream_first_listings": ["play_listings"],
    "stream_store_latest": ["store_responses"],
    "stream_fetch_health": ["store_responses"],
    "stream_request_answers": ["store_requests", "store_responses"],
}


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr("shelfscope.storage.tables.COMPACT_AFTER", 2)


def uncommit_last_batch(output):
    """Delete the latest checkpoint commit to simulate a crash just before the last micro-batch was committed."""
    commits_dir = Path(output, "progress", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def fail_after_commit(commit_count):
    """Fail a job right after ``commit_count`` writes are committed, before it can checkpoint its progress."""
    return stop_at_call(filesystem, "create_file", commit_count, after=True)


def append_input_part(source_dir, target_dir, tables, part):
    """Append a random third of each table's rows to ``target_dir`` as a new part file."""
    for table in tables:
        rows = read_table_rows(source_dir, table)
        random.Random(14).shuffle(rows)
        write_table(target_dir, table, rows[part::3], part)
    return str(target_dir)


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_streams_resume_after_failure_and_ingest_late_files(
    spark, awkward_dir, tmp_path, output, name
):
    job = discover_jobs()[name]
    tables = STREAM_INPUTS[name]
    data_dir = append_input_part(awkward_dir, tmp_path, tables, 0)
    assert_same_rows(
        job(spark, data_dir, output).collect(),
        run_sql(load_statement(name), data_dir)[1],
    )
    append_input_part(awkward_dir, tmp_path, tables, 1)
    if name == "stream_campaign_metrics":
        job(spark, data_dir, output)
        uncommit_last_batch(output)
    else:
        with fail_after_commit(1):
            job(spark, data_dir, output)
    append_input_part(awkward_dir, tmp_path, tables, 2)
    assert_same_rows(
        job(spark, data_dir, output).collect(),
        run_sql(load_statement(name), awkward_dir)[1],
    )


def test_retracting_extreme_values_restores_exact_totals(spark, tmp_path, output):
    def make_row(row_id, campaign_id, category, spend):
        return {
            "row_id": row_id,
            "campaign_id": campaign_id,
            "seo_category": category,
            "spend_usd": spend,
        }

    initial_rows = [
        make_row(1, "a", "Tea", "1e30"),
        make_row(2, "b", "Tea", "1e-30"),
        make_row(3, "c", "Gone", "0.1"),
    ]
    initial_rows[0] |= {"monthly_search_volume": "1e308", "conversion_rate": "9"}
    overflowed_df = stream_restated_totals(
        spark, write_table(tmp_path, "campaigns", initial_rows, 0), output
    )
    assert collect_sorted_tuples(
        overflowed_df, "seo_category", "opportunity_score"
    ) == [("Gone", 0), ("Tea", math.inf)]
    corrected_rows = [make_row(4, "a", "Tea", None), make_row(5, "c", None, "0.1")]
    (totals,) = stream_restated_totals(
        spark, write_table(tmp_path, "campaigns", corrected_rows, 1), output
    ).collect()
    assert tuple(totals) == ("Tea", 2, pytest.approx(1e-30, rel=1e-12, abs=0), 0, 0)


def test_stream_rejects_file_modified_after_processing(spark, tmp_path, output):
    job = discover_jobs()["stream_first_listings"]
    job(spark, write_table(tmp_path, "play_listings", [{"app": "a"}]), output)
    with pytest.raises(ValueError, match="has changed"):
        job(
            spark,
            write_table(tmp_path, "play_listings", [{"app": "a"}, {"app": "b"}]),
            output,
        )


def test_each_workbook_is_loaded_exactly_once(spark, awkward_dir, output):
    with fail_after_commit(4):
        stream_workbook_ingest(spark, awkward_dir, output)
    ledger_df = stream_workbook_ingest(spark, awkward_dir, output)
    assert len(CommitFolder(spark, f"{output}/ledger").commits()) >= 3
    row_counts, spend_totals = Counter(), Counter()
    for row in workbook_rows_conformed(spark, awkward_dir).collect():
        row_counts[row.file_id] += 1
        spend_totals[row.file_id] += row.spend_usd or 0

    def build_expected_entry(file_id, file_name, content):
        status = (
            "unreadable"
            if len(content or b"") < 10
            else "loaded" if row_counts[file_id] else "empty"
        )
        return (
            file_id,
            file_name,
            status,
            row_counts[file_id],
            float(spend_totals[file_id]),
        )

    assert_same_rows(
        ledger_df.collect(),
        [
            build_expected_entry(**file)
            for file in read_table_rows(awkward_dir, "campaign_workbooks")
        ],
    )


MERGE_JOBS = {
    "campaign_upsert": (StoredCampaigns, "campaigns"),
    "catalog_incremental_merge": (StoredCatalog, "play_listings"),
}


@pytest.mark.parametrize("name", MERGE_JOBS)
def test_merges_handle_out_of_order_overlapping_and_replayed_batches(
    spark, awkward_dir, output, name
):
    target_table = MERGE_JOBS[name][0](spark, output)
    source_df = read_table(spark, awkward_dir, MERGE_JOBS[name][1])
    batch_filters = {
        "late": "row_id > 150",
        "odd": "row_id % 2 = 1",
        "late_again": "row_id > 150",
        "early": "row_id < 200",
    }
    with fail_after_commit(1):
        target_table.merge(source_df.filter("row_id % 3 = 0"), "abandoned")
    for batch_id, condition in [*batch_filters.items(), ("odd", batch_filters["odd"])]:
        target_table.merge(source_df.filter(condition), batch_id)
    assert_same_rows(
        target_table.read().collect(), run_sql(load_statement(name), awkward_dir)[1]
    )


@pytest.mark.parametrize("name", MERGE_JOBS)
def test_interrupted_merge_leaves_previous_version_readable(
    spark, awkward_dir, output, name
):
    with stop_at_call(filesystem, "create_file", 4):
        discover_jobs()[name](spark, awkward_dir, output)
    target_cls, source_table = MERGE_JOBS[name]
    row_ids = [row.row_id for row in target_cls(spark, output).read().collect()]
    assert 0 < max(row_ids) <= len(read_table_rows(awkward_dir, source_table)) / 3 + 1
    assert_same_rows(
        discover_jobs()[name](spark, awkward_dir, output).collect(),
        run_sql(load_statement(name), awkward_dir)[1],
    )


def test_rows_with_null_campaign_id_are_quarantined_once(spark, awkward_dir, output):
    for batch_count in (2, 1):
        discover_jobs()["campaign_upsert"](
            spark, awkward_dir, output, batches=batch_count
        )
    expected = [
        row.values()
        for row in read_table_rows(awkward_dir, "campaigns")
        if row["campaign_id"] is None
    ]
    assert_same_rows(
        StoredCampaigns(spark, output).unidentified.read().collect(), expected
    )


def test_full_refresh_validates_inputs_before_writing(spark, tmp_path, output):
    with pytest.raises(MissingInputError, match="store_requests"):
        full_refresh(spark, write_table(tmp_path, "play_listings", [{}]), output)
    assert not Path(output).exists()


def test_full_refresh_includes_fetched_apps_and_detects_same_size_file_change(
    spark, tmp_path, output
):
    def fetch(app_id, country):
        return 200, f'{{"name": "fetched {app_id}"}}'

    write_table(tmp_path, "play_listings", [{"app": "scraped"}])
    data_dir = write_table(tmp_path, "store_requests", [{"app_id": 7}])
    csv_path = tmp_path / "campaigns.csv" / "a.csv"
    csv_path.parent.mkdir()
    csv_path.write_text("category,spend\nTea,1\n")
    with pytest.raises(Exception, match="out of service"):
        full_refresh(
            spark, data_dir, output, fetch=fetch, creative_model=make_failing_model()
        )
    csv_path.write_text("category,spend\nTea,9\n")
    full_refresh(spark, data_dir, output, fetch=fetch)
    assert collect_sorted_tuples(
        read_published_table(spark, output, "campaign_metrics", "result"), "spend_usd"
    ) == [(9,)]
    assert collect_sorted_tuples(
        read_published_table(spark, output, "unified_catalog", "result"), "app"
    ) == [("fetched 7",), ("scraped",)]


@pytest.mark.parametrize("name", MERGE_JOBS)
def test_csv_batches_without_row_ids_are_upserted_idempotently(
    spark, tmp_path, output, name
):
    def merge_csv(keys, category):
        lines = ["campaign,category", *[f"{key},{category}" for key in keys]]
        (tmp_path / f"{MERGE_JOBS[name][1]}.csv").write_text("\n".join(lines))
        return sorted(
            map(
                tuple,
                discover_jobs()[name](
                    spark, str(tmp_path), output, batches=1
                ).collect(),
            )
        )

    merge_csv("ABC", "old")
    merged_rows = merge_csv("CDE", "new")
    assert [(row[0], "new" in row) for row in merged_rows] == [
        (key, key in "CDE") for key in "ABCDE"
    ]
    assert merge_csv("ABC", "old") == merged_rows


def test_workbook_stream_ingests_new_files_incrementally(spark, tmp_path, output):
    def run_ingest():
        return collect_sorted_tuples(
            stream_workbook_ingest(spark, str(tmp_path), output),
            "file_name",
            "load_status",
            "file_id",
        )

    input_dir = tmp_path / "campaign_workbooks"
    content = build_workbook({"Sheet1": [["spend"], [5]]})
    input_dir.mkdir()
    (input_dir / "b.xlsx").write_bytes(content)
    (input_dir / "no bytes.xlsx").touch()
    initial_entries = run_ingest()
    assert [entry[:2] for entry in initial_entries] == [
        ("b.xlsx", "loaded"),
        ("no bytes.xlsx", "unreadable"),
    ]
    (input_dir / "a.xlsx").write_bytes(content)
    new_entry, *existing_entries = run_ingest()
    assert new_entry[:2] == ("a.xlsx", "loaded") and existing_entries == initial_entries


def test_stream_resolves_column_aliases_in_parquet_directory(spark, tmp_path, output):
    input_dir = tmp_path / "campaigns.parquet"
    input_dir.mkdir()
    assert discover_jobs()["stream_campaign_metrics"](
        spark, str(tmp_path), output
    ).isEmpty()
    pq.write_table(
        pa.table({"row_id": [1], "Campaign": ["a"], "spend": [2], "revenue": ["6"]}),
        input_dir / "0.parquet",
    )
    assert collect_sorted_tuples(
        discover_jobs()["stream_campaign_metrics"](spark, str(tmp_path), output),
        "campaign_id",
        "roas",
    ) == [("a", 3)]
