"""Tests that published output files match the DataFrames returned by the jobs."""

import json
import logging
from collections import Counter

import pytest

from shelfscope.fields import SCORED_METRICS
from shelfscope.plans.campaigns import campaign_validation, seo_export
from shelfscope.plans.catalog import catalog_ranking, catalog_report, unified_catalog
from shelfscope.plans.categories import campaign_report, seo_category_insights
from shelfscope.plans.creatives import creative_blocks_merge
from shelfscope.plans.insights import insight_records_load, top_apps_report
from shelfscope.plans.listings import (
    listing_validation,
    play_clean_strict,
    play_ingest_light,
)
from shelfscope.sources.tables import MissingInputError
from shelfscope.storage.sinks import table_sink
from tests.helpers import (
    assert_same_rows,
    read_published_csv,
    list_published_files,
    read_published_table,
    read_published_text,
    read_table_rows,
    collect_sorted_tuples,
    write_upload_table,
)


@pytest.mark.parametrize(
    ("job", "name"), [(play_ingest_light, "light"), (play_clean_strict, "strict")]
)
def test_edge_case_text_round_trips_through_csv(
    spark, awkward_dir, output, caplog, job, name
):
    with caplog.at_level(logging.INFO, "shelfscope"):
        rows = job(spark, awkward_dir, output).collect()
    published = {
        int(row["row_id"]): (row["app"], row["description"])
        for row in read_published_csv(spark, output, name)
    }
    assert published == {
        row.row_id: (row.app or "", row.description or "") for row in rows
    }
    assert (
        f"{len(read_table_rows(awkward_dir, 'play_listings'))} Play listings"
        in caplog.text
    )


def test_rerun_overwrites_export(spark, tiny_dir, awkward_dir, output):
    seo_export(spark, tiny_dir, output)
    seo_export(spark, awkward_dir, output)
    assert len(read_published_csv(spark, output, "export")) == len(
        read_table_rows(awkward_dir, "campaigns")
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [(campaign_validation, "campaigns"), (listing_validation, "play_listings")],
)
def test_every_row_is_either_accepted_or_quarantined_unchanged(
    spark, awkward_dir, output, job, table
):
    violations = job(spark, awkward_dir, output).collect()
    published_df = read_published_table(spark, output, "rows")
    raw_rows = read_table_rows(awkward_dir, table)
    assert_same_rows(
        published_df.select(*raw_rows[0]).collect(), [row.values() for row in raw_rows]
    )
    quarantined_ids = {
        row.row_id for row in published_df.filter("verdict = 'quarantined'").collect()
    }
    assert quarantined_ids == {row.row_id for row in violations}
    assert len(quarantined_ids) < len(raw_rows)
    reported_counts = Counter()
    for record in json.loads(read_published_text(spark, output, "problem_counts")):
        reported_counts[record["problem"]] += record["count"]
    assert reported_counts == Counter(row.problem for row in violations)


def test_category_insights_are_published_as_nested_json(spark, awkward_dir, output):
    rows = seo_category_insights(spark, awkward_dir, output).collect()
    lines = read_published_text(spark, output, "categories").splitlines()
    documents = {
        document["seo_category"]: document for document in map(json.loads, lines)
    }
    assert len(documents) * len(SCORED_METRICS) == len(rows)
    for row in rows:
        document = documents[row.seo_category]
        score = {"value": row.metric_value, "z": row.z, "confidence": row.confidence}
        assert document["confidence"][row.metric] == score
        assert all(value == row[name] for name, value in document["metrics"].items())
    assert documents["no figures"]["metrics"]["avg_position"] is None


def test_summary_statistics_are_null_for_empty_input(spark, empty_dir, output):
    seo_category_insights(spark, empty_dir, output)
    summary = json.loads(read_published_text(spark, output, "summary"))
    assert summary == {metric: {"mean": None, "std": None} for metric in SCORED_METRICS}


def assert_in_order(substrings, text):
    position = 0
    for substring in substrings:
        position = text.index(substring, position) + len(substring)


def test_campaign_report_file(spark, tiny_dir, output):
    entries = campaign_report(spark, tiny_dir, output).collect()
    sections = ["summary", "opportunities", "recommendations", "creatives"]
    entries.sort(
        key=lambda entry: (sections.index(entry.report_section), entry.entry_no)
    )
    assert [file.name for file in list_published_files(spark, output, "report")] == [
        "campaign_report.md"
    ]
    assert_in_order(
        [entry.report_text for entry in entries],
        read_published_text(spark, output, "report"),
    )
    assert f"{entries[0].row_count:,}" in entries[0].report_text
    top_entry = entries[1]
    formatted_metrics = [
        f"{top_entry.opportunity_score:.1f},",
        f"{top_entry.monthly_search_volume:.0f},",
        f"{top_entry.avg_position:.2f}",
    ]
    assert_in_order([top_entry.seo_category, *formatted_metrics], top_entry.report_text)


def test_downstream_jobs_read_published_catalog(spark, tiny_dir, output):
    app_count = unified_catalog(spark, tiny_dir, output).count()
    job_kwargs = {"catalog_path": f"{output}/catalog"}
    assert catalog_ranking(spark, "not needed", **job_kwargs).count() == app_count
    entries_df = (
        catalog_report(spark, "not needed", output, **job_kwargs)
        .filter("category IS NOT NULL")
        .orderBy("line_no")
    )
    lines = [
        "# Executive Report",
        f"Total apps: {app_count}\n",
        "| Category |",
        *[e.report_line for e in entries_df.collect()],
    ]
    assert_in_order(lines, read_published_text(spark, output, "report"))


def test_catalog_without_category_column_reports_only_total(spark, output, caplog):
    path = f"{output}/catalog"
    with pytest.raises(
        MissingInputError, match="catalogue .* is missing or unreadable"
    ):
        catalog_report(spark, "not needed", output, catalog_path=path)
    table_sink(spark.range(4, numPartitions=1), path)
    assert collect_sorted_tuples(
        catalog_report(spark, "not needed", output, catalog_path=path), "report_line"
    ) == [("Total apps: 4",)]
    assert (
        read_published_text(spark, output, "report")
        == "# Executive Report\n\nTotal apps: 4\n"
    )
    assert "no category column" in caplog.text
    list_published_files(spark, path)[0].write_text("overwritten for the test")
    with pytest.raises(MissingInputError, match="unreadable"):
        catalog_report(spark, "not needed", output, catalog_path=path)


@pytest.mark.parametrize("separate_files", [False, True])
def test_top_apps_report_file(spark, tmp_path, output, separate_files):
    records = {
        "Low": {"rating": 1e-5},
        "Top": {"rating": 12, "reviews": "4.1M", "insights": ["a"], "confidence": 0.57},
    }
    data_dir = write_upload_table(
        tmp_path, "insight_files", json.dumps(records), '{"Only": {}}'
    )
    top_apps_report(spark, data_dir, output, separate_files=separate_files)
    assert (
        "| Top | Unknown | 5.0 | 4,099,999 | 0 | $0.00 |\n| Low | Unknown | 0.00001 | 0 | 0 | $0.00 |\n\n"
        "## Detailed Insights\n\n### Top\n- a\n- Confidence: 56%\n\n### Low\n- Confidence: 0%\n"
    ) in read_published_text(spark, output, "reports")
    assert (
        read_published_text(spark, output, "reports").count("# Market Insights Report")
        == 2
    )
    if separate_files:
        assert [
            file.parent.name for file in list_published_files(spark, output, "reports")
        ] == ["file_id=1", "file_id=2"]


def test_corrupt_insight_files_are_reported(spark, tmp_path, output):
    # Synthetic examples of corrupt file contents.
    corrupt_contents = [
        '{"a": {}, "b": 1}',
        '{"a": [], "b": {}}',
        '{"a": "{}"}',
        '{"a": {"rating": 1',
        None,
    ]
    data_dir = write_upload_table(
        tmp_path,
        "insight_files",
        '{"a": {"rating": 1, "rating": 2}}',
        *corrupt_contents,
    )
    assert collect_sorted_tuples(
        insight_records_load(spark, data_dir, output), "file_id", "rating"
    ) == [(1, 2.0)]
    assert read_published_table(spark, output, "problems").count() == len(
        corrupt_contents
    )


def test_merged_creative_blocks_round_trip(spark, awkward_dir, tmp_path, output):
    merged_rows = collect_sorted_tuples(
        creative_blocks_merge(spark, awkward_dir, output), "category", "body"
    )
    contents = [
        file.read_bytes().decode()
        for file in list_published_files(spark, output, "creatives")
    ]
    reloaded_df = creative_blocks_merge(
        spark, write_upload_table(tmp_path, "creative_files", *contents)
    )
    assert (
        merged_rows
        and collect_sorted_tuples(reloaded_df, "category", "body") == merged_rows
    )
