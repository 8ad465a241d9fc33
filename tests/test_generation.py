"""Tests for jobs that call a text generation model. All models and responses are mocked."""

import json
import sys
import uuid
from pathlib import Path

import pytest
from shelfscope.plans.categories import (
    category_creatives_generate,
    top_category_creatives,
)
from shelfscope.plans.creatives import creative_limit_check
from shelfscope.plans.insights import (
    app_prompts,
    catalog_insight_dashboard,
    catalog_insights_generate,
    insight_records_load,
    top_app_insights,
)
from shelfscope.storage.tables import AppendTable
from tests.helpers import (
    make_failing_model,
    read_published_table,
    read_published_text,
    stop_at_call,
    collect_sorted_tuples,
    write_upload_table,
    write_table,
)


def make_recording_model(log_file, fails_for=()):
    """Return a loader for a mock model that logs each subject it answers and returns a unique response every time."""

    def model(requests):
        subjects = [
            request.get("app", request.get("seo_category")) for request in requests
        ]
        if set(subjects) & set(fails_for):
            raise RuntimeError("refused")
        with open(log_file, "a") as log:
            log.write("".join(f"{subject}\n" for subject in subjects))
        return [f"\n- {subject} {uuid.uuid4()} *\n" for subject in subjects]

    return lambda: model


@pytest.fixture
def calls(tmp_path):
    return tmp_path / "calls.txt"


@pytest.fixture
def forty_apps(tmp_path):
    write_table(
        tmp_path,
        "play_listings",
        [{"app": f"app {n}", "rating": str(n / 10)} for n in range(40)],
    )
    body = json.dumps({"name": "app 39", "rating": 3.55, "category": "Other"})
    return write_table(
        tmp_path, "store_responses", [{"http_status": 200, "body": body}]
    )


def test_top_app_insights_are_generated_once_and_failures_are_isolated(
    spark, forty_apps, output, calls, tmp_path
):
    result = top_app_insights(
        spark,
        forty_apps,
        output,
        model=make_recording_model(calls, fails_for=["app 37"]),
    )
    rows_by_app = {row.app: row for row in result.orderBy("app_rank").collect()}
    assert [row.app_rank for row in rows_by_app.values()] == [
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        10,
    ]
    assert (rows_by_app["app 39"].rating, rows_by_app["app 39"].category) == (
        3.55,
        "Other",
    )
    assert (rows_by_app["app 37"].insights, rows_by_app["app 37"].confidence) == ("", 0)
    assert sorted(calls.read_text().splitlines()) == sorted(
        rows_by_app.keys() - {"app 37"}
    )

    text = read_published_text(spark, output, "insights")
    published = json.loads(text)
    assert list(published) == list(rows_by_app)
    assert all(
        "\n".join(published[app]["insights"]) == row.insights
        for app, row in rows_by_app.items()
    )
    assert published["app 38"]["category"] is None
    loaded_df = insight_records_load(
        spark, write_upload_table(tmp_path, "insight_files", text)
    )
    assert collect_sorted_tuples(
        loaded_df, "app", "confidence"
    ) == collect_sorted_tuples(result, "app", "confidence")


def test_catalog_generation_resumes_after_interruption(
    spark, forty_apps, output, calls
):
    job_kwargs = {
        "model": make_recording_model(calls, fails_for=["app 3"]),
        "rows_per_task": 5,
        "tasks": 2,
    }
    with stop_at_call(AppendTable, "append", 3):
        catalog_insights_generate(spark, forty_apps, output, **job_kwargs)
    assert 0 < len(calls.read_text().splitlines()) < 40
    rows = catalog_insights_generate(spark, forty_apps, output, **job_kwargs).collect()
    assert len(rows) == 41
    assert [
        (row.app, row.bullet_count, row.confidence) for row in rows if row.failed
    ] == [("app 3", 0, 0)]
    assert all(
        0.75 <= row.confidence <= 0.99 and row.bullet_count == 1
        for row in rows
        if not row.failed
    )
    assert sorted(
        catalog_insights_generate(spark, forty_apps, output, **job_kwargs).collect()
    ) == sorted(rows)
    assert len(calls.read_text().splitlines()) == 40
    errors_df = (
        spark.read.option("recursiveFileLookup", True)
        .json(f"{output}/records")
        .select("error")
        .dropna()
    )
    assert collect_sorted_tuples(errors_df) == [("RuntimeError('refused')",)]


def test_model_load_error_fails_the_job(spark, forty_apps):
    def load_missing_model():
        raise OSError("no such model")

    with pytest.raises(Exception, match="no such model"):
        catalog_insights_generate(spark, forty_apps, model=load_missing_model)


def test_prompts_differ_only_in_their_facts(spark, awkward_dir):
    (template_text,) = {
        row.prompt.replace(row.facts, "")
        for row in app_prompts(spark, awkward_dir).collect()
    }
    assert all(
        topic in template_text
        for topic in ("engagement", "competitiveness", "monetisation")
    )
    custom_rows = app_prompts(
        spark, awkward_dir, template="100% about:\n{facts}"
    ).collect()
    assert all(row.prompt == f"100% about:\n{row.facts}" for row in custom_rows)


def test_model_is_called_only_for_top_categories(spark, tiny_dir, output, calls):
    creatives_df = top_category_creatives(
        spark, tiny_dir, output, model=make_recording_model(calls)
    )
    rows = creatives_df.orderBy("category_rank").collect()
    assert sorted(calls.read_text().splitlines()) == sorted(
        row.seo_category for row in rows
    )
    assert len(rows) == 3 and all(row.seo_category in row.prompt for row in rows)
    blocks = [
        f"=== Category: {row.seo_category} ===\n{row.raw_output.strip()}\n\n"
        for row in rows
    ]
    assert read_published_text(spark, output, "creatives") == "".join(blocks)


def test_stub_model_creatives_pass_limit_check(spark, tiny_dir, output, tmp_path):
    top_category_creatives(spark, tiny_dir, output)
    data_dir = write_upload_table(
        tmp_path, "creative_files", read_published_text(spark, output, "creatives")
    )
    assert (
        collect_sorted_tuples(creative_limit_check(spark, data_dir), "passes")
        == [(True,)] * 3
    )


def test_each_category_response_matches_its_prompt(spark, awkward_dir):
    rows = category_creatives_generate(spark, awkward_dir).collect()
    assert all(
        row.seo_category in row.prompt and row.raw_output == f"draft: {row.prompt}"
        for row in rows
    )


@pytest.mark.parametrize("job", [top_category_creatives, category_creatives_generate])
def test_creative_model_error_fails_the_job_without_publishing(
    spark, awkward_dir, output, job
):
    with pytest.raises(Exception, match="out of service"):
        job(spark, awkward_dir, output, model=make_failing_model())
    with pytest.raises(FileNotFoundError):
        read_published_text(spark, output, "creatives")


def test_dashboard_reads_stored_records_and_reports_corrupt_or_missing_ones(
    spark, tmp_path, output
):
    listings = [
        {"app": "a", "rating": "4", "description": "Grow."},
        {"app": "b", "rating": "9", "reviews": "2k"},
    ]
    write_table(tmp_path, "play_listings", listings)
    data_dir = write_table(tmp_path, "store_responses", [])
    records_path = f"{output}/records"
    cards = collect_sorted_tuples(catalog_insight_dashboard(spark, data_dir, output))
    assert max(cards) == (
        "b",
        "play",
        1,
        "Unknown",
        "5.0",
        "2,000",
        "0",
        "$0.00",
        "0%",
        "",
        "failed",
    )
    assert "### a\n- Grow.\n- Confidence: " in read_published_text(
        spark, output, "report"
    )

    # Simulate corruption: a truncated record, and a committed batch whose data files are missing.
    Path(records_path, "000002-00000000").mkdir()
    Path(records_path, "000002-00000000", "part.json").write_text(
        '{"store": "play", "app": "c", "insi'
    )
    for name in ("000002-00000000", "000003-00000000"):
        Path(records_path, f"{name}.committed").touch()
    reloaded_df = catalog_insight_dashboard(
        spark, data_dir, output, records_path=records_path, model=make_failing_model()
    )
    assert collect_sorted_tuples(reloaded_df) == cards
    assert collect_sorted_tuples(
        read_published_table(spark, output, "problems"), "problem"
    ) == [("missing",), ("no insight record",)]
    assert catalog_insight_dashboard(
        spark, data_dir, output, records_path=f"{output}/nowhere"
    ).isEmpty()
