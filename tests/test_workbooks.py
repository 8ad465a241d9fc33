"""Tests for parsing, exporting and analysing synthetic XLSX workbooks."""

import json
import random
import statistics
from collections import defaultdict

import pytest

from shelfscope.fields import CAMPAIGN_COLUMN_ALIASES, SCORED_METRICS
from shelfscope.functions.text import NULL_MARKERS
from shelfscope.operators.campaigns import add_campaign_metrics
from shelfscope.plain_sql import load_statement
from shelfscope.plans.workbooks import (
    workbook_campaign_analysis,
    workbook_category_scores,
    workbook_export_clean,
    workbook_header_audit,
    workbook_rows_conformed,
)
from shelfscope.sources.xlsx import READ_ERRORS, read_sheet
from tests.helpers import (
    RawCell,
    assert_same_rows,
    collect_dicts,
    make_failing_model,
    read_published_csv,
    read_published_table,
    read_published_text,
    run_sql,
    read_table_rows,
    collect_sorted_tuples,
    build_workbook,
    write_upload_table,
    write_table,
)


@pytest.fixture(scope="module")
def uploads(tmp_path_factory):
    sheet = [
        ["cost_usd", " SPEND ", "spend", "Campaign", None, "category", "notes"],
        [1, 2.5, 3, RawCell('t="s"><v>1</v>'), "x", " Tea "],
        [],
        [1, " 4 ", 3, 17, None, RawCell('t="e"><v>#REF!</v>')],
        [None, "3%", None, RawCell('t="str"><f>A1</f><v>computed</v>'), None, "N/A"],
        [None] * 6 + ["only a note"],
        ["", RawCell('s="1">')],
    ]
    shared_strings = [
        "<t>unused</t>",
        "<r><t>rich </t></r><r><t>text</t></r><rPh><t>reading aid</t></rPh>",
    ]
    main_workbook = build_workbook(
        {"Notes": [["campaign"], ["wrong sheet"]], "Sheet1": sheet}, shared_strings
    )
    no_category_workbook = build_workbook(
        {"Export": [["spend"], [8]], "sheet1": [["spend"], [9]]}
    )
    contents = [
        main_workbook,
        no_category_workbook,
        build_workbook({"Sheet1": [["clicks"]]}),
        build_workbook({"Blank": []}),
        main_workbook[:-40],
        None,
    ]
    return write_upload_table(
        tmp_path_factory.mktemp("uploads"), "campaign_workbooks", *contents
    )


@pytest.fixture(scope="module")
def spread_campaigns(tmp_path_factory, tiny_dir):
    """Write the same rows to a campaigns table and to workbooks with shuffled, aliased headers."""
    rng = random.Random(6)
    rows = [
        {
            name: None if row[name] in NULL_MARKERS else row[name]
            for name in CAMPAIGN_COLUMN_ALIASES
        }
        for row in read_table_rows(tiny_dir, "campaigns")
    ]
    contents = [b"not a workbook"]
    for start in range(0, len(rows), 70):
        columns = rng.sample(
            list(CAMPAIGN_COLUMN_ALIASES), len(CAMPAIGN_COLUMN_ALIASES)
        )
        header = [rng.choice(CAMPAIGN_COLUMN_ALIASES[name]).title() for name in columns]
        contents.append(
            build_workbook(
                {
                    "Sheet1": [
                        header,
                        *[
                            [row[n] for n in columns]
                            for row in rows[start : start + 70]
                        ],
                    ]
                }
            )
        )
    data_dir = tmp_path_factory.mktemp("spread")
    write_table(data_dir, "campaigns", rows)
    return write_upload_table(data_dir, "campaign_workbooks", *contents)


def test_conformed_rows_use_selected_sheet_and_header_mapping(spark, uploads, output):
    conformed_df = workbook_rows_conformed(spark, uploads, output)
    assert sorted(
        collect_sorted_tuples(
            conformed_df,
            "file_id",
            "sheet_row",
            "campaign_id",
            "spend_usd",
            "seo_category",
            "clicks",
        )
    ) == [
        (1, 2, "rich text", 2.5, " Tea ", None),
        (1, 3, None, None, None, None),
        (1, 4, "17", 4.0, None, None),
        (1, 5, "computed", None, None, None),
        (1, 6, None, None, None, None),
        (2, 2, None, 8.0, "Unknown", None),
    ]
    problems = dict(
        collect_sorted_tuples(
            read_published_table(spark, output, "problems"), "file_id", "problem"
        )
    )
    assert [
        file_id
        for file_id, problem in problems.items()
        if problem.startswith("no valid workbook")
    ] == [5, 6]
    assert problems[1].startswith("required columns absent: impressions, clicks")


def test_header_audit(spark, uploads):
    audit = {
        (row.file_id, row.column_name): tuple(row[2:])
        for row in workbook_header_audit(spark, uploads).collect()
    }
    assert len(audit) == 6 * 14
    assert audit[1, "spend_usd"] == (True, "Sheet1", " SPEND ", True, False)
    assert audit[1, "channel"] == (True, "Sheet1", None, False, False)
    assert audit[2, "seo_category"] == (True, "Export", None, True, True)
    assert audit[3, "clicks"] == (True, "Sheet1", "clicks", True, False)
    assert audit[4, "clicks"] == (True, "Blank", None, True, True)
    assert audit[5, "clicks"] == audit[6, "clicks"] == (False, None, None, True, True)


def test_large_sheet_is_read_without_truncation(spark, tmp_path):
    sheet = [["clicks"], *[[n] for n in range(2, 30_003)]]
    data_dir = write_upload_table(
        tmp_path, "campaign_workbooks", build_workbook({"A": sheet})
    )
    assert collect_sorted_tuples(
        workbook_rows_conformed(spark, data_dir), "sheet_row", "clicks"
    ) == [(n, n) for n in range(2, 30_003)]
    assert workbook_header_audit(spark, data_dir).count() == 14


def test_corrupted_workbook_parses_correctly_or_raises_read_error():
    rng = random.Random(7)
    content = build_workbook({"Sheet1": [["spend"], [1]]})
    for _ in range(3000):
        # Simulate file corruption by overwriting one random byte.
        corrupted = bytearray(content)
        corrupted[rng.randrange(len(content))] = rng.randrange(256)
        try:
            assert read_sheet(bytes(corrupted), "Sheet1").rows == [["spend"], ["1"]]
        except READ_ERRORS:
            continue


def test_combined_workbook_insights_match_campaigns_table(
    spark, spread_campaigns, output
):
    result_df = workbook_campaign_analysis(spark, spread_campaigns, output)
    sql = f"""
        SELECT {", ".join(result_df.columns)} FROM ({load_statement("seo_category_insights")})
        JOIN (SELECT seo_category, count(*) AS row_count, count(DISTINCT (row_id - 1) // 70) AS file_count
              FROM campaigns GROUP BY ALL) USING (seo_category)
        WHERE metric = 'opportunity_score'"""
    expected = run_sql(sql, spread_campaigns)[1]
    assert_same_rows(result_df.collect(), expected)
    row_count = len(read_table_rows(spread_campaigns, "campaigns"))
    assert len(read_published_csv(spark, output, "cleaned")) == row_count
    assert len(read_published_text(spark, output, "categories").splitlines()) == len(
        expected
    )
    assert read_published_text(spark, output, "creatives").count("=== Category:") == 3
    assert f"Rows processed: {row_count:,}" in read_published_text(
        spark, output, "report"
    )


def test_model_failure_preserves_analytics_outputs(spark, uploads, output):
    with pytest.raises(Exception, match="out of service"):
        workbook_campaign_analysis(spark, uploads, output, model=make_failing_model())
    assert len(read_published_csv(spark, output, "cleaned")) == 6
    assert list(json.loads(read_published_text(spark, output, "summary"))) == list(
        SCORED_METRICS
    )
    with pytest.raises(FileNotFoundError):
        read_published_text(spark, output, "creatives")


@pytest.mark.parametrize("data_set", ["sample_dir", "awkward_dir"])
def test_category_scores_use_per_workbook_baseline(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    rows_by_file = defaultdict(list)
    for row in collect_dicts(
        add_campaign_metrics(workbook_rows_conformed(spark, data_dir))
    ):
        rows_by_file[row["file_id"]].append(row)

    def compute_expected_score(rows, category, metric):
        all_values = [row[metric] for row in rows if row[metric] is not None]
        category_values = [
            row[metric]
            for row in rows
            if row[metric] is not None and row["seo_category"] == category
        ]
        if len(all_values) < 2 or not category_values:
            return None, None, 0.5
        z_score = (statistics.mean(category_values) - statistics.mean(all_values)) / (
            statistics.pstdev(all_values) or 1
        )
        return (
            statistics.mean(category_values),
            z_score,
            round((0.5 + min(abs(z_score), 6) / 6 * 0.49) * 100) / 100,
        )

    expected = [
        (file_id, category, metric, *compute_expected_score(rows, category, metric))
        for file_id, rows in rows_by_file.items()
        for category in {row["seo_category"] for row in rows} - {None}
        for metric in SCORED_METRICS
    ]
    assert_same_rows(workbook_category_scores(spark, data_dir).collect(), expected)


def test_cleaned_export_includes_all_extra_columns(spark, tmp_path, output):
    header = [
        "Spend_USD",
        "spend",
        " Region ",
        "REGION",
        "ROAS",
        " ",
        "revenue",
        "spend_usd",
    ]
    rows = [
        [2, RawCell("><v>12.50</v>"), " North", "second", 9, "gap", 6, 5, None, "far"],
        [],
        [None, "N/A", "=a\nb"],
    ]
    other_sheet = [
        ["region", "unnamed: 2", None, "never filled"],
        [RawCell('t="e"><v>#REF!</v>'), "named", "unnamed"],
    ]
    contents = [
        build_workbook({"A": [header, *rows]}),
        build_workbook({"B": other_sheet}),
        None,
    ]
    data_dir = write_upload_table(tmp_path, "campaign_workbooks", *contents)
    assert sorted(
        collect_sorted_tuples(
            workbook_export_clean(spark, data_dir, output),
            "file_id",
            "sheet_row",
            "roas",
            "extras",
        )
    ) == [
        (1, 2, 3, "region= North\nspend=12.50\nunnamed: 5=gap\nunnamed: 9=far"),
        (1, 3, None, ""),
        (1, 4, None, "region==a\nb"),
        (2, 2, None, "unnamed: 2=named"),
    ]
    exported_rows = read_published_csv(spark, output, "cleaned")
    assert sorted(row["region"] + row["never filled"] for row in exported_rows) == [
        "",
        "",
        " North",
        "=a\nb",
    ]
    workbook_campaign_analysis(spark, data_dir, output)
    assert read_published_csv(spark, output, "cleaned") == exported_rows


def test_workbook_export_metrics_match_campaign_metrics(spark, spread_campaigns):
    columns, expected = run_sql(
        f"SELECT * EXCLUDE (row_id) FROM ({load_statement('campaign_metrics')})",
        spread_campaigns,
    )
    cleaned_df = workbook_export_clean(spark, spread_campaigns)
    assert cleaned_df.columns == ["file_id", "sheet_row", *columns, "extras"]
    assert_same_rows(cleaned_df.select(columns).collect(), expected)
