"""Tests for reading inputs in every supported format."""

import csv
import io
import json
import math
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscope.fields import CAMPAIGN_COLUMN_ALIASES, LISTING_COLUMN_ALIASES
from shelfscope.functions.text import NULL_MARKERS
from shelfscope.operators.conform import normalize_headers, union_by_name
from shelfscope.plans.campaigns import campaign_metrics
from shelfscope.plans.catalog import unified_catalog
from shelfscope.plans.channels import funnel_summary
from shelfscope.plans.creatives import creative_fields_labeled
from shelfscope.plans.insights import app_insight_cards, insight_records_load
from shelfscope.plans.listings import (
    listing_csv_load,
    listing_export_catalog,
    listing_export_clean,
    play_clean_strict,
    play_ingest_light,
)
from shelfscope.plans.store import store_dump_clean
from shelfscope.sources.tables import MissingInputError, read_table
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    read_published_csv,
    read_published_table,
    read_published_text,
    settings,
    read_table_rows,
    collect_sorted_tuples,
    write_upload_table,
    write_table,
)


def load_with_csv_module(files):
    """Yield the expected rows of ``listing_csv_load``, using Python's ``csv`` module as the reference parser."""
    sentinel = "end of file"
    for file in files:
        content = (file["content"] or "").removeprefix("\N{BOM}")
        *records, last_record = filter(
            None, csv.reader(io.StringIO(f"{content}\n{sentinel}", newline=""))
        )
        if last_record != [sentinel] or not records:
            continue
        header = [name.lower() for name in records[0]]
        indices = [
            next((header.index(s) for s in aliases if s in header), None)
            for aliases in LISTING_COLUMN_ALIASES.values()
        ]
        indices[0] = indices[0] or 0
        for record_no, record in enumerate(records[1:], start=1):
            cells = {
                index: cell
                for index, cell in enumerate(record)
                if cell not in NULL_MARKERS
            }
            if len(record) <= len(header):
                yield file["file_id"], record_no, *map(cells.get, indices)


def test_listing_csv_load_matches_reference_on_sample_data(spark, sample_dir):
    expected = load_with_csv_module(read_table_rows(sample_dir, "listing_files"))
    assert_same_rows(listing_csv_load(spark, sample_dir).collect(), expected)


def test_listing_csv_load_matches_reference_on_random_text(spark, tmp_path):
    choice = random.Random(5).choice
    headers = [
        "App,Size,Type\n",
        '\N{BOM}"PRICE",app name,App,app\r\n',
        "\nTitle, Rating,rating\n",
        "",
    ]
    tokens = [
        '"',
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "a",
        "é🌱",
        " ",
        "\\",
        "NA",
        "null",
    ]
    contents = [
        choice(headers) + "".join(choice(tokens) for _ in range(size % 25))
        for size in range(1500)
    ]
    data_dir = write_upload_table(tmp_path, "listing_files", *contents)
    expected = load_with_csv_module(read_table_rows(data_dir, "listing_files"))
    assert_same_rows(listing_csv_load(spark, data_dir).collect(), expected)


def test_export_catalog_keeps_first_record_per_app(spark, sample_dir):
    first_records = {}
    for file_id, record_no, app, *_ in sorted(
        load_with_csv_module(read_table_rows(sample_dir, "listing_files"))
    ):
        first_records.setdefault(app, (file_id, record_no, app))
    first_records.pop(None, None)
    catalog_df = listing_export_catalog(spark, sample_dir)
    assert collect_sorted_tuples(catalog_df, "file_id", "record_no", "app") == list(
        first_records.values()
    )
    assert {("rating", "double"), ("installs", "bigint"), ("price", "double")} < set(
        catalog_df.dtypes
    )


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    data_dir = write_upload_table(
        tmp_path, "listing_files", 'App\n"' + 'x"",\r\n' * 200_000 + '"\nlone\rreturn'
    )
    assert collect_sorted_tuples(listing_csv_load(spark, data_dir), "app") == [
        ("lone\rreturn",),
        ('x",\r\n' * 200_000,),
    ]


def test_malformed_files_and_records_are_quarantined(
    spark, awkward_dir, output, caplog
):
    assert collect_sorted_tuples(
        listing_csv_load(spark, awkward_dir, output), "app", "price"
    ) == [("a,b", "1"), ("c", None)]
    assert collect_sorted_tuples(
        read_published_table(spark, output, "problems"),
        "file_id",
        "problem",
        "raw_record",
    ) == [
        (1, "more cells than headers", "d,2,3"),
        (2, "unclosed quote", None),
        (3, "no readable content", None),
        (4, "no readable content", None),
    ]
    assert "4 CSV files or records could not be used" in caplog.text


def test_missing_input_raises_unless_optional(spark, tmp_path):
    for job in (listing_csv_load, play_ingest_light, campaign_metrics):
        with pytest.raises(MissingInputError, match="is missing"):
            job(spark, str(tmp_path))
    assert listing_csv_load(spark, str(tmp_path), missing_ok=True).count() == 0
    assert insight_records_load(spark, str(tmp_path)).count() == 0
    assert creative_fields_labeled(spark, str(tmp_path)).count() == 0
    assert (
        collect_sorted_tuples(
            funnel_summary(spark, str(tmp_path)), "total", "total_text"
        )
        == [(0.0, "0")] * 8
    )


def test_csv_listing_row_ids_follow_file_and_line_order(spark, tmp_path):
    table_dir = tmp_path / "play_listings.csv"
    table_dir.mkdir()
    header = "Title,Category,Rating,Size,Installs,Price,Last.Updated\n"
    (table_dir / "a.csv").write_text(
        header + '"B, ""two""\nlines",GAME,4.1,512k,"1,000+",$1.50,x\n'
    )
    duplicate_record = '"B, ""two""\nlines",GAME,4.10,512k,"1,000+",$1.50,x\n'
    (table_dir / "b.csv").write_text(
        header + "A,N/A,NaN,3M,5+,0,x\n" + duplicate_record
    )
    app_name = 'B, "two"\nlines'
    ingested_df = play_ingest_light(spark, str(tmp_path))
    assert sorted(
        collect_sorted_tuples(
            ingested_df, "row_id", "app", "category", "rating", "installs"
        )
    ) == [
        (1, app_name, "GAME", 4.1, 1000),
        (2, "A", None, 0.0, 5),
        (3, app_name, "GAME", 4.1, 1000),
    ]
    assert collect_sorted_tuples(
        play_clean_strict(spark, str(tmp_path)), "row_id", "size_mb", "app_type"
    ) == [(1, 0.5, "Paid")]


def test_csv_headers_are_resolved_per_file(spark, tmp_path):
    table_dir = tmp_path / "play_listings.csv"
    table_dir.mkdir()
    (table_dir / "a.csv").write_text("App,Price\nA,1\n")
    (table_dir / "b.csv").write_text("Price,App\n2,B\n")
    assert collect_sorted_tuples(
        play_ingest_light(spark, str(tmp_path)), "row_id", "app", "price"
    ) == [(1, "A", 1), (2, "B", 2)]


def test_campaign_headers_are_resolved_and_unknown_columns_pass_through(
    spark, tmp_path, output, caplog
):
    columns = {
        "Row_ID": [7],
        " COST_USD ": ["9"],
        "Spend": [4],
        "Revenue": [math.nan],
        "imps": ["10"],
        "a.b": ["kept"],
    }
    pq.write_table(pa.table(columns), tmp_path / "campaigns.parquet")
    row = campaign_metrics(spark, str(tmp_path), output).first()
    assert (row.row_id, row.spend_usd, row.revenue_usd, row.ctr) == (7, 4.0, None, 0.0)
    assert (row.seo_category, row.signups, row.installs) == ("Unknown", None, 0.0)
    assert "lacks required columns: clicks, first_purchase" in caplog.text
    (written_row,) = read_published_csv(spark, output, "cleaned")
    assert (written_row["a.b"], written_row["cost_usd"], written_row["roas"]) == (
        "kept",
        "9",
        "",
    )
    assert set(CAMPAIGN_COLUMN_ALIASES) < set(written_row)


def test_reads_campaigns_from_csv(spark, tmp_path):
    (tmp_path / "campaigns.csv").write_text(
        "Campaign,ad_spend,revenue,Category\nA,2,5,NA\nB,0,5,Tea\n"
    )
    metrics_df = campaign_metrics(spark, str(tmp_path))
    assert sorted(
        collect_sorted_tuples(
            metrics_df, "row_id", "campaign_id", "seo_category", "roas"
        )
    ) == [
        (1, "A", None, 2.5),
        (2, "B", "Tea", None),
    ]


def test_file_ids_follow_modification_time(spark, tmp_path, output):
    table_dir = tmp_path / "creative_files"
    table_dir.mkdir()
    # The second file is deliberately not UTF-8.
    block = "=== Category: Thé ===\nmeta: old"
    contents = {
        "z.txt": block.encode(),
        "bad.txt": b"\xff\xfe",
        "a b%.txt": b"",
        "b.txt": b"x",
    }
    for mtime_offset, (name, content) in enumerate(contents.items()):
        (table_dir / name).write_bytes(content)
        os.utime(table_dir / name, (1000 + mtime_offset, 1000 + mtime_offset))
    files_df = read_table(spark, str(tmp_path), "creative_files")
    assert [
        name for _, name in collect_sorted_tuples(files_df, "file_id", "file_name")
    ] == ["z.txt", "bad.txt", "a b%.txt", "b.txt"]
    assert collect_sorted_tuples(
        creative_fields_labeled(spark, str(tmp_path), output)
    ) == [(1, 1, "Thé", "", "old", "")]
    assert collect_sorted_tuples(
        read_published_table(spark, output, "problems"), "file_name", "problem"
    ) == [
        ("a b%.txt", "no blocks"),
        ("b.txt", "no blocks"),
        ("bad.txt", "no readable content"),
    ]


def test_normalize_headers_keeps_colliding_columns(spark):
    assert normalize_headers(
        spark.createDataFrame([(1, 2, 3)], ["A ", "a", " A"])
    ).columns == ["a", "a_", "a__"]


def test_union_aligns_names_and_types(spark):
    play_df = spark.createDataFrame([("a", "3.0M")], "App string, Reviews string")
    store_df = spark.createDataFrame(
        [(7, "b", 1.5)], "reviews bigint, app string, price double"
    )
    assert sorted(collect_sorted_tuples(union_by_name(play_df, store_df))) == [
        ("a", "3.0M", None),
        ("b", "7", 1.5),
    ]


def test_large_csv_is_split_and_assigned_row_ids_without_shuffle(spark, tmp_path):
    lines = [f'"app, {number}",5" screen' for number in range(1, 3001)]
    (tmp_path / "play_listings.csv").write_text("\n".join(["App,Description", *lines]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        listings_df = read_table(spark, str(tmp_path), "play_listings")
    assert len(listings_df.inputFiles()) > 5
    assert collect_sorted_tuples(listings_df, "row_id", "app") == [
        (number, f"app, {number}") for number in range(1, 3001)
    ]
    assert "Sort" not in get_executed_plan(
        listings_df
    ) and " Exchange" not in get_executed_plan(listings_df)


def test_extra_play_columns_are_published_and_used_for_deduplication(
    spark, tmp_path, output
):
    lines = [
        "App,Category,Genres,Last.Updated",
        "A,GAME,Puzzle,May",
        "A,GAME,Arcade,June",
        "A,GAME,Puzzle,May",
    ]
    (tmp_path / "play_listings.csv").write_text("\n".join(lines))
    assert collect_sorted_tuples(
        play_clean_strict(spark, str(tmp_path), output), "row_id"
    ) == [(1,), (2,)]
    assert sorted(
        row["last.updated"] for row in read_published_csv(spark, output, "strict")
    ) == ["June", "May"]
    assert "genres" not in play_ingest_light(spark, str(tmp_path), output).columns
    assert [row["genres"] for row in read_published_csv(spark, output, "light")] == [
        "Puzzle",
        "Arcade",
        "Puzzle",
    ]


def test_export_cleaning_preserves_extra_columns(spark, tmp_path, output):
    data_dir = write_upload_table(
        tmp_path,
        "listing_files",
        "App,Category,Rating,Genres,GENRES,App Name,Unused\nA,GAME,4.1,Puzzle,x,Alias,\nA,GAME,4.1,N/A,y\nB,,3",
        'Title,rating,category,genres,Price\nA,4.10,GAME,\nA,4.1,GAME,"a=b\nc",$2',
    )
    assert collect_sorted_tuples(
        listing_export_clean(spark, data_dir, output),
        "file_id",
        "record_no",
        "app_type",
        "extras",
    ) == [
        (1, 1, "Free", "app name=Alias\ngenres=Puzzle"),
        (1, 2, "Free", ""),
        (2, 2, "Paid", "genres=a=b\nc"),
    ]
    written_rows = sorted(
        (row["genres"], row["app name"], row["unused"])
        for row in read_published_csv(spark, output, "cleaned")
    )
    assert written_rows == [("", "", ""), ("Puzzle", "Alias", ""), ("a=b\nc", "", "")]
    expected_counts = {
        "rows_before": 5,
        "rows_after": 3,
        "columns_before": 11,
        "columns_after": 11,
    }
    assert json.loads(read_published_text(spark, output, "counts")) == [expected_counts]


def test_bullets_include_only_string_elements_of_json_arrays(spark, tmp_path):
    content = r"""{"a": {"insights": ["x", {"k": 1, "k": 2}, 3, ["s"], "{\\\"y"]}, "b": {"insights": "[\"x\"]"}}"""
    data_dir = write_upload_table(tmp_path, "insight_files", content)
    assert collect_sorted_tuples(
        insight_records_load(spark, data_dir), "app", "bullet_count"
    ) == [("a", 2), ("b", 0)]
    assert collect_sorted_tuples(
        app_insight_cards(spark, data_dir), "insights_text"
    ) == [("No insights available.",), ('x\n{\\"y',)]


def test_json_with_trailing_content_is_rejected(spark, tmp_path):
    write_table(tmp_path, "play_listings", [])
    write_upload_table(
        tmp_path, "store_dumps", '[{"name": "a"}],null] junk', '[{"name": "b"}, null]'
    )
    bodies = ['{"name": "a"} , null ] junk', '{"name": "b", "tags": [null]}']
    data_dir = write_table(
        tmp_path,
        "store_responses",
        [{"http_status": 200, "body": body} for body in bodies],
    )
    for job in (unified_catalog, store_dump_clean):
        assert collect_sorted_tuples(job(spark, data_dir), "app") == [("b",)]
