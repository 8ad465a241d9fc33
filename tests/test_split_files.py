"""Tests for parallel reads of large files and per-file header resolution. The malformed inputs are synthetic."""

import csv
import gzip
import io
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from shelfscope.fields import LISTING_COLUMN_ALIASES
from shelfscope.functions.text import NULL_MARKERS
from shelfscope.plans.campaigns import campaign_metrics
from shelfscope.sources import layouts
from shelfscope.sources.csv_files import csv_scan
from shelfscope.sources.tables import read_table
from shelfscope.streaming.apps import stream_first_listings
from shelfscope.streaming.campaigns import stream_campaign_metrics
from tests.helpers import read_published_csv, settings, read_table_rows


def small_split_settings(spark, split_size, batch_rows=10_000):
    conf = {
        "spark.sql.files.maxPartitionBytes": split_size,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
    }
    return settings(spark, {key: str(value) for key, value in conf.items()})


def reference_records(text):
    header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    padded_records = [
        (record + [""] * len(header))[: len(header)] for record in records
    ]
    return [
        tuple(None if cell in NULL_MARKERS else cell for cell in record)
        for record in padded_records
    ]


def collect_in_order(df, *columns):
    rows = sorted(df.select("row_id", *columns).collect(), key=lambda row: row.row_id)
    assert [row.row_id for row in rows] == list(range(1, len(rows) + 1))
    return [row[1:] for row in rows]


def test_multiline_csv_is_parsed_in_parallel(spark, sample_dir, tmp_path):
    buffer = io.StringIO()
    rows = [
        [row[name] for name in LISTING_COLUMN_ALIASES]
        for row in read_table_rows(sample_dir, "play_listings")
    ]
    csv.writer(buffer).writerows([LISTING_COLUMN_ALIASES, *rows])
    assert any("\n" in (row[-1] or "") for row in rows)
    (tmp_path / "play_listings.csv").write_bytes(buffer.getvalue().encode("utf-8-sig"))
    with small_split_settings(spark, "64k"):
        listings_df = read_table(spark, str(tmp_path), "play_listings")
        assert (
            max(
                count
                for _, count in listings_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < len(rows) / 5
        )
    assert collect_in_order(listings_df, *LISTING_COLUMN_ALIASES) == reference_records(
        buffer.getvalue()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_records_are_parsed_across_split_boundaries(spark, tmp_path, line_end):
    choice = random.Random(line_end).choice
    record_like_cell = '"' + f"looks,like,records{line_end}" * 40 + '"'
    cells = [
        "",
        "plain",
        '5" wide',
        '""',
        '""""',
        '"\n"',
        '",\r\n,"',
        '"\n\n""\n"',
        '"é,🌱\\"',
        '"x"",""\ny"',
    ] * 9
    lines = [
        ",".join(
            choice([*cells, record_like_cell]) for _ in range(choice([0, 2, 3, 3, 4]))
        )
        for _ in range(250)
    ]
    text = line_end.join(
        [
            "",
            f'a,"b{line_end * 700}c",d',
            *lines[:125],
            *["no,quotes,here"] * 90,
            *lines[125:],
        ]
    )
    (tmp_path / "all.csv").write_bytes(text.encode())
    with small_split_settings(spark, 300, batch_rows=7):
        df = csv_scan(spark, str(tmp_path / "all.csv"))
    assert df.columns == ["a", f"b{line_end * 700}c", "d", "row_id"]
    assert collect_in_order(
        df.toDF("a", "b", "d", "row_id"), "a", "b", "d"
    ) == reference_records(text)


def test_csv_scan_raises_on_unclosed_quote_or_row_id_in_only_some_files(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("")
    assert csv_scan(spark, str(tmp_path)).isEmpty()
    (tmp_path / "b.csv").write_text("row_id,app\n7,x\n")
    (tmp_path / "c.csv").write_text('app\n"cut\noff')
    with pytest.raises(ValueError, match="c.csv is never closed"):
        csv_scan(spark, str(tmp_path))
    (tmp_path / "c.csv").write_text("app\ny")
    with pytest.raises(ValueError, match="have a row_id"):
        csv_scan(spark, str(tmp_path))


def test_csv_column_aliases_are_resolved_per_file(spark, tmp_path, output):
    table_dir = tmp_path / "campaigns.csv"
    table_dir.mkdir()
    (table_dir / "a.csv").write_text(
        "campaign_id,spend_usd,spend,revenue,category\na,,9,6,\n"
    )
    (table_dir / "b.csv").write_text("only,a,header\n")
    (table_dir / "c.csv.gz").write_bytes(
        gzip.compress(b'Revenue, Spend ,Campaign\r\n8,2,"b\n"\r\n')
    )
    (table_dir / "d.csv").write_text(
        "campaign_id,spend_usd,spend,revenue,category\nc,3,9,6,Tea"
    )
    metrics_df = campaign_metrics(spark, str(tmp_path), output)
    expected = [("a", None, None), ("b\n", "Unknown", 4), ("c", "Tea", 2)]
    assert (
        collect_in_order(metrics_df, "campaign_id", "seo_category", "roas") == expected
    )
    assert sorted(
        row["spend"] for row in read_published_csv(spark, output, "cleaned")
    ) == ["", "9", "9"]


def write_part(table_dir, name, **values):
    table_dir.mkdir(exist_ok=True)
    columns = {
        column: pa.array([value], pa.string() if value is None else None)
        for column, value in values.items()
    }
    pq.write_table(pa.table(columns), table_dir / f"{name}.parquet")


@pytest.mark.parametrize("few_footers", [0, 32])
def test_parquet_column_aliases_are_resolved_per_file(
    spark, tmp_path, output, monkeypatch, few_footers
):
    def assert_batch_and_stream_rows(*expected):
        for job in (campaign_metrics, stream_campaign_metrics):
            assert collect_in_order(
                job(spark, str(tmp_path), output), "campaign_id", "seo_category", "roas"
            ) == list(expected)

    monkeypatch.setattr(layouts, "_FEW_FOOTERS", few_footers)
    table_dir = tmp_path / "campaigns.parquet"
    write_part(
        table_dir,
        "a",
        row_id=1,
        campaign_id="a",
        spend_usd="2",
        revenue_usd="6",
        seo_category=None,
    )
    write_part(table_dir, "b 100%", row_id=2, Campaign="b", spend=4, revenue=2.0)
    assert_batch_and_stream_rows(("a", None, 3), ("b", "Unknown", 0.5))
    write_part(
        table_dir,
        "c",
        row_id=3,
        spend_usd=None,
        spend=1,
        revenue=5.0,
        **{" Category ": "Tea"},
    )
    assert_batch_and_stream_rows(
        ("a", None, 3), ("b", "Unknown", 0.5), (None, "Tea", None)
    )


def test_mixed_type_columns_are_read_by_new_and_resumed_streams(
    spark, tmp_path, output
):
    table_dir = tmp_path / "campaigns.parquet"
    fresh_output = str(tmp_path / "fresh")
    write_part(table_dir, "a[1]", row_id=1, spend="N/A", revenue=6, note=1.5)
    stream_campaign_metrics(spark, str(tmp_path), output)
    write_part(table_dir, "b", row_id=2, spend=4, revenue=2.0, note="text")
    assert collect_in_order(
        campaign_metrics(spark, str(tmp_path)), "revenue_usd", "roas"
    ) == [(6, None), (2, 0.5)]
    for output_dir in (output, fresh_output):
        assert collect_in_order(
            stream_campaign_metrics(spark, str(tmp_path), output_dir), "roas"
        ) == [(None,), (0.5,)]
    write_part(table_dir, "c", row_id=3, spend=0.5, revenue="4")
    assert collect_in_order(
        stream_campaign_metrics(spark, str(tmp_path), fresh_output), "roas"
    ) == [(None,), (0.5,), (8,)]


def test_listing_column_aliases_are_resolved_per_file(spark, tmp_path):
    table_dir = tmp_path / "play_listings.parquet"
    write_part(table_dir, "a", row_id=1, app="A", rating="4.5")
    write_part(table_dir, "b", row_id=2, Rating="3", **{"App Name": "B"})
    assert collect_in_order(
        read_table(spark, str(tmp_path), "play_listings"), "app", "rating"
    ) == [("A", "4.5"), ("B", "3")]
    assert collect_in_order(
        stream_first_listings(spark, str(tmp_path)), "app", "rating"
    ) == [("A", 4.5), ("B", 3)]
