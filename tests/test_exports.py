"""Tests for building the catalogue from raw exports and master records from the catalogue."""

import csv
import io
import json

from shelfscope.functions.text import NULL_MARKERS
from shelfscope.plans.catalog import (
    catalog_from_exports,
    catalog_ranking,
    cross_store_app_master,
)
from shelfscope.plans.insights import app_prompts
from tests.helpers import (
    read_published_table,
    read_table_rows,
    collect_sorted_tuples,
    write_upload_table,
    write_table,
)

VALUE_COLUMNS = ("category", "rating", "reviews", "installs", "price")


def reference_play_records(files):
    for file in files:
        content = (file["content"] or "").removeprefix("\N{BOM}")
        *records, last_record = filter(
            None, csv.reader(io.StringIO(f"{content}\nend of file", newline=""))
        )
        header = (
            [name.lower() for name in records[0]]
            if records and last_record == ["end of file"]
            else []
        )
        for record_no, record in enumerate(records[1:], start=1):
            if len(record) <= len(header):
                fields = {
                    name: value
                    for name, value in zip(header, record)
                    if value not in NULL_MARKERS
                }
                app = fields.pop(
                    next(
                        name
                        for name in ("app", "app name", header[0])
                        if name in header
                    ),
                    None,
                )
                yield "play", app, file["file_id"], record_no, fields


def reference_store_records(files):
    def flatten(record, prefix=""):
        for key, value in record.items():
            if isinstance(value, dict):
                yield from flatten(value, f"{prefix}{key}.")
            elif value is not None:
                yield (prefix + key).lower(), (
                    value
                    if isinstance(value, str)
                    else json.dumps(value, separators=",:")
                )

    for file in files:
        try:
            records = json.loads(file["content"] or "", parse_int=str, parse_float=str)
        except ValueError:
            continue
        for record_no, record in enumerate(
            records if isinstance(records, list) else [], start=1
        ):
            fields = dict(flatten(record))
            is_paid = (
                fields.get("price", "").replace(".", "", 1).strip().isdigit()
                and float(fields["price"]) > 0
            )
            fields["type"] = "Paid" if is_paid else "Free"
            yield "appstore", fields.pop("name", None), file[
                "file_id"
            ], record_no, fields


def test_catalog_keeps_first_record_per_store_and_app_with_extra_fields(
    spark, sample_dir
):
    play_files, store_files = (
        read_table_rows(sample_dir, name) for name in ("listing_files", "store_dumps")
    )
    expected = {}
    records = [
        *reference_play_records(play_files),
        *reference_store_records(store_files),
    ]
    for *key, file_id, record_no, fields in sorted(
        records, key=lambda record: record[2:4]
    ):
        extras = "\n".join(
            f"{name}={value}"
            for name, value in sorted(fields.items())
            if name not in VALUE_COLUMNS
        )
        if key[1] is not None:
            expected.setdefault(
                tuple(key), (*key, file_id, record_no, fields.get("category"), extras)
            )
    rows = catalog_from_exports(spark, sample_dir).drop(*VALUE_COLUMNS[1:]).collect()
    assert sorted(map(tuple, rows)) == sorted(expected.values())


def test_extra_fields_share_columns_across_stores_and_downstream_jobs_read_catalog(
    spark, tmp_path, output
):
    play_csv = "Title,Rating,rating,Type,Note,NOTE,Installs,Price,Store\n"
    play_csv += 'A,4.5,2,Free,,second,"1,000+",$2,x\nA,1\nB' + "," * 9
    write_upload_table(
        tmp_path,
        "listing_files",
        play_csv,
        "App,Reviews,Description\nC,2.5M,Calm\n",
        'App\n"cut off',
    )
    store_json = '{"name": "A", "rating": 5, "reviews": 3.9, "installs": "1,000+", "price": 1, "category": {"a": 1.0}, '
    store_json += '"TYPE": "lost", "Note": 1.50, "note": "second", "dev": {"Tags": [1e2, "🌱"], "none": null}}'
    data_dir = write_upload_table(
        tmp_path,
        "store_dumps",
        f'[{{}}, {store_json}, {{"name": "A", "late": 1}}]',
        "[",
    )
    assert sorted(
        collect_sorted_tuples(catalog_from_exports(spark, data_dir, output))
    ) == [
        (
            "appstore",
            "A",
            1,
            2,
            '{"a":1.0}',
            5,
            "3",
            0,
            1,
            'dev.tags=[1e2,"🌱"]\nnote=1.50\ntype=Paid',
        ),
        ("play", "A", 1, 1, None, 4.5, None, 1000, 2, "rating=2\nstore=x\ntype=Free"),
        ("play", "C", 2, 1, None, 0, "2.5M", 0, 0, "description=Calm"),
    ]
    catalog_df = read_published_table(spark, output, "catalog")
    assert {"dev.none", "late", "rating_", "store_"} < set(catalog_df.columns)
    assert collect_sorted_tuples(catalog_df.filter("app = 'A'"), "store", "type") == [
        ("appstore", "Paid"),
        ("play", "Free"),
    ]
    problems_df = read_published_table(spark, output, "problems")
    assert collect_sorted_tuples(problems_df, "store", "file_id") == [
        ("appstore", 2),
        ("play", 1),
        ("play", 3),
    ]
    ranking_df = catalog_ranking(spark, data_dir, catalog_path=f"{output}/catalog")
    assert collect_sorted_tuples(ranking_df, "app_rank", "store", "app") == [
        (1, "appstore", "A"),
        (2, "play", "A"),
        (3, "play", "C"),
    ]
    prompts_df = app_prompts(spark, data_dir, catalog_path=f"{output}/catalog")
    assert "Description: Calm" in prompts_df.filter("app = 'C'").first().facts


def test_master_records_map_to_source_names_and_ambiguous_keys_are_not_merged(
    spark, tmp_path, output
):
    write_table(
        tmp_path,
        "play_listings",
        [{"app": app} for app in ("Notes", "notes ", "Cat", "Car", " ")],
    )
    responses = [
        {"http_status": 200, "body": json.dumps({"name": name})}
        for name in ("Note", "Cab")
    ]
    masters_df = cross_store_app_master(
        spark, write_table(tmp_path, "store_responses", responses), output
    )
    assert collect_sorted_tuples(masters_df, "match_key", "listing_count") == [
        ("cab", 1),
        ("car", 1),
        ("cat", 1),
        ("notes", 3),
    ]
    names_df = read_published_table(spark, output, "names").filter(
        "match_key = 'notes'"
    )
    assert collect_sorted_tuples(names_df, "store", "app") == [
        ("appstore", "Note"),
        ("play", "Notes"),
        ("play", "notes "),
    ]
    ambiguous_df = read_published_table(spark, output, "ambiguous")
    assert collect_sorted_tuples(ambiguous_df, "store_key", "play_key") == [
        ("cab", "car"),
        ("cab", "cat"),
    ]
