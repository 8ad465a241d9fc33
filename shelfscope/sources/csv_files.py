"""Splittable CSV reader for files of any size, with varying headers and quoted line breaks.

In multiline mode, Spark's built-in reader assigns each file to a single task.
This reader instead scans the files once, line by line:

1. Each line preserves, toggles or resets the quote state. Each task tracks that
   state through its byte range for both possible initial states, and merges
   lines that belong to the same record in both cases into a *fragment*.
2. A prefix scan over one row per range resolves each range's actual initial
   state and the number of records before it.
3. Nearly every fragment is then a complete record. Only the partial ones, at
   range and batch boundaries, are shuffled for reassembly.
"""

import csv
import io
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    count_if,
    from_csv,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    rtrim,
    struct,
    when,
    xxhash64,
)

from shelfscope.functions.arrays import expand_struct
from shelfscope.functions.numbers import null_to_zero
from shelfscope.functions.text import null_if_marker
from shelfscope.operators.joins import broadcast_if_small
from shelfscope.operators.sequences import ordered_groups
from shelfscope.sources.byte_ranges import (
    INSIDE,
    OUTSIDE,
    group_batches_by_range,
    read_lines,
    concat_fragments,
    select_parse_state,
)
from shelfscope.sources.layouts import (
    MOST_LAYOUTS,
    Conform,
    check_layout_count,
    union_layouts,
)
from shelfscope.sources.listing_exports import UNCLOSED_QUOTE_PATTERN
from shelfscope.storage import filesystem
from shelfscope.storage.scratch import materialize, materialize_text
from shelfscope.storage.sinks import CSV_DIALECT

# Running count of records started in the range, and whether the fragment starts and ends outside quotes.
_PARSE_STATE_SCHEMA = "struct<records: bigint, opens: boolean, closes: boolean>"
_FRAGMENT_SCHEMA = f"file string, range_start bigint, place bigint, text string, {OUTSIDE} {_PARSE_STATE_SCHEMA}, {INSIDE} {_PARSE_STATE_SCHEMA}"
_SNIFF_BYTES = 2**16
_QUOTED_CELL = re.compile(rb'(?<![^,\r\n])"(?:[^"]++|"")*+"?')


def csv_scan(
    spark: SparkSession,
    path: str,
    conform: Conform = lambda df: df,
    files: Sequence[str] | None = None,
    rows_before: int = 0,
) -> DataFrame:
    """Read a CSV file or directory as strings, with missing-value markers as null and a ``row_id`` in file order.

    Files are grouped by header; each group is passed through ``conform`` and the
    results are unioned by name. An existing ``row_id`` is kept if all files have one.
    Blank lines are skipped, and records are padded or truncated to the header
    width. An unclosed quote raises an error. For an incremental read, pass the
    new ``files`` and the number of rows already read as ``rows_before``.
    """
    records_df, headers_df = _read_records_and_headers(spark, path, files)
    records_df = records_df.withColumn("row_id", col("row_id") + rows_before)
    layouts = sorted(
        headers_df.groupBy("text").agg(F.min("row_id")).take(MOST_LAYOUTS + 1),
        key=lambda row: row[::-1],
    )
    check_layout_count(len(layouts), path)
    if len(layouts) < 2:
        return conform(
            _parse_cells(records_df, _parse_header(layouts[0].text) if layouts else [])
        )
    if len({_has_row_id(_parse_header(header)) for header, _ in layouts}) > 1:
        raise ValueError(f"Only some of the files at {path} have a row_id")
    # Materialize records with their header hash so that each layout's scan can skip the other layouts' records.
    file_layouts_df = broadcast_if_small(
        headers_df.select("file_id", xxhash64("text").alias("layout"))
    )
    records_df = materialize_text(records_df.join(file_layouts_df, "file_id"))
    groups = [
        (
            records_df.filter(col("layout") == xxhash64(lit(header))),
            _parse_header(header),
        )
        for header, _ in layouts
    ]
    return union_layouts(
        [conform(_parse_cells(df, column_names)) for df, column_names in groups]
    )


def _read_records_and_headers(
    spark: SparkSession, path: str, files: Sequence[str] | None
) -> tuple[DataFrame, DataFrame]:
    """Return the data records and the header records, each with ``(file_id, row_id, text)``."""
    line_sep = _detect_line_ending(
        spark, files or filesystem.list_data_files(spark, path)
    )
    paths = list(map(filesystem.without_wildcards, files)) if files else [path]
    fragments_df = materialize_text(
        _pieces(read_lines(spark, paths, line_sep), line_sep)
    )
    ranges_df = materialize(_resolve_range_starts(fragments_df))
    if truncated_range := ranges_df.filter("is_cut_off").first():
        raise ValueError(f"A quote in {truncated_range.file} is never closed")

    range_starts_df = broadcast_if_small(
        ranges_df.withColumn("range_id", _range_id()).drop("file", "range_start")
    )
    resolved_df = fragments_df.withColumn("range_id", _range_id()).join(
        range_starts_df, "range_id"
    )
    parse_state = select_parse_state(col("starts_inside"))
    resolved_df = resolved_df.withColumns(
        {
            "file_id": xxhash64("file"),
            "row_id": col("row_shift") + parse_state.records,
            "is_header": col("records_before") + parse_state.records == 1,
        }
    )
    is_complete = parse_state.opens & parse_state.closes
    columns = ["file_id", "row_id", "is_header", "text"]
    complete_df = resolved_df.filter(is_complete & ~_is_blank())
    partials_by_record = resolved_df.filter(~is_complete).groupBy(*columns[:-1])
    reassembled_df = materialize(
        partials_by_record.agg(array_join(concat_fragments(), line_sep).alias("text"))
    )

    def union_reassembled(df: DataFrame) -> DataFrame:
        return (
            df.select(*columns)
            .union(reassembled_df)
            .withColumn("text", rtrim("text", lit("\r")))
        )

    # Unlike a filter on the resolved record number, this predicate can be pushed down to the scan.
    may_be_header = (col(OUTSIDE).records == 1) | (col(INSIDE).records == 1)
    return union_reassembled(complete_df).filter(~col("is_header")), union_reassembled(
        complete_df.filter(may_be_header)
    ).filter("is_header")


def _detect_line_ending(spark: SparkSession, files: Sequence[str]) -> str:
    """Return CR if the first file is plain text with CR-only line endings, otherwise LF."""
    head = b"".join(
        filesystem.read_first_bytes(spark, file, _SNIFF_BYTES) for file in files[:1]
    )
    unquoted = _QUOTED_CELL.sub(b"", head)
    return (
        "\r"
        if b"\r" in unquoted and b"\n" not in unquoted and b"\0" not in head
        else "\n"
    )


def _is_blank() -> Column:
    return btrim("text", lit(" \t\r")) == ""


def _range_id() -> Column:
    return xxhash64("file", "range_start")


def _pieces(lines_df: DataFrame, line_sep: str) -> DataFrame:
    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for range_batches in group_batches_by_range(batches):
            is_inside, record_counts = {OUTSIDE: False, INSIDE: True}, {
                OUTSIDE: 0,
                INSIDE: 0,
            }
            for batch in range_batches:
                *transitions, is_blank = (
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in (OUTSIDE, INSIDE, "blank")
                )
                outside_masks = {
                    initial_state: ~_quote_states(
                        is_inside[initial_state], *transitions
                    )
                    for initial_state in is_inside
                }
                is_boundary = outside_masks[OUTSIDE] | outside_masks[INSIDE]
                is_boundary[[0, -1]] = True
                boundaries = np.flatnonzero(is_boundary)
                fragments = batch.select(["file", "range_start", "place"]).take(
                    boundaries[:-1]
                )
                text = pc.binary_join(
                    pa.ListArray.from_arrays(
                        boundaries, batch["text"].cast(pa.string())
                    ),
                    line_sep,
                )
                fragments = fragments.append_column("text", text)
                for initial_state, is_outside in outside_masks.items():
                    record_numbers = record_counts[initial_state] + np.cumsum(
                        is_outside[:-1] & ~is_blank
                    )
                    parse_state = [
                        record_numbers[boundaries[:-1]],
                        is_outside[boundaries[:-1]],
                        is_outside[boundaries[1:]],
                    ]
                    parse_state = pa.StructArray.from_arrays(
                        parse_state, ["records", "opens", "closes"]
                    )
                    fragments = fragments.append_column(initial_state, parse_state)
                    is_inside[initial_state], record_counts[initial_state] = (
                        not is_outside[-1],
                        record_numbers[-1],
                    )
                yield fragments

    text = col("text")
    has_quotes = text.contains('"')
    transitions = {
        OUTSIDE: has_quotes & text.rlike(UNCLOSED_QUOTE_PATTERN),
        INSIDE: ~has_quotes | concat(lit('"'), text).rlike(UNCLOSED_QUOTE_PATTERN),
    }
    annotated_df = lines_df.withColumns(
        transitions | {"blank": _is_blank(), "place": monotonically_increasing_id()}
    )
    return annotated_df.mapInArrow(merge_lines, _FRAGMENT_SCHEMA)


def _quote_states(
    starts_inside: bool, after_outside: np.ndarray, after_inside: np.ndarray
) -> np.ndarray:
    """Return whether a quote is open before each line and after the last, given each line's state transitions."""
    reset_states = np.append(starts_inside, after_outside)
    is_reset = np.append(True, after_outside == after_inside)
    toggle_parity = np.logical_xor.accumulate(
        np.append(False, after_outside & ~after_inside)
    )
    last_reset_index = np.maximum.accumulate(np.arange(len(reset_states)) * is_reset)
    return (reset_states ^ toggle_parity)[last_reset_index] ^ toggle_parity


def _resolve_range_starts(fragments_df: DataFrame) -> DataFrame:
    """Compute each range's ``starts_inside`` state, ``records_before`` in its file, and ``row_shift`` ID offset."""
    end_states_df = fragments_df.groupBy("file", "range_start").agg(
        max_by(struct(OUTSIDE, INSIDE), "place").alias("end")
    )
    file_window = Window.partitionBy("file").orderBy("range_start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    # Same prefix scan as _quote_states, applied to ranges instead of lines.
    after_outside = ~col(OUTSIDE).closes
    after_inside = ~col(INSIDE).closes
    toggle_parity = (
        count_if(after_outside & ~after_inside).over(preceding_window) % 2 == 1
    )
    ranges_df = end_states_df.select("file", "range_start", "end.*").withColumn(
        "flipped", toggle_parity
    )
    reset_state = when(after_outside == after_inside, after_outside != col("flipped"))
    last_reset_state = coalesce(
        last(reset_state, ignorenulls=True).over(preceding_window), lit(False)
    )
    ranges_df = ranges_df.withColumn(
        "starts_inside", last_reset_state != col("flipped")
    )

    parse_state = select_parse_state(col("starts_inside"))
    records_before = null_to_zero(F.sum(parse_state.records).over(preceding_window))
    ranges_df = ranges_df.select(
        "file",
        "range_start",
        "starts_inside",
        records_before.alias("records_before"),
        parse_state.records.alias("records"),
        (lead("range_start").over(file_window).isNull() & ~parse_state.closes).alias(
            "is_cut_off"
        ),
    )
    data_row_count = col("records") - (
        (col("records_before") == 0) & (col("records") > 0)
    ).cast("int")
    cumulative_df = (
        ordered_groups(materialize(ranges_df), [], ["file", "range_start"])
        .with_running_totals(last_id=data_row_count)
        .rows()
    )
    return cumulative_df.withColumn("row_shift", col("last_id") - col("records")).drop(
        "last_id", "records"
    )


def _parse_header(header: str) -> list[str]:
    return [
        name or f"_c{index}"
        for index, name in enumerate(next(csv.reader(io.StringIO(header, newline=""))))
    ]


def _has_row_id(column_names: list[str]) -> bool:
    return "row_id" in map(str.lower, column_names)


def _parse_cells(records_df: DataFrame, column_names: list[str]) -> DataFrame:
    if not column_names:
        return records_df.select("row_id")
    temp_names = [f"cell_{index}" for index in range(len(column_names))]
    parsed = from_csv(
        "text",
        ", ".join(f"{temp_name} string" for temp_name in temp_names),
        CSV_DIALECT | {"header": False},
    )
    cells = [
        null_if_marker(temp_name).alias(name)
        for temp_name, name in zip(temp_names, column_names)
    ]
    return records_df.select("row_id", expand_struct(parsed)).select(
        *cells, *([] if _has_row_id(column_names) else ["row_id"])
    )
