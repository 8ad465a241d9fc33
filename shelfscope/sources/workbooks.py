"""Read campaign workbooks. Python only extracts the cells; headers, aliases and types are resolved in Spark."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_max,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    map_filter,
    map_from_entries,
    nullif,
    posexplode,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscope.fields import (
    CAMPAIGN_MEASURES,
    CAMPAIGN_COLUMN_ALIASES,
    DERIVED_METRICS,
    REQUIRED_CAMPAIGN_COLUMNS,
    UNKNOWN_CATEGORY,
)
from shelfscope.functions.arrays import (
    find_header_index,
    distinct_header_indices,
    evaluate_once,
    explode_records,
)
from shelfscope.functions.text import null_if_marker, strip
from shelfscope.operators.conform import coerce_numeric
from shelfscope.sources.xlsx import READ_ERRORS, read_sheet

PREFERRED_SHEET = "Sheet1"

_FIRST_DATA_ROW = 2
_CHUNK_ROWS = 2_000
_CHUNK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "problem": pa.string(),
        "sheet_name": pa.string(),
        "headers": pa.list_(pa.string()),
        "first_row": pa.int32(),
        "rows": pa.list_(pa.list_(pa.string())),
    }
)


def workbook_scan(
    files_df: DataFrame, preferred_sheet: str = PREFERRED_SHEET
) -> DataFrame:
    """Parse each workbook's preferred sheet, falling back to the first, into row chunks for the functions below.

    Every file yields at least one chunk; an unreadable file has its ``problem`` set.
    ``at`` holds the index of each canonical column in the file's headers.
    """

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            for file in batch.to_pylist():
                for chunk in _iter_chunks(file, preferred_sheet):
                    buffer.append(chunk)
                    row_count += 1 + len(chunk["rows"])
                    if row_count >= _CHUNK_ROWS:
                        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
                        buffer, row_count = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)

    def find_column_indices(headers: Column) -> Column:
        return struct(
            *[
                find_header_index(headers, aliases).alias(name)
                for name, aliases in CAMPAIGN_COLUMN_ALIASES.items()
            ]
        )

    chunks_df = files_df.select("file_id", "file_name", "content").mapInArrow(
        parse_workbooks, from_arrow_schema(_CHUNK_SCHEMA)
    )
    return chunks_df.withColumn(
        "at",
        evaluate_once(
            transform("headers", lambda header: lower(strip(header))),
            find_column_indices,
        ),
    )


def _iter_chunks(file: dict, preferred_sheet: str) -> Iterator[dict]:
    file_metadata = {"file_id": file["file_id"], "file_name": file["file_name"]}
    try:
        sheet_name, (headers, *rows) = read_sheet(
            file["content"] or b"", preferred_sheet
        )
    except READ_ERRORS as error:
        yield file_metadata | {
            "problem": f"no valid workbook: {error!r}",
            "first_row": _FIRST_DATA_ROW,
            "rows": [],
        }
        return
    for start in range(0, max(len(rows), 1), _CHUNK_ROWS):
        chunk = {
            "first_row": _FIRST_DATA_ROW + start,
            "rows": rows[start : start + _CHUNK_ROWS],
        }
        yield file_metadata | {"sheet_name": sheet_name, "headers": headers} | chunk


def workbook_files(chunks_df: DataFrame) -> DataFrame:
    """Return one metadata row per file, without its data rows."""
    return chunks_df.where(col("first_row") == _FIRST_DATA_ROW).drop(
        "first_row", "rows"
    )


def with_extra_columns(chunks_df: DataFrame) -> DataFrame:
    """Add ``extra_at``, a map from header to index for the columns not mapped to a canonical column.

    Headers are stripped and lowercased, and a column without a header is named
    ``unnamed: N``. For duplicate headers, the leftmost is used. A column named after
    a derived metric is excluded because the computed metric replaces it.
    """
    column_count = array_max(
        transform(array_append("rows", col("headers")), lambda cells: array_size(cells))
    )

    def normalize_header(_: Column, index: Column) -> Column:
        header = nullif(lower(strip(get("headers", index))), lit(""))
        return coalesce(header, concat(lit("unnamed: "), index.cast("string")))

    def build_extra_column_map(headers: Column) -> Column:
        unmapped_indices = array_except(distinct_header_indices(headers), array("at.*"))
        index_by_header = map_from_entries(
            transform(unmapped_indices, lambda index: struct(headers[index], index))
        )
        return map_filter(index_by_header, lambda name, _: ~name.isin(*DERIVED_METRICS))

    return chunks_df.withColumn(
        "extra_at",
        evaluate_once(
            transform(array_repeat(lit(0), column_count), normalize_header),
            build_extra_column_map,
        ),
    )


def workbook_rows(chunks_df: DataFrame) -> DataFrame:
    """Return one typed row per sheet row, with ``file_id``, ``sheet_row`` and the 14 canonical columns.

    If ``with_extra_columns`` was applied, each row also has an ``extras`` map of raw cell text.
    """

    def get_cell_text(name: str) -> Column:
        index = col("at")[name]
        cell = get("cells", index)
        if name == "seo_category":
            return when(index.isNull(), UNKNOWN_CATEGORY).otherwise(
                null_if_marker(cell)
            )
        return cell if name in CAMPAIGN_MEASURES else null_if_marker(cell)

    rows_df = chunks_df.select("*", posexplode("rows").alias("index", "cells"))
    columns = [get_cell_text(name).alias(name) for name in CAMPAIGN_COLUMN_ALIASES]
    if "extra_at" in chunks_df.columns:
        columns.append(
            transform_values(
                "extra_at", lambda _, index: null_if_marker(get("cells", index))
            ).alias("extras")
        )
    sheet_row = (col("first_row") + col("index")).alias("sheet_row")
    return coerce_numeric(
        rows_df.select("file_id", sheet_row, *columns), CAMPAIGN_MEASURES
    )


def audit_headers(chunks_df: DataFrame) -> DataFrame:
    """Return one row per file and canonical column, with its source header and whether it is required but missing."""
    column_mappings = explode_records(
        {
            "column_name": lit(name),
            "source_header": get("headers", col("at")[name]),
            "is_required": lit(name in REQUIRED_CAMPAIGN_COLUMNS),
        }
        for name in CAMPAIGN_COLUMN_ALIASES
    )
    return (
        workbook_files(chunks_df)
        .select("*", column_mappings)
        .select(
            "file_id",
            "column_name",
            col("problem").isNull().alias("readable"),
            "sheet_name",
            "source_header",
            "is_required",
            (col("is_required") & col("source_header").isNull()).alias("is_missing"),
        )
    )


def workbook_problems(chunks_df: DataFrame) -> DataFrame:
    """Return the files that are unreadable or missing required columns, with the reason in ``problem``."""
    missing_columns = concat_ws(
        ", ",
        *[when(col("at")[name].isNull(), name) for name in REQUIRED_CAMPAIGN_COLUMNS],
    )
    problem = coalesce(
        "problem",
        when(
            missing_columns != "",
            concat(lit("required columns absent: "), missing_columns),
        ),
    )
    return (
        workbook_files(chunks_df)
        .select("file_id", "file_name", problem.alias("problem"))
        .dropna(subset="problem")
    )
