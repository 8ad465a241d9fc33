"""Parse listing CSV exports whose headers vary by file.

Spark's CSV reader applies one header to all files, so each file is instead loaded
as a single row and split with regular expressions. This needs no Python UDFs or shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    col,
    concat,
    get,
    lit,
    lower,
    map_from_entries,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfscope.fields import LISTING_COLUMN_ALIASES
from shelfscope.functions.arrays import (
    expand_struct,
    find_header_index,
    distinct_header_indices,
    evaluate_once,
)
from shelfscope.functions.numbers import null_to_zero
from shelfscope.functions.text import null_if_marker

# Possessive quantifiers prevent backtracking, which keeps matching linear and avoids stack overflows.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}(?:"|\z))?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"
UNCLOSED_QUOTE_PATTERN = rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def parse_listing_exports(
    files_df: DataFrame,
    columns: Sequence[str] = tuple(LISTING_COLUMN_ALIASES),
    repeats_are_extra: bool = False,
) -> DataFrame:
    """Return one row per record with ``record_no``, the listing ``columns`` as strings, and an ``extras`` map.

    ``extras`` holds the unmapped cells keyed by lowercase header; for duplicate headers, only the leftmost is used.
    With ``repeats_are_extra``, the second occurrence of a header becomes an extra if the first maps to a column.
    ``problem`` is null for valid records. It holds the error for a record with more cells
    than headers, or for a file with no readable records, which produces a single row.
    """
    text = regexp_replace("content", _BYTE_ORDER_MARK, "")
    records = array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 1), "")
    split_df = files_df.select(
        "file_id",
        "file_name",
        expand_struct(evaluate_once(records, _split_header_and_body)),
    )

    column_indices = {
        name: find_header_index(col("header"), LISTING_COLUMN_ALIASES[name])
        for name in columns
    }
    column_indices["app"] = null_to_zero(column_indices["app"])
    indexed_df = split_df.withColumns(
        {
            "at": struct(
                *[index.alias(name) for name, index in column_indices.items()]
            ),
            "width": size("header"),
        }
    )
    mapped_indices = array("at.*")
    if repeats_are_extra:
        unmapped_headers = transform(
            "header",
            lambda name, index: when(array_position(mapped_indices, index) == 0, name),
        )
        indexed_df = indexed_df.withColumn("header", unmapped_headers)
    indexed_df = indexed_df.withColumn(
        "extra_at", array_except(distinct_header_indices(col("header")), mapped_indices)
    )
    records_df = indexed_df.select(
        "*", posexplode_outer("body").alias("index", "record")
    )
    records_df = records_df.withColumn("cells", _split_cells("record"))

    def build_extra_entry(index: Column) -> Column:
        return struct(get("header", index), null_if_marker(get("cells", index)))

    has_too_many_cells = size("cells") > col("width")
    return records_df.select(
        "file_id",
        "file_name",
        (col("index") + 1).alias("record_no"),
        *[
            null_if_marker(get("cells", col("at")[name])).alias(name)
            for name in columns
        ],
        map_from_entries(transform("extra_at", build_extra_entry)).alias("extras"),
        when(has_too_many_cells, "more cells than headers")
        .otherwise(col("problem"))
        .alias("problem"),
        when(has_too_many_cells, col("record")).alias("raw_record"),
    )


def _split_header_and_body(records: Column) -> Column:
    last_record = try_element_at(records, lit(-1))
    parse_error = (
        when(last_record.isNull(), "no readable content")
        .when(last_record.rlike(UNCLOSED_QUOTE_PATTERN), "unclosed quote")
        .when(size(records) == 1, "no records below the header")
    )
    return struct(
        parse_error.alias("problem"),
        transform(_split_cells(get(records, 0)), lambda header: lower(header)).alias(
            "header"
        ),
        when(parse_error.isNull(), F.slice(records, 2, size(records))).alias("body"),
    )


def _split_cells(record: Column | str) -> Column:
    raw_cells = regexp_extract_all(
        concat(lit(","), record), lit(f",({_CELL_PATTERN})"), 1
    )
    return transform(
        raw_cells,
        lambda cell: when(cell.startswith('"'), _unquote(cell)).otherwise(cell),
    )


def _unquote(cell: Column) -> Column:
    quoted_text = regexp_extract(cell, rf'\A"({_QUOTED_TEXT_PATTERN})', 1)
    trailing_text = regexp_replace(cell, rf'\A"{_QUOTED_TEXT_PATTERN}"?', "")
    return concat(replace(quoted_text, lit('""'), lit('"')), trailing_text)
