"""Text cleaning expressions for whitespace, join keys, null markers and bullet lists."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    concat_ws,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

from shelfscope.functions.columns import ColumnOrName, column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Cell values treated as null in CSV files and workbooks.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Characters trimmed from both ends of a bullet, and the maximum number of bullets per model response.
BULLET_MARKS = "-* "
MAX_BULLETS = 9


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return btrim(column(text), lit(WHITE_SPACE))


def match_key(app_name: ColumnOrName) -> Column:
    """Normalize an app name into a cross-store join key by trimming it and lowercasing ASCII letters."""
    return translate(strip(app_name), string.ascii_uppercase, string.ascii_lowercase)


def null_if_marker(cell: ColumnOrName) -> Column:
    """Replace any value in ``NULL_MARKERS`` with null."""
    cell = column(cell)
    return when(~cell.isin(*NULL_MARKERS), cell)


def normalize_newlines(text: ColumnOrName) -> Column:
    """Convert CRLF and lone CR line endings to LF."""
    return regexp_replace(column(text), r"\r\n?", "\n")


def unquote(text: ColumnOrName) -> Column:
    """Remove one pair of double quotes if they enclose the whole text."""
    return regexp_replace(column(text), r'(?s)\A"(.*)"\z', "$1")


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-delimited words."""
    return regexp_count(column(text), lit(r"\P{IsWhite_Space}+"))


def words(*texts: ColumnOrName) -> Column:
    """Tokenize the texts into lowercase alphanumeric words, skipping null texts."""
    combined_text = lower(concat_ws(" ", *texts))
    return regexp_extract_all(combined_text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def bullets(response: ColumnOrName, limit: int = MAX_BULLETS) -> Column:
    """Return the first ``limit`` non-empty lines of a model response after trimming bullet markers."""
    lines = F.filter(split(column(response), "\n"), lambda line: strip(line) != "")
    trimmed_lines = transform(lines, lambda line: btrim(line, lit(BULLET_MARKS)))
    return F.slice(array_remove(trimmed_lines, ""), 1, limit)
