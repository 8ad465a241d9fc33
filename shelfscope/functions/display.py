"""Expressions that format numbers for display.

All number formatting uses ``format_number``, which rounds the exact binary value
half to even (2.675 displays as 2.67). ``format_string`` and ``round`` do not.
"""

import string

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, concat_ws, format_number, lit

from shelfscope.functions.columns import ColumnOrName, column
from shelfscope.functions.numbers import null_to_zero, truncate_to_long

# Enough optional decimal places to represent the smallest double.
_FULL_PRECISION_PATTERN = "0.0" + "#" * 339


def _format_number(value: ColumnOrName, pattern: str) -> Column:
    return call_function("format_number", column(value), lit(pattern))


def format_fixed(value: ColumnOrName, decimals: int) -> Column:
    """Format a value with exactly ``decimals`` decimal places and no thousands separators."""
    return _format_number(value, "0." + "0" * decimals if decimals else "0")


def format_thousands(value: ColumnOrName) -> Column:
    """Format a value as an integer with comma thousands separators."""
    return format_number(column(value), 0)


def format_decimal(value: ColumnOrName) -> Column:
    """Format a value in its shortest form with at least one decimal place and no exponent ('10000000.0')."""
    return _format_number(value, _FULL_PRECISION_PATTERN)


def format_currency(value: ColumnOrName) -> Column:
    """Format a value as a dollar amount with two decimal places."""
    return concat(lit("$"), format_fixed(value, 2))


def percent(fraction: ColumnOrName) -> Column:
    """Format a fraction as a truncated percentage (0.57 gives '56%', since 0.57 * 100 < 57 in floating point)."""
    return concat(
        null_to_zero(truncate_to_long(column(fraction) * 100)).cast("string"), lit("%")
    )


def render_template(template: str, **values: ColumnOrName) -> Column:
    """Replace each ``{name}`` placeholder with its value verbatim; return null if any substituted value is null."""
    parts = []
    for literal_text, name, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal_text))
        if name is None:
            continue
        if name not in values:
            raise ValueError(
                f"The template asks for {{{name}}}; available: {sorted(values)}"
            )
        parts.append(column(values[name]).cast("string"))
    return concat(*parts)


def format_markdown_row(*cells: ColumnOrName) -> Column:
    """Format cells as a Markdown table row. Cells are not escaped."""
    cell_strings = [column(cell).cast("string") for cell in cells]
    return concat(lit("| "), concat_ws(" | ", *cell_strings), lit(" |"))
