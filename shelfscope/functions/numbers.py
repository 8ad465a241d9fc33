"""Expressions that parse numbers from formatted strings. None of them raises, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    greatest,
    least,
    lit,
    nanvl,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    upper,
    when,
)

from shelfscope.functions.columns import ColumnOrName, column, reusable
from shelfscope.functions.text import strip

# Match decimal notation only: a plain cast would also accept '1d', '0x1p3', 'NaN' and 'inf'.
DECIMAL_PATTERN = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
# Fast path for typical values: cheaper to match and too short to overflow.
_PLAIN_DIGITS_PATTERN = r"\A[0-9.]{1,300}+\z"

MIN_RATING = 1.0
MAX_RATING = 5.0


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN, which Spark treats as greater than any number, with null."""
    return nanvl(value, lit(None).cast("double"))


@reusable
def number(text: ColumnOrName) -> Column:
    """Parse text as a finite double, or null if invalid (e.g. '3%', '1,200' or 'inf')."""
    text = column(text).cast("string")
    value = text.try_cast("double")
    return when(
        text.rlike(_PLAIN_DIGITS_PATTERN)
        | (text.rlike(DECIMAL_PATTERN) & (F.abs(value) < math.inf)),
        value,
    )


def null_to_zero(value: Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp a non-null value to the range from ``lower_bound`` to ``upper_bound``."""
    return greatest(least(value, lit(upper_bound)), lit(lower_bound))


def truncate_to_long(value: Column) -> Column:
    """Truncate a double toward zero as a bigint, returning null on overflow."""
    # The cast saturates 2**63 to the maximum bigint, which no other double maps to.
    return nullif(value.try_cast("bigint"), lit(2**63 - 1))


def strip_install_formatting(text: ColumnOrName) -> Column:
    """Remove commas and plus signs from an install count."""
    return replace(replace(column(text), lit(",")), lit("+"))


@reusable
def installs_digits(text: ColumnOrName) -> Column:
    """Parse an install count leniently from its first digit sequence, or null if there is none ('1.5M' gives 1)."""
    digits = regexp_extract(strip_install_formatting(text), "[0-9]+", 0)
    return digits.try_cast("bigint")


@reusable
def installs_strict(text: ColumnOrName) -> Column:
    """Parse the entire text as a truncated install count, defaulting to 0 ('1.5M' gives 0)."""
    return null_to_zero(truncate_to_long(number(strip_install_formatting(text))))


@reusable
def expand_count(text: ColumnOrName) -> Column:
    """Parse a count with an optional K or M suffix, defaulting to 0 ('1.5M' gives 1500000).

    The floating-point product is truncated, so '4.1M' gives 4099999.
    """
    text = strip(replace(upper(column(text)), lit(",")))
    multiplier = (
        when(text.endswith("M"), 1e6).when(text.endswith("K"), 1e3).otherwise(1.0)
    )
    return null_to_zero(
        truncate_to_long(number(regexp_replace(text, r"[MK]\z", "")) * multiplier)
    )


@reusable
def dollars(text: ColumnOrName) -> Column:
    """Parse an amount after removing dollar signs, or null if invalid ('$1,000' gives null)."""
    return number(replace(column(text), lit("$")))


@reusable
def size_mb(text: ColumnOrName) -> Column:
    """Convert a download size such as '31M' or '640k' to megabytes, or null for any other format."""
    text = column(text)
    megabytes = number(replace(text, lit("M")))
    kilobytes = number(replace(text, lit("k")))
    return when(text.contains("M"), megabytes).when(
        text.contains("k"), kilobytes / 1024
    )


def percent_to_fraction(text: ColumnOrName) -> Column:
    """Convert a percentage to a fraction ('3%' gives 0.03); parse text without a percent sign as a plain number."""
    text = column(text).cast("string")
    fraction = number(btrim(text, lit("%"))) / 100
    return when(text.contains("%"), fraction).otherwise(number(text))


def price_tier(price: ColumnOrName) -> Column:
    """Return 'Paid' for a positive price, otherwise 'Free'."""
    return when(column(price) > 0, "Paid").otherwise("Free")


def valid_rating_or_null(rating: ColumnOrName) -> Column:
    """Return the rating if it is between ``MIN_RATING`` and ``MAX_RATING``, otherwise null."""
    rating = column(rating)
    return when(rating.between(MIN_RATING, MAX_RATING), rating)


def capped_rating(rating: ColumnOrName, max_rating: float = MAX_RATING) -> Column:
    """Return the display rating: 0 if null, capped at ``max_rating``, with no lower bound."""
    return least(null_to_zero(column(rating)), lit(max_rating))
