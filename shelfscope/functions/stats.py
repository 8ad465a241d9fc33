"""Aggregate and scoring expressions shared by the category analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    least,
    lit,
    rint,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from shelfscope.functions.columns import ColumnOrName, column, reusable
from shelfscope.functions.numbers import nan_to_null, null_to_zero

# Confidence rises linearly from BASE at z = 0 to BASE + SPAN at |z| = Z_CAP.
CONFIDENCE_BASE = 0.5
CONFIDENCE_SPAN = 0.49
Z_CAP = 6.0


def total(value: ColumnOrName) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return null_to_zero(F.sum(column(value)))


def pooled_ratio(numerator: str, denominator: str) -> Column:
    """Aggregate function: return the ratio of sums over rows where both columns are non-null."""
    has_both = col(numerator).isNotNull() & col(denominator).isNotNull()
    return try_divide(
        F.sum(when(has_both, col(numerator))), F.sum(when(has_both, col(denominator)))
    )


def moments_struct(
    count: Column, mean: Column, variance: Column, min_value: Column, max_value: Column
) -> Column:
    """Build a ``(n, mean, std, low, high)`` struct that is exact when all values are equal.

    Merging partial aggregates leaves floating-point error in the standard deviation
    of a constant column, and dividing by that error would give an arbitrary z-score.
    """
    is_constant = min_value == max_value
    return struct(
        count.alias("n"),
        when(is_constant, min_value).otherwise(mean).alias("mean"),
        when(is_constant, 0.0).otherwise(sqrt(variance)).alias("std"),
        min_value.alias("low"),
        max_value.alias("high"),
    )


@reusable
def moments(value: ColumnOrName) -> Column:
    """Aggregate function: return the count, mean, population standard deviation, min and max of non-null values."""
    value = column(value).cast("double")
    return moments_struct(
        F.count(value), avg(value), var_pop(value), F.min(value), F.max(value)
    )


def z_confidence(z_score: ColumnOrName) -> Column:
    """Map a z-score to a confidence between 0.5 and 0.99. This is a heuristic, not a probability."""
    strength = (
        least(null_to_zero(F.abs(nan_to_null(column(z_score)))), lit(Z_CAP)) / Z_CAP
    )
    return rint((CONFIDENCE_BASE + strength * CONFIDENCE_SPAN) * 100) / 100


@reusable
def score(metric: str, noise: float) -> Column:
    """Score a metric's group ``moments`` against its ``baseline``, returning a ``(value, z, confidence)`` struct.

    The z-score is null if the baseline has fewer than two values or contains an infinite one.
    It is 0 if the baseline has zero variance or if its magnitude is below ``noise``.
    """
    group = col("moments")[metric]
    baseline = col("baseline")[metric]
    value = when(baseline["n"] > 1, group["mean"])
    z_score = nan_to_null(
        (value - baseline["mean"])
        / when(baseline["std"] > 0, baseline["std"]).otherwise(1.0)
    )
    if noise:
        z_score = when(F.abs(z_score) < noise, 0.0).otherwise(z_score)
    return struct(
        value.alias("value"),
        z_score.alias("z"),
        z_confidence(z_score).alias("confidence"),
    )
