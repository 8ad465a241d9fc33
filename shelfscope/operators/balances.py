"""Incremental sums that support exact retraction.

Adding and later subtracting a double leaves a rounding error, and a large
erroneous value would absorb the small values summed with it. To avoid this, each
value is stored as a decimal ledger entry scaled to its own order of magnitude. Decimal
addition is exact, so a retraction cancels the original entry exactly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log, nanvl, signum, when

from shelfscope.functions.numbers import clamp
from shelfscope.functions.stats import total

# Values are scaled by a power of 1000, so an amount has at most three integer digits.
_MAGNITUDE_BASE = 1000.0
_AMOUNT_TYPE = "decimal(38, 18)"
# Exponent range of a double in this base. Infinity is stored as an amount of +/-1 at _INFINITE_MAGNITUDE.
_MIN_MAGNITUDE = -102
_INFINITE_MAGNITUDE = 103


def to_ledger_entries(
    df: DataFrame, key: str, measures: Sequence[str], sign: int
) -> DataFrame:
    """Convert rows to ledger entries that add (``sign`` 1) or retract (``sign`` -1) their measures by key."""
    doubles = df.select(key, *[col(measure).cast("double") for measure in measures])
    values = doubles.unpivot(key, list(measures), "measure", "value").filter(
        col("value") != 0
    )
    magnitude = floor(
        clamp(log(_MAGNITUDE_BASE, F.abs("value")), _MIN_MAGNITUDE, _INFINITE_MAGNITUDE)
    )
    amount = (
        sign * nanvl(col("value") / F.pow(_MAGNITUDE_BASE, magnitude), signum("value"))
    ).cast(_AMOUNT_TYPE)
    return values.select(
        key, "measure", magnitude.alias("magnitude"), amount.alias("amount")
    )


def compact_entries(entries: DataFrame, key: str) -> DataFrame:
    """Sum entries by key, measure and magnitude, dropping those that net to zero."""
    compacted = entries.groupBy(key, "measure", "magnitude").agg(
        F.sum("amount").cast(_AMOUNT_TYPE).alias("amount")
    )
    return compacted.filter(col("amount") != 0)


def sum_measures_by_key(
    compacted: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Aggregate compacted entries to one row per key, with each measure's sum as a double."""
    value = col("amount").cast("double") * F.pow(_MAGNITUDE_BASE, "magnitude")
    return compacted.groupBy(key).agg(
        *[
            total(when(col("measure") == measure, value)).alias(measure)
            for measure in measures
        ]
    )
