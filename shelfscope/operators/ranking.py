"""Top-k, deduplication and row numbering that avoid shuffling a whole table or a skewed group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    get,
    monotonically_increasing_id,
    shiftright,
)

from shelfscope.functions.arrays import array_literal
from shelfscope.functions.columns import ColumnOrName, column
from shelfscope.storage.scratch import checkpoint

# monotonically_increasing_id stores the row position in this many low bits and the partition ID in the rest.
_POSITION_BITS = 33


def latest_first(time_col: str, tiebreak_col: str) -> list[Column]:
    """Return a sort order of ``time_col`` descending with nulls last, then ``tiebreak_col`` descending."""
    return [desc_nulls_last(time_col), desc(tiebreak_col)]


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task keeps only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark also applies this limit before the shuffle (for ``k`` up to its
    ``windowGroupLimitThreshold``, 1000 by default), so even a heavily skewed
    group shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, reducing within each task before the shuffle."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def deduplicate_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate on all columns except ``id_col``, keeping the row with the lowest ID."""
    dedup_cols = [column(name) for name in df.columns if name != id_col]
    return (
        df.groupBy(*dedup_cols)
        .agg(F.min(id_col).alias(id_col))
        .select(*map(column, df.columns))
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1, computed in parallel. ``order_by`` must not produce ties.

    Rows are sorted into range partitions and checkpointed to fix the partition
    boundaries. A row's number is its position in its partition plus the sizes of
    all preceding partitions; only those sizes are collected to the driver.

    Checkpoint floating-point sums before ordering by them. A sum recomputed after
    an executor is lost may differ in its last bit and move to another partition.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    position = col(output_col).bitwiseAND(2**_POSITION_BITS - 1)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    return sorted_df.withColumn(
        output_col, get(array_literal(list(offsets), "bigint"), partition_id) + position
    )
