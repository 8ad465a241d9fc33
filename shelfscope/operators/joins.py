"""Join helpers for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfscope.functions.columns import ColumnOrName
from shelfscope.operators.partitions import task_count

MAX_BROADCAST_ROWS = 1_000_000
_MIN_ROWS_PER_SALT = 200


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    Triggers a count, so ``df`` should be materialized. Assumes fixed-width rows.
    """
    return broadcast(df) if df.count() <= max_rows else df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    matches: str,
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on ``key``, salting each hot key in proportion to its row count.

    ``matches`` names the ``lookup_df`` column that estimates how many rows of ``df``
    have each key, and ``spread_by`` is hashed to assign those rows a salt. Both only
    affect load balancing. A key is hot if it exceeds one task's share of all matches,
    so there are fewer hot keys to broadcast than there are tasks. ``lookup_df`` is
    read three times and should be materialized.
    """
    total_matches = lookup_df.agg(F.sum(matches)).scalar()
    rows_per_salt = greatest(
        total_matches / task_count(df.sparkSession), lit(_MIN_ROWS_PER_SALT)
    )
    salt_counts_df = lookup_df.select(
        key, ceil(col(matches) / rows_per_salt).alias("_pieces")
    )
    hot_keys_df = broadcast(
        salt_counts_df.filter(col("_pieces") > 1)
        .groupBy(key)
        .agg(F.max("_pieces").alias("_pieces"))
    )

    num_salts = coalesce("_pieces", lit(1))
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), num_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_pieces")
        .join(replicated_df.drop("_pieces"), [key, "_salt"], how)
        .drop("_salt")
    )
