"""Cogroup queries and candidate rows into bounded-size tiles, and merge the per-tile search results."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    forall,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelfscope.functions.arrays import array_literal
from shelfscope.operators.ranking import top_per_group

TILE_ROWS = 16_384
TILE_QUERIES = 2_048


def count_rows_per_partition(df: DataFrame) -> dict[int, int]:
    """Collect the row count of each ``part`` to the driver. The number of distinct parts must be bounded."""
    return dict(df.groupBy("part").count().collect())


def search_in_tiles(
    queries: DataFrame,
    rows: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int = TILE_ROWS,
    tile_queries: int = TILE_QUERIES,
) -> DataFrame:
    """Apply ``search_fn(queries, rows)`` per tile, covering each query-row pair within a ``part`` exactly once.

    Both inputs need ``vec_id`` and ``part``, a zero-based partition id. To bound
    tile size regardless of partition size, each side is split into blocks by a
    hash of the id, and a tile pairs one query block with one row block.
    """
    num_query_blocks = _block_counts(queries, tile_queries)
    num_row_blocks = _block_counts(rows, tile_rows)

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: Column,
        other_block_col: str,
        num_other_blocks: Column,
    ):
        blocked_df = df.withColumn(
            block_col, pmod(xxhash64("vec_id"), num_blocks).cast("int")
        )
        replicated_df = blocked_df.withColumn(
            other_block_col, explode(sequence(lit(0), num_other_blocks - 1))
        )
        return replicated_df.groupBy("part", "query_block", "row_block")

    def search_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return (
            search_fn(query_block, row_block)
            if query_block.num_rows and row_block.num_rows
            else pa.table({})
        )

    grouped_queries = group_by_tile(
        queries, "query_block", num_query_blocks, "row_block", num_row_blocks
    )
    grouped_rows = group_by_tile(
        rows, "row_block", num_row_blocks, "query_block", num_query_blocks
    )
    return grouped_queries.cogroup(grouped_rows).applyInArrow(search_tile, schema)


def top_k_matches(matches: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return each query's top ``k`` matches as ``(query_id, rank, vec_id, score)``, breaking ties by smallest id."""
    ranked_df = top_per_group(matches, ["query_id"], [order_by, "vec_id"], k, "rank")
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding)``, dropping null ids, null vectors and vectors with null or non-finite components.

    Valid vectors are deduplicated by id, keeping the lexicographically smallest.
    """
    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    valid_df = (
        embeddings.filter(is_finite)
        .select(col("vec_id").cast("bigint"), "embedding")
        .dropna(subset="vec_id")
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _block_counts(df: DataFrame, rows_per_block: int) -> Column:
    row_counts = count_rows_per_partition(df)
    block_counts = [
        math.ceil(row_counts.get(part, 1) / rows_per_block)
        for part in range(max(row_counts, default=0) + 1)
    ]
    return coalesce(get(array_literal(block_counts, "int"), "part"), lit(1))
