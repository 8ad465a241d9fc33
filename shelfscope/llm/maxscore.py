"""Exact top-k inner product search over an inverted index, with MaxScore pruning.

Each shard is indexed once, in segments ordered by descending vector norm, and
the queries are streamed against it. A segment's maximum and minimum weight per
term, and its maximum norm, bound each query term's contribution to any score.
Once k scores are known, the terms whose bounds sum to less than the k-th are
non-essential: no row can enter the top k on them alone. Only the essential
posting lists are traversed; the others are probed, highest bound first, for the
remaining candidates. Each segment raises the threshold for the next, and the
per-shard results are merged (Turtle and Flood, "Query evaluation: strategies and
optimizations", 1995).
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    map_values,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from shelfscope.llm.ragged import from_lists
from shelfscope.llm.tiles import TILE_ROWS, top_k_matches

# If a query's absolute weight products sum to less than this, no score or bound can overflow int64.
_MAX_SAFE_SUM = 2.0**62
_UPPER_BOUND_FACTOR = 1 + 1e-9
# Segment boundaries as fractions of a shard. Only the first segment is scored without a threshold.
_SEGMENT_END_FRACTIONS = (1 / 64, 1 / 8, 1 / 2)


def quantized_terms(embedding: str, scale: int = 256) -> Column:
    """Quantize a dense vector to a map from dimension to ``floor(scale * component)``, dropping zeros."""
    entries = transform(
        embedding,
        lambda x, dim: struct(dim.cast("bigint"), floor(x.cast("double") * scale)),
    )
    return map_filter(map_from_entries(entries), lambda _, weight: weight != 0)


def top_inner_products(
    queries: DataFrame, rows: DataFrame, k: int, *, shard_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each query's top ``k`` matches as ``(query_id, rank, vec_id, score)``.

    Both inputs need a unique ``vec_id`` and ``terms``, a map from term ids to
    signed integer weights; ``rows`` is scanned twice. Every row except the one with
    the query's id is a candidate, and rows with no shared term score 0. Ties go to
    the smaller ``vec_id``. Rows with a null id or map are ignored, and null weights
    count as 0. Scores are exact for any weights, but are clamped to the int64 range.
    """

    def to_sparse_vectors(df: DataFrame) -> DataFrame:
        weights = transform(
            map_values("terms"), lambda weight: coalesce(weight.cast("bigint"), lit(0))
        )
        return df.dropna(subset=["vec_id", "terms"]).select(
            col("vec_id").cast("bigint"),
            map_keys("terms").cast("array<bigint>").alias("terms"),
            weights.alias("weights"),
        )

    num_shards = max(1, math.ceil(to_sparse_vectors(rows).count() / shard_rows))
    index_df = to_sparse_vectors(rows).withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")
    )
    query_df = to_sparse_vectors(queries).withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    combined_df = index_df.withColumn("is_query", lit(0)).union(
        query_df.withColumn("is_query", lit(1))
    )
    sorted_df = combined_df.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "is_query"
    )
    matches_df = sorted_df.mapInArrow(
        partial(_search_shards, k=k), "query_id bigint, vec_id bigint, score bigint"
    )
    return top_k_matches(matches_df, desc("score"), k)


class IndexSegment:
    """Inverted index over a subset of rows. Each posting list holds ascending row indices and their weights."""

    def __init__(self, rows: pa.Table):
        terms = from_lists(rows["terms"])
        weights = from_lists(rows["weights"])
        term_order = np.argsort(terms.values, kind="stable")
        self.ids = rows["vec_id"].to_numpy()
        self._rows = np.repeat(np.arange(len(self.ids)), terms.lengths)[term_order]
        self._weights = weights.values[term_order]
        self._terms, starts = np.unique(terms.values[term_order], return_index=True)
        self._bounds = np.append(starts, len(term_order))
        self._highest = np.maximum.reduceat(self._weights, starts)
        self._lowest = np.minimum.reduceat(self._weights, starts)
        self._longest = _row_norms(rows).max()
        # Posting lists that cover most rows are also stored densely, so probing them needs no binary search.
        self._by_row: dict[int, np.ndarray] = {}
        for list_id in np.flatnonzero(
            2 * np.diff(self._bounds) > len(self.ids)
        ).tolist():
            self._traverse(
                list_id, 1, dense_weights := np.zeros(len(self.ids), np.int64)
            )
            self._by_row[list_id] = dense_weights

    def reaching(
        self, terms: np.ndarray, weights: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the rows that score at least ``threshold`` for a query."""
        _, list_ids, term_indices = np.intersect1d(
            self._terms, terms, assume_unique=True, return_indices=True
        )
        weights = self._widened(weights[term_indices], list_ids)
        bounds = np.maximum(
            0,
            np.maximum(
                weights * self._highest[list_ids], weights * self._lowest[list_ids]
            ),
        )
        bound_order = np.argsort(bounds)
        list_ids = list_ids[bound_order].tolist()
        weights = weights[bound_order]
        # cum_bounds[n] is an upper bound on the total contribution of the n terms with the lowest bounds.
        cum_bounds = np.concatenate([[0], np.cumsum(bounds[bound_order])])
        if weights.dtype != object:
            norm_bounds = (
                np.sqrt(np.cumsum(weights.astype(float) ** 2))
                * self._longest
                * _UPPER_BOUND_FACTOR
            )
            cum_bounds[1:] = np.minimum(
                cum_bounds[1:],
                np.ceil(norm_bounds.clip(max=_MAX_SAFE_SUM)).astype(np.int64),
            )
        num_non_essential = int(np.searchsorted(cum_bounds[1:], threshold))

        scores = np.zeros(len(self.ids), weights.dtype)
        for list_id, weight in zip(
            list_ids[num_non_essential:], weights[num_non_essential:]
        ):
            self._traverse(list_id, weight, scores)
        rows = np.flatnonzero(scores + cum_bounds[num_non_essential] >= threshold)
        scores = scores[rows]
        for i in reversed(range(num_non_essential)):
            if not len(rows):
                break
            scores += weights[i] * self._probe(list_ids[i], rows).astype(
                scores.dtype, copy=False
            )
            is_competitive = scores + cum_bounds[i] >= threshold
            rows = rows[is_competitive]
            scores = scores[is_competitive]
        return self.ids[rows], scores

    def _widened(self, weights: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Return the query weights for these lists, as arbitrary-precision integers if int64 could overflow."""
        max_abs = np.maximum(
            self._highest[list_ids], -self._lowest[list_ids].astype(float)
        )
        return (
            weights
            if np.abs(weights.astype(float)) @ max_abs < _MAX_SAFE_SUM
            else weights.astype(object)
        )

    def _traverse(self, list_id: int, weight: int, scores: np.ndarray) -> None:
        if list_id in self._by_row:
            scores += weight * self._by_row[list_id].astype(scores.dtype, copy=False)
        else:
            span = slice(*self._bounds[list_id : list_id + 2])
            np.add.at(
                scores,
                self._rows[span],
                weight * self._weights[span].astype(scores.dtype, copy=False),
            )

    def _probe(self, list_id: int, rows: np.ndarray) -> np.ndarray:
        if list_id in self._by_row:
            return self._by_row[list_id][rows]
        start, end = self._bounds[list_id : list_id + 2]
        positions = start + np.searchsorted(self._rows[start : end - 1], rows)
        return self._weights[positions] * (self._rows[positions] == rows)


def _row_norms(rows: pa.Table) -> np.ndarray:
    weights = from_lists(rows["weights"])
    return np.sqrt(weights._replace(values=weights.values.astype(float) ** 2).sums())


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Index and search each shard. A shard's rows must precede its queries in ``batches``."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(
            np.diff(batch["shard"].to_numpy()) | np.diff(batch["is_query"].to_numpy())
        )
        return (
            batch[start:end]
            for start, end in pairwise([0, *boundaries + 1, len(batch)])
        )

    parts, index = (
        part for batch in filter(len, batches) for part in split_batch(batch)
    ), {}
    for (shard, is_query), run in groupby(
        parts, lambda part: (part["shard"][0].as_py(), part["is_query"][0].as_py())
    ):
        if not is_query:
            index = {shard: _build_segments(pa.Table.from_batches(run), k)}
        elif shard in index:
            yield from (_search_segments(queries, index[shard], k) for queries in run)


def _build_segments(rows: pa.Table, k: int) -> list[IndexSegment]:
    rows = rows.take(np.argsort(-_row_norms(rows)))
    ends = {
        min(max(k + 1, int(len(rows) * fraction)), len(rows))
        for fraction in _SEGMENT_END_FRACTIONS
    }
    return [
        IndexSegment(rows[start:end])
        for start, end in pairwise(sorted({0, *ends, len(rows)}))
    ]


def _search_segments(
    queries: pa.RecordBatch, segments: list[IndexSegment], k: int
) -> pa.RecordBatch:
    query_ids = queries["vec_id"].to_numpy()
    query_rows = zip(
        query_ids,
        from_lists(queries["terms"]).rows(),
        from_lists(queries["weights"]).rows(),
    )
    ids, scores = zip(*[_top_k_for_query(segments, *query, k) for query in query_rows])
    repeated_ids = np.repeat(query_ids, list(map(len, ids)))
    return pa.record_batch(
        {
            "query_id": repeated_ids,
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )


def _top_k_for_query(
    segments: list[IndexSegment],
    query_id: int,
    terms: np.ndarray,
    weights: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    ids = scores = np.empty(0, np.int64)
    limits = np.iinfo(np.int64)
    for segment in segments:
        threshold = (
            int(scores[-1])
            if len(scores) == k and scores[-1] > limits.min
            else -math.inf
        )
        new_ids, new_scores = segment.reaching(terms, weights, threshold)
        new_scores = new_scores.clip(limits.min, limits.max).astype(np.int64)
        is_not_self = new_ids != query_id
        ids = np.append(ids, new_ids[is_not_self])
        scores = np.append(scores, new_scores[is_not_self])
        # Sort descending by bitwise complement, since negation overflows for the minimum int64.
        top_indices = np.lexsort((ids, ~scores))[:k]
        ids = ids[top_indices]
        scores = scores[top_indices]
    return ids, scores
