"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

The k-NN graph of a bounded sample is split into balanced partitions, and a small
classifier is trained to predict them (see ``routing``). If that yields too few
partitions for the table, each is split again by a task with its own sample.
The classifiers assign every row to one partition and route each query to all
partitions above a probability threshold, where distances are computed exactly.
The threshold is calibrated, and its recall measured, against brute-force search.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc,
    broadcast,
    col,
    exists,
    explode,
    get,
    lit,
    pmod,
    xxhash64,
)

from shelfscope.functions.arrays import array_literal
from shelfscope.llm.ragged import lengths_to_bounds, from_lists
from shelfscope.llm.routing import Router, RouterTree, balanced_partition, train_router
from shelfscope.llm.tiles import (
    TILE_ROWS,
    top_k_matches,
    filter_finite_vectors,
    count_rows_per_partition,
    search_in_tiles,
)
from shelfscope.operators.ranking import top_per_group
from shelfscope.storage.scratch import materialize

log = logging.getLogger(__name__)

_GRAPH_DEGREE = 10
_MIN_SAMPLES_PER_PARTITION = 16
# The classifiers are shipped to every task, so cap their total number of weights.
_MAX_ROUTER_WEIGHTS = 2**24
# Maximum number of distances or probabilities that a task holds in memory at once.
_MAX_CELLS_PER_BATCH = 2**20
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class PartitionIndex:
    """A search index over all valid rows, partitioned by ``part``. Created by ``build_index``.

    A query probes the partitions whose log-probability is at least the threshold ``bar``.
    ``probes`` (mean partitions probed) and ``recall`` (fraction of the ``k`` true
    neighbours found) are measured on trial queries held out from calibration.
    """

    rows: DataFrame
    router: RouterTree
    sizes: np.ndarray
    k: int
    bar: float = -math.inf
    probes: float = 1.0
    recall: float = 1.0

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` approximate nearest neighbours.

        ``score`` is the exact distance, and ties go to the smaller id. A query never matches
        the row with its own id, and probes extra partitions if it would have too few candidates.
        """

        def select_partitions(vectors: np.ndarray) -> pa.Array:
            probe_mask = _compute_probe_mask(
                router.log_chances(vectors), sizes, threshold, k
            )
            return pa.ListArray.from_arrays(
                lengths_to_bounds(probe_mask.sum(axis=1)),
                probe_mask.nonzero()[1].astype(np.int32),
            )

        router = self.router
        sizes = self.sizes
        threshold = self.bar
        k = self.k
        partition_ids = _apply_routing_udf(
            select_partitions, "array<int>", len(router.top.centre), len(sizes)
        )
        routed_df = materialize(
            filter_nonzero_vectors(queries).withColumn("parts", partition_ids)
        )
        probes_df = routed_df.select(
            "vec_id", "embedding", explode("parts").alias("part")
        )
        # Duplicate vectors all land in one partition, so split skewed partitions into normal-sized tiles.
        tile_rows = min(TILE_ROWS, 2 * int(sizes.mean()) + 1)
        matches_df = search_in_tiles(
            probes_df,
            self.rows,
            partial(_nearest_in_tile, k=k),
            _MATCHES_SCHEMA,
            tile_rows,
        )
        return top_k_matches(matches_df, asc("score"), k)


def filter_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the rows that pass ``filter_finite_vectors`` and have at least one non-zero component."""
    return filter_finite_vectors(
        embeddings.filter(exists("embedding", lambda component: component != 0))
    )


def exact_neighbours(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """Run a brute-force k-NN search. Both inputs must be materialized results of ``filter_nonzero_vectors``."""
    queries_df, corpus_df = (
        df.select("vec_id", "embedding", lit(0).alias("part")) for df in (queries, rows)
    )
    return top_k_matches(
        search_in_tiles(
            queries_df, corpus_df, partial(_nearest_in_tile, k=k), _MATCHES_SCHEMA
        ),
        asc("score"),
        k,
    )


def build_index(
    embeddings: DataFrame,
    k: int = 10,
    *,
    recall: float = 0.97,
    sample_rows: int = 16_384,
    trial_queries: int = 256,
    seed: int = 0,
) -> PartitionIndex:
    """Build an index over the valid rows of ``(vec_id, embedding)`` for ``k``-nearest-neighbour search.

    The partition count is roughly the square root of the row count. Each classifier
    is trained on at most ``sample_rows`` rows. Up to ``trial_queries`` rows are searched
    against all others to calibrate the probe threshold to the target ``recall``, and as
    many again are held out to validate it. All sampling is by a hash of the id.
    Vectors that are null or zero, or have a null or non-finite component, are dropped; shorter
    ones are zero-padded. Rows are deduplicated by id, and an empty input yields no matches.
    """
    vectors = materialize(filter_nonzero_vectors(embeddings))
    row_count, dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if row_count < 2:
        router = RouterTree(Router.undivided(1), [Router.undivided(1)])
        return PartitionIndex(
            vectors.withColumn("part", lit(0)), router, np.array([row_count]), k
        )

    target_partitions = min(math.isqrt(row_count), _MAX_ROUTER_WEIGHTS // dim)
    max_fanout = sample_rows // _MIN_SAMPLES_PER_PARTITION
    num_regions = max(
        1, min(target_partitions, max_fanout, row_count // _MIN_SAMPLES_PER_PARTITION)
    )
    sample_df = _sample_vectors(vectors, sample_rows, seed)
    edges_df = exact_neighbours(sample_df, sample_df, _GRAPH_DEGREE)
    top_router = _fit_graph_router(
        sample_df.toArrow(), edges_df.toArrow(), dim, num_regions, seed
    )
    router = RouterTree(top_router, [Router.undivided(dim)] * num_regions)
    rows, sizes = _assign_partitions(vectors, router)
    if target_partitions >= 2 * max_fanout:
        subpartition_counts = (
            np.ceil(sizes * target_partitions / row_count)
            .astype(int)
            .clip(max=max_fanout)
        )
        router = RouterTree(
            top_router, _train_subrouters(rows, subpartition_counts, dim, seed)
        )
        rows, sizes = _assign_partitions(vectors, router)

    index = _calibrate_probe_threshold(
        PartitionIndex(rows, router, sizes, k),
        _sample_vectors(vectors, 2 * trial_queries, seed + 1),
        recall,
    )
    log.info(
        "Probing %.1f of %d partitions gives a recall of %.3f",
        index.probes,
        len(sizes),
        index.recall,
    )
    return index


def _uniform_hash(seed: int) -> Column:
    return pmod(xxhash64(lit(seed), "vec_id"), 2**52) / 2**52


def _sample_vectors(vectors: DataFrame, size: int, seed: int) -> DataFrame:
    sample_key = _uniform_hash(seed)
    # Pre-filter so that each task does not have to send its own top ``size`` rows.
    candidates_df = vectors.filter(sample_key < (2 * size + 100) / vectors.count())
    return materialize(candidates_df.orderBy(sample_key, "vec_id").limit(size))


def _fit_graph_router(
    nodes: pa.Table, edges: pa.Table, dim: int, num_partitions: int, seed: int
) -> Router:
    nodes = nodes.sort_by("vec_id")
    neighbour_ids = edges.sort_by(
        [(name, "ascending") for name in ("query_id", "score", "vec_id")]
    )["vec_id"].to_numpy()
    neighbours = np.searchsorted(nodes["vec_id"].to_numpy(), neighbour_ids).reshape(
        nodes.num_rows, -1
    )
    points = _to_matrix(nodes["embedding"], dim)
    return train_router(
        points,
        neighbours,
        balanced_partition(points, neighbours, num_partitions, seed),
        num_partitions,
        seed,
    )


def _assign_partitions(
    vectors: DataFrame, router: RouterTree
) -> tuple[DataFrame, np.ndarray]:
    """Return the vectors with a ``part`` column added, and the row count of each partition."""
    partition_id = _apply_routing_udf(
        lambda batch: pa.array(router.home(batch), pa.int32()),
        "int",
        *router.top.weights.shape,
    )
    rows = materialize(vectors.withColumn("part", partition_id))
    counts = count_rows_per_partition(rows)
    return rows, np.array([counts.get(part, 0) for part in range(router.bounds[-1])])


def _train_subrouters(
    rows: DataFrame, subpartition_counts: np.ndarray, dim: int, seed: int
) -> list[Router]:
    """Train one router per ``part`` that splits it into about ``subpartition_counts[part]`` subpartitions."""

    def fit_subrouter(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
        num_partitions, router = (
            nodes.num_rows // _MIN_SAMPLES_PER_PARTITION,
            Router.undivided(dim),
        )
        if num_partitions > 1:
            router = _fit_graph_router(
                nodes,
                _nearest_in_tile(nodes, nodes, _GRAPH_DEGREE),
                dim,
                num_partitions,
                seed,
            )
        return pa.table(
            {"part": pa.array(key)}
            | {name: [value.ravel()] for name, value in vars(router).items()}
        )

    sample_sizes = (subpartition_counts * _MIN_SAMPLES_PER_PARTITION).tolist()
    ranked_df = top_per_group(
        rows, ["part"], [_uniform_hash(seed), "vec_id"], max(sample_sizes), "place"
    )
    samples = ranked_df.filter(
        col("place") <= get(array_literal(sample_sizes, "int"), "part")
    ).groupBy("part")
    params_df = samples.applyInArrow(
        fit_subrouter,
        "part int, centre array<double>, weights array<double>, bias array<double>",
    )
    routers = [Router.undivided(dim)] * len(subpartition_counts)
    params_table = params_df.toArrow()
    for part, *arrays in zip(*params_table.columns):
        centre, weights, bias = (array.values.to_numpy() for array in arrays)
        routers[part.as_py()] = Router(centre, weights.reshape(dim, -1), bias)
    return routers


def _calibrate_probe_threshold(
    index: PartitionIndex, trial_df: DataFrame, target_recall: float
) -> PartitionIndex:
    """Return the index with its threshold calibrated on half of the trial queries and evaluated on the rest."""
    ground_truth_df = exact_neighbours(trial_df, index.rows, index.k)
    true_neighbours = (
        index.rows.select("vec_id", "part")
        .join(broadcast(ground_truth_df), "vec_id")
        .toArrow()
    )
    queries = trial_df.toArrow().sort_by("vec_id")
    log_probs = index.router.log_chances(
        _to_matrix(queries["embedding"], len(index.router.top.centre))
    )
    query_indices = np.searchsorted(
        queries["vec_id"].to_numpy(), true_neighbours["query_id"].to_numpy()
    )
    partition_ids = true_neighbours["part"].to_numpy()
    is_calibration = query_indices % 2 == 0
    threshold = float(
        np.quantile(
            log_probs[query_indices, partition_ids][is_calibration],
            1 - target_recall,
            method="lower",
        )
    )
    probe_mask = _compute_probe_mask(log_probs, index.sizes, threshold, index.k)
    probe_counts = probe_mask[1::2].sum(axis=1)
    is_found = probe_mask[query_indices, partition_ids][~is_calibration]
    return replace(
        index,
        bar=threshold,
        probes=float(probe_counts.mean()),
        recall=float(is_found.mean()),
    )


def _compute_probe_mask(
    log_probs: np.ndarray, sizes: np.ndarray, threshold: float, k: int
) -> np.ndarray:
    """Flag, per query, the non-empty partitions that meet the threshold or are needed to exceed ``k`` candidates."""
    ranked = np.argsort(-log_probs, axis=1)
    cutoff_rank = np.minimum(
        (np.cumsum(sizes[ranked], axis=1) <= k).sum(axis=1, keepdims=True),
        len(sizes) - 1,
    )
    cutoff_log_prob = np.take_along_axis(
        log_probs, np.take_along_axis(ranked, cutoff_rank, axis=1), axis=1
    )
    return (log_probs >= np.minimum(threshold, cutoff_log_prob)) & (sizes > 0)


def _apply_routing_udf(
    route_fn: Callable[[np.ndarray], pa.Array],
    result_type: str,
    dim: int,
    num_partitions: int,
) -> Column:
    """Apply ``route_fn``, which scores ``num_partitions`` partitions per vector, to ``embedding`` in bounded batches."""

    @arrow_udf(result_type)
    def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_size = max(1, _MAX_CELLS_PER_BATCH // max(dim, num_partitions))
        for vectors in batches:
            for start in range(0, len(vectors), batch_size):
                yield route_fn(_to_matrix(vectors[start : start + batch_size], dim))

    return route("embedding")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``dim``."""
    components = from_lists(vectors)
    mask = np.arange(components.lengths.max(initial=dim)) < components.lengths[:, None]
    matrix = np.zeros(mask.shape)
    matrix[mask] = components.values
    return matrix[:, :dim]


def _nearest_in_tile(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    dim = max(from_lists(table["embedding"]).lengths.max() for table in (queries, rows))
    query_vectors = _to_matrix(queries["embedding"], dim)
    points = _to_matrix(rows["embedding"], dim)
    query_ids = queries["vec_id"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    neighbour_ids, distances = [], []
    for query_id, query, candidates in zip(
        query_ids, query_vectors, _shortlist_candidates(query_vectors, points, k + 1)
    ):
        candidates = candidates[ids[candidates] != query_id]
        exact_distances = np.sqrt(((points[candidates] - query) ** 2).sum(axis=1))
        top_k = np.lexsort((ids[candidates], exact_distances))[:k]
        neighbour_ids.append(ids[candidates[top_k]])
        distances.append(exact_distances[top_k])
    repeated_query_ids = np.repeat(query_ids, list(map(len, neighbour_ids)))
    return pa.table(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(distances),
        }
    )


def _shortlist_candidates(
    query_vectors: np.ndarray, points: np.ndarray, count: int
) -> Iterator[np.ndarray]:
    """Yield candidate indices per query that include its ``count`` nearest points despite matmul rounding error."""
    squared_norms = (points**2).sum(axis=1)
    kth = min(count, len(points)) - 1
    batch_size = max(1, _MAX_CELLS_PER_BATCH // len(points))
    for batch in np.split(
        query_vectors, range(batch_size, len(query_vectors), batch_size)
    ):
        approx_scores = squared_norms - 2 * batch @ points.T
        tolerance = 1e-10 * (squared_norms.max() + (batch**2).sum(axis=1))
        yield from map(
            np.flatnonzero,
            approx_scores
            <= (np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance)[:, None],
        )
