"""Tests for exact inner product search and approximate nearest neighbour search."""

import math
import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm import maxscore
from shelfscope.llm.jobs import nearest_neighbours
from shelfscope.llm.maxscore import IndexSegment, quantized_terms, top_inner_products
from shelfscope.llm.nearest import build_index
from shelfscope.llm.routing import balanced_partition
from shelfscope.llm.tiles import filter_finite_vectors
from tests.llm.helpers import embeddings, read_rows, table

SPIED_METHODS = ("__init__", "reaching", "_traverse")
INVALID_VECTOR_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan, 1.0]),
    (903, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def make_sparse_vector_table(spark, vectors):
    return table(
        spark,
        list(vectors.items()),
        vec_id="int64",
        terms=pa.map_(pa.int64(), pa.int64()),
    )


def inner_product(left, right):
    return min(
        max(
            sum(weight * right.get(term, 0) for term, weight in left.items()), -(2**63)
        ),
        2**63 - 1,
    )


@pytest.mark.parametrize(
    "weights, k",
    [
        (range(-3, 4), 5),
        (range(1, 200), 3),
        ([-1], 4),
        ([1, 2], 500),
        ([1 - 2**63, -(2**40), -3, 1, 2**31 + 1, 2**63 - 1], 5),
        ([-(2**40)], 110),
    ],
)
def test_inner_products_match_brute_force_across_shards(
    spark, small_batches, weights, k
):
    rng = random.Random(k)
    vectors = {
        vec_id: {
            int(rng.paretovariate(0.5)): rng.choice(weights)
            for _ in range(rng.randrange(12))
        }
        for vec_id in range(200)
    }
    vectors |= dict.fromkeys(range(200, 300), vectors[10])
    queries = {
        vec_id: {term: abs(weight) for term, weight in vectors[vec_id].items()}
        for vec_id in range(0, 300, 10)
    }
    queries |= {vec_id: vectors[vec_id] for vec_id in range(5, 300, 10)}

    expected = []
    for query_id, query in queries.items():
        scores = {
            vec_id: inner_product(terms, query) for vec_id, terms in vectors.items()
        }
        top_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    vectors_df = make_sparse_vector_table(spark, vectors | {999: None, None: {1: 9}})
    result_df = top_inner_products(
        make_sparse_vector_table(spark, queries), vectors_df, k, shard_rows=120
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_frequent_low_weight_term_is_probed_not_traversed(monkeypatch):
    terms = [[1]] * 98 + [[1, 2]] * 2
    weights = [[1]] * 98 + [[1, 50], [1, 5]]
    segment = IndexSegment(
        pa.table({"vec_id": range(100), "terms": terms, "weights": weights})
    )
    traversed = []
    traverse = segment._traverse
    monkeypatch.setattr(
        segment,
        "_traverse",
        lambda term_index, *args: (
            traversed.append(term_index),
            traverse(term_index, *args),
        ),
    )
    ids, scores = segment.reaching(np.array([1, 2]), np.array([1, 1]), threshold=10)
    assert (ids.tolist(), scores.tolist(), traversed) == ([98], [51], [1])


def test_quantized_search_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0]),
        (3, [9.0, 9.0]),
        *INVALID_VECTOR_ROWS,
    ]
    vectors_df = filter_finite_vectors(embeddings(spark, rows)).withColumn(
        "terms", quantized_terms("embedding")
    )
    result_df = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df, 5)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 2, 0),
        (0, 3, 3, -256),
    ]
    assert top_inner_products(vectors_df, vectors_df.limit(0), 5).collect() == []


def test_score_is_exact_when_overflowing_products_cancel(spark):
    huge = 2**40
    vectors_df = make_sparse_vector_table(
        spark,
        {
            1: {1: huge, 2: huge, 3: 1},
            2: {1: huge, 2: -huge, 3: 7},
            3: {3: 6},
            4: {1: huge},
        },
    )
    result_df = top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, 3)
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 4, 2**63 - 1),
        (1, 2, 2, 7),
        (1, 3, 3, 6),
    ]


def check_and_compute_recall(results, rows, query_ids, k=10):
    """Check ranks and distances, and return recall@k against the exact nearest neighbours."""
    ids = np.array([row[0] for row in rows])
    points = np.array([row[1] for row in rows], np.float32).astype(float)
    hits = 0
    for query_id in query_ids:
        distances = dict(
            zip(ids.tolist(), np.linalg.norm(points - points[ids == query_id], axis=1))
        )
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, k + 1)) and len(
            {row.vec_id for row in neighbours} - {query_id}
        ) == k
        assert neighbours == sorted(neighbours, key=lambda row: (row.score, row.vec_id))
        assert [row.score for row in neighbours] == pytest.approx(
            [distances[row.vec_id] for row in neighbours], rel=1e-12
        )
        ground_truth = sorted(
            set(distances) - {query_id}, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:k]
        hits += len({row.vec_id for row in neighbours}.intersection(ground_truth))
    return hits / len(results)


def test_job_meets_recall_target(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    results = nearest_neighbours(spark, sample_dir, query_every=20).collect()
    assert (
        check_and_compute_recall(
            results, rows, [row[0] for row in rows if row[0] % 20 == 0]
        )
        >= 0.9
    )


def test_index_trained_on_sample_handles_clustered_data_with_hot_vector(spark):
    rng = np.random.default_rng(0)
    points = (
        1000
        + 10 * rng.normal(size=(30, 12))[rng.integers(30, size=3000)]
        + rng.normal(size=(3000, 12))
    )
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = build_index(embeddings(spark, rows), sample_rows=800)
    assert index.sizes.sum() == 3000 and index.probes <= len(index.sizes) / 5
    results = index.search(embeddings(spark, rows[::20])).collect()
    assert check_and_compute_recall(results, rows, range(0, 3000, 20)) >= 0.9


def test_partitions_are_balanced_and_preserve_graph_locality():
    points = np.random.default_rng(0).normal(size=(800, 16))
    neighbours = np.argsort(((points[:, None] - points) ** 2).sum(axis=2), axis=1)[
        :, 1:11
    ]
    refined, geometric = (
        balanced_partition(points, edges, 16)
        for edges in (neighbours, np.arange(800)[:, None])
    )
    assert np.bincount(refined).max() <= 56
    assert (refined[neighbours] == refined[:, None]).mean() > 1.2 * (
        geometric[neighbours] == geometric[:, None]
    ).mean()


def test_nearest_neighbour_search_handles_edge_case_rows(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (4, [0.0, -0.0]),
        (5, []),
    ]
    vectors_df = embeddings(spark, rows + INVALID_VECTOR_ROWS)
    result_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id > 3")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, rows):
    assert (
        build_index(embeddings(spark, rows)).search(embeddings(spark, rows)).collect()
        == []
    )


def test_partition_count_scales_beyond_single_sample_limit(spark):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate((rng.normal(size=(4000, 4)) @ rng.normal(size=(4, 16))).tolist())
    )
    index = build_index(embeddings(spark, rows), sample_rows=128)
    assert (
        len(index.router.regions) == 8
        and len(index.sizes) > 50
        and index.probes < len(index.sizes) / 5
    )
    results = index.search(embeddings(spark, rows[::40])).collect()
    assert (
        min(index.recall, check_and_compute_recall(results, rows, range(0, 4000, 40)))
        >= 0.9
    )


def test_shard_is_indexed_once_and_pruning_threshold_increases(monkeypatch):
    weights = np.random.default_rng(2).normal(size=(2000, 64))
    weights = np.floor(
        256 * weights / np.linalg.norm(weights, axis=1, keepdims=True)
    ).astype(np.int64)
    columns = {
        "vec_id": range(2000),
        "terms": [np.arange(64)] * 2000,
        "weights": list(weights),
        "shard": [0] * 2000,
    }
    vectors, queries = (
        pa.record_batch(columns | {"is_query": [is_query] * 2000})
        for is_query in (0, 1)
    )
    spies = {
        name: mock.create_autospec(
            getattr(IndexSegment, name), side_effect=getattr(IndexSegment, name)
        )
        for name in SPIED_METHODS
    }
    for name, spy in spies.items():
        monkeypatch.setattr(IndexSegment, name, spy)
    list(maxscore._search_shards(iter([vectors, queries[:10], queries[10:20]]), k=5))
    thresholds = [call.args[3] for call in spies["reaching"].call_args_list[:4]]
    assert spies["__init__"].call_count == 4 and thresholds == sorted(set(thresholds))
    postings_traversed = sum(
        len(call.args[0].ids) for call in spies["_traverse"].call_args_list
    )
    assert postings_traversed < 0.6 * 20 * weights.size
