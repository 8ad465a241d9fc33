import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm.clustering import cluster_embeddings
from shelfscope.llm.jobs import embedding_clusters
from shelfscope.llm.ptolemy import Pivots, nearest_centroids, to_exact_integers
from tests.llm.helpers import embeddings, read_rows

INT64_MAX = 2**63 - 1


def reference_nearest_centroid(point, centroids):
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )


def reference_clusters(rows, dimensions, k, iterations=10, seed=0):
    points = [
        (vec_id, [math.floor(1024 * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and len(vector or []) == dimensions
        and np.isfinite(np.array(vector, float)).all()
    ]
    points_by_hash = sorted(
        (hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest(), point)
        for vec_id, point in points
    )
    centroids = [point for _, point in points_by_hash[:k]]
    for _ in range(iterations):
        labels = [
            reference_nearest_centroid(point, centroids)[1] for _, point in points
        ]
        for cluster_id in set(labels):
            members = [
                point
                for (_, point), label in zip(points, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(components) // len(members) for components in zip(*members)
            ]
    assignments = [
        (vec_id, *reference_nearest_centroid(point, centroids))
        for vec_id, point in points
    ]
    inertias = [
        sum(distance for _, distance, label in assignments if label == cluster_id)
        for cluster_id in range(k)
    ]
    return sorted(
        (
            vec_id,
            label,
            *(
                min(metric, INT64_MAX)
                for metric in (distance, inertias[label], sum(inertias))
            ),
            hashlib.sha256(",".join(map(str, centroids[label])).encode()).hexdigest(),
        )
        for vec_id, distance, label in assignments
    )


def collect_cluster_rows(clustering):
    return sorted(map(tuple, clustering.with_summary().collect()))


def test_job_matches_reference_kmeans(spark, sample_dir):
    result_df = embedding_clusters(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    expected = reference_clusters(
        read_rows(sample_dir, "embeddings", "vec_id", "embedding"), 64, 8, seed=3
    )
    assert sorted(map(tuple, result_df.collect())) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-4, 4), st.integers(-4, 4)), min_size=1, max_size=30
    ),
    st.integers(0, 70),
)
def test_tight_bounds_never_prune_nearest_centroid(grid, exponent):
    """Points on a small grid are often collinear or concyclic, where Ptolemy's inequality holds with equality."""
    raw_points = [[x * 3**exponent + 1, y * 3**exponent] for x, y in grid]
    points = to_exact_integers(np.array(raw_points, object))
    pivots = Pivots.farthest_first(points[::-1], 4)
    result = nearest_centroids(points, pivots.distances(points), points[:5], pivots)
    assert list(zip(result.distances, result.clusters)) == [
        reference_nearest_centroid(point, raw_points[:5]) for point in raw_points
    ]


def test_prunes_most_distance_computations_on_clustered_data(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(16, 8))[rng.integers(16, size=600)]
        + rng.normal(size=(600, 8)) / 20
    )
    rows = list(enumerate(vectors.tolist()))
    clustering = cluster_embeddings(
        embeddings(spark, rows).repartition(5), 8, 16, iterations=3
    )
    assert collect_cluster_rows(clustering) == reference_clusters(rows, 8, 16, 3)
    assert clustering.measured_share < 0.35


@pytest.mark.parametrize("extreme", [2.0, 1e6, 3e38])
def test_edge_case_vectors_ties_and_duplicates(spark, small_batches, extreme):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 0.0],
        [math.inf, 0.0],
    ]
    grid = [[float(x), float(y)] for x in range(-2, 3) for y in range(-2, 3)]
    vectors = [
        *invalid_vectors,
        *grid,
        *[[0.0, -0.0]] * 20,
        [-1e-9, 0.3],
        [extreme, -extreme],
        [extreme, 1.0],
    ]
    rows = [*enumerate(vectors), (10, [1.0, 1.0]), (10, [1.0, 1.0]), (None, [5.0, 5.0])]
    clustering = cluster_embeddings(
        embeddings(spark, rows).repartition(3), 2, 6, iterations=3
    )
    assert collect_cluster_rows(clustering) == reference_clusters(rows, 2, 6, 3)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [1.0])], [(1, [1.0]), (2, [1.0]), (3, [-2.0])]]
)
def test_fewer_vectors_than_clusters(spark, rows):
    assert collect_cluster_rows(
        cluster_embeddings(embeddings(spark, rows), 1, 8)
    ) == reference_clusters(rows, 1, 8)
