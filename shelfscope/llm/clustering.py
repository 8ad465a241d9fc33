"""Lloyd's k-means on quantized embeddings, using integer arithmetic to stay deterministic across partitionings and retries.

The points are materialized once, along with their distances to a few pivots. Each iteration
scans them, finds their nearest centroids using the distance bounds in ``ptolemy`` and shuffles
only one partial sum per task, cluster and component. Only the centroid totals are collected to the driver.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat, forall, get, lit, sha2
from pyspark.sql.types import StructType

from shelfscope.functions.arrays import array_literal
from shelfscope.llm.ptolemy import (
    Assignment,
    Pivots,
    nearest_centroids,
    to_exact_integers,
)
from shelfscope.storage.scratch import materialize
from shelfscope.storage.tables import create_empty_table

_ASSIGNMENTS_SCHEMA = "vec_id bigint, cluster int, distance bigint"
_MAX_INT64 = 2**63 - 1
# Above this, a squared distance could overflow a double. Far outside the float32 range.
_MAX_COMPONENT = 1e150
_PIVOT_SAMPLE_SIZE = 256
_MAX_CELLS_PER_BATCH = 2**16
# Partial sums are shuffled as digits of this many bits, so aggregating across tasks cannot overflow.
_DIGIT_BITS = 32


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids``, and the ``assignments`` ``(vec_id, cluster, distance)`` with squared distances.

    ``measured_share`` is the fraction of point-to-centroid distances computed during fitting, i.e. not pruned by the bounds.
    """

    centroids: list[list[int]]
    assignments: DataFrame
    measured_share: float

    def with_summary(self) -> DataFrame:
        """Return the assignments with ``cluster_inertia``, total ``inertia`` and ``centroid_sha256`` columns added."""
        distance_sums = dict(
            self.assignments.groupBy("cluster")
            .agg(F.sum(col("distance").cast("decimal(38, 0)")))
            .collect()
        )
        inertias = [
            min(int(distance_sums.get(cluster_id, 0)), _MAX_INT64)
            for cluster_id in range(len(self.centroids))
        ]
        digests = [
            hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
            for centroid in self.centroids
        ]
        return self.assignments.withColumns(
            {
                "cluster_inertia": get(array_literal(inertias, "bigint"), "cluster"),
                "inertia": lit(min(sum(inertias), _MAX_INT64)).cast("bigint"),
                "centroid_sha256": get(array_literal(digests, "string"), "cluster"),
            }
        )


def cluster_embeddings(
    embeddings: DataFrame,
    dimensions: int,
    k: int,
    *,
    iterations: int = 10,
    scale: float = 1024,
    seed: int = 0,
    pivot_count: int = 6,
) -> ClusteringResult:
    """Cluster ``(vec_id, embedding)`` rows, quantizing each component to ``floor(component * scale)``.

    The centroids are initialized to the ``k`` vectors with the smallest SHA-256 of
    ``seed:vec_id``. Each iteration assigns every vector to the nearest centroid, breaking
    ties by lowest cluster id, and updates each non-empty cluster's centroid to its mean,
    rounded down. A final pass then reassigns the vectors. ``pivot_count`` affects only performance.

    A row is dropped if its vector or id is null, if the vector does not have exactly
    ``dimensions`` components, or if a component is null, non-finite or at least 1e150 in
    magnitude after scaling. Duplicate rows and ids are not deduplicated. With fewer than
    ``k`` vectors there is one centroid per vector, and empty input gives empty output.
    Distances are compared exactly at any magnitude, but reported distances and their sums
    are capped at the int64 maximum. Other columns are ignored.
    """
    if min(dimensions, k, pivot_count) < 1 or iterations < 0:
        raise ValueError(
            "dimensions, k and pivot_count must be positive, and iterations not negative"
        )
    in_range = forall(
        "embedding",
        lambda component: F.abs(component.cast("double") * scale) < _MAX_COMPONENT,
    )
    vectors = embeddings.select(col("vec_id").cast("bigint"), "embedding")
    vectors = vectors.filter(
        col("vec_id").isNotNull() & (array_size("embedding") == dimensions) & in_range
    )

    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample_rows = (
        vectors.withColumn("draw", sample_key)
        .orderBy("draw", "embedding")
        .take(max(k, _PIVOT_SAMPLE_SIZE))
    )
    if not sample_rows:
        return ClusteringResult(
            [],
            create_empty_table(
                embeddings.sparkSession, StructType.fromDDL(_ASSIGNMENTS_SCHEMA)
            ),
            0.0,
        )
    sample = to_exact_integers(
        np.floor(np.array([row.embedding for row in sample_rows], float) * scale)
    )
    centroids = sample[:k]
    pivots = Pivots.farthest_first(sample, pivot_count)
    points = materialize(_with_pivot_distances(vectors, scale, pivots))

    num_computed = num_pairs = 0
    for _ in range(iterations):
        totals = _compute_cluster_totals(points, centroids, pivots)
        sums, counts = totals[:, :-2], totals[:, -2:-1]
        num_computed = num_computed + totals[:, -1].sum()
        num_pairs = num_pairs + counts.sum() * len(centroids)
        prev_centroids = centroids
        centroids = to_exact_integers(
            np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
        )
        if np.array_equal(prev_centroids, centroids):
            break
    return ClusteringResult(
        centroids.tolist(),
        materialize(_assign_clusters(points, centroids, pivots)),
        num_computed / max(1, num_pairs),
    )


def _with_pivot_distances(
    vectors: DataFrame, scale: float, pivots: Pivots
) -> DataFrame:
    """Return ``(vec_id, point)``, where ``point`` packs the quantized components, then the pivot distances, as float64 bytes."""

    def encode_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            points = np.floor(
                batch["embedding"].flatten().to_numpy().astype(float) * scale
            ).reshape(len(batch), -1)
            rows = np.hstack([points, pivots.distances(to_exact_integers(points))])
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "point": [row.tobytes() for row in rows]}
            )

    return vectors.mapInArrow(encode_points, "vec_id bigint, point binary")


def _assign_batches(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: Pivots
) -> Iterator[tuple[pa.Array, np.ndarray, Assignment]]:
    """Yield ``(ids, points, assignment)`` in small chunks to limit the memory used by the distance bounds."""
    dimensions = centroids.shape[1]
    chunk_size = max(256, _MAX_CELLS_PER_BATCH // max(centroids.shape))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            rows = np.frombuffer(b"".join(chunk["point"].to_pylist())).reshape(
                len(chunk), -1
            )
            points = to_exact_integers(rows[:, :dimensions])
            yield chunk["vec_id"], points, nearest_centroids(
                points, rows[:, dimensions:], centroids, pivots
            )


def _compute_cluster_totals(
    points: DataFrame, centroids: np.ndarray, pivots: Pivots
) -> np.ndarray:
    """Return one row per cluster: exact component sums, point count, and a distance computation counter (total in row 0)."""
    shape = (len(centroids), centroids.shape[1] + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, object)
        for _, chunk, assignment in _assign_batches(batches, centroids, pivots):
            order = np.argsort(assignment.clusters)
            clusters, starts, counts = np.unique(
                assignment.clusters[order], return_index=True, return_counts=True
            )
            sums[clusters, :-1] += np.column_stack(
                [np.add.reduceat(chunk[order], starts), counts]
            ).astype(object)
            sums[0, -1] += assignment.measured
        digits = [
            (cell, *digit)
            for cell, total in enumerate(sums.flat)
            for digit in _split_into_digits(total)
        ]
        yield pa.record_batch(
            list(np.array(digits, np.int64).reshape(-1, 3).T),
            ["cell", "shift", "digit"],
        )

    partial_sums = points.mapInArrow(
        aggregate_partition, "cell bigint, shift bigint, digit bigint"
    )
    totals = np.zeros(shape, object)
    for cell, shift, digit in (
        partial_sums.groupBy("cell", "shift").sum("digit").collect()
    ):
        totals.flat[cell] += digit << shift
    return totals


def _split_into_digits(value: int) -> Iterator[tuple[int, int]]:
    sign = -1 if value < 0 else 1
    magnitude = abs(int(value))
    for shift in range(0, magnitude.bit_length(), _DIGIT_BITS):
        yield shift, sign * ((magnitude >> shift) % 2**_DIGIT_BITS)


def _assign_clusters(
    points: DataFrame, centroids: np.ndarray, pivots: Pivots
) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, assignment in _assign_batches(batches, centroids, pivots):
            distances = np.minimum(assignment.distances, _MAX_INT64).astype(np.int64)
            yield pa.record_batch(
                {
                    "vec_id": ids,
                    "cluster": assignment.clusters.astype(np.int32),
                    "distance": distances,
                }
            )

    return points.mapInArrow(assign_partition, _ASSIGNMENTS_SCHEMA)
