"""Exact nearest-centroid assignment for integer points, using Ptolemy's inequality to prune most distances.

For a point x, a centroid c and two pivots p and q (Hetland, "Ptolemaic indexing", 2015)::

    |xc| >= | |xp| |cq| - |xq| |cp| | / |pq|

The pivots are fixed, so point-to-pivot distances are computed only once. Lower
bounds are computed in float64 and rounded down by more than their rounding error;
distances to the remaining candidates are computed in exact integer arithmetic.
"""

import math
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np

# Well above the relative error of any distance, or product of two distances, for up to a million dimensions.
_ROUNDING_MARGIN = 1e-9


class Assignment(NamedTuple):
    """Each point's nearest centroid and squared distance; ``measured`` is the total number of distances computed."""

    clusters: np.ndarray
    distances: np.ndarray
    measured: int


def to_exact_integers(points: np.ndarray) -> np.ndarray:
    """Cast integer-valued points to int64 if squared distances cannot overflow, otherwise to Python ints."""
    if np.abs(points).max(initial=0) <= math.isqrt(2**60 // points.shape[1]):
        return points.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(points)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to a single point, or to the corresponding row of ``others``."""
    diffs = points - others
    return (diffs * diffs).sum(axis=1)


@dataclass(frozen=True)
class Pivots:
    """Fixed pivot ``points``, and the ``pairs`` used for lower bounds as ``(index, index, distance)`` tuples."""

    points: np.ndarray
    pairs: tuple[tuple[int, int, float], ...]

    @classmethod
    def farthest_first(cls, sample: np.ndarray, max_pivots: int) -> "Pivots":
        """Select up to ``max_pivots`` distinct sample points by farthest-first traversal, and form all their pairs."""
        pivot_indices = [0]
        min_distances = squared_distances(sample, sample[0])
        while len(pivot_indices) < max_pivots and min_distances.max() > 0:
            pivot_indices.append(int(min_distances.argmax()))
            min_distances = np.minimum(
                min_distances, squared_distances(sample, sample[pivot_indices[-1]])
            )
        pairwise_distances = cls(sample[pivot_indices], ()).distances(
            sample[pivot_indices]
        )
        return cls(
            sample[pivot_indices],
            tuple(
                (p, q, pairwise_distances[p, q])
                for p, q in combinations(range(len(pivot_indices)), 2)
            ),
        )

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the matrix of distances from each point to each pivot."""
        return np.sqrt(
            np.column_stack(
                [squared_distances(points, pivot) for pivot in self.points]
            ).astype(float)
        )

    def lower_bounds(
        self, point_distances: np.ndarray, centroid_distances: np.ndarray
    ) -> np.ndarray:
        """Return a lower bound on each squared point-to-centroid distance, given both sides' pivot ``distances``."""
        bounds = np.zeros((len(point_distances), len(centroid_distances)))
        for p, q, pq_distance in self.pairs:
            left_term = np.outer(
                point_distances[:, p], centroid_distances[:, q] / pq_distance
            )
            right_term = np.outer(
                point_distances[:, q], centroid_distances[:, p] / pq_distance
            )
            np.maximum(
                bounds,
                np.abs(left_term - right_term)
                - _ROUNDING_MARGIN * (left_term + right_term),
                out=bounds,
            )
        return np.floor(bounds * bounds)


def nearest_centroids(
    points: np.ndarray,
    pivot_distances: np.ndarray,
    centroids: np.ndarray,
    pivots: Pivots,
) -> Assignment:
    """Assign points to their nearest centroids using precomputed ``pivot_distances``. Ties go to the lower index."""
    bounds = pivots.lower_bounds(pivot_distances, pivots.distances(centroids))
    initial_clusters = bounds.argmin(axis=1)
    clusters = initial_clusters.copy()
    min_distances = squared_distances(points, centroids[initial_clusters])
    num_computed = len(points)
    for cluster_id, centroid in enumerate(centroids):
        candidates = np.flatnonzero(
            (initial_clusters != cluster_id)
            & (bounds[:, cluster_id] <= min_distances.astype(float))
        )
        distances = squared_distances(points[candidates], centroid)
        current_min = min_distances[candidates]
        is_better = (distances < current_min) | (
            (distances == current_min) & (cluster_id < clusters[candidates])
        )
        clusters[candidates[is_better]], min_distances[candidates[is_better]] = (
            cluster_id,
            distances[is_better],
        )
        num_computed += len(candidates)
    return Assignment(clusters, min_distances, num_computed)
