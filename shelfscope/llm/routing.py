"""Learn a space partitioning from a sample: partition its k-NN graph, then train a classifier on the labels.

Based on Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest
neighbor search", 2020. Everything here operates on the bounded sample only.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfscope.llm.ragged import lengths_to_bounds

_MAX_IMBALANCE = 0.1
_REFINEMENT_ROUNDS = 30
_TRAINING_STEPS = 600
_BATCH_SIZE = 512
_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class Router:
    """A softmax regression model that predicts which partitions contain a vector's neighbours."""

    centre: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def log_odds(self, vectors: np.ndarray) -> np.ndarray:
        """Return the logits (unnormalized log-probabilities) for each vector and partition."""
        return (vectors - self.centre) @ self.weights + self.bias

    def log_chances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log-probability for each vector and partition."""
        logits = self.log_odds(vectors)
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    @classmethod
    def undivided(cls, dim: int) -> "Router":
        """Return a trivial router with a single partition."""
        return cls(np.zeros(dim), np.zeros((dim, 1)), np.zeros(1))


@dataclass(frozen=True)
class RouterTree:
    """A two-level router: ``top`` selects a region, whose router selects a partition. Partition ids are global."""

    top: Router
    regions: Sequence[Router]

    @property
    def bounds(self) -> np.ndarray:
        """The first partition id of each region, followed by the total partition count."""
        return lengths_to_bounds([len(region.bias) for region in self.regions])

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable partition within its most probable region."""
        region_ids = self.top.log_odds(vectors).argmax(axis=1)
        partition_ids = self.bounds[region_ids]
        for region_id in np.unique(region_ids):
            partition_ids[region_ids == region_id] += (
                self.regions[region_id]
                .log_odds(vectors[region_ids == region_id])
                .argmax(axis=1)
            )
        return partition_ids

    def log_chances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the log-probability for each vector and partition."""
        region_log_probs = self.top.log_chances(vectors).T
        return np.hstack(
            [
                log_prob[:, None] + region.log_chances(vectors)
                for log_prob, region in zip(region_log_probs, self.regions)
            ]
        )


def balanced_partition(
    vectors: np.ndarray, neighbours: np.ndarray, num_partitions: int, seed: int = 0
) -> np.ndarray:
    """Assign each node to a partition, keeping the edge cut small and partition sizes at most 10% above the mean.

    Row ``i`` of ``neighbours`` lists the nearest neighbours of node ``i``. Partitions are
    initialized by recursive bisection and refined by size-constrained label propagation:
    nodes move to the partition containing most of their neighbours, if it has capacity.
    """
    rng = np.random.default_rng(seed)
    labels = _recursive_bisect(vectors, num_partitions)
    capacity = math.ceil((1 + _MAX_IMBALANCE) * len(vectors) / num_partitions)
    nodes = np.repeat(np.arange(len(vectors)), neighbours.shape[1])
    src = np.append(nodes, neighbours)
    dst = np.append(neighbours, nodes)
    for _ in range(_REFINEMENT_ROUNDS):
        move_keys, edge_counts = np.unique(
            src * num_partitions + labels[dst], return_counts=True
        )
        node, target = np.divmod(move_keys, num_partitions)
        gain = (
            edge_counts
            - np.bincount(src, labels[src] == labels[dst], len(vectors))[node]
        )
        # Only a random half of the nodes may move per round, to stop neighbours oscillating between partitions.
        is_active = rng.random(len(vectors)) < 0.5
        moves = np.flatnonzero((gain >= 0) & (target != labels[node]) & is_active[node])
        moves = moves[np.argsort(-gain[moves] + rng.random(len(moves)))]
        moves = moves[np.sort(np.unique(node[moves], return_index=True)[1])]
        moves = moves[np.argsort(target[moves], kind="stable")]
        rank_in_target = np.arange(len(moves)) - np.searchsorted(
            target[moves], target[moves]
        )
        moves = moves[
            rank_in_target
            < (capacity - np.bincount(labels, minlength=num_partitions))[target[moves]]
        ]
        labels[node[moves]] = target[moves]
    return labels


def train_router(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    labels: np.ndarray,
    num_partitions: int,
    seed: int = 0,
) -> Router:
    """Train a router with Adam on soft labels: the partition distribution of each node and its neighbours."""
    rng = np.random.default_rng(seed)
    centre = np.median(vectors, axis=0)
    deviations = np.sqrt(((vectors - centre) ** 2).mean(axis=1))
    scale = np.median(deviations[deviations > 0]) if deviations.any() else 1.0
    inputs = np.column_stack([(vectors - centre) / scale, np.ones(len(vectors))])
    targets = np.column_stack([labels, labels[neighbours]])

    weights, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], num_partitions)
    )
    minibatches = rng.integers(len(inputs), size=_TRAINING_STEPS * _BATCH_SIZE).reshape(
        _TRAINING_STEPS, -1
    )
    for step, batch_indices in enumerate(minibatches, 1):
        logits = inputs[batch_indices] @ weights
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        np.subtract.at(
            error,
            (np.arange(len(batch_indices))[:, None], targets[batch_indices]),
            1 / targets.shape[1],
        )
        gradient = inputs[batch_indices].T @ error
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return Router(centre, weights[:-1] / scale, weights[-1])


def _recursive_bisect(vectors: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign equal-sized partitions by recursively splitting along the first principal component."""
    labels = np.zeros(len(vectors), np.int64)
    if num_partitions > 1:
        centred = vectors - vectors.mean(axis=0)
        order = np.argsort(
            centred @ np.linalg.svd(centred, full_matrices=False).Vh[0], kind="stable"
        )
        num_lower_partitions = num_partitions // 2
        lower, upper = np.split(
            order, [len(vectors) * num_lower_partitions // num_partitions]
        )
        labels[lower] = _recursive_bisect(vectors[lower], num_lower_partitions)
        labels[upper] = num_lower_partitions + _recursive_bisect(
            vectors[upper], num_partitions - num_lower_partitions
        )
    return labels
