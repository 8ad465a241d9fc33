"""SetSketch registers (Ertl, "SetSketch: filling the gap between MinHash and HyperLogLog", 2021).

Each element generates one exponentially distributed value per register. A register
stores the minimum value, quantized to a 16-bit level on a logarithmic scale.
The sketch of a union is the element-wise maximum of the input sketches, and the
fraction of equal registers in two sketches approximates their Jaccard similarity.
"""

import numpy as np

from shelfscope.functions.hashing import mix_hash64
from shelfscope.llm.ragged import Ragged

NUM_REGISTERS = 128
REGISTER_TYPE = np.dtype("<u2")

_BASE = 1.001
_RATE = 20
_MULTIPLIERS = (
    mix_hash64(np.arange(1, NUM_REGISTERS + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
# Elements per chunk, sized so that a chunk and its hash values fit in the CPU cache.
_STRIDE = 2**16


def sketch(sets: Ragged) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set has all-zero registers."""
    seeds = (sets.values ^ sets.values >> 32).astype(np.uint32) | 1
    registers = np.zeros((len(sets.lengths), NUM_REGISTERS), REGISTER_TYPE)
    for offset in range(0, len(seeds), _STRIDE):
        chunk = seeds[offset : offset + _STRIDE]
        bounds = np.clip(sets.bounds - offset, 0, len(chunk))
        set_indices = np.flatnonzero(np.diff(bounds))
        starts = bounds[set_indices]
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(chunk * multiplier, starts)
                for multiplier in _MULTIPLIERS
            ]
        )
        exp_samples = -np.log1p(-(min_hashes / 2**32)) / _RATE
        levels = np.clip(
            1 - np.log(exp_samples) / np.log(_BASE), 0, np.iinfo(REGISTER_TYPE).max
        ).astype(REGISTER_TYPE)
        registers[set_indices] = merge(registers[set_indices], levels)
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(left, right)


class JointLikelihood:
    """Maximum-likelihood estimator of Jaccard similarity for pairs of sketches with known set cardinalities.

    Uses both the number of equal registers and the number that are greater on each side.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._above = np.count_nonzero(left > right, axis=1)
        self._below = np.count_nonzero(left < right, axis=1)
        self._left_share = left_sizes / (left_sizes + right_sizes)
        self._highest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of each pair's register comparison at the given similarity."""
        left_share = self._left_share
        right_share = 1 - self._left_share
        p_above = _higher_register_probability(left_share - right_share * similarity)
        p_below = _higher_register_probability(right_share - left_share * similarity)
        num_equal = NUM_REGISTERS - self._above - self._below
        return (
            self._above * np.log(p_above)
            + self._below * np.log(p_below)
            + num_equal * np.log(1 - p_above - p_below)
        )

    def estimate(self) -> np.ndarray:
        """Estimate each pair's similarity. The likelihood is unimodal, so bisection finds its maximum."""
        similarity = step = self._highest / 2
        for _ in range(12):
            step = step / 2
            is_increasing = self.log_likelihood(
                similarity + 1e-7
            ) > self.log_likelihood(similarity)
            similarity = similarity + np.where(is_increasing, step, -step)
        return similarity


def _higher_register_probability(exclusive_share: np.ndarray) -> np.ndarray:
    """Return the probability that one side's register is greater, given its exclusive share of the union."""
    return np.maximum(
        -np.log1p(-exclusive_share * (_BASE - 1) / _BASE) / np.log(_BASE),
        np.finfo(float).tiny,
    )
