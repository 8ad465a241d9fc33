"""Per-task verification of near-duplicate candidates: filter pairs by sketch, then confirm on exact shingle sets.

A tile is a bounded group of rows with ``tile``, ``band``, ``left``, ``right`` and
``label`` columns. Each pair matches a ``left`` row with a later ``right`` row that has a
different label. Pairs are generated only inside the task, a few thousand at a time; the task
outputs either the candidate rows or just enough edges to connect the similar rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfscope.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    ragged_ranges,
    runs,
    iter_text_chunks,
    rebatch_by_key,
)
from shelfscope.llm.setsketch import (
    REGISTER_TYPE,
    NUM_REGISTERS,
    JointLikelihood,
    sketch,
)
from shelfscope.llm.words import lower_ascii, ngram_hashes, word_hashes

# Sentinel band for tiles whose pairs are compared regardless of which LSH band they share.
ANY_BAND = -1

# Reject a pair if its best similarity estimate is below the threshold and e ** 14 times as likely.
# This rejects fewer than one in a million of the pairs that lie exactly on the threshold.
_REJECTION_THRESHOLD = 14
# Maximum probability that LSH banding misses a pair that lies exactly on the threshold.
_FALSE_NEGATIVE_PROBABILITY = 1e-6
_PAIRS_PER_BATCH = 2**14


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: Jaccard similarity of at least ``percent`` percent on shingles of ``words`` words."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 20 <= self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the percentage must lie between 20 and 100"
            )

    @property
    def bands(self) -> int:
        """The smallest power-of-two LSH band count that meets the false negative target at the threshold."""
        band_counts = [2**power for power in range(NUM_REGISTERS.bit_length())]
        threshold = self.percent / 100
        return next(
            bands
            for bands in band_counts
            if (1 - threshold ** (NUM_REGISTERS // bands)) ** bands
            < _FALSE_NEGATIVE_PROBABILITY
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[Ragged]:
        """Yield the sorted, distinct shingle hashes of each text, one chunk of texts at a time."""
        return (
            ngram_hashes(word_hashes(lower_ascii(chunk)), self.words).distinct()
            for chunk in iter_text_chunks(texts)
        )


def suspects(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the rows that have a candidate match in their tile. Requires ``registers`` and ``n_shingles`` columns."""
    for batch in rebatch_by_key(batches, "tile"):
        registers = np.frombuffer(
            b"".join(batch["registers"].to_pylist()), REGISTER_TYPE
        ).reshape(-1, NUM_REGISTERS)
        is_candidate = np.zeros(len(batch), bool)
        for pairs in _iter_candidate_pairs(
            batch, registers, batch["n_shingles"].to_numpy(), similarity
        ):
            is_candidate[pairs] = True
        yield batch.drop_columns(["registers", "n_shingles"]).filter(is_candidate)


def confirmed_links(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield edges ``(a, b)`` from left to right labels that connect all similar pairs. Requires a ``text`` column."""
    for batch in rebatch_by_key(batches, "tile"):
        chunks = list(similarity.shingle_sets(batch["text"]))
        shingle_sets = [shingles for chunk in chunks for shingles in chunk.rows()]
        sizes = np.concatenate([chunk.lengths for chunk in chunks])
        labels, (starts, ends) = batch["label"].to_numpy(), _tile_spans(batch)
        # Track connected components within each tile so that connected rows are not compared again.
        components, edges = labels.copy(), []
        for left, right in _iter_candidate_pairs(
            batch, np.concatenate(list(map(sketch, chunks))), sizes, similarity
        ):
            left_rows, offsets = np.unique(left, return_index=True)
            for row, candidates in zip(left_rows, np.split(right, offsets[1:])):
                matches = _filter_similar_partners(
                    shingle_sets,
                    sizes,
                    row,
                    candidates[components[candidates] != components[row]],
                    similarity,
                )
                matched_components, first_indices = np.unique(
                    components[matches], return_index=True
                )
                edges += [
                    (labels[row], label) for label in labels[matches[first_indices]]
                ]
                tile_components = components[starts[row] : ends[row]]
                tile_components[np.isin(tile_components, matched_components)] = (
                    components[row]
                )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
        )


def _filter_similar_partners(
    shingle_sets: list,
    sizes: np.ndarray,
    row: int,
    candidates: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    if not len(candidates):
        return candidates
    row_shingles = shingle_sets[row]
    candidate_shingles = np.concatenate(
        [shingle_sets[candidate] for candidate in candidates]
    )
    is_shared = (
        row_shingles[np.searchsorted(row_shingles[:-1], candidate_shingles)]
        == candidate_shingles
    )
    intersection_sizes = Ragged(
        is_shared.astype(np.int64), lengths_to_bounds(sizes[candidates])
    ).sums()
    return candidates[
        100 * intersection_sizes
        >= similarity.percent * (sizes[row] + sizes[candidates] - intersection_sizes)
    ]


def _tile_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    tiles = batch["tile"].to_numpy()
    return np.searchsorted(tiles, tiles, "left"), np.searchsorted(tiles, tiles, "right")


def _iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield the pairs of all tiles as ``(2, n)`` arrays of row indices. ``right`` rows must come last in each tile."""
    is_left, is_right = (
        batch[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
    )
    (starts, ends), row_indices, right_prefix_counts = (
        _tile_spans(batch),
        np.arange(len(batch)),
        lengths_to_bounds(is_right),
    )
    first_right = np.maximum(
        row_indices + 1,
        ends - (right_prefix_counts[ends] - right_prefix_counts[starts]),
    )
    pair_counts = (ends - first_right) * is_left
    for start, stop in runs(lengths_to_bounds(pair_counts), _PAIRS_PER_BATCH):
        chunk = slice(start, stop)
        yield np.stack(
            [
                np.repeat(row_indices[chunk], pair_counts[chunk]),
                ragged_ranges(first_right[chunk], pair_counts[chunk]).values,
            ]
        )


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
    registers: np.ndarray,
    sizes: np.ndarray,
    similarity: SimilarityConfig,
) -> Iterator[np.ndarray]:
    """Yield the pairs that pass the size and sketch filters, each only in its first shared band."""
    labels = batch["label"].to_numpy()
    tile_band = batch["band"].to_numpy()
    band_bytes = registers.itemsize * NUM_REGISTERS // similarity.bands
    bands = registers.view(f"u{min(8, band_bytes)}").reshape(
        len(batch), similarity.bands, -1
    )
    for pairs in _iter_tile_pairs(batch):
        passes_size_filter = 100 * sizes[pairs].min(
            axis=0
        ) >= similarity.percent * sizes[pairs].max(axis=0)
        left, right = pairs = pairs[
            :, passes_size_filter & (labels[pairs[0]] != labels[pairs[1]])
        ]
        first_shared_band = (bands[left] == bands[right]).all(axis=2).argmax(axis=1)
        left, right = pairs = pairs[
            :, (tile_band[left] == ANY_BAND) | (tile_band[left] == first_shared_band)
        ]
        likelihood = JointLikelihood(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        threshold = similarity.percent / 100
        capped_estimate = np.minimum(likelihood.estimate(), threshold)
        yield pairs[
            :,
            likelihood.log_likelihood(capped_estimate)
            - likelihood.log_likelihood(threshold)
            < _REJECTION_THRESHOLD,
        ]
