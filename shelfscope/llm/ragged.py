"""Ragged arrays stored as flat NumPy values and offsets, for vectorized operations on variable-length rows."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in chunks of this size to keep temporary arrays small.
_SLICE_BYTES = 2**19


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        """Return a view of one row."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over views of all rows."""
        return map(self.row, range(len(self.bounds) - 1))

    def between(self, start: int, stop: int) -> "Ragged":
        """Return the rows from ``start`` (inclusive) to ``stop`` (exclusive)."""
        bounds = self.bounds[start : stop + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        is_nonempty = self.lengths > 0
        nonempty_sums = np.add.reduceat(self.values, self.bounds[:-1][is_nonempty])
        sums = np.zeros(len(is_nonempty), nonempty_sums.dtype)
        sums[is_nonempty] = nonempty_sums
        return sums

    def distinct(self) -> "Ragged":
        """Return each row deduplicated and sorted in ascending order."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for row in sorted_rows.rows():
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.bounds] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return Ragged(
            sorted_rows.values[unique_indices],
            np.searchsorted(unique_indices, self.bounds),
        )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Build one row of consecutive integers for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return Ragged(
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths), bounds
    )


def runs(bounds: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into ``(start, stop)`` ranges of at most ``max_size`` values. An oversized row gets its own range."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def from_lists(lists: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert an Arrow column of numeric lists to a ragged array. The column must not contain nulls."""
    return Ragged(
        pc.list_flatten(lists).to_numpy(),
        lengths_to_bounds(pc.list_value_length(lists).to_numpy()),
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[Ragged]:
    """Iterate over an Arrow column's UTF-8 bytes in chunks of whole texts. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    text_bytes = Ragged(np.frombuffer(data or b"", np.uint8), bounds)
    return (
        text_bytes.between(start, stop) for start, stop in runs(bounds, _SLICE_BYTES)
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by a numeric ``key`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
