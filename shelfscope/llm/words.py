"""Tokenize text and hash words and word n-grams to 64 bits. Words are delimited by ASCII whitespace."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from shelfscope.functions.hashing import GOLDEN, mix_hash64
from shelfscope.llm.ragged import Ragged, ragged_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters A to Z in each text."""
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return Ragged(texts.values | (is_upper.view(np.uint8) << 5), texts.bounds)


def word_spans(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the start and end offsets of each text's words in ``texts.values``."""
    data = texts.values
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = in_word[:-1] != in_word[1:]
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return Ragged(starts, np.searchsorted(starts, texts.bounds)), ends


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span, reading it in 8-byte blocks."""
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    block_counts = (ends - starts + 7) // 8
    block_indices = ragged_ranges(np.zeros_like(starts), block_counts)
    offsets = np.repeat(starts, block_counts) + 8 * block_indices.values
    remaining_bytes = np.repeat(ends, block_counts) - offsets
    blocks = uint64_windows[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return Ragged(
        mix_hash64(mix_hash64(blocks) + remaining_bytes.view(np.uint64) * GOLDEN),
        block_indices.bounds,
    ).sums()


def word_hashes(texts: Ragged) -> Ragged:
    """Hash each text's words, preserving their order."""
    starts, ends = word_spans(texts)
    return Ragged(hash_spans(texts.values, starts.values, ends), starts.bounds)


def ngram_hashes(words: Ragged, ngram_size: int) -> Ragged:
    """Hash every n-gram of ``ngram_size`` words. A shorter, non-empty row produces one hash of all its words."""
    ngram_counts = np.maximum(words.lengths - ngram_size + 1, words.lengths > 0)
    ngram_starts = ragged_ranges(words.bounds[:-1], ngram_counts)
    row_ends = np.repeat(words.bounds[1:], ngram_counts)
    hashes = np.full(len(row_ends), ngram_size, np.uint64)
    for offset in range(ngram_size):
        indices = ngram_starts.values + offset
        hashes = hashes * GOLDEN + words.values.take(indices, mode="clip") * (
            indices < row_ends
        )
    return Ragged(mix_hash64(hashes), ngram_starts.bounds)
