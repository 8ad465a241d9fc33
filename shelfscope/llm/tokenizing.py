"""Tokenize Arrow batches of full texts with the ``tokenizers`` library.

The library takes about one second per megabyte, mostly re-encoding repeated
words. A byte-level BPE tokenizer never merges across pre-tokenizer boundaries,
so for these tokenizers each batch is split at positions that are guaranteed to
be boundaries. The pieces are deduplicated and encoded once, and their token ids
are reassembled. The result is identical to encoding the full texts.
"""

import ctypes
import hashlib
import json
import os
import platform
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfscope.llm.ragged import Ragged, lengths_to_bounds, iter_text_chunks

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Possible leading bytes of a UTF-8 whitespace character.
_SPACE_LEADS = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
# A space followed by letters below U+0500 (stable across Unicode versions). The pre-tokenizer never splits these.
_PLAIN_WORD = r"^ [^\P{L}\x{500}-\x{10FFFF}]+$"
_WORDS_PER_CALL = 32
_GATHERED_BYTES = 20 * 2**20
# Matches an interior space that would let a token span two words, using the byte-level encoding of whitespace.
_SPACE_INSIDE_TOKEN = re.compile("[^ĉĊċČčĠ]Ġ(?!Âł)")


class TokenEncoder:
    """A tokenizer that is loaded once on the driver and serialized with each task.

    ``path`` points to a ``tokenizers`` JSON file and defaults to ``DEFAULT_TOKENIZER``
    in ``$TOKENIZER_DIR``. No special tokens are added, truncation is disabled,
    and null text is treated as empty.
    """

    def __init__(self, path: str | None = None):
        tokenizer_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._definition = tokenizer_file.read_text(encoding="utf-8")
        self.version = f"{tokenizer_file.stem}@{hashlib.sha256(self._definition.encode()).hexdigest()[:12]}"

        vocabulary = Tokenizer.from_str(self._definition).get_vocab()
        config = json.loads(self._definition)
        self.id_count = max(vocabulary.values()) + 1
        self._by_pieces = _is_standard_byte_level_bpe(config, vocabulary)
        self._token_bytes = np.zeros(self.id_count, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = ~np.isin(np.arange(256), _SPACE_LEADS)
        self._in_added_token = np.zeros(256, bool)
        for added_token in config["added_tokens"]:
            content = list(added_token["content"].encode())
            self._token_bytes[added_token["id"]] = len(content)
            self._opens_word[content[0]], self._in_added_token[content] = False, True

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the token ids of each text as a uint32 array."""
        slices = [
            text_slice
            for chunk in getattr(texts, "chunks", [texts])
            for text_slice in iter_text_chunks(chunk)
        ]
        if self._by_pieces and slices:
            encoded = self._encode_by_pieces(slices)
        else:
            encoded = (
                _encode_each(text_slice, self._tokenizer) for text_slice in slices
            )
        for token_ids in encoded:
            yield from token_ids.rows()

    def documents(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield the ``doc_id`` and the token ids of ``text`` for each row of a partition."""
        return self.over(
            batches,
            lambda table: zip(
                table["doc_id"].to_pylist(), self.encode(table["text"]), strict=True
            ),
        )

    def over(
        self, batches: Iterator[pa.RecordBatch], func: Callable[[pa.Table], Iterable]
    ) -> Iterator:
        """Flat-map ``func`` over a partition's batches, buffered into tables large enough that most words repeat."""
        for first_batch in batches:
            buffer = [first_batch]
            buffered_bytes = first_batch.nbytes
            while (
                buffered_bytes < _GATHERED_BYTES
                and (batch := next(batches, None)) is not None
            ):
                buffer.append(batch)
                buffered_bytes += batch.nbytes
            yield from func(pa.Table.from_batches(buffer))
            buffer.clear()
        for cached_attr in ("_tokenizer", "_unsplit_tokenizer"):
            vars(self).pop(cached_attr, None)
        _release_memory()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if isinstance(tokenizer.model, models.BPE) and hasattr(
            tokenizer.model, "_resize_cache"
        ):
            # Disable the library's word cache: it outlives the tokenizer, so workers would leak memory on every task.
            tokenizer.model._resize_cache(0)
        return tokenizer

    @cached_property
    def _unsplit_tokenizer(self) -> Tokenizer:
        """The same model without the expensive pre-tokenizer regex, used for ``_PLAIN_WORD`` pieces."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        return tokenizer

    def _encode_by_pieces(self, slices: list[Ragged]) -> Iterator[Ragged]:
        dict_encoded, text_bounds = self._distinct_pieces(slices)
        _release_memory()
        ids_by_piece = pa.concat_arrays(
            [
                self._encode_pieces(pieces)
                for pieces in iter_text_chunks(dict_encoded.chunks[-1].dictionary)
            ]
        )
        indices = pa.chunked_array([chunk.indices for chunk in dict_encoded.chunks])
        for bounds in text_bounds:
            token_ids = ids_by_piece.take(indices[: bounds[-1]].combine_chunks())
            indices = indices[bounds[-1] :]
            yield Ragged(
                token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[bounds]
            )

    def _distinct_pieces(
        self, slices: list[Ragged]
    ) -> tuple[pa.ChunkedArray, list[np.ndarray]]:
        """Return all pieces dictionary-encoded and, for each slice, the piece offsets at which its texts start."""
        pieces, text_bounds = [], []
        for texts in slices:
            split_points = self._safe_cuts(texts)
            pieces.append(_to_string_array(Ragged(texts.values, split_points)))
            text_bounds.append(np.searchsorted(split_points, texts.bounds))
        # Append an empty piece to guarantee that a dictionary exists.
        all_pieces = pa.chunked_array([*pieces, pa.array([""])])
        return (
            pc.dictionary_encode(all_pieces, memory_pool=pa.system_memory_pool()),
            text_bounds,
        )

    def _safe_cuts(self, texts: Ragged) -> np.ndarray:
        """Find safe split offsets: between texts, before a word's leading space, and before an ASCII word delimiter."""
        current_bytes = texts.values[:-1]
        next_bytes = texts.values[1:]
        is_split = np.zeros(len(texts.values) + 1, bool)
        space_offsets = np.flatnonzero(current_bytes == 0x20)
        is_split[space_offsets] = self._opens_word[next_bytes[space_offsets]]
        is_split[texts.bounds - 1] = False
        is_letter = ((texts.values | 0x20) >= ord("a")) & (
            (texts.values | 0x20) <= ord("z")
        )
        is_letter_end = is_letter.copy()
        # All characters from U+00C0 to U+00FF are letters, except the multiplication and division signs.
        is_letter_end[1:] |= (
            (current_bytes == 0xC3) & (next_bytes != 0x97) & (next_bytes != 0xB7)
        )
        is_split[1:-1] |= (
            is_letter_end[:-1]
            & ~is_letter[1:]
            & (next_bytes < 0x80)
            & ~self._in_added_token[next_bytes]
        )
        is_split[texts.bounds] = True
        return np.flatnonzero(is_split)

    def _encode_pieces(self, pieces: Ragged) -> pa.ListArray:
        """Encode each piece. No token spans two plain words, so these are concatenated and re-split by byte length."""
        is_plain = pc.match_substring_regex(
            _to_string_array(pieces), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        words, other_pieces = (
            Ragged(
                pieces.values[np.repeat(mask, pieces.lengths)],
                lengths_to_bounds(pieces.lengths[mask]),
            )
            for mask in (is_plain, ~is_plain)
        )
        word_batches = Ragged(
            words.values,
            np.append(words.bounds[:-1:_WORDS_PER_CALL], len(words.values)),
        )
        token_ids = _encode_each(word_batches, self._unsplit_tokenizer).values
        word_ids = Ragged(
            token_ids,
            np.searchsorted(
                lengths_to_bounds(self._token_bytes[token_ids]), words.bounds
            ),
        )
        other_ids = _encode_each(other_pieces, self._tokenizer)
        id_arrays = [
            pa.ListArray.from_arrays(ids.bounds, ids.values)
            for ids in (word_ids, other_ids)
        ]
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused and would otherwise hold their peak memory in later stages."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _encode_each(texts: Ragged, tokenizer: Tokenizer) -> Ragged:
    token_ids = [
        encoding.ids
        for batch in batched(_to_string_array(texts).to_pylist(), 32)
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
    ]
    return Ragged(
        np.fromiter(chain.from_iterable(token_ids), np.uint32),
        lengths_to_bounds(list(map(len, token_ids))),
    )


def _to_string_array(texts: Ragged) -> pa.StringArray:
    offsets = pa.py_buffer(texts.bounds.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(texts.bounds) - 1, offsets, pa.py_buffer(texts.values)
    )


def _is_standard_byte_level_bpe(config: dict, vocabulary: dict[str, int]) -> bool:
    """Check that the tokenizer uses the standard pre-tokenizer regex and that its tokens preserve the input bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and vocabulary.keys() >= set(pre_tokenizers.ByteLevel.alphabet())
        and not any(map(_SPACE_INSIDE_TOKEN.search, vocabulary))
        and all(map(_is_split_safe_token, config["added_tokens"]))
    )


def _is_split_safe_token(added_token: dict) -> bool:
    content = added_token["content"]
    return not (
        content.isalpha()
        or " " in content
        or any(map(added_token.get, ("lstrip", "rstrip", "single_word")))
    )
