"""Pack documents into fixed-length training sequences with online, bounded-space best-fit bin packing.

A document is split only if it is longer than a sequence: its full-length pieces
are emitted immediately, and the remainder is packed like a short document. Each
task keeps a bounded number of windows (bins) open and adds a piece to the one
with the tightest fit. If none fits and the limit is reached, the fullest is emitted.
Windows still open when the tasks finish are unpacked and repacked with best-fit
decreasing, a few tasks at a time. Each merge leaves at most one window half
empty, and those are merged once more. Only leftover windows are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, batched
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, inline, shiftright, substring
from pyspark.sql.pandas.types import from_arrow_schema

from shelfscope.llm.tables import doc_id
from shelfscope.llm.tokenizing import TokenEncoder
from shelfscope.storage.scratch import materialize

_ID_TYPE = np.dtype("<u4")
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
        "leftover": pa.bool_(),
    }
)
# A sequence id has the task or merge number in its high bits and a counter in this many low bits.
_COUNTER_BITS = 32
_FIRST_MERGE_COUNTS_FROM = 2 * 2**30
_LAST_MERGE_COUNTS_FROM = 3 * 2**30
_TOKENS_PER_BATCH = 2**18
_ROWS_PER_PAGE = 256


class DocumentPiece(NamedTuple):
    """A slice of token ``ids``, beginning at offset ``start`` of a document with ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class PackingWindow:
    """A sequence being packed. ``leftover`` marks a window that was still open when the input ended."""

    room: int
    pieces: list[DocumentPiece] = field(default_factory=list)
    leftover: bool = False

    def holds(self, document_id: int | None) -> bool:
        """Return whether the window contains a piece of the given document."""
        return document_id is not None and any(
            piece.doc_id == document_id for piece in self.pieces
        )


def pack_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    length: int = 1024,
    *,
    end_id: int = 0,
    pad_id: int = 0,
    open_windows: int = 512,
    tasks_per_merge: int = 4,
    repeats_apart: bool = False,
) -> DataFrame:
    """Pack documents into ``(sequence_id, n_tokens, ids, pieces)`` rows that contain every token exactly once.

    ``ids`` holds ``length`` little-endian uint32 token ids, padded with
    ``pad_id`` after the first ``n_tokens``. ``pieces`` lists ``(doc_id, start,
    length, doc_tokens, offset)``, mapping each document slice to its position
    in the sequence. Sequence ids are unique but not consecutive.

    ``end_id`` is appended to each document, so a null or empty text yields only that token.
    Rows with a duplicate or null id are treated as separate documents; with ``repeats_apart``,
    documents with the same id never share a sequence. An empty input yields no sequences.
    """
    if min(length, open_windows, tasks_per_merge) < 1:
        raise ValueError("length, open_windows and tasks_per_merge must be positive")

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentPiece]:
        end_token = np.array([end_id], _ID_TYPE)
        for document_id, ids in encoder.documents(batches):
            ids = np.concatenate([ids, end_token])
            for start in range(0, len(ids), length):
                yield DocumentPiece(
                    document_id, start, len(ids), ids[start : start + length].copy()
                )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << _COUNTER_BITS
        return _sequence_batches(
            pack_best_fit(
                split_documents(batches), length, open_windows, repeats_apart
            ),
            first_id,
            length,
            pad_id,
        )

    def merge_sequences(
        sequences: DataFrame, fan_in: int, counter_start: int
    ) -> DataFrame:
        def repack_group(key: tuple[pa.Scalar, ...], windows: pa.Table) -> pa.Table:
            pieces = sorted(
                _unpack_sequences(windows.sort_by("sequence_id")),
                key=lambda piece: -len(piece.ids),
            )
            repacked = pack_best_fit(pieces, length, windows_per_merge, repeats_apart)
            first_id = (key[0].as_py() << _COUNTER_BITS) + counter_start
            return pa.Table.from_batches(
                _sequence_batches(repacked, first_id, length, pad_id), _SEQUENCES_SCHEMA
            )

        merge_no = floor(shiftright("sequence_id", _COUNTER_BITS) / fan_in)
        return (
            sequences.withColumn("merge_no", merge_no)
            .groupBy("merge_no")
            .applyInArrow(repack_group, schema)
        )

    schema = from_arrow_schema(_SEQUENCES_SCHEMA)
    windows_per_merge = open_windows * tasks_per_merge
    is_leftover = col("leftover")
    is_half_empty = col("n_tokens") <= length // 2
    packed_df = materialize(
        docs.select(doc_id(), "text").mapInArrow(pack_partition, schema),
        rows_per_page=_ROWS_PER_PAGE,
    )
    first_merge_df = materialize(
        merge_sequences(
            packed_df.where(is_leftover), tasks_per_merge, _FIRST_MERGE_COUNTS_FROM
        )
    )
    last_merge_df = merge_sequences(
        first_merge_df.where(is_half_empty), windows_per_merge, _LAST_MERGE_COUNTS_FROM
    )
    return (
        packed_df.where(~is_leftover)
        .union(first_merge_df.where(~is_half_empty))
        .union(last_merge_df)
        .drop("leftover")
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with ``ids`` sliced to that piece's tokens."""
    pieces_df = sequences.select("sequence_id", inline("pieces"), "ids")
    bytes_per_token = _ID_TYPE.itemsize
    first_byte = (col("offset") * bytes_per_token + 1).cast("int")
    byte_count = (col("length") * bytes_per_token).cast("int")
    return pieces_df.withColumn("ids", substring("ids", first_byte, byte_count))


def pack_best_fit(
    pieces: Iterable[DocumentPiece],
    length: int,
    most_open: int,
    repeats_apart: bool = False,
) -> Iterator[PackingWindow]:
    """Pack the pieces in input order using best fit, keeping at most ``most_open`` windows open."""
    free_space = attrgetter("room")
    open_windows: list[PackingWindow] = []
    for piece in pieces:
        best_index = bisect_left(open_windows, len(piece.ids), key=free_space)
        while (
            repeats_apart
            and best_index < len(open_windows)
            and open_windows[best_index].holds(piece.doc_id)
        ):
            best_index += 1
        window = (
            open_windows.pop(best_index)
            if best_index < len(open_windows)
            else PackingWindow(length)
        )
        window.pieces.append(piece)
        window.room -= len(piece.ids)
        if not window.room:
            yield window
            continue
        if len(open_windows) == most_open:
            yield open_windows.pop(0)
        insort(open_windows, window, key=free_space)
    for window in open_windows:
        window.leftover = True
        yield window


def _sequence_batches(
    windows: Iterable[PackingWindow], first_id: int, length: int, pad_id: int
) -> Iterator[pa.RecordBatch]:
    padding = np.full(length, pad_id, _ID_TYPE)

    def build_row(sequence_id: int, window: PackingWindow) -> tuple:
        lengths = [len(piece.ids) for piece in window.pieces]
        spans = [
            (piece.doc_id, piece.start, size, piece.doc_tokens, offset)
            for piece, size, offset in zip(
                window.pieces, lengths, accumulate(lengths, initial=0)
            )
        ]
        ids = b"".join(
            [*(piece.ids for piece in window.pieces), padding[: window.room]]
        )
        return sequence_id, length - window.room, ids, spans, window.leftover

    for batch in batched(
        enumerate(windows, first_id), max(1, _TOKENS_PER_BATCH // length)
    ):
        yield pa.record_batch(
            list(zip(*[build_row(*id_and_window) for id_and_window in batch])),
            schema=_SEQUENCES_SCHEMA,
        )


def _unpack_sequences(sequences: pa.Table) -> Iterator[DocumentPiece]:
    for sequence in sequences.select(["ids", "pieces"]).to_pylist():
        ids = np.frombuffer(sequence["ids"], _ID_TYPE)
        for span in sequence["pieces"]:
            piece_ids = ids[span["offset"] : span["offset"] + span["length"]]
            yield DocumentPiece(
                span["doc_id"], span["start"], span["doc_tokens"], piece_ids
            )
