import random
from collections import Counter, defaultdict

import numpy as np

from shelfscope.llm.jobs import packed_pieces
from shelfscope.llm.packing import DocumentPiece, pack_best_fit, pack_documents
from tests.llm.helpers import (
    crc,
    documents,
    make_edge_case_documents,
    plain_ids,
    read_rows,
    unpack_token_ids,
)


def pieces(sizes):
    return (
        DocumentPiece(doc_id, 0, size, np.zeros(size))
        for doc_id, size in enumerate(sizes)
    )


def test_best_fit_selects_tightest_window_and_emits_fullest():
    windows = list(pack_best_fit(pieces([5, 7, 2, 6, 10, 4]), length=10, most_open=2))
    assert [
        ([len(piece.ids) for piece in window.pieces], window.leftover)
        for window in windows
    ] == [
        ([7, 2], False),
        ([10], False),
        ([6, 4], False),
        ([5], True),
    ]


def test_best_fit_respects_open_window_limit():
    sizes = random.Random(0).choices(range(51, 100), k=500)
    assert (
        sum(
            window.leftover
            for window in pack_best_fit(pieces(sizes), length=100, most_open=8)
        )
        == 8
    )


def test_job_packs_each_token_once_with_low_padding(spark, sample_dir):
    rows = packed_pieces(spark, sample_dir).collect()
    ids_by_doc = {
        doc_id: [*plain_ids(text), 0]
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    }
    assert sorted(tuple(row[:5]) for row in rows) == sorted(
        (
            doc_id,
            start,
            len(ids[start : start + 1024]),
            crc(ids[start : start + 1024]),
            len(ids),
        )
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 1024)
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 1024 and sum(
        sequence_lengths.values()
    ) > 0.99 * 1024 * len(sequence_lengths)


def test_packs_edge_case_rows_losslessly_with_few_windows_and_multiple_merges(
    spark, encoder, small_batches
):
    rows = [
        *make_edge_case_documents(),
        *[(100 + size, "word " * size) for size in range(90)],
    ]
    packed_df = pack_documents(
        documents(spark, rows),
        encoder,
        100,
        end_id=9,
        pad_id=7,
        open_windows=2,
        tasks_per_merge=3,
    )
    sequences, actual = packed_df.collect(), Counter()
    for sequence in sequences:
        ids = unpack_token_ids(sequence.ids)
        assert ids[sequence.n_tokens :] == [7] * (
            100 - sum(piece.length for piece in sequence.pieces)
        )
        actual.update(
            (piece.doc_id, piece.start, *ids[piece.offset :][: piece.length])
            for piece in sequence.pieces
        )
    tokenized_docs = [(doc_id, [*plain_ids(text), 9]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 100])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 100)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_merges_leftovers_from_different_tasks_into_one_sequence(spark, encoder):
    docs_df = documents(spark, [(doc_id, "short") for doc_id in range(6)]).repartition(
        6
    )
    assert [
        sequence.n_tokens for sequence in pack_documents(docs_df, encoder).collect()
    ] == [12]


def test_empty_input_returns_no_sequences(spark, encoder):
    assert pack_documents(documents(spark, []), encoder).collect() == []
