"""Tests for tokenization, word hashing and sketching that run without Spark."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm import tokenizing
from shelfscope.llm.ragged import Ragged, lengths_to_bounds, rebatch_by_key
from shelfscope.llm.setsketch import JointLikelihood, merge, sketch
from shelfscope.llm.tokenizing import TokenEncoder
from shelfscope.llm.verification import SimilarityConfig
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    plain_ids,
    read_rows,
    get_tokenizer_path,
    split_words,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2028",
    "\x1f",
    "a",
    "B",
    "é",
    "'",
    "'s",
    "'ll",
    ",",
    ".",
    "7",
]
FRAGMENTS += ["×", "÷", "ж", "!", "<|endoftext|>"]
text_lists_strategy = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=8,
)


def encode_texts(encoder, texts):
    return [
        ids.tolist()
        for ids in encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(text_lists_strategy)
def test_token_ids_match_whole_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encodes_edge_case_and_sample_texts_with_both_tokenizers(tiny_dir, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *[text for (text,) in read_rows(tiny_dir, "documents", "text")],
    ]
    assert encode_texts(TokenEncoder(get_tokenizer_path(name)), texts) == [
        plain_ids(text, name) for text in texts
    ]


def test_repeated_words_are_encoded_once(encoder):
    with mock.patch.object(
        tokenizing, "_encode_each", wraps=tokenizing._encode_each
    ) as encode_spy:
        encode_texts(encoder, ["much the same, " * 1000] * 10)
    assert sum(len(call.args[0].values) for call in encode_spy.call_args_list) < 30


@settings(max_examples=300, deadline=None, database=None)
@given(text_lists_strategy)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    def reference_shingles(text):
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[start : start + 2]) for start in range(max(1, len(words) - 1))
        } - {()}

    actual = [
        set(row)
        for chunk in SimilarityConfig(2).shingle_sets(pa.array(texts, pa.string()))
        for row in chunk.rows()
    ]
    expected = list(map(reference_shingles, texts))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def sketches(sets):
    return sketch(Ragged(np.concatenate(sets), lengths_to_bounds(list(map(len, sets)))))


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    left, right, union, empty = sketches(
        [elements[:150_000], elements[90_000:], elements, elements[:0]]
    )
    assert (
        (merge(left, right) == union).all()
        and (left != union).any()
        and not empty.any()
    )


@pytest.mark.parametrize(
    "common, only_left, only_right", [(8, 1, 1), (400, 100, 0), (100, 150, 150)]
)
def test_joint_estimate_is_unbiased_and_no_worse_than_register_match_rate(
    common, only_left, only_right
):
    union_size = common + only_left + only_right
    unions = np.random.default_rng(1).integers(
        2**64, size=(2000, union_size), dtype=np.uint64
    )
    left = sketches(unions[:, : union_size - only_right])
    right = sketches(unions[:, only_left:])
    sizes = np.full(2000, union_size - only_right), np.full(
        2000, union_size - only_left
    )
    estimates = JointLikelihood(left, right, *sizes).estimate()
    match_rates = (left == right).mean(axis=1)
    jaccard = common / union_size
    assert (
        estimates.mean() == pytest.approx(jaccard, abs=0.005)
        and estimates.std() <= 1.02 * match_rates.std()
    )
    assert match_rates.std() == pytest.approx(
        np.sqrt(jaccard * (1 - jaccard) / left.shape[1]), rel=0.1
    )


@given(st.lists(st.integers(0, 5)), st.integers(1, 6))
@settings(database=None, deadline=None)
def test_rebatch_by_key_keeps_each_group_in_one_batch(keys, batch_size):
    rows = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    input_batches = (
        rows[start : start + batch_size] for start in range(0, len(keys), batch_size)
    )
    batches = [
        batch["key"].to_pylist() for batch in rebatch_by_key(input_batches, "key")
    ]
    assert sum(batches, []) == sorted(keys) and all(
        a[-1] != b[0] for a, b in zip(batches, batches[1:])
    )
