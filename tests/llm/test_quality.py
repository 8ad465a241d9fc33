import random
import re
import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscope.llm import nbsvm, quality
from shelfscope.llm.jobs import quality_scores
from shelfscope.llm.nbsvm import fit_svm, log_count_ratios
from shelfscope.llm.quality import quality_score, train_quality_model
from shelfscope.llm.ragged import iter_text_chunks
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    make_random_text,
    read_rows,
    table,
    split_words,
)


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_label_table(spark, rows):
    return table(spark, rows, doc_id="int64", quality="int32")


def scores(spark, model, rows):
    return [
        row[0]
        for row in documents(spark, rows).select(quality_score(spark, model)).collect()
    ]


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "quality"))
    actual = sorted(quality_scores(spark, sample_dir).collect())
    assert [(row.doc_id,) for row in actual] == sorted(
        read_rows(sample_dir, "documents", "doc_id")
    )
    assert all(
        row.held_out == held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in actual
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in actual if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9

    shutil.copy(Path(sample_dir, "documents.parquet"), tmp_path)
    flipped_labels = [label ^ held_out(doc_id) for doc_id, label in labels.items()]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == actual


def test_coordinate_descent_converges_near_hinge_loss_optimum():
    rng = np.random.default_rng(0)
    indicators = rng.random((200, 12)) < 0.4
    labels = indicators @ rng.normal(size=12) + rng.normal(size=200) > 0
    examples = list(map(np.flatnonzero, indicators))
    ratios = log_count_ratios(examples, labels, 12)
    signed_features = (
        np.column_stack([indicators * ratios, np.ones(200)])
        * np.where(labels, 1, -1)[:, None]
    )

    def objective(weights):
        return (
            weights @ weights / 2
            + 0.1 * np.maximum(0, 1 - signed_features @ weights).sum()
        )

    reference_weights = np.zeros(13)
    for step in range(1, 5000):
        reference_weights -= (
            reference_weights
            - 0.1 * signed_features[signed_features @ reference_weights < 1].sum(axis=0)
        ) / step
    svm = fit_svm(examples, labels, 12, cost=0.1, seed=0)
    assert objective(np.append(svm.weights / ratios, svm.bias)) == pytest.approx(
        objective(reference_weights), rel=0.02
    )


def test_scores_long_text_without_truncation_and_handles_edge_case_rows(spark):
    # Synthetic spam for this test.
    rows = [
        (doc_id, make_random_text(doc_id, 40, 30) + " BUY NOW!!!" * (doc_id % 2))
        for doc_id in range(100, 200)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id, _ in rows] * 2 + [
        (100, 0),
        (0, 1),
        (1, None),
        (None, 0),
        (999, 0),
    ]
    model = train_quality_model(
        documents(spark, rows + make_edge_case_documents()),
        make_label_table(spark, labels),
    )
    clean_score, spam_score = scores(
        spark,
        model,
        [
            (1, make_random_text(0, 200_000, 30) + suffix)
            for suffix in ("", " BUY NOW!!!")
        ],
    )
    assert spam_score < clean_score and clean_score > 0.5
    edge_scores = scores(spark, model, make_edge_case_documents())
    assert (
        len(edge_scores) == len(make_edge_case_documents())
        and all(0 <= score <= 1 for score in edge_scores)
        and len(set(edge_scores[:4])) == 1
    )


@pytest.mark.parametrize("bound", [{"max_examples": 10}, {"max_indicators": 130}])
def test_training_sample_respects_size_limits(spark, monkeypatch, bound):
    monkeypatch.setattr(quality, "fit_calibrated", lambda examples, *_: len(examples))
    docs_df = documents(
        spark, [(doc_id, make_random_text(doc_id, 5)) for doc_id in range(100)]
    )
    labels_df = make_label_table(
        spark, [(doc_id, random.Random(doc_id).randrange(2)) for doc_id in range(100)]
    )
    assert 8 <= train_quality_model(docs_df, labels_df, **bound) <= 10


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    model = train_quality_model(
        documents(spark, [(1, "a"), (2, "b")]), make_label_table(spark, labels)
    )
    assert scores(spark, model, [(1, "a"), (3, None)]) == pytest.approx([expected] * 2)
    assert scores(spark, model, []) == []


def plain_ngrams(text):
    def char_class(character):
        return re.sub(
            "[0-9]",
            "0",
            re.sub("[A-Z]", "A", re.sub(r"[a-z]|[^\x00-\x7F]", "a", character)),
        )

    words = split_words(text)
    shapes = [
        (char_class(word[0]), char_class(word[-1]), word == previous)
        for word, previous in zip(words, [None, *words])
    ]
    ngram_specs = [(words, width) for width in (1, 2)] + [
        (shapes, width) for width in (1, 2, 3, 5)
    ]
    return {
        (n, *tokens[i : i + n])
        for tokens, n in ngram_specs
        for i in range(max(bool(tokens), len(tokens) - n + 1))
    }


def test_ngrams_ratios_and_scores_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS[:9],
        "word word Word 12 word!",
        "trailing word word",
        "Word 12",
    ]
    reference = list(map(plain_ngrams, texts))
    labels = np.arange(len(texts)) % 3 == 0
    hashed = [
        row
        for chunk in iter_text_chunks(pa.array(texts))
        for row in quality._extract_ngram_features(chunk).rows()
    ]

    def sort_by_occurrence(feature_sets):
        return sorted(
            ([feature in features for features in feature_sets], repr(feature), feature)
            for feature in set().union(*map(set, feature_sets))
        )

    # N-grams are identified by the texts they occur in, so the sorted lists pair each with a feature of the same ratio.
    assert [mask for mask, *_ in sort_by_occurrence(hashed)] == [
        mask for mask, *_ in sort_by_occurrence(reference)
    ]
    ratios = {
        ngram: np.log(
            (np.mean(np.array(mask)[labels]) + 1 / 4)
            / (np.mean(np.array(mask)[~labels]) + 1 / 4)
        )
        for mask, _, ngram in sort_by_occurrence(reference)
    }
    model = nbsvm.LinearModel(log_count_ratios(hashed, labels, 2**21) / 20, 0.3)
    expected = [
        1 / (1 + np.exp(-0.3 - sum(map(ratios.get, ngrams)) / 20))
        for ngrams in reference
    ]
    assert scores(spark, model, list(enumerate(texts))) == pytest.approx(expected)


def test_fit_with_conflicting_labels_converges_or_raises(monkeypatch):
    examples = [np.arange(3000)] * 5 + [np.arange(3000, 3010)] * 20
    labels = np.arange(25) < 4
    svm = fit_svm(examples, labels, 3010, cost=0.1, seed=0)
    assert svm.weights[:3000].sum() + svm.bias == pytest.approx(1, abs=0.1)
    monkeypatch.setattr(nbsvm, "_MOST_EPOCHS", 1)
    with pytest.raises(nbsvm.NotConvergedError):
        fit_svm(examples, labels, 3010, cost=0.1, seed=0)
