import hashlib
import math
import re
import string
import zlib
from collections import Counter

import pytest

from shelfscope.llm import importance
from shelfscope.llm.importance import (
    HashedNgrams,
    sample_documents,
    fit_importance,
    resample,
)
from shelfscope.llm.jobs import importance_sample
from tests.llm.helpers import (
    documents,
    make_edge_case_documents,
    make_random_text,
    read_rows,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def reference_buckets(text, features):
    words = reference_words(text)
    ngrams = [
        words[start : start + n]
        for n in range(1, features.longest + 1)
        for start in range(len(words) - n + 1)
    ]
    return [zlib.crc32(" ".join(ngram).encode()) % features.buckets for ngram in ngrams]


def reference_sample(rows, target_texts, features, percent, min_words, seed):
    raw_counts = Counter(
        bucket for _, text in rows for bucket in reference_buckets(text, features)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in reference_buckets(text, features)
    )
    raw_total = raw_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    scored_rows, eligible_rows = [], []
    for doc_id, text in rows:
        buckets = reference_buckets(text, features)
        weight = sum(map(log_ratios.get, buckets)) // max(1, len(buckets))
        id_hash = int(
            hashlib.sha256(
                f"{seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored_rows.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
        eligible_rows += scored_rows[-1:] * (len(reference_words(text)) >= min_words)
    eligible_rows.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(
        eligible_rows[: percent * len(eligible_rows) // 100], start=1
    ):
        row[4] = rank
    return Counter(map(tuple, scored_rows))


def test_job_matches_reference_implementation(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    target_texts = [text for (text,) in read_rows(sample_dir, "benchmark", "text")]
    result_df = importance_sample(spark, sample_dir)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    assert Counter(map(tuple, result_df.collect())) == reference_sample(
        rows, target_texts, HashedNgrams(1), 10, 20, 2024
    )


@pytest.mark.parametrize("percent, min_words", [(0, 0), (50, 1), (100, 0)])
def test_edge_case_rows_with_higher_order_ngrams(
    spark, small_batches, percent, min_words
):
    rows = [
        *make_edge_case_documents(),
        (70, "Snake_case ÄB@ab `Z{z"),
        *[(71, "tied rows")] * 9,
    ]
    target_texts = ["many short É words", None, "", "twice"]
    features = HashedNgrams(3, 97)
    docs_df = documents(spark, rows).repartition(3)
    model = fit_importance(
        docs_df, documents(spark, list(enumerate(target_texts))), features
    )
    result_df = sample_documents(docs_df, model, percent, min_words=min_words, seed=5)
    assert Counter(map(tuple, result_df.collect())) == reference_sample(
        rows, target_texts, features, percent, min_words, 5
    )


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_chunking_long_text_does_not_drop_or_duplicate_ngrams(monkeypatch, longest):
    monkeypatch.setattr(importance, "_SLICE_BYTES", 9)
    text = make_random_text(1, 300, vocabulary=500) + " " * 40 + "x" * 30 + " y"
    features = HashedNgrams(longest)
    actual = [bucket for _, buckets in features.of(text.encode()) for bucket in buckets]
    assert Counter(actual) == Counter(reference_buckets(text, features))


def test_resampled_rows_resemble_target_and_are_unchanged(spark):
    rows = [
        (doc_id, make_random_text(doc_id, 40, vocabulary=30 if doc_id < 20 else 50_000))
        for doc_id in range(200)
    ]
    docs_df = documents(spark, rows + rows[:5])
    model = fit_importance(
        docs_df, documents(spark, [(0, make_random_text(-1, 2_000_000, vocabulary=30))])
    )
    sampled_df = resample(docs_df, model)
    ranked_df = sample_documents(docs_df, model).dropna(subset="rank")
    assert Counter(row.doc_id for row in sampled_df.collect()) == Counter(
        row.doc_id for row in ranked_df.collect()
    )
    assert (
        sampled_df.columns == docs_df.columns
        and sampled_df.count() == 20
        and sampled_df.filter("doc_id < 20").count() >= 17
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "word " * 30)])
    assert sample_documents(empty_df, fit_importance(empty_df, single_doc_df)).isEmpty()
    assert [
        row.rank
        for row in sample_documents(
            single_doc_df, fit_importance(single_doc_df, empty_df), 100
        ).collect()
    ] == [1]
