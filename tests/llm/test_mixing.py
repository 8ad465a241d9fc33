import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import length

from shelfscope.llm.jobs import source_mix
from shelfscope.llm.mixing import plan_mix
from tests.llm.helpers import (
    documents,
    make_edge_case_documents,
    read_rows,
    split_words,
)


def reference_targets(sizes, weights, budget):
    targets, active_sources = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source)
    }
    while True:
        total_weight = sum(weights[source] for source in active_sources)
        targets |= {
            source: budget * weights[source] / total_weight for source in active_sources
        }
        capped_targets = {
            source: 3 * sizes[source]
            for source in active_sources
            if targets[source] > 3 * sizes[source]
        }
        if not capped_targets:
            return targets
        targets, active_sources, budget = (
            targets | capped_targets,
            active_sources - set(capped_targets),
            budget - sum(capped_targets.values()),
        )


def check(decisions, weights=None, share=1.0, cut=False):
    rows_by_source = defaultdict(list)
    for row in decisions:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = weights or dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets = reference_targets(sizes, weights, share * sum(sizes.values()))
    for source, rows in rows_by_source.items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in rows
        )
        abs_error = abs(sum(row.taken for row in rows) - targets[source])
        remainders = [row.taken - row.copies * row.size for row in rows]
        assert abs_error <= (1 if cut else max(row.size for row in rows)) / 2 + 1e-6
        assert sum(map(bool, remainders)) <= cut and all(
            0 <= remainder <= row.size for remainder, row in zip(remainders, rows)
        )
        assert all(row.taken <= 3 * row.size for row in rows)
        assert max(row.copies for row in rows) <= min(
            3, 1 + min(row.copies for row in rows)
        )


@pytest.mark.parametrize("data_set", ["tiny_dir", "sample_dir"])
def test_job_meets_word_count_target_for_every_source(request, spark, data_set):
    data_dir = request.getfixturevalue(data_set)
    decisions = source_mix(spark, data_dir).collect()
    word_counts = [
        (doc_id, len(split_words(text)))
        for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text")
    ]
    assert sorted(row[:2] for row in decisions) == sorted(word_counts)
    check(decisions, cut=True)


def test_truncated_copy_keeps_leading_words_and_copies_are_numbered(spark):
    long_text = "w \n" * 50_000
    docs_df = documents(
        spark,
        [
            (1, long_text, "a"),
            (2, " one\ttwo three", "b"),
            (3, long_text, "unweighted"),
        ],
    )
    mixed_df = plan_mix(docs_df, {"a": 1, "b": 2 / 75_000}, [75_002 / 100_003]).apply(
        docs_df, cut=True, number="copy"
    )
    expected = [
        (1, 1, long_text),
        (1, 2, ("w \n" * 25_000).rstrip()),
        (2, 1, " one\ttwo"),
    ]
    assert (
        sorted((row.doc_id, row.copy, row.text) for row in mixed_df.collect())
        == expected
    )


def test_samples_are_nested_across_budgets_and_independent_of_bucket_width(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["B", "a", "hot", "tiny", "\uffff", "🌱", None],
        [2, 8, 60, 1, 9, 10, 10],
        k=1500,
    )
    docs_df = documents(
        spark,
        [
            (doc_id, "w " * rng.randrange(30), source)
            for doc_id, source in enumerate(sources)
        ],
    )
    shares = [0.0, 0.1, 1.0, 2.5, 4.0]
    mix = plan_mix(docs_df, [5, 2, 1], shares, bucket_bits=4)
    decisions = sorted(
        mix.decisions().collect(), key=lambda row: (row.doc_id, row.share)
    )
    rows_by_share = [decisions[i :: len(shares)] for i in range(len(shares))]
    for share, rows in zip(shares, rows_by_share):
        check(rows, share=share)
    assert all(
        a.copies <= b.copies
        for smaller, larger in zip(rows_by_share, rows_by_share[1:])
        for a, b in zip(smaller, larger)
    )
    assert (
        sorted(plan_mix(docs_df.repartition(3), [5, 2, 1]).decisions().collect())
        == rows_by_share[2]
    )

    mixed_df = mix.apply(docs_df, 1.0)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(
        {row.doc_id: row.copies for row in rows_by_share[2]}
    )


def test_edge_case_rows_with_named_weights_and_custom_size_column(spark):
    rows = [
        *make_edge_case_documents(),
        (70, "abc", None),
        (71, "", "empty"),
        (72, "abc", "unlisted"),
    ]
    weights = {"site": 1, None: 2.5, "empty": 4, "absent": 9}
    decisions = (
        plan_mix(documents(spark, rows), weights, size=length("text"))
        .decisions()
        .collect()
    )
    assert Counter(tuple(row[:2]) for row in decisions) == Counter(
        (row[0], len(row[1] or "")) for row in rows
    )
    check(decisions, weights)


def test_empty_input(spark):
    mix = plan_mix(docs_df := documents(spark, []), [5, 2, 1])
    assert mix.decisions().collect() == mix.apply(docs_df).collect() == []
