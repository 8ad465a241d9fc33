import random
from collections import defaultdict

import numpy as np
import pytest

from shelfscope.llm.jobs import token_totals, token_totals_with_takedowns
from shelfscope.llm.token_ledger import TokenLedger, count_tokens
from shelfscope.llm.tokenizing import TokenEncoder
from shelfscope.storage import filesystem
from tests.llm.helpers import (
    documents,
    make_edge_case_documents,
    plain_ids,
    make_random_text,
    read_rows,
    get_tokenizer_path,
)


def reference_token_totals(rows, encoder):
    totals = defaultdict(lambda: np.zeros(3, int))
    for _, text, source, lang in rows:
        totals[source, lang, encoder.version] += (
            1,
            len((text or "").encode()),
            len(plain_ids(text)),
        )
    return {group: tuple(sums) for group, sums in totals.items()}


def collect_totals_by_group(totals_df):
    return {tuple(row[:3]): tuple(row[3:]) for row in totals_df.collect()}


def test_token_totals_job_is_idempotent(spark, tiny_dir, output, encoder):
    expected = reference_token_totals(
        read_rows(tiny_dir, "documents", "doc_id", "text", "source", "lang"), encoder
    )
    assert collect_totals_by_group(token_totals(spark, tiny_dir, output)) == expected
    assert collect_totals_by_group(token_totals(spark, tiny_dir, output)) == expected


def test_totals_reflect_upserts_and_deletes_across_compaction(spark, output, encoder):
    ledger, corpus, expected_history, rng = (
        TokenLedger(spark, output, compact_after=2),
        {},
        [],
        random.Random(0),
    )
    for batch in range(4):
        deleted_ids = rng.choices(range(14), k=4)
        rows = [
            (
                doc_id,
                make_random_text(rng.random(), doc_id),
                rng.choice(["a", "b", None]),
                rng.choice(["en", None]),
            )
            for doc_id in rng.sample(range(12), 6)
        ]
        counts_df = count_tokens(documents(spark, rows).coalesce(1), encoder)
        ledger.commit(
            f"day-{batch}",
            counts_df,
            documents(spark, [(doc_id, None) for doc_id in deleted_ids]),
        )
        corpus = {
            doc_id: row for doc_id, row in corpus.items() if doc_id not in deleted_ids
        }
        corpus |= {row[0]: row for row in rows}
        expected_history.append(reference_token_totals(corpus.values(), encoder))
    ledger.commit("day-2", counts_df, counts_df)
    assert [
        collect_totals_by_group(ledger.totals(batch)) for batch in ledger.batches()
    ] == expected_history
    assert sorted(row.doc_id for row in ledger.counts().collect()) == sorted(corpus)


def test_update_affects_one_tokenizer_and_delete_affects_all(spark, output, encoder):
    ledger = TokenLedger(spark, output)
    other_encoder = TokenEncoder(get_tokenizer_path("word_bpe_49k.json"))
    docs_df = documents(spark, [(1, "one two"), (2, "three")]).coalesce(1)
    ledger.commit(
        "both",
        count_tokens(docs_df, encoder).union(count_tokens(docs_df, other_encoder)),
    )
    updates_df = count_tokens(documents(spark, [(1, "one two three four")]), encoder)
    ledger.commit("changes", updates_df, documents(spark, [(2, None)]))
    assert {row.tokenizer: row.n_tokens for row in ledger.totals().collect()} == {
        encoder.version: 4,
        other_encoder.version: 2,
    }
    ledger.commit("rest", deletions=docs_df)
    assert ledger.totals().isEmpty()


def test_batch_name_with_snapshot_suffix_preserves_earlier_counts(
    spark, output, encoder
):
    ledger = TokenLedger(spark, output)
    batch_names = ["crawl", "crawl.snapshot", "crawl.changes"]
    for doc_id, name in [*enumerate(batch_names), *enumerate(batch_names, 10)]:
        ledger.commit(
            name,
            count_tokens(documents(spark, [(doc_id, "one two")]).coalesce(1), encoder),
        )
    assert sorted(row.doc_id for row in ledger.counts().collect()) == [0, 1, 2]
    assert ledger.batches() == batch_names


def test_failed_commit_leaves_totals_unchanged_and_can_be_retried(
    spark, output, encoder, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    ledger = TokenLedger(spark, output)
    counts_df = count_tokens(documents(spark, [(1, "one two")]), encoder)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(filesystem, "create_file", raise_connection_error)
        ledger.commit("first", counts_df)
    assert ledger.totals().isEmpty()
    ledger.commit("first", counts_df)
    assert list(collect_totals_by_group(ledger.totals()).values()) == [(1, 7, 2)]


def test_counts_all_edge_case_rows_and_empty_batch_is_noop(spark, output, encoder):
    ledger = TokenLedger(spark, output)
    rows = [(*row, None, "en") for row in make_edge_case_documents()]
    ledger.commit("odd", count_tokens(documents(spark, rows), encoder))
    ledger.commit("empty", count_tokens(documents(spark, []), encoder))
    assert collect_totals_by_group(ledger.totals()) == reference_token_totals(
        rows, encoder
    )


def test_totals_after_takedowns_match_recount_of_remaining_documents(
    spark, sample_dir, encoder
):
    rows = read_rows(sample_dir, "documents", "doc_id", "text", "source", "lang")
    toxic_ids = {
        doc_id
        for doc_id, label in read_rows(sample_dir, "labels", "doc_id", "toxic")
        if label
    }
    remaining = reference_token_totals(
        [row for row in rows if row[0] not in toxic_ids], encoder
    )
    expected = {
        group: totals + remaining.get(group, (0, 0, 0))
        for group, totals in reference_token_totals(rows, encoder).items()
    }
    assert (
        toxic_ids
        and collect_totals_by_group(token_totals_with_takedowns(spark, sample_dir))
        == expected
    )


def test_later_batch_upserts_and_deletes_ids_across_int64_range(
    spark, tmp_path, output, encoder
):
    first_batch = [
        (doc_id, "one two", "a", "en") for doc_id in (-(2**63), 0, 7, 2**63 - 1)
    ]
    second_batch = [(2**63 - 1, "revised and moved", "b", None), (8, "new", "a", "en")]
    for name, rows in [
        ("1/documents", first_batch),
        ("2/documents", second_batch),
        ("2/deletions", first_batch[:2]),
    ]:
        documents(spark, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    token_totals(spark, f"{tmp_path}/1", output)
    assert collect_totals_by_group(
        token_totals(spark, f"{tmp_path}/2", output)
    ) == reference_token_totals([first_batch[2], *second_batch], encoder)
