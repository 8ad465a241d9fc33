"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

A batch never recounts the corpus. New counts are recorded as positive entries,
replaced or deleted counts as negative entries (retractions), and the aggregated
deltas are added to the previous totals. Entries and totals are written to one
directory and committed atomically. Commits are idempotent per batch name.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length
from pyspark.sql.types import StructType

from shelfscope.llm.tables import doc_id
from shelfscope.llm.tokenizing import TokenEncoder
from shelfscope.storage.commits import Commit, CommitFolder
from shelfscope.storage.filesystem import join
from shelfscope.storage.tables import create_empty_table

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("n_documents", "n_bytes", "n_tokens")

_TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_documents bigint, n_bytes bigint, n_tokens bigint"
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"
# Every commit label gets one of these suffixes, so a batch name cannot be mistaken for the commit type.
_CHANGES, _SNAPSHOT = ".changes", ".snapshot"


def count_tokens(docs: DataFrame, encoder: TokenEncoder) -> DataFrame:
    """Return ``(doc_id, source, lang, tokenizer, n_documents, n_bytes, n_tokens)`` for each input row.

    Null or empty text counts as one document with zero bytes and zero tokens. Long texts are
    encoded in full, so memory use grows with text length. Empty input gives empty output.
    """

    def append_token_counts(table: pa.Table) -> list[pa.RecordBatch]:
        counts = pa.array(map(len, encoder.encode(table["text"])), pa.int64())
        return (
            table.drop_columns("text")
            .combine_chunks()
            .append_column("n_tokens", counts)
            .to_batches()
        )

    input_df = docs.select(
        doc_id(),
        col("source").cast("string"),
        col("lang").cast("string"),
        lit(encoder.version).alias("tokenizer"),
        lit(1).cast("bigint").alias("n_documents"),
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "text",
    )
    return input_df.mapInArrow(
        lambda batches: encoder.over(batches, append_token_counts), _ENTRIES_SCHEMA
    )


class TokenLedger:
    """Per-document token counts and totals stored at ``path``. Supports a single writer at a time.

    Entries are compacted into a snapshot every ``compact_after`` batches, so
    looking up previous counts never reads more than that many batches.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 32):
        self._spark = spark
        self._folder = CommitFolder(spark, path)
        self._compact_after = compact_after

    def commit(
        self,
        batch_name: str,
        counts: DataFrame | None = None,
        deletions: DataFrame | None = None,
    ) -> None:
        """Apply a batch of upserts and deletions. Does nothing if ``batch_name`` is already committed.

        ``counts`` is the output of ``count_tokens`` and is upserted by ``doc_id``
        and tokenizer. An update may move a document to another source or
        language. ``deletions`` holds the ``doc_id`` of each document to remove
        from the totals of all tokenizers.

        Deletions are applied first; unknown or duplicate ones have no effect. Rows
        of ``counts`` with the same id are all counted, and are later updated or
        deleted together. Rows with a null id are insert-only. A null source or
        language forms its own group.
        """
        if batch_name in self.batches():
            return
        history = self._folder.commits()
        should_compact = len(_commits_since_snapshot(history)) >= self._compact_after
        empty_df = self._read(_ENTRIES_SCHEMA, [])

        def write_commit(folder: str) -> None:
            upserts = self._store(
                empty_df if counts is None else counts.to(empty_df.schema),
                folder,
                "added",
            )
            deleted_ids = (empty_df if deletions is None else deletions).select(
                doc_id()
            )
            retractions = (
                self._withdrawals(history, upserts, deleted_ids)
                if history
                else empty_df
            )
            entries = upserts.unionByName(self._store(retractions, folder, "withdrawn"))
            self._store(
                _aggregate_entries(
                    self.totals().unionByName(entries.drop("doc_id")), GROUP_COLUMNS
                ),
                folder,
                "totals",
            )
            if should_compact:
                snapshot_df = _aggregate_entries(
                    self._entries(history).unionByName(entries),
                    ["doc_id", *GROUP_COLUMNS],
                )
                self._store(snapshot_df.orderBy("doc_id"), folder, "snapshot")

        self._folder.commit(
            write_commit, batch_name + (_SNAPSHOT if should_compact else _CHANGES)
        )

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [commit.label.rpartition(".")[0] for commit in self._folder.commits()]

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return the totals of each non-empty group after batch ``as_of``, or after the latest batch by default."""
        history = self._folder.commits()
        if as_of is not None:
            history = history[: self.batches().index(as_of) + 1]
        return self._read(
            _TOTALS_SCHEMA, [join(commit.path, "totals") for commit in history[-1:]]
        )

    def counts(self) -> DataFrame:
        """Return the current counts for every document."""
        return _aggregate_entries(
            self._entries(self._folder.commits()), ["doc_id", *GROUP_COLUMNS]
        )

    def _withdrawals(
        self, history: Sequence[Commit], upserts: DataFrame, deleted_ids: DataFrame
    ) -> DataFrame:
        """Build retractions by negating the current counts of updated and deleted documents."""
        changed_keys = upserts.select("doc_id", "tokenizer").unionByName(
            deleted_ids, allowMissingColumns=True
        )
        changed_keys = changed_keys.distinct().toDF("touched_id", "touched_tokenizer")
        # The range filter is pushed down to the scan, so a batch of new ids reads little more than Parquet footers.
        min_id, max_id = (
            upserts.select("doc_id")
            .union(deleted_ids)
            .agg(F.min("doc_id"), F.max("doc_id"))
            .first()
        )
        same_tokenizer = coalesce("touched_tokenizer", "tokenizer") == col("tokenizer")
        existing_df = self._entries(history).filter(
            col("doc_id").between(min_id, max_id)
        )
        existing_df = existing_df.join(
            changed_keys,
            (col("doc_id") == col("touched_id")) & same_tokenizer,
            "left_semi",
        )
        return _aggregate_entries(existing_df, ["doc_id", *GROUP_COLUMNS]).withColumns(
            {name: -col(name) for name in MEASURE_COLUMNS}
        )

    def _entries(self, history: Sequence[Commit]) -> DataFrame:
        paths = [
            join(commit.path, table_name)
            for commit in _commits_since_snapshot(history)
            for table_name in (
                ["snapshot"]
                if commit.label.endswith(_SNAPSHOT)
                else ["added", "withdrawn"]
            )
        ]
        return self._read(_ENTRIES_SCHEMA, paths)

    def _read(self, schema: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_table(self._spark, StructType.fromDDL(schema))
        return self._spark.read.schema(schema).parquet(*paths)

    def _store(self, df: DataFrame, folder: str, table_name: str) -> DataFrame:
        df.write.parquet(join(folder, table_name))
        return self._spark.read.schema(df.schema).parquet(join(folder, table_name))


def _commits_since_snapshot(history: Sequence[Commit]) -> Sequence[Commit]:
    snapshot_indices = [
        index
        for index, commit in enumerate(history)
        if commit.label.endswith(_SNAPSHOT)
    ]
    return history[max(snapshot_indices, default=0) :]


def _aggregate_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    aggregated_df = entries.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in MEASURE_COLUMNS]
    )
    return aggregated_df.filter(col("n_documents") != 0)
