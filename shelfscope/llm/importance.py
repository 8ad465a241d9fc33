"""Sample documents that resemble a target corpus, using importance resampling on hashed n-grams.

Based on Xie et al., "Data selection for language models via importance resampling",
2023. Text is never decoded: a 256-byte translation table lowercases it and replaces
separators with spaces, ``bytes.split`` tokenizes it, and each n-gram's checksum seeds
that of the (n+1)-gram. Each task emits at most one count per bucket, and scoring does
not shuffle text. Scores are fixed-point integers (thousandths), so runs are deterministic.
"""

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    conv,
    desc,
    explode,
    floor,
    lit,
    ln,
    sequence,
    sha2,
    substring,
    when,
)

from shelfscope.llm.tables import document_key, to_keyed_rows
from shelfscope.operators.ranking import with_row_number
from shelfscope.storage.scratch import materialize

MOST_BUCKETS = 2**22

# Translation table: lowercase ASCII letters, keep digits and non-ASCII bytes, and map everything else to a space.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_SLICE_BYTES = 2**20
_UNIT = 1000


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that buckets space-joined n-grams of 1 to ``longest`` words by their CRC-32."""

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self):
        if self.longest < 1 or not 1 <= self.buckets <= MOST_BUCKETS:
            raise ValueError(
                f"N-grams need at least one word, and between 1 and {MOST_BUCKETS} buckets"
            )

    def of(self, text: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(n, buckets)`` pairs covering each n-gram of a UTF-8 text once, in chunks of about 1 MiB of text."""
        normalized, start, words = text.translate(_WORD_BYTES), 0, []
        while start < len(normalized):
            end = normalized.find(b" ", start + _SLICE_BYTES) + 1 or len(normalized)
            overlap = min(len(words), self.longest - 1)
            words = words[len(words) - overlap :] + normalized[start:end].split()
            checksums = list(map(zlib.crc32, words))
            start = end
            prefixed_words = [b" " + word for word in words] if self.longest > 1 else []
            for n in range(1, self.longest + 1):
                yield n, np.array(
                    checksums[max(0, overlap - n + 1) :], np.int64
                ) % self.buckets
                checksums = list(map(zlib.crc32, prefixed_words[n:], checksums))


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios (``gains``) of the target to the source corpus, in thousandths."""

    features: HashedNgrams
    gains: np.ndarray


def count_ngram_buckets(texts: DataFrame, features: HashedNgrams) -> list[int]:
    """Count the n-grams of the ``text`` column per hash bucket, across all rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in _iter_utf8_bytes(batch["text"]):
                for _, buckets in features.of(text):
                    counts.update(buckets.tolist())
        if counts:
            yield pa.record_batch(
                {"bucket": list(counts), "count": list(counts.values())}
            )

    partial_counts_df = texts.select(col("text").cast("string")).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = dict(partial_counts_df.groupBy("bucket").sum("count").collect())
    return [totals.get(bucket, 0) for bucket in range(features.buckets)]


def fit_importance(
    docs_df: DataFrame, target_df: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit an importance model by comparing the n-gram distributions of ``target_df`` and ``docs_df``.

    Both use add-one smoothing, so a corpus with no words has a uniform distribution.
    """
    source_counts = count_ngram_buckets(docs_df, features)
    target_counts = count_ngram_buckets(target_df, features)
    source_total, target_total = (
        float(sum(counts) + features.buckets)
        for counts in (source_counts, target_counts)
    )
    ratios = [
        (t + 1) * source_total / ((s + 1) * target_total)
        for s, t in zip(source_counts, target_counts)
    ]
    return ImportanceModel(
        features,
        np.array([math.floor(_UNIT * math.log(ratio)) for ratio in ratios], np.int32),
    )


def sample_documents(
    docs_df: DataFrame,
    model: ImportanceModel,
    percent: int = 10,
    *,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, n_features, weight, score, rank)`` per row; ``rank`` is 1-based, or null if not sampled.

    ``weight`` is the mean log-likelihood ratio of a text's n-grams, rounded down.
    ``score`` adds Gumbel noise from a hash of ``seed`` and ``doc_id``, so taking the
    top scores samples without replacement. The sample size is ``percent`` percent of
    the rows with at least ``min_words`` words, rounded down; ties go to the smaller id.

    Null or empty text has no features and weight 0; very long text is processed in
    chunks. A null id is hashed as an empty string and sorts last in ties. Duplicate
    rows are counted and ranked separately. Empty input gives empty output, and other
    columns are ignored.
    """
    scored_df = _score_and_sample(docs_df, model, percent, min_words, seed)
    return scored_df.select("key.doc_id", "n_features", "weight", "score", "rank")


def resample(
    docs_df: DataFrame,
    model: ImportanceModel,
    percent: int = 10,
    *,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return the input rows selected by ``sample_documents``, unchanged."""
    sample_counts_df = materialize(
        _score_and_sample(docs_df, model, percent, min_words, seed)
        .dropna(subset="rank")
        .groupBy("key")
        .count()
    )
    sampled_df = (
        to_keyed_rows(docs_df).join(sample_counts_df, "key").dropDuplicates(["key"])
    )
    return sampled_df.select("row", explode(sequence(lit(1), "count"))).select("row.*")


def _score_and_sample(
    docs_df: DataFrame, model: ImportanceModel, percent: int, min_words: int, seed: int
) -> DataFrame:
    if not 0 <= percent <= 100:
        raise ValueError(
            f"The percentage to draw must lie between 0 and 100: {percent}"
        )
    scored_df = materialize(
        _compute_importance_weights(docs_df, model).withColumn(
            "score", col("weight") + _gumbel_noise(seed)
        )
    )
    is_eligible = col("n_words") >= min_words
    # Safe to collect: scores are logs of 64-bit counts in thousandths, so there are under 120,000 distinct values.
    histogram = scored_df.filter(is_eligible).groupBy("score").count().collect()
    sample_size = percent * sum(row_count for _, row_count in histogram) // 100
    is_candidate = is_eligible & (
        col("score") >= _find_score_cutoff(histogram, sample_size)
    )
    sort_order = [desc("score"), asc_nulls_last("key.doc_id"), "key.text_hash"]
    ranked_df = with_row_number(scored_df.filter(is_candidate), sort_order, "rank")
    ranked_df = ranked_df.withColumn(
        "rank", when(col("rank") <= sample_size, col("rank"))
    )
    return ranked_df.unionByName(
        scored_df.filter(~is_candidate), allowMissingColumns=True
    )


def _find_score_cutoff(histogram: Sequence[tuple[int, int]], rows_needed: int) -> int:
    for score, row_count in sorted(histogram, reverse=True):
        rows_needed -= row_count
        if rows_needed <= 0:
            return score
    return 0


def _compute_importance_weights(
    docs_df: DataFrame, model: ImportanceModel
) -> DataFrame:
    def compute_text_stats(text: bytes) -> tuple[int, int, int]:
        n_words = n_features = log_ratio_sum = 0
        for n, buckets in model.features.of(text):
            n_words += len(buckets) if n == 1 else 0
            n_features += len(buckets)
            log_ratio_sum += int(model.gains[buckets].sum(dtype=np.int64))
        return n_words, n_features, log_ratio_sum // max(1, n_features)

    def compute_partition_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (
                np.array(
                    list(map(compute_text_stats, _iter_utf8_bytes(batch["text"]))),
                    np.int64,
                )
                .reshape(-1, 3)
                .T
            )
            yield pa.record_batch(
                [batch["key"], *columns], ["key", "n_words", "n_features", "weight"]
            )

    keyed_df = docs_df.select(document_key(), col("text").cast("string"))
    schema = f"{keyed_df.select('key').schema.toDDL()}, n_words bigint, n_features bigint, weight bigint"
    return keyed_df.mapInArrow(compute_partition_weights, schema)


def _gumbel_noise(seed: int) -> Column:
    hash_input = concat(
        lit(f"{seed}:"), coalesce(col("key.doc_id").cast("string"), lit(""))
    )
    uniform = (
        conv(substring(sha2(hash_input, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2.0**32
    return floor(-_UNIT * ln(-ln(uniform)))


def _iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
