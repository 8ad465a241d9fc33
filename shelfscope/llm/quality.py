"""Score document quality with a classifier trained on labelled documents.

Features are binary indicators of hashed word n-grams and word-shape n-grams.
A shape encodes a word's first and last character classes and whether it repeats the
previous word, so all-caps text, symbol noise and repetition are detected even in words
and languages absent from the training data. See ``nbsvm`` for the model.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    size,
    xxhash64,
)

from shelfscope.functions.hashing import mix_hash64
from shelfscope.llm.nbsvm import LinearModel, fit_calibrated, sigmoid
from shelfscope.llm.ragged import (
    Ragged,
    lengths_to_bounds,
    from_lists,
    ragged_ranges,
    iter_text_chunks,
)
from shelfscope.llm.tables import doc_id
from shelfscope.llm.words import hash_spans, ngram_hashes, word_spans
from shelfscope.storage.scratch import materialize

ACCEPT_FROM = 0.3

_FEATURE_BITS = 21
_WORD_WIDTHS = (1, 2)
_SHAPE_WIDTHS = (1, 2, 3, 5)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 20% holdout set used to evaluate classifiers."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = 20_000,
    max_indicators: int = 20_000_000,
    cost: float = 0.1,
    seed: int = 0,
) -> LinearModel:
    """Train a text-only classifier for the binary ``label`` column of ``labels``, joined to ``docs`` on ``doc_id``.

    The training set is sampled by a hash of the id and capped at ``max_examples``
    labelled documents and ``max_indicators`` n-grams in total.
    Null labels and labels with no matching document are ignored. Multiple labels
    for a document are resolved by majority vote, with ties going to 1.
    """
    majority_labels_df = (
        labels.dropna(subset=label)
        .groupBy(doc_id())
        .agg((avg(label) >= 0.5).alias("label"))
    )
    matched_labels_df = materialize(
        majority_labels_df.join(docs.select(doc_id()), "doc_id", "left_semi")
    )
    sample_key = pmod(xxhash64(lit(seed), "doc_id"), 2**52) / 2**52
    candidates_df = matched_labels_df.withColumn("draw", sample_key).filter(
        sample_key * matched_labels_df.count() < 2 * max_examples + 100
    )
    sampled_labels_df = broadcast(
        candidates_df.orderBy("draw", "doc_id").limit(max_examples)
    )

    @arrow_udf("array<int>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for features in map(_extract_ngram_features, iter_text_chunks(texts)):
                yield pa.ListArray.from_arrays(features.bounds, features.values)

    labelled_df = docs.select(doc_id(), "text").join(sampled_labels_df, "doc_id")
    examples_df = materialize(
        labelled_df.select("draw", "label", extract_features("text").alias("features"))
    )
    sample = (
        _limit_to_indicator_budget(examples_df, max_indicators)
        .withColumn("tie", xxhash64("features"))
        .toArrow()
    )
    order = np.lexsort((sample["tie"].to_numpy(), sample["draw"].to_numpy()))
    feature_rows = [
        row for chunk in sample["features"].chunks for row in from_lists(chunk).rows()
    ]
    return fit_calibrated(
        [feature_rows[i] for i in order],
        sample["label"].to_numpy()[order],
        2**_FEATURE_BITS,
        cost,
        seed,
    )


def quality_score(
    spark: SparkSession, model: LinearModel, text: str = "text"
) -> Column:
    """Return the predicted probability that the full text has label 1.

    Null, empty or blank texts have no n-grams and are scored by the model's bias
    alone. Memory use is proportional to text length, and identical texts get identical scores.
    """
    broadcast_weights = spark.sparkContext.broadcast(model.weights)
    bias = model.bias

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_text_chunks(texts):
                yield pa.array(
                    sigmoid(
                        LinearModel(broadcast_weights.value, bias).margins(
                            _extract_ngram_features(chunk)
                        )
                    )
                )

    return score(text)


def _limit_to_indicator_budget(
    examples_df: DataFrame, max_indicators: int
) -> DataFrame:
    """Keep examples in ascending ``draw`` order while their total indicator count is within ``max_indicators``."""
    sizes = (
        examples_df.groupBy("draw")
        .agg(F.sum(size("features") + 1).alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    over_budget_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_indicators
    ]
    return examples_df.filter(col("draw") < float(over_budget_keys.min(initial=1.0)))


def _build_byte_classes() -> np.ndarray:
    """Map each byte to a class: uppercase, digit, or lowercase/non-ASCII. Other ASCII bytes map to themselves."""
    classes = np.arange(256, dtype=np.uint64)
    for members in (string.ascii_uppercase, string.digits, string.ascii_lowercase):
        classes[list(members.encode())] = ord(members[0])
    classes[128:] = ord("a")
    return classes


def _extract_ngram_features(texts: Ragged) -> Ragged:
    """Return the distinct hashed n-gram feature indices of each text."""
    starts, ends = word_spans(texts)
    word_hashes = hash_spans(texts.values, starts.values, ends)
    is_repeat = np.zeros(len(word_hashes) + 1, np.uint64)
    is_repeat[1:-1] = word_hashes[1:] == word_hashes[:-1]
    is_repeat[starts.bounds] = 0
    first_class, last_class = _build_byte_classes()[
        texts.values[np.stack([starts.values, ends - 1])]
    ]
    shape_hashes = mix_hash64(first_class << 16 | last_class << 8 | is_repeat[:-1])

    ngram_groups = [
        ngram_hashes(Ragged(token_hashes, starts.bounds), width)
        for token_hashes, widths in (
            (word_hashes, _WORD_WIDTHS),
            (shape_hashes, _SHAPE_WIDTHS),
        )
        for width in widths
    ]
    bounds = lengths_to_bounds(sum(ngrams.lengths for ngrams in ngram_groups))
    feature_indices = np.empty(bounds[-1], np.int32)
    write_offsets = bounds[:-1]
    for ngrams in ngram_groups:
        feature_indices[ragged_ranges(write_offsets, ngrams.lengths).values] = (
            ngrams.values >> (64 - _FEATURE_BITS)
        )
        write_offsets = write_offsets + ngrams.lengths
    return Ragged(feature_indices, bounds).distinct()
