"""Split skewed buckets, such as those of pages sharing a template, using exact prefix filtering.

With shingles globally ordered by ascending frequency, two similar sets must share
a shingle within a short prefix of each. Assigning a node to one bucket per prefix
shingle therefore co-locates it with every similar node. Buckets that remain large are
split again on the next shared shingle, as long as the savings outweigh the cost. No similar
pair is missed (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).

Shingles that occur in exactly the same nodes are merged into one *feature*, weighted by their count.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfscope.llm.verification import ANY_BAND, SimilarityConfig
from shelfscope.operators.joins import broadcast_if_small, salted_join
from shelfscope.storage.scratch import materialize

# A bucket is skewed if it has at least this many members outside its most frequent label.
_SKEWED_BUCKET_SIZE = 64
# Split a bucket again if it has more than this many pairs per row the split may add; about half of those rows are kept.
_PAIRS_PER_ROW = 3
_MEMBER_COLUMNS = ("bucket", "node", "label", "n_shingles")


def shingle_hashes(similarity: SimilarityConfig) -> Column:
    """Return an array column with the hashes of the distinct shingles in ``text``."""

    @arrow_udf("array<bigint>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for shingle_sets in similarity.shingle_sets(batch):
                yield pa.ListArray.from_arrays(
                    shingle_sets.bounds, shingle_sets.values.view(np.int64)
                )

    return shingles("text")


def split_skewed_buckets(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame | None:
    """Return rebucketed ``(bucket, node, label, n_shingles, band)`` rows that preserve all similar pairs.

    Returns None if no bucket is skewed or splitting would save little. ``members`` must be
    materialized and include ``others``, the number of members outside the bucket's most frequent label.
    """
    skewed_members = members.filter(col("others") >= _SKEWED_BUCKET_SIZE)
    num_pairs = skewed_members.agg(F.sum(col("others").cast("double"))).first()[0]
    if num_pairs is None:
        return None
    skewed_nodes = materialize(skewed_members.select(*_MEMBER_COLUMNS[1:]).distinct())
    features = materialize(
        _build_prefix_features(
            texts.join(broadcast_if_small(skewed_nodes), "node"), similarity
        )
    )
    initial_state = dict.fromkeys(
        ["bucket", "passed", "matched", "smallest"], lit(0).cast("bigint")
    )
    split, unsplit = _split_buckets(
        skewed_nodes.withColumns(initial_state | {"pairs": lit(num_pairs)}),
        features,
        similarity,
    )
    if not unsplit.isEmpty():
        return None

    finalized, is_large = [], coalesce(
        col("pairs") > _PAIRS_PER_ROW * col("next_rows"), lit(False)
    )
    while not split.filter(is_large).isEmpty():
        small_buckets = split.filter(~is_large)
        split, unsplit = _split_buckets(split.filter(is_large), features, similarity)
        finalized += [small_buckets, unsplit]
    feature_buckets = reduce(
        DataFrame.union, [df.select(*_MEMBER_COLUMNS) for df in (split, *finalized)]
    )

    # The original buckets are now needed only for pairs involving a node that is in no skewed bucket.
    unskewed_members = members.join(
        broadcast_if_small(skewed_nodes), "node", "left_anti"
    )
    band_buckets = members.join(
        materialize(unskewed_members.select("bucket").distinct()), "bucket", "left_semi"
    )
    return band_buckets.select(*_MEMBER_COLUMNS, "band").union(
        feature_buckets.withColumn("band", lit(ANY_BAND))
    )


def _build_prefix_features(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each node's shared ``features``, rarest first, with the number of its shingles preceding each in ``before``.

    A zero-weight sentinel feature is appended to every node to cover pairs that share no further features.
    """
    node_shingles = materialize(
        texts.select(
            "node", "n_shingles", explode(shingle_hashes(similarity)).alias("shingle")
        )
    )
    shingle_stats = node_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), bit_xor(xxhash64("node")).alias("name")
    )
    shared_shingles = materialize(shingle_stats.filter(col("holders") > 1))
    node_features = salted_join(
        node_shingles, shared_shingles, "shingle", matches="holders", spread_by="node"
    )
    weighted_features = node_features.groupBy(
        "node", "n_shingles", "holders", "name"
    ).agg(count("*").alias("weight"))

    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), desc("name"))
    with_offsets = weighted_features.withColumn(
        "before", col("n_shingles") - F.sum("weight").over(frequency_window)
    )
    zero = lit(0).cast("bigint")
    sentinel = struct(
        col("n_shingles").alias("before"), zero.alias("weight"), zero.alias("name")
    )
    feature_array = array_append(
        sort_array(collect_list(struct("before", "weight", "name"))), sentinel
    )
    return (
        with_offsets.groupBy("node", "n_shingles")
        .agg(feature_array.alias("features"))
        .drop("n_shingles")
    )


def _split_buckets(
    parents: DataFrame, features: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Split buckets on their next shared feature and return the ``(split, unsplit)`` members.

    A bucket is left unsplit if splitting would not at least halve its candidate pairs. ``passed`` counts
    the features a member has consumed, and ``matched`` counts the shingles among them shared with its bucket.
    """

    def can_meet_threshold(num_skipped: Column) -> Column:
        size = col("n_shingles")
        threshold_pct = similarity.percent
        max_overlap = size - num_skipped
        return (100 * max_overlap >= threshold_pct * size) & (
            100 * max_overlap >= threshold_pct * (size + col("smallest") - max_overlap)
        )

    remaining_features = F.slice(
        "features", (col("passed") + 1).cast("int"), F.size("features")
    )
    prefix_features = F.filter(
        remaining_features,
        lambda feature: can_meet_threshold(feature.before - col("matched")),
    )
    with_prefixes = parents.join(features, "node").withColumn(
        "features", prefix_features
    )
    children = materialize(
        with_prefixes.select(
            "*", posexplode("features").alias("step", "feature")
        ).select(
            struct("bucket", "pairs").alias("parent"),
            xxhash64("bucket", "feature.name").alias("bucket"),
            *_MEMBER_COLUMNS[1:],
            (col("passed") + col("step") + 1).alias("passed"),
            (col("matched") + col("feature.weight")).alias("matched"),
            (col("feature.before") - col("matched")).alias("skipped"),
            when(col("feature.weight") > 0, F.size("features") - col("step")).alias(
                "next_rows"
            ),
        )
    )
    bucket_stats = materialize(_compute_bucket_stats(children))
    parent_totals = bucket_stats.groupBy("parent").agg(F.sum("pairs").alias("pairs"))
    unsplit_parents = broadcast_if_small(
        materialize(
            parent_totals.filter(2 * col("pairs") > col("parent.pairs")).select(
                "parent"
            )
        )
    )
    split = salted_join(
        children.drop("parent", "next_rows"),
        bucket_stats,
        "bucket",
        matches="members",
        spread_by="node",
    )
    split = split.filter(can_meet_threshold(col("skipped"))).join(
        unsplit_parents, "parent", "left_anti"
    )
    return materialize(split.drop("parent")), parents.join(
        unsplit_parents.select("parent.bucket"), "bucket", "left_semi"
    )


def _compute_bucket_stats(children: DataFrame) -> DataFrame:
    """For buckets with multiple labels, compute the candidate ``pairs``, ``smallest`` set size and a split's ``next_rows``."""
    aggs = [
        F.min("smallest").alias("smallest"),
        *[F.sum(name).alias(name) for name in ("members", "next_rows")],
    ]
    member_stats = children.withColumns(
        {"smallest": col("n_shingles"), "members": lit(1)}
    )
    label_stats = member_stats.groupBy("parent", "bucket", "label").agg(*aggs)
    num_pairs = (F.sum("members") - F.max("members")).cast("double") * F.sum("members")
    return (
        label_stats.groupBy("parent", "bucket")
        .agg(num_pairs.alias("pairs"), *aggs)
        .filter(col("pairs") > 0)
    )
