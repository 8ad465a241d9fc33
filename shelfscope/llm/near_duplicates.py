"""Cluster near duplicates: LSH-band SetSketch registers, filter by likelihood, verify on full shingle sets.

No bucket is capped or sampled, yet the cost of a large cluster is roughly linear in its size:

1. Documents with identical shingle sets are deduplicated into one node before any comparison.
2. Each node is compared with one leader, the most central node of its buckets.
   This alone assigns the same label to most of a near-duplicate cluster.
3. Buckets that still contain multiple labels are searched exhaustively, in tiles
   of bounded size, skipping the pairs within their largest label.
4. Before that search, skewed buckets are pruned of nodes with too many unique
   shingles to match anything, such as pages that only share a passage. Buckets
   that remain skewed are split by their rarest shingles (see ``crowds``).

Texts are shuffled only for nodes whose sketches indicate a possible match.
"""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfscope.llm.crowds import split_skewed_buckets, shingle_hashes
from shelfscope.llm.setsketch import REGISTER_TYPE, NUM_REGISTERS, sketch
from shelfscope.llm.tables import document_key, to_keyed_rows
from shelfscope.llm.verification import (
    ANY_BAND,
    SimilarityConfig,
    confirmed_links,
    suspects,
)
from shelfscope.operators.components import connected_components
from shelfscope.operators.joins import broadcast_if_small, salted_join
from shelfscope.storage.scratch import materialize

BLOCK_SHINGLES = 2**20

# Fixed cost per node, in shingles, so that the row count of a block is bounded too.
_NODE_OVERHEAD = 512
# At this many blocks or more, counting a bucket's shingles is cheaper than comparing all its sketches.
_SKEWED_BUCKET_BLOCKS = 8
# Follower blocks are smaller by this factor, since each extra block costs only one more copy of the leader.
_FOLLOWER_SPLIT = 32
_TILE_COLUMNS = ("tile", "band", "left", "right", "node", "label")


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    Each text is represented by its set of word shingles, with ASCII letters lowercased;
    a text shorter than a shingle forms a single shingle. ``component_id`` is the smallest
    id in the connected component of similar pairs, and that document is ``kept``. Null
    texts and texts without words match nothing. Rows are matched on text alone, even if
    they share an id; a null id is never chosen over a non-null one. Empty input gives
    empty output. A very long text needs tens of bytes of memory per word.

    Every edge is verified on the shingle sets, as 64-bit hashes. The sketches miss about
    one in a million pairs at the similarity threshold, and fewer above it.
    ``block_shingles`` bounds per-task memory and does not affect the result.
    """
    groups = _compute_duplicate_groups(docs, similarity, block_shingles)
    return groups.select("key.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, unchanged and deduplicated by id and text."""
    kept_keys = materialize(
        _compute_duplicate_groups(docs, similarity, BLOCK_SHINGLES)
        .filter("kept")
        .select("key")
    )
    return (
        to_keyed_rows(docs)
        .join(kept_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def sketch_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(key, n_shingles, fingerprint, registers)`` per row. Equal shingle sets share a 128-bit fingerprint."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"]
            for shingle_sets in similarity.shingle_sets(batch["text"]):
                fingerprints = [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets.rows()
                ]
                registers = [row.tobytes() for row in sketch(shingle_sets)]
                columns = [
                    keys[: len(fingerprints)],
                    shingle_sets.lengths,
                    fingerprints,
                    registers,
                ]
                yield pa.record_batch(
                    columns, ["key", "n_shingles", "fingerprint", "registers"]
                )
                keys = keys[len(fingerprints) :]

    keyed_df = docs.select(document_key(), "text")
    schema = f"{keyed_df.select('key').schema.toDDL()}, n_shingles bigint, fingerprint binary, registers binary"
    return keyed_df.mapInArrow(sketch_batches, schema)


def _compute_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    sketches = materialize(sketch_documents(docs, similarity))
    nodes = materialize(_deduplicate_shingle_sets(sketches))
    members = materialize(_find_candidate_buckets(nodes, similarity))
    candidates = materialize(
        nodes.join(members.select("node").distinct(), "node", "left_semi")
    )
    texts = materialize(_get_node_texts(docs, candidates))
    find_edges = partial(
        _find_verified_edges, candidates=candidates, texts=texts, similarity=similarity
    )

    labels = find_edges(_build_leader_tiles(members, block_shingles)).toDF(
        "label", "node"
    )
    labelled_members = _with_label(members, labels)
    unresolved_members = materialize(_assign_blocks(labelled_members, block_shingles))
    unresolved_members = _prune_isolated_nodes(
        unresolved_members, texts, similarity, block_shingles
    )
    if (
        rebucketed_members := split_skewed_buckets(
            unresolved_members, texts, similarity
        )
    ) is not None:
        unresolved_members = materialize(
            _assign_blocks(materialize(rebucketed_members), block_shingles)
        )
    roots = connected_components(
        find_edges(_build_bucket_tiles(unresolved_members))
    ).toDF("label", "root")

    node_roots = _with_label(nodes.drop("registers"), labels).join(
        roots, "label", "left"
    )
    return _assign_component_ids(
        sketches, materialize(node_roots.withColumn("root", coalesce("root", "label")))
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per non-empty shingle set, with a representative ``key``. Materialize for stable ids."""
    nodes = sketches.filter(col("n_shingles") > 0).groupBy(
        "fingerprint", "n_shingles", "registers"
    )
    nodes = nodes.agg(
        F.min("key").alias("key"),
        F.min("key.doc_id").alias("first_id"),
        count("*").alias("copies"),
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def _find_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(bucket, band, node, n_shingles, members)`` for nodes that collide on all registers of a band."""
    band_bytes = REGISTER_TYPE.itemsize * NUM_REGISTERS // similarity.bands
    starts = range(1, band_bytes * similarity.bands, band_bytes)
    buckets = [
        xxhash64(lit(start), substring("registers", start, band_bytes))
        for start in starts
    ]
    banded = nodes.select(
        "node", "n_shingles", posexplode(array(*buckets)).alias("band", "bucket")
    )
    collisions = materialize(
        banded.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return salted_join(
        banded, collisions, "bucket", matches="members", spread_by="node"
    )


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    keys = broadcast_if_small(nodes.select("key", "node"))
    return (
        docs.select(document_key(), "text")
        .join(keys, "key")
        .select("node", "text")
        .distinct()
    )


def _with_label(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def _load() -> Column:
    return col("n_shingles") + _NODE_OVERHEAD


def _block_count(load: Column, block_shingles: int) -> Column:
    return ceil(load / block_shingles).cast("int")


def _block_index(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_col)).cast("int")


def _build_leader_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles with one leader on the left and a block of its followers on the right.

    A node's degree is the number of other members summed over its buckets. The member with the
    highest degree leads a bucket, and each node follows the leader of the most of its buckets.
    """
    degree = F.sum(col("members") - 1).over(Window.partitionBy("node"))
    buckets = members.withColumn("company", degree).groupBy("bucket", "members")
    num_blocks = _block_count(F.sum(_load()) * _FOLLOWER_SPLIT, block_shingles)
    leaders = materialize(
        buckets.agg(
            F.max(struct("company", "node")).alias("leader"), num_blocks.alias("blocks")
        )
    )
    joined_df = salted_join(
        members.select("bucket", "node"),
        leaders,
        "bucket",
        matches="members",
        spread_by="node",
    )
    votes = (
        joined_df.filter(col("leader.node") != col("node"))
        .repartition("node")
        .groupBy("node", "leader")
    )
    votes = votes.agg(count("*").alias("buckets"), F.max("blocks").alias("blocks"))
    assignments = votes.groupBy("node").agg(
        F.max(struct("buckets", "leader", "blocks")).alias("offer")
    )
    assignments = assignments.select("node", "offer.*")

    tile = xxhash64("leader.node", _block_index("blocks")).alias("tile")
    rows = assignments.select(
        tile, posexplode(array("leader.node", "node")).alias("side", "node")
    ).distinct()
    is_leader = col("side") == 0
    return rows.withColumns(
        {
            "band": lit(ANY_BAND),
            "left": is_leader,
            "right": ~is_leader,
            "label": col("node"),
        }
    )


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Keep the buckets with multiple labels and assign each member to one ``block`` of the bucket's ``blocks``.

    The first ``mixed_blocks`` blocks hold all labels except the largest; the rest hold only the largest.
    """
    label_stats = members.groupBy("bucket", "label").agg(
        F.sum(_load()).alias("load"), count("*").alias("members")
    )
    bucket_stats = label_stats.groupBy("bucket").agg(
        F.max(struct("load", "label", "members")).alias("largest"),
        F.sum("load").alias("load"),
        F.sum("members").alias("members"),
    )
    block_plans = bucket_stats.filter(col("load") > col("largest.load")).select(
        "bucket",
        "members",
        (col("members") - col("largest.members")).alias("others"),
        col("largest.label").alias("largest_label"),
        _block_count(col("load") - col("largest.load"), block_shingles).alias(
            "mixed_blocks"
        ),
        _block_count(col("largest.load"), block_shingles).alias("pure_blocks"),
    )
    rows = members.select("bucket", "band", "node", "label", "n_shingles")
    joined_df = salted_join(
        rows, materialize(block_plans), "bucket", matches="members", spread_by="node"
    )
    pure_block = col("mixed_blocks") + _block_index("pure_blocks")
    block = when(col("label") == col("largest_label"), pure_block).otherwise(
        _block_index("mixed_blocks")
    )
    assigned_df = joined_df.withColumns(
        {"block": block, "blocks": col("mixed_blocks") + col("pure_blocks")}
    )
    return assigned_df.drop("members", "largest_label", "pure_blocks")


def _prune_isolated_nodes(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Remove nodes from skewed buckets if they provably match no node with a different label there.

    A node's overlap with such a match is bounded by the number of shingles that its label
    shares with other labels. The node is pruned if that count is too low to reach the threshold.
    """
    is_skewed = col("mixed_blocks") >= _SKEWED_BUCKET_BLOCKS
    skewed_members = members.filter(is_skewed)
    if skewed_members.isEmpty():
        return members

    labelled = texts.join(skewed_members.select("node", "label").distinct(), "node")
    shingles = materialize(
        labelled.select(
            "label", explode(shingle_hashes(similarity)).alias("shingle")
        ).distinct()
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("label").alias("label"), count("*").alias("holders")
    )
    unique_shingles = shingle_counts.filter(col("holders") == 1).select(
        "label", lit(-1).alias("shared")
    )
    all_shingles = shingles.select("label", lit(1).alias("shared"))
    shared_counts = (
        all_shingles.union(unique_shingles)
        .groupBy("label")
        .agg(F.sum("shared").alias("shared"))
    )
    has_min_overlap = 100 * col("shared") >= similarity.percent * col("n_shingles")
    remaining = (
        skewed_members.join(materialize(shared_counts), "label")
        .filter(has_min_overlap)
        .drop("shared")
    )
    return materialize(
        _assign_blocks(
            materialize(members.filter(~is_skewed).unionByName(remaining)),
            block_shingles,
        )
    )


def _build_bucket_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each mixed block with itself and with every later block in its bucket."""
    block = col("block")
    other_block = col("other")
    num_pairs = when(block < col("mixed_blocks"), col("blocks")).otherwise(
        col("mixed_blocks")
    )
    paired_df = members.withColumn("other", explode(sequence(lit(0), num_pairs - 1)))
    tile = xxhash64("bucket", least(block, other_block), greatest(block, other_block))
    return paired_df.withColumns(
        {"tile": tile, "left": block <= other_block, "right": block >= other_block}
    )


def _find_verified_edges(
    tiles: DataFrame,
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return verified edges ``(a, b)`` between labels, enough to connect all similar pairs in the tiles."""

    def map_tiles(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        sorted_df = df.repartition("tile").sortWithinPartitions("tile", "right", "node")
        return materialize(
            sorted_df.mapInArrow(partial(func, similarity=similarity), schema)
        )

    tiles = tiles.select(*_TILE_COLUMNS)
    tile_sketches = tiles.join(candidates, "node").select(
        *_TILE_COLUMNS, "registers", "n_shingles"
    )
    likely_matches = map_tiles(tile_sketches, suspects, tiles.schema.toDDL())
    return map_tiles(
        texts.join(broadcast_if_small(likely_matches), "node"),
        confirmed_links,
        "a bigint, b bigint",
    )


def _assign_component_ids(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each row the smallest document id among the nodes that share its ``root``."""
    components = nodes.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        count("*").alias("nodes"),
        F.sum("copies").alias("rows"),
    )
    lookup = salted_join(
        nodes,
        materialize(components.filter(col("rows") > 1)),
        "root",
        matches="nodes",
        spread_by="node",
    )
    lookup = materialize(lookup.select("fingerprint", "copies", "component_id"))

    rows = sketches.drop("registers")
    has_words = col("n_shingles") > 0
    joined_df = salted_join(
        rows.filter(has_words),
        lookup,
        "fingerprint",
        matches="copies",
        spread_by="key",
        how="left",
    )
    component_id = coalesce("component_id", "key.doc_id")
    all_rows = joined_df.unionByName(rows.filter(~has_words), allowMissingColumns=True)
    return all_rows.withColumns(
        {
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("key.doc_id")),
        }
    )
