"""Connected components by randomized contraction.

In each iteration, every node merges into the node with the lowest hash among itself and
its neighbours. This shrinks any graph by a constant factor on average, so even
a long chain needs only a logarithmic number of iterations (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). Pointer jumping then
follows each merge target to its own target. It joins only node tables
and saves about a third of the iterations, each of which shuffles all edges.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from shelfscope.storage.scratch import materialize

# Chains of decreasing hashes rarely continue for more than this many hops after the first.
_POINTER_JUMPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the bigint edge list ``(a, b)``.

    Each component is identified by the ID of one of its nodes. Self-loops are ignored.
    """
    edges = materialize(_distinct_links(edges))
    mappings = []
    while not edges.isEmpty():
        mapping = _follow_pointers(
            materialize(_min_priority_neighbours(edges, seed=len(mappings)))
        )
        edges = materialize(
            _distinct_links(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )
        mappings.append(mapping)
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    # Compose the mappings in reverse so each join is only as large as that iteration's graph.
    for mapping in reversed(mappings):
        components = materialize(_relabel(mapping, "component", components))
    return components


def _distinct_links(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _min_priority_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_endpoint = when(priority("a") <= priority("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("lower")
    )
    return candidates.groupBy("node").agg(
        min_by("lower", priority("lower")).alias("component")
    )


def _follow_pointers(parents: DataFrame) -> DataFrame:
    ancestors = parents
    for _ in range(_POINTER_JUMPS):
        ancestors = _relabel(ancestors, "component", parents)
    return materialize(ancestors)


def _relabel(df: DataFrame, col_name: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(
        col("node").alias(col_name), col("component").alias("_label")
    )
    return (
        df.join(lookup, col_name, "left")
        .withColumn(col_name, coalesce("_label", col_name))
        .select(*df.columns)
    )
