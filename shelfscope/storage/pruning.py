"""Filters that, unlike a join, are pushed down to the Parquet reader and enable page skipping on a sorted table."""

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    exists,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
)

# A lookup reads one page per key, so tables that serve lookups use small pages.
ROWS_PER_PAGE = 40
SHORT_PAGES = {
    "parquet.page.row.count.limit": ROWS_PER_PAGE,
    "parquet.page.size.row.check.min": ROWS_PER_PAGE,
}

# A larger filter takes longer to plan than it is likely to save.
MOST_RANGES = 4_096
_LEAST_ROWS_PER_KEY = 10 * ROWS_PER_PAGE
# Each additional scan is planned separately and opens every footer, which only pays off on a much larger table.
MOST_SCANS = 16
_LEAST_ROWS_PER_KEY_OF_MANY = 100 * ROWS_PER_PAGE
_COARSE_RANGES = 32
# With a longer IN list, the reader would use only the min and max values to skip pages.
_LIST_KEYS = 10
# With whole-stage codegen, a larger predicate tree can exceed the JVM's 64 KB method size limit.
_MOST_FUSED_RANGES = 128

Key = int | str


def filter_by_keys(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Filter a stored table, sorted by the column ``name``, to the rows whose value in that column is in ``keys``.

    If there are few enough keys to skip most pages, they are pushed down as a
    predicate, with one scan per chunk of ``MOST_RANGES`` keys. Otherwise the
    table is filtered by coarse key ranges and then semi-joined to the keys.
    """
    row_count = rows.count()
    single_scan_limit = min(MOST_RANGES, row_count // _LEAST_ROWS_PER_KEY)
    max_keys = max(
        single_scan_limit,
        min(MOST_SCANS * MOST_RANGES, row_count // _LEAST_ROWS_PER_KEY_OF_MANY),
    )
    keys_df = keys.select(name).dropna()
    collected_keys = keys_df.limit(max_keys + 1).collect()
    if len(collected_keys) <= max_keys:
        chunks = list(
            batched(
                sorted({(value, value) for (value,) in collected_keys}), MOST_RANGES
            )
        ) or [()]
        return reduce(
            DataFrame.union,
            [rows.filter(in_any_range(name, chunk)) for chunk in chunks],
        )
    partitioned_df = keys_df.repartitionByRange(_COARSE_RANGES, name).withColumn(
        "range_no", spark_partition_id()
    )
    bounds = [
        row[1:]
        for row in partitioned_df.groupBy("range_no")
        .agg(F.min(name), F.max(name))
        .collect()
    ]
    return rows.filter(in_any_range(name, bounds)).join(keys_df, name, "left_semi")


def in_any_range(name: str, ranges: Sequence[tuple[Key, Key]]) -> Column:
    """Build a predicate testing whether an integer or string column is in any of the inclusive ranges.

    Ranges may overlap. The predicate is a binary search tree, so each row needs few comparisons.
    Above ``MOST_RANGES``, neighbouring ranges are merged, so the gaps between them also match.
    """
    disjoint: list[tuple[Key, Key]] = []
    for low, high in sorted(ranges):
        if disjoint and low <= disjoint[-1][1]:
            disjoint[-1] = disjoint[-1][0], max(high, disjoint[-1][1])
        else:
            disjoint.append((low, high))
    if not disjoint:
        return lit(False)
    coalesced = [
        (chunk[0][0], chunk[-1][1])
        for chunk in batched(disjoint, -(-len(disjoint) // MOST_RANGES))
    ]
    # Building the tree as a SQL string takes one JVM call instead of several per node.
    predicate = expr(_build_range_predicate(f"`{name}`", coalesced))
    # A higher-order function excludes the filter from whole-stage codegen, so Spark splits it into small methods.
    return (
        predicate
        if len(coalesced) <= _MOST_FUSED_RANGES
        else predicate & exists(array(f"`{name}`"), isnotnull)
    )


def _build_range_predicate(name: str, ranges: Sequence[tuple[Key, Key]]) -> str:
    if len(ranges) <= _LIST_KEYS and all(low == high for low, high in ranges):
        return f"{name} IN ({', '.join(_to_sql_literal(low) for low, _ in ranges)})"
    if len(ranges) <= _LIST_KEYS:
        conditions = [
            f"{name} >= {_to_sql_literal(low)} AND {name} <= {_to_sql_literal(high)}"
            for low, high in ranges
        ]
        return f"({' OR '.join(conditions)})"
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    pivot = _to_sql_literal(upper[0][0])
    return f"({name} < {pivot} AND {_build_range_predicate(name, lower)} OR {name} >= {pivot} AND {_build_range_predicate(name, upper)})"


def _to_sql_literal(value: Key) -> str:
    return (
        f"CAST(X'{value.encode().hex()}' AS STRING)"
        if isinstance(value, str)
        else f"{value:d}L"
    )
