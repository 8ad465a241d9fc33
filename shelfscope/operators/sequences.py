"""Skew-resistant running totals and previous-value lookups within ordered groups.

A plain window processes each group in a single task. This module samples the
data to find oversized groups and splits them into contiguous range buckets. The
window runs on each bucket independently, and a table with one row per bucket
carries state across buckets. Sampling only affects load balancing: results are
exact for any boundaries, and without an oversized group the plan is a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    last,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from shelfscope.functions.arrays import search_sorted
from shelfscope.functions.columns import ColumnOrName, column
from shelfscope.functions.numbers import null_to_zero
from shelfscope.operators.partitions import task_count
from shelfscope.storage.scratch import checkpoint, materialize

MIN_BUCKET_ROWS = 20_000
_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 20_000
_SAMPLES_PER_BUCKET = 25
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows bucketed for cumulative window operations. Create with ``ordered_groups``."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column]
    _cut_groups: DataFrame | None

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self._rows.drop("_piece")

    def with_running_totals(self, **values: Column) -> "OrderedGroups":
        """Add each value's cumulative sum within the group, including the current row. Values must not be null."""
        return self._scan(
            values,
            along=F.sum,
            last_row=Window.currentRow,
            per_piece=F.sum,
            resume=lambda carry, local: null_to_zero(carry) + local,
        )

    def with_preceding(self, **values: Column) -> "OrderedGroups":
        """Add the last non-null value of each expression among the preceding rows of the group."""
        return self._scan(
            values,
            along=lambda value: last(value, ignorenulls=True),
            last_row=-1,
            per_piece=lambda value: max_by(
                value, when(value.isNotNull(), _sort_key(self._order))
            ),
            resume=lambda carry, local: coalesce(local, carry),
        )

    def _scan(
        self,
        values: Mapping[str, Column],
        along: Callable[[Column], Column],
        last_row: int,
        per_piece: Callable[[Column], Column],
        resume: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        bucket_window = Window.partitionBy(*self._keys, "_piece").orderBy(*self._order)
        frame = bucket_window.rowsBetween(Window.unboundedPreceding, last_row)
        df = self._rows.withColumns(
            {name: along(value).over(frame) for name, value in values.items()}
        )
        if self._cut_groups is None:
            return replace(self, _rows=df)

        skewed_df = self._rows
        if boundary_keys := [
            key
            for key in self._keys
            if key in self._cut_groups.schema["_group"].dataType.names
        ]:
            join_condition = [
                col(key).eqNullSafe(col("_group")[key]) for key in boundary_keys
            ]
            skewed_df = skewed_df.join(
                broadcast(self._cut_groups), join_condition, "left_semi"
            )
        # One row per bucket; the bucket count does not grow with the data.
        bucket_aggs = skewed_df.groupBy(*self._keys, "_piece").agg(
            *[per_piece(value).alias(name) for name, value in values.items()]
        )
        prior_buckets = (
            Window.partitionBy(*self._keys)
            .orderBy("_piece")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        bucket_key = struct(*self._keys, "_piece")
        carry_df = bucket_aggs.select(
            bucket_key.alias("_target"),
            struct(
                *[along(col(name)).over(prior_buckets).alias(name) for name in values]
            ).alias("_carried"),
        )
        df = df.join(broadcast(carry_df), bucket_key == col("_target"), "left")
        df = df.withColumns(
            {name: resume(col("_carried")[name], col(name)) for name in values}
        )
        return replace(self, _rows=df.drop("_target", "_carried"))


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    min_piece_rows: int = MIN_BUCKET_ROWS,
    *,
    repeat_for: Mapping[str, Column] | None = None,
) -> OrderedGroups:
    """Bucket ``df`` for cumulative operations partitioned by ``keys``, or over all rows if ``keys`` is empty.

    ``order`` is ascending with nulls first. ``df`` is scanned several times, so
    checkpoint it first if it is expensive to compute.

    ``repeat_for`` maps additional key names to arrays, which are exploded into one
    row per element. If ``keys`` is empty, the explode is deferred until after the shuffle.
    """
    order = [column(value) for value in order]
    sort_cols = [*keys, _sort_key(order)]
    exploded_keys = {key: explode(values) for key, values in (repeat_for or {}).items()}
    boundaries, num_boundaries = _bucket_boundaries(
        df.withColumns(exploded_keys).select(*sort_cols), keys, min_piece_rows
    )
    if not num_boundaries:
        return OrderedGroups(
            df.withColumns(exploded_keys).withColumn("_piece", lit(0)),
            [*keys, *exploded_keys],
            order,
            None,
        )
    if exploded_keys and not keys:
        bucketed = df.withColumn(
            "_piece",
            search_sorted(boundaries["_order"], num_boundaries, _sort_key(order)),
        )
        # Force one task per bucket; otherwise Spark would size tasks by the row count before the explode.
        bucketed = bucketed.repartitionById(num_boundaries + 1, "_piece")
    else:
        bucketed = df.withColumn(
            "_piece", search_sorted(boundaries, num_boundaries, struct(*sort_cols))
        )
    skewed_groups = df.sparkSession.range(1).select(explode(boundaries).alias("_group"))
    return OrderedGroups(
        bucketed.withColumns(exploded_keys),
        [*keys, *exploded_keys],
        order,
        skewed_groups,
    )


def _sort_key(order: Sequence[Column]) -> Column:
    return struct(
        *[value.alias(f"_{index}") for index, value in enumerate(order)]
    ).alias("_order")


def _bucket_boundaries(
    df: DataFrame, keys: Sequence[str], min_piece_rows: int
) -> tuple[Column | None, int]:
    """Return a constant, sorted array of bucket lower bounds and its length."""
    row_count = df.count()
    if row_count <= min_piece_rows:
        return None, 0
    max_buckets = min(_BUCKETS_PER_TASK * task_count(df.sparkSession), _MAX_BUCKETS)
    bucket_size = max(min_piece_rows, row_count // max_buckets)
    step = min(_SAMPLES_PER_BUCKET, bucket_size)
    # The sample holds about step * max_buckets rows, regardless of table size.
    sample = df.sample(step / bucket_size, seed=0)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_order"))
    bucket_starts = sample.withColumn("_place", row_number).filter(
        col("_place") % step == 0
    )
    boundaries_df = bucket_starts.agg(
        collect_list(struct(*keys, "_order")).alias("cuts")
    )
    json_text, count = boundaries_df.select(
        to_json("cuts", _MICROSECOND_TIMESTAMP_OPTIONS), size("cuts")
    ).first()
    return (
        sort_array(
            from_json(
                lit(json_text),
                boundaries_df.schema["cuts"].dataType,
                _MICROSECOND_TIMESTAMP_OPTIONS,
            )
        ),
        count,
    )


def exact_median(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Compute the exact median of non-null values per key, using cumulative counts to avoid a per-key buffer."""
    counts = checkpoint(
        df.filter(col(value_col).isNotNull()).groupBy(key, value_col).count()
    )
    group_sizes = materialize(counts.groupBy(key).agg(F.sum("count").alias("size")))
    cumulative = (
        ordered_groups(counts, [key], [value_col])
        .with_running_totals(reached=col("count"))
        .rows()
    )
    lower = F.min(when(col("reached") * 2 >= col("size"), col(value_col)))
    upper = F.min(when(col("reached") * 2 > col("size"), col(value_col)))
    return (
        cumulative.join(group_sizes, key)
        .groupBy(key)
        .agg((lower / 2 + upper / 2).alias(output_col))
    )
