"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)

from shelfscope.functions.arrays import explode_records
from shelfscope.functions.columns import ColumnOrName

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# With this size, the rank error of a KLL sketch is about 0.02%.
KLL_SIZE = 16_384
PERCENTILES = (5, 25, 50, 75, 95, 99)

_SALT_BUCKETS = 256


def _group_by_salted_key(df: DataFrame, *keys: ColumnOrName) -> GroupedData:
    """Group by the keys and a salt derived from the partition ID.

    Every scan task produces one sketch per key. Pre-aggregating by salt means
    that no single task has to merge them all, however many partitions are scanned.
    """
    return df.withColumn("lane", spark_partition_id() % _SALT_BUCKETS).groupBy(
        *keys, "lane"
    )


def monthly_app_sketches(listings: DataFrame) -> DataFrame:
    """Compute the exact row count and a mergeable HLL sketch of app names per category and month."""
    # Hash the names first because the sketch would ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("app"), HLL_PRECISION)
    monthly = listings.select(
        "app", "category", trunc("scraped_at", "month").alias("month_start")
    ).dropna()
    salted = _group_by_salted_key(monthly, "category", "month_start")
    return merge_app_sketches(
        salted.agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )


def merge_app_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches per category and month, e.g. stored sketches with those from a new scrape."""
    return sketches.groupBy("category", "month_start").agg(
        F.sum("row_count").alias("row_count"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_apps(sketches: DataFrame) -> DataFrame:
    """Estimate the monthly and cumulative distinct app counts per category."""
    # Each category has one row per month here, so the window partitions stay small.
    cumulative_window = Window.partitionBy("category").orderBy("month_start")
    return sketches.select(
        "category",
        "month_start",
        "row_count",
        hll_sketch_estimate("sketch").alias("month_apps"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "apps_to_date"
        ),
    )


def group_percentiles(
    df: DataFrame,
    key: str,
    metrics: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles, returning one row per non-null key, metric and percentile.

    Metrics with no values for a key are omitted. Each estimate is an observed value.
    """

    def build_summary(metric: str) -> Column:
        return struct(
            count(metric).alias("n"),
            kll_sketch_agg_double(metric, KLL_SIZE).alias("sketch"),
        )

    salted = _group_by_salted_key(df.select(key, *metrics).dropna(subset=key), key)
    salted = salted.agg(*[build_summary(metric).alias(metric) for metric in metrics])
    unpivoted = salted.select(
        key,
        explode_records(
            {"metric": lit(metric), "summary": col(metric)} for metric in metrics
        ),
    )
    grouped = unpivoted.filter(col("summary.n") > 0).groupBy(key, "metric")
    sketch = call_function("kll_merge_agg_double", col("summary.sketch"), lit(KLL_SIZE))
    estimates = kll_sketch_get_quantile_double(
        sketch, lit([percentile / 100 for percentile in percentiles])
    )
    return (
        grouped.agg(
            F.sum("summary.n").alias("value_count"), estimates.alias("estimates")
        )
        .select(
            "*",
            inline(arrays_zip(lit(list(percentiles)), "estimates")).alias(
                "pct", "estimate"
            ),
        )
        .select(key, "metric", "pct", "value_count", "estimate")
    )


def frequent_values(df: DataFrame, col_name: str, min_share: float) -> DataFrame:
    """Find values that occur in at least ``min_share`` of the non-null rows, with ``estimated_rows`` and ``total_rows``.

    Every such value is returned, and none below ``min_share / 2``. Estimates are
    off by at most ``min_share / 4`` of the total rows.
    """
    # The sketch's error is at most 3.5 / map size of the rows, and its load factor is 0.75.
    max_items_tracked = math.ceil(0.75 * 3.5 / (min_share / 4))
    sketch = call_function(
        "approx_top_k_accumulate", col(col_name), lit(max_items_tracked)
    )
    partials = _group_by_salted_key(df.select(col_name).dropna()).agg(
        sketch.alias("sketch"), count("*").alias("rows")
    )
    merged = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    summary = partials.groupBy(lit("all")).agg(
        merged.alias("sketch"), F.sum("rows").alias("total_rows")
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_share))
    )
    estimates = summary.select(
        inline(top_k).alias(col_name, "estimated_rows"), "total_rows"
    )
    return estimates.filter(
        col("estimated_rows") >= 0.75 * min_share * col("total_rows")
    )
