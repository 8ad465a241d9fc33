"""Compute z-scores of group means against a baseline of all rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, first, grouping, inline, lit, struct, when

from shelfscope.functions.arrays import array_literal, explode_records
from shelfscope.functions.stats import moments, score

# Maps each metric to the count ``n``, ``mean`` and population standard deviation ``std`` of all its values.
Baseline = dict[str, dict[str, float | None]]

# When scoring within a single file, z-scores below this are treated as floating-point noise.
_NOISE_TOLERANCE = 1e-9


def all_moments(metrics: Sequence[str]) -> Column:
    """Return an aggregate expression for a ``moments`` struct with one field per metric."""
    return struct(*[moments(metric).alias(metric) for metric in metrics]).alias(
        "moments"
    )


def metric_summary(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return one row per metric with its count, mean and population standard deviation."""
    moments_col = col("moments")
    return df.agg(all_moments(metrics)).select(
        explode_records(
            {
                "metric": lit(metric),
                "value_count": moments_col[metric]["n"],
                "mean_value": moments_col[metric]["mean"],
                "std_value": moments_col[metric]["std"],
            }
            for metric in metrics
        )
    )


def group_stats(
    df: DataFrame, key: str, metrics: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute ``moments`` and ``extra_aggs`` for each key, including the null key. Supports streaming.

    Runs in a single pass with partial aggregation, so key skew adds no cost.
    """
    return df.groupBy(key).agg(*extra_aggs, all_moments(metrics))


def compute_baseline(stats_df: DataFrame) -> Baseline:
    """Merge the per-group moments of checkpointed ``group_stats`` output into global moments."""
    metrics = get_metric_names(stats_df)
    moments_df = stats_df.select("moments.*")
    # If all values are equal, use that value as the mean so the standard deviation is exactly zero.
    mean_sql = "if(min({0}.low) = max({0}.high), min({0}.low), try_divide(sum({0}.n * {0}.mean), sum({0}.n)))"
    counts_and_means = moments_df.selectExpr(
        *[f"struct(sum({name}.n), {mean_sql.format(name)})" for name in metrics]
    ).first()
    sum_sq_sql = (
        "sum({0}.n * (pow({0}.std, 2) + pow({0}.mean - try_cast('{1}' AS double), 2)))"
    )
    sums_of_squares = moments_df.selectExpr(
        *[
            sum_sq_sql.format(name, mean)
            for name, (_, mean) in zip(metrics, counts_and_means)
        ]
    ).first()
    return {
        name: {
            "n": count,
            "mean": mean,
            "std": math.sqrt(sum_sq / count) if count else None,
        }
        for name, (count, mean), sum_sq in zip(
            metrics, counts_and_means, sums_of_squares
        )
    }


def with_scores(
    stats_df: DataFrame, key: str, baseline: Baseline | None = None
) -> DataFrame:
    """Add ``scores`` (value, z-score and confidence per metric) to checkpointed ``group_stats``, dropping null keys."""
    fields_ddl = ", ".join(
        f"{name}: struct<n: bigint, mean: double, std: double>"
        for name in get_metric_names(stats_df)
    )
    baseline_literal = array_literal(
        [baseline or compute_baseline(stats_df)], f"struct<{fields_ddl}>"
    )[0]
    return _add_scores(
        stats_df.dropna(subset=key).withColumn("baseline", baseline_literal), noise=0.0
    )


def score_within_scope(
    df: DataFrame, scope_col: str, key: str, metrics: Sequence[str]
) -> DataFrame:
    """Compute ``scores`` for each key against the baseline of its own scope, such as a single workbook."""
    is_overall = (grouping(key) == 1).alias("is_overall")
    stats_df = df.groupingSets([[scope_col, key], [scope_col]], scope_col, key).agg(
        is_overall, all_moments(metrics)
    )
    baseline = first(when(col("is_overall"), col("moments")), ignorenulls=True)
    stats_df = stats_df.withColumn(
        "baseline", baseline.over(Window.partitionBy(scope_col))
    )
    return _add_scores(stats_df.dropna(subset=key).drop("is_overall"), _NOISE_TOLERANCE)


def unpivot_scores(scored_df: DataFrame) -> DataFrame:
    """Unpivot scored groups to one row per metric with ``value_count``, ``metric_value``, ``z`` and ``confidence``."""
    metric_structs = [
        struct(
            lit(metric).alias("metric"),
            col(f"moments.{metric}.n"),
            col(f"scores.{metric}.*"),
        )
        for metric in get_metric_names(scored_df)
    ]
    metric_rows = inline(array(*metric_structs)).alias(
        "metric", "value_count", "metric_value", "z", "confidence"
    )
    return scored_df.select("*", metric_rows).drop("moments", "scores")


def get_metric_names(stats_df: DataFrame) -> list[str]:
    """Return the metric names from the schema of the ``moments`` column."""
    return stats_df.schema["moments"].dataType.names


def _add_scores(stats_df: DataFrame, noise: float) -> DataFrame:
    score_cols = [
        score(metric, noise).alias(metric) for metric in get_metric_names(stats_df)
    ]
    return stats_df.withColumn("scores", struct(*score_cols)).drop("baseline")
