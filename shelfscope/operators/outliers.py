"""Z-score outlier detection and sigma-clipped baselines."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from shelfscope.functions.arrays import explode_records
from shelfscope.functions.numbers import nan_to_null
from shelfscope.operators.scoring import all_moments
from shelfscope.storage.scratch import checkpoint, materialize

# Three standard deviations, plus a tolerance so rounding error cannot flag a z-score of exactly 3.
OUTLIER_Z_THRESHOLD = 3.000001

_BASELINE_SCHEMA = pa.schema(
    {
        "metric": pa.string(),
        "value_count": pa.int64(),
        "kept_count": pa.int64(),
        "rounds": pa.int32(),
        "mean_value": pa.float64(),
        "std_value": pa.float64(),
    }
)


def find_group_outliers(
    df: DataFrame,
    key: str,
    metrics: Sequence[str],
    z_threshold: float = OUTLIER_Z_THRESHOLD,
) -> DataFrame:
    """Return one row per input row and metric whose absolute z-score within its group exceeds ``z_threshold``."""
    df = df.dropna(subset=key)
    stats_df = materialize(df.groupBy(key).agg(all_moments(metrics)))
    metric_rows = explode_records(
        {
            "metric": lit(metric),
            "metric_value": col(metric),
            "category_mean": col("moments")[metric]["mean"],
            "category_std": col("moments")[metric]["std"],
        }
        for metric in metrics
    )
    z = nan_to_null(
        try_divide(col("metric_value") - col("category_mean"), col("category_std"))
    )
    return (
        df.join(stats_df, key)
        .select("*", metric_rows)
        .drop("moments")
        .withColumn("z", z)
        .filter(F.abs("z") > z_threshold)
    )


@dataclass
class _ClippingState:
    """Sigma-clipping state for one metric: the moments of the retained values and the current bounds."""

    value_count: int
    kept: Row
    passes: int = 0
    low: float = -math.inf
    high: float = math.inf

    def narrow(self, z_threshold: float) -> bool:
        """Tighten the bounds to ``z_threshold`` standard deviations from the mean; return whether a value is clipped."""
        if not self.kept.n:
            return False
        low = self.kept.mean - z_threshold * self.kept.std
        high = self.kept.mean + z_threshold * self.kept.std
        if not (self.kept.low < low or self.kept.high > high):
            return False
        self.low, self.high = max(self.low, low), min(self.high, high)
        self.passes += 1
        return True

    def inside(self, metric: str) -> Column:
        """Return the metric's value if it is within the current bounds, otherwise null."""
        value = col(metric)
        return when(value.between(self.low, self.high), value).alias(metric)


def sigma_clipped_baseline(
    df: DataFrame,
    metrics: Sequence[str],
    z_threshold: float = OUTLIER_Z_THRESHOLD,
    max_passes: int = 10,
) -> DataFrame:
    """Compute each metric's mean and standard deviation after iteratively removing outliers beyond ``z_threshold``.

    The retained values always form an interval, so each pass is a single aggregation
    over the checkpointed values for all metrics, and no rows are rewritten or shuffled.
    """
    values_df = checkpoint(df.select(*metrics))
    moments_expr = all_moments(metrics)
    initial_moments = values_df.agg(moments_expr).first().moments
    states = {
        metric: _ClippingState(initial_moments[metric].n, initial_moments[metric])
        for metric in metrics
    }
    for _ in range(max_passes):
        if not any([state.narrow(z_threshold) for state in states.values()]):
            break
        clipped_cols = [state.inside(metric) for metric, state in states.items()]
        clipped_moments = (
            values_df.select(*clipped_cols).agg(moments_expr).first().moments
        )
        for metric, state in states.items():
            state.kept = clipped_moments[metric]
    baselines = [
        (
            metric,
            state.value_count,
            state.kept.n,
            state.passes,
            state.kept.mean,
            state.kept.std,
        )
        for metric, state in states.items()
    ]
    table = pa.Table.from_pylist(
        [dict(zip(_BASELINE_SCHEMA.names, row)) for row in baselines], _BASELINE_SCHEMA
    )
    return df.sparkSession.createDataFrame(table)
