"""Two-way fixed effects model of ROAS by channel and category, fitted by least squares on log ROAS.

Rows are first aggregated by (channel, category). Given the channel effects, each
category effect is a weighted mean, which leaves a linear system over the channels
only. With few channels, a single aggregation computes all of its coefficients.
Otherwise it is solved by the conjugate gradient method, preconditioned by channel
row count, with every vector stored in a DataFrame.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    lit,
    log,
    map_from_arrays,
    posexplode,
    when,
)

from shelfscope.functions.arrays import array_literal
from shelfscope.storage.scratch import ScratchTableManager, materialize

# The direct solver needs a matrix row and column per channel, and each spelling of a name is a separate channel.
MOST_DIRECT_CHANNELS = 48

_TOLERANCE = 1e-9
# One iteration per channel suffices in exact arithmetic; rounding error can require more.
_STEPS_PER_CHANNEL = 10


def fit_effects(metrics_df: DataFrame) -> DataFrame:
    """Return observed ROAS, expected ROAS and lift per (channel, category) with positive spend and revenue."""
    # F.log returns null for non-positive input.
    log_roas = log("revenue_usd") - log("spend_usd")
    pairs_df = materialize(
        metrics_df.dropna(subset=["channel", "seo_category"])
        .groupBy("channel", "seo_category")
        .agg(count(log_roas).alias("row_count"), avg(log_roas).alias("observed"))
        .filter(col("row_count") > 0)
    )
    scratch_tables = ScratchTableManager()
    channels = sorted(
        name
        for (name,) in pairs_df.select("channel")
        .distinct()
        .take(MOST_DIRECT_CHANNELS + 1)
    )
    if 0 < len(channels) <= MOST_DIRECT_CHANNELS:
        effects = map_from_arrays(
            array_literal(channels, "string"),
            lit(_solve_effects_directly(pairs_df, channels)),
        )
        fitted_df = pairs_df.withColumn("effect", effects[col("channel")])
    else:
        fitted_df = pairs_df.join(
            _solve_channel_effects(pairs_df, scratch_tables), "channel"
        )
    return _center_by_category(
        fitted_df, col("observed") - col("effect"), scratch_tables
    ).select(
        "channel",
        "seo_category",
        "row_count",
        exp("observed").alias("observed_roas"),
        exp(col("observed") - col("deviation")).alias("expected_roas"),
        exp("deviation").alias("lift"),
    )


def _center_by_category(
    pairs_df: DataFrame, value: Column, scratch_tables: ScratchTableManager
) -> DataFrame:
    """Add a ``deviation`` column: ``value`` minus the weighted mean of its category."""
    weighted_mean = F.sum(col("row_count") * value) / F.sum("row_count")
    means_df = scratch_tables.store(
        pairs_df.groupBy("seo_category").agg(weighted_mean.alias("mean"))
    )
    return pairs_df.join(means_df, "seo_category").withColumn(
        "deviation", value - col("mean")
    )


def _solve_effects_directly(
    pairs_df: DataFrame, channels: Sequence[str]
) -> list[float]:
    """Solve the system on the driver. Its matrix is the graph Laplacian of channels connected by shared categories."""
    row_count = col("row_count").cast("double")

    def pivot_by_channel(value: Column) -> Column:
        return array(
            *[
                F.sum(when(col("channel") == name, value).otherwise(0.0))
                for name in channels
            ]
        )

    categories_df = pairs_df.groupBy("seo_category").agg(
        pivot_by_channel(row_count).alias("counts"),
        pivot_by_channel(col("observed")).alias("means"),
        F.sum(row_count).alias("total"),
        (F.sum(row_count * col("observed")) / F.sum(row_count)).alias("mean"),
    )
    counts, means, total, mean = map(col, ("counts", "means", "total", "mean"))
    exploded_df = categories_df.select(
        "*", posexplode(counts).alias("number", "own")
    ).filter(col("own") > 0)
    deviation = F.sum(col("own") * (means[col("number")] - mean))
    edge_weights = array(
        *[F.sum(col("own") * counts[i] / total) for i in range(len(channels))]
    )
    _, deviations, adjacency = map(
        np.array,
        zip(
            *sorted(
                exploded_df.groupBy("number").agg(deviation, edge_weights).collect()
            )
        ),
    )
    np.fill_diagonal(adjacency, 0)
    # Effects are only identified up to a constant per connected component, so the system is singular.
    return np.linalg.lstsq(
        np.diag(adjacency.sum(axis=1)) - adjacency, deviations, rcond=1e-14
    )[0].tolist()


def _solve_channel_effects(
    pairs_df: DataFrame, scratch_tables: ScratchTableManager
) -> DataFrame:
    effect, residual, direction, weight, matvec = map(
        col, ("effect", "residual", "direction", "weight", "push")
    )
    weighted_deviation = F.sum(col("row_count") * col("deviation"))
    squared_residual = F.sum(residual * residual / weight)

    state_df = scratch_tables.store(
        _center_by_category(pairs_df, col("observed"), scratch_tables)
        .groupBy("channel")
        .agg(F.sum("row_count").alias("weight"), weighted_deviation.alias("residual"))
        .withColumns({"effect": lit(0.0), "direction": residual / weight})
    )
    error, num_rows, num_channels = (
        state_df.agg(squared_residual, F.sum(weight), count("*")).fillna(0).first()
    )
    for _ in range(_STEPS_PER_CHANNEL * num_channels + 1):
        if error <= _TOLERANCE**2 * num_rows:
            return state_df.select("channel", "effect")
        by_channel = _center_by_category(
            pairs_df.join(state_df, "channel"), direction, scratch_tables
        ).groupBy("channel")
        state_df = scratch_tables.store(
            state_df.join(by_channel.agg(weighted_deviation.alias("push")), "channel")
        )
        scratch_tables.free_all_but_last()
        step_size = error / state_df.agg(F.sum(direction * matvec)).first()[0]
        state_df = state_df.withColumns(
            {
                "effect": effect + step_size * direction,
                "residual": residual - step_size * matvec,
            }
        )
        previous_error = error
        error = state_df.agg(squared_residual).first()[0]
        state_df = state_df.withColumn(
            "direction", residual / weight + error / previous_error * direction
        ).drop("push")
    raise RuntimeError("The channel effects did not settle")
