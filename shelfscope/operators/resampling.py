"""Estimate the stability of a ranking of sums using the Poisson bootstrap.

Each row gets a Poisson(1) weight in each resample. Weights are derived from a hash
of the row ID, so tasks need no coordination, reruns are deterministic, and a single
pass computes all resamples. Only each task's partial sums are shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    element_at,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
)

from shelfscope.functions.hashing import GOLDEN, mix_hash64
from shelfscope.functions.numbers import finite_or_null, null_to_zero
from shelfscope.operators.ranking import with_row_number
from shelfscope.operators.sequences import ordered_groups
from shelfscope.storage.scratch import materialize

# Each random draw uses 16 bits, so one 64-bit hash yields four draws.
_DRAWS_PER_HASH = 4
_DRAWS_PER_BATCH = 2**18


def bootstrap_rank_stability(
    df: DataFrame, key: str, value_col: str, num_resamples: int, top_n: int
) -> DataFrame:
    """Compute each non-null key's sum of ``value_col`` and ``category_rank``, with their bootstrap variability.

    ``score_error`` is the standard deviation of the sum, ``rank_low`` and ``rank_high``
    bound the central 90% of the ranks, and ``top_share`` is the fraction of resamples
    in which the key ranks in the top ``top_n``. Null and non-finite values count as 0.
    """
    values_df = df.dropna(subset=key).select(
        key, "row_id", null_to_zero(finite_or_null(col(value_col))).alias(value_col)
    )
    sums_df = materialize(_resampled_sums(values_df, key, value_col, num_resamples))
    ranked_df = (
        ordered_groups(sums_df, ["resample"], [-col("total"), key])
        .with_running_totals(place=lit(1))
        .rows()
    )
    # The collected list is bounded: each key has one rank per resample.
    sorted_ranks = sort_array(collect_list("place"))
    tail_size = max(1, num_resamples // 20)
    stability_df = ranked_df.groupBy(key).agg(
        stddev_pop("total").alias("score_error"),
        element_at(sorted_ranks, tail_size).alias("rank_low"),
        element_at(sorted_ranks, -tail_size).alias("rank_high"),
        (count_if(col("place") <= top_n) / num_resamples).alias("top_share"),
    )
    totals_df = materialize(
        values_df.groupBy(key).agg(
            F.count("*").alias("row_count"), F.sum(value_col).alias(value_col)
        )
    )
    return with_row_number(totals_df, [desc(value_col), key], "category_rank").join(
        stability_df, key
    )


def _resampled_sums(
    df: DataFrame, key: str, value_col: str, num_resamples: int
) -> DataFrame:
    """Return the Poisson-weighted sum for every key and resample as ``(key, resample, total)`` rows."""
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(12)]
    )
    weight_by_draw = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    seed_offsets = (
        np.arange(math.ceil(num_resamples / _DRAWS_PER_HASH), dtype=np.uint64) * GOLDEN
    )
    chunk_size = max(1, _DRAWS_PER_BATCH // num_resamples)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key].dictionary_encode()
            values = batch[value_col].to_numpy()
            codes = keys.indices.to_numpy()
            seeds = mix_hash64(batch["row_id"].to_numpy().view(np.uint64))
            totals = np.zeros((len(keys.dictionary), num_resamples))
            for chunk_start in range(0, len(batch), chunk_size):
                chunk = slice(chunk_start, chunk_start + chunk_size)
                draws = mix_hash64(seeds[chunk, None] + seed_offsets).view(np.uint16)[
                    :, :num_resamples
                ]
                unique_codes, group_starts = np.unique(codes[chunk], return_index=True)
                totals[unique_codes] += np.add.reduceat(
                    weight_by_draw[draws] * values[chunk, None], group_starts
                )
            list_offsets = np.arange(len(totals) + 1) * num_resamples
            yield pa.record_batch(
                {
                    key: keys.dictionary,
                    "totals": pa.ListArray.from_arrays(list_offsets, totals.ravel()),
                }
            )

    partial_sums_df = df.sortWithinPartitions(key).mapInArrow(
        compute_partial_sums, f"{key} string, totals array<double>"
    )
    exploded_df = partial_sums_df.select(
        key, posexplode("totals").alias("resample", "total")
    )
    return exploded_df.groupBy(key, "resample").agg(F.sum("total").alias("total"))
