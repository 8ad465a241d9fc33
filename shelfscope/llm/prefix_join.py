"""Sort-merge range join that matches each key to all of its prefixes.

In byte order, the keys that start with a given prefix form one interval, and any
two such intervals are either disjoint or nested. Keys and prefixes are therefore
sorted together, and a single sweep with a stack of open intervals finds every match.
Neither side is broadcast, and a task's stack depth is bounded by the key length in bytes.
"""

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, explode, lit, sequence, struct, when

from shelfscope.functions.arrays import array_literal, search_sorted
from shelfscope.operators.partitions import task_count
from shelfscope.storage.scratch import materialize

_SAMPLES_PER_RANGE = 20
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
_BEYOND_TEXT = b"\xff"


def prefix_join(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``(probe, prefix)`` row structs for each pair where the probe's ``key`` starts with the prefix's ``key``.

    Join keys are strings and should be unique within each side. Null keys never match.
    """

    def prepare_side(rows: DataFrame, name: str) -> DataFrame:
        return rows.dropna(subset="key").select(
            col("key").cast("binary"), struct("*").alias(name)
        )

    combined_df = materialize(
        prepare_side(probes, "probe").unionByName(
            prepare_side(prefixes, "prefix"), allowMissingColumns=True
        )
    )
    boundaries = _range_cuts(combined_df)
    boundary_array = array_literal(
        [base64.b64encode(boundary).decode() for boundary in boundaries], "binary"
    )

    def find_range(key: Column) -> Column:
        return search_sorted(boundary_array, len(boundaries), key)

    # Replicate each prefix to every range partition that its interval overlaps; a probe belongs to exactly one.
    is_probe = col("prefix").isNull()
    end_key = when(is_probe, col("key")).otherwise(concat("key", lit(_BEYOND_TEXT)))
    replicated_df = combined_df.withColumn(
        "range_no", explode(sequence(find_range(col("key")), find_range(end_key)))
    )
    sorted_df = replicated_df.repartitionById(
        len(boundaries) + 1, "range_no"
    ).sortWithinPartitions("key", is_probe)
    return sorted_df.mapInArrow(
        _merge_sorted_prefixes, combined_df.select("probe", "prefix").schema
    )


def _range_cuts(rows: DataFrame) -> list[bytes]:
    """Return boundary keys for about one range partition per task, using a sample size independent of the row count."""
    sample_size = _SAMPLES_PER_RANGE * task_count(rows.sparkSession)
    sample = (
        rows.select("key")
        .sample(sample_size / max(sample_size, rows.count()), seed=0)
        .collect()
    )
    return sorted({bytes(row.key) for row in sample})[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _merge_sorted_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    open_prefixes: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*open_prefixes, batch])
        keys = rows["key"].to_pylist()
        is_prefix = rows["prefix"].is_valid().to_pylist()
        stack, probe_indices, prefix_indices = [], [], []
        for row_index, key in enumerate(keys):
            while stack and not key.startswith(keys[stack[-1]]):
                stack.pop()
            if is_prefix[row_index]:
                stack.append(row_index)
            else:
                probe_indices += [row_index] * len(stack)
                prefix_indices += stack
        probe_indices, prefix_indices, stack = (
            pa.array(indices, pa.int64())
            for indices in (probe_indices, prefix_indices, stack)
        )
        yield pa.record_batch(
            {
                "probe": rows["probe"].take(probe_indices),
                "prefix": rows["prefix"].take(prefix_indices),
            }
        )
        open_prefixes = [rows.take(stack)]
