"""Helpers for parsing text files by the byte ranges (input splits) that Spark assigns to tasks.

A task cannot tell whether its range starts inside a quoted string. The CSV and
JSON readers therefore compute a parse state for both cases, and a prefix scan
over these small per-range summaries determines which one applies.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, struct, when

# Column names for the two candidate parse states: starting outside or inside quotes.
OUTSIDE, INSIDE = "from_outside", "from_inside"


def read_lines(spark: SparkSession, paths: Sequence[str], line_sep: str) -> DataFrame:
    """Return ``(file, range_start, text)`` for every line, without the trailing ``line_sep``.

    Range boundaries depend on cluster size, so materialize derived data before reading it more than once.
    """
    lines_df = spark.read.text(list(paths), lineSep=line_sep)
    with_metadata_df = lines_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    return with_metadata_df.toDF("file", "range_start", "text")


def group_batches_by_range(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Split a task's record batches at range boundaries and group the slices by range."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        change_masks = [
            pc.not_equal(batch[name][1:], batch[name][:-1])
            for name in ("file", "range_start")
        ]
        boundaries = (
            np.flatnonzero(pc.or_(*change_masks).to_numpy(zero_copy_only=False)) + 1
        )
        return (
            batch[start:end] for start, end in pairwise([0, *boundaries, len(batch)])
        )

    chunks = (chunk for batch in filter(len, batches) for chunk in split_batch(batch))
    return (
        group
        for _, group in groupby(
            chunks, lambda chunk: (chunk["file"][0], chunk["range_start"][0])
        )
    )


def select_parse_state(starts_inside: Column) -> Column:
    """Select the parse state that matches the range's actual initial quote state."""
    return when(starts_inside, col(INSIDE)).otherwise(col(OUTSIDE))


def concat_fragments() -> Column:
    """Aggregate the ``text`` of a few adjacent fragments into an array ordered by ``range_start`` and ``place``."""
    return sort_array(collect_list(struct("range_start", "place", "text")))["text"]
