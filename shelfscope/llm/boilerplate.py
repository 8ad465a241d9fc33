"""Remove lines that appear on many different sites, such as menus, notices and licence texts.

Distinct sites per line are estimated with HyperLogLog. Each task pre-aggregates
its occurrences into one sketch per line hash, and the sketches are merged after
the shuffle, so even a line on a third of all pages costs one small row per task.
Only lines whose estimate is too close to the threshold to be reliable are counted
exactly. Everything runs in the JVM, and detection never shuffles line text.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    collect_set,
    count,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from shelfscope.functions.arrays import evaluate_once
from shelfscope.functions.columns import ColumnOrName
from shelfscope.llm.tables import document_key, to_keyed_rows
from shelfscope.operators.joins import salted_join
from shelfscope.storage.scratch import materialize

MIN_SITES = 5

_WHITE_SPACE = " \t\n\v\f\r"
# Estimates within this many standard errors of the threshold are verified with an exact count.
_SKETCH_ERROR_SIGMAS = 6


def extract_line_occurrences(
    docs: DataFrame, site: ColumnOrName = "source"
) -> DataFrame:
    """Return ``(key, site, line_no, line_hash)`` for every non-blank line, with ``site`` hashed."""
    lines = docs.select(
        document_key(), xxhash64(site).alias("site"), split("text", "\n").alias("lines")
    )
    exploded = lines.select(
        "key", "site", posexplode_outer("lines").alias("line_no", "line")
    )
    trimmed_line = btrim("line", lit(_WHITE_SPACE))
    return exploded.filter(trimmed_line != "").select(
        "key", "site", "line_no", xxhash64(trimmed_line).alias("line_hash")
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, precision: int = 12
) -> DataFrame:
    """Return ``(line_hash, sites, exact, occurrences, first_doc_id)`` for lines on at least ``min_sites`` sites.

    Each sketch has ``2 ** precision`` registers. ``sites`` is an exact distinct
    count if ``exact`` is true, and the sketch's estimate otherwise.
    """
    margin = 1 + _SKETCH_ERROR_SIGMAS * min_sites * 1.04 / math.sqrt(2**precision)
    line_stats = occurrences.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_sketch_agg("site", precision)).alias("sites"),
        count("*").alias("occurrences"),
        F.min("key.doc_id").alias("first_doc_id"),
    )
    candidates = materialize(line_stats.filter(F.col("sites") >= min_sites - margin))
    is_confident = F.col("sites") >= min_sites + margin

    borderline = salted_join(
        occurrences,
        candidates.filter(~is_confident),
        "line_hash",
        matches="occurrences",
        spread_by="key",
    )
    exact_counts = borderline.groupBy("line_hash", "occurrences", "first_doc_id").agg(
        count_distinct("site").alias("sites")
    )
    confirmed = exact_counts.filter(F.col("sites") >= min_sites).withColumn(
        "exact", lit(True)
    )
    return (
        candidates.filter(is_confident)
        .withColumn("exact", lit(False))
        .unionByName(confirmed)
    )


def remove_boilerplate(
    docs: DataFrame,
    site: ColumnOrName = "source",
    min_sites: int = MIN_SITES,
    *,
    keep_first: bool = False,
    precision: int = 12,
    report: str = "removed_lines",
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, keeping every row.

    The column named by ``report`` lists the zero-based numbers of the removed lines
    and replaces any existing column of that name. With ``keep_first``, each line is
    kept in the document with the lowest id, so one copy of widely duplicated text remains.

    Lines are split on line feeds and compared after trimming ASCII whitespace. Blank
    lines are preserved, null text stays null, and text with all its lines removed
    becomes an empty string. All rows with a null site count as one site. Duplicate
    lines or rows within a site do not increase a line's site count. Empty input gives
    empty output. Very long text is split in one piece, which takes a few copies of it in memory.
    """
    occurrences = materialize(extract_line_occurrences(docs, site))
    boilerplate_lines = materialize(
        find_boilerplate_lines(occurrences, min_sites, precision)
    )
    matched = salted_join(
        occurrences,
        boilerplate_lines,
        "line_hash",
        matches="occurrences",
        spread_by="key",
    )
    if keep_first:
        matched = matched.filter(~F.col("key.doc_id").eqNullSafe(F.col("first_doc_id")))
    removals = materialize(
        matched.groupBy("key").agg(sort_array(collect_set("line_no")).alias("removed"))
    )

    removed_line_nos = F.col("removed")
    text = F.col("row.text")
    cleaned_text = when(removed_line_nos.isNull(), text).otherwise(
        _remove_lines(text, removed_line_nos)
    )
    output_cols = {
        name: F.col("row")[name]
        for name in docs.columns
        if name.lower() != report.lower()
    }
    output_cols |= {
        "text": cleaned_text,
        report: coalesce(removed_line_nos, array().cast("array<int>")),
    }
    return (
        to_keyed_rows(docs)
        .join(removals, "key", "left")
        .select(*[col.alias(name) for name, col in output_cols.items()])
    )


def _remove_lines(text: Column, removed_line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), removed_line_nos
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    return evaluate_once(split(text, "\n"), join_remaining_lines)
