"""Mix sources to target weights using hash-based sampling, without sorting the corpus.

Each source is repeated for as many full epochs as fit in its target. The remainder
comes from the documents whose sample key (``draw``) is below a threshold. To find
the threshold, sizes are summed by source and key prefix; only the bucket in which
the budget is exhausted is subdivided, until it contains a single key.

A document's sample key is the same for every budget, so mixes are nested: a larger
mix includes every document at least as many times as a smaller one.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    floor,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_substr,
    rint,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfscope.functions.arrays import array_literal
from shelfscope.llm.tables import doc_id
from shelfscope.llm.words import word_count
from shelfscope.operators.joins import salted_join
from shelfscope.operators.ranking import with_row_number
from shelfscope.operators.sequences import ordered_groups
from shelfscope.storage.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

_SAMPLE_KEY_BITS = 60


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for one or more budgets, created by ``plan_mix``.

    ``thresholds`` has one row per share and source: a document is sampled ``epochs``
    times, plus once if its sample key is below ``threshold``. Only a ``fraction`` of
    the document at the threshold is needed. With ``cut`` it is truncated to that
    fraction; otherwise it is included in full if that gets closer to the target.
    """

    thresholds: DataFrame
    _sized: DataFrame
    _shares: Sequence[float]
    _seed: int

    def decisions(self, cut: bool = False) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, copies, source, share)`` for every row and share.

        ``copies`` counts full copies; ``taken`` is the total sampled size, including any truncated copy.
        """
        counts_df = _with_copies(self._sized, self.thresholds, cut)
        taken = (col("size") * col("copies") + _truncated_size(col("size"))).alias(
            "taken"
        )
        return counts_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            taken,
            "copies",
            "origin.source",
            "share",
        )

    def apply(
        self,
        docs: DataFrame,
        share: float | None = None,
        *,
        cut: bool = False,
        number: str | None = None,
    ) -> DataFrame:
        """Resample ``docs`` according to the plan for ``share``, which defaults to the first planned share.

        Rows are unchanged, except for the ``text`` of a truncated copy. ``number``
        names an optional output column that holds each row's 1-based copy number.
        """
        share = self._shares[0] if share is None else share
        if share not in self._shares:
            raise ValueError(f"No mix was planned for the share {share}")
        keyed_df = docs.select(
            _null_safe_source_key(), _sample_key(self._seed), struct("*").alias("row")
        )
        counts_df = _with_copies(
            keyed_df, self.thresholds.filter(col("share") == share), cut
        )
        prefix_words = when(
            col("fraction") > 0, _truncated_size(word_count("row.text"))
        ).otherwise(0)
        copies = array_repeat(
            prefix_words, (col("copies") + (prefix_words > 0).cast("int")).cast("int")
        )
        copies_df = counts_df.select(
            "row", "copies", posexplode(copies).alias("before", "words")
        )
        row = col("row")
        if cut:
            prefix = regexp_substr(
                "row.text", format_string(r"\A(?:\s*+\S++){%d}+", "words")
            )
            row = row.withField(
                "text", when(col("before") < col("copies"), row.text).otherwise(prefix)
            )
        if number:
            row = row.withField(number, col("before") + 1)
        return copies_df.select(row.alias("row")).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    shares: Sequence[float] = (1.0,),
    *,
    max_epochs: float = 3.0,
    size: Column | None = None,
    seed: int = 0,
    bucket_bits: int = 12,
) -> MixPlan:
    """Plan a mix by ``source`` for each budget in ``shares``, given as a fraction of the total corpus size.

    ``weights`` maps sources to weights, and unlisted sources get 0; a list is assigned
    round-robin to the sources in code point order, nulls last. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the others.
    ``size`` is an integer column, by default the word count of ``text``; null counts as 0.

    Each source is within half a document of its target, or half a word with
    truncation. The sample key depends on ``seed`` and ``doc_id``, or on the text if
    the id is null, so reruns are deterministic and rows with the same id are sampled
    together. Null is treated as a regular source, a source of size 0 contributes
    nothing, and empty input gives an empty plan. Texts of any length are only
    counted here, never shuffled.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or not shares or min(*weight_values, *shares, max_epochs) < 0:
        raise ValueError(
            "Weights and shares must be given, and neither they nor max_epochs may be negative"
        )
    shares = list(dict.fromkeys(map(float, shares)))
    size = word_count("text") if size is None else greatest(size.cast("bigint"), lit(0))
    doc_sizes = materialize(
        docs.select(
            doc_id(), _null_safe_source_key(), _sample_key(seed), size.alias("size")
        )
    )
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    targets = materialize(
        _compute_source_targets(
            _with_source_weights(sources, weights), shares, max_epochs
        )
    )
    return MixPlan(
        materialize(_compute_thresholds(doc_sizes, targets, bucket_bits)),
        doc_sizes,
        shares,
        seed,
    )


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct so that null sources also match as a join key."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _sample_key(seed: int) -> Column:
    hashed = xxhash64(lit(seed), doc_id(), when(col("doc_id").isNull(), col("text")))
    return shiftrightunsigned(hashed, 64 - _SAMPLE_KEY_BITS).alias("draw")


def _with_copies(df: DataFrame, thresholds: DataFrame, cut: bool) -> DataFrame:
    joined_df = salted_join(
        df, thresholds, "origin", matches="documents", spread_by="draw"
    )
    copies = col("epochs") + (col("draw") < col("threshold")).cast("int")
    fraction = when(col("draw") == col("threshold"), col("fraction")).otherwise(0.0)
    if not cut:
        copies = copies + (fraction >= 0.5).cast("int")
        fraction = lit(0.0)
    return joined_df.withColumns({"copies": copies, "fraction": fraction})


def _truncated_size(size: Column) -> Column:
    return rint(size * col("fraction")).cast("bigint")


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [((source,), float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            weight_rows, "origin struct<source: string>, weight double"
        )
        return materialize(
            sources.join(weights_df, "origin", "left").fillna({"weight": 0.0})
        )
    numbered_df = with_row_number(sources, [asc_nulls_last("origin.source")], "place")
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return numbered_df.withColumn(
        "weight", get(array_literal(weights, "double"), weight_index)
    ).drop("place")


def _compute_source_targets(
    sources: DataFrame, shares: Sequence[float], max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` per ``share`` by water-filling: ``min(cap, weight * level)``.

    As the common level rises, sources reach their caps in order of ``cap / weight``.
    Capping only the sources before a given one and distributing the remaining budget
    gives a lower bound on the level, and that bound is tight for one of the sources.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    ordered_sources = ordered_groups(
        sources.filter(weight > 0), [], [cap / weight, "origin"]
    )
    cumulative_df = ordered_sources.with_running_totals(caps=cap, weights=weight).rows()
    total_size, total_weight = (
        total or 0 for total in sources.agg(F.sum("source_size"), F.sum(weight)).first()
    )
    capped = col("caps") - cap
    uncapped_weight = greatest(total_weight - col("weights") + weight, weight)
    levels = cumulative_df.agg(
        *[F.max((share * total_size - capped) / uncapped_weight) for share in shares]
    ).first()

    budgets = [
        {"share": share, "level": level or 0.0} for share, level in zip(shares, levels)
    ]
    levels_df = sources.select(
        "*", inline(array_literal(budgets, "struct<share: double, level: double>"))
    )
    return levels_df.withColumn("target", least(cap, weight * col("level"))).drop(
        "level"
    )


def _compute_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Add the full ``epochs``, ``threshold`` and ``fraction`` needed to meet each target."""
    plan_cols = [*targets.columns, "epochs"]
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    pending = targets.withColumns(
        {
            "epochs": epochs,
            "budget": col("target") - epochs * col("source_size"),
            "prefix": lit(0),
        }
    )
    resolved = [
        pending.filter(col("budget") <= 0).select(
            *plan_cols, lit(0).cast("bigint"), lit(0.0)
        )
    ]
    pending = pending.filter(col("budget") > 0)
    suffix_bits = _SAMPLE_KEY_BITS
    while not pending.isEmpty():
        rows = salted_join(
            doc_sizes, pending, "origin", matches="documents", spread_by="draw"
        )
        rows = rows.filter(shiftright("draw", suffix_bits) == col("prefix"))
        suffix_bits = max(0, suffix_bits - bucket_bits)
        histogram = rows.groupBy(
            *plan_cols, "budget", shiftright("draw", suffix_bits).alias("prefix")
        ).agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        boundaries = materialize(_find_boundary_buckets(histogram))
        has_single_key = col("lowest") == col("highest")
        resolved.append(
            boundaries.filter(has_single_key).select(
                *plan_cols, "lowest", col("budget") / col("size")
            )
        )
        pending = boundaries.filter(~has_single_key).select(
            *plan_cols, "budget", "prefix"
        )
    return reduce(DataFrame.union, resolved).toDF(*plan_cols, "threshold", "fraction")


def _find_boundary_buckets(histogram: DataFrame) -> DataFrame:
    """Return the bucket in which each budget is exhausted, with the budget remaining at its start."""
    # Each window partition has at most 2 ** bucket_bits rows.
    window = (
        Window.partitionBy("share", "origin")
        .orderBy("prefix")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    remaining_df = histogram.withColumn(
        "budget", col("budget") - (F.sum("size").over(window) - col("size"))
    )
    return remaining_df.filter((col("budget") >= 0) & (col("budget") < col("size")))
