"""Search category totals, opportunity ranking and drill-downs.

Inputs named ``metrics`` are campaign rows returned by ``add_campaign_metrics``.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    first,
    grouping,
    lag,
    lit,
    min_by,
    struct,
    trunc,
    try_divide,
    when,
)

from shelfscope.fields import SCORED_METRICS
from shelfscope.functions.stats import total
from shelfscope.functions.text import match_key
from shelfscope.operators.ranking import top_k, top_per_group, with_row_number
from shelfscope.operators.scoring import Baseline, group_stats
from shelfscope.operators.sequences import ordered_groups
from shelfscope.storage.scratch import checkpoint, materialize

CATEGORY_TOTALS = (
    "monthly_search_volume",
    "avg_position",
    "conversion_rate",
    "opportunity_score",
    "total_spend_usd",
    "total_revenue_usd",
)


def _category_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        total("monthly_search_volume").alias("monthly_search_volume"),
        avg("avg_position").alias("avg_position"),
        avg("conversion_rate").alias("conversion_rate"),
        total("opportunity_score").alias("opportunity_score"),
        total("spend_usd").alias("total_spend_usd"),
        total("revenue_usd").alias("total_revenue_usd"),
    ]


def _opportunity_order() -> list[Column]:
    return [desc("opportunity_score"), asc("seo_category")]


def category_totals(metrics: DataFrame) -> DataFrame:
    """Compute the row count and the ``CATEGORY_TOTALS`` sums and means for each non-null category."""
    return (
        metrics.dropna(subset="seo_category")
        .groupBy("seo_category")
        .agg(*_category_aggregates())
    )


def category_stats(
    metrics: DataFrame, scored_metrics: Sequence[str] = SCORED_METRICS
) -> DataFrame:
    """Compute totals and moments per category, including null, and checkpoint them for ranking and scoring."""
    return checkpoint(
        group_stats(metrics, "seo_category", scored_metrics, _category_aggregates())
    )


def rank_categories(stats: DataFrame) -> DataFrame:
    """Add ``category_rank`` by total opportunity score to checkpointed totals, dropping the null category."""
    return with_row_number(
        stats.dropna(subset="seo_category"), _opportunity_order(), "category_rank"
    )


def top_categories(categories: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` categories by opportunity score, with their ``category_rank``."""
    return top_k(categories, _opportunity_order(), k, "category_rank")


def build_insight_documents(scored_categories: DataFrame) -> DataFrame:
    """Convert ranked, scored categories to nested records: totals under ``metrics``, scores under ``confidence``."""
    totals = struct(*CATEGORY_TOTALS).alias("metrics")
    return scored_categories.select(
        "seo_category", "category_rank", totals, col("scores").alias("confidence")
    )


def render_summary_json(baseline: Baseline) -> str:
    """Render each metric's overall mean and standard deviation as JSON. Missing or non-finite values become null."""

    def finite_or_none(value: float | None) -> float | None:
        return value if value is not None and math.isfinite(value) else None

    summary = {
        metric: {
            stat: finite_or_none(baseline[metric][stat]) for stat in ("mean", "std")
        }
        for metric in baseline
    }
    return json.dumps(summary, indent=2)


def search_volume_ranking(metrics: DataFrame) -> DataFrame:
    """Rank all categories by total search volume. Rows with a null category form their own group."""
    volumes = metrics.groupBy("seo_category").agg(
        count("*").alias("row_count"),
        total("monthly_search_volume").alias("total_volume"),
    )
    order = [desc("total_volume"), asc_nulls_last("seo_category")]
    return with_row_number(checkpoint(volumes), order, "volume_rank").select(
        "volume_rank", *volumes.columns
    )


def largest_category(campaigns: DataFrame) -> str | None:
    """Return the category with the most rows, breaking ties by name, or None if there are no categories."""
    row_counts = campaigns.dropna(subset="seo_category").groupBy("seo_category").count()
    largest = row_counts.orderBy(desc("count"), "seo_category").first()
    return largest and largest.seo_category


def find_label_variants(metrics: DataFrame) -> DataFrame:
    """Find category labels that differ from their most frequent spelling only in case or surrounding whitespace."""
    labels = checkpoint(
        category_totals(metrics).select(
            "seo_category", "row_count", "opportunity_score"
        )
    ).withColumn("key", match_key("seo_category"))
    canonical_labels = labels.groupBy("key").agg(
        min_by("seo_category", struct(-col("row_count"), "seo_category")).alias(
            "usual_spelling"
        ),
        F.sum("opportunity_score").alias("combined_opportunity"),
    )
    spellings = labels.join(materialize(canonical_labels), "key").drop("key")
    return spellings.filter(col("seo_category") != col("usual_spelling"))


def top_contributors(metrics: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` campaigns by opportunity score in each category, with their share of its total."""
    keys = ["seo_category", "campaign_id"]
    sums = (
        metrics.dropna(subset="seo_category")
        .groupingSets([keys, keys[:1]], *keys)
        .agg(
            (grouping("campaign_id") == 1).alias("is_total"),
            count("opportunity_score").alias("row_count"),
            F.sum("opportunity_score").alias("campaign_opportunity"),
        )
        .filter(
            (col("row_count") > 0) & (col("is_total") | col("campaign_id").isNotNull())
        )
    )
    # Sort each category's subtotal row ahead of its top campaigns so a window can read it without a join.
    order = [desc("is_total"), desc("campaign_opportunity"), asc("campaign_id")]
    top_rows = top_per_group(sums, ["seo_category"], order, k + 1, "place")
    category_total = first("campaign_opportunity").over(
        Window.partitionBy("seo_category").orderBy("place")
    )
    return top_rows.select(
        "seo_category",
        (col("place") - 1).alias("campaign_rank"),
        "campaign_id",
        "row_count",
        "campaign_opportunity",
        try_divide("campaign_opportunity", category_total).alias("category_share"),
    ).filter(col("campaign_rank") > 0)


def monthly_trend(metrics: DataFrame) -> DataFrame:
    """Compute each category's monthly opportunity score and rank, along with the previous calendar month's."""
    monthly = checkpoint(
        metrics.dropna(subset=["seo_category", "reported_at"])
        .groupBy("seo_category", trunc("reported_at", "month").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            total("opportunity_score").alias("opportunity_score"),
        )
    )
    month_groups = ordered_groups(
        monthly, ["month_start"], [-col("opportunity_score"), "seo_category"]
    )
    # Each category has one row per month at this point, so the window partitions stay small.
    category_window = Window.partitionBy("seo_category").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(category_window) == add_months(
        "month_start", -1
    )
    previous_month_columns = {
        "previous_score": when(
            is_consecutive_month, lag("opportunity_score").over(category_window)
        ),
        "previous_rank": when(
            is_consecutive_month, lag("month_rank").over(category_window)
        ),
    }
    return (
        month_groups.with_running_totals(month_rank=lit(1))
        .rows()
        .withColumns(previous_month_columns)
    )
