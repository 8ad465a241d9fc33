"""Search category jobs: opportunity ranking, ad copy generation and the executive report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfscope.fields import CAMPAIGN_DIMENSIONS, SCORED_METRICS
from shelfscope.operators import categories, reports
from shelfscope.operators.campaigns import add_campaign_metrics
from shelfscope.operators.categories import CATEGORY_TOTALS
from shelfscope.operators.creatives import generate_creatives
from shelfscope.operators.reply_cache import ReplyCache, replies_until_published
from shelfscope.operators.resampling import bootstrap_rank_stability
from shelfscope.operators.resumable import ROWS_PER_TASK
from shelfscope.operators.scoring import compute_baseline, unpivot_scores, with_scores
from shelfscope.plans.campaigns import read_metrics
from shelfscope.sources.tables import read_table
from shelfscope.storage.filesystem import join
from shelfscope.storage.lookup_tables import ROWS_PER_BUCKET, LookupTable, lookup_sink
from shelfscope.storage.scratch import checkpoint
from shelfscope.storage.sinks import (
    document_sink,
    json_sink,
    resolve_output_dir,
    text_block_sink,
)
from shelfscope.text_models import ModelLoader, prompt_echo, template_copywriter

NUM_REPORT_CATEGORIES = 10
NUM_CREATIVE_CATEGORIES = 3


def publish_insights(stats: DataFrame, output: str) -> DataFrame:
    """Rank and score the output of ``category_stats``; publish ``categories`` and ``summary`` as JSON."""
    baseline = compute_baseline(stats)
    scored = with_scores(categories.rank_categories(stats), "seo_category", baseline)
    json_sink(categories.build_insight_documents(scored), join(output, "categories"))
    document_sink(
        stats.sparkSession,
        categories.render_summary_json(baseline),
        join(output, "summary"),
        "summary.json",
    )
    return unpivot_scores(scored)


def opportunity_rows(insights: DataFrame) -> DataFrame:
    """Filter insights to the ``opportunity_score`` metric, leaving one row per category."""
    return insights.filter(col("metric") == "opportunity_score")


def publish_creatives(
    totals: DataFrame, output: str, model: ModelLoader, k: int = NUM_CREATIVE_CATEGORIES
) -> DataFrame:
    """Generate ad copy for the top ``k`` categories; publish ``creatives`` as text blocks in rank order."""
    top_k = categories.top_categories(totals, k).select(
        "seo_category", "category_rank", "opportunity_score"
    )
    creatives = checkpoint(generate_creatives(top_k, model))
    sorted_creatives = creatives.coalesce(1).sortWithinPartitions("category_rank")
    text_block_sink(
        sorted_creatives, "seo_category", "raw_output", join(output, "creatives")
    )
    return creatives


def publish_report(
    row_counts: DataFrame, insights: DataFrame, creatives: DataFrame, output: str
) -> DataFrame:
    """Publish the executive ``report`` as Markdown and return its entries."""
    top_k = categories.top_categories(opportunity_rows(insights), NUM_REPORT_CATEGORIES)
    entries = checkpoint(reports.build_campaign_entries(row_counts, top_k, creatives))
    markdown = reports.render_campaign_report(entries)
    document_sink(
        entries.sparkSession, markdown, join(output, "report"), "campaign_report.md"
    )
    return entries


def seo_category_insights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank search categories by opportunity and compute their z-scores on five metrics.

    Publishes ``categories`` (one nested JSON record per category) and the dataset ``summary``.
    """
    stats = categories.category_stats(read_metrics(spark, data_dir))
    insights = publish_insights(stats, resolve_output_dir(spark, output_dir))
    return insights.select(
        "seo_category",
        "metric",
        "category_rank",
        *CATEGORY_TOTALS,
        "metric_value",
        "z",
        "confidence",
    )


def top_category_creatives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ModelLoader = template_copywriter,
    k: int = NUM_CREATIVE_CATEGORIES,
    insights: DataFrame | None = None,
) -> DataFrame:
    """Generate ad copy with a text model for the top ``k`` categories by opportunity score.

    Publishes ``creatives``. Pass the result of ``seo_category_insights`` as
    ``insights`` to avoid rereading the campaign rows.
    """
    if insights is None:
        totals = categories.category_totals(read_metrics(spark, data_dir))
    else:
        totals = opportunity_rows(insights)
    return publish_creatives(totals, resolve_output_dir(spark, output_dir), model, k)


def category_creatives_generate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ModelLoader = prompt_echo,
    model_version: str | None = None,
    tasks: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Generate ad copy with a text model for every search category.

    Publishes ``creatives``, or nothing if the model fails for any category.
    Replies are cached under ``replies``, so a restart does not request them again.
    Set ``model_version`` to reuse the cache across runs and call the model only for new categories.
    """
    output = resolve_output_dir(spark, output_dir)
    category_names = (
        read_table(spark, data_dir, "campaigns")
        .select("seo_category")
        .dropna()
        .distinct()
    )
    cache_path = (
        join(output, "replies", "all")
        if model_version
        else replies_until_published(spark, output, "creatives")
    )
    creatives = generate_creatives(
        category_names,
        model,
        cache=ReplyCache(cache_path, model_version, tasks, rows_per_task),
    )
    text_block_sink(creatives, "seo_category", "raw_output", join(output, "creatives"))
    return creatives


def campaign_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ModelLoader = template_copywriter,
    insights: DataFrame | None = None,
    creatives: DataFrame | None = None,
) -> DataFrame:
    """Report the processed row count, the top ten opportunities, and three recommendations with ad copy.

    Publishes ``report``. The results of ``seo_category_insights`` and
    ``top_category_creatives`` are reused if they are passed in.
    """
    output = resolve_output_dir(spark, output_dir)
    campaigns = read_table(spark, data_dir, "campaigns")
    if insights is None:
        row_counts = stats = categories.category_stats(
            add_campaign_metrics(campaigns), ["opportunity_score"]
        )
        insights = unpivot_scores(with_scores(stats, "seo_category"))
    else:
        row_counts = campaigns.agg(count("*").alias("row_count"))
    if creatives is None:
        creatives = publish_creatives(opportunity_rows(insights), output, model)
    return publish_report(row_counts, insights, creatives, output)


def search_volume_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank search categories by total monthly search volume."""
    return categories.search_volume_ranking(read_metrics(spark, data_dir))


def _read_drill_down_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_metrics(spark, data_dir).select(
        "row_id", *CAMPAIGN_DIMENSIONS, *SCORED_METRICS
    )


def category_campaign_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    category: str | None = None,
    index_path: str | None = None,
) -> DataFrame:
    """Return the campaign rows and metrics for one category, defaulting to the largest.

    If ``index_path`` points to the output of ``category_campaign_index``, only the requested category is read.
    """
    index = LookupTable(spark, index_path) if index_path else None
    if index and category is not None:
        return index.get(category)
    rows = (
        index.read().drop("bucket") if index else _read_drill_down_rows(spark, data_dir)
    )
    return rows.filter(
        col("seo_category")
        == (categories.largest_category(rows) if category is None else category)
    )


def category_campaign_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Bucket campaign rows and their metrics by search category, so that a drill-down avoids a full scan.

    Publishes ``campaigns`` and returns each category's ``bucket`` and ``row_count``.
    """
    path = join(resolve_output_dir(spark, output_dir), "campaigns")
    index = lookup_sink(
        _read_drill_down_rows(spark, data_dir), "seo_category", path, rows_per_bucket
    )
    return (
        index.read()
        .groupBy("seo_category", "bucket")
        .agg(count("*").alias("row_count"))
    )


def category_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a search category and understate its opportunity in the ranking."""
    return categories.find_label_variants(read_metrics(spark, data_dir))


def top_campaigns_per_category(
    spark: SparkSession, data_dir: str, *, k: int = 3
) -> DataFrame:
    """Return the ``k`` campaigns that contribute most to each category's opportunity score."""
    return categories.top_contributors(read_metrics(spark, data_dir), k)


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's opportunity score and rank by month."""
    return categories.monthly_trend(read_metrics(spark, data_dir))


def category_rank_stability(
    spark: SparkSession, data_dir: str, *, resamples: int = 1_000
) -> DataFrame:
    """Estimate the stability of the opportunity ranking by bootstrapping the campaign rows.

    Returns each category's likely rank interval and its probability of being among the three recommended.
    """
    metrics = add_campaign_metrics(
        read_table(spark, data_dir, "campaigns", spread=True)
    )
    stability = bootstrap_rank_stability(
        metrics, "seo_category", "opportunity_score", resamples, NUM_CREATIVE_CATEGORIES
    )
    return stability.withColumnRenamed(
        "top_share", f"top{NUM_CREATIVE_CATEGORIES}_share"
    )
