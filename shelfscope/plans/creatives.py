"""Jobs that parse, validate, merge and refresh ad-copy files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from shelfscope.operators import creatives
from shelfscope.operators.categories import category_totals
from shelfscope.operators.reply_cache import ReplyCache, replies_until_published
from shelfscope.operators.resumable import ROWS_PER_TASK
from shelfscope.plans.campaigns import read_metrics
from shelfscope.sources.tables import read_table
from shelfscope.sources.text_blocks import (
    files_without_blocks,
    read_block_files,
    text_block_scan,
)
from shelfscope.storage.filesystem import join
from shelfscope.storage.scratch import checkpoint, materialize
from shelfscope.storage.sinks import (
    is_published,
    resolve_output_dir,
    get_published_path,
    publish_rejects,
    text_block_sink,
)
from shelfscope.text_models import ModelLoader, repetitive_copywriter


def _read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "creative_files", missing_ok=True, spread=True)


def _parse_labeled_blocks(files: DataFrame) -> DataFrame:
    return creatives.parse_labeled_fields(text_block_scan(files))


def creative_fields_labeled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse headlines, meta description and product-page text from the labelled lines of each block.

    Publishes ``problems``: files that are unreadable or contain no blocks.
    """
    files = _read_files(spark, data_dir)
    problems_path = join(resolve_output_dir(spark, output_dir), "problems")
    publish_rejects(
        files_without_blocks(files),
        problems_path,
        "ad-copy files hold no readable block",
    )
    return _parse_labeled_blocks(files)


def creative_fields_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse headlines, meta description and product-page text from each block's comma-separated fields."""
    return creatives.parse_positional_fields(
        text_block_scan(_read_files(spark, data_dir))
    )


def creative_limit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ad copy against the limits specified in the prompt."""
    return creatives.check_limits(_parse_labeled_blocks(_read_files(spark, data_dir)))


def creative_blocks_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all ad-copy files, keeping the latest copy for each category.

    Publishes ``creatives`` as text blocks.
    """
    latest_blocks = checkpoint(
        creatives.get_latest_blocks(text_block_scan(_read_files(spark, data_dir)))
    )
    text_block_sink(
        latest_blocks,
        "category",
        "body",
        join(resolve_output_dir(spark, output_dir), "creatives"),
    )
    return latest_blocks


def creative_refresh_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the search categories that need new ad copy, so that only those are regenerated."""
    totals = category_totals(read_metrics(spark, data_dir))
    return creatives.build_copy_refresh_queue(
        totals, text_block_scan(_read_files(spark, data_dir))
    )


def category_creatives_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    copy_path: str | None = None,
    model: ModelLoader = repetitive_copywriter,
    model_version: str | None = None,
    tasks: int | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Regenerate ad copy that is missing or violates a limit, and merge in the replies that pass validation.

    Reads existing copy from ``copy_path``, falling back to the last run with
    this ``output_dir`` and then to the ad-copy files. Publishes ``creatives`` as
    text blocks, and the ``rejected`` replies with the limits they violate. A model
    failure aborts the job before either is published; completed replies are cached
    under ``replies``, so a restart does not request them again.
    """
    output = resolve_output_dir(spark, output_dir)
    creatives_path = join(output, "creatives")
    if copy_path or is_published(spark, creatives_path):
        blocks = read_block_files(
            spark, get_published_path(spark, copy_path or creatives_path)
        )
    else:
        blocks = text_block_scan(_read_files(spark, data_dir))
    campaigns = read_table(spark, data_dir, "campaigns")
    categories = materialize(
        creatives.with_refresh_reason(campaigns, creatives.get_latest_blocks(blocks))
    )

    queue = categories.dropna(subset="refresh_reason").select(
        col("category").alias("seo_category")
    )
    cache = ReplyCache(
        replies_until_published(spark, output, "creatives"),
        model_version,
        tasks,
        rows_per_task,
    )
    validated = materialize(
        creatives.validate_replies(
            creatives.generate_creatives(queue, model, cache=cache)
        )
    )
    rejected = validated.filter(size("broken_limits") > 0).drop("new_body")
    publish_rejects(rejected, join(output, "rejected"), "replies break a limit")
    merged = checkpoint(creatives.merge_copy(categories, validated))
    text_block_sink(merged.dropna(subset="body"), "category", "body", creatives_path)
    return merged
