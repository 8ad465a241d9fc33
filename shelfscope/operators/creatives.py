"""Generate ad copy with a text model, then parse and validate its fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    get,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from shelfscope.functions.arrays import evaluate_once
from shelfscope.functions.display import render_template
from shelfscope.functions.numbers import null_to_zero
from shelfscope.functions.text import strip, unquote, word_count
from shelfscope.operators.generation import generate
from shelfscope.operators.reply_cache import ReplyCache
from shelfscope.sources.text_blocks import BLOCK_DELIMITER, normalize_block_body
from shelfscope.text_models import ModelLoader

# Ad copy field labels (pdp is the product detail page) and the limits stated in the prompt.
CREATIVE_FIELDS = ("headlines", "meta", "pdp")
HEADLINES = 3
MAX_HEADLINE_WORDS = 12
MAX_META_CHARS = 160

CREATIVE_PROMPT = (
    "Write advertising copy for a brand that sells directly to consumers in this category: {category}\n"
    "Speak to the customer and invite action. Answer in three labelled lines.\n"
    f"headlines: three distinct ad headlines of at most {MAX_HEADLINE_WORDS} words, each in double quotes\n"
    f"meta: a meta description of at most {MAX_META_CHARS} characters\n"
    "pdp: one product-page sentence that names a benefit"
)


def generate_creatives(
    categories: DataFrame,
    load_model: ModelLoader,
    template: str = CREATIVE_PROMPT,
    cache: ReplyCache | None = None,
) -> DataFrame:
    """Add each ``seo_category``'s ``prompt`` and the model's unparsed ``raw_output``. A model error fails the job."""
    prompts = categories.withColumn(
        "prompt", render_template(template, category="seo_category")
    )
    generate_fn = cache.answer if cache else generate
    return (
        generate_fn(prompts, load_model, tolerate_failures=False)
        .drop("error")
        .withColumnRenamed("reply", "raw_output")
    )


def parse_labeled_fields(blocks: DataFrame) -> DataFrame:
    """Replace ``body`` with the three fields, each parsed from the last line with its label, or '' if missing."""

    def extract_field(name: str) -> Column:
        label = f"{name}:"
        matching_lines = F.filter(
            "lines", lambda line: lower(left(line, lit(len(label)))) == label
        )
        return _stripped_or_empty(
            substr(try_element_at(matching_lines, lit(-1)), lit(len(label) + 1))
        )

    lines = transform(split("body", "\n"), lambda line: strip(line))
    fields = {name: extract_field(name) for name in CREATIVE_FIELDS}
    return blocks.withColumn("lines", lines).withColumns(fields).drop("body", "lines")


def parse_positional_fields(blocks: DataFrame) -> DataFrame:
    """Replace ``body`` with the three fields, parsed from its first three comma-separated values, or '' if missing."""
    parts = split("body", ",", len(CREATIVE_FIELDS) + 1)
    fields = {
        name: _stripped_or_empty(get(parts, index))
        for index, name in enumerate(CREATIVE_FIELDS)
    }
    return blocks.withColumns(fields).drop("body")


def _stripped_or_empty(text: Column) -> Column:
    return coalesce(strip(text), lit(""))


def check_limits(creatives: DataFrame) -> DataFrame:
    """Replace the three fields with validation metrics and a ``passes`` flag for the prompt's limits."""
    quoted = regexp_extract_all("headlines", lit('"([^"]*)"'), 1)
    raw_headlines = evaluate_once(
        quoted,
        lambda matches: when(size(matches) > 0, matches).otherwise(
            split("headlines", ",")
        ),
    )
    distinct_headlines = array_distinct(
        array_remove(transform(raw_headlines, lambda headline: strip(headline)), "")
    )
    with_metrics = creatives.withColumn("headlines", distinct_headlines).withColumns(
        {
            "headline_count": size("headlines"),
            "longest_headline_words": null_to_zero(
                array_max(transform("headlines", lambda headline: word_count(headline)))
            ),
            "meta_chars": length(unquote("meta")),
            "has_pdp": unquote("pdp") != "",
        }
    )
    return with_metrics.withColumn("passes", size(broken_limits()) == 0).drop(
        *CREATIVE_FIELDS
    )


def broken_limits() -> Column:
    """Return an array with the names of the ``check_limits`` metrics that violate their limits."""
    checks = {
        "headline_count": col("headline_count") == HEADLINES,
        "longest_headline_words": col("longest_headline_words") <= MAX_HEADLINE_WORDS,
        "meta_chars": col("meta_chars").between(1, MAX_META_CHARS),
        "has_pdp": col("has_pdp"),
    }
    return array_compact(
        array(*[when(~is_valid, name) for name, is_valid in checks.items()])
    )


def get_latest_blocks(blocks: DataFrame) -> DataFrame:
    """Return each category's last block from its latest file, with a version count. Empty blocks are ignored."""
    non_empty = blocks.filter((col("category") != "") & (col("body") != ""))
    latest = non_empty.groupBy("category").agg(
        F.max(struct("file_id", "block_no", "body")).alias("block"),
        count("*").alias("version_count"),
    )
    return latest.select(
        "category", "block.body", "block.file_id", "block.block_no", "version_count"
    )


def build_copy_refresh_queue(categories: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the categories whose latest ad copy is missing or violates a limit, with their opportunity score."""
    validated = check_limits(
        parse_labeled_fields(get_latest_blocks(blocks))
    ).withColumnRenamed("category", "seo_category")
    reason = when(col("passes").isNull(), "missing").when(~col("passes"), "off_limits")
    return (
        categories.join(validated, "seo_category", "left")
        .select(
            "seo_category",
            reason.alias("reason"),
            "opportunity_score",
            "file_id",
            "block_no",
        )
        .dropna(subset="reason")
    )


def with_refresh_reason(campaigns: DataFrame, stored_copy: DataFrame) -> DataFrame:
    """Return ``(category, body, refresh_reason)`` for every category that has stored copy or campaigns.

    Only categories with campaigns get a reason. Their names are stripped, and dropped if invalid in a block header.
    """
    category = col("category")
    active = campaigns.select(strip("seo_category").alias("category")).distinct()
    active = active.filter(
        (category != "") & ~category.rlike(f"{BLOCK_DELIMITER}|[\r\n]")
    ).withColumn("is_active", lit(True))
    validated = check_limits(
        parse_labeled_fields(
            stored_copy.select("category", "body", col("body").alias("stored_body"))
        )
    )
    reason = when(col("passes").isNull(), "missing").when(
        ~col("passes"), "breaks_limit"
    )
    with_reason = validated.join(active, "category", "full").select(
        category, "stored_body", when(col("is_active"), reason)
    )
    return with_reason.toDF("category", "body", "refresh_reason")


def validate_replies(replies: DataFrame) -> DataFrame:
    """Normalize each reply to a block body and validate it, returning ``(category, raw_output, new_body, broken_limits)``."""
    body = normalize_block_body("raw_output")
    validated = check_limits(
        parse_labeled_fields(replies.withColumns({"body": body, "new_body": body}))
    )
    violations = broken_limits().alias("broken_limits")
    return validated.select(
        col("seo_category").alias("category"), "raw_output", "new_body", violations
    )


def merge_copy(categories: DataFrame, validated_replies: DataFrame) -> DataFrame:
    """Return each category's ``outcome`` and ``body``, using the new copy if accepted and the stored copy otherwise."""
    is_accepted = array_size("broken_limits") == 0
    return categories.join(validated_replies, "category", "left").select(
        "category",
        "refresh_reason",
        when(is_accepted, "accepted")
        .when(~is_accepted, "rejected")
        .otherwise("kept")
        .alias("outcome"),
        when(is_accepted, col("new_body")).otherwise(col("body")).alias("body"),
    )
