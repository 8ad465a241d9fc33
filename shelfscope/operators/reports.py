"""Build report entries as DataFrames and render them as Markdown.

Every report is a top-k summary, so rendering a document collects only a few entries.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from shelfscope.functions.display import (
    render_template,
    format_fixed,
    format_thousands,
    format_currency,
    percent,
    format_decimal,
    format_markdown_row,
)
from shelfscope.functions.stats import total
from shelfscope.functions.text import strip
from shelfscope.operators.conform import normalize_headers, union_by_name
from shelfscope.operators.ranking import top_k, top_per_group
from shelfscope.storage.scratch import checkpoint

log = logging.getLogger(__name__)

# Markdown templates for the three reports.
CATALOG_REPORT_TEMPLATE = "# Executive Report\n\n{total}{categories}"
CATEGORY_TABLE_TEMPLATE = """

## Largest categories

| Category | Apps |
| :-- | --: |
{rows}"""

TOP_APPS_REPORT_TEMPLATE = """\
# Market Insights Report: {file_name}

## Top Apps by Rating

| App Name | Category | Rating | Reviews | Installs | Price |
| :-- | :-- | --: | --: | --: | --: |
{table}

## Detailed Insights
{details}
"""

CAMPAIGN_REPORT_TEMPLATE = """\
# Executive Report: Funnel and Search Insights

## Summary

{summary}

## Top search opportunities

{opportunities}

## Recommendations

{recommendations}

## Creatives

{creatives}"""


def _concat_section(
    section: str, order_by: Sequence[str], text: Column, separator: str = "\n"
) -> Column:
    """Return an aggregate expression that concatenates the text of a section's entries in order."""
    entry = when(
        col("report_section") == section, struct(*order_by, text.alias("text"))
    )
    return array_join(sort_array(collect_list(entry))["text"], separator)


def build_catalog_entries(catalog_df: DataFrame, k: int) -> DataFrame:
    """Build entries for the total app count and, if there is a category column, the ``k`` largest categories."""
    catalog_df = normalize_headers(catalog_df)
    if "category" not in catalog_df.columns:
        log.warning("The catalogue has no category column; reporting only the total")
        catalog_df = catalog_df.withColumn("category", lit(None).cast("string"))
    counts_df = checkpoint(
        catalog_df.groupBy("category").agg(count("*").alias("app_count"))
    )
    total_df = counts_df.agg(total("app_count").alias("app_count")).withColumns(
        {
            "report_section": lit("total"),
            "line_no": lit(1),
            "report_line": render_template("Total apps: {count}", count="app_count"),
        }
    )
    top_categories_df = top_k(
        counts_df.dropna(subset="category"),
        [desc("app_count"), "category"],
        k,
        "line_no",
    ).withColumns(
        {
            "report_section": lit("categories"),
            "report_line": format_markdown_row("category", "app_count"),
        }
    )
    return union_by_name(total_df, top_categories_df).select(
        "report_section", "line_no", "category", "app_count", "report_line"
    )


def render_catalog_report(entries_df: DataFrame) -> str:
    """Render the output of ``build_catalog_entries`` as Markdown."""
    line = col("report_line")
    table_rows = _concat_section("categories", ["line_no"], line)
    category_table = when(table_rows == "", "").otherwise(
        render_template(CATEGORY_TABLE_TEMPLATE, rows=table_rows)
    )
    text = render_template(
        CATALOG_REPORT_TEMPLATE,
        total=_concat_section("total", ["line_no"], line),
        categories=category_table,
    )
    return entries_df.agg(text).first()[0]


def top_rated(records_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-rated records per insight file with their ``app_rank``, breaking ties by file order."""
    return top_per_group(
        records_df, ["file_id"], [desc("rating"), "record_no"], k, "app_rank"
    )


def build_top_apps_entries(top_apps_df: DataFrame) -> DataFrame:
    """Build the table row and detail lines for each app returned by ``top_rated``."""

    def build_line(section: str, line_no: Column, text: Column) -> Column:
        return struct(
            lit(section).alias("report_section"),
            line_no.alias("line_no"),
            text.alias("report_line"),
        )

    table_row = format_markdown_row(
        "app",
        "category",
        format_decimal("rating"),
        format_thousands("reviews"),
        format_thousands("installs"),
        format_currency("price"),
    )
    details = concat(
        array(render_template("### {app}", app="app")),
        transform(
            coalesce("bullets", array()),
            lambda bullet: render_template("- {bullet}", bullet=bullet),
        ),
        array(render_template("- Confidence: {share}", share=percent("confidence"))),
    )
    lines = concat(
        array(build_line("table", lit(1), table_row)),
        transform(details, lambda text, index: build_line("details", index + 1, text)),
    )
    return top_apps_df.select("file_id", "file_name", "app_rank", "app", inline(lines))


def render_top_apps_reports(entries_df: DataFrame) -> DataFrame:
    """Render the output of ``build_top_apps_entries`` as a Markdown ``text`` column, one row per file."""
    order_by = ["app_rank", "line_no"]
    line = col("report_line")
    detail_line = when(col("line_no") == 1, concat(lit("\n"), line)).otherwise(line)
    text = render_template(
        TOP_APPS_REPORT_TEMPLATE,
        file_name="file_name",
        table=_concat_section("table", order_by, line),
        details=_concat_section("details", order_by, detail_line),
    )
    return (
        entries_df.groupBy("file_id", "file_name")
        .agg(text.alias("text"))
        .drop("file_name")
    )


def build_campaign_entries(
    row_counts_df: DataFrame, top_categories_df: DataFrame, creatives_df: DataFrame
) -> DataFrame:
    """Build the entries for the campaign report.

    ``top_categories_df`` holds the ranked categories to list, with their totals and the
    ``confidence`` of their opportunity score. Categories that also appear in ``creatives_df``
    are recommended. ``row_count`` in ``row_counts_df`` sums to the number of rows processed.
    """

    def build_section(
        df: DataFrame, section: str, text: Column, *extra_cols: str
    ) -> DataFrame:
        entry_no = (
            col("category_rank").cast("int")
            if "category_rank" in df.columns
            else lit(1)
        )
        return df.select(
            lit(section).alias("report_section"),
            entry_no.alias("entry_no"),
            *extra_cols,
            text.alias("report_text")
        )

    summary = render_template(
        "- Rows processed: {rows}", rows=format_thousands("row_count")
    )
    opportunity = render_template(
        "- **{category}**: opportunity score {score}, monthly search volume {volume}, average position {position}",
        category="seo_category",
        score=format_fixed("opportunity_score", 1),
        volume=format_fixed("monthly_search_volume", 0),
        position=coalesce(format_fixed("avg_position", 2), lit("unknown")),
    )
    recommendation = render_template(
        "### {category}\n\n- Opportunity score: {score}\n- Confidence: {confidence}",
        category="seo_category",
        score=format_fixed("opportunity_score", 1),
        confidence=format_fixed("confidence", 2),
    )
    creative = render_template(
        "### {category}\n\n```\n{copy}\n```",
        category="seo_category",
        copy=strip("raw_output"),
    )
    recommended_df = top_categories_df.join(creatives_df, "seo_category", "left_semi")
    opportunity_cols = (
        "seo_category",
        "opportunity_score",
        "monthly_search_volume",
        "avg_position",
    )
    return union_by_name(
        build_section(
            row_counts_df.agg(total("row_count").alias("row_count")),
            "summary",
            summary,
            "row_count",
        ),
        build_section(
            top_categories_df, "opportunities", opportunity, *opportunity_cols
        ),
        build_section(
            recommended_df,
            "recommendations",
            recommendation,
            "seo_category",
            "opportunity_score",
            "confidence",
        ),
        build_section(creatives_df, "creatives", creative, "seo_category"),
    ).select(
        "report_section",
        "entry_no",
        "seo_category",
        "row_count",
        *opportunity_cols[1:],
        "confidence",
        "report_text"
    )


def render_campaign_report(entries_df: DataFrame) -> str:
    """Render the output of ``build_campaign_entries`` as Markdown."""
    separators = {
        "summary": "\n",
        "opportunities": "\n",
        "recommendations": "\n\n",
        "creatives": "\n\n",
    }
    sections = {
        name: _concat_section(name, ["entry_no"], col("report_text"), sep)
        for name, sep in separators.items()
    }
    return entries_df.agg(
        render_template(CAMPAIGN_REPORT_TEMPLATE, **sections)
    ).first()[0]
