"""Jobs that process uploaded campaign workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from shelfscope.fields import SCORED_METRICS
from shelfscope.operators.campaigns import add_campaign_metrics
from shelfscope.operators.categories import CATEGORY_TOTALS, category_stats
from shelfscope.operators.flatten import extra_names, extras_text, spread_extras
from shelfscope.operators.scoring import unpivot_scores, score_within_scope
from shelfscope.plans.categories import (
    opportunity_rows,
    publish_creatives,
    publish_insights,
    publish_report,
)
from shelfscope.sources.tables import read_table
from shelfscope.sources.workbooks import (
    audit_headers,
    with_extra_columns,
    workbook_problems,
    workbook_rows,
    workbook_scan,
)
from shelfscope.storage.filesystem import join
from shelfscope.storage.scratch import checkpoint
from shelfscope.storage.sinks import csv_sink, resolve_output_dir, publish_rejects
from shelfscope.text_models import ModelLoader, template_copywriter


def _scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbook_scan(read_table(spark, data_dir, "campaign_workbooks", spread=True))


def _materialize_and_report_problems(chunks_df: DataFrame, output: str) -> DataFrame:
    """Checkpoint the parsed workbooks and publish ``problems``, so downstream steps do not parse them again."""
    chunks_df = checkpoint(chunks_df)
    publish_rejects(
        workbook_problems(chunks_df),
        join(output, "problems"),
        "workbooks are unreadable or lack required columns",
    )
    return chunks_df


def _publish_cleaned(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Publish ``problems`` and ``cleaned``, and return the rows with their metrics and an ``extras`` map."""
    chunks_df = _materialize_and_report_problems(
        with_extra_columns(_scan(spark, data_dir)), output
    )
    metrics_df = add_campaign_metrics(workbook_rows(chunks_df))
    csv_sink(
        spread_extras(metrics_df, "extras", extra_names(chunks_df, "extra_at")),
        join(output, "cleaned"),
    )
    return metrics_df


def workbook_rows_conformed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all campaign workbooks into one typed table, conforming their headers to a common schema.

    Publishes ``problems``: the files that are unreadable or lack required columns.
    """
    return workbook_rows(
        _materialize_and_report_problems(
            _scan(spark, data_dir), resolve_output_dir(spark, output_dir)
        )
    )


def workbook_export_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean campaign workbooks and derive per-row metrics, preserving all extra columns.

    Publishes ``cleaned`` as CSV with a column for every extra header, and
    ``problems``: the files that are unreadable or lack required columns.
    """
    cleaned_df = _publish_cleaned(
        spark, data_dir, resolve_output_dir(spark, output_dir)
    )
    return cleaned_df.select(
        *cleaned_df.drop("extras").columns, extras_text("extras").alias("extras")
    )


def workbook_header_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which header maps to each expected column in each workbook.

    Publishes ``problems``: the files that are unreadable or lack required columns.
    """
    headers_df = _scan(spark, data_dir).drop("rows")
    return audit_headers(
        _materialize_and_report_problems(
            headers_df, resolve_output_dir(spark, output_dir)
        )
    )


def workbook_category_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score categories independently within each workbook."""
    metrics_df = add_campaign_metrics(workbook_rows(_scan(spark, data_dir)))
    return unpivot_scores(
        score_within_scope(metrics_df, "file_id", "seo_category", SCORED_METRICS)
    ).drop("value_count")


def workbook_campaign_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: ModelLoader = template_copywriter
) -> DataFrame:
    """Run the full campaign analysis on the combined rows of all workbooks.

    Publishes ``problems``, ``cleaned``, ``categories`` and ``summary`` before
    the model is called, and then ``creatives`` and ``report``.
    """
    output = resolve_output_dir(spark, output_dir)
    metrics_df = _publish_cleaned(spark, data_dir, output)
    stats_df = category_stats(metrics_df)
    insights_df = publish_insights(stats_df, output)
    ranking_df = opportunity_rows(insights_df)
    publish_report(
        stats_df, insights_df, publish_creatives(ranking_df, output, model), output
    )
    # Count files separately: a distinct count in the same aggregation would shuffle every statistical moment once per file.
    file_counts_df = metrics_df.groupBy("seo_category").agg(
        count_distinct("file_id").alias("file_count")
    )
    return ranking_df.join(file_counts_df, "seo_category").select(
        "seo_category",
        "category_rank",
        "row_count",
        "file_count",
        *CATEGORY_TOTALS,
        "z",
        "confidence"
    )
