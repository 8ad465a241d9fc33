"""Campaign jobs: cleaning, validation, exports and restatements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from shelfscope.fields import CAMPAIGN_COLUMN_ALIASES, DERIVED_METRICS, SCORED_METRICS
from shelfscope.operators import outliers, restatements
from shelfscope.operators.campaigns import add_campaign_metrics
from shelfscope.operators.scoring import metric_summary
from shelfscope.operators.sketches import group_percentiles
from shelfscope.operators.validation import with_campaign_problems
from shelfscope.sources.tables import read_csv, read_table
from shelfscope.storage.filesystem import join
from shelfscope.storage.sinks import (
    csv_sink,
    resolve_output_dir,
    quarantine_sink,
    summary_sink,
)


def read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the campaign table with typed measures and derived metrics."""
    return add_campaign_metrics(read_table(spark, data_dir, "campaigns"))


def campaign_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive funnel ratios, acquisition cost, return and search opportunity for every campaign row.

    Writes ``cleaned`` as CSV, with any unknown input columns passed through.
    """
    metrics = add_campaign_metrics(
        read_table(spark, data_dir, "campaigns", spread=True)
    )
    csv_sink(metrics, join(resolve_output_dir(spark, output_dir), "cleaned"))
    return metrics.select("row_id", *CAMPAIGN_COLUMN_ALIASES, *DERIVED_METRICS)


def campaign_percent_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse conversion rates formatted as percentages and compute the resulting opportunity scores."""
    was_percent = col("conversion_rate").cast("string").contains("%").eqNullSafe(True)
    flagged = read_table(spark, data_dir, "campaigns").withColumn(
        "was_percent", was_percent
    )
    metrics = add_campaign_metrics(flagged, parse_percent=True)
    return metrics.select(
        "row_id", "was_percent", "conversion_rate", "opportunity_score"
    )


def campaign_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the campaign values that are missing, non-numeric or negative.

    Writes ``rows``, split into accepted and quarantined, and ``problem_counts``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    validated = with_campaign_problems(
        read_table(spark, data_dir, "campaigns", spread=True)
    )
    problems = quarantine_sink(validated, join(output_path, "rows")).select(
        "row_id", inline("problems")
    )
    summary_sink(
        problems.groupBy("column_name", "problem").count(),
        join(output_path, "problem_counts"),
    )
    return problems


def seo_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every campaign row's SEO category, average position and search volume.

    Writes ``export`` as CSV and returns the rows read back from it.
    """
    export_df = read_metrics(spark, data_dir).select(
        "seo_category", "avg_position", "monthly_search_volume"
    )
    return read_csv(
        spark,
        csv_sink(export_df, join(resolve_output_dir(spark, output_dir), "export")),
        export_df.schema,
    )


def campaign_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall mean and standard deviation of the five scored metrics."""
    return metric_summary(read_metrics(spark, data_dir), SCORED_METRICS)


def metric_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of the five scored metrics after sigma clipping outliers."""
    return outliers.sigma_clipped_baseline(
        read_metrics(spark, data_dir), SCORED_METRICS
    )


def campaign_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag campaign rows with a metric more than three standard deviations from its category mean."""
    outliers_df = outliers.find_group_outliers(
        read_metrics(spark, data_dir), "seo_category", SCORED_METRICS
    )
    return outliers_df.select(
        "row_id",
        "metric",
        "seo_category",
        "metric_value",
        "category_mean",
        "category_std",
        "z",
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the five scored metrics per channel."""
    return group_percentiles(read_metrics(spark, data_dir), "channel", SCORED_METRICS)


def campaign_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports that changed a campaign's category, spend or revenue."""
    return restatements.find_restated_reports(read_metrics(spark, data_dir))


def category_totals_restated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and restated rows inflate each category's totals and shift its rank."""
    return restatements.compare_restated_totals(read_metrics(spark, data_dir))
