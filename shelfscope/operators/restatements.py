"""Detect restated campaign reports and measure their effect on the totals.

Inputs named ``metrics_df`` are campaign rows produced by ``add_campaign_metrics``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, struct, when

from shelfscope.functions.stats import total
from shelfscope.operators.campaigns import latest_reports
from shelfscope.operators.ranking import with_row_number
from shelfscope.operators.sequences import ordered_groups
from shelfscope.storage.scratch import checkpoint


def find_restated_reports(metrics_df: DataFrame) -> DataFrame:
    """Return each report that changed its campaign's category, spend or revenue, with the previous values."""
    tracked_cols = ["seo_category", "spend_usd", "revenue_usd"]
    reports_df = metrics_df.dropna(subset="campaign_id").select(
        "row_id", "reported_at", "campaign_id", *tracked_cols
    )
    history = ordered_groups(reports_df, ["campaign_id"], ["reported_at", "row_id"])
    lagged_df = history.with_preceding(
        previous=struct("row_id", struct(*tracked_cols).alias("figures"))
    ).rows()
    # Struct fields compare null-safely. A campaign's first report has a null previous struct and is filtered out.
    return lagged_df.filter(struct(*tracked_cols) != col("previous.figures")).select(
        "row_id",
        "campaign_id",
        col("previous.row_id").alias("previous_row_id"),
        "seo_category",
        col("previous.figures.seo_category").alias("previous_category"),
        "spend_usd",
        col("previous.figures.spend_usd").alias("previous_spend_usd"),
        "revenue_usd",
        col("previous.figures.revenue_usd").alias("previous_revenue_usd"),
    )


def compare_restated_totals(metrics_df: DataFrame) -> DataFrame:
    """Compute each category's totals and rank over all rows and over current rows only.

    A row is current if it is its campaign's latest report or has a null ``campaign_id``.
    """
    reports_df = metrics_df.select(
        "row_id",
        "reported_at",
        "campaign_id",
        "seo_category",
        "spend_usd",
        "opportunity_score",
    )
    current_df = latest_reports(reports_df).unionByName(
        reports_df.filter(col("campaign_id").isNull())
    )
    views_df = reports_df.withColumn("view", lit("all")).unionByName(
        current_df.withColumn("view", lit("current"))
    )

    def sum_per_view(name: str, value: Column) -> list[Column]:
        return [
            total(when(col("view") == view, value)).alias(f"{view}_{name}")
            for view in ("all", "current")
        ]

    totals_df = checkpoint(
        views_df.dropna(subset="seo_category")
        .groupBy("seo_category")
        .agg(
            *sum_per_view("rows", lit(1)),
            *sum_per_view("spend_usd", col("spend_usd")),
            *sum_per_view("opportunity", col("opportunity_score")),
        )
    )
    for view in ("all", "current"):
        totals_df = with_row_number(
            totals_df, [desc(f"{view}_opportunity"), "seo_category"], f"{view}_rank"
        )
    return totals_df
