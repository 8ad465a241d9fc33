"""Marketing funnel and return on ad spend (ROAS) aggregations, overall and by channel.

Inputs named ``metrics_df`` are campaign rows produced by ``add_campaign_metrics``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    grouping,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from shelfscope.fields import FUNNEL_MEASURES, FUNNEL_STAGES
from shelfscope.functions.arrays import explode_records
from shelfscope.functions.columns import ColumnOrName
from shelfscope.functions.display import format_thousands
from shelfscope.functions.stats import pooled_ratio, total
from shelfscope.operators.sequences import ordered_groups
from shelfscope.storage.scratch import checkpoint


def funnel_totals(metrics_df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate row count, funnel counts, spend and revenue by ``keys``, or globally if none. Supports streaming."""
    sum_exprs = [total(measure).alias(measure) for measure in FUNNEL_MEASURES]
    return metrics_df.groupBy(*keys).agg(count("*").alias("row_count"), *sum_exprs)


def funnel_stages(metrics_df: DataFrame) -> DataFrame:
    """Unpivot the overall totals into eight ordered rows with stage names and display text."""
    measure_rows = explode_records(
        {
            "measure": lit(measure),
            "measure_order": lit(order),
            "stage": lit(FUNNEL_STAGES.get(measure)).cast("string"),
            "total": col(measure),
        }
        for order, measure in enumerate(FUNNEL_MEASURES, start=1)
    )
    return (
        funnel_totals(metrics_df)
        .select(measure_rows)
        .withColumn("total_text", format_thousands("total"))
    )


def funnel_rollup(metrics_df: DataFrame) -> DataFrame:
    """Compute funnel totals per (channel, category), per channel, per category and overall.

    Coarser grains are rolled up from the (channel, category) totals, so input rows are aggregated only once.
    """
    keys = ["channel", "seo_category"]
    base_totals_df = funnel_totals(metrics_df, *keys)
    sum_exprs = [total(name).alias(name) for name in ("row_count", *FUNNEL_MEASURES)]
    grain = (
        when(grouping("seo_category") == 1, "channel")
        .when(grouping("channel") == 1, "category")
        .otherwise("channel_category")
    )
    rollup_df = base_totals_df.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        grain.alias("grain"), *sum_exprs
    )
    # Aggregate the grand total separately: an empty grouping set returns no row for empty input.
    overall_df = base_totals_df.agg(lit("all").alias("grain"), *sum_exprs)
    return rollup_df.unionByName(overall_df, allowMissingColumns=True).select(
        "grain", *base_totals_df.columns
    )


def funnel_dropoff(metrics_df: DataFrame) -> DataFrame:
    """Compute each channel's stage-to-stage conversion rates alongside the overall rates."""
    channel_totals_df = checkpoint(
        funnel_totals(metrics_df, "channel").select("channel", *FUNNEL_STAGES)
    )
    overall_df = channel_totals_df.agg(
        struct(*[total(stage_col).alias(stage_col) for stage_col in FUNNEL_STAGES])
    )
    stage_cols = list(FUNNEL_STAGES)

    def step_rate(totals_col: str, index: int) -> Column:
        previous_total = col(totals_col)[stage_cols[index - 1]] if index else lit(None)
        return try_divide(col(totals_col)[stage_cols[index]], previous_total)

    stage_rows = explode_records(
        {
            "stage_order": lit(index + 1),
            "stage": lit(FUNNEL_STAGES[stage_col]),
            "stage_total": col("own")[stage_col],
            "step_rate": step_rate("own", index),
            "overall_step_rate": step_rate("overall", index),
        }
        for index, stage_col in enumerate(stage_cols)
    )
    return (
        channel_totals_df.dropna(subset="channel")
        .withColumns({"own": struct(*stage_cols), "overall": overall_df.scalar()})
        .select("channel", stage_rows)
    )


def compare_channels(metrics_df: DataFrame) -> DataFrame:
    """Compute CTR, CAC and ROAS per channel, both as ratios of sums and as means of row-level ratios."""
    by_channel = metrics_df.dropna(subset="channel").groupBy("channel")
    kpis_df = by_channel.agg(
        total("spend_usd").alias("total_spend_usd"),
        total("revenue_usd").alias("total_revenue_usd"),
        pooled_ratio("clicks", "impressions").alias("pooled_ctr"),
        pooled_ratio("spend_usd", "conversions_for_cac").alias("pooled_cac_usd"),
        pooled_ratio("revenue_usd", "spend_usd").alias("pooled_roas"),
        avg("ctr").alias("mean_ctr"),
        avg("cac_usd").alias("mean_cac_usd"),
        avg("roas").alias("mean_roas"),
    )
    # Count separately: sharing an aggregation with a distinct count would shuffle every sum once per campaign.
    counts_df = by_channel.agg(
        count("*").alias("row_count"),
        count_distinct("campaign_id").alias("campaign_count"),
    )
    return counts_df.join(kpis_df, "channel")


def return_curve(metrics_df: DataFrame) -> DataFrame:
    """Rank rows with positive spend by descending ROAS and add cumulative spend and revenue."""
    spend = col("spend_usd")
    revenue = col("revenue_usd")
    # Filter after the checkpoint so Spark does not parse the raw values again to evaluate the predicate.
    valid_df = checkpoint(metrics_df.select("row_id", "roas", spend, revenue)).filter(
        (spend > 0) & revenue.isNotNull()
    )
    totals_df = valid_df.agg(
        struct(count("*").alias("rows"), F.sum(spend).alias("spend"))
    )
    curve = ordered_groups(valid_df, [], [-col("roas"), "row_id"]).with_running_totals(
        roas_rank=lit(1), cumulative_spend_usd=spend, cumulative_revenue_usd=revenue
    )
    # The grand total and running total are summed in different orders, so force the final share to exactly 1.
    spend_share = least(col("cumulative_spend_usd") / col("whole.spend"), lit(1.0))
    spend_share = when(col("roas_rank") == col("whole.rows"), 1.0).otherwise(
        spend_share
    )
    return (
        curve.rows()
        .withColumn("whole", totals_df.scalar())
        .withColumn("spend_share", spend_share)
        .drop("whole", "spend_usd", "revenue_usd")
    )
