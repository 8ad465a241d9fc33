"""Marketing funnel and channel performance jobs."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.learning.effects import fit_effects
from shelfscope.operators import funnel
from shelfscope.operators.campaigns import add_campaign_metrics
from shelfscope.plans.campaigns import read_metrics
from shelfscope.sources.tables import read_table


def funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funnel counts, spend and revenue into ordered stages; all are 0 if there is no input."""
    return funnel.funnel_stages(
        add_campaign_metrics(read_table(spark, data_dir, "campaigns", missing_ok=True))
    )


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channels on click-through rate, acquisition cost and return on ad spend (ROAS)."""
    return funnel.compare_channels(read_metrics(spark, data_dir))


def channel_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funnel totals by channel, by category, by channel-category pair and overall."""
    return funnel.funnel_rollup(read_metrics(spark, data_dir))


def channel_funnel_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's drop-off at each funnel stage with the overall rate."""
    return funnel.funnel_dropoff(read_metrics(spark, data_dir))


def spend_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort campaigns by ROAS and compute the marginal return on each additional share of the budget."""
    return funnel.return_curve(read_metrics(spark, data_dir))


def channel_category_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel-category pairs whose return exceeds what the two main effects predict."""
    return fit_effects(read_metrics(spark, data_dir))
