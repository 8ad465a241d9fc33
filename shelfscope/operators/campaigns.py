"""Conform raw campaign tables and derive funnel, cost and search metrics."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide, when

from shelfscope.fields import (
    CAMPAIGN_MEASURES,
    CAMPAIGN_COLUMN_ALIASES,
    REQUIRED_CAMPAIGN_COLUMNS,
    UNKNOWN_CATEGORY,
    ZERO_FILLED_COUNTS,
)
from shelfscope.functions.columns import reusable
from shelfscope.functions.numbers import null_to_zero, percent_to_fraction
from shelfscope.operators.conform import (
    coerce_numeric,
    ensure_columns,
    find_missing_columns,
    normalize_headers,
    resolve_aliases,
)
from shelfscope.operators.ranking import first_per_key, latest_first

log = logging.getLogger(__name__)


def conform_campaigns(raw: DataFrame) -> DataFrame:
    """Conform a campaign table to the 14 canonical columns, adding any that are missing. Other columns pass through."""
    resolved = resolve_aliases(normalize_headers(raw), CAMPAIGN_COLUMN_ALIASES)
    missing_columns = find_missing_columns(resolved, REQUIRED_CAMPAIGN_COLUMNS)
    if missing_columns:
        log.warning(
            "The campaign table lacks required columns: %s", ", ".join(missing_columns)
        )
    defaults = dict.fromkeys(CAMPAIGN_COLUMN_ALIASES, lit(None).cast("string"))
    return ensure_columns(resolved, defaults | {"seo_category": lit(UNKNOWN_CATEGORY)})


def opportunity_score() -> Column:
    """Return the expected conversions from search, discounted by position.

    A null conversion rate is treated as 0 and a null position as the top position.
    The result is null if the volume is null or the position is -1.
    """
    conversions = col("monthly_search_volume") * null_to_zero(col("conversion_rate"))
    return try_divide(conversions, null_to_zero(col("avg_position")) + 1)


def add_campaign_metrics(
    campaigns: DataFrame, parse_percent: bool = False
) -> DataFrame:
    """Cast the measures of conformed campaign rows to doubles and add the eight derived metrics.

    A ratio is null if either operand is null or the denominator is 0. This is a
    plain projection, so it supports streaming DataFrames and unused measures are pruned.

    Conversion rates are in percentage points. ``parse_percent`` also parses '3%'
    as 0.03; it is off by default because it puts those rows on a different scale.
    """
    if parse_percent:
        campaigns = campaigns.withColumn(
            "conversion_rate", percent_to_fraction("conversion_rate")
        )
    typed = coerce_numeric(campaigns, CAMPAIGN_MEASURES).fillna(
        0.0, list(ZERO_FILLED_COUNTS)
    )
    return typed.withColumns(_derived_metrics())


@reusable
def _derived_metrics() -> dict[str, Column]:
    conversions = when(col("first_purchase") > 0, col("first_purchase")).otherwise(
        col("installs")
    )
    return {
        "ctr": try_divide("clicks", "impressions"),
        "cvr_click_to_install": try_divide("installs", "clicks"),
        "conversions_for_cac": conversions,
        "cac_usd": try_divide("spend_usd", conversions),
        "roas": try_divide("revenue_usd", "spend_usd"),
        "ltv_per_install": try_divide("revenue_usd", "installs"),
        "repeat_rate": try_divide("repeat_purchase", "first_purchase"),
        "opportunity_score": opportunity_score(),
    }


def latest_reports(campaigns: DataFrame) -> DataFrame:
    """Return the latest row for each campaign, dropping rows with a null ``campaign_id``."""
    with_id = campaigns.filter(col("campaign_id").isNotNull())
    return first_per_key(
        with_id, ["campaign_id"], latest_first("reported_at", "row_id")
    )
