"""Column names, header aliases and column groups for campaign and app listing data."""

# Header aliases for campaign sheets: the canonical name first, then in priority order.
CAMPAIGN_COLUMN_ALIASES = {
    "campaign_id": ("campaign_id", "campaign"),
    "channel": ("channel", "traffic_channel"),
    "spend_usd": ("spend_usd", "spend", "ad_spend", "cost_usd"),
    "impressions": ("impressions", "imps"),
    "clicks": ("clicks",),
    "installs": ("installs",),
    "signups": ("signups",),
    "first_purchase": ("first_purchase", "purchases", "conversions"),
    "repeat_purchase": ("repeat_purchase", "repeat_purchases"),
    "revenue_usd": ("revenue_usd", "revenue", "revenue_usd_total"),
    "seo_category": ("seo_category", "category", "seo_cat"),
    "avg_position": ("avg_position", "average_position", "avg_pos"),
    "monthly_search_volume": (
        "monthly_search_volume",
        "search_volume",
        "monthly_searches",
    ),
    "conversion_rate": ("conversion_rate", "conv_rate"),
}
CAMPAIGN_DIMENSIONS = ("campaign_id", "channel", "seo_category")
CAMPAIGN_MEASURES = tuple(
    name for name in CAMPAIGN_COLUMN_ALIASES if name not in CAMPAIGN_DIMENSIONS
)
OPTIONAL_CAMPAIGN_COLUMNS = ("campaign_id", "channel", "installs", "signups")
REQUIRED_CAMPAIGN_COLUMNS = tuple(
    name for name in CAMPAIGN_COLUMN_ALIASES if name not in OPTIONAL_CAMPAIGN_COLUMNS
)

# Count columns whose nulls are filled with 0. Missing signups remain null.
ZERO_FILLED_COUNTS = (
    "impressions",
    "clicks",
    "installs",
    "first_purchase",
    "repeat_purchase",
)

# Funnel count columns in stage order, mapped to their display names.
FUNNEL_STAGES = {
    "impressions": "Impressions",
    "clicks": "Clicks",
    "installs": "Installs",
    "signups": "Signups",
    "first_purchase": "First Purchase",
    "repeat_purchase": "Repeat Purchase",
}
FUNNEL_MEASURES = (*FUNNEL_STAGES, "spend_usd", "revenue_usd")

DERIVED_METRICS = (
    "ctr",
    "cvr_click_to_install",
    "conversions_for_cac",
    "cac_usd",
    "roas",
    "ltv_per_install",
    "repeat_rate",
    "opportunity_score",
)
# Metrics used to score categories.
SCORED_METRICS = (
    "opportunity_score",
    "roas",
    "cac_usd",
    "ltv_per_install",
    "repeat_rate",
)

UNKNOWN_CATEGORY = "Unknown"

# Header aliases for Play listing exports, in priority order.
LISTING_COLUMN_ALIASES = {
    "app": ("app", "app name"),
    "category": ("category",),
    "rating": ("rating",),
    "reviews": ("reviews",),
    "app_size": ("size",),
    "installs": ("installs",),
    "app_type": ("type",),
    "price": ("price",),
    "audience": ("audience",),
    "description": ("description",),
}

# App Store record fields that map to listing columns.
STORE_FIELDS = ("name", "category", "rating", "reviews", "installs", "price")

PLAY = "play"
APP_STORE = "appstore"
