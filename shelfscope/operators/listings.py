"""Play listings: the two cleaners, and what can be learned from repeated scrapes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    max_by,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelfscope.functions.arrays import explode_records
from shelfscope.functions.numbers import (
    dollars,
    expand_count,
    installs_digits,
    installs_strict,
    number,
    null_to_zero,
    price_tier,
    size_mb,
    valid_rating_or_null,
    truncate_to_long,
)
from shelfscope.operators.ranking import deduplicate_rows, first_per_key, top_per_group
from shelfscope.operators.sequences import exact_median, ordered_groups
from shelfscope.storage.scratch import checkpoint

_KEYS = ["app", "category"]


def clean_light(listings: DataFrame) -> DataFrame:
    """Parse rating, installs and price as numbers, preserving all rows and other columns. Supports streaming."""
    return listings.withColumns(
        {
            "rating": null_to_zero(number("rating")),
            "installs": installs_digits("installs"),
            "price": null_to_zero(dollars("price")),
        }
    )


def clean_strict(listings: DataFrame) -> DataFrame:
    """Drop duplicates and rows with a null app or category, cast all measures and derive the price tier.

    Deduplication compares the raw scraped values, except for ratings, which are compared numerically.
    """
    valid_df = (
        listings.dropna(subset=_KEYS)
        .drop("scraped_at")
        .withColumn("rating", number("rating"))
    )
    return _cast_strict(deduplicate_rows(valid_df, "row_id"))


def clean_exports(records: DataFrame) -> DataFrame:
    """Apply the ``clean_strict`` rules to records keyed by ``file_id`` and ``record_no`` with an ``extras`` map.

    Null values in ``extras`` are treated as missing entries.
    """
    non_null_extras = sort_array(
        map_entries(map_filter("extras", lambda _, value: value.isNotNull()))
    )
    normalized_cols = {
        "rating": number("rating"),
        "extras": non_null_extras,
        "origin": struct("file_id", "record_no"),
    }
    valid_df = (
        records.dropna(subset=_KEYS)
        .withColumns(normalized_cols)
        .drop("file_id", "record_no")
    )
    typed_df = _cast_strict(deduplicate_rows(valid_df, "origin")).withColumn(
        "extras", map_from_entries("extras")
    )
    return typed_df.select("origin.*", "*").drop("origin")


def _cast_strict(listings: DataFrame) -> DataFrame:
    typed_df = listings.withColumnRenamed("size_mb", "size_mb_").withColumns(
        {
            "reviews": null_to_zero(truncate_to_long(number("reviews"))),
            "app_size": size_mb("app_size"),
            "installs": installs_strict("installs"),
            "price": null_to_zero(dollars("price")),
        }
    )
    return typed_df.withColumn("app_type", price_tier("price")).withColumnRenamed(
        "app_size", "size_mb"
    )


def first_listings(
    listings: DataFrame, order: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return the first listing for each non-null app name."""
    return first_per_key(listings.dropna(subset="app"), ["app"], order)


def market_profile(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Summarize size, ratings, pricing and concentration per category, using one strictly cleaned listing per app."""
    # Deduplication always keeps an app's first listing, so that shuffle can be skipped.
    apps_df = checkpoint(
        _cast_strict(first_listings(listings.dropna(subset=_KEYS))).select(
            "category",
            number("rating").alias("rating"),
            "price",
            "size_mb",
            greatest("installs", lit(0)).cast("double").alias("installs"),
        )
    )
    is_paid = col("price") > 0
    category_stats_df = apps_df.groupBy("category").agg(
        count("*").alias("app_count"),
        avg(valid_rating_or_null("rating")).alias("mean_rating"),
        avg(is_paid.cast("double")).alias("paid_share"),
        avg(when(is_paid, col("price"))).alias("mean_paid_price"),
        F.sum("installs").alias("total_installs"),
    )
    top_apps_df = top_per_group(
        apps_df, ["category"], [desc("installs")], top_n, "place"
    )
    return (
        category_stats_df.join(
            top_apps_df.groupBy("category").agg(
                F.sum("installs").alias("leader_installs")
            ),
            "category",
        )
        .join(
            exact_median(apps_df, "category", "size_mb", "median_size_mb"),
            "category",
            "left",
        )
        .select(
            "category",
            "app_count",
            "mean_rating",
            "paid_share",
            "mean_paid_price",
            "median_size_mb",
            "total_installs",
            try_divide("leader_installs", "total_installs").alias(
                f"top{top_n}_install_share"
            ),
        )
    )


def compare_install_parsers(listings: DataFrame) -> DataFrame:
    """Compare the light, strict and dashboard parsers on each distinct ``installs`` string."""
    by_installs_text = listings.dropna(subset="installs").groupBy(
        col("installs").alias("installs_text")
    )
    parsed_df = by_installs_text.agg(count("*").alias("row_count")).withColumns(
        {
            "light_value": installs_digits("installs_text"),
            "strict_value": installs_strict("installs_text"),
            "dashboard_value": expand_count("installs_text"),
        }
    )
    strict = col("strict_value")
    return parsed_df.withColumn(
        "agree",
        strict.eqNullSafe(col("light_value")) & (strict == col("dashboard_value")),
    )


def find_name_conflicts(listings: DataFrame) -> DataFrame:
    """Return the app names whose listings have conflicting categories, ratings or prices."""
    parsed_df = listings.dropna(subset="app").withColumns(
        {"rating": number("rating"), "price": dollars("price")}
    )
    app_stats_df = parsed_df.groupBy("app").agg(
        count("*").alias("row_count"),
        F.min("row_id").alias("kept_row_id"),
        count_distinct("category").alias("category_count"),
        count_distinct("rating").alias("rating_count"),
        count_distinct("price").alias("price_count"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        min_by("rating", "row_id").alias("kept_rating"),
    )
    return app_stats_df.filter(
        greatest("category_count", "rating_count", "price_count") > 1
    )


def price_periods(listings: DataFrame) -> DataFrame:
    """Build each app's price history (SCD Type 2), with one row per run of consecutive scrapes at the same price."""
    prices_df = checkpoint(
        listings.select("app", "scraped_at", "row_id", dollars("price").alias("price"))
    ).dropna()
    price_changed = ~col("price").eqNullSafe(col("price_before"))
    runs_df = (
        ordered_groups(prices_df, ["app"], ["scraped_at", "row_id"])
        .with_preceding(price_before=col("price"))
        .with_running_totals(run=price_changed.cast("int"))
        .rows()
    )
    # The scrape that opens a period also closes the previous one, so one aggregation finds both boundaries.
    period_rows = explode_records(
        [
            {"period_no": col("run"), "closes": lit(False)},
            {"period_no": when(price_changed, col("run") - 1), "closes": lit(True)},
        ]
    )
    closes_period = col("closes")
    periods_df = (
        runs_df.select("app", "price", "scraped_at", period_rows)
        .filter(col("period_no") > 0)
        .groupBy("app", "period_no")
        .agg(
            F.min(when(~closes_period, col("price"))).alias("price"),
            F.min("scraped_at").alias("valid_from"),
            F.min(when(closes_period, col("scraped_at"))).alias("valid_to"),
            count_if(~closes_period).alias("sightings"),
        )
    )
    app_type = price_tier("price").alias("app_type")
    return periods_df.select(
        "app", "period_no", "price", app_type, "valid_from", "valid_to", "sightings"
    )


def to_sighting_records(listings: DataFrame) -> DataFrame:
    """Convert each listing with a non-null app name to a single-observation record for ``merge_sightings``."""
    return clean_light(listings.dropna(subset="app")).select(
        "app",
        "row_id",
        "category",
        "rating",
        "installs",
        "price",
        col("scraped_at").alias("first_seen"),
        col("scraped_at").alias("last_seen"),
        lit(1).cast("bigint").alias("times_seen"),
    )


def merge_sightings(records: DataFrame) -> DataFrame:
    """Merge records into one per app: all fields of its latest listing, first and last seen times, and times seen."""
    listing = struct("row_id", "category", "rating", "installs", "price")
    merged_df = records.groupBy("app").agg(
        max_by(listing, struct("last_seen", "row_id")).alias("listing"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("times_seen").alias("times_seen"),
    )
    return merged_df.select("app", "listing.*", "first_seen", "last_seen", "times_seen")
