"""Month-end snapshots of the Play catalogue, built from the scrape history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    date_from_unix_date,
    element_at,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    trunc,
    unix_date,
    when,
)

from shelfscope.functions.arrays import array_literal
from shelfscope.functions.numbers import number
from shelfscope.operators.listings import clean_light
from shelfscope.operators.ranking import first_per_key, latest_first
from shelfscope.operators.sequences import ordered_groups
from shelfscope.storage.scratch import materialize

_LISTING = ("app", "row_id", "category", "rating", "installs", "price", "reviews")


def monthly_snapshots(listings: DataFrame) -> DataFrame:
    """Return each app's latest listing as of every scraped month, with its rank, previous rank and review gain."""
    monthly = listings.dropna(subset=["app", "scraped_at"]).withColumn(
        "scraped_in", trunc("scraped_at", "month")
    )
    latest = clean_light(
        first_per_key(
            monthly, ["app", "scraped_in"], latest_first("scraped_at", "row_id")
        )
    )
    typed = (
        latest.fillna(0, "installs")
        .withColumn("reviews", number("reviews"))
        .select(*_LISTING, "scraped_in")
    )
    # Each app now has at most one row per month, so the window partitions stay small.
    scrape_window = Window.partitionBy("app").orderBy("scraped_in")
    replaced_in = lead("scraped_in").over(scrape_window)
    has_earlier = row_number().over(scrape_window) > 1
    versions = materialize(
        typed.withColumns({"replaced_in": replaced_in, "has_earlier": has_earlier})
    )
    ranked = materialize(_monthly_ranks(versions))

    # Only rows on either side of a version change need the lag window, so only those are shuffled again.
    month_window = Window.partitionBy("app").orderBy("month_start")
    is_new_version = col("previous_rank").isNull()
    review_gain = col("reviews") - lag("reviews").over(month_window)
    change_cols = {
        "previous_rank": coalesce("previous_rank", lag("app_rank").over(month_window)),
        "review_gain": when(is_new_version, review_gain).otherwise(col("review_gain")),
    }
    at_change = col("at_change")
    return (
        ranked.filter(~at_change)
        .union(ranked.filter(at_change).withColumns(change_cols))
        .drop("at_change")
    )


def _monthly_ranks(versions: DataFrame) -> DataFrame:
    """Rank each version in every month in which it is current, and compare it with the same version a month earlier.

    ``at_change`` flags the last month of a superseded version and the first month of its successor.
    """
    months = sorted(
        month
        for (month,) in versions.select(unix_date("scraped_in")).distinct().collect()
    )
    month_starts = array_literal(months, "int")
    start, end = (
        array_position(month_starts, unix_date(name)).cast("int")
        for name in ("scraped_in", "replaced_in")
    )
    intervals = versions.select(
        *_LISTING, "has_earlier", start.alias("first_no"), end.alias("end_no")
    )
    month = col("month_no")
    start = col("first_no")
    end = col("end_no")

    # Include the month in which a version is superseded, so one pass computes both current and previous ranks.
    month_range = sequence(start, coalesce(end, lit(len(months))))
    is_current = ~month.eqNullSafe(end)
    was_current = month > start
    order = [-col("rating"), -col("installs"), "row_id", "app"]
    by_month = ordered_groups(
        intervals, [], order, repeat_for={"month_no": month_range}
    )
    ranked = by_month.with_running_totals(
        app_rank=is_current.cast("int"), rank_before=was_current.cast("int")
    ).rows()
    return ranked.filter(is_current).select(
        date_from_unix_date(element_at(month_starts, month)).alias("month_start"),
        *_LISTING,
        "app_rank",
        when(was_current, col("rank_before")).alias("previous_rank"),
        when(was_current & col("reviews").isNotNull(), 0.0).alias("review_gain"),
        ((col("has_earlier") & ~was_current) | end.eqNullSafe(month + 1)).alias(
            "at_change"
        ),
    )
