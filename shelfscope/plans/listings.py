"""Jobs on Play listings: loading, cleaning, validating and profiling them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit

from shelfscope.fields import LISTING_COLUMN_ALIASES
from shelfscope.functions.numbers import valid_rating_or_null
from shelfscope.operators import listings, sketches
from shelfscope.operators.flatten import extra_names, extras_text, spread_extras
from shelfscope.operators.scoring import group_stats, unpivot_scores, with_scores
from shelfscope.operators.snapshots import monthly_snapshots
from shelfscope.operators.validation import with_listing_problems
from shelfscope.sources.listing_exports import parse_listing_exports
from shelfscope.sources.tables import read_published, read_table
from shelfscope.storage.filesystem import join
from shelfscope.storage.scratch import checkpoint
from shelfscope.storage.sinks import (
    with_row_counter,
    csv_sink,
    resolve_output_dir,
    quarantine_sink,
    summary_sink,
    table_sink,
    filter_parse_errors,
)

log = logging.getLogger(__name__)

LISTING_METRICS = ("rating", "reviews", "installs", "price", "size_mb")
GENERIC_NAME_SHARE = 0.002


def play_ingest_light(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Make installs, price and rating of all Play listings numeric, keeping every row.

    Publishes ``light`` as CSV, with any further input columns passed through.
    """
    cleaned = listings.clean_light(
        read_table(spark, data_dir, "play_listings", extra_columns=True)
    ).drop("scraped_at")
    counted, get_row_count = with_row_counter(cleaned)
    csv_sink(counted, join(resolve_output_dir(spark, output_dir), "light"))
    log.info("Loaded %d Play listings", get_row_count())
    return cleaned.select("row_id", *LISTING_COLUMN_ALIASES)


def play_clean_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove repeated and keyless Play listings, type their measures and derive the price tier.

    Publishes ``strict`` as CSV. Any further input columns are passed through to it, and tell rows apart.
    """
    raw = read_table(spark, data_dir, "play_listings", extra_columns=True)
    cleaned = checkpoint(listings.clean_strict(raw))
    counted, get_row_count = with_row_counter(cleaned)
    csv_sink(counted, join(resolve_output_dir(spark, output_dir), "strict"))
    log.info("%d Play listings before cleaning, %d after", raw.count(), get_row_count())
    return cleaned.select(
        "row_id",
        *["size_mb" if name == "app_size" else name for name in LISTING_COLUMN_ALIASES]
    )


def _filter_valid_records(parsed: DataFrame, output: str) -> DataFrame:
    return filter_parse_errors(
        parsed,
        join(output, "problems"),
        "CSV files or records",
        ["record_no", "raw_record"],
    )


def listing_csv_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    missing_ok: bool = False
) -> DataFrame:
    """Load listing CSV exports with differing headers into one raw table.

    Publishes ``problems``: unreadable files and records with too many fields, each with the reason.
    """
    files = read_table(
        spark, data_dir, "listing_files", missing_ok=missing_ok, spread=True
    )
    records = _filter_valid_records(
        parse_listing_exports(files).drop("extras"),
        resolve_output_dir(spark, output_dir),
    )
    return records.select("file_id", "record_no", *LISTING_COLUMN_ALIASES)


def listing_export_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean listing CSV exports, preserving all columns and dropping only exact duplicate records.

    Publishes ``cleaned`` as CSV with a column for every extra header, the row
    and column ``counts`` before and after, and the same ``problems`` as ``listing_csv_load``.
    """
    output = resolve_output_dir(spark, output_dir)
    typed_columns = [
        name
        for name in LISTING_COLUMN_ALIASES
        if name not in ("audience", "description")
    ]
    parsed = parse_listing_exports(
        read_table(spark, data_dir, "listing_files", spread=True), typed_columns
    )
    records = _filter_valid_records(parsed, output).select(
        "file_id", "record_no", *typed_columns, "extras"
    )
    extra_columns = extra_names(records, "extras")
    cleaned = checkpoint(listings.clean_exports(records))
    csv_sink(spread_extras(cleaned, "extras", extra_columns), join(output, "cleaned"))

    row_counts = records.agg(
        count("*").alias("rows_before"),
        cleaned.agg(count("*")).scalar().alias("rows_after"),
    )
    column_counts = dict.fromkeys(
        ["columns_before", "columns_after"],
        lit(len(typed_columns) + len(extra_columns)),
    )
    summary_sink(row_counts.withColumns(column_counts), join(output, "counts"))
    return cleaned.withColumn("extras", extras_text("extras"))


def listing_export_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the Play catalogue from CSV exports, keeping the first record per app name with light cleaning.

    Publishes ``catalog`` as a table, and the same ``problems`` as ``listing_csv_load``.
    """
    output = resolve_output_dir(spark, output_dir)
    records = listing_csv_load(spark, data_dir, output)
    deduplicated = listings.first_listings(records, ["file_id", "record_no"])
    return table_sink(listings.clean_light(deduplicated), join(output, "catalog"))


def listing_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the Play listings that cleaning would drop, silently zero or rank wrongly.

    Publishes ``rows``, split into accepted and quarantined, and ``problem_counts``.
    """
    output = resolve_output_dir(spark, output_dir)
    validated = with_listing_problems(read_table(spark, data_dir, "play_listings"))
    quarantined = quarantine_sink(validated, join(output, "rows"))
    problems = quarantined.select("row_id", explode("problems").alias("problem"), "app")
    summary_sink(problems.groupBy("problem").count(), join(output, "problem_counts"))
    return problems


def install_parser_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the light, strict and dashboard install-count parsers disagree."""
    return listings.compare_install_parsers(
        read_table(spark, data_dir, "play_listings")
    )


def listing_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data lost when deduplication keeps only the first listing per app name."""
    return listings.find_name_conflicts(read_table(spark, data_dir, "play_listings"))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each app's repeated scrapes into periods of constant price."""
    return listings.price_periods(read_table(spark, data_dir, "play_listings"))


def catalog_monthly_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build month-end snapshots of the Play catalogue, with new apps, rank changes and review growth."""
    return monthly_snapshots(read_table(spark, data_dir, "play_listings"))


def app_category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each Play category by market size, quality, pricing and concentration."""
    return listings.market_profile(read_table(spark, data_dir, "play_listings"))


def app_category_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each Play category's z-scores against the store-wide baseline."""
    cleaned = listings.clean_strict(read_table(spark, data_dir, "play_listings"))
    stats = group_stats(
        cleaned.withColumn("rating", valid_rating_or_null("rating")),
        "category",
        LISTING_METRICS,
    )
    return unpivot_scores(with_scores(checkpoint(stats), "category"))


def approx_distinct_apps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    earlier_sketches: str | None = None
) -> DataFrame:
    """Estimate the monthly and cumulative distinct app count for each Play category.

    Publishes ``sketches``. To update incrementally without rereading old listings, run
    the job on the new ones with that path as ``earlier_sketches``.
    """
    monthly = sketches.monthly_app_sketches(
        read_table(spark, data_dir, "play_listings")
    )
    if earlier_sketches:
        monthly = sketches.merge_app_sketches(
            monthly.unionByName(read_published(spark, earlier_sketches, "sketches"))
        )
    return sketches.estimate_distinct_apps(
        table_sink(monthly, join(resolve_output_dir(spark, output_dir), "sketches"))
    )


def approx_frequent_app_names(
    spark: SparkSession, data_dir: str, *, share: float = GENERIC_NAME_SHARE
) -> DataFrame:
    """Find generic app names that occur frequently across listings (heavy hitters)."""
    return sketches.frequent_values(
        read_table(spark, data_dir, "play_listings"), "app", share
    )
