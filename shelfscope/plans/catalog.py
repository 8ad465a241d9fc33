"""Jobs for the combined Play and App Store catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfscope.fields import APP_STORE, PLAY
from shelfscope.learning.competitors import find_competitors
from shelfscope.learning.neighbours import Search
from shelfscope.operators import catalog, masters, reports
from shelfscope.operators.catalog import (
    CATALOG_COLUMNS,
    EXPORT_CATALOG_COLUMNS,
    LISTING_ATTRIBUTES,
)
from shelfscope.operators.flatten import extra_names, extras_text, spread_extras
from shelfscope.operators.matching import near_matches
from shelfscope.operators.ranking import first_per_key, with_row_number
from shelfscope.operators.store import with_full_listing
from shelfscope.plans.store import read_archived_responses
from shelfscope.sources.json_files import read_json_records
from shelfscope.sources.listing_exports import parse_listing_exports
from shelfscope.sources.tables import read_published, read_table
from shelfscope.storage.filesystem import join
from shelfscope.storage.scratch import materialize
from shelfscope.storage.sinks import (
    document_sink,
    resolve_output_dir,
    publish_rejects,
    table_sink,
)


def read_listings(
    spark: SparkSession, data_dir: str, archive_path: str | None = None
) -> DataFrame:
    """Read all named listings from both stores, including duplicates.

    App Store listings come from the responses archived at ``archive_path`` if given, otherwise from the response log.
    """
    play_listings = read_table(spark, data_dir, "play_listings")
    if archive_path:
        return catalog.union_stores(
            play_listings,
            read_archived_responses(spark, data_dir, archive_path),
            "request_id",
        )
    return catalog.union_stores(
        play_listings, read_table(spark, data_dir, "store_responses")
    )


def read_catalog(
    spark: SparkSession, data_dir: str, catalog_path: str | None = None
) -> DataFrame:
    """Read the catalogue at ``catalog_path`` without its extra columns, or build it from the raw tables."""
    if catalog_path:
        catalog_df = read_published(spark, catalog_path, "catalogue")
        return catalog_df.select(
            *[name for name in catalog_df.columns if name.lower() in CATALOG_COLUMNS]
        )
    return catalog.build_catalog(read_listings(spark, data_dir)).drop("app_id")


def unified_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    archive_path: str | None = None,
) -> DataFrame:
    """Build a unified catalogue, keeping the first listing per app name and store.

    Writes ``catalog`` as a table, which other jobs accept as ``catalog_path``.
    If ``archive_path`` is given, App Store listings come from that crawl's archive.
    """
    catalog_df = catalog.build_catalog(
        read_listings(spark, data_dir, archive_path)
    ).drop("app_id")
    return table_sink(
        catalog_df, join(resolve_output_dir(spark, output_dir), "catalog")
    )


def catalog_from_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the catalogue directly from Play CSV exports and App Store JSON dumps, keeping all their columns.

    Keeps the first record per app name and store. Writes ``catalog`` as a table
    with a column for every extra field, which other jobs accept as
    ``catalog_path``, and ``problems``: unreadable files and over-long records.
    """
    output_path = resolve_output_dir(spark, output_dir)
    exports = read_table(spark, data_dir, "listing_files", spread=True)
    play_df = materialize(
        parse_listing_exports(
            exports, ["app", *LISTING_ATTRIBUTES], repeats_are_extra=True
        )
    )
    dump_records = read_json_records(spark, data_dir, "store_dumps")
    app_store_df = materialize(
        with_full_listing(dump_records, "record", open_fields=False)
    )
    reject_cols = ("file_id", "file_name", "record_no", "problem")
    rejects = play_df.select(lit(PLAY).alias("store"), *reject_cols, "raw_record")
    rejects = rejects.union(
        app_store_df.select(lit(APP_STORE), *reject_cols, lit(None))
    ).dropna(subset="problem")
    publish_rejects(
        rejects, join(output_path, "problems"), "files or records could not be used"
    )

    records = catalog.union_exports(
        play_df.filter(col("problem").isNull()), app_store_df
    )
    deduplicated = first_per_key(records, ["app", "store"], ["file_id", "record_no"])
    numbered = with_row_number(
        deduplicated, ["store", "file_id", "record_no"], "source_id"
    )
    extra_cols = sorted({"description", *extra_names(records, "extras")})
    table_sink(
        spread_extras(numbered, "extras", extra_cols), join(output_path, "catalog")
    )
    return numbered.select(
        *EXPORT_CATALOG_COLUMNS, extras_text("extras").alias("extras")
    )


def catalog_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    catalog_path: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Report the total number of apps and the largest categories.

    Writes ``report`` as Markdown.
    """
    entries = reports.build_catalog_entries(
        read_catalog(spark, data_dir, catalog_path), k
    )
    path = join(resolve_output_dir(spark, output_dir), "report")
    document_sink(
        spark, reports.render_catalog_report(entries), path, "catalog_report.md"
    )
    return entries


def catalog_ranking(
    spark: SparkSession, data_dir: str, *, catalog_path: str | None = None
) -> DataFrame:
    """Rank all catalogue apps globally by rating and installs."""
    return catalog.rank_catalog(read_catalog(spark, data_dir, catalog_path))


def top_apps_per_category(
    spark: SparkSession, data_dir: str, *, catalog_path: str | None = None, k: int = 10
) -> DataFrame:
    """List the top ``k`` apps per store and category."""
    top_apps = catalog.top_apps_by_category(
        read_catalog(spark, data_dir, catalog_path), k
    )
    return top_apps.select(
        "store", "category", "category_rank", "app", "rating", "installs"
    )


def app_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted index of distinct app names and the stores that list each one."""
    return catalog.name_index(read_listings(spark, data_dir))


def cross_store_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two stores by app name to find exclusives and differences in rating and price."""
    return catalog.compare_stores(read_listings(spark, data_dir))


def cross_store_category_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each App Store category to the most common Play category among its apps listed in both stores."""
    return catalog.map_categories(read_listings(spark, data_dir))


def cross_store_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count apps per category across both stores, with App Store categories mapped to Play categories."""
    return catalog.combined_category_counts(read_listings(spark, data_dir))


def cross_store_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Play names at edit distance 1 from unmatched App Store names."""
    return near_matches(read_listings(spark, data_dir))


def cross_store_app_master(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    catalog_path: str | None = None,
) -> DataFrame:
    """Merge listings with name variants across both stores into one ranked master record per app.

    Writes ``masters``, ``names`` (a mapping from store and app name to
    ``match_key``) and, for review, ``ambiguous``: App Store keys at edit
    distance 1 from several Play keys, which are left unmerged.
    """
    output_path = resolve_output_dir(spark, output_dir)
    apps = materialize(
        read_catalog(spark, data_dir, catalog_path).drop("reviews", "description")
    )
    candidate_pairs = near_matches(apps)
    ambiguous = candidate_pairs.filter(col("candidate_count") > 1)
    publish_rejects(
        ambiguous,
        join(output_path, "ambiguous"),
        "pairs of similar names are ambiguous",
    )
    mapped_apps = masters.with_play_categories(apps, catalog.map_categories(apps))
    keyed_apps = materialize(masters.with_master_key(mapped_apps, candidate_pairs))
    table_sink(
        keyed_apps.select("store", "app", "match_key"), join(output_path, "names")
    )
    return table_sink(masters.master_records(keyed_apps), join(output_path, "masters"))


def app_competitor_search(
    spark: SparkSession,
    data_dir: str,
    *,
    catalog_path: str | None = None,
    k: int = 5,
    recall: float = Search.recall,
    probes: int = Search.probes,
    most_probes: int = Search.most_probes,
    cell_size: int = Search.cell_size,
) -> DataFrame:
    """Find each app's closest competitors in both stores by semantic similarity of name and description.

    Returns up to ``k`` rows per store and app, ranked by ``competitor_rank``, each with
    the competitor's store, name and category and the text ``similarity``.
    An app with no competitors gets one row with nulls in these columns. The search
    starts with ``probes`` cells of ``cell_size`` apps and probes more, up to ``most_probes``,
    until the measured ``search_recall`` reaches ``recall``. A recall of 1 makes the search exact.
    """
    search_config = Search(probes, cell_size, recall=recall, most_probes=most_probes)
    return find_competitors(
        read_catalog(spark, data_dir, catalog_path), k, search_config
    )
