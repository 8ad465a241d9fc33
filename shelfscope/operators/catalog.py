"""Build and rank the combined app catalog, and compare the two stores.

Inputs named ``listings`` come from ``union_stores`` and still contain duplicates.
Operators that already group by app name take them directly, which avoids the
shuffle needed to deduplicate the catalog.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    asc,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    map_entries,
    map_from_entries,
    min_by,
    struct,
    transform,
    when,
)

from shelfscope.fields import APP_STORE, PLAY
from shelfscope.functions.arrays import distinct_header_indices, evaluate_once
from shelfscope.functions.numbers import (
    null_to_zero,
    valid_rating_or_null,
    truncate_to_long,
)
from shelfscope.functions.stats import total
from shelfscope.functions.text import match_key
from shelfscope.operators.conform import union_by_name, zero_fill
from shelfscope.operators.joins import salted_join
from shelfscope.operators.listings import clean_light
from shelfscope.operators.ranking import (
    first_per_key,
    top_k,
    top_per_group,
    with_row_number,
)
from shelfscope.operators.store import HTTP_OK, with_listing
from shelfscope.storage.scratch import checkpoint, materialize

LISTING_ATTRIBUTES = ("category", "rating", "reviews", "installs", "price")
CATALOG_COLUMNS = ("store", "app", "source_id", *LISTING_ATTRIBUTES, "description")
EXPORT_CATALOG_COLUMNS = ("store", "app", "file_id", "record_no", *LISTING_ATTRIBUTES)


def union_stores(
    play_listings: DataFrame,
    store_responses: DataFrame,
    source_id_col: str = "fetch_id",
) -> DataFrame:
    """Clean and union both stores' named listings, selecting ``CATALOG_COLUMNS`` and the App Store's ``app_id``.

    The ``source_id_col`` column of the lookup service's responses is used as their ``source_id``.
    """
    play = play_listings.withColumn("source_id", col("row_id"))
    app_store = with_listing(
        store_responses.filter(col("http_status") == HTTP_OK), "body"
    )
    return _clean_and_union(
        play, app_store.withColumn("source_id", col(source_id_col))
    ).select(*CATALOG_COLUMNS, "app_id")


def union_exports(play_records: DataFrame, store_records: DataFrame) -> DataFrame:
    """Like ``union_stores``, for records keyed by ``file_id`` and ``record_no`` that have an ``extras`` map.

    App Store ``extras`` keys are lowercased to match Play's; if keys collide, the
    first is kept. The App Store price tier is added to ``extras`` as ``type``.
    """
    tier_entry = struct(lit("type").alias("key"), col("app_type").alias("value"))
    lowercased_entries = transform(
        map_entries("extras"), lambda entry: entry.withField("key", lower(entry.key))
    )
    extras = evaluate_once(
        array_prepend(lowercased_entries, tier_entry),
        lambda entries: map_from_entries(
            transform(
                distinct_header_indices(entries.key), lambda index: entries[index]
            )
        ),
    )
    combined = _clean_and_union(
        play_records, store_records.withColumn("extras", extras)
    )
    return combined.select(*EXPORT_CATALOG_COLUMNS, "extras")


def _clean_and_union(raw_play: DataFrame, typed_store: DataFrame) -> DataFrame:
    play = clean_light(raw_play).withColumn("store", lit(PLAY))
    app_store = typed_store.withColumns(
        {
            "store": lit(APP_STORE),
            "reviews": null_to_zero(truncate_to_long(col("reviews"))),
        }
    )
    return union_by_name(
        zero_fill(play, ["installs"]), zero_fill(app_store, ["installs"])
    ).dropna(subset="app")


def build_catalog(listings: DataFrame) -> DataFrame:
    """Deduplicate listings by app name and store, keeping the first by ``source_id`` regardless of its values."""
    return first_per_key(listings, ["app", "store"], ["source_id"])


def _ranking_order() -> list[Column]:
    # Sorting store in descending order puts 'play' before 'appstore'.
    return [desc("rating"), desc("installs"), desc("store"), asc("source_id")]


def top_apps(catalog: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` catalog rows by rating, then installs, with their ``app_rank``. Ratings are not capped."""
    return top_k(catalog, _ranking_order(), k, "app_rank")


def top_apps_by_category(catalog: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` apps per store and category, with their ``category_rank``."""
    return top_per_group(
        catalog.dropna(subset="category"),
        ["category", "store"],
        _ranking_order(),
        k,
        "category_rank",
    )


def with_app_rank(catalog: DataFrame) -> DataFrame:
    """Add ``app_rank`` to every row, using the ``top_apps`` ordering. ``catalog`` is read twice."""
    return with_row_number(catalog, _ranking_order(), "app_rank")


def ranking_sort_key(rating: Column, installs: Column) -> Column:
    """Return a struct sort key whose ascending order matches the ``top_apps`` ordering."""
    return struct(-rating, -installs, col("store") != PLAY, "source_id")


def rank_catalog(catalog: DataFrame) -> DataFrame:
    """Rank every row with a unique ``app_rank`` and a ``tied_rank`` shared by rows with equal rating and installs."""
    ranked = with_app_rank(
        catalog.select("store", "app", "source_id", "rating", "installs")
    )
    ranked = ranked.withColumn("figures", struct("rating", "installs"))
    tie_groups = materialize(
        ranked.groupBy("figures").agg(
            F.min("app_rank").alias("tied_rank"), count("*").alias("apps")
        )
    )
    joined = salted_join(
        ranked, tie_groups, "figures", matches="apps", spread_by="app_rank"
    )
    return joined.select("store", "app", "rating", "installs", "app_rank", "tied_rank")


def store_presence(listings: DataFrame, name: Column) -> DataFrame:
    """Flag which stores contain each distinct value of ``name``."""
    return listings.groupBy(name).agg(
        bool_or(col("store") == PLAY).alias("in_play"),
        bool_or(col("store") == APP_STORE).alias("in_appstore"),
    )


def name_index(listings: DataFrame) -> DataFrame:
    """Return the distinct app names, numbered in code-point order, with a presence flag for each store."""
    numbered = with_row_number(store_presence(listings, col("app")), ["app"], "name_no")
    return numbered.select("app", "name_no", "in_play", "in_appstore")


def _first_value_in_store(store: str, value: Column) -> Column:
    return min_by(value, when(col("store") == store, col("source_id")))


def compare_stores(listings: DataFrame) -> DataFrame:
    """Compare each store's first listing per match key, using a single aggregation instead of a join."""
    listing = struct("app", "rating", "price")
    first_listings = listings.groupBy(match_key("app").alias("match_key")).agg(
        _first_value_in_store(PLAY, listing).alias("play"),
        _first_value_in_store(APP_STORE, listing).alias("other"),
    )
    play, app_store = col("play"), col("other")
    return first_listings.filter(col("match_key") != "").select(
        "match_key",
        when(app_store.isNull(), PLAY)
        .when(play.isNull(), APP_STORE)
        .otherwise("both")
        .alias("presence"),
        play.app.alias("play_app"),
        app_store.app.alias("store_app"),
        play.rating.alias("play_rating"),
        app_store.rating.alias("store_rating"),
        play.price.alias("play_price"),
        app_store.price.alias("store_price"),
        (
            valid_rating_or_null(play.rating) - valid_rating_or_null(app_store.rating)
        ).alias("rating_gap"),
        (play.price != app_store.price).alias("price_differs"),
    )


def _category_pairs(listings: DataFrame) -> DataFrame:
    """Count app names per (App Store, Play) category pair. A store's struct is null if it does not list the app."""
    app_categories = listings.groupBy("app").agg(
        _first_value_in_store(APP_STORE, struct("category")).alias("other"),
        _first_value_in_store(PLAY, struct("category")).alias("play"),
    )
    return app_categories.groupBy("other", "play").count()


def _majority_category_mapping(pairs: DataFrame) -> DataFrame:
    pair_counts = pairs.select("other.category", "play.category", "count").toDF(
        "store_category", "play_category", "count"
    )
    mapping = (
        pair_counts.dropna()
        .groupBy("store_category")
        .agg(
            min_by("play_category", struct(-col("count"), "play_category")).alias(
                "play_category"
            ),
            F.sum("count").alias("shared_apps"),
            F.max("count").alias("agreeing_apps"),
        )
    )
    return mapping.withColumn("agreement", col("agreeing_apps") / col("shared_apps"))


def map_categories(listings: DataFrame) -> DataFrame:
    """Map each App Store category to the most frequent Play category among its apps, matched by name."""
    return _majority_category_mapping(_category_pairs(listings))


def combined_category_counts(listings: DataFrame) -> DataFrame:
    """Count distinct app names per category across both stores.

    An app is counted under its Play category, falling back to the Play mapping of its
    App Store category, then the unmapped App Store category, then null.
    """
    pairs = checkpoint(_category_pairs(listings))
    play, app_store = col("play"), col("other")

    def count_apps_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    return (
        pairs.join(
            materialize(_majority_category_mapping(pairs)),
            app_store.category == col("store_category"),
            "left",
        )
        .groupBy(
            coalesce(play.category, "play_category", app_store.category).alias(
                "category"
            )
        )
        .agg(
            F.sum("count").alias("app_count"),
            count_apps_where(app_store.isNull()).alias("play_only"),
            count_apps_where(play.isNull()).alias("appstore_only"),
            count_apps_where(play.isNotNull() & app_store.isNotNull()).alias("in_both"),
        )
    )
