"""Tests for physical plan properties that determine how jobs scale on large, skewed data."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, rand, spark_partition_id, when

from shelfscope.learning.supervised import CATEGORY_TASK
from shelfscope.operators.joins import salted_join
from shelfscope.operators.outliers import find_group_outliers
from shelfscope.operators.partitions import deduplicate_within_batches
from shelfscope.operators.ranking import first_per_key, top_per_group
from shelfscope.operators.store import with_full_listing
from shelfscope.operators.waits import find_candidate_events
from shelfscope.plans.catalog import read_catalog
from shelfscope.registry import discover_jobs
from shelfscope.sources.tables import read_table
from shelfscope.storage import pruning
from shelfscope.storage.lookup_tables import lookup_sink
from shelfscope.storage.scratch import materialize
from shelfscope.storage.tables import UpsertTable
from tests.helpers import get_executed_plan, settings, read_table_rows, write_table

JOBS = discover_jobs()
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def sum_plan_metric(df, node_name, metric):
    """Execute the query and sum a metric over all plan nodes of the given type. Requires AQE to be disabled."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName().startswith(node_name):
            total += node.metrics().apply(metric).value()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


def shuffled_rows(df):
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with half of its rows on key 0 and the rest spread over 50 other keys."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 100)
    return spark.range(0, 200_000, numPartitions=8).select(
        "id", key.alias("key"), rand(1).alias("value")
    )


def test_top_rows_per_key_are_selected_before_shuffle(spark, skewed):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert shuffled_rows(first_per_key(skewed, ["key"], ["value"])) == 8 * 51
        assert (
            shuffled_rows(top_per_group(skewed, ["key"], ["value"], 10, "place"))
            == 8 * 51 * 10
        )


def test_deduplicate_within_batches_reduces_duplicates(skewed):
    deduplicated_df = deduplicate_within_batches(skewed.select("key"))
    assert deduplicated_df.distinct().count() == 51
    assert deduplicated_df.where("key = 0").count() < 100


def test_group_outliers_use_skew_join_when_stats_exceed_broadcast_threshold(
    spark, skewed
):
    small_cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "100",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    assert "BroadcastHashJoin" in get_executed_plan(
        find_group_outliers(skewed, "key", ["value"])
    )
    with settings(spark, small_cluster_conf):
        assert "SortMergeJoin(skew=true)" in get_executed_plan(
            find_group_outliers(skewed, "key", ["value"])
        )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("campaign_metrics", 0),
        ("campaign_percent_rates", 0),
        ("play_ingest_light", 0),
        ("reply_bullets", 0),
        ("creative_limit_check", 0),
        ("funnel_summary", 1),
        ("app_prompts", 1),
        ("app_insight_cards", 1),
        ("cross_store_comparison", 1),
        ("campaign_restatements", 1),
    ],
)
def test_jobs_avoid_python_udfs_and_extra_shuffles(spark, tiny_dir, name, shuffles):
    plan = get_executed_plan(JOBS[name](spark, tiny_dir))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles


def test_scan_is_repartitioned_only_when_parallelism_is_low(
    spark, sample_dir, tmp_path, monkeypatch
):
    def has_shuffle(data_dir):
        return "Exchange" in get_executed_plan(
            read_table(spark, data_dir, "campaigns", spread=True)
        )

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    rows = read_table_rows(sample_dir, "campaigns")
    for part in range(4):
        write_table(tmp_path, "campaigns", rows[part::4], part)
    assert has_shuffle(sample_dir) and not has_shuffle(str(tmp_path))


def test_lookup_pushes_down_filter_and_prunes_columns(spark, tiny_dir):
    df = JOBS["category_campaign_lookup"](spark, tiny_dir, category="Tea").select(
        "roas"
    )
    plan = get_executed_plan(df)
    assert "EqualTo(seo_category,Tea)" in plan
    assert (
        "ReadSchema: struct<spend_usd:string,revenue_usd:string,seo_category:string>"
        in plan
    )


def test_catalog_parses_json_once_and_prunes_unused_columns(spark, tiny_dir):
    plan = get_executed_plan(
        read_catalog(spark, tiny_dir).where("rating > 4").select("category")
    )
    assert plan.count("from_json") == 1
    assert "EqualTo(http_status,200)" in plan
    assert (
        "ReadSchema: struct<row_id:bigint,app:string,category:string,rating:string>"
        in plan
    )


def test_store_record_is_parsed_once_for_fields_and_extras(spark, tiny_dir):
    plan = get_executed_plan(
        with_full_listing(read_table(spark, tiny_dir, "store_responses"), "body").where(
            "price > 0"
        )
    )
    assert plan.count("from_json(ArrayType(MapType") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name", ["campaign_metrics", "campaign_metric_summary", "workbook_category_scores"]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, tiny_dir, capsys, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        JOBS[name](spark, tiny_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, skewed):
    df = skewed.where("id < 20000")
    counts_df = materialize(df.where("key != 1").groupBy("key").count())
    with settings(
        spark, NO_AQE_OR_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = salted_join(
            df, counts_df, "key", matches="count", spread_by="id", how="left"
        )
        assert get_max_partition_share(joined_df) < 0.2
        assert sorted(joined_df.collect()) == sorted(
            df.join(counts_df, "key", "left").collect()
        )


@pytest.mark.parametrize(
    "name", ["catalog_ranking", "app_identity_groups", "app_competitor_search"]
)
def test_jobs_avoid_partition_skew_when_all_rows_share_a_key(spark, tmp_path, name):
    write_table(
        tmp_path,
        "play_listings",
        [{"app": f"clone{n}", "description": "same"} for n in range(6000)],
    )
    responses = [
        {"app_id": n, "http_status": 200, "body": '{"name": "same"}'}
        for n in range(6000)
    ]
    with settings(
        spark, NO_AQE_OR_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "16"}
    ):
        assert (
            get_max_partition_share(
                JOBS[name](spark, write_table(tmp_path, "store_responses", responses))
            )
            < 0.4
        )


def test_category_scoring_bounds_task_size_and_avoids_shuffling_common_word_weights(
    spark, monkeypatch
):
    category = concat(lit("class"), (col("id") % 41).cast("string"))
    text_columns = {
        "app": category,
        "category": category,
        "description": lit("a b c d e f g h i j"),
    }
    df = spark.range(2050).withColumns(text_columns).withColumnRenamed("id", "row_id")
    examples_df = materialize(CATEGORY_TASK.examples(df, "app"))
    model = CATEGORY_TASK.fit(examples_df)
    # The broadcast limit fits the ten common words and half of the class-specific words.
    monkeypatch.setattr(
        type(CATEGORY_TASK), "_MOST_BROADCAST_ENTRIES", 30 * 41, raising=False
    )
    monkeypatch.setattr(type(CATEGORY_TASK), "_SUMS_PER_TASK", 50 * 41, raising=False)
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        scored_df = CATEGORY_TASK.predict(model, examples_df)
        assert sum_plan_metric(scored_df, "Exchange", "dataSize") < 100 * 11 * 2050
        assert [
            row.predicted_category == row.category for row in scored_df.collect()
        ] == [True] * 2050
        assert get_max_partition_share(scored_df) < 2 * 50 / 2050


def test_key_lookup_prunes_upsert_table_scan(spark, output):
    table = UpsertTable(
        spark,
        output,
        "id bigint",
        lambda df: df.distinct(),
        compact_after=2,
        sorted_by="id",
    )
    for batch in range(2):
        table.merge(spark.range(batch, 1_000_000, 2), f"batch_{batch}")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = table.read(spark.range(5, 1_000_000, 900_000))
        assert sorted(row.id for row in result_df.collect()) == [5, 900_005]
        assert sum_plan_metric(result_df, "Scan parquet", "numOutputRows") < 100_000


@pytest.mark.parametrize(
    "name", ["approx_metric_quantiles", "approx_frequent_app_names"]
)
def test_sketch_jobs_do_not_coalesce_scans(spark, tiny_dir, name):
    assert "Coalesce " not in get_executed_plan(JOBS[name](spark, tiny_dir))


def count_scanned_rows(df):
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return sum_plan_metric(df.select("*"), "Scan parquet", "numOutputRows")


def test_scattered_key_lookup_scans_small_fraction_of_table(spark, output):
    def with_string_key(ids_df):
        return ids_df.select(
            concat(lit("é'\\"), md5(col("id").cast("string"))).alias("key"), "id"
        )

    schema = "key string, id bigint"
    table = UpsertTable(
        spark,
        output,
        schema,
        lambda df: first_per_key(df, ["key"], ["id"]),
        2,
        sorted_by="key",
    )
    for batch in range(2):
        table.merge(with_string_key(spark.range(batch, 1_000_000, 2)), f"batch_{batch}")
    result_df = table.read(with_string_key(spark.range(7, 1_000_000, 1_000)))
    assert sorted(row.id for row in result_df.collect()) == list(
        range(7, 1_000_000, 1_000)
    )
    assert count_scanned_rows(result_df) < 60_000


def test_lookup_with_multiple_filters_reads_only_matching_pages(
    spark, output, monkeypatch
):
    monkeypatch.setattr(pruning, "MOST_RANGES", 8)
    table = UpsertTable(spark, output, "id bigint", lambda df: df, sorted_by="id")
    table.merge(spark.range(200_000), "all")
    keys_df = spark.range(7, 200_000, 8_000)
    result_df = table.read(keys_df.union(keys_df))
    assert sorted(row.id for row in result_df.collect()) == list(
        range(7, 200_000, 8_000)
    )
    assert count_scanned_rows(result_df) <= 25 * pruning.ROWS_PER_PAGE
    assert table.read(keys_df.limit(0)).isEmpty()


def test_largest_range_filter_compiles_without_codegen_fallback(spark):
    predicate = pruning.in_any_range(
        "id", [(3 * key, 3 * key) for key in range(pruning.MOST_RANGES)]
    )
    with settings(spark, {"spark.sql.codegen.fallback": "false"}):
        assert spark.range(20_000).where(predicate).count() == pruning.MOST_RANGES


def test_lookup_finds_all_keys_when_range_limit_is_exceeded(spark, output, monkeypatch):
    monkeypatch.setattr(pruning, "MOST_RANGES", 10)
    table = UpsertTable(
        spark, output, "id bigint", lambda df: df.distinct(), sorted_by="id"
    )
    table.merge(spark.range(-5_000, 5_000), "all")
    result_df = table.read(spark.range(-6_000, 6_000, 100))
    assert sorted(row.id for row in result_df.collect()) == list(
        range(-5_000, 5_000, 100)
    )
    ranges = [(low, low + length) for low in range(-90, 90, 7) for length in (0, 2)]
    matched_ids = {
        row.id
        for row in spark.range(-200, 200)
        .where(pruning.in_any_range("id", ranges))
        .collect()
    }
    assert (
        {key for low, high in ranges for key in range(low, high + 1)}
        < matched_ids
        < set(range(-90, 90))
    )


def test_late_event_scans_only_nearby_history(spark, output):
    def make_events(minutes_df):
        return minutes_df.select(
            lit(1).cast("bigint").alias("app_id"),
            (col("id") * 60_000_000).alias("micros"),
        )

    history = UpsertTable(
        spark, output, "app_id bigint, micros bigint", lambda df: df, sorted_by="micros"
    )
    history.merge(make_events(spark.range(200_000)), "months")
    candidates_df = find_candidate_events(
        history.read(), make_events(spark.range(100, 200_000, 199_000))
    )
    assert candidates_df.count() == 2 * 21 and count_scanned_rows(candidates_df) < 500


def test_point_lookup_reads_one_page_of_one_bucket(spark, output):
    name = when(col("id") % 3 == 0, "hot").otherwise(F.hex("id"))
    df = spark.range(100_000).withColumn("name", name)
    table = lookup_sink(df, "name", output, rows_per_bucket=5_000)
    result_df = table.get("1F")
    assert (
        result_df.collect() == [(31, "1F")] and count_scanned_rows(result_df) <= 1_100
    )
    assert len({file.rpartition("/")[0] for file in result_df.inputFiles()}) == 1
    assert (
        count_scanned_rows(table.get("1F, but absent")) == 0 and table.get().isEmpty()
    )
    assert (
        table.get("hot", "1").count() == 33_335
        and table.read().select("bucket").distinct().count() == 20
    )


@pytest.mark.parametrize(
    "index, name, job, key",
    [
        ("app_card_index", "cards", "app_insight_cards", "app"),
        (
            "category_campaign_index",
            "campaigns",
            "category_campaign_lookup",
            "category",
        ),
    ],
)
def test_index_lookup_matches_raw_table_lookup(
    spark, awkward_dir, empty_dir, output, index, name, job, key
):
    JOBS[index](spark, awkward_dir, output)
    for value in ("🌱", None):
        indexed_rows = JOBS[job](
            spark, empty_dir, index_path=f"{output}/{name}", **{key: value}
        ).collect()
        assert indexed_rows and sorted(indexed_rows) == sorted(
            JOBS[job](spark, awkward_dir, **{key: value}).collect()
        )
