"""Tests for ranking and sequence operators against plain Python results, with groups split into many chunks."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from shelfscope.operators.ranking import with_row_number
from shelfscope.operators.sequences import exact_median, ordered_groups
from tests.helpers import assert_same_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def events():
    choice = random.Random(3).choice
    keys = ["hot"] * 10 + [None] * 5 + list("abcdefghij")
    return [
        (
            choice(keys),
            choice([None, 1, 1, 1, 2, 3]),
            row,
            choice([None] * 30 + [1, -2, 5]),
        )
        for row in range(3000)
    ]


def make_events_table(spark, events):
    return spark.createDataFrame(events, "key string, time int, row int, value int")


@pytest.mark.parametrize("size", [0, 1, 3, 3000])
def test_row_numbers_are_global_and_consecutive(spark, events, size):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = with_row_number(
            make_events_table(spark, events[:size]), [desc("key"), "row"], "number"
        )
    expected = sorted(
        events[:size], key=lambda event: (event[0] or "", -event[2]), reverse=True
    )
    assert {row.row: row.number for row in numbered_df.collect()} == {
        e[2]: n for n, e in enumerate(expected, start=1)
    }


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("min_piece_rows", [1, 10_000])
def test_sequence_results_are_independent_of_chunk_boundaries(
    spark, events, keys, min_piece_rows
):
    result = (
        ordered_groups(
            make_events_table(spark, events), keys, ["time", "row"], min_piece_rows
        )
        .with_preceding(last_value=col("value"), last_row=col("row"))
        .with_running_totals(place=lit(1), carried_sum=coalesce("last_value", lit(0)))
        .rows()
    )
    state_by_group, expected = {}, []
    for key, _, row, value in sorted(
        events, key=lambda event: (event[1] or 0, event[2])
    ):
        group = key if keys else "all"
        last_value, last_row, row_number, running_sum = state_by_group.get(
            group, (None, None, 0, 0)
        )
        row_number = row_number + 1
        running_sum = running_sum + (last_value or 0)
        expected.append((row, last_value, last_row, row_number, running_sum))
        state_by_group[group] = (value or last_value, row, row_number, running_sum)
    assert_same_rows(
        result.select(
            "row", "last_value", "last_row", "place", "carried_sum"
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("min_piece_rows", [1, 10_000])
def test_exploded_rows_are_counted_in_each_group(spark, events, keys, min_piece_rows):
    steps = when(col("time").isNotNull(), sequence(lit(1), "time"))
    groups = ordered_groups(
        make_events_table(spark, events),
        keys,
        ["row"],
        min_piece_rows,
        repeat_for={"step": steps},
    )
    counts_by_group, expected = defaultdict(int), []
    for key, time, row, _ in events:
        for step in range(1, (time or 0) + 1):
            group = (key if keys else "all", step)
            counts_by_group[group] += 1
            expected.append((row, step, counts_by_group[group]))
    counted_df = groups.with_running_totals(place=lit(1)).rows()
    assert_same_rows(counted_df.select("row", "step", "place").collect(), expected)


def test_skewed_group_is_split_across_partitions(spark):
    df = spark.range(200_000).select(
        when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("key"), "id"
    )
    with settings(spark, NO_COALESCE_CONF):
        lagged_df = (
            ordered_groups(df, ["key"], ["id"], 2_000)
            .with_preceding(before=col("id"))
            .rows()
        )
        partition_counts = (
            lagged_df.groupBy(spark_partition_id()).agg(F.count("before")).collect()
        )
    assert sum(count for _, count in partition_counts) == 99_999
    assert max(count for _, count in partition_counts) < 40_000


def test_ordered_groups_scale_to_large_cluster_task_count(spark, monkeypatch):
    monkeypatch.setattr(
        "shelfscope.operators.sequences.task_count", lambda spark: 20_000
    )
    df = spark.range(100_000).withColumn("key", col("id") % 2)
    lagged_groups = ordered_groups(df, ["key"], ["id"], 2).with_preceding(
        before=col("id")
    )
    totals_df = lagged_groups.with_running_totals(
        steps=coalesce(col("id") - col("before"), col("key"))
    ).rows()
    assert totals_df.filter("steps = id").count() == 100_000
    assert "from_json" not in totals_df._jdf.queryExecution().optimizedPlan().toString()


def test_exact_median(spark):
    choice = random.Random(4).choice
    rows = [
        (key, choice([None, 0.5, 1.0, 1.0, 7.0, -3.0, 1e308]))
        for key in range(40)
        for _ in range(key)
    ]
    halves_by_key = defaultdict(list)
    for key, value in rows:
        if value is not None:
            halves_by_key[key].append(value / 2)
    medians_df = exact_median(
        spark.createDataFrame(rows, "key int, value double"), "key", "value", "median"
    )
    assert dict(medians_df.collect()) == {
        key: 2 * statistics.median(halves) for key, halves in halves_by_key.items()
    }
