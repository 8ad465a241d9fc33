"""Tests for monthly snapshots, using synthetic scrape histories."""

import random
from datetime import datetime
from functools import partial
from unittest import mock

import pytest

from shelfscope.operators import snapshots
from shelfscope.operators.sequences import ordered_groups
from shelfscope.plain_sql import load_statement
from shelfscope.plans.listings import catalog_monthly_snapshots
from tests.helpers import (
    assert_same_rows,
    run_sql,
    settings,
    collect_sorted_tuples,
    write_table,
)
from tests.test_scaling import shuffled_rows


@pytest.fixture(params=[20, 100_000], ids=["in pieces", "whole"])
def piece_rows(request, monkeypatch):
    monkeypatch.setattr(
        snapshots,
        "ordered_groups",
        partial(ordered_groups, min_piece_rows=request.param),
    )


def test_snapshots_of_skewed_history_match_reference_sql(spark, tmp_path, piece_rows):
    choice = random.Random(5).choice
    timestamps = [
        None,
        *(
            datetime(year, month, day)
            for year in (1969, 2024)
            for month in (1, 2, 7)
            for day in (1, 28)
        ),
    ]
    values_by_column = {
        "app": [None, "", *["hot"] * 40, *(f"app {number}" for number in range(200))],
        "scraped_at": timestamps,
        "rating": [None, "NaN", "4", "4.5", "19"],
        "installs": [None, "Free", "10+", "1,000+"],
        "reviews": [None, "3.0M", "7", "12"],
    }
    listings = [
        {name: choice(values) for name, values in values_by_column.items()}
        for _ in range(700)
    ]
    data_dir = write_table(tmp_path, "play_listings", listings)
    columns, expected = run_sql(load_statement("catalog_monthly_snapshots"), data_dir)
    result_df = catalog_monthly_snapshots(spark, data_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), expected)


def test_previous_rank_matches_prior_month_with_duplicate_row_ids(
    spark, tmp_path, piece_rows
):
    listings = [
        {"row_id": 1, "app": f"app {n}", "scraped_at": datetime(2024, 1 + n % 3, 1)}
        for n in range(90)
    ]
    data_dir = write_table(tmp_path, "play_listings", listings * 2)
    rows = collect_sorted_tuples(
        catalog_monthly_snapshots(spark, data_dir),
        "month_start",
        "app",
        "app_rank",
        "previous_rank",
    )
    ranks = {(start.month, app): rank for start, app, rank, _ in rows}
    assert (
        sorted(ranks.values()) == sorted([*range(1, 31), *range(1, 61), *range(1, 91)])
        and len(rows) == 180
    )
    assert all(
        previous_rank == ranks.get((start.month - 1, app))
        for start, app, _, previous_rank in rows
    )


def test_forward_filled_listings_are_not_shuffled_per_month(spark, tmp_path):
    listings = [
        {"app": f"app {n}", "scraped_at": datetime(2020, 1, 1)} for n in range(2_000)
    ]
    listings += [
        {"app": "app 0", "scraped_at": datetime(2021 + n // 12, 1 + n % 12, 1)}
        for n in range(23)
    ]
    with (
        settings(spark, {"spark.sql.adaptive.enabled": "false"}),
        mock.patch.object(
            snapshots, "materialize", wraps=snapshots.materialize
        ) as materialize_spy,
    ):
        result_df = catalog_monthly_snapshots(
            spark, write_table(tmp_path, "play_listings", listings)
        )
        step_dfs = [
            *(call.args[0] for call in materialize_spy.call_args_list),
            result_df,
        ]
        assert result_df.count() == 24 * 2_000
        assert sum(map(shuffled_rows, step_dfs)) < 5 * len(listings)
