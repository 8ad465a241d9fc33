"""Tests that compare iterative and approximate statistics with exact reference computations in plain Python."""

import bisect
import json
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from shelfscope.fields import SCORED_METRICS
from shelfscope.learning.effects import MOST_DIRECT_CHANNELS, fit_effects
from shelfscope.operators.outliers import sigma_clipped_baseline
from shelfscope.plans.campaigns import (
    approx_metric_quantiles,
    campaign_outliers,
    metric_clipped_baseline,
    read_metrics,
)
from shelfscope.plans.categories import category_rank_stability, seo_category_insights
from shelfscope.plans.channels import channel_category_effects
from shelfscope.plans.listings import approx_distinct_apps, approx_frequent_app_names
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    read_published_text,
    read_table_rows,
    collect_sorted_tuples,
    write_table,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_z_scores_with_zero_variance_or_too_few_values(spark, tmp_path):
    rows = [
        {"seo_category": name, "spend_usd": "10", "revenue_usd": "1"}
        for name in "aaabbbbbbbc"
    ]
    rows[0] |= {"first_purchase": "2"}
    insights_df = seo_category_insights(spark, write_table(tmp_path, "campaigns", rows))
    scores = set(
        collect_sorted_tuples(
            insights_df.filter("metric IN ('roas', 'cac_usd')"),
            "metric",
            "metric_value",
            "z",
            "confidence",
        )
    )
    assert scores == {("roas", 0.1, 0.0, 0.5), ("cac_usd", None, None, 0.5)}


def clip(values):
    retained = values = [value for value in values if value is not None]
    if not values:
        return 0, 0, 0, None, None
    iterations = 0
    while iterations < 10:
        mean, std = statistics.mean(retained), statistics.pstdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3.000001 * std]
        if len(inliers) == len(retained):
            break
        retained, iterations = inliers, iterations + 1
    return (
        len(values),
        len(retained),
        iterations,
        statistics.mean(retained),
        statistics.pstdev(retained),
    )


def test_clipped_baseline_matches_reference(spark, data_dir):
    rows = collect_dicts(read_metrics(spark, data_dir))
    expected = [
        (metric, *clip([row[metric] for row in rows])) for metric in SCORED_METRICS
    ]
    assert_same_rows(metric_clipped_baseline(spark, data_dir).collect(), expected)


def test_sigma_clipping_edge_cases(spark):
    columns = {
        "equal": [0.1] * 60,
        "exactly_three": [0.0] * 9 + [1.0] + [None] * 50,
        "endless": [1.0] * 45 + [100.0**power for power in range(1, 16)],
        "absent": [None] * 60,
    }
    df = spark.createDataFrame(
        zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    expected = [(name, *clip(values)) for name, values in columns.items()]
    assert [row[3] for row in expected] == [0, 0, 10, 0]
    assert_same_rows(sigma_clipped_baseline(df, list(columns)).collect(), expected)


def assert_least_squares(result_df, rows):
    rows = [
        row
        for row in rows
        if None not in (row["channel"], row["seo_category"])
        and min(row["spend_usd"] or 0, row["revenue_usd"] or 0) > 0
    ]
    log_roas = defaultdict(list)
    for row in rows:
        log_roas[row["channel"], row["seo_category"]].append(
            math.log(row["revenue_usd"] / row["spend_usd"])
        )
    levels = sorted({(factor, pair[factor]) for pair in log_roas for factor in (0, 1)})
    design = np.array(
        [[pair[factor] == level for factor, level in levels] for pair in log_roas],
        dtype=float,
    )
    weights = np.sqrt([len(ys) for ys in log_roas.values()])
    observed = np.array([np.mean(ys) for ys in log_roas.values()])
    fitted = design @ np.linalg.lstsq(design * weights[:, None], observed * weights)[0]
    actual = {row[:2]: row[2:] for row in result_df.collect()}
    assert actual.keys() == log_roas.keys()
    for (pair, ys), mean, fit in zip(log_roas.items(), observed, fitted):
        assert actual[pair] == pytest.approx(
            (len(ys), math.exp(mean), math.exp(fit), math.exp(mean - fit)), rel=1e-6
        )


def test_channel_category_effects_match_least_squares(spark, data_dir):
    assert_least_squares(
        channel_category_effects(spark, data_dir),
        collect_dicts(read_metrics(spark, data_dir)),
    )


@pytest.mark.parametrize("most_direct", [0, MOST_DIRECT_CHANNELS])
def test_effects_with_weakly_connected_and_disconnected_design(
    spark, monkeypatch, most_direct
):
    monkeypatch.setattr("shelfscope.learning.effects.MOST_DIRECT_CHANNELS", most_direct)
    rng = random.Random(10)
    cycle_pairs = [
        (f"channel {n}", f"category {(n + step) % 6}")
        for n in range(6)
        for step in [0] * 200 + [1]
    ]
    pairs = [
        *cycle_pairs,
        ("lone channel", "lone category"),
        ("lone channel", "another"),
    ]
    rows = [
        {
            "channel": channel,
            "seo_category": category,
            "spend_usd": 1.0,
            "revenue_usd": rng.lognormvariate(0, 2),
        }
        for channel, category in pairs
    ]
    assert_least_squares(fit_effects(spark.createDataFrame(rows)), rows)


@pytest.mark.parametrize("pairs", [["ax", "ax", "ay"], ["ax", "ax", "by"]])
def test_effects_when_channels_share_no_category(spark, pairs):
    rows = [
        {
            "channel": channel,
            "seo_category": category,
            "spend_usd": 1.0,
            "revenue_usd": 2.0 + index,
        }
        for index, (channel, category) in enumerate(pairs)
    ]
    assert_least_squares(fit_effects(spark.createDataFrame(rows)), rows)


def test_approx_quantiles_stay_within_rank_error_bound(spark, data_dir):
    values = defaultdict(list)
    for row in collect_dicts(read_metrics(spark, data_dir).dropna(subset="channel")):
        for metric in SCORED_METRICS:
            if row[metric] is not None:
                bisect.insort(values[row["channel"], metric], row[metric])
    estimates = approx_metric_quantiles(spark, data_dir).collect()
    assert len(estimates) == 6 * len(values)
    for channel, metric, pct, count, estimate in estimates:
        sorted_values = values[channel, metric]
        min_rank = bisect.bisect_left(sorted_values, estimate) + 1
        max_rank = bisect.bisect_right(sorted_values, estimate)
        tolerance = 0.001 * count + 1
        assert (
            count == len(sorted_values)
            and min_rank <= max_rank
            and min_rank - tolerance <= pct / 100 * count <= max_rank + tolerance
        )


@pytest.fixture(scope="module")
def many_names(tmp_path_factory):
    """Write four files with more distinct app names than a sketch can track exactly, with the frequent names last."""
    rng = random.Random(11)
    names = [f"app {rng.randrange(60_000)}" for _ in range(80_000)]
    names += [
        f"generic {frequency}"
        for frequency in range(20, 400, 10)
        for _ in range(frequency)
    ]
    rows = [
        {
            "app": name,
            "category": "A",
            "scraped_at": datetime(2025, rng.choice([1, 2, 4]), 9),
        }
        for name in names
    ]
    input_dir = tmp_path_factory.mktemp("names")
    for part in range(4):
        write_table(input_dir, "play_listings", rows[part::4], part)
    return str(input_dir)


@pytest.mark.parametrize("data_set", ["many_names", "awkward_dir"])
def test_distinct_app_estimates_stay_within_tolerance(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    names = defaultdict(list)
    for row in read_table_rows(data_dir, "play_listings"):
        if None not in (row["app"], row["category"], row["scraped_at"]):
            names[row["category"], row["scraped_at"].date().replace(day=1)].append(
                row["app"]
            )
    estimates = {
        row[:2]: row[2:] for row in approx_distinct_apps(spark, data_dir).collect()
    }
    assert estimates.keys() == names.keys()
    for (category, month), (
        row_count,
        monthly_estimate,
        cumulative_estimate,
    ) in estimates.items():
        cumulative_apps = set().union(
            *[
                apps
                for (other, start), apps in names.items()
                if other == category and start <= month
            ]
        )
        assert row_count == len(names[category, month])
        assert (monthly_estimate, cumulative_estimate) == pytest.approx(
            (len(set(names[category, month])), len(cumulative_apps)), rel=0.04
        )


def test_incremental_sketch_merge_matches_full_recompute(
    spark, tiny_dir, tmp_path, output
):
    rows = read_table_rows(tiny_dir, "play_listings")
    approx_distinct_apps(
        spark, write_table(tmp_path / "old", "play_listings", rows[:250]), output
    )
    new_data_dir = write_table(tmp_path / "new", "play_listings", rows[250:])
    merged_df = approx_distinct_apps(
        spark, new_data_dir, output, earlier_sketches=f"{output}/sketches"
    )
    assert collect_sorted_tuples(merged_df) == collect_sorted_tuples(
        approx_distinct_apps(spark, tiny_dir)
    )


@pytest.mark.parametrize("data_set", ["many_names", "sample_dir", "awkward_dir"])
def test_frequent_name_estimates_stay_within_error_bounds(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    exact_counts = Counter(
        row["app"]
        for row in read_table_rows(data_dir, "play_listings")
        if row["app"] is not None
    )
    total = exact_counts.total()
    estimates = approx_frequent_app_names(spark, data_dir).collect()
    assert {row.app for row in estimates} >= {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    }
    for name, estimate, total_rows in estimates:
        assert (
            total_rows == total
            and exact_counts[name] >= 0.001 * total
            and abs(estimate - exact_counts[name]) <= 0.001 * total
        )


def test_ratio_overflow_yields_null_z_scores_and_no_outliers(spark, tmp_path, output):
    rows = [
        {"seo_category": "ab"[n % 2], "spend_usd": "1", "revenue_usd": str(n)}
        for n in range(60)
    ]
    data_dir = write_table(
        tmp_path,
        "campaigns",
        [*rows, rows[0] | {"spend_usd": "0.01", "revenue_usd": "1e308"}],
    )
    assert campaign_outliers(spark, data_dir).isEmpty()
    scores_df = seo_category_insights(spark, data_dir, output).filter("metric = 'roas'")
    assert collect_sorted_tuples(scores_df, "z", "confidence") == [(None, 0.5)] * 2
    summary = json.loads(
        read_published_text(spark, output, "summary"), parse_constant=pytest.fail
    )
    assert summary["roas"] == {"mean": None, "std": None}


def test_rank_stability_matches_larger_reference_bootstrap(spark, data_dir):
    scores = defaultdict(list)
    for category, score in collect_sorted_tuples(
        read_metrics(spark, data_dir), "seo_category", "opportunity_score"
    ):
        if category is not None:
            scores[category].append(
                score if score is not None and math.isfinite(score) else 0.0
            )
    categories = sorted(scores)
    rng = np.random.default_rng(0)
    bootstrap_sums = np.column_stack(
        [
            rng.poisson(1, (3000, len(scores[name]))) @ scores[name]
            for name in categories
        ]
    )
    bootstrap_ranks = 1 + np.argsort(
        np.argsort(-bootstrap_sums, axis=1, kind="stable"), axis=1
    )

    actual = sorted(category_rank_stability(spark, data_dir).collect())
    ranking = sorted(categories, key=lambda name: -sum(scores[name]))
    expected = [
        (name, len(scores[name]), sum(scores[name]), rank)
        for rank, name in enumerate(ranking, 1)
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row, category_ranks in zip(actual, bootstrap_ranks.T):
        assert row.score_error == pytest.approx(
            np.linalg.norm(scores[row.seo_category]), rel=0.15
        )
        p01, p10, p90, p99 = np.quantile(
            category_ranks, [0.01, 0.1, 0.9, 0.99], method="inverted_cdf"
        )
        assert p01 <= row.rank_low <= p10 and p90 <= row.rank_high <= p99
        assert row.top3_share == pytest.approx(np.mean(category_ranks <= 3), abs=0.06)


def test_resampling_is_independent_of_input_order_and_partitioning(
    spark, tiny_dir, tmp_path
):
    for part in range(3):
        write_table(
            tmp_path,
            "campaigns",
            read_table_rows(tiny_dir, "campaigns")[::-1][part::3],
            part,
        )
    original_df, repartitioned_df = (
        category_rank_stability(spark, input_dir, resamples=99)
        for input_dir in (tiny_dir, str(tmp_path))
    )
    assert_same_rows(original_df.collect(), repartitioned_df.collect())
