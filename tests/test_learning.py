"""Tests for trained models: holdout accuracy, absence of label leakage, and reloading of saved models."""

import json
import math
import random

import numpy as np
import pytest

from shelfscope.learning import supervised
from shelfscope.learning.segments import FEATURES, prepare_segment_features
from shelfscope.plans.campaigns import read_metrics
from shelfscope.plans.catalog import app_competitor_search, read_catalog
from shelfscope.plans.models import (
    app_category_classifier,
    app_rating_model,
    campaign_revenue_model,
    campaign_segments,
    load_model,
    load_segments,
)
from shelfscope.sources.tables import read_table
from shelfscope.storage.scratch import materialize, get_checkpoint_dir
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    read_published_text,
    read_table_rows,
    collect_sorted_tuples,
    write_table,
)

MODELS = {
    "rating": (app_rating_model, "play_listings", supervised.RATING_TASK),
    "revenue_usd": (campaign_revenue_model, "campaigns", supervised.REVENUE_TASK),
    "category": (app_category_classifier, "play_listings", supervised.CATEGORY_TASK),
}
METRIC_ACCEPTANCE_CHECKS = {
    "rmse": lambda model_score, baseline_score: model_score <= 0.85 * baseline_score,
    "mae": lambda model_score, baseline_score: model_score <= 0.4 * baseline_score,
    "accuracy": lambda model_score, baseline_score: model_score >= baseline_score + 0.6,
}


@pytest.mark.parametrize("target", MODELS)
def test_models_beat_their_baseline_and_can_be_reloaded(
    spark, sample_dir, output, target
):
    job, table, task = MODELS[target]
    predictions_df = job(spark, sample_dir, output).select(
        "row_id", f"predicted_{target}"
    )
    (evaluation,) = json.loads(read_published_text(spark, output, "evaluation"))
    assert evaluation["test_rows"] > 400
    assert METRIC_ACCEPTANCE_CHECKS[evaluation["measure"]](
        evaluation["model"], evaluation["baseline"]
    ), evaluation
    reloaded_df = task.predict(
        load_model(spark, output),
        task.with_inputs(read_table(spark, sample_dir, table)),
    )
    matched_df = reloaded_df.join(predictions_df, "row_id", "semi").select(
        predictions_df.columns
    )
    assert_same_rows(matched_df.collect(), predictions_df.collect())


@pytest.mark.parametrize("target", MODELS)
def test_predictions_ignore_test_labels_and_row_order(
    spark, awkward_dir, tmp_path, target
):
    job, table, _ = MODELS[target]
    other_label = "Changed" if target == "category" else "2"
    rows = [
        row | ({target: other_label} if row["row_id"] % 5 == 0 else {})
        for row in read_table_rows(awkward_dir, table)
    ]
    columns = ("row_id", f"predicted_{target}")
    expected = collect_sorted_tuples(job(spark, awkward_dir), *columns)
    assert_same_rows(
        collect_sorted_tuples(
            job(spark, write_table(tmp_path, table, rows[::-1])), *columns
        ),
        expected,
    )
    assert all(value is not None and value == value for _, value in expected)


def test_models_handle_zero_or_one_training_row(spark, tmp_path):
    listings = [
        {"app": "Tea Timer", "rating": "4", "category": "3.6"},
        {"app": "b", "reviews": "1e308", "rating": "9"},
    ]
    write_table(tmp_path, "play_listings", listings)
    data_dir = write_table(
        tmp_path,
        "campaigns",
        [{"campaign_id": "a", "revenue_usd": "5"}, {"campaign_id": "a"}],
    )
    ratings_df = app_rating_model(spark, data_dir)
    assert collect_sorted_tuples(ratings_df, "data_split", "predicted_rating") == [
        ("train", 4),
        ("unlabelled", 4),
    ]
    categories_df = app_category_classifier(spark, data_dir)
    assert (
        collect_sorted_tuples(categories_df, "data_split", "predicted_category")
        == [("unlabelled", None)] * 2
    )
    assert collect_sorted_tuples(campaign_revenue_model(spark, data_dir)) == [
        ("a", 2, "unlabelled", None, 0)
    ]


def check_segments(spark, data_dir, segments_df):
    """Verify centroid distances and return (segment count, nearest-centroid fraction, within-cluster variance ratio)."""
    non_null_rows = collect_dicts(read_metrics(spark, data_dir).dropna(subset=FEATURES))
    rows = [row for row in non_null_rows if all(row[name] >= 0 for name in FEATURES)]
    assignments = {row.row_id: row for row in segments_df.collect()}
    assert assignments.keys() == {row["row_id"] for row in rows}
    points = np.log1p([[row[name] for name in FEATURES] for row in rows])
    points = (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), 1
    )
    segment_ids, labels = np.unique(
        [assignments[row["row_id"]].segment for row in rows], return_inverse=True
    )
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(len(segment_ids))]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert [
        assignments[row["row_id"]].centre_distance for row in rows
    ] == pytest.approx(assigned_distances, abs=1e-9)
    return (
        len(segment_ids),
        np.mean(distances.argmin(axis=1) == labels),
        (assigned_distances**2).sum() / ((points**2).sum() or 1),
    )


def test_sample_segments_converge_and_are_reproducible(
    spark, sample_dir, output, tmp_path
):
    result = campaign_segments(spark, sample_dir, output)
    segment_count, nearest_centroid_fraction, variance_ratio = check_segments(
        spark, sample_dir, result
    )
    assert (
        segment_count == 5
        and nearest_centroid_fraction >= 0.99
        and variance_ratio <= 0.55
    )
    reloaded_df = load_segments(spark, output).assign(
        prepare_segment_features(read_metrics(spark, sample_dir))
    )
    assert_same_rows(reloaded_df.collect(), result.collect())
    for part in range(3):
        write_table(
            tmp_path,
            "campaigns",
            read_table_rows(sample_dir, "campaigns")[::-1][part::3],
            part,
        )
    assert_same_rows(
        campaign_segments(spark, str(tmp_path)).collect(), result.collect()
    )


@pytest.mark.parametrize("rare_points", [0, 2, 4])
def test_outliers_get_separate_segments(spark, tmp_path, rare_points):
    base_row = dict.fromkeys(
        [
            "impressions",
            "clicks",
            "installs",
            "first_purchase",
            "spend_usd",
            "revenue_usd",
        ],
        "1",
    )
    rows = [base_row] * 30_000 + [
        base_row | {"revenue_usd": str(2 + n)} for n in range(rare_points)
    ]
    data_dir = write_table(tmp_path, "campaigns", rows)
    assert check_segments(spark, data_dir, campaign_segments(spark, data_dir))[:2] == (
        rare_points + 1,
        1,
    )


def test_row_with_overflowing_ratio_is_assigned_a_segment(spark, tmp_path):
    base_row = dict.fromkeys(
        [
            "impressions",
            "clicks",
            "installs",
            "first_purchase",
            "spend_usd",
            "revenue_usd",
        ],
        "1",
    )
    data_dir = write_table(
        tmp_path,
        "campaigns",
        [base_row, base_row | {"revenue_usd": "1e308", "spend_usd": "0.01"}],
    )
    assert collect_sorted_tuples(
        campaign_segments(spark, data_dir), "segment", "centre_distance"
    ) == [(0, 0), (1, 0)]


def test_competitors_mostly_share_the_held_out_category(spark, sample_dir):
    def normalize(category):
        return category.lower().replace("_", " ").replace("&", "and")

    rows = app_competitor_search(spark, sample_dir).collect()
    assert len({row[:2] + (row.competitor_rank,) for row in rows}) == len(rows)
    assert {row[:2] for row in rows} == set(
        collect_sorted_tuples(read_catalog(spark, sample_dir), "store", "app")
    )
    rows = [row for row in rows if row.competitor_rank]
    assert len(rows) >= 0.99 * 5 * read_catalog(spark, sample_dir).count()
    assert all(
        row.app.strip().lower() != row.competitor_app.strip().lower()
        for row in rows
        if row.app.isascii()
    )
    labelled_rows = [row for row in rows if row.category and row.competitor_category]
    assert (
        np.mean(
            [
                normalize(row.category) == normalize(row.competitor_category)
                for row in labelled_rows
            ]
        )
        > 0.75
    )
    assert len({(row.store, row.competitor_store) for row in rows}) == 4


def test_competitor_search_handles_many_duplicate_descriptions(spark, tmp_path):
    rng = random.Random(13)
    listings = [
        {"app": f"clone{n}", "description": "Brew green tea."} for n in range(3000)
    ]
    running_terms = ["run", "pace", "lap", "mile"]
    listings += [
        {"app": f"runner{n}", "description": " ".join(rng.sample(running_terms, 2))}
        for n in range(30)
    ]
    write_table(tmp_path, "play_listings", [*listings, {"app": "Loner"}, {"app": ""}])
    rows = app_competitor_search(
        spark, write_table(tmp_path, "store_responses", []), k=3
    ).collect()
    assert sorted(row.app for row in rows if row.competitor_rank is None) == [
        "",
        "Loner",
    ]
    rows = [row for row in rows if row.competitor_rank]
    assert len(rows) == 3 * len(listings)
    assert all(
        row.app[:5] == row.competitor_app[:5] and row.app != row.competitor_app
        for row in rows
    )
    assert all(
        math.isclose(row.similarity, 1, abs_tol=1e-5)
        for row in rows
        if row.app.startswith("clone")
    )


def test_competitor_search_matches_niche_apps_in_large_catalog(spark, tmp_path):
    rng = random.Random(15)
    common_words = [f"word{n}" for n in range(300)]
    listings = [
        {"app": f"app{n}", "description": " ".join(rng.sample(common_words, 5))}
        for n in range(40_000)
    ]
    niche_apps = {f"keeper{n}": f"apiary varroa {common_words[n]}" for n in range(3)}
    write_table(
        tmp_path,
        "play_listings",
        listings + [{"app": app, "description": niche_apps[app]} for app in niche_apps],
    )
    competitors_df = app_competitor_search(
        spark, write_table(tmp_path, "store_responses", []), k=2, most_probes=6
    )
    pairs = collect_sorted_tuples(
        competitors_df.filter(competitors_df.app.isin(*niche_apps)),
        "app",
        "competitor_app",
    )
    assert pairs == [
        (app, other) for app in niche_apps for other in niche_apps if app != other
    ]


def test_classifier_predicts_every_class_of_high_cardinality_target(spark, tmp_path):
    listings = [
        {"app": f"app{n}", "category": f"class {n % 601}", "description": f"w{n % 601}"}
        for n in range(3005)
    ]
    predictions = app_category_classifier(
        spark, write_table(tmp_path, "play_listings", listings)
    ).collect()
    assert all(row.predicted_category == row.category for row in predictions)


def test_rarest_value_of_high_cardinality_feature_affects_prediction(spark, tmp_path):
    common_rows = [
        {"seo_category": f"category {n % 501}", "revenue_usd": "10"}
        for n in range(10_020)
    ]
    rare_rows = [{"seo_category": "rare", "revenue_usd": "1000"}] * 10
    rows = [
        row | {"campaign_id": str(n), "spend_usd": "5"}
        for n, row in enumerate(common_rows + rare_rows)
    ]
    predictions = campaign_revenue_model(
        spark, write_table(tmp_path, "campaigns", rows)
    ).collect()
    assert all(
        (row.predicted_revenue_usd > 50) == (row.revenue_usd == 1000)
        for row in predictions
    )


def test_exact_search_matches_brute_force_and_approximate_search_reports_recall(
    spark, tmp_path
):
    rng = random.Random(16)
    vocabulary = [f"word{n}" for n in range(60)]
    names = [f"app{n}" for n in range(500)] + [
        " " * n + "many spellings" for n in range(20)
    ]
    tokens_by_app = {
        name: {*rng.sample(vocabulary, 5), *vocabulary[: 9 * (n > 498)]}
        for n, name in enumerate(names)
    }
    write_table(
        tmp_path,
        "play_listings",
        [{"app": name, "description": " ".join(tokens_by_app[name])} for name in names],
    )
    data_dir = write_table(tmp_path, "store_responses", [])
    term_matrix = np.array(
        [[word in tokens_by_app[name] for word in vocabulary] for name in names]
    )
    vectors = term_matrix * np.log((len(names) + 1) / term_matrix.sum(axis=0))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity_by_product = np.maximum.reduceat(
        vectors @ vectors.T, np.arange(501), axis=1
    )
    similarity_by_product[np.arange(520), np.minimum(np.arange(520), 500)] = 0
    top_similarities = dict(zip(names, -np.sort(-similarity_by_product)[:, :3]))

    exact_rows = app_competitor_search(
        spark, data_dir, k=3, recall=1, probes=1, cell_size=10
    ).collect()
    assert len(exact_rows) == 3 * len(names) and {
        row.search_recall for row in exact_rows
    } == {1}
    assert all(
        math.isclose(
            row.similarity,
            top_similarities[row.app][row.competitor_rank - 1],
            abs_tol=1e-5,
        )
        for row in exact_rows
    )
    approx_rows = app_competitor_search(
        spark, data_dir, k=3, recall=0.8, probes=3, cell_size=10
    ).collect()
    true_recall = np.mean(
        [
            row.similarity > top_similarities[row.app][-1] - 1e-5
            for row in approx_rows
            if row.competitor_rank
        ]
    )
    assert (
        0.8 <= approx_rows[0].search_recall < 1
        and true_recall > approx_rows[0].search_recall - 0.05
    )
