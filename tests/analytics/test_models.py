"""Models beat simple baselines on held-out data and handle edge-case and empty tables."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, when

from snapshotlake import schemas
from snapshotlake.models import forecast, manipulation, profiles, title_models
from snapshotlake.queries import common_sql
from snapshotlake.queries.analytics_sql import AUDIENCE_TOTALS
from snapshotlake.schemas import STATUSES
from snapshotlake.sources.inputs import load
from tests.samples import make_catalog_records, statistics, make_stats_documents
from tests.support import make_df, collect_sorted, run_queries, run_sql

MODELS = (
    "similar_titles",
    "cluster_vote_shapes",
    "forecast_audience",
    "predict_scores",
    "classify_status",
    "detect_odd_voting",
)

LAST_COMMON_DAY_SQL = f"""
SELECT mal_id, mal_id % 5 = 0, score, CASE WHEN status IN {STATUSES} THEN status END
FROM {common_sql.last_row_per_day("catalog_snapshots")}
JOIN {common_sql.last_row_per_day("stats_snapshots")} USING (mal_id, snapshot_date)
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY mal_id)
"""

FORECAST_DAYS_SQL = f"""
WITH known AS (
    SELECT mal_id, arg_max(total, snapshot_date) AS last_total, cutoff
    FROM {AUDIENCE_TOTALS}, (SELECT max(snapshot_date) - 7 AS cutoff FROM stats_snapshots)
    WHERE snapshot_date <= cutoff GROUP BY ALL HAVING count(*) >= 7)
SELECT mal_id, snapshot_date, last_total, total
FROM (SELECT *, cutoff + unnest(range(1, 8))::INTEGER AS snapshot_date FROM known)
LEFT JOIN {AUDIENCE_TOTALS} USING (mal_id, snapshot_date)
"""


@pytest.fixture(scope="module", params=["large", "regular", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def results(spark, data_dir):
    futures = run_queries(spark, data_dir, MODELS)
    return lambda name: collect_sorted(futures[name].result())


@pytest.fixture(scope="module")
def shapes(data_dir):
    """Return the IDs of titles with at least 100 votes and their normalized vote profiles."""
    sql = f"SELECT anime_id, {common_sql.pivot_votes()} FROM {common_sql.CURRENT_BUCKETS} GROUP BY ALL"
    votes = {
        row[0]: [max(n or 0, 0) for n in row[1:]]
        for row in collect_sorted(run_sql(sql, data_dir))
    }
    ids = [mal_id for mal_id, counts in votes.items() if sum(counts) >= 100]
    matrix = np.array([votes[mal_id] for mal_id in ids]).reshape(-1, 10)
    return ids, matrix / matrix.sum(axis=1, keepdims=True)


def test_similar_titles_match_exact_nearest_neighbors(results, shapes):
    ids, matrix = shapes
    expected = []
    for mal_id, profile in zip(ids, matrix, strict=True):
        neighbors = sorted(
            zip(np.sqrt(((matrix - profile) ** 2).sum(axis=1)), ids, strict=True)
        )
        nearest = [neighbor for neighbor in neighbors if neighbor[1] != mal_id][:5]
        expected += [
            (mal_id, rank, i, distance) for rank, (distance, i) in enumerate(nearest, 1)
        ]
    assert results("similar_titles") == expected


def test_clusters_converge_and_explain_half_of_variance(results, shapes):
    ids, matrix = shapes
    rows = results("cluster_vote_shapes")
    assert [row[0] for row in rows] == ids
    if not ids:
        return
    clusters, distances = (np.array([row[column] for row in rows]) for column in (2, 3))
    assert set(clusters) == set(range(6))
    centroids = np.array(
        [matrix[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    centroid_distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assert distances == pytest.approx(centroid_distances[np.arange(len(ids)), clusters])
    assert (centroid_distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (distances**2).sum() <= 0.5 * ((matrix - matrix.mean(axis=0)) ** 2).sum()


def test_forecasts_beat_last_value_baseline(results, data_dir):
    rows = results("forecast_audience")
    assert [row[:4] for row in rows] == collect_sorted(
        run_sql(FORECAST_DAYS_SQL, data_dir)
    )
    assert all(0 <= row[4] < float("inf") for row in rows)
    baseline, actual, forecasts = (
        np.array([r[2:] for r in rows if r[3] is not None]).reshape(-1, 3).T
    )
    if len(actual) >= 1_000:
        scale = np.maximum(baseline, 100)
        assert (abs(forecasts - actual) / scale).sum() <= 0.8 * (
            abs(baseline - actual) / scale
        ).sum()


def test_predicted_scores_beat_mean_baseline(results, data_dir):
    rows = results("predict_scores")
    expected = collect_sorted(run_sql(LAST_COMMON_DAY_SQL, data_dir))
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    assert all(1 <= row[3] <= 10 for row in rows)
    labeled_rows = [row[1:] for row in rows if row[2] is not None]
    held_out, scores, predicted = np.array(labeled_rows).reshape(-1, 3).T
    if held_out.sum() >= 40:
        test_mask = held_out == 1
        baseline_error = np.linalg.norm(scores[test_mask] - scores[~test_mask].mean())
        assert (
            np.linalg.norm(scores[test_mask] - predicted[test_mask])
            <= 0.9 * baseline_error
        )


def test_predicted_statuses_beat_majority_class_baseline(results, data_dir):
    rows = results("classify_status")
    expected = collect_sorted(run_sql(LAST_COMMON_DAY_SQL, data_dir))
    assert [row[:3] for row in rows] == [(*row[:2], row[3]) for row in expected]
    assert all(row[3] in STATUSES for row in rows)
    test_pairs = [
        (label, predicted)
        for _, held_out, label, predicted in rows
        if held_out and label
    ]
    if len(test_pairs) >= 50:
        majority_class, _ = Counter(
            row[2] for row in rows if row[2] and not row[1]
        ).most_common(1)[0]
        errors = sum(label != predicted for label, predicted in test_pairs)
        assert 2 * errors <= sum(label != majority_class for label, _ in test_pairs) + 1


def test_suspicious_titles_are_unique_and_ranked_by_suspicion(results):
    rows = results("detect_odd_voting")
    assert len({row[0] for row in rows}) == len(rows)
    suspicion, ranks = np.array([row[-2:] for row in rows]).reshape(-1, 2).T
    assert list(ranks) == [1 + (suspicion > value).sum() for value in suspicion]


@pytest.mark.parametrize("score", [1, 2])
def test_vote_manipulation_ranks_above_organic_growth(spark, score):
    """Synthetic data: title 7 has a spike in low votes and title 8 has a spike in viewers."""
    rng, rows = random.Random(4), []
    for mal_id in range(40):
        total, low_votes, high_votes = 20_000, 400, 4_000
        for day_offset in range(28):
            viewers = 6_000 if (mal_id, day_offset) == (8, 24) else 300
            total += viewers
            low_votes += rng.binomialvariate(viewers, 0.02) + 120 * (
                (mal_id, day_offset) == (7, 24)
            )
            high_votes += rng.binomialvariate(viewers, 0.2)
            day = date(2024, 1, 1) + timedelta(day_offset)
            rows.append(
                (day, mal_id, statistics(total, {score: low_votes, 10: high_votes}))
            )
    stats_df = make_df(spark, schemas.STATS_SNAPSHOTS, make_stats_documents(*rows))
    catalog_df = make_df(
        spark, schemas.CATALOG_SNAPSHOTS, make_catalog_records((day, 7, "Target"))
    )
    first, second = (
        manipulation.detect_suspicious_voting(stats_df, catalog_df)
        .orderBy("rank")
        .take(2)
    )
    assert (first.title, first.score, first.snapshot_date) == (
        "Target",
        score,
        date(2024, 1, 25),
    )
    assert first.suspicion > 5 * second.suspicion


def test_forecast_ignores_data_after_cutoff(spark, regular_dir):
    stats_df = load(spark, regular_dir, "stats_snapshots")
    cutoff = date(2024, 2, 1)
    history_df = stats_df.where(col("snapshot_date") <= cutoff)
    expected = collect_sorted(forecast.forecast(history_df, cutoff))
    assert collect_sorted(forecast.forecast(stats_df, cutoff)) == expected


@pytest.mark.parametrize(
    ("train", "predict", "target"),
    [
        (title_models.train_score_model, title_models.predict_score, "score"),
        (title_models.train_status_model, title_models.predict_status, "status"),
    ],
)
def test_saved_model_predicts_unlabeled_data_without_holdout_leakage(
    spark, regular_dir, folder, train, predict, target
):
    snapshots = (
        load(spark, regular_dir, f"{name}_snapshots") for name in ("catalog", "stats")
    )
    examples_df = spark.createDataFrame(
        title_models.build_title_examples(*snapshots).toArrow()
    )
    masked_df = examples_df.withColumn(target, when(~col("held_out"), col(target)))
    train(masked_df).save(f"{folder}/model")
    unlabeled_df = examples_df.withColumn(
        target, lit(None).cast(examples_df.schema[target].dataType)
    )
    predictions_df = predict(PipelineModel.load(f"{folder}/model"), unlabeled_df)
    expected = dict(
        collect_sorted(predict(train(examples_df), examples_df), "mal_id", "predicted")
    )
    assert dict(collect_sorted(predictions_df, "mal_id", "predicted")) == pytest.approx(
        expected
    )


def test_no_empty_clusters_when_one_profile_dominates(spark, folder):
    rare_vectors = [[0.1 + 0.001 * k, 0.1 - 0.001 * k, *[0.1] * 8] for k in range(1, 6)]
    vectors = [[0.1] * 10] * 500 + rare_vectors + [[1.0, *[0.0] * 9]]
    rows = [(mal_id, 100, vector) for mal_id, vector in enumerate(vectors)]
    profiles_df = make_df(
        spark, "anime_id bigint, votes bigint, profile array<double>", rows
    )
    clustered_df = profiles.cluster_profiles(profiles_df, f"{folder}/summary")
    sizes = Counter(cluster for (cluster,) in collect_sorted(clustered_df, "cluster"))
    assert sorted(sizes) == list(range(6))
    assert (
        dict(
            collect_sorted(spark.read.parquet(f"{folder}/summary"), "cluster", "titles")
        )
        == sizes
    )
