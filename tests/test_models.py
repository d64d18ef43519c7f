"""Model tests: accuracy on held-out days, exact results where available, and edge cases."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from emberlake.definitions import get_definition
from emberlake.incidents import KEY
from emberlake.models import queries
from emberlake.models.durations import estimate_durations
from emberlake.models.features import LONG_TAILED_MEASURES, MEASURES
from emberlake.models.forecast import backtest_last_week
from emberlake.models.telemetry import cluster_signatures, score_outliers
from emberlake.models.topics import discover_topics
from emberlake.models.triage import suggest_category, suggest_severity, suggest_team
from tests.support import (
    at,
    make_incident,
    make_open_incident,
    records,
    rows,
    run_sql,
    silver,
)

PER_INCIDENT_QUERIES = [
    queries.severity_classifier,
    queries.category_from_description,
    queries.resolver_team_routing,
    queries.resolution_time_model,
]


def valid_incidents(data_dir: str) -> list[dict]:
    silver_rows = run_sql(get_definition("silver_incidents"), data_dir).to_pylist()
    return sorted(silver_rows, key=lambda row: row[KEY])


def load_standardized_features(data_dir: str) -> tuple[list[str], np.ndarray]:
    complete_rows = [
        row
        for row in valid_incidents(data_dir)
        if all(row[name] is not None and math.isfinite(row[name]) for name in MEASURES)
    ]
    points = np.array(
        [[row[name] for name in MEASURES] for row in complete_rows], float
    )
    points[:, : len(LONG_TAILED_MEASURES)] = np.log1p(
        points[:, : len(LONG_TAILED_MEASURES)]
    )
    stddev = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf)
    return [row[KEY] for row in complete_rows], (points - points.mean(axis=0)) / stddev


@pytest.mark.parametrize(
    ("query", "margin"), list(zip(PER_INCIDENT_QUERIES, (0.25, 0.3, 0.2)))
)
def test_classifier_beats_majority_class_baseline_on_held_out_days(
    spark, sample, query, margin
):
    labelled = [row for row in rows(query(spark, sample)) if row[2] is not None]
    train_counts = Counter(label for _, split, label, _ in labelled if split == "train")
    test_pairs = [
        (label, predicted) for _, split, label, predicted in labelled if split == "test"
    ]
    baseline = np.mean(
        [label == train_counts.most_common(1)[0][0] for label, _ in test_pairs]
    )
    assert (
        np.mean([label == predicted for label, predicted in test_pairs])
        >= baseline + margin
    )


def test_duration_model_beats_median_baseline_on_held_out_days(spark, sample):
    results = rows(queries.resolution_time_model(spark, sample))
    labelled = [row for row in results if row[2] is not None]
    median = np.median(
        [minutes for _, split, minutes, _ in labelled if split == "train"]
    )
    actual, predicted = np.log1p([row[2:] for row in labelled if row[1] == "test"]).T
    assert (
        np.abs(actual - predicted).mean()
        <= 0.8 * np.abs(actual - np.log1p(median)).mean()
    )


@pytest.mark.parametrize("query", PER_INCIDENT_QUERIES)
def test_every_edge_case_incident_gets_a_split_and_prediction(spark, awkward, query):
    valid_rows = valid_incidents(awkward)
    days = sorted({row["created_date"] for row in valid_rows})
    test_days = days[-math.ceil(len(days) / 5) :]
    results = rows(query(spark, awkward))
    assert [row[:2] for row in results] == [
        (row[KEY], "test" if row["created_date"] in test_days else "train")
        for row in valid_rows
    ]
    train_labels = {
        label
        for _, split, label, _ in results
        if split == "train" and label is not None
    }
    for *_, predicted in results:
        assert (
            0 <= predicted < math.inf
            if isinstance(predicted, float)
            else predicted in train_labels
        )


@pytest.mark.parametrize(
    ("model", "taught"),
    [
        (suggest_severity, "SEV2"),
        (suggest_category, "data"),
        (suggest_team, "ledger"),
        (estimate_durations, pytest.approx(30)),
    ],
)
def test_held_out_rows_are_excluded_from_training(spark, model, taught):
    test_labels = {
        "severity": "SEV1",
        "category": "security",
        "resolver_team": "guards",
    }
    held_out = make_incident(
        2, created_at=at(days=1), resolved_at=at(days=2), **test_labels
    )
    assert [
        row[3] for row in rows(model(silver(spark, make_incident(1), held_out)))
    ] == [taught, taught]
    assert [row[3] for row in rows(model(silver(spark, held_out)))] == [None]


@pytest.mark.parametrize(
    ("model", "label", "values"),
    [
        (suggest_severity, "severity", ("SEV1", "SEV2")),
        (suggest_category, "category", ("data", "security")),
        (suggest_team, "resolver_team", ("ledger", "guards")),
        (estimate_durations, "resolved_at", (at(days=5), at(days=50))),
    ],
)
def test_fitted_model_ignores_held_out_labels_and_row_order(
    spark, model, label, values
):
    def make_history(flip_test_labels: bool) -> list[dict]:
        history = []
        for n in range(60):
            day, class_id = min(n // 8, 4), n % 2
            features = {
                "service": f"s{class_id}",
                "description": f"w{class_id}",
                "error_rate": 50.0 * class_id,
            }
            target = {
                label: values[
                    1 - class_id if flip_test_labels and day == 4 else class_id
                ]
            }
            history.append(
                make_incident(n, created_at=at(days=day), **features, **target)
            )
        return history

    baseline = [row[3] for row in rows(model(silver(spark, *make_history(False))))]
    perturbed = [
        row[3]
        for row in rows(model(silver(spark, *make_history(True)[::-1]).repartition(3)))
    ]
    assert len(set(baseline)) == 2
    assert perturbed == pytest.approx(baseline)


def test_team_routing_supports_high_cardinality_labels(spark):
    assigned_incidents = [
        make_open_incident(
            2000 * day + n,
            created_at=at(days=day),
            service=f"s{n}",
            resolver_team=f"t{n}",
        )
        for day in range(2)
        for n in range(1001)
    ]
    results = rows(suggest_team(silver(spark, *assigned_incidents)))
    assert [predicted for *_, predicted in results] == [
        team for _, _, team, _ in results
    ]


def test_frequent_and_unique_descriptions_both_get_a_topic(spark):
    texts = (
        ["Quorum collapsed"] * 40
        + [f"word{n} s3 503" for n in range(50)]
        + ["singular"]
    )
    incidents = [
        make_incident(100 + n, description=text) for n, text in enumerate(texts)
    ]
    results = rows(
        discover_topics(silver(spark, *incidents), topics=3),
        KEY,
        "topic_no",
        "topic_words",
    )
    assert None not in {topic for _, topic, _ in results}
    assert results[0][2].startswith("collapsed quorum")


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    counts = Counter(
        (row["service"], row["created_date"]) for row in valid_incidents(sample)
    )
    results = rows(queries.incident_volume_forecast(spark, sample))
    assert set(Counter(row[0] for row in results).values()) == {7}
    assert all(actual == counts[service, day] for service, day, actual, _ in results)
    naive_sse = sum(
        (n - counts[service, day - timedelta(7)]) ** 2 for service, day, n, _ in results
    )
    assert sum((actual - forecast) ** 2 for *_, actual, forecast in results) < naive_sse


def test_forecast_excludes_held_out_week_from_training(spark):
    steady = [make_open_incident(day, created_at=at(days=day)) for day in range(28)]
    surge = [make_open_incident(100 + n, created_at=at(days=27)) for n in range(50)]
    new_service_incident = make_open_incident(
        999, service="new", created_at=at(days=25)
    )
    results = rows(
        backtest_last_week(silver(spark, *steady, *surge, new_service_incident))
    )
    assert [row[2] for row in results] == [1] * 6 + [51]
    assert [row[3] for row in results] == pytest.approx([1] * 7)


def test_outlier_scores_are_squared_mahalanobis_distances(spark, folder):
    expected_ids, points = load_standardized_features(folder)
    precision = np.linalg.pinv(points.T @ points / len(points), rcond=1e-9)
    expected = ((points @ precision) * points).sum(axis=1)
    actual_ids, scores, flags = zip(
        *rows(queries.telemetry_outliers(spark, folder)), strict=True
    )
    assert list(actual_ids) == expected_ids
    assert scores == pytest.approx(expected, rel=1e-9)
    assert list(flags) == list(expected > 22.458)


def test_telemetry_forms_six_compact_clusters(spark, folder):
    expected_ids, points = load_standardized_features(folder)
    actual_ids, cluster_ids, distances = zip(
        *rows(queries.telemetry_clusters(spark, folder))
    )
    cluster_ids = np.array(cluster_ids)
    assert list(actual_ids) == expected_ids
    assert set(cluster_ids) == set(range(6))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        sq_distances[np.arange(len(points)), cluster_ids], abs=1e-9
    )
    assert (sq_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert sum(distances) <= (points**2).sum() / 2


def test_two_distinct_points_yield_two_clusters_and_rank_one_covariance(spark):
    silver_df = silver(
        spark,
        *[make_incident(n, affected_users=n % 2, error_rate=n % 2) for n in range(8)],
    )
    clusters = rows(cluster_signatures(silver_df), "cluster_no", "squared_distance")
    assert clusters == [
        (cluster_id, pytest.approx(0)) for cluster_id in [0] * 4 + [1] * 4
    ]
    assert rows(score_outliers(silver_df).agg(F.avg("outlier_score"))) == [
        (pytest.approx(1),)
    ]


def test_unsupervised_topics_align_with_categories(spark, sample):
    results = records(queries.description_topics(spark, sample))
    assert sorted(row[KEY] for row in results) == [
        row[KEY] for row in valid_incidents(sample)
    ]
    categories_by_topic = defaultdict(Counter)
    for row in results:
        categories_by_topic[row["topic_no"], row["topic_words"]][row["category"]] += 1
    purity = sum(max(counts.values()) for counts in categories_by_topic.values()) / len(
        results
    )
    baseline = max(Counter(row["category"] for row in results).values()) / len(results)
    assert len(categories_by_topic) > 7
    assert purity >= baseline + 0.25


def test_description_without_words_has_no_topic(spark, awkward):
    topics = dict(rows(queries.description_topics(spark, awkward), KEY, "topic_no"))
    valid_rows = valid_incidents(awkward)
    assert len(topics) == len(valid_rows)
    assert {
        topics[row[KEY]] for row in valid_rows if row["description"] in (None, "?!")
    } == {None}


def test_topic_training_partitions_scale_with_word_count(spark, monkeypatch):
    partition_sizes, original_fit = [], KMeans.fit

    def spy_fit(estimator, vectors_df):
        partition_sizes.extend(
            size for _, size in rows(vectors_df.groupBy(F.spark_partition_id()).count())
        )
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    monkeypatch.setattr("emberlake.models.topics.TASK_WORDS", 300)
    incidents_df = spark.range(200 * spark.sparkContext.defaultParallelism).select(
        F.col("id").alias(KEY),
        F.lit("data").alias("category"),
        F.format_string("disk w%d", F.col("id") % 5).alias("description"),
    )
    assert (
        discover_topics(incidents_df, topics=2).dropna().count() == incidents_df.count()
    )
    assert sum(partition_sizes) == incidents_df.count()
    assert max(partition_sizes) <= 100
