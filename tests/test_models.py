"""Tests for the ML models, evaluated on held-out labels."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from botsieve.learning.clusters import cluster_addresses
from botsieve.learning.labels import split_labels
from botsieve.learning.limits import compute_hourly_event_limits
from botsieve.learning.profiles import build_address_profiles
from botsieve.learning.scoring import AddressModel, score_addresses, train_address_model
from botsieve.plans import models
from botsieve.plans.sql_parts import (
    CLOSED_WINDOWS_CTE,
    EVENTS_CTE,
    TOPIC_MESSAGES_CTE,
    VERDICTS_CTE,
)
from botsieve.sources.tables import read_events, read_table
from botsieve.workspace import materialize
from tests.support import assert_matches_sql, make_event, make_df, rows


def area_under_roc(scored):
    is_bot = scored.is_bot.astype(bool)
    num_bots = is_bot.sum()
    num_humans = (~is_bot).sum()
    return (scored.bot_score.rank()[is_bot].sum() - num_bots * (num_bots + 1) / 2) / (
        num_bots * num_humans
    )


def with_test_labels(df, data_dir):
    labels = (
        pd.read_parquet(f"{data_dir}/ip_labels.parquet")
        .dropna()
        .query("review_round > 3")
    )
    return df.toArrow().to_pandas().merge(labels, on="ip")


@pytest.fixture(scope="module")
def profiles(spark, sample_data):
    return materialize(build_address_profiles(read_events(spark, sample_data)))


@pytest.fixture(scope="module")
def labels(spark, sample_data):
    return split_labels(read_table(spark, sample_data, "ip_labels"))


def test_classifier_scores_every_address(spark, any_data):
    scored = models.learn_bot_classifier(spark, any_data)
    expected_sql = f"""
        WITH {EVENTS_CTE}
        SELECT ip, count(*) AS event_count,
               CASE WHEN is_bot IS NULL THEN 'unlabelled' WHEN review_round <= 3 THEN 'train'
                    ELSE 'test' END AS label_use
        FROM usable LEFT JOIN ip_labels USING (ip) GROUP BY ALL"""
    assert_matches_sql(
        scored.drop("bot_score", "predicted_bot"), any_data, expected_sql
    )
    for score, predicted in rows(scored, "bot_score", "predicted_bot"):
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


def test_address_model_auc_on_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = models.learn_bot_classifier(spark, data_dir)
    assert area_under_roc(with_test_labels(scored, data_dir)) > 0.9


def test_saved_model_round_trips_and_reports_metrics(spark, tmp_path, profiles, labels):
    model = train_address_model(profiles, labels, str(tmp_path))
    loaded = AddressModel.load(f"{tmp_path}/model")
    assert rows(loaded.score(profiles)) == rows(model.score(profiles))

    scored = score_addresses(model, profiles, labels)
    test_set = scored.where("label_use = 'test'").toArrow().to_pandas()
    metrics = spark.read.json(f"{tmp_path}/quality").first()
    assert metrics.area_under_roc == pytest.approx(area_under_roc(test_set), abs=1e-3)
    assert metrics.precision_rate == pytest.approx(
        test_set[test_set.predicted_bot].is_bot.mean()
    )
    assert metrics.recall_rate == pytest.approx(
        test_set[test_set.is_bot].predicted_bot.mean()
    )


def test_held_out_labels_do_not_leak_into_training(profiles, labels):
    flipped = labels.withColumn("is_bot", F.expr("is_bot != (label_use = 'test')"))
    before, after = (
        dict(
            rows(
                AddressModel.train(profiles, labels_df).score(profiles),
                "ip",
                "bot_score",
            )
        )
        for labels_df in (labels, flipped)
    )
    assert after == pytest.approx(before, abs=1e-9)


@pytest.mark.parametrize(
    "kept, low, high", [("is_bot", 0.5, 1), ("NOT is_bot", 0, 0.5), ("false", 0.5, 0.5)]
)
def test_training_handles_missing_classes(profiles, labels, kept, low, high):
    scores = rows(
        AddressModel.train(profiles, labels.where(kept)).score(profiles), "bot_score"
    )
    assert all(low <= score <= high for (score,) in scores)


def test_every_closed_window_is_scored_from_its_counts(spark, any_data):
    scored = models.stream_model_scores(spark, any_data)
    expected_sql = f"""WITH {TOPIC_MESSAGES_CTE}, {CLOSED_WINDOWS_CTE}
        SELECT ip, window_start, event_count, click_count, category_count FROM closed"""
    assert_matches_sql(scored.drop("bot_score"), any_data, expected_sql)
    scores = set(
        rows(scored, "event_count", "click_count", "category_count", "bot_score")
    )
    assert len({row[:3] for row in scores}) == len(scores)
    assert all(0 <= row[3] <= 1 for row in scores)


def test_window_model_auc_on_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = models.stream_model_scores(spark, data_dir)
    assert area_under_roc(with_test_labels(scored, data_dir)) > 0.65


def test_clustering_converges_with_low_inertia(spark, any_data):
    clustered = models.cluster_ip_behaviour(spark, any_data)
    expected_sql = f"""
        WITH {VERDICTS_CTE}
        SELECT ip, sum(event_count)::BIGINT AS event_count, sum(click_count)::BIGINT AS click_count,
               len(list_distinct(flatten(list(categories)))) AS category_count,
               max(event_count) AS peak_events
        FROM verdicts GROUP BY ip"""
    assert_matches_sql(clustered.drop("cluster_id"), any_data, expected_sql)

    pdf = clustered.toArrow().to_pandas()
    if pdf.empty:
        return
    ratios = pdf[["click_count", "category_count"]].div(pdf.event_count, axis=0)
    features = np.log(pdf[["event_count", "peak_events"]]).join(ratios)
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(pdf.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(pdf)), centroids.index.get_indexer(pdf.cluster_id)
    ]
    assert set(pdf.cluster_id) <= set(range(6))
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert assigned_distances.sum() <= 0.45 * (points.to_numpy() ** 2).sum()


@pytest.mark.parametrize(
    "kinds", [["view"], ["view", "view"], ["view", "click", "view", "click"]]
)
def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark, kinds):
    data = [
        make_event(0, 0, str(ip), event_type) for ip, event_type in enumerate(kinds)
    ]
    events = make_df(spark, "ad_events", data)
    pairs = set(
        rows(
            cluster_addresses(build_address_profiles(events)),
            "click_count",
            "cluster_id",
        )
    )
    assert len(pairs) == len({cluster for _, cluster in pairs}) == len(set(kinds))


@pytest.mark.parametrize("ordinary, limit", [(9, 4), (10, 1)])
def test_event_count_exactly_three_stddevs_above_mean_is_not_an_outlier(
    spark, ordinary, limit
):
    events = [make_event(0, 0, str(ip)) for ip in range(ordinary)] + [
        make_event(0, 0, "busy")
    ] * 4
    assert (
        compute_hourly_event_limits(make_df(spark, "ad_events", events))
        .first()
        .event_limit
        == limit
    )
