"""Tests for the sentiment jobs on the standard dataset, evaluated on held-out reviews."""

from __future__ import annotations

import numpy as np
import pytest

from reviewmill import jobs
from reviewmill.models.store import BASELINES, ModelStore
from reviewmill.plans import profiling_sql, sentiment_sql, warehouse_sql
from reviewmill.plans.sentiment import build_word_experiment
from reviewmill.sources.stored import StoredTable
from reviewmill.text.reviews import polar_reviews
from tests.support import (
    assert_same_rows,
    to_dense_matrix,
    is_held_out,
    mean_class_recall,
    query,
    collect_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def holdout(data_dir) -> list[tuple[str, int]]:
    rows = query(data_dir, profiling_sql.POLAR_REVIEWS)
    return get_review_labels([row for row in rows if is_held_out(row["review_id"])])


def get_review_labels(rows: list[dict]) -> list[tuple[str, int]]:
    return sorted((row["review_id"], row["label"]) for row in rows)


def query_column_by_review_id(data_dir: str, sql: str, column: str) -> dict:
    return {row["review_id"]: row[column] for row in query(data_dir, sql)}


@pytest.mark.parametrize(
    ("kind", "recall"),
    [
        ("logistic", 0.78),
        ("linear_svm", 0.78),
        ("decision_tree", 0.7),
        ("random_forest", 0.65),
    ],
)
def test_binary_classifiers_meet_min_recall(
    spark, data_dir, output_dir, holdout, kind, recall
):
    predictions = collect_rows(
        getattr(jobs, f"sentiment_{kind}")(spark, data_dir, output_dir)
    )
    assert get_review_labels(predictions) == holdout
    assert mean_class_recall(predictions) >= recall
    assert ModelStore(spark, output_dir).versions(f"sentiment_{kind}") == [1]


def test_knn_neighbours_and_votes_match_brute_force(
    spark, data_dir, output_dir, holdout
):
    predictions = collect_rows(
        jobs.sentiment_nearest_neighbours(spark, data_dir, output_dir)
    )
    assert get_review_labels(predictions) == holdout
    assert ModelStore(spark, output_dir).versions("sentiment_nearest_neighbours") == [1]

    experiment = build_word_experiment(polar_reviews(spark, data_dir))
    training = collect_rows(experiment.training.rows)
    test = collect_rows(experiment.test)
    index_by_id = {
        row["review_id"]: i for rows in (training, test) for i, row in enumerate(rows)
    }
    similarities = (
        to_dense_matrix(test, experiment.encoder.width)
        @ to_dense_matrix(training, experiment.encoder.width).T
    )
    for row in predictions:
        scores, neighbours = similarities[index_by_id[row["review_id"]]], [
            index_by_id[key] for key in row["neighbours"]
        ]
        assert len(set(neighbours)) == 5
        assert np.allclose(
            scores[neighbours], np.sort(scores)[:-6:-1], rtol=0, atol=1e-12
        )
        votes = sum(training[i]["label"] for i in neighbours)
        assert (row["probability"], row["predicted"]) == (votes / 5, votes > 2)


def test_three_class_model_predicts_most_probable_class(spark, data_dir):
    predictions = collect_rows(jobs.sentiment_three_class(spark, data_dir))
    probabilities = np.array([row["probabilities"] for row in predictions])
    assert np.allclose(probabilities.sum(axis=1), 1)
    assert probabilities.argmax(axis=1).tolist() == [
        row["predicted"] for row in predictions
    ]
    assert mean_class_recall(predictions) >= 0.5


@pytest.mark.parametrize(
    ("job", "column", "members", "bayes_at"),
    [
        (jobs.sentiment_voting_ensemble, "member_supports", 7, 3),
        (jobs.sentiment_stacking_ensemble, "member_outputs", 4, 1),
    ],
)
def test_ensemble_recall_and_outputs(
    spark, data_dir, holdout, job, column, members, bayes_at
):
    predictions = collect_rows(job(spark, data_dir))
    assert get_review_labels(predictions) == holdout
    assert mean_class_recall(predictions) >= 0.77
    bayes = query_column_by_review_id(
        data_dir, sentiment_sql.SENTIMENT_NAIVE_BAYES, "probability"
    )
    centroid = query_column_by_review_id(
        data_dir, sentiment_sql.SENTIMENT_NEAREST_CENTROID, "predicted"
    )
    for row in predictions:
        expected = [bayes[row["review_id"]], centroid[row["review_id"]]]
        assert len(row[column]) == members
        assert row[column][bayes_at : bayes_at + 2] == pytest.approx(expected)


def test_voting_ensemble_can_include_neural_networks(spark, tiny_dir, output_dir):
    predictions = jobs.sentiment_voting_ensemble(
        spark, tiny_dir, output_dir, with_networks=True
    ).collect()
    assert predictions and all(
        row.support_0 + row.support_1 == pytest.approx(9) for row in predictions
    )
    store = ModelStore(spark, output_dir)
    members = store.describe("sentiment_voting")["members"]
    assert list(members)[-2:] == ["voting_lstm", "voting_cnn"]

    jobs.sentiment_voting_ensemble(spark, tiny_dir, output_dir)
    assert all(store.versions(name) == [1] for name in members)


@pytest.mark.parametrize("name", ["sentiment_lstm", "sentiment_cnn"])
def test_networks_stop_early_and_keep_best_epoch(spark, data_dir, output_dir, name):
    predictions = collect_rows(getattr(jobs, name)(spark, data_dir, output_dir))
    split = query(data_dir, profiling_sql.STRATIFIED_THREE_WAY_SPLIT)
    assert get_review_labels(predictions) == get_review_labels(
        [row for row in split if row["split_name"] == "test"]
    )
    assert mean_class_recall(predictions) >= 0.8
    losses = ModelStore(spark, output_dir).load(name).classifier.history
    assert len(losses) == min(15, np.argmin(losses) + 6)


def test_lstm_supports_neutral_label(spark, tiny_dir):
    predictions = jobs.sentiment_lstm(spark, tiny_dir, with_neutral=True).collect()
    assert {row.label for row in predictions} == {0, 1, 2}
    assert np.allclose(
        np.array([row.probabilities for row in predictions]) @ np.ones(3), 1
    )


def test_voting_ensemble_handles_empty_input(spark, tmp_path):
    assert jobs.sentiment_voting_ensemble(spark, write_tables(tmp_path)).collect() == []


def test_cleaning_variants_differ_only_in_vocabulary(spark, data_dir, holdout):
    results = {
        row.variant: row
        for row in jobs.cleaning_variant_comparison(spark, data_dir).collect()
    }
    assert (
        results["no_stop_words"].features
        < results["plain"].features
        < results["with_emoji"].features
    )
    assert len({row.train_rows for row in results.values()}) == 1
    assert all(
        row.test_rows == len(holdout) and row.accuracy >= 0.8
        for row in results.values()
    )


def test_saved_baselines_score_mart_without_duplicates(spark, data_dir, output_dir):
    results = jobs.train_sentiment_baselines(spark, data_dir, output_dir).collect()
    sample = query(data_dir, warehouse_sql.MART_SENTIMENT_SAMPLE)
    test_count = sum(is_held_out(row["review_key"]) for row in sample)
    assert {(row.model, row.train_rows, row.test_rows) for row in results} == {
        (kind, len(sample) - test_count, test_count) for kind in BASELINES
    }
    assert min(row.accuracy for row in results) >= 0.7
    report = StoredTable(
        spark, f"{output_dir}/reports/sentiment_baselines/class_report"
    )
    assert report.read().count() == 35

    jobs.persist_sentiment_predictions(spark, data_dir, output_dir, first_month=12)
    predictions_df = jobs.persist_sentiment_predictions(spark, data_dir, output_dir)
    assert ModelStore(spark, output_dir).versions("baseline_logistic") == [1]
    mart_rows = query(data_dir, warehouse_sql.MART_YEAR_REVIEWS)
    eligible_rows = [
        r
        for r in mart_rows
        if r["review"] is not None
        and r["created_date"]
        and r["created_date"].month >= 9
    ]
    assert_same_rows(
        predictions_df.drop("sentiment"),
        [{c: r[c] for c in ("review_id", "review")} for r in eligible_rows],
    )

    sentiments = {(row.review, row.sentiment) for row in predictions_df.collect()}
    sentiment_by_text = dict(sentiments)
    assert len(sentiment_by_text) == len(sentiments)
    polar_rows = [row for row in eligible_rows if row["rating"] not in (None, 3)]
    assert (
        np.mean(
            [
                sentiment_by_text[row["review"]] == str(int(row["rating"] > 3))
                for row in polar_rows
            ]
        )
        >= 0.8
    )
