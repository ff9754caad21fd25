"""Tests for features and classifiers on a small synthetic corpus against dense NumPy references."""

from __future__ import annotations

import random
from itertools import count, product, starmap

import numpy as np
import pytest
from pyspark.sql.functions import array, col, md5

from reviewmill.models import linear, passes
from reviewmill.models.base import softmax
from reviewmill.models.evaluation import class_report, confusion_counts
from reviewmill.models.matrices import Matrix, StoredMatrix
from reviewmill.models.store import BASELINES, ModelStore
from reviewmill.models.trees import THRESHOLDS
from reviewmill.plans.sentiment import build_word_experiment
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    to_dense_matrix,
    is_held_out,
    mean_class_recall,
    collect_rows,
    session_settings,
    collect_matrix,
)

CLASS_KEYWORDS = [
    ["jelek", "lambat", "rusak"],
    ["bagus", "cepat", "murah"],
    ["biasa", "cukup", "lumayan"],
]
FILLER_WORDS = [first + second for first in "abcdef" for second in "uvwxyz"]


def create_corpus_df(spark, n_classes: int):
    rng, rows = random.Random(0), []
    for review_id in range(600):
        label = rng.randrange(n_classes)
        word_pool = CLASS_KEYWORDS[label] * 12 + sum(CLASS_KEYWORDS, FILLER_WORDS)
        words = rng.choices(word_pool, k=rng.choice([0, 1, 4, 6, 6, 9, 9, 60]))
        rows.append(
            (
                str(review_id),
                " ".join(words + ["unseen"] * is_held_out(review_id)),
                label,
            )
        )
    return spark.createDataFrame(
        rows, "review_id string, review_text string, label int"
    )


@pytest.fixture(scope="module", params=[2, 3], ids=["two classes", "three classes"])
def experiment(spark, request):
    return build_word_experiment(
        create_corpus_df(spark, request.param), classes=request.param
    )


def test_tfidf_is_fitted_on_training_rows_only(spark, experiment):
    words_by_id = {
        r.review_id: r.review_text.split()
        for r in create_corpus_df(spark, experiment.training.classes).collect()
    }
    train_docs = [words for key, words in words_by_id.items() if not is_held_out(key)]
    terms = [
        row.term for row in experiment.encoder.vocabulary.orderBy("term_id").collect()
    ]
    assert sorted(terms) == sorted(set(sum(train_docs, [])))

    idf = 1 + np.log(
        [
            (1 + len(train_docs)) / (1 + sum(t in words for words in train_docs))
            for t in terms
        ]
    )
    rows = collect_rows(experiment.test)
    tfidf = (
        np.array(
            [
                [words_by_id[row["review_id"]].count(term) for term in terms]
                for row in rows
            ]
        )
        * idf
    )
    expected = tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1e-9)
    assert np.allclose(to_dense_matrix(rows, len(terms)), expected, atol=1e-12)


@pytest.mark.parametrize("kind", ["logistic", "naive_bayes", "nearest_centroid"])
def test_model_with_stored_weights_matches_in_memory_model(
    spark, monkeypatch, output_dir, kind
):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 2)
    monkeypatch.setattr("reviewmill.models.matrices._SCORED_ROWS", 3)
    binary_experiment = build_word_experiment(create_corpus_df(spark, 2))
    expected = collect_rows(binary_experiment.score(binary_experiment.fit(kind)))
    store = ModelStore(spark, output_dir)
    test_df = create_corpus_df(spark, 2).filter(md5("review_id") < "4")
    with session_settings(spark, NO_BROADCAST_CONF):
        model = store.load("large", store.save("large", binary_experiment.fit(kind)))
        assert isinstance(model.classifier.weights, StoredMatrix)
        scored_df = model.score(test_df, "review_id", "review_text")
        assert_same_rows(scored_df.drop("review_text"), expected)


def test_tree_can_split_on_feature_uninformative_at_root(spark):
    fillers = ["".join(letters) for letters in product("abcdefghijkl", repeat=3)]
    examples = [
        (f"{('jelek', 'bagus')[i % 2]} {word}", i % 2) for i, word in enumerate(fillers)
    ]
    # 'tidak' ("not") negates both sentiment words, so alone it is the least informative feature.
    examples[:40] = [(f"tidak {text}", 1 - label) for text, label in examples[:40]]
    train_ids = (str(review_id) for review_id in count() if not is_held_out(review_id))
    rows = [(review_id, *example) for review_id, example in zip(train_ids, examples)]
    schema = "review_id string, review_text string, label int"
    experiment = build_word_experiment(spark.createDataFrame(rows, schema))
    tree = BASELINES["decision_tree"].fit(experiment.training, depth=2)
    negation_term_id = (
        experiment.encoder.vocabulary.filter("term = 'tidak'").first().term_id
    )
    assert experiment.encoder.size > 1_700 and negation_term_id in tree.nodes.feature
    assert (
        tree.score(experiment.training.rows).filter("predicted != label").count() == 0
    )


def test_root_split_has_lowest_gini_impurity(experiment):
    rows = collect_rows(experiment.training.rows)
    features = to_dense_matrix(rows, experiment.encoder.width)
    labels = np.array([r["label"] for r in rows])

    def compute_impurity(feature: int, threshold_index: int) -> float:
        above_threshold = features[:, feature] > THRESHOLDS[threshold_index]
        child_counts = [
            np.bincount(labels[mask])
            for mask in (above_threshold, ~above_threshold)
            if mask.any()
        ]
        return sum(
            counts.sum() - counts @ counts / counts.sum() for counts in child_counts
        )

    nodes = BASELINES["decision_tree"].fit(experiment.training, depth=1).nodes
    splits = product(range(features.shape[1]), range(len(THRESHOLDS)))
    assert compute_impurity(nodes.feature[0], nodes.cut[0]) == pytest.approx(
        min(starmap(compute_impurity, splits))
    )


@pytest.mark.parametrize("kind", ["logistic", "linear_svm"])
def test_linear_models_converge_to_objective_minimum(experiment, kind):
    rows = collect_rows(experiment.training.rows)
    n_classes = experiment.training.classes
    features = np.column_stack(
        [to_dense_matrix(rows, experiment.encoder.width), np.ones(len(rows))]
    )
    one_hot_labels = np.eye(n_classes)[[row["label"] for row in rows]]
    model = experiment.fit(kind).classifier
    weights = np.vstack(
        [collect_matrix(model.weights)[: experiment.encoder.width], model.intercepts]
    )
    if kind == "logistic":
        score_gradients = softmax(features @ weights) - one_hot_labels
    else:
        signs = (2 * one_hot_labels - 1)[:, -weights.shape[1] :]
        score_gradients = -2 * signs * np.maximum(0, 1 - signs * (features @ weights))
    gradient = features.T @ score_gradients
    gradient[:-1] += weights[:-1]
    assert np.abs(gradient[:, -1:] if n_classes == 2 else gradient).max() < 0.1


@pytest.mark.parametrize("kind", BASELINES)
def test_model_learns_and_predictions_match_after_reload(
    spark, experiment, output_dir, kind
):
    model = experiment.fit(kind)
    predictions = collect_rows(experiment.score(model))
    assert mean_class_recall(predictions) > 0.7

    ModelStore(spark, output_dir).save("model", model)
    test_df = create_corpus_df(spark, experiment.training.classes).filter(
        md5("review_id") < "4"
    )
    rescored_df = (
        ModelStore(spark, output_dir)
        .load("model")
        .score(test_df, "review_id", "review_text")
    )
    assert_same_rows(rescored_df.drop("review_text"), predictions)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "blocks"]
)
def test_knn_returns_top_five_even_for_duplicate_and_empty_texts(
    spark, experiment, settings
):
    train_rows = collect_rows(experiment.training.rows)
    test_rows = collect_rows(experiment.test)
    index_by_id = {row["review_id"]: i for i, row in enumerate(train_rows)}
    width = experiment.encoder.width
    similarities = dict(
        zip(
            (r["review_id"] for r in test_rows),
            to_dense_matrix(test_rows, width) @ to_dense_matrix(train_rows, width).T,
        )
    )
    with session_settings(spark, settings):
        predictions = experiment.score(experiment.fit("nearest_neighbours")).collect()
    assert len(predictions) == len(test_rows)
    for row in predictions:
        assert len(set(row.neighbours)) == 5
        neighbour_similarities = similarities[row.review_id][
            [index_by_id[key] for key in row.neighbours]
        ]
        assert np.allclose(
            neighbour_similarities,
            np.sort(similarities[row.review_id])[:-6:-1],
            rtol=0,
            atol=1e-12,
        )


def test_leaf_probability_equals_mean_training_label(spark):
    experiment = build_word_experiment(create_corpus_df(spark, 2))
    tree = BASELINES["decision_tree"].fit(experiment.training, depth=3)
    leaves = (
        tree.score(experiment.training.rows)
        .groupBy("probability")
        .avg("label")
        .collect()
    )
    assert len(leaves) > 2 and all(
        probability == pytest.approx(mean) for probability, mean in leaves
    )


def test_each_save_creates_new_model_version(spark, output_dir):
    experiment = build_word_experiment(create_corpus_df(spark, 2))
    store = ModelStore(spark, output_dir)
    versions = [
        store.save("m", experiment.fit(kind))
        for kind in ("naive_bayes", "nearest_centroid")
    ]
    assert versions == store.versions("m") == [1, 2]
    assert isinstance(store.load("m", 1).classifier, BASELINES["naive_bayes"])
    assert isinstance(store.load("m").classifier, BASELINES["nearest_centroid"])
    with pytest.raises(FileNotFoundError):
        store.load("m", 3)


def create_examples_df(spark, n_rows: int):
    return spark.range(n_rows).select(
        "id", array(col("id").cast("int") * 100).alias("features")
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF], ids=["held", "stored"])
def test_large_models_are_aggregated_via_shuffle(spark, monkeypatch, settings):
    monkeypatch.setattr(passes, "_DIRECT_COLLECT_BYTES", 0)
    dense_params = np.arange(10_000.0)

    def compute_partials(shard, weights):
        return 2 * weights, dense_params * shard.ids.sum()

    with session_settings(spark, settings):
        weights = Matrix.uniform(spark, 10_000, 2, seed=1)
        with passes.TrainingShards(create_examples_df(spark, 100), "id", 120) as shards:
            weight_sums, dense_sums = shards.total(
                compute_partials, weights, 2, len(dense_params)
            )
    active_mask = np.arange(10_000)[:, None] % 100 == 0
    assert shards.count == 20 and np.array_equal(dense_sums, 495_000 * dense_params)
    assert np.array_equal(
        collect_matrix(weight_sums),
        2 * np.random.default_rng(1).random((10_000, 2)) * active_mask,
    )


def test_mini_batches_cover_every_row_exactly_once(spark):
    def count_rows(shard, _):
        return None, np.bincount(shard.ids // 100, minlength=200)

    weights = Matrix.uniform(spark, 20_000, 1, seed=0)
    with passes.TrainingShards(create_examples_df(spark, 200), "id", 800) as shards:
        batch_counts = np.array(
            [shards.total(count_rows, weights, 0, 200, (i, 3))[1] for i in range(3)]
        )
    assert (batch_counts.sum(axis=0) == 1).all() and batch_counts.sum(axis=1).min() > 50


def test_class_report_returns_zero_for_undefined_metrics(spark):
    predictions_df = spark.createDataFrame(
        [(0, 0), (0, 0), (0, 2), (1, 0)], "label int, predicted int"
    )
    report = {
        row.entry: row[1:]
        for row in class_report(confusion_counts(predictions_df)).collect()
    }
    assert report == {
        "0": pytest.approx((2 / 3, 2 / 3, 2 / 3, 3)),
        "1": (0, 0, 0, 1),
        "2": (0, 0, 0, 0),
        "accuracy": (0.5, 0.5, 0.5, 4),
        "macro avg": pytest.approx((2 / 9, 2 / 9, 2 / 9, 4)),
        "weighted avg": pytest.approx((0.5, 0.5, 0.5, 4)),
    }
    assert class_report(confusion_counts(predictions_df.limit(0))).collect() == []
