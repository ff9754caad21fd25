"""Gradient checks and Spark training tests for the neural text classifiers."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, lit

from reviewmill.models.experiment import fit_network
from reviewmill.models.networks import NetworkConfig, Network
from reviewmill.models.store import ModelStore
from reviewmill.workspace import materialize
from tests.support import (
    assert_same_rows,
    mean_class_recall,
    collect_rows,
    collect_matrix,
    override_core_count,
)

DESIGNS = {
    "lstm": NetworkConfig(
        0.02, lstm_units=6, hidden_units=8, embedding_dropout=0.1, dimensions=8
    ),
    "cnn": NetworkConfig(
        0.02, filter_widths=(2, 3), filters=8, text_dropout=0.1, dimensions=8
    ),
}
TOKEN_SEQUENCES = [[1], [2, 3, 2, 5, 4], [4, 1], [0], [5, 4, 3, 2, 1, 2, 3, 1]]


@pytest.mark.parametrize("name", DESIGNS)
def test_gradients_agree_with_finite_differences(name):
    network = Network(DESIGNS[name], tokens=6, classes=3)
    labels = [0, 2, 1, 1, 0]
    params = np.random.default_rng(0).normal(scale=0.5, size=network.size)
    batch = pa.record_batch({"features": TOKEN_SEQUENCES, "label": labels})

    def loss(weights: np.ndarray) -> float:
        dropout_rng = np.random.default_rng(1)
        probabilities, _ = network.forward(
            network.unpack(weights), batch["features"], dropout_rng
        )
        return -np.log(probabilities[range(len(labels)), labels]).mean()

    numerical_gradients = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in np.eye(len(params)) * 1e-6
    ]
    gradients, ids, _ = network.gradients(
        network.unpack(params), batch, np.random.default_rng(1)
    )
    assert list(ids) == list(range(6))
    for layer, expected in network.unpack(np.array(numerical_gradients)).items():
        assert np.allclose(gradients[layer], expected, atol=1e-6), layer


@pytest.mark.parametrize("name", DESIGNS)
def test_batched_and_unbatched_predictions_match(name):
    network = Network(DESIGNS[name], tokens=6, classes=2)
    params = np.random.default_rng(0).normal(size=network.size)
    unbatched = [
        network.probabilities(params, pa.array([tokens]))[0]
        for tokens in TOKEN_SEQUENCES
    ]
    assert np.allclose(
        network.probabilities(params, pa.array(TOKEN_SEQUENCES)), unbatched
    )


@pytest.fixture(scope="module")
def documents(spark):
    """Return synthetic documents whose labels can be predicted only from word order."""
    rng, rows = random.Random(0), []
    for key in range(6_000):
        label = rng.randrange(2)
        split = rng.choice(["train"] * 8 + ["valid", "test"])
        filler = rng.choices(["itu", "ini", "juga"], k=rng.randrange(4))
        terms = filler + ["tidak", "jelek", "bagus"][:: 1 if label else -1]
        rows.append((key, label, split, terms))
    schema = "key int, label int, split_name string, terms array<string>"
    return materialize(spark.createDataFrame(rows, schema))


def fit(documents, name: str):
    def add_random_embeddings(index_df):
        components = (F.hash("term", lit(dim)) / 2**30 for dim in range(8))
        return index_df.withColumn("embedding", array(*components))

    config = replace(DESIGNS[name], max_epochs=3)
    return fit_network(documents, "key", "tokens", 2, config, add_random_embeddings)


def test_training_is_deterministic_across_core_counts(monkeypatch, documents):
    monkeypatch.setattr("reviewmill.models.networks._SHARD_BYTES", 50_000)
    with override_core_count(2):
        two_core_model = fit(documents.repartition(2), "lstm").classifier
    with override_core_count(4):
        four_core_model = fit(documents.repartition(5), "lstm").classifier
    assert np.array_equal(two_core_model.weights, four_core_model.weights)
    assert np.array_equal(
        collect_matrix(two_core_model.embeddings),
        collect_matrix(four_core_model.embeddings),
    )


@pytest.mark.parametrize("name", DESIGNS)
@pytest.mark.parametrize("shards_per_average", [2_048, 2])
def test_sharded_training_learns_word_order_and_saved_model_round_trips(
    spark, monkeypatch, output_dir, documents, name, shards_per_average
):
    monkeypatch.setattr("reviewmill.models.networks._SHARD_BYTES", 110_000)
    monkeypatch.setattr(
        "reviewmill.models.networks._SHARDS_PER_AVERAGE", shards_per_average
    )
    model = fit(documents, name)
    test_df = documents.filter("split_name = 'test'").select(
        "key", "label", array_join("terms", " ").alias("text")
    )
    predictions = collect_rows(model.score(test_df, "key", "text"))
    assert mean_class_recall(predictions) > 0.98

    store = ModelStore(spark, output_dir)
    store.save(name, model)
    assert_same_rows(store.load(name).score(test_df, "key", "text"), predictions)
