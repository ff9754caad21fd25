"""Shared steps for training jobs: split, fit the encoder, train, save and score."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, lit, struct

from reviewmill.functions.keys import is_holdout
from reviewmill.models.base import TextModel, TrainingSet
from reviewmill.models.evaluation import summary_metrics, write_evaluation
from reviewmill.models.features import Tfidf, TokenIds
from reviewmill.models.networks import NetworkConfig, NeuralClassifier
from reviewmill.models.store import BASELINES, ModelStore
from reviewmill.sources.stored import StoredTable
from reviewmill.workspace import materialize, map_concurrently, create_local_dataframe


class HoldoutExperiment:
    """A train/test split of labelled ``terms`` as TF-IDF features, holding out 25% of the keys.

    The vocabulary and IDF weights are fitted on the training rows only. ``term_rule`` names the
    tokenisation rule that produced the terms, so models can be applied to new texts later.
    """

    def __init__(
        self, documents: DataFrame, key: str, term_rule: str, classes: int = 2
    ):
        self.spark = documents.sparkSession
        self.term_rule = term_rule
        held_out = col("held_out")
        documents = materialize(
            documents.select(key, "label", "terms", is_holdout(key).alias("held_out"))
        )
        size_exprs = (
            count_if(~held_out & (col("label") == label)) for label in range(classes)
        )
        self.test_size, *class_sizes = documents.agg(
            count_if(held_out), *size_exprs
        ).first()
        self.encoder = Tfidf.fit(documents.filter(~held_out), sum(class_sizes))
        encoded_df = materialize(self.encoder.encode(documents, key))
        self.test = encoded_df.filter(held_out).drop("held_out")
        train_df = encoded_df.filter(~held_out).drop("held_out")
        self.training = TrainingSet(
            train_df, key, self.encoder.width, np.array(class_sizes)
        )

    @property
    def sizes(self) -> dict[str, int]:
        return {
            "train_rows": self.training.size,
            "test_rows": self.test_size,
            "features": self.encoder.size,
        }

    def fit(self, kind: str) -> TextModel:
        """Train one of the ``BASELINES``."""
        return TextModel(
            self.term_rule, self.encoder, BASELINES[kind].fit(self.training)
        )

    def fit_and_save(
        self, store: ModelStore, prefix: str, kinds: Iterable[str]
    ) -> dict[str, int]:
        """Train and save baselines concurrently, returning the saved version by model name."""
        names = {kind: f"{prefix}_{kind}" for kind in kinds}
        versions = map_concurrently(
            self.spark, lambda kind: store.save(names[kind], self.fit(kind)), names
        )
        return dict(zip(names.values(), versions))

    def score(self, model: TextModel) -> DataFrame:
        """Score the holdout set with a model fitted by this experiment."""
        return model.classifier.score(self.test).drop("features")


def compare_models(
    trials: Mapping[str, tuple[HoldoutExperiment, TextModel]],
    by: str,
    output_dir: str,
    name: str,
) -> DataFrame:
    """Evaluate models on their holdout sets, write the reports and return one row per model."""
    spark = next(iter(trials.values()))[0].spark

    def get_predictions(trial: str) -> DataFrame:
        experiment, model = trials[trial]
        return experiment.score(model).select(
            lit(trial).alias(by), "label", "predicted"
        )

    def build_size_struct(trial: str):
        counts = (
            lit(n).cast("bigint").alias(name)
            for name, n in trials[trial][0].sizes.items()
        )
        return struct(lit(trial).alias(by), *counts)

    scored_df = reduce(
        DataFrame.unionByName, map_concurrently(spark, get_predictions, trials)
    )
    metrics_df = summary_metrics(
        write_evaluation(scored_df, output_dir, name, [by]), [by]
    )
    return spark.tvf.inline(array(*map(build_size_struct, trials))).join(
        metrics_df, by, "left"
    )


def fit_network(
    documents: DataFrame,
    key: str,
    term_rule: str,
    classes: int,
    config: NetworkConfig,
    add_embeddings: Callable[[DataFrame], DataFrame],
    encoder: TokenIds | None = None,
) -> TextModel:
    """Train a network on materialised documents with ``terms``, ``label`` and ``split_name``.

    If no ``encoder`` is given, one is fitted on all terms in the 'train' split. The 'valid' split
    is used for early stopping. ``add_embeddings`` adds an initial ``embedding`` to the vocabulary
    entries that have one.
    """
    split_col = col("split_name")
    encoder = encoder or TokenIds.fit(documents.filter(split_col == "train"))
    encoded_df = materialize(encoder.encode(documents.filter(split_col != "test"), key))
    training, validation = (
        TrainingSet.of(
            encoded_df.filter(split_col == name), key, encoder.size + 1, classes
        )
        for name in ("train", "valid")
    )
    embeddings_df = add_embeddings(encoder.vocabulary.select("term", "term_id"))
    classifier = NeuralClassifier.fit(training, validation, config, embeddings_df)
    return TextModel(term_rule, encoder, classifier)


def evaluate_network(
    model: TextModel, documents: DataFrame, key: str, store: ModelStore, name: str
) -> DataFrame:
    """Save a network and its loss history, then evaluate the reloaded model on the 'test' split."""
    spark, output_dir = store.spark, store.output_dir
    model = store.load(name, store.save(name, model))
    losses = zip(count(1), model.classifier.training_history, model.classifier.history)
    StoredTable(spark, f"{output_dir}/reports/{name}/losses").replace(
        create_local_dataframe(
            spark, losses, "epoch int, training_loss double, validation_loss double"
        )
    )
    test_df = documents.filter(col("split_name") == "test").select(
        key, "label", "terms"
    )
    scored_df = materialize(
        model.classifier.score(model.encoder.encode(test_df, key)).drop("features")
    )
    write_evaluation(scored_df, output_dir, name)
    return scored_df
