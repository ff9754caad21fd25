"""Recurrent and convolutional text classifiers with data-parallel training on Spark.

Each shard runs Adam on its own rows, and the resulting weights are averaged (McDonald et al.,
2010). The shard size and the maximum number of shards per average are fixed, so a given seed
produces the same model on any cluster. Validation loss is computed after each epoch for early
stopping. The embedding matrix can have any number of rows, as each shard receives only the rows for
its tokens. The shuffles that distribute them are cleaned up eagerly so they do not accumulate.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from reviewmill.models import layers
from reviewmill.models.base import (
    Classifier,
    TrainingSet,
    read_array,
    softmax,
    with_class_probabilities,
    write_array,
)
from reviewmill.models.layers import Weights
from reviewmill.models.matrices import Matrix
from reviewmill.models.passes import TrainingShards
from reviewmill.models.shards import Shard
from reviewmill.operators.arrow import (
    matrix_to_list_column,
    as_numbers,
    flatten_list_column,
    sum_by_id,
)
from reviewmill.text.sequences import PADDING_ID
from reviewmill.workspace import eager_shuffle_cleanup

_SHARD_BYTES = 512 << 10
_SHARDS_PER_AVERAGE = 2_048
_SCORING_BATCH_SIZE = 256
_SAVED_ROW_LENGTH = 1_024


@dataclass(frozen=True)
class NetworkConfig:
    """Hyperparameters for a network: embeddings, LSTM or CNN, optional hidden layer, softmax."""

    learning_rate: float
    lstm_units: int = 0
    filter_widths: tuple[int, ...] = ()
    filters: int = 128
    stride: int = 2
    hidden_units: int = 0
    embedding_dropout: float = 0.0
    text_dropout: float = 0.0
    hidden_dropout: float = 0.0
    dimensions: int = 100
    batch_rows: int = 64
    max_epochs: int = 15
    patience: int = 5


@dataclass(frozen=True)
class Network:
    """A network for a given vocabulary size and class count, with all weights in one flat array."""

    design: NetworkConfig
    tokens: int
    classes: int

    @property
    def shapes(self) -> dict[str, tuple[int, int]]:
        config = self.design
        shapes = {"embedding": (self.tokens, config.dimensions)}
        if config.lstm_units:
            shapes["lstm_input"] = (config.dimensions + 1, 4 * config.lstm_units)
            shapes["lstm_recurrent"] = (config.lstm_units, 4 * config.lstm_units)
        for width in config.filter_widths:
            shapes[f"filters_{width}"] = (width * config.dimensions + 1, config.filters)
        units = config.lstm_units or config.filters * len(config.filter_widths)
        if config.hidden_units:
            shapes["hidden"] = (units + 1, config.hidden_units)
        return shapes | {"output": ((config.hidden_units or units) + 1, self.classes)}

    @property
    def size(self) -> int:
        return sum(map(math.prod, self.shapes.values()))

    def unpack(self, flat_weights: np.ndarray) -> Weights:
        """Return the weight matrices as views of the flat array."""
        parts = np.split(
            flat_weights,
            np.cumsum([math.prod(shape) for shape in self.shapes.values()]),
        )
        return {
            name: part.reshape(self.shapes[name])
            for name, part in zip(self.shapes, parts)
        }

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        """Return Glorot uniform weights, with zero embeddings and a forget gate bias of 1."""
        flat_weights = np.zeros(self.size, np.float32)
        weights = self.unpack(flat_weights)
        for name, matrix in weights.items():
            if name != "embedding":
                limit = math.sqrt(6 / sum(matrix.shape))
                matrix[:] = rng.uniform(-limit, limit, matrix.shape)
        if self.design.lstm_units:
            weights["lstm_input"][-1, : self.design.lstm_units] = 1
        return flat_weights

    def forward(
        self,
        weights: Weights,
        sequences: pa.Array,
        rng: np.random.Generator | None = None,
        learning: bool = True,
    ) -> tuple[np.ndarray, list[layers.Backward]]:
        """Return class probabilities and the gradient tape for non-empty token id sequences.

        The tape supports backpropagation only when ``learning`` is true.
        """
        config, tape = self.design, []

        def record(layer_result: tuple[np.ndarray, layers.Backward]) -> np.ndarray:
            tape.append(layer_result[1])
            return layer_result[0]

        ids, lengths = flatten_list_column(sequences)
        conv_args = lengths, weights, config.filter_widths, config.stride
        if config.lstm_units or learning:
            x = weights["embedding"][ids]
            x = record(layers.dropout(x, config.embedding_dropout, rng))
        if config.lstm_units:
            x = record(layers.lstm(x, lengths, weights))
        elif not learning:
            x = record(layers.relu(layers.pooled_token_convolutions(ids, *conv_args)))
        else:
            x = record(layers.pooled_convolutions(x, *conv_args))
            x = record(layers.relu(x))
        x = record(layers.dropout(x, config.text_dropout, rng))
        if config.hidden_units:
            x = record(layers.relu(record(layers.dense(x, weights, "hidden"))))
            x = record(layers.dropout(x, config.hidden_dropout, rng))
        return softmax(record(layers.dense(x, weights, "output"))), tape

    def gradients(
        self, weights: Weights, batch: pa.RecordBatch, rng: np.random.Generator | None
    ) -> tuple[Weights, np.ndarray, float]:
        """Return mean log loss gradients, the embedding gradient's token ids and the total loss."""
        gradient, tape = self.forward(weights, batch["features"], rng)
        loss = _summed_loss(gradient, batch)
        gradient[np.arange(batch.num_rows), as_numbers(batch["label"])] -= 1
        gradient /= batch.num_rows
        gradients: Weights = {}
        for backward in reversed(tape):
            gradient = backward(gradient, gradients)
        ids, gradients["embedding"] = sum_by_id(
            flatten_list_column(batch["features"])[0], gradient
        )
        return gradients, ids, loss

    def over(
        self, embeddings: np.ndarray, layer_weights: np.ndarray
    ) -> tuple[Self, np.ndarray]:
        """Return a copy of the network sized for the given embeddings, and its flat weights."""
        flat_weights = np.concatenate(
            [embeddings.ravel(), layer_weights], dtype=layer_weights.dtype
        )
        return replace(self, tokens=len(embeddings)), flat_weights

    def probabilities(
        self, flat_weights: np.ndarray, sequences: pa.Array
    ) -> np.ndarray:
        weights = self.unpack(flat_weights)
        probs = np.empty((len(sequences), self.classes))
        for indices in _bucket_by_length(
            sequences, np.arange(len(sequences)), _SCORING_BATCH_SIZE
        ):
            probs[indices] = self.forward(
                weights, sequences.take(indices), learning=False
            )[0]
        return probs / probs.sum(axis=1, keepdims=True)


@dataclass(frozen=True, eq=False)
class NeuralClassifier(Classifier):
    """A trained network with its ``embeddings`` and the ``weights`` of the remaining layers.

    ``history`` holds the validation loss per epoch, and ``training_history`` the training loss.
    """

    network: Network
    embeddings: Matrix
    weights: np.ndarray
    history: list[float]
    training_history: list[float]

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        validation: TrainingSet,
        config: NetworkConfig,
        vectors_df: DataFrame,
        seed: int = 42,
    ) -> Self:
        """Train with early stopping on the validation loss, keeping the best epoch's weights.

        ``vectors_df`` provides the initial ``embedding`` for each ``term_id`` that has one. If the
        validation set is empty, all epochs are run.
        """
        network = Network(config, 0, training.classes)
        pretrained_df = vectors_df.select("term_id", "embedding").toDF("row", "values")
        embeddings = Matrix.of(pretrained_df, training.width, config.dimensions)
        weights = network.initial_weights(np.random.default_rng(seed))

        best_params = (embeddings, weights)
        best_epoch = 0
        history = []
        training_history = []
        with _build_shards(training) as train_shards, _build_shards(
            validation
        ) as val_shards:
            for epoch in range(config.max_epochs if training.size else 0):
                seeds = seed, epoch
                with eager_shuffle_cleanup(embeddings.spark):
                    epoch_result = _train_epoch(
                        train_shards, network, embeddings, weights, seeds
                    )
                    embeddings, weights, loss = epoch_result
                    training_history.append(loss / training.size)
                    _, (loss,) = val_shards.total(
                        partial(_evaluate_shard, network, weights), embeddings, 0, 1
                    )
                history.append(float(loss) / max(validation.size, 1))
                if history[-1] <= min(history):
                    best_params, best_epoch = (embeddings, weights), epoch
                elif epoch - best_epoch >= config.patience:
                    break
        return cls(network, *best_params, history, training_history)

    def score(self, rows: DataFrame) -> DataFrame:
        """Score rows in double precision, rounding so that results do not depend on batching."""
        network = self.network
        weights = self.weights.astype(np.float64)

        def predict_probabilities(
            sequences: pa.Array, embeddings: np.ndarray
        ) -> pa.Array:
            local_network, flat_weights = network.over(embeddings, weights)
            return matrix_to_list_column(
                local_network.probabilities(flat_weights, sequences).round(11)
            )

        padded_df = rows.withColumns(
            {"features": _token_ids_or_padding(), "_ids": col("features")}
        )
        scored_df = self.embeddings.score(
            padded_df, "_shares", "array<double>", predict_probabilities
        )
        scored_df = with_class_probabilities(scored_df, col("_shares"), network.classes)
        return scored_df.withColumn("features", col("_ids")).drop("_shares", "_ids")

    def save(self, spark: SparkSession, path: str) -> dict:
        padded_weights = np.pad(
            self.weights, (0, -len(self.weights) % _SAVED_ROW_LENGTH)
        )
        write_array(
            spark, padded_weights.reshape(-1, _SAVED_ROW_LENGTH), f"{path}/layers"
        )
        return asdict(self.network) | {
            "shape": self.embeddings.save(f"{path}/embeddings"),
            "losses": [self.history, self.training_history],
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, settings: dict) -> Self:
        network = Network(
            NetworkConfig(**settings["design"]), settings["tokens"], settings["classes"]
        )
        embeddings = Matrix.load(spark, f"{path}/embeddings", settings["shape"])
        weights = read_array(spark, f"{path}/layers").ravel()[: network.size]
        return cls(network, embeddings, weights, *settings["losses"])


def _token_ids_or_padding() -> Column:
    """Return the token id column, with a single padding id for texts without known tokens."""
    return when(F.size("features") > 0, col("features")).otherwise(lit([PADDING_ID]))


def _build_shards(dataset: TrainingSet) -> TrainingShards:
    df = dataset.rows.select(
        dataset.key, "label", _token_ids_or_padding().alias("features")
    )
    return TrainingShards(df, dataset.key, _SHARD_BYTES)


def _train_epoch(
    shards: TrainingShards,
    network: Network,
    embeddings: Matrix,
    weights: np.ndarray,
    seeds: tuple[int, ...],
) -> tuple[Matrix, np.ndarray, float]:
    """Train on every shard once and return the updated embeddings, weights and total loss."""
    num_rounds = math.ceil(shards.count / _SHARDS_PER_AVERAGE)
    loss = 0.0
    output_sizes = embeddings.width, len(weights) + 2
    for round_index in range(num_rounds):
        kernel = partial(_train_shard, network, weights, seeds)
        deltas, totals = shards.total(
            kernel, embeddings, *output_sizes, (round_index, num_rounds)
        )
        if num_rows := totals[-1]:
            embeddings = embeddings.map(partial(_apply_mean_update, num_rows), deltas)
            weights = (totals[:-2] / num_rows).astype(np.float32)
            loss = loss + float(totals[-2])
    return embeddings, weights, loss


def _apply_mean_update(
    rows: float, embeddings: np.ndarray, changes: np.ndarray
) -> np.ndarray:
    return (embeddings + changes / rows).astype(np.float32)


def _bucket_by_length(
    sequences: pa.Array, rows: np.ndarray, size: int
) -> list[np.ndarray]:
    """Batch row indices by sequence length so that long sequences do not slow down short ones."""
    sorted_indices = rows[
        np.argsort(as_numbers(sequences.value_lengths())[rows], kind="stable")
    ]
    return np.split(sorted_indices, range(size, len(rows), size))


def _mini_batches(
    batch: pa.RecordBatch, config: NetworkConfig, rng: np.random.Generator
) -> Iterator[pa.RecordBatch]:
    shuffled_indices = rng.permutation(batch.num_rows)
    batch_size = config.batch_rows
    if config.lstm_units:
        batch_indices = _bucket_by_length(
            batch["features"], shuffled_indices, batch_size
        )
        rng.shuffle(batch_indices)
    else:
        batch_indices = np.split(
            shuffled_indices, range(batch_size, batch.num_rows, batch_size)
        )
    return map(batch.take, batch_indices)


def _train_shard(
    network: Network,
    start: np.ndarray,
    seeds: tuple[int, ...],
    shard: Shard,
    embeddings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Adam over a shard's rows, starting from the layer weights in ``start``.

    Returns the embedding deltas and the updated layer weights, both multiplied by the row count.
    The total loss and the row count are appended to the layer weights.
    """
    rng = np.random.default_rng([*seeds, shard.number])
    config = network.design
    network, flat_weights = network.over(embeddings, start)
    weights, first_moments, second_moments = map(
        network.unpack,
        (flat_weights, np.zeros_like(flat_weights), np.zeros_like(flat_weights)),
    )
    loss, num_rows = 0.0, shard.rows.num_rows
    for step, batch in enumerate(_mini_batches(shard.rows, config, rng), 1):
        step_size = config.learning_rate * math.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        gradients, ids, batch_loss = network.gradients(weights, batch, rng)
        loss += batch_loss
        for name, gradient in gradients.items():
            state = weights[name], first_moments[name], second_moments[name]
            if name == "embedding":
                batch_state = [array.take(ids, axis=0) for array in state]
                _adam_step(step_size, gradient, *batch_state)
                (
                    weights[name][ids],
                    first_moments[name][ids],
                    second_moments[name][ids],
                ) = batch_state
            else:
                _adam_step(step_size, gradient, *state)
    deltas = weights["embedding"] - embeddings.astype(np.float32)
    return deltas * num_rows, np.append(
        flat_weights[embeddings.size :] * num_rows, np.float32([loss, num_rows])
    )


def _adam_step(
    step_size: float,
    gradient: np.ndarray,
    weights: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
) -> None:
    """Update the weights and both moments in place, overwriting ``gradient`` as scratch space."""
    update = 0.1 * gradient
    first_moment *= 0.9
    first_moment += update
    np.square(gradient, out=gradient)
    gradient *= 0.001
    second_moment *= 0.999
    second_moment += gradient
    denominator = np.sqrt(second_moment, out=gradient)
    denominator += 1e-7
    np.multiply(step_size, first_moment, out=update)
    update /= denominator
    weights -= update


def _evaluate_shard(
    network: Network, weights: np.ndarray, shard: Shard, embeddings: np.ndarray
) -> tuple[None, np.ndarray]:
    network, flat_weights = network.over(embeddings, weights)
    probs = network.probabilities(flat_weights, shard.rows["features"])
    return None, np.array([_summed_loss(probs, shard.rows)])


def _summed_loss(probs: np.ndarray, rows: pa.RecordBatch) -> float:
    return -float(
        np.log(probs[np.arange(rows.num_rows), as_numbers(rows["label"])] + 1e-12).sum()
    )
