"""Classifiers whose scores are linear in the features.

Each model has a weight matrix of shape (features, outputs) and one intercept per output.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, sqrt, transform, when

from reviewmill.functions.arrays import argmax, l2_norm
from reviewmill.models import lbfgs
from reviewmill.models.base import (
    Classifier,
    TrainingSet,
    softmax,
    with_class_probabilities,
)
from reviewmill.models.features import explode_features
from reviewmill.models.matrices import Matrix, StoredMatrix
from reviewmill.models.passes import TrainingShards
from reviewmill.models.shards import Shard
from reviewmill.models.states import Arrays, TrainingPass, State, first_state
from reviewmill.operators.arrow import (
    SparseRows,
    matrix_to_list_column,
    as_numbers,
    to_sparse_rows,
)

Loss = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray]]

MAX_ITERATIONS = 500
TOLERANCE = 1e-7
_MIN_SHARD_ROWS = 20_000
_COLLECTED_BYTES_PER_STEP = 2 << 20


@dataclass(frozen=True, eq=False)
class LinearClassifier(Classifier):
    weights: Matrix
    intercepts: np.ndarray

    def save(self, spark: SparkSession, path: str) -> dict:
        """Save the model. Intercepts are strings because a label with no rows has an infinite one."""
        return {
            "shape": self.weights.save(path),
            "intercepts": list(map(str, self.intercepts)),
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, settings: dict) -> Self:
        intercepts = np.array(settings["intercepts"], float)
        return cls(Matrix.load(spark, path, settings["shape"]), intercepts)

    def _with_outputs(
        self, rows: DataFrame, name: str, link: Callable = np.asarray
    ) -> DataFrame:
        """Add an array column with ``link`` applied to each row's linear scores."""
        intercepts = self.intercepts

        def compute_outputs(features: pa.Array, weights: np.ndarray) -> pa.Array:
            return matrix_to_list_column(
                link(_sparse_matmul(to_sparse_rows(features), weights) + intercepts)
            )

        return self.weights.score(rows, name, "array<double>", compute_outputs)


class SoftmaxClassifier(LinearClassifier):
    """A linear classifier with one logit per class."""

    def score(self, rows: DataFrame) -> DataFrame:
        scored_df = self._with_outputs(rows, "_shares", softmax)
        num_classes = self.weights.width
        return with_class_probabilities(scored_df, col("_shares"), num_classes).drop(
            "_shares"
        )


class LogisticRegression(SoftmaxClassifier):
    """Minimises the summed log loss plus an L2 penalty of ``||w||^2 / 2``, excluding intercepts."""

    @classmethod
    def fit(cls, training: TrainingSet) -> Self:
        if training.classes > 2:
            return cls(
                *_fit_l2_regularized(training, _softmax_loss, training.classes, 0.1)
            )
        weights, intercepts = _fit_l2_regularized(training, _log_loss, 1, 0.1)
        padded_weights = weights.map(
            lambda column: np.hstack([np.zeros_like(column), column])
        )
        return cls(padded_weights, np.append(0, intercepts))


class NaiveBayes(SoftmaxClassifier):
    """Multinomial naive Bayes with add-one smoothing of the terms.

    Class priors are the unsmoothed label frequencies; MLlib's estimator would smooth them too.
    """

    @classmethod
    def fit(cls, training: TrainingSet) -> Self:
        sums = _class_sums(training)
        totals = sums.sum(lambda block: (block + 1).sum(axis=0))
        weights = sums.map(lambda block: np.log((block + 1) / totals))
        sizes = training.class_sizes if training.size else np.ones(training.classes)
        with np.errstate(divide="ignore"):
            return cls(weights, np.log(sizes / sizes.sum()))


class LinearSvm(LinearClassifier):
    """Minimises the summed squared hinge loss plus an L2 penalty of ``||w||^2 / 2``.

    Binary models output a single ``margin``; multiclass models output one-vs-rest ``margins``.
    """

    support = "predicted"

    @classmethod
    def fit(cls, training: TrainingSet) -> Self:
        num_outputs = training.classes if training.classes > 2 else 1
        return cls(
            *_fit_l2_regularized(training, _squared_hinge_loss, num_outputs, 1.0)
        )

    def score(self, rows: DataFrame) -> DataFrame:
        scored_df = self._with_outputs(rows, "margins")
        if self.weights.width > 1:
            return scored_df.withColumn("predicted", argmax("margins"))
        scored_df = scored_df.withColumn("margin", col("margins")[0]).drop("margins")
        return scored_df.withColumn("predicted", (col("margin") > 0).cast("int"))


class NearestCentroid(LinearClassifier):
    """Predicts the label with the nearest centroid and adds ``distance_<label>`` for each label.

    Apart from the row's squared norm, the squared distance is linear in the features. A label
    without training rows has a null distance.
    """

    support = "predicted"

    @classmethod
    def fit(cls, training: TrainingSet) -> Self:
        sums = _class_sums(training)
        sizes = np.maximum(training.class_sizes, 1)
        squared_norms = sums.sum(lambda block: ((block / sizes) ** 2).sum(axis=0))
        intercepts = np.where(training.class_sizes > 0, squared_norms, np.inf)
        return cls(sums.map(lambda block: -2 * block / sizes), intercepts)

    def score(self, rows: DataFrame) -> DataFrame:
        scored_df = self._with_outputs(rows, "_linear")
        scored_df = scored_df.withColumn("_own", l2_norm("features.values") ** 2)

        def centroid_distance(label: int) -> Column:
            squared = col("_own") + col("_linear")[label]
            return when(squared < float("inf"), sqrt(greatest(squared, lit(0.0))))

        distances = {
            f"distance_{label}": centroid_distance(label)
            for label in range(self.weights.width)
        }
        nearest_label = argmax(transform("_linear", lambda value: -value))
        return scored_df.withColumns(distances | {"predicted": nearest_label}).drop(
            "_linear", "_own"
        )


def _aggregate_per_feature(training: TrainingSet, *aggregates: Column) -> DataFrame:
    """Group the training entries by feature and return the aggregates as matrix rows."""
    by_feature = explode_features(training.rows, "label").groupBy(
        col("feature").alias("row")
    )
    return by_feature.agg(array(*aggregates).alias("values"))


def _class_sums(training: TrainingSet) -> Matrix:
    def sum_for_label(label: int) -> Column:
        return F.sum(when(col("label") == label, col("value")).otherwise(0.0))

    sums_df = _aggregate_per_feature(
        training, *map(sum_for_label, range(training.classes))
    )
    return Matrix.of(sums_df, training.width, training.classes)


def _sparse_matmul(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    products = (features.values * column[features.indices] for column in weights.T)
    sums = [np.bincount(features.rows, product, features.count) for product in products]
    return np.column_stack(sums)


def _log_loss(scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    loss, gradients = _softmax_loss(np.hstack([np.zeros_like(scores), scores]), labels)
    return loss, gradients[:, 1:]


def _softmax_loss(scores: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    log_probs = scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)
    one_hot = labels[:, None] == np.arange(scores.shape[1])
    return -log_probs[one_hot].sum(), np.exp(log_probs) - one_hot


def _squared_hinge_loss(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    positive_labels = np.arange(scores.shape[1]) if scores.shape[1] > 1 else 1
    signs = np.where(labels[:, None] == positive_labels, 1.0, -1.0)
    hinge = np.maximum(0.0, 1 - signs * scores)
    return (hinge**2).sum(), -2 * signs * hinge


def _loss_and_gradient(
    loss: Loss, intercepts: np.ndarray, shard: Shard, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's weight gradient, and its intercept gradient with the loss appended."""
    features = to_sparse_rows(shard.rows["features"])
    labels = as_numbers(shard.rows["label"])
    loss_value, gradients = loss(_sparse_matmul(features, weights) + intercepts, labels)
    transposed = SparseRows(
        features.indices, features.rows, features.values, len(weights)
    )
    return _sparse_matmul(transposed, gradients), np.append(
        gradients.sum(axis=0), loss_value
    )


def _build_preconditioner(
    training: TrainingSet, num_outputs: int, curvature: float, num_tasks: int
) -> Matrix:
    """Build a (mean, scale, penalty mask) row per feature, plus a final row for the intercepts.

    The optimiser treats the features as centred, which decouples the intercepts from the weights,
    and scaled by the square root of the Hessian's diagonal. MLlib's solvers scale to unit variance,
    which with many rare words is so ill-conditioned that 500 iterations do not converge.

    In-memory optimisation collects a gradient from each of the ``num_tasks`` tasks at every step.
    Unless their total size is small, the preconditioner is stored as a table, which keeps the
    optimisation on the executors.
    """
    mean = F.sum("value") / max(training.size, 1)
    sum_squared_dev = F.sum(col("value") ** 2) - F.sum("value") * mean
    stats_df = _aggregate_per_feature(
        training, mean, (1 + curvature * sum_squared_dev) ** -0.5, lit(1.0)
    )
    intercept_row = lit(training.width), lit(
        [-1.0, (1 + curvature * training.size) ** -0.5, 0.0]
    )
    matrix_df = stats_df.union(
        stats_df.sparkSession.range(1, numPartitions=1).select(*intercept_row)
    )
    if 8 * num_tasks * training.width * num_outputs > _COLLECTED_BYTES_PER_STEP:
        return StoredMatrix.filled(matrix_df, training.width + 1, 3)
    return Matrix.of(
        matrix_df, training.width + 1, 3, widest=lbfgs.BASIS_VECTORS * num_outputs
    )


class _OptimizerPoint(NamedTuple):
    """An L-BFGS iterate. Its ``state`` holds the preconditioner, the point and the basis."""

    state: State
    value: float = np.inf
    products: np.ndarray | None = None
    intercepts: np.ndarray | None = None


def _to_model_weights(preconditioner: np.ndarray, point: np.ndarray) -> Arrays:
    """Return the model weights for a block of rows and its contribution to the intercepts."""
    mean, scale, penalty_mask = np.hsplit(preconditioner, 3)
    return point * scale * penalty_mask, -(point * scale * mean).sum(0)


def _propose_weights(coefficients: np.ndarray, state: Arrays) -> Arrays:
    preconditioner, point, basis = state
    return _to_model_weights(
        preconditioner, lbfgs.apply_step(coefficients, basis, point)
    )


def _update_state(
    coefficients: np.ndarray, state: Arrays, pushes: np.ndarray, totals: np.ndarray
) -> tuple[Arrays, Arrays]:
    """Return a block's updated state and its partial penalty, dot products and intercepts."""
    preconditioner, point, basis = state
    mean, scale, _ = np.hsplit(preconditioner, 3)
    new_point = lbfgs.apply_step(coefficients, basis, point)
    weights, intercepts = _to_model_weights(preconditioner, new_point)
    basis = lbfgs.update_basis(
        basis, point, new_point, (pushes + weights - mean * totals[:-1]) * scale
    )
    products = lbfgs.dot_products(point.shape[1], basis)
    return (preconditioner, new_point, basis), (
        (weights**2).sum() / 2,
        products,
        intercepts,
    )


def _fit_l2_regularized(
    training: TrainingSet, loss: Loss, num_outputs: int, curvature: float
) -> tuple[Matrix, np.ndarray]:
    """Minimise a summed loss plus ``||w||^2 / 2`` using L-BFGS, with one Spark pass per step.

    ``curvature`` is a typical second derivative of the loss; it only affects the number of steps.
    """
    gradient_fn = partial(_loss_and_gradient, loss)

    def init_state(block: np.ndarray) -> Arrays:
        return block, np.zeros((len(block), num_outputs)), np.zeros((len(block), 0))

    def take_step(point: _OptimizerPoint, coeffs: np.ndarray) -> _OptimizerPoint:
        training_pass = TrainingPass(
            partial(_propose_weights, coeffs),
            gradient_fn,
            partial(_update_state, coeffs),
            num_outputs + 1,
        )
        state, totals, (penalty, products, intercepts) = point.state.after(
            training_pass
        )
        return _OptimizerPoint(state, float(totals[-1] + penalty), products, intercepts)

    examples_df = training.rows.select(training.key, "label", "features")
    with TrainingShards(
        examples_df, training.key, min_shard_rows=_MIN_SHARD_ROWS
    ) as shards:
        preconditioner = _build_preconditioner(
            training, num_outputs, curvature, shards.tasks
        )
        with first_state(
            shards, preconditioner, init_state, lbfgs.BASIS_VECTORS * num_outputs
        ) as state:
            best = lbfgs.minimise(
                take_step,
                take_step(_OptimizerPoint(state), np.zeros(0)),
                MAX_ITERATIONS,
                TOLERANCE,
            )
            return (
                best.state.matrix(
                    lambda rows: _to_model_weights(*rows[:2])[0], num_outputs
                ),
                best.intercepts,
            )
