"""Mean word vectors of texts, and k-means clustering over them.

Each text is stored as ``features``, the row indices of its words in an embedding matrix, which take
far less space than its mean vector. The dot product of a mean vector with a centre is the mean of
its words' dot products, and a cluster's sum is a weighted sum of word vectors. An iteration of
Lloyd's algorithm can therefore process every text without materialising or shuffling mean vectors.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, col, desc, lit, pmod, xxhash64

from reviewmill.models.matrices import Matrix
from reviewmill.models.passes import TrainingShards
from reviewmill.models.shards import Shard
from reviewmill.operators.arrow import (
    matrix_to_list_column,
    flatten_list_column,
    get_start_offsets,
    sum_segments,
)
from reviewmill.workspace import materialize

MAX_ROUNDS = 300
SETTLED_MOVE = 1e-4
STARTING_TEXTS = 50_000

_MIN_SHARD_ROWS = 20_000
_WORDS_AT_ONCE = 1 << 12
_ROUNDING_ERROR = 1e-9


def with_mean_vectors(texts: DataFrame, vectors: Matrix) -> DataFrame:
    """Add each text's ``mean_vector``. Every text must contain at least one word."""
    return vectors.score(texts, "mean_vector", "array<double>", _mean_vectors_as_lists)


def with_distances(texts: DataFrame, vectors: Matrix, centres: np.ndarray) -> DataFrame:
    """Add the Euclidean ``distances`` from each text's mean vector to all centres."""
    return vectors.score(
        texts, "distances", "array<double>", partial(_distances_to_centres, centres)
    )


def fit_centres(
    texts: DataFrame, key: str, vectors: Matrix, clusters: int, seed: int
) -> np.ndarray:
    """Run k-means on materialised texts and return the cluster centres.

    Centres are initialised by clustering a sample of up to roughly ``STARTING_TEXTS`` texts, chosen
    by hashing ``key``. A missing or empty cluster is reinitialised at the farthest text. Fewer than
    ``clusters`` centres are returned only if there are too few distinct mean vectors.
    """
    num_buckets = math.ceil(texts.count() / STARTING_TEXTS)
    if not num_buckets:
        return np.zeros((1, vectors.width))
    sample_df = with_mean_vectors(
        texts.filter(pmod(xxhash64(key), lit(num_buckets)) == 0), vectors
    )
    means_df = materialize(
        sample_df.drop("features").repartition(key).sortWithinPartitions(key)
    )
    features_df = means_df.select(array_to_vector(col("mean_vector")).alias("features"))
    model = KMeans(k=clusters, maxIter=MAX_ROUNDS, tol=SETTLED_MOVE, seed=seed).fit(
        features_df
    )
    centres = np.array(model.clusterCenters())
    if num_buckets == 1:
        return centres

    train_df = texts.select(key, "features")
    with TrainingShards(train_df, key, min_shard_rows=_MIN_SHARD_ROWS) as shards:
        for _ in range(MAX_ROUNDS):
            centres, max_shift = _update_centres(shards, vectors, centres)
            if len(centres) < clusters and (
                outlier := _find_farthest_vector(texts, key, vectors, centres)
            ):
                centres = np.vstack([centres, outlier])
            elif max_shift <= SETTLED_MOVE:
                break
    return centres


def _update_centres(
    shards: TrainingShards, vectors: Matrix, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the updated centres of the non-empty clusters and the largest centre shift."""
    kernel = partial(_cluster_sums, centres)
    _, totals = shards.total(kernel, vectors, 0, centres.size + len(centres))
    sums = totals[: centres.size].reshape(centres.shape)
    sizes = totals[centres.size :]
    new_centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return new_centres, np.linalg.norm(new_centres - centres[sizes > 0], axis=1).max()


def _find_farthest_vector(
    texts: DataFrame, key: str, vectors: Matrix, centres: np.ndarray
) -> list[float] | None:
    """Return the mean vector farthest from its nearest centre, or None if all match a centre."""
    distances_df = with_mean_vectors(with_distances(texts, vectors, centres), vectors)
    nearest_df = distances_df.select(
        array_min("distances").alias("distance"), key, "mean_vector"
    )
    farthest = nearest_df.orderBy(desc("distance"), key).first()
    return farthest.mean_vector if farthest.distance > _ROUNDING_ERROR else None


def _cluster_sums(
    centres: np.ndarray, shard: Shard, vectors: np.ndarray
) -> tuple[None, np.ndarray]:
    """Sum the mean vectors assigned to each centre and append the cluster sizes."""
    word_ids, lengths = flatten_list_column(shard.rows["features"])
    products = np.add.reduceat(
        (centres @ vectors.T).take(word_ids, 1), get_start_offsets(lengths), axis=1
    )
    labels = (
        (centres**2).sum(axis=1, keepdims=True) - 2 * products / lengths
    ).argmin(axis=0)
    flat_idx = labels.repeat(lengths) * len(vectors) + word_ids
    word_weights = np.bincount(
        flat_idx, (1 / lengths).repeat(lengths), len(centres) * len(vectors)
    )
    sums = word_weights.reshape(len(centres), -1) @ vectors
    return None, np.append(sums, np.bincount(labels, minlength=len(centres)))


def _mean_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    word_ids, lengths = flatten_list_column(texts)
    text_idx = np.arange(len(texts)).repeat(lengths)
    sums = np.zeros((len(texts), vectors.shape[1]))
    for start in range(0, len(word_ids), _WORDS_AT_ONCE):
        rows, counts = np.unique(
            text_idx[start : start + _WORDS_AT_ONCE], return_counts=True
        )
        sums[rows] += sum_segments(
            vectors[word_ids[start : start + _WORDS_AT_ONCE]], counts
        )
    return sums / np.maximum(lengths, 1)[:, None]


def _mean_vectors_as_lists(texts: pa.Array, vectors: np.ndarray) -> pa.Array:
    return matrix_to_list_column(_mean_vectors(texts, vectors))


def _distances_to_centres(
    centres: np.ndarray, texts: pa.Array, vectors: np.ndarray
) -> pa.Array:
    means = _mean_vectors(texts, vectors)
    return matrix_to_list_column(
        np.column_stack([np.linalg.norm(means - centre, axis=1) for centre in centres])
    )
