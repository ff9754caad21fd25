"""Latent Dirichlet allocation (LDA) topic models, each bundled with its dictionary.

In each pass, every task infers the topic mixtures of its documents and accumulates expected
topic-term counts, which are summed to update the topics. Any number of models can share a pass, so
a hyperparameter sweep scans the corpus no more often than a single fit. MLlib's estimator, which
fits one model at a time and one document at a time, takes about ten times as long.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, desc, lit, posexplode

from reviewmill.functions.arrays import argmax, array_sum, collect_ordered
from reviewmill.models import mixtures
from reviewmill.models.features import TermCounts
from reviewmill.models.matrices import Matrix
from reviewmill.models.passes import TrainingShards
from reviewmill.models.shards import Shard
from reviewmill.operators.arrow import matrix_to_list_column, to_sparse_rows
from reviewmill.operators.ranking import get_top_n_per_group

KEYWORDS = 10
PASSES = 20

_MIN_SHARD_ROWS = 1_000


class Priors(NamedTuple):
    """Dirichlet priors for the document-topic and topic-word distributions."""

    topics: list[float]
    word: float

    @classmethod
    def symmetric(cls, num_topics: int) -> Self:
        return cls([1 / num_topics] * num_topics, 1 / num_topics)

    @classmethod
    def sparse(cls, num_topics: int) -> Self:
        return cls([0.01] * num_topics, 0.01)

    @classmethod
    def asymmetric(cls, num_topics: int) -> Self:
        weights = [1 / (topic + math.sqrt(num_topics)) for topic in range(num_topics)]
        return cls([weight / sum(weights) for weight in weights], 1 / num_topics)

    @classmethod
    def named(cls, kind: str, num_topics: int) -> Self:
        kinds = {
            "symmetric": cls.symmetric,
            "sparse": cls.sparse,
            "asymmetric": cls.asymmetric,
        }
        if kind not in kinds:
            raise ValueError(
                f"The prior must be one of {', '.join(kinds)}, not {kind!r}"
            )
        return kinds[kind](num_topics)


@dataclass(frozen=True, eq=False)
class TopicModel:
    """A fitted LDA model. It encodes documents with its own dictionary, so term ids always match.

    ``weights`` has one row per term with its pseudo-count in each topic. ``word_bound`` is the
    per-token evidence lower bound (ELBO) on the log likelihood of the training corpus.
    """

    dictionary: TermCounts
    priors: Priors
    weights: Matrix
    word_bound: float | None

    def term_weights(self) -> DataFrame:
        """Return the pseudo-count ``weight`` and ``probability`` of each ``term`` per ``topic``."""
        topic_total = lit(_topic_totals(self.weights).tolist())[col("topic")]
        weights_df = _term_weights(self.dictionary, self.weights)
        return weights_df.withColumn("probability", col("weight") / topic_total)

    def top_terms(self, count: int = KEYWORDS) -> list[list[str]]:
        """Return each topic's top terms by descending weight, breaking ties by ascending term."""
        return top_terms([self], count)[0]

    def assign(self, documents: DataFrame, key: str) -> DataFrame:
        """Replace ``terms`` with a ``known_terms`` count and the document's topic mixture.

        ``dominant_topic`` is the argmax of ``topic_shares`` and ``contribution`` is its share.
        A document with no in-vocabulary terms falls back to the normalised prior.
        """
        priors = self.priors
        totals = _topic_totals(self.weights)

        def infer_topic_shares(features: pa.Array, weights: np.ndarray) -> pa.Array:
            ((_, rel_weights, prior),) = _prepare_inference_inputs(
                [priors], totals, weights
            )
            counts = np.empty((len(features), len(prior)))
            blocks = list(mixtures.blocks(to_sparse_rows(features)))
            for block, inferred in zip(
                blocks, mixtures.infer_blocks(blocks, rel_weights, prior)
            ):
                counts[block.rows] = inferred.T
            return matrix_to_list_column(counts / counts.sum(axis=1, keepdims=True))

        encoded_df = self.dictionary.encode(documents, key)
        counts_df = encoded_df.withColumn(
            "known_terms", array_sum("features.values").cast("int")
        )
        return (
            self.weights.score(
                counts_df, "topic_shares", "array<double>", infer_topic_shares
            )
            .withColumn("dominant_topic", argmax("topic_shares"))
            .withColumn("contribution", F.round(array_max("topic_shares"), 4))
            .drop("features")
        )


def top_terms(
    models: Sequence[TopicModel], count: int = KEYWORDS
) -> list[list[list[str]]]:
    """Return the top terms per topic for each model. All models must share one dictionary."""
    first, *others = (model.weights for model in models)
    weights_df = _term_weights(
        models[0].dictionary, first.map(lambda *blocks: np.hstack(blocks), *others)
    )
    top_df = get_top_n_per_group(
        weights_df, ["topic"], [desc("weight"), "term"], count, "rank"
    )
    topic_terms = dict(
        top_df.groupBy("topic").agg(collect_ordered("rank", "term")).collect()
    )
    ends = np.cumsum([model.weights.width for model in models]).tolist()
    return [
        [topic_terms.get(topic, []) for topic in range(*span)]
        for span in zip([0, *ends], ends)
    ]


def _topic_totals(weights: Matrix) -> np.ndarray:
    return weights.sum(lambda block: block.sum(axis=0))


def _term_weights(dictionary: TermCounts, weights: Matrix) -> DataFrame:
    return (
        dictionary.vocabulary.join(weights.table(), col("term_id") == col("row"))
        .select("term", "occurrences", posexplode("values").alias("topic", "weight"))
        .select("topic", "term", "occurrences", "weight")
    )


def fit_topic_models(
    corpus: DataFrame,
    key: str,
    dictionary: TermCounts,
    settings: Sequence[Priors],
    passes: int = PASSES,
    starts: int = 1,
    seed: int = 42,
) -> list[TopicModel]:
    """Fit one model per entry in ``settings`` on the materialised ``features`` of a corpus.

    A poor initialisation can permanently merge two topics. With several ``starts``, each random
    initialisation runs for the first third of the passes, and only the one with the highest ELBO
    continues.
    """
    trials = [priors for priors in settings for _ in range(starts)]
    num_topics = sum(len(priors.topics) for priors in trials)
    samples = Matrix.uniform(corpus.sparkSession, dictionary.width, num_topics, seed)
    weights = samples.map(lambda block: 1 - np.log1p(-block))
    train_df = corpus.select(key, "features")
    with TrainingShards(train_df, key, min_shard_rows=_MIN_SHARD_ROWS) as shards:
        for pass_num in range(1, passes + 1):
            weights = _run_em_step(shards, trials, weights)
            if starts > 1 and pass_num == math.ceil(passes / 3):
                best_starts = (
                    _compute_elbos(shards, trials, weights)
                    .reshape(-1, starts)
                    .argmax(axis=1)
                )
                best_cols = [
                    _trial_columns(trials)[i * starts + start]
                    for i, start in enumerate(best_starts)
                ]
                trials, weights = list(settings), _select_columns(
                    weights, np.concatenate(best_cols)
                )
        elbos = _compute_elbos(shards, trials, weights).tolist()

    num_tokens = dictionary.vocabulary.agg(F.sum("occurrences")).first()[0]
    return [
        TopicModel(
            dictionary,
            priors,
            _select_columns(weights, cols),
            elbo / num_tokens if num_tokens else None,
        )
        for priors, cols, elbo in zip(trials, _trial_columns(trials), elbos)
    ]


def _trial_columns(trials: Sequence[Priors]) -> list[np.ndarray]:
    """Return each trial's column indices in the combined weight matrix."""
    ends = np.cumsum([len(priors.topics) for priors in trials])
    return np.split(np.arange(ends[-1]), ends[:-1])


def _select_columns(weights: Matrix, columns: np.ndarray) -> Matrix:
    return weights.map(lambda block: block[:, columns])


def _word_priors(trials: Sequence[Priors]) -> np.ndarray:
    return np.array([priors.word for priors in trials for _ in priors.topics])


def _prepare_inference_inputs(
    trials: Sequence[Priors], totals: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each trial's expected term log probabilities, relative weights and topic prior.

    The prior is a column vector.
    """
    log_probs = (mixtures.digamma(weights) - mixtures.digamma(totals)).T
    for priors, cols in zip(trials, _trial_columns(trials)):
        yield log_probs[cols], mixtures.relative_weights(log_probs[cols]), np.array(
            priors.topics
        )[:, None]


def _run_em_step(
    shards: TrainingShards, trials: Sequence[Priors], weights: Matrix
) -> Matrix:
    kernel = partial(_topic_counts, trials, _topic_totals(weights))
    priors = _word_priors(trials)
    counts, _ = shards.total(kernel, weights, weights.width, 0)
    return counts.map(lambda block: block + priors)


def _compute_elbos(
    shards: TrainingShards, trials: Sequence[Priors], weights: Matrix
) -> np.ndarray:
    """Compute each trial's ELBO: document ELBOs minus the topics' KL divergence from the prior."""
    totals = _topic_totals(weights)
    priors = _word_priors(trials)
    vocab_size = weights.height

    def sum_kl_terms(block: np.ndarray) -> np.ndarray:
        weighted_logs = (block - priors) * (
            mixtures.digamma(block) - mixtures.digamma(totals)
        )
        return (
            weighted_logs - mixtures.log_gamma(block) + mixtures.log_gamma(priors)
        ).sum(axis=0)

    log_normalisers = mixtures.log_gamma(totals) - mixtures.log_gamma(
        vocab_size * priors
    )
    divergences = weights.sum(sum_kl_terms) + log_normalisers
    _, doc_elbos = shards.total(
        partial(_document_elbos, trials, totals), weights, 0, len(trials)
    )
    return doc_elbos - [divergences[cols].sum() for cols in _trial_columns(trials)]


def _topic_counts(
    trials: Sequence[Priors], totals: np.ndarray, shard: Shard, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    blocks = list(mixtures.blocks(to_sparse_rows(shard.rows["features"])))
    models = _prepare_inference_inputs(trials, totals, weights)
    sums = [
        mixtures.expected_counts(blocks, rel_weights, prior)
        for _, rel_weights, prior in models
    ]
    return np.vstack(sums).T, np.zeros(0)


def _document_elbos(
    trials: Sequence[Priors], totals: np.ndarray, shard: Shard, weights: np.ndarray
) -> tuple[None, np.ndarray]:
    blocks = list(mixtures.blocks(to_sparse_rows(shard.rows["features"])))
    models = _prepare_inference_inputs(trials, totals, weights)
    return None, np.array(
        [mixtures.total_document_elbo(blocks, *model) for model in models]
    )
