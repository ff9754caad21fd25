"""Language identification using a byte-level bidirectional GRU.

The network is trained on a bounded sample of labelled texts and then applied to every byte of every
text in one pass without a shuffle. Texts are split into consecutive 256-byte sequences, so that
texts of any length can be batched together. Probabilities are mean-pooled over a text's positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from reviewmill.llm.buffers import to_byte_buffer, cut
from reviewmill.llm.documents import (
    broadcast_if_small,
    text_or_empty,
    with_struct_fields,
)
from reviewmill.llm.gru import (
    PADDING,
    Weights,
    initial_weights,
    position_probabilities,
    train,
)
from reviewmill.operators.arrow import matrix_to_list_column, get_start_offsets
from reviewmill.workspace import materialize

UNDETERMINED = "und"

_EXCERPT_CHARS = 512
_TRAINING_BYTES = 48
_TRAINING_SEQUENCES = 64
_INFERENCE_BYTES = 256
_INFERENCE_STATES = 4096


class LanguageModel(NamedTuple):
    """Language labels in code point order, and the GRU weights (None if there are no labels)."""

    languages: list[str]
    weights: Weights | None


def has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample(labelled: DataFrame, max_examples: int, seed: int) -> pa.Table:
    """Sample up to ``max_examples`` distinct excerpts by hash, balanced across languages."""
    eligible = labelled.filter(col("lang").isNotNull() & has_letter()).select(
        "lang", "text"
    )
    counts = materialize(
        eligible.groupBy("lang").agg(approx_count_distinct("text").alias("texts"))
    )
    quota = max_examples / max(1, counts.count())
    text_hash = xxhash64(lit(seed), "text")
    approx_rank = shiftrightunsigned(text_hash, 11) / 2.0**53 * col("texts")
    start = pmod(text_hash, greatest(length("text") - _EXCERPT_CHARS + 1, lit(1))) + 1
    excerpt = make_valid_utf8(substring("text", start.cast("int"), _EXCERPT_CHARS))
    sampled = eligible.join(broadcast_if_small(counts), "lang").filter(
        approx_rank < quota
    )
    examples = sampled.select(
        approx_rank.alias("place"), "lang", excerpt.alias("text")
    ).distinct()
    return examples.orderBy(*examples.columns).limit(max_examples).toArrow()


def _build_padded_sequences(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a matrix with one padded column per byte range."""
    steps = np.arange(lengths.max())[:, None]
    return np.where(steps < lengths, data.take(starts + steps, mode="clip"), PADDING)


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 8_000,
    steps: int = 240,
    units: int | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` of at most ``max_examples`` rows.

    Rows with a null language or no letters are skipped; if none remain, the model has no languages.
    Each step trains on random byte ranges from the sample, with all languages equally likely.
    ``units`` is the hidden size per direction; it defaults to two per language, and at least eight.
    """
    sample = _sample(labelled, max_examples, seed)
    if not sample.num_rows:
        return LanguageModel([], None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, lengths = to_byte_buffer(pc.utf8_lower(sample["text"].combine_chunks()))
    starts = get_start_offsets(lengths)
    sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)
    rng = np.random.default_rng(seed)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        for learning_rate in np.linspace(0.04, 0.002, steps):
            rows = rng.choice(len(labels), _TRAINING_SEQUENCES, p=sampling_probs)
            seq_lengths = np.minimum(lengths[rows], _TRAINING_BYTES)
            offsets = rng.integers(lengths[rows] - seq_lengths + 1)
            yield _build_padded_sequences(
                data, starts[rows] + offsets, seq_lengths
            ), labels[rows], learning_rate

    weights = initial_weights(units or max(8, 2 * len(languages)), len(languages), rng)
    train(weights, generate_batches())
    return LanguageModel(languages.tolist(), weights)


def _mean_pool_probabilities(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Average the per-byte probabilities of each text, returning zeros for an empty text."""
    data, lengths = to_byte_buffer(pc.utf8_lower(texts))
    text_indices, offsets, seq_lengths = cut(lengths, _INFERENCE_BYTES)
    starts = get_start_offsets(lengths)[text_indices] + offsets
    sums = np.zeros((len(texts), len(weights.bias)))
    length_order = np.argsort(seq_lengths)
    batch_size = max(1, _INFERENCE_STATES // weights.inputs.shape[-1])
    for batch_start in range(0, len(length_order), batch_size):
        batch = length_order[batch_start : batch_start + batch_size]
        probs = position_probabilities(
            weights, _build_padded_sequences(data, starts[batch], seq_lengths[batch])
        )
        np.add.at(sums, text_indices[batch], probs.sum(axis=1).T)
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), np.finfo(float).tiny)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score``, and the ``probabilities`` of ``model.languages``.

    Only the lowercased ``text`` is used. Texts that are null or have no letters are labelled
    ``und`` with score 0, as are all texts if the model has no languages. Ties resolve to the first
    language. Each input row, including duplicates, produces one output row. Texts are never
    truncated, empty input returns no rows, and other columns pass through unless replaced by an
    output column of the same name.
    """
    label_names = pa.array([UNDETERMINED, *model.languages])
    weights = model.weights

    @arrow_udf("lang_pred string, score double, probabilities array<double>")
    def predict_language(texts: pa.Array) -> pa.Array:
        pooled = (
            _mean_pool_probabilities(weights, texts)
            if weights
            else np.zeros((len(texts), 0))
        )
        scores = np.pad(pooled, ((0, 0), (1, 0)))
        fields = [
            label_names.take(scores.argmax(axis=1)),
            scores.max(axis=1),
            matrix_to_list_column(pooled),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "probabilities"]
        )

    sanitized_text = when(has_letter(), make_valid_utf8("text")).otherwise("")
    return with_struct_fields(documents, predict_language(sanitized_text))
