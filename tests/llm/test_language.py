"""Tests for language identification: gradients, held-out accuracy and edge cases."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from reviewmill.llm import gru, queries
from reviewmill.llm.language import fit_language_model, identify_languages
from reviewmill.workspace import create_local_dataframe
from tests.llm.corpora import (
    SYLLABLES,
    assert_input_columns_preserved,
    make_edge_case_rows,
    generate_paragraph,
    create_texts_df,
)
from tests.support import collect_rows


def make_small_network() -> gru.Weights:
    weights = gru.initial_weights(3, 2, np.random.default_rng(0))
    return gru.Weights(*(param.astype(float) for param in weights))


def test_backpropagation_matches_finite_differences():
    weights = make_small_network()
    labels = np.array([0, 1])
    sequences = np.array(
        [[1, 2, 3, 1, 2], [3, 3, 0, gru.PADDING, gru.PADDING]], np.uint8
    ).T

    def compute_loss() -> float:
        label_probs = gru.position_probabilities(weights, sequences)[labels, :, [0, 1]]
        return -np.log(label_probs[label_probs > 0]).mean()

    for param, gradient in zip(weights, gru.gradients(weights, sequences, labels)):
        for idx in (
            idx for idx in np.ndindex(param.shape) if all(n % 256 < 5 for n in idx)
        ):
            base_loss = compute_loss()
            param[idx] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[idx], abs=1e-5
            )
            param[idx] -= 1e-7


def test_predictions_use_bidirectional_context_and_ignore_padding():
    def predict_middle(*sequence: int) -> np.ndarray:
        return gru.position_probabilities(
            make_small_network(), np.array([sequence], np.uint8).T
        )[:, 1]

    assert np.allclose(
        predict_middle(1, 2, 3), predict_middle(1, 2, 3, gru.PADDING, gru.PADDING)
    )
    assert not np.allclose(predict_middle(1, 2, 3), predict_middle(9, 2, 3))
    assert not np.allclose(predict_middle(1, 2, 3), predict_middle(1, 2, 9))


def test_predicts_language_of_held_out_documents(spark, data_dir, corpus_sql):
    actual = queries.document_languages(spark, data_dir).collect()
    labels = {row["doc_id"]: row["lang"] for row in corpus_sql("FROM documents")}
    assert sorted(row.doc_id for row in actual) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in actual
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        >= 0.98
    )


def test_pools_over_full_text_and_marks_texts_without_letters_undetermined(spark):
    rng = random.Random(0)
    examples = [
        (generate_paragraph(rng, 3, lang), lang)
        for lang in SYLLABLES
        for _ in range(20)
    ]
    examples += [examples[0]] * 100 + [
        (None, "xx"),
        ("123", "yy"),
        ("unlabelled", None),
    ]
    model = fit_language_model(
        create_local_dataframe(spark, examples, "text string, lang string"), 45, 80
    )
    assert model.languages == list(SYLLABLES)

    head = generate_paragraph(rng, 500, "aa")
    tail = generate_paragraph(rng, 900, "bb")
    rows = [
        *make_edge_case_rows(),
        (1, head + tail),
        (2, generate_paragraph(rng, 1, "cc").upper()),
    ]
    actual = collect_rows(identify_languages(create_texts_df(spark, rows), model))
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in rows]
    assert_input_columns_preserved(actual)
    by_id = {row["doc_id"]: row for row in actual}
    assert {
        (by_id[n]["lang_pred"], by_id[n]["score"]) for n in range(1_000, 1_004)
    } == {("und", 0)}
    assert [by_id[n]["lang_pred"] for n in (1_005, 1, 2)] == ["aa", "bb", "cc"]
    head_ratio = len(head) / len((head + tail).encode())
    assert by_id[1]["probabilities"] == pytest.approx(
        [head_ratio, 1 - head_ratio, 0], abs=0.03
    )


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(
        create_local_dataframe(spark, [], "text string, lang string")
    )
    assert (
        identify_languages(create_texts_df(spark, [(1, "Text.")]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(create_texts_df(spark, []), model).collect() == []
