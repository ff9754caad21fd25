"""Tests for topic models and topic classifiers on the standard dataset."""

from __future__ import annotations

from collections import Counter, defaultdict
from operator import attrgetter
from pathlib import Path

import numpy as np
import pytest

from reviewmill import jobs
from reviewmill.models.lda import Priors
from reviewmill.models.store import ModelStore
from reviewmill.plans import profiling_sql, topics_sql
from reviewmill.plans.topics import SWEEP, match_topics_to_tags
from reviewmill.text import text_sql
from tests.support import query


@pytest.fixture(scope="module")
def corpus(data_dir) -> dict[str, list[str]]:
    return {
        row["review_id"]: row["terms"] for row in query(data_dir, text_sql.TOPIC_CORPUS)
    }


@pytest.fixture(scope="module")
def tags(data_dir) -> dict[int, int]:
    rows = query(data_dir, topics_sql.PREPARED_TAGGED_REVIEWS)
    return {
        row["document_no"]: row["topic_tag"]
        for row in rows
        if row["topic_tag"] in range(4)
    }


def test_trained_model_ranks_every_term_in_every_topic(spark, data_dir, output_dir):
    rows_by_topic = defaultdict(list)
    for row in jobs.topic_model_train(spark, data_dir, output_dir).collect():
        rows_by_topic[row.topic].append(row)
    for rows in rows_by_topic.values():
        rows.sort(key=lambda row: (-row.weight, row.term))
        assert [row.term_rank for row in rows] == list(
            range(1, len(rows_by_topic[0]) + 1)
        )
        assert rows[-1].weight > 0 and sum(
            row.probability for row in rows
        ) == pytest.approx(1)
    assert (
        len(
            {
                frozenset(row.term for row in rows[:10])
                for rows in rows_by_topic.values()
            }
        )
        == 4
    )
    metadata = ModelStore(spark, output_dir).describe("mart_topics")
    assert metadata["word_bound"] < 0 < metadata["coherence"]


def test_training_respects_topic_count_prior_and_preprocessing_options(
    spark, tiny_dir, output_dir
):
    terms_df = jobs.topic_model_train(
        spark, tiny_dir, output_dir, 2, "asymmetric", 2, stem=False
    )
    inflected = {
        row["word"] for row in query(tiny_dir, "FROM word_forms WHERE kind = 'stem'")
    }
    assert len(inflected & {row.term for row in terms_df.collect()}) > 50
    assert ModelStore(spark, output_dir).load_topics(
        "mart_topics"
    ).priors == Priors.asymmetric(2)
    with pytest.raises(ValueError, match="prior must be"):
        jobs.topic_model_train(spark, tiny_dir, prior="flat")


def test_assigns_topic_mixture_and_keywords_to_every_review(
    spark, data_dir, output_dir, corpus
):
    assignments = jobs.dominant_topics(spark, data_dir, output_dir).collect()
    vocabulary = {row["term"] for row in query(data_dir, text_sql.TOPIC_VOCABULARY)}
    assert sorted((row.review_id, row.known_terms) for row in assignments) == sorted(
        (key, sum(term in vocabulary for term in terms))
        for key, terms in corpus.items()
    )
    for row in assignments:
        assert sum(row.topic_shares) == pytest.approx(1)
        assert row.known_terms or row.topic_shares == [0.25] * 4
        assert row.dominant_topic == np.argmax(row.topic_shares)
        assert row.contribution == pytest.approx(max(row.topic_shares), abs=5.1e-5)
    assert len({(row.dominant_topic, row.keywords) for row in assignments}) == 4
    assert list(Path(output_dir, "exports/dominant_topics").rglob("*.csv"))

    sheet_rows = jobs.topic_tagging_sheet(spark, data_dir, output_dir).collect()
    sampled_ids = {
        row["review_id"]
        for row in query(data_dir, profiling_sql.SENTIMENT_BALANCED_SAMPLE)
    }
    get_assignment = attrgetter("review_id", "dominant_topic", "keywords")
    assert sorted(map(get_assignment, sheet_rows)) == sorted(
        get_assignment(r) for r in assignments if r.review_id in sampled_ids
    )
    assert ModelStore(spark, output_dir).versions("review_topics") == [1]


def test_summary_totals_match_corpus_size(spark, data_dir, corpus):
    summary = jobs.topic_summary(spark, data_dir).collect()
    assert {(row.topic, row.corpus_reviews) for row in summary} == {
        (t, len(corpus)) for t in range(4)
    }
    assert sum(row.reviews for row in summary) == len(corpus)
    assert sum(row.total_weight for row in summary) == pytest.approx(len(corpus))
    assert all(len(row.top_terms.split(",\n")) == 3 for row in summary)


def compute_c_v_coherence(terms: list[str], windows: list[set[str]]) -> float:
    occurrences = np.array(
        [[term in window for term in terms] for window in windows], float
    )
    joint = occurrences.T @ occurrences / len(windows) + 1e-12
    npmi = np.log(
        joint / np.outer(occurrences.mean(axis=0), occurrences.mean(axis=0))
    ) / -np.log(joint)
    topic_vector = npmi.sum(axis=0)
    return np.mean(
        npmi
        @ topic_vector
        / np.linalg.norm(npmi, axis=1)
        / np.linalg.norm(topic_vector)
    )


def test_sweep_flags_most_coherent_model(spark, data_dir, corpus):
    results = jobs.topic_model_sweep(spark, data_dir, passes=4).collect()
    assert sorted((row.topics, row.prior) for row in results) == sorted(SWEEP)
    windows = [
        set(t[i : i + 110])
        for t in corpus.values()
        for i in range(max(1, len(t) - 109))
    ]
    counts = query(data_dir, text_sql.BAG_OF_WORDS)
    expected_sizes = tuple(
        len({row[column] for row in counts}) for column in ("review_id", "term")
    )
    for row in results:
        assert (row.documents, row.vocabulary) == expected_sizes and row.word_bound < 0
        assert np.shape(row.top_terms) == (row.topics, 10)
        assert row.coherence == pytest.approx(
            np.mean([compute_c_v_coherence(t, windows) for t in row.top_terms])
        )
    assert [row.coherence for row in results if row.best] == [
        max(row.coherence for row in results)
    ]


def test_asymmetric_prior_favours_first_topics():
    priors = Priors.asymmetric(4)
    assert priors.word == 0.25
    assert priors.topics == pytest.approx(
        np.array([1 / 2, 1 / 3, 1 / 4, 1 / 5]) * 60 / 77
    )


def test_matching_topics_to_tags_is_not_greedy():
    assert match_topics_to_tags(np.array([[10, 9], [8, 0]])) == [1, 0]


def test_predicted_topics_agree_with_tags(spark, data_dir, tags):
    metrics = jobs.topic_accuracy_on_tags(spark, data_dir).collect()
    for scope in ("all", "confident"):
        rows = [row for row in metrics if row.scope == scope]
        assert {row.topic_tag: row.tagged for row in rows} == Counter(tags.values())
        document_count = sum(row.support for row in rows)
        assert document_count == sum(row.predicted for row in rows) <= len(tags)
        assert rows[0].accuracy == pytest.approx(
            sum(row.hits for row in rows) / document_count
        )
        assert rows[0].accuracy >= 0.8
