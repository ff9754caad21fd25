"""Tests for jobs that load indexes, embeddings, models and tagging sheets saved by other jobs."""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import (
    array_distinct,
    lit,
    regexp_extract_all,
    regexp_replace,
    udf,
)

from reviewmill import jobs
from reviewmill.models.store import ModelStore, parse_model_versions
from reviewmill.plans import warehouse_sql
from reviewmill.plans.topics import SHEET_COLUMNS
from reviewmill.sources.stored import StoredTable
from reviewmill.text import text_sql
from reviewmill.text.stages import TextPipeline
from tests.support import query, utc, write_tables


@pytest.fixture(scope="module")
def shared_output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def network_results(spark, data_dir, shared_output) -> list:
    return jobs.train_sentiment_networks(spark, data_dir, shared_output).collect()


def test_networks_use_saved_word_index_and_embeddings(
    spark, data_dir, shared_output, network_results
):
    texts_sql = (
        f"SELECT *, review AS review_text FROM ({warehouse_sql.MART_SENTIMENT_SAMPLE})"
    )
    sample = query(
        data_dir, f"SELECT *, {text_sql.TOKENS} AS tokens FROM ({texts_sql})"
    )
    sample.sort(key=lambda row: hashlib.md5(row["review_key"].encode()).hexdigest())
    token_counts = {
        row["token"]: row["occurrences"] for row in query(data_dir, text_sql.WORD_INDEX)
    }
    expected = []
    for label in (0, 1):
        rows = [row for row in sample if bool(row["sentiment"]) == label]
        for row in rows[: math.ceil(len(rows) / 5)]:
            counts = (
                sum(token_counts.get(token, 0) > threshold for token in row["tokens"])
                for threshold in (0, 1)
            )
            expected.append((row["review_key"], label, *counts))

    for model in ("lstm", "cnn"):
        model_rows = [row for row in network_results if row.model == model]
        assert sorted(row[1:5] for row in model_rows) == sorted(expected)
        assert np.mean([row.predicted == row.label for row in model_rows]) >= 0.75
        report = StoredTable(spark, f"{shared_output}/reports/network_{model}/losses")
        _, train_losses, val_losses = zip(*report.read().orderBy("epoch").collect())
        assert train_losses[-1] < train_losses[0] and len(train_losses) == min(
            15, np.argmin(val_losses) + 6
        )


def test_ensemble_of_nine_saved_models_scores_full_mart(
    spark, data_dir, shared_output, network_results
):
    predictions = jobs.score_review_history(spark, data_dir, shared_output).collect()
    mart = [
        r
        for r in query(data_dir, warehouse_sql.MART_APP_REVIEWS)
        if r["review"] is not None
    ]
    assert Counter(row[:4] for row in predictions) == Counter(
        (
            r["review_id"],
            r["review"],
            r["rating"],
            r["created_date"] and r["created_date"].year,
        )
        for r in mart
    )
    assert all(
        row.sentiment == str(int(sum(row.member_supports) > 4.5)) for row in predictions
    )
    assert len({(row.review, *row.member_supports) for row in predictions}) == len(
        {r[1] for r in predictions}
    )
    non_neutral_rows = [row for row in predictions if row.rating not in (None, 3)]
    assert (
        np.mean([row.sentiment == str(int(row.rating > 3)) for row in non_neutral_rows])
        >= 0.8
    )
    members = ModelStore(spark, shared_output).describe("history_voting")["members"]
    assert (
        list(members.values()) == [1] * 9 and list(members)[3] == "baseline_naive_bayes"
    )

    selected_models = "baseline_naive_bayes:1, network_lstm"
    rescored = jobs.score_review_history(
        spark, data_dir, shared_output, selected_models, 2020, 2020
    ).collect()
    assert {row.review_id: row.member_supports for row in rescored} == {
        row.review_id: row.member_supports[3::4]
        for row in predictions
        if row.review_year == 2020
    }
    assert StoredTable(
        spark, f"{shared_output}/mart/sentiment_history"
    ).read().count() == len(mart)

    persisted = jobs.persist_sentiment_predictions(
        spark, data_dir, shared_output, 2020, ensemble="history_voting"
    ).collect()
    assert persisted and set(persisted) <= {
        (row.review_id, row.review, row.sentiment) for row in rescored
    }


def test_parses_model_list_with_optional_versions():
    assert parse_model_versions("first, second:3") == {"first": None, "second": 3}


def test_new_reviews_do_not_change_saved_vocabularies(spark, tmp_path, output_dir):
    def encode_review(subdir: str, corpus_text: str) -> tuple:
        review = {"review_id": "1", "app_name": "shop", "fetched_at": utc("2021-01-01")}
        data_dir = write_tables(
            tmp_path / subdir,
            play_reviews=[review | {"review_text": corpus_text}],
            ios_reviews=[review | {"title": "Cepat", "review_text": "baru, bagus!"}],
        )
        return tuple(jobs.encode_new_reviews(spark, data_dir, output_dir).first())

    assert encode_review("first", "bagus bagus cepat") == ("1", [2, 1], 1, [], [], 3)
    assert encode_review("later", "baru") == ("1", [2, 1], 1, [], [], 3)


def test_text_pipeline_accepts_optional_custom_stages(spark):
    texts_df = spark.createDataFrame(
        [(1, "Tidak <b>BAGUS"), (2, "!")], "key int, text string"
    )

    def run_pipeline(**stages) -> list[tuple]:
        return sorted(
            map(tuple, TextPipeline(**stages).apply(texts_df, "key", "text").collect())
        )

    assert run_pipeline() == [
        (1, "tidak b bagus", ["tidak", "b", "bagus"]),
        (2, "", []),
    ]
    assert run_pipeline(
        stemmer=udf(lambda text: " ".join(word[:3] for word in text.split())),
        remover=lambda text: regexp_replace(text, "tid ", ""),
        tokenizer=lambda text: regexp_extract_all(text, lit("[a-z]"), 0),
        formaliser=array_distinct,
    ) == [(1, "b bag", ["b", "a", "g"]), (2, "", [])]


def test_tagged_sheet_is_stored_and_scored(spark, tmp_path, output_dir):
    # Synthetic CSV in the format a spreadsheet application would export.
    lines = [
        ",".join(SHEET_COLUMNS),
        '1,a,"good, ""very""",5,2,0,0,0.95,k,0',
        "2,b,same,5,2,1,0,0.9,k, 1 ",
        "3,c,same,,1,0,1,0.5,k,1",
        "4,d,untagged,1,0,0,2,0.99,k,",
        "5,e,unsure,1,0,1,2,0.99,k,?",
        "6,f,no topic,1,0,2,2,0.99,k,4",
    ]
    sheet_path = tmp_path / "sheet.csv"
    sheet_path.write_bytes("\r\n".join(lines).encode())
    for _ in range(2):
        report = jobs.score_tagged_sheet(spark, str(sheet_path), output_dir).collect()
    scores = {row[:2]: row[2:] for row in report}
    assert len(scores) == 10
    assert scores["all", "0"] == pytest.approx((0.5, 1, 2 / 3, 1))
    assert scores["all", "1"] == pytest.approx((1, 0.5, 2 / 3, 2))
    assert scores["confident", "accuracy"] == (0.5, 0.5, 0.5, 2)
    assert sorted(
        StoredTable(spark, f"{output_dir}/raw/tagged_reviews").read().collect()
    ) == [
        (1, 'good, "very"', 5, 0),
        (2, "same", 5, 1),
        (3, "same", None, 1),
        (4, "untagged", 1, None),
    ]
    rejected = (
        StoredTable(spark, f"{output_dir}/rejected/tagged_reviews").read().collect()
    )
    assert sorted(row.topic_tag for row in rejected) == ["4", "?"]
