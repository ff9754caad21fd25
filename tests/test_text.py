"""Tests for text job options, saved outputs, and approximate quantiles and distinct counts."""

from __future__ import annotations

import csv
from collections import defaultdict
from pathlib import Path

import pytest

from reviewmill import jobs
from reviewmill.plans.profiling_sql import FETCHED_TOKENS
from reviewmill.sources.stored import StoredTable
from reviewmill.text.vocabulary import build_pruned_vocabulary
from tests.support import query, utc, write_tables


@pytest.mark.parametrize(
    ("switches", "terms"),
    [
        ({}, ["kirim", "tidak ada", "cepat"]),
        ({"stem": False}, ["dikirim", "tidak ada", "cepat"]),
        ({"drop_stop_words": False}, ["kirim", "dan", "tidak ada", "cepat"]),
        ({"formalise": False}, ["kirim", "gada", "cepat"]),
    ],
)
def test_each_lexicon_stage_can_be_disabled(spark, tmp_path, switches, terms):
    review = {
        "review_id": "1",
        "review_text": "DIKIRIM dan gada, cepat!",
        "fetched_at": utc("2021-01-01"),
    }
    input_dir = write_tables(
        tmp_path,
        play_reviews=[review],
        stop_words=[{"word": "dan"}],
        word_forms=[
            {"word": "dikirim", "kind": "stem", "replacement": "kirim"},
            {"word": "gada", "kind": "slang", "replacement": "tidak ada"},
        ],
    )
    assert jobs.topic_corpus(spark, input_dir, **switches).first().terms == terms


def test_pruning_keeps_top_terms_within_inclusive_document_frequency_bounds(spark):
    texts = ["all b b half", "all half b", "all half a", "all a c", "all c once", ""]
    documents_df = spark.createDataFrame(
        [(text.split(),) for text in texts], "terms array<string>"
    )
    actual = build_pruned_vocabulary(
        documents_df, min_documents=2, max_share=0.5, keep=3
    ).collect()
    assert sorted(map(tuple, actual)) == [
        ("a", 1, 2, 2),
        ("b", 2, 2, 3),
        ("half", 0, 3, 3),
    ]


def test_word_index_is_saved_with_vocabulary_cap(spark, tiny_dir, output_dir):
    assert (
        jobs.word_index(spark, tiny_dir, output_dir, cap=10).filter("in_use").count()
        == 9
    )
    assert StoredTable(spark, f"{output_dir}/text/word_index").read().first().cap == 10


def test_export_is_sorted_by_date_with_nulls_last(spark, awkward_dir, output_dir):
    jobs.export_processed_reviews(spark, awkward_dir, output_dir)
    dates = []
    for path in sorted(Path(output_dir).rglob("part-*.csv")):
        with path.open(newline="") as csv_file:
            dates += [
                row["created_date"] or "unknown" for row in csv.DictReader(csv_file)
            ]
    assert dates == sorted(dates) and dates[0] < "2022" and dates[-1] == "unknown"


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def read_tokens_by_app(input_dir: str) -> dict[str, list[list[str]]]:
    tokens_by_app = defaultdict(list)
    for row in query(input_dir, FETCHED_TOKENS):
        tokens_by_app[row["app_name"]].append(row["tokens"])
    return tokens_by_app


def test_length_quantile_rank_error_is_within_one_percent(spark, folder):
    tokens_by_app = read_tokens_by_app(folder)
    quantiles = jobs.review_length_quantiles_approx(spark, folder).collect()
    assert len(quantiles) == 4 * len(tokens_by_app)
    for app, percentile, row_count, estimate in quantiles:
        lengths = [len(tokens) for tokens in tokens_by_app[app]]
        assert row_count == len(lengths) and estimate in lengths
        assert 100 * sum(n < estimate for n in lengths) <= (percentile + 1) * row_count
        assert 100 * sum(n <= estimate for n in lengths) >= (percentile - 1) * row_count


def test_vocabulary_sizes_are_within_two_percent(spark, folder):
    tokens_by_scope = {
        ("app", app): sum(docs, []) for app, docs in read_tokens_by_app(folder).items()
    }
    tokens_by_scope["all", ""] = sum(tokens_by_scope.values(), [])
    estimates = jobs.vocabulary_size_approx(spark, folder).collect()
    assert {(row.scope, row.app_name): row.tokens for row in estimates} == {
        scope: len(tokens) for scope, tokens in tokens_by_scope.items()
    }
    for row in estimates:
        distinct_count = len(set(tokens_by_scope[row.scope, row.app_name]))
        assert row.distinct_tokens == pytest.approx(distinct_count, rel=0.02)
