"""Tests for source mixing: target sizes against a reference implementation, and resampling."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reviewmill.llm import queries
from reviewmill.llm.documents import word_count
from reviewmill.llm.mixing import (
    resample_sources,
    repetition_rates,
    source_sizes,
    assign_weights_round_robin,
    with_best_seeds,
)
from reviewmill.workspace import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_edge_case_rows,
    create_texts_df,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    collect_rows,
    session_settings,
)

# Document count per source. Capping 'B' pushes 'b' over its own cap, and 'empty' has no words.
SOURCES = {"B": 20, "a": 3_000, "aa": 900, "b": 760, "empty": 5, "é": 900, None: 400}


def compute_repetition_rates(documents_df, size):
    return repetition_rates(
        assign_weights_round_robin(
            source_sizes(documents_df, size), queries.SOURCE_WEIGHTS
        )
    )


def test_resampling_meets_capped_targets_regardless_of_query_plan(spark):
    sources = Counter(SOURCES).elements()
    rows = [
        (i, source, 0 if source == "empty" else 10) for i, source in enumerate(sources)
    ]
    documents_df = create_local_dataframe(
        spark, rows, "doc_id long, source string, size long"
    )
    rates_df = compute_repetition_rates(documents_df, col("size"))
    sizes = {
        source: 10 * count * (source != "empty") for source, count in SOURCES.items()
    }
    targets = brute_force.compute_target_sizes(sizes, queries.SOURCE_WEIGHTS)
    assert dict(rates_df.select("source", "target").collect()) == pytest.approx(targets)

    resampled = collect_rows(resample_sources(documents_df, rates_df))
    copies = Counter(row["doc_id"] for row in resampled)
    assert all(
        row["rate"] - 1 < copies[row["doc_id"]] < row["rate"] + 1 <= 4
        for row in resampled
    )
    assert len({(row["doc_id"], row["copy"]) for row in resampled}) == len(resampled)
    source_counts = Counter(row["source"] for row in resampled)
    assert {source: 10 * source_counts[source] for source in SOURCES} == pytest.approx(
        targets, rel=0.12
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(
            resample_sources(documents_df.repartition(5), rates_df), resampled
        )
    assert (
        Counter(
            row.doc_id
            for row in resample_sources(documents_df, rates_df, seed=1).collect()
        )
        != copies
    )


def test_selects_seed_with_smallest_target_error_per_source(spark):
    rows = [
        (i, ["a", "b", None][i % 3], 900 if i < 9 else i % 40 or None)
        for i in range(240)
    ]
    documents_df = create_local_dataframe(
        spark, rows, "doc_id long, source string, size long"
    )
    rates_df = compute_repetition_rates(documents_df, col("size"))
    seeds = range(5)
    targets = dict(rates_df.select("source", "target").collect())

    def compute_errors(resampled_df) -> dict:
        totals = dict(resampled_df.groupBy("source").agg(F.sum("size")).collect())
        return {
            source: abs(totals[source] - target) for source, target in targets.items()
        }

    errors_by_seed = [
        compute_errors(resample_sources(documents_df, rates_df, seed)) for seed in seeds
    ]
    min_errors = {
        source: min(errors[source] for errors in errors_by_seed) for source in targets
    }
    assert min_errors not in errors_by_seed
    for conf in ({}, NO_BROADCAST_CONF):
        with session_settings(spark, conf):
            seeded_rates_df = with_best_seeds(
                rates_df, documents_df, col("size"), seeds
            )
            assert (
                compute_errors(
                    resample_sources(documents_df, seeded_rates_df, col("seed"))
                )
                == min_errors
            )


def test_single_source_samples_edge_case_rows_once_and_empty_input_returns_no_rows(
    spark,
):
    documents_df = create_texts_df(spark, make_edge_case_rows()).withColumn(
        "source", lit(None).cast("string")
    )
    actual = collect_rows(
        resample_sources(
            documents_df, compute_repetition_rates(documents_df, word_count())
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        make_edge_case_rows()
    )
    assert_input_columns_preserved(actual)
    assert (
        resample_sources(
            documents_df.limit(0),
            compute_repetition_rates(documents_df.limit(0), word_count()),
        ).collect()
        == []
    )


def test_source_mixture_query_reports_every_document_without_python_udfs(
    spark, data_dir, corpus_sql, capsys
):
    report_df = queries.source_mixture(spark, data_dir)
    report_df.explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow", "RDD"))

    documents = corpus_sql("FROM documents")
    sizes = Counter()
    for row in documents:
        row["size"] = len(brute_force.split_words(row["text"]))
        sizes[row["source"]] += row["size"]
    targets = brute_force.compute_target_sizes(sizes, queries.SOURCE_WEIGHTS)
    by_id = {row.doc_id: row for row in report_df.collect()}
    assert len(by_id) == len(documents)
    totals = dict(report_df.groupBy("source").agg(F.sum("taken")).collect())
    assert totals == pytest.approx(targets, rel=0.1)
    for row in documents:
        _, *reported_sizes, sampled_size, copies, source = by_id[row["doc_id"]]
        assert reported_sizes == pytest.approx(
            [row["size"], sizes[source], targets[source]]
        )
        assert (
            sampled_size == copies * row["size"]
            and abs(copies - targets[source] / sizes[source]) < 1
        )
