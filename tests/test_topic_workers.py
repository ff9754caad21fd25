"""Tests for the Python workers needed per task to encode synthetic reviews for a topic model."""

from __future__ import annotations

from unittest import mock

from reviewmill.models.features import TermCounts
from reviewmill.plans import topics
from reviewmill.workspace import materialize, create_local_dataframe


def test_encoding_plan_has_single_python_eval_node(spark, monkeypatch, capsys):
    rows = [("a", ["x", "y", "x"]), ("b", []), ("c", ["x"])]
    corpus_df = materialize(
        create_local_dataframe(spark, rows, "review_id string, terms array<string>")
    )
    monkeypatch.setattr(
        topics, "materialize", materialize_spy := mock.Mock(wraps=materialize)
    )
    bow_df = topics._build_bags_of_words(corpus_df, TermCounts.fit(corpus_df))
    assert {row.review_id: row.features.values for row in bow_df.collect()} == {
        "a": [2, 1],
        "c": [1],
    }

    materialize_spy.call_args.args[0].explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
