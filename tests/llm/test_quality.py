"""Tests for line-filtering rules and text statistics on synthetic and labelled texts."""

from __future__ import annotations

import numpy as np

from reviewmill.llm import queries, queries_sql
from reviewmill.llm.quality import clean_lines, with_text_statistics
from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_edge_case_rows,
    create_texts_df,
)
from tests.support import assert_same_rows, collect_rows

LINES = {
    "The river rose in the night, and by morning the lower fields were under water.": None,
    "Home > News > Weather": "navigation",
    "": None,
    "  Read more »": "navigation",
    "She asked: “Is x > y, or is it the other way round?”\r": None,
    "Copyright 2020. All Rights Reserved.": "boilerplate",
    "The court read the privacy policy closely" + ", line by line" * 15 + ".": None,
    "cheap shoes best price free delivery": "punctuation",
    "BUY!! NOW!! WHILE!! STOCKS!! LAST!!": "punctuation",
    "A paragraph may end with an address. Write to us. a@b.example": None,
    "雨が降っています。": None,
}


def test_clean_lines_applies_rules_and_rejects_documents_losing_over_half(spark):
    rows = [(1, "\n".join(LINES)), (2, "Fine.\nno end"), (3, "Fine.\nnoend")]
    mixed, mostly_removed, half_removed = collect_rows(
        clean_lines(create_texts_df(spark, rows))
    )
    assert mixed["text"] == "\n".join(line for line, rule in LINES.items() if not rule)
    assert mixed["removed_lines"] == [
        {"line_no": line_no, "rule": rule}
        for line_no, rule in enumerate(LINES.values())
        if rule
    ]
    assert [row["kept"] for row in (mixed, mostly_removed, half_removed)] == [
        True,
        False,
        True,
    ]
    assert (mostly_removed["lost_share"], half_removed["lost_share"]) == (6 / 11, 0.5)


def test_text_statistics_match_hand_computed_values(spark):
    text = "a b c d e f\n\n \n#é\u00a0x <\na b c d e f\n \nA b c d e"
    (row,) = with_text_statistics(create_texts_df(spark, [(1, text)])).collect()
    assert row.asDict().items() >= {
        ("n_words", 19),
        ("word_chars", 22),
        ("n_symbols", 2),
        ("n_dup_lines", 1),
        ("n_repeat_words", 12),
        ("base_failed", True),
    }


def test_handles_edge_cases_and_empty_input(spark):
    actual = collect_rows(
        clean_lines(with_text_statistics(create_texts_df(spark, make_edge_case_rows())))
    )
    assert_input_columns_preserved(actual)
    assert [row["n_words"] for row in actual] == [
        len(split_words(text)) for _, text in make_edge_case_rows()
    ]
    assert [row["doc_id"] for row in actual if not row["kept"]] == [
        1_000,
        1_001,
        1_002,
        1_004,
        None,
    ]
    assert [row["text"] for row in actual[:3]] == [
        text for _, text in make_edge_case_rows()[:3]
    ]
    assert clean_lines(with_text_statistics(create_texts_df(spark, []))).collect() == []


def test_query_matches_reference_sql_and_labels(spark, data_dir, corpus_sql):
    actual = collect_rows(queries.document_quality(spark, data_dir))
    expected = corpus_sql(queries_sql.TEXT_STATISTICS)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    kept_by_doc_id = {row["doc_id"]: row["kept"] for row in actual}
    for quality in (0, 1):
        labelled_rows = corpus_sql(f"FROM labels WHERE quality = {quality}")
        assert (
            np.mean([kept_by_doc_id[row["doc_id"]] == quality for row in labelled_rows])
            >= 0.95
        )
