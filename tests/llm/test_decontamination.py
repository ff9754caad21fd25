"""Tests for benchmark overlap against a brute-force sliding-window comparison."""

from __future__ import annotations

import math
import random
import re

import pytest

from reviewmill.llm import decontamination, queries, queries_sql
from reviewmill.llm.decontamination import drop_contaminated, find_contamination
from reviewmill.workspace import create_local_dataframe
from tests.llm.brute_force import lower_ascii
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

ITEMS_SCHEMA = "item_id long, text string"


def split_normalised_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def overlap(
    doc_id: int | None, text: str | None, items: list[tuple], containment: float
) -> dict:
    words, hits = split_normalised_words(text), set()
    for item_id, item in (
        (item_id, split_normalised_words(item)) for item_id, item in items
    ):
        window_size, ngram_size = min(len(item), 10), min(len(item), 3)
        offsets = range(window_size - ngram_size + 1)
        for item_start in (
            range(len(item) - window_size + 1) if set(item) & set(words) else ()
        ):
            for start in range(len(words) - window_size + 1):
                item_window, doc_window = (
                    item[item_start : item_start + window_size],
                    words[start : start + window_size],
                )
                num_matches = sum(
                    item_window[i : i + ngram_size] == doc_window[i : i + ngram_size]
                    for i in offsets
                )
                if num_matches >= math.ceil(containment * len(offsets)):
                    hits.add((item_id, start, start + window_size))
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_hit": len({i for _, start, end in hits for i in range(start, end)}),
        "spans": [{"start": a, "end": b} for a, b in sorted({hit[1:] for hit in hits})],
        "items": sorted({hit[0] for hit in hits} - {None}),
    }


@pytest.mark.parametrize(
    ("containment", "large"), [(1.0, False), (1.0, True), (0.6, False)]
)
def test_find_contamination_matches_brute_force(spark, monkeypatch, containment, large):
    rng = random.Random(0)

    def generate_text(count: int) -> str:
        return "".join(
            rng.choice("pPqq") + rng.choice([" ", "_", ", "]) for _ in range(count)
        )

    long_word = "abcdefgh{}ijklmnop"
    items = [
        (item_id, generate_text(count))
        for item_id, count in enumerate([25, 12, 10, 9, 7])
    ]
    items += [
        (10, "Alone"),
        (11, "two WÖRDS"),
        (12, None),
        (13, "..."),
        (None, "no id"),
    ]
    items += [items[1], (14, items[2][1]), (15, long_word.format("x"))]
    texts = [generate_text(rng.randrange(40)) for _ in range(80)]
    texts += [
        "alone, not lonely; ALONE",
        "two wÖrds two wörds two",
        "no id",
        long_word.format("y"),
    ]
    rows = [*enumerate(texts), (80, texts[80]), (None, "alone"), *make_edge_case_rows()]
    if large:
        monkeypatch.setattr(decontamination, "_MAX_FILTER_CELLS", 1)
    with session_settings(spark, NO_BROADCAST_CONF if large else {}):
        input_dfs = create_texts_df(spark, rows), create_local_dataframe(
            spark, items, ITEMS_SCHEMA
        )
        actual = collect_rows(find_contamination(*input_dfs, containment=containment))
    assert 10 < sum(row["n_hit"] > 0 for row in actual) < 80
    assert_same_rows(actual, [overlap(*row, items, containment) for row in rows])


def test_contamination_at_end_of_long_document_drops_only_that_document(spark):
    rows = make_edge_case_rows()
    benchmark_df = create_local_dataframe(
        spark, [(1, " ".join(rows[5][1].split()[-10:]))], ITEMS_SCHEMA
    )
    clean_rows = collect_rows(
        drop_contaminated(create_texts_df(spark, rows), benchmark_df)
    )
    assert [(row["doc_id"], row["text"]) for row in clean_rows] == rows[:5] + rows[6:]
    assert_input_columns_preserved(clean_rows)
    assert find_contamination(create_texts_df(spark, []), benchmark_df).collect() == []


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        create_texts_df(spark, [(1, "a b")]),
        create_local_dataframe(spark, [], ITEMS_SCHEMA),
    )
    assert result_df.collect() == [(1, 2, 0, [], [])]


def test_benchmark_overlap_query_matches_reference_sql(spark, data_dir, corpus_sql):
    expected = corpus_sql(queries_sql.BENCHMARK_OVERLAP)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)
