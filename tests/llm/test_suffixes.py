"""Tests for byte-level substring deduplication against brute-force sliding-window counts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmill.llm import queries
from reviewmill.llm.suffix_sort import SUFFIXES_PER_CHUNK, radix_singletons
from reviewmill.llm.suffixes import remove_repeated_bytes
from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_edge_case_rows,
    generate_paragraph,
    create_texts_df,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    collect_rows,
    session_settings,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 255]), min_size=14, max_size=90),
    st.integers(1, 14),
)
def test_radix_singletons_flags_unique_windows(values, depth):
    data = np.array(values, np.uint8)
    suffixes = np.arange(len(values) - depth + 1)
    windows = [tuple(values[offset : offset + depth]) for offset in suffixes]
    counts = Counter(windows)
    is_unique = radix_singletons(data, suffixes, np.zeros_like(suffixes), depth)
    assert is_unique.tolist() == [counts[window] == 1 for window in windows]


def assert_equals_brute_force(
    spark, rows: list[tuple], depth: int, bucket_limit: int
) -> None:
    actual = collect_rows(
        remove_repeated_bytes(create_texts_df(spark, rows), depth, bucket_limit)
    )
    reference_results = remove_duplicate_substrings([text for _, text in rows], depth)
    expected = [
        {
            "doc_id": doc_id,
            "text": text and kept_bytes.decode(errors="replace"),
            "n_bytes": len((text or "").encode()),
            "removed_spans": removed_spans,
            "kept_bytes": kept_bytes,
        }
        for (doc_id, text), (kept_bytes, removed_spans) in zip(rows, reference_results)
    ]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )
    assert_input_columns_preserved(actual)


def test_handles_thresholds_overlaps_frequent_passages_and_edge_cases(spark):
    rng = random.Random(0)
    edge_case_rows = make_edge_case_rows()
    passage, at_threshold, below_threshold, split_passage = (
        generate_paragraph(rng, 6) for _ in range(4)
    )
    texts = [
        f"{generate_paragraph(rng, 2, 'cc')}{passage}{generate_paragraph(rng, n % 4, 'cc')}"
        for n in range(60)
    ]
    texts += [
        f"{marker}{part}{marker}"
        for marker in "12"
        for part in (at_threshold[:200], below_threshold[:199])
    ]
    texts += [
        split_passage[:150],
        split_passage[150:300],
        split_passage[:300],
        "y" * 200,
        "z" * 201,
        "abc" * 900,
    ]
    texts += [
        "é" * 40_000,
        edge_case_rows[5][1][SUFFIXES_PER_CHUNK - 100 : SUFFIXES_PER_CHUNK + 300],
    ]
    assert_equals_brute_force(
        spark, [*enumerate(texts), *edge_case_rows], 200, bucket_limit=500
    )


@pytest.mark.parametrize(("depth", "plan"), [(9, {}), (21, NO_BROADCAST_CONF)])
def test_random_small_alphabet_texts_match_brute_force(spark, depth, plan):
    rng = random.Random(depth)
    texts = [
        "".join(rng.choices("aéè", k=rng.randrange(2 * depth))) for _ in range(depth**2)
    ]
    with session_settings(spark, plan):
        assert_equals_brute_force(spark, list(enumerate(texts)), depth, bucket_limit=30)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_texts_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tiny_dir):
    doc_ids, texts = zip(
        *queries.read_documents(spark, tiny_dir).select("doc_id", "text").collect()
    )
    sizes = [len(text.encode()) for text in texts]
    assert sorted(queries.deduplicated_bytes(spark, tiny_dir).collect()) == sorted(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, (kept_bytes, removed_spans) in zip(
            doc_ids, sizes, remove_duplicate_substrings(texts, 200)
        )
    )
