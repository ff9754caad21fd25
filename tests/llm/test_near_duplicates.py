"""Tests for masks, buckets, connected components and SimHash groups against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from reviewmill.llm import queries
from reviewmill.llm.components import connected_components
from reviewmill.llm.hamming import build_buckets, covering_masks, pigeonhole_masks
from reviewmill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from reviewmill.workspace import materialize, create_local_dataframe
from tests.llm.brute_force import hamming_distance, simhash, find_connected_components
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_edge_case_rows,
    create_texts_df,
    generate_words,
)
from tests.support import NO_BROADCAST_CONF, collect_rows, session_settings


@pytest.mark.parametrize("family", [covering_masks, pigeonhole_masks])
@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_some_mask_excludes_all_flipped_bits_within_radius(family, radius):
    masks = family(range(64), radius)
    for flipped_bits in combinations([1 << bit for bit in range(64)], radius):
        assert not all(mask & sum(flipped_bits) for mask in masks)


@pytest.mark.parametrize("family", [covering_masks, pigeonhole_masks])
def test_oversized_buckets_are_split_without_losing_pairs(spark, family):
    rng = random.Random(0)
    variable_bits = [1 << bit for bit in rng.sample(range(63), 16)]
    fingerprints = {
        -1 ^ sum(rng.sample(variable_bits, rng.randrange(5))) for _ in range(500)
    }
    fingerprints_df = materialize(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long")
    )
    buckets = (
        build_buckets(fingerprints_df, family, 2, 40)
        .select("members.fingerprint")
        .toArrow()[0]
        .to_pylist()
    )
    assert max(map(len, buckets)) <= 40
    candidate_pairs = {
        pair for members in buckets for pair in combinations(sorted(members), 2)
    }
    expected_pairs = {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= 2
    }
    assert expected_pairs and expected_pairs <= candidate_pairs


def test_connected_components_of_shuffled_chain_and_large_star(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((9_999, leaf) for leaf in range(500, 2_000)),
        (300, 300),
    ] * 2
    rng.shuffle(edges)
    with session_settings(spark, NO_BROADCAST_CONF):
        actual = connected_components(
            create_local_dataframe(spark, edges, "a long, b long"), 600
        ).collect()
    expected = [(node, -100) for node in range(-99, 100)]
    assert sorted(actual) == expected + [
        (node, 500) for node in [*range(501, 2_000), 9_999]
    ]


def compute_expected_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [simhash(text) for _, text in rows]
    roots = find_connected_components(
        fingerprints, lambda left, right: hamming_distance(left, right) <= 2
    )
    ids_by_root = {root: set() for root in roots.values()}
    for (doc_id, _), fp in zip(rows, fingerprints):
        ids_by_root[roots[fp]] |= {doc_id} - {None}
    return [
        (row[0], fp, min(ids_by_root[roots[fp]], default=None))
        for row, fp in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def variants() -> list[tuple]:
    """Return successive one-word edits of a text, case variants of short texts, and edge cases."""
    rng = random.Random(0)
    words = generate_words(rng, 500)
    texts = ["A", "a", "Two Words", "two\twords", "É", "é"]
    for _ in range(150):
        words[rng.randrange(500)] = generate_words(rng, 1)[0]
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return [*enumerate(texts, -5), *make_edge_case_rows()]


def test_groups_match_brute_force(spark, variants):
    actual = near_duplicate_groups(
        create_texts_df(spark, variants), bucket_limit=4
    ).collect()
    expected = compute_expected_components(variants)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 30
    assert Counter(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark, variants):
    actual = collect_rows(drop_near_duplicates(create_texts_df(spark, variants)))
    expected = {
        row
        for row, group in zip(variants, compute_expected_components(variants))
        if row[0] == group[2]
    }
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)
    assert_input_columns_preserved(actual)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_texts_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tiny_dir):
    rows = queries.read_documents(spark, tiny_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in compute_expected_components(rows)
    ]
    assert sorted(
        queries.near_duplicate_documents(spark, tiny_dir).collect()
    ) == sorted(expected)
