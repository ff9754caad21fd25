"""Tests for URL classification with site rules and mined rules on synthetic URLs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest

from reviewmill.llm import queries
from reviewmill.llm.urls import ALLOW, BLOCK, classify_urls, mine_rules, site_rules
from reviewmill.workspace import create_local_dataframe
from tests.llm.corpora import create_texts_df

LABELLED_URLS_SCHEMA = "url string, verdict string"
URL_CASES = {
    "https://WWW.Example.ORG/es/1?q#f": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", BLOCK),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
    "http://example.org?next=x://com/de/": ("example.org", "", None, ALLOW),
    "ftp://com/de/\nÄ": ("com", "/de/\nÄ", "com/de/", BLOCK),
    "http://Ä.com:80/de/": ("Ä.com:80", "/de/", None, ALLOW),
    "x://"
    + "a." * 50_000
    + "com/fr/": ("a." * 50_000 + "com", "/fr/", "com/fr/", ALLOW),
    "example.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def create_pages_df(spark, rows):
    column_mapping = {
        "doc_id": "page_id",
        "text": "url",
        "data": "host",
        "raw": "verdict",
        "own": "basket",
    }
    return create_texts_df(spark, rows).withColumnsRenamed(column_mapping)


def test_longest_matching_site_rule_classifies_edge_case_urls(spark):
    site_rules_df = site_rules(spark, queries.SITE_RULES)
    empty_rules_df = mine_rules(create_local_dataframe(spark, [], LABELLED_URLS_SCHEMA))
    rows = list(zip([None, *range(len(URL_CASES) - 1)], URL_CASES))
    actual = classify_urls(
        create_pages_df(spark, rows * 2), site_rules_df, empty_rules_df
    ).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        (*row, *URL_CASES[row[1]]) for row in rows
    )
    assert (
        classify_urls(
            create_pages_df(spark, []), site_rules(spark, {}), empty_rules_df
        ).collect()
        == []
    )


@pytest.mark.parametrize("basket_size", [12, 3, 0])
def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark, basket_size):
    rng = random.Random(0)

    def generate_example(page_id: int) -> tuple[str, str, list[str]]:
        host = rng.choice(["news", "shop", "casino"])
        path = rng.sample("abcdef", 2)
        verdict = (
            BLOCK if host == "casino" or (host == "shop" and "a" in path) else ALLOW
        )
        tokens = [
            f"host:{host}",
            "host:test",
            *(f"path:{part}" for part in sorted(path)),
        ]
        return f"http://{host}.test/{'-'.join(path)}/{page_id}", verdict, tokens

    training = [generate_example(n) for n in range(400)]
    unseen = [generate_example(n) for n in range(400, 600)]
    support_counts = Counter(
        (itemset, verdict)
        for _, verdict, tokens in training
        for size in (1, 2, 3)
        for itemset in combinations(tokens, size)
    )
    strong_rules = {
        rule: (count, confidence)
        for rule, count in support_counts.items()
        if count >= 8
        and (
            confidence := count
            / (support_counts[rule[0], ALLOW] + support_counts[rule[0], BLOCK])
        )
        >= 0.9
    }
    expected = {
        (tokens, verdict): scores
        for (tokens, verdict), scores in strong_rules.items()
        if not any(
            {*itemset} < {*tokens} and other_scores[1] >= scores[1]
            for (itemset, _), other_scores in strong_rules.items()
        )
    }

    labels = (
        [row[:2] for row in training]
        + [training[0][:2]] * 300
        + [(None, BLOCK), ("x", None)]
    )
    labelled_df = create_local_dataframe(spark, labels, LABELLED_URLS_SCHEMA)
    rules_df = mine_rules(labelled_df, min_support=0.02, basket_size=basket_size)
    assert {
        (tuple(row.tokens), row.verdict): row[-2:] for row in rules_df.collect()
    } == expected
    assert (("host:shop", "path:a"), BLOCK) in expected

    pages_df = create_pages_df(spark, [(i, row[0]) for i, row in enumerate(unseen)])
    for row in classify_urls(
        pages_df, site_rules(spark, {"casino.test/b": ALLOW}), rules_df
    ).collect():
        is_allowlisted = row.url.startswith("http://casino.test/b")
        assert row.verdict == (ALLOW if is_allowlisted else unseen[row.page_id][1])
        assert (
            row.rule_tokens
            if row.verdict == BLOCK
            else bool(row.rule) == is_allowlisted
        )


def test_mining_avoids_combinatorial_explosion_on_long_shared_url_prefix(spark):
    base_url = "http://ads.test/" + "/".join(f"part{i}" for i in range(60))
    labels = [(f"{base_url}/{i}", BLOCK) for i in range(50)]
    rules = mine_rules(
        create_local_dataframe(spark, labels, LABELLED_URLS_SCHEMA)
    ).collect()
    assert rules and {(len(row.tokens), *row[2:]) for row in rules} == {
        (1, BLOCK, 50, 1)
    }


def test_mining_combines_individually_uninformative_tokens_in_long_urls(spark):
    base_url = "http://ads.test/" + "/".join(f"part{i}" for i in range(60))
    labels, expected = [], set()
    for bits in product((0, 1), repeat=3):
        segments = [f"{name}{bit}" for name, bit in zip("xyz", bits)]
        verdict = BLOCK if sum(bits) % 2 else ALLOW
        labels += [(f"{base_url}/{'/'.join(segments)}?{i}", verdict) for i in range(5)]
        expected.add((tuple(f"path:{segment}" for segment in segments), verdict, 5, 1))
    rules = mine_rules(
        create_local_dataframe(spark, labels, LABELLED_URLS_SCHEMA)
    ).collect()
    assert sorted((tuple(row.tokens), *row[2:]) for row in rules) == sorted(expected)


def test_query_classifies_every_page(spark, data_dir, corpus_sql):
    results_by_id = {
        row.page_id: row for row in queries.url_verdicts(spark, data_dir).collect()
    }
    pages = corpus_sql("SELECT page_id, url FROM pages")
    assert len(results_by_id) == len(pages) and any(
        row.rule_tokens for row in results_by_id.values()
    )
    for page in pages:
        row = results_by_id[page["page_id"]]
        assert (
            page["url"]
            .split("://")[1]
            .lower()
            .startswith((row.host + row.path).lower())
        )
        matching_rules = [
            rule
            for rule in queries.SITE_RULES
            if f".{rule}" in f".{row.host}{row.path}"
        ]
        assert row.rule == max(matching_rules, key=len, default=None)
        assert (
            row.verdict
            == queries.SITE_RULES.get(row.rule, row.verdict)
            in (ALLOW, BLOCK)
        )
        assert row.confidence is None or row.confidence >= 0.9
