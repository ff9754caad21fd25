"""Tests for fuzzy line deduplication against an all-pairs comparison of synthetic lines."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewmill.llm import queries
from reviewmill.llm.edits import EncodedLines, are_similar, edit_distance
from reviewmill.llm.lines import FINGERPRINT_BITS, MAX_DISTANCE, remove_repeated_lines
from tests.llm.brute_force import levenshtein, find_connected_components
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_edge_case_rows,
    generate_paragraph,
    create_texts_df,
)
from tests.support import (
    NO_BROADCAST_CONF,
    collect_rows,
    session_settings,
    override_core_count,
)


@settings(deadline=None, database=None)
@given(st.text("abé ", max_size=90), st.text("abé ", max_size=90))
def test_bit_vector_edit_distance_matches_levenshtein(left, right):
    assert edit_distance(left, right) == levenshtein(left, right)


def test_long_line_similarity_uses_exact_edit_distance():
    rng = random.Random(0)
    first, second, third = (generate_paragraph(rng, count) for count in (4, 1, 12))
    left = first + second + third
    right = first + third + second
    similarity = 1 - levenshtein(left, right) / len(left)
    assert are_similar(left, right, similarity) and not are_similar(
        left, right, similarity + 1e-3
    )
    long_text = generate_paragraph(rng, 20_000)
    assert are_similar(
        f"a{long_text}b", f"c{long_text[:600_000]}d{long_text[600_000:]}e", 0.99
    )


@pytest.mark.parametrize("length", [12, 60, 200])
def test_batch_candidate_filter_has_no_false_negatives(length):
    rng = random.Random(length)
    # Synthetic lines, each derived from the previous one by a single random edit.
    lines = ["".join(rng.choices("abcé я😀", k=length))]
    for _ in range(90):
        line = lines[-1]
        pos = rng.randrange(len(lines[-1]))
        lines.append(line[:pos] + rng.choice(["", "é", "a", "bя"]) + line[pos + 1 :])
    lines.sort(key=len)
    pairs = [(i, j) for i in range(len(lines)) for j in range(i)]
    similar_pairs = {(i, j) for i, j in pairs if are_similar(lines[i], lines[j], 0.8)}
    candidates = EncodedLines(pa.array(lines)).possibly_similar(np.array(pairs), 0.8)
    assert similar_pairs and similar_pairs <= set(
        map(tuple, candidates.tolist())
    ) < set(pairs)


def normalise_line(line: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def deduplicate_lines_brute_force(texts: list[str], min_similarity: float) -> list[str]:
    lines = sorted(
        {normalise_line(line) for text in texts for line in text.split("\n")} - {""}
    )
    char_counts = {line: Counter(line) for line in lines}

    def is_near_duplicate(left: str, right: str) -> bool:
        max_edits = (1 - min_similarity) * max(len(left), len(right)) + 1e-9
        if (
            abs(len(left) - len(right)) > max_edits
            or (char_counts[left] - char_counts[right]).total() > max_edits
        ):
            return False
        return edit_distance(left, right) <= max_edits

    components = find_connected_components(lines, is_near_duplicate)
    seen = Counter()

    def should_keep(line: str) -> bool:
        seen[component := components.get(normalise_line(line))] += 1
        return component is None or seen[component] == 1

    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


@pytest.mark.parametrize(
    ("min_similarity", "bucket_limit", "plan"),
    [(0.8, 512, {}), (0.995, 24, NO_BROADCAST_CONF)],
)
def test_keeps_one_line_per_connected_component(
    spark, min_similarity, bucket_limit, plan
):
    rng = random.Random(0)

    def add_typos(line: str) -> str:
        for pos in rng.sample(range(len(line)), rng.randrange(4)):
            line = f"{line[:pos]}x{line[pos + 1 :]}"
        return line

    lines = [
        add_typos(line)
        for line in (generate_paragraph(rng, 7), generate_paragraph(rng, 12))
        for _ in range(50)
    ]
    lines += ["Read more!", "read   MORE", "", "---", "---", "Page 1", "Page 2"] * 3
    lines += [generate_paragraph(rng, 2) for _ in range(29)] + [
        "ha " * count for count in range(4, 40, 3)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 3]) for i in range(0, len(lines), 3)]
    expected = deduplicate_lines_brute_force(texts, min_similarity)
    assert expected not in (
        deduplicate_lines_brute_force(texts, 1.0),
        deduplicate_lines_brute_force(texts, 0.0),
    )

    with session_settings(spark, plan):
        documents_df = create_texts_df(spark, list(enumerate(texts))[::-1])
        result_df = remove_repeated_lines(
            documents_df, MAX_DISTANCE, min_similarity, bucket_limit
        )
        assert [row.text for row in result_df.orderBy("doc_id").collect()] == expected


@pytest.mark.parametrize("settings", [{}, {"max_distance": FINGERPRINT_BITS}])
def test_removes_near_duplicates_down_to_similarity_threshold(spark, settings):
    rng, texts = random.Random(0), []
    # Synthetic lines, each with a copy that has typos in up to a quarter of its characters.
    for length in (10, 30, 80, 200, 510, 900):
        for typo_rate in (0.05, 0.1, 0.15, 0.2, 0.25):
            line = normalise_line(generate_paragraph(rng, 20))[:length].strip()
            typos = set(rng.sample(range(len(line)), int(typo_rate * len(line))))
            texts += [
                line,
                "".join("x" if pos in typos else char for pos, char in enumerate(line)),
            ]
        texts.append(line[len(line) // 6 :])
    expected = deduplicate_lines_brute_force(texts, 0.8)
    assert expected.count("") >= 30
    result_df = remove_repeated_lines(
        create_texts_df(spark, list(enumerate(texts))), **settings
    )
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == expected


def test_detects_near_duplicates_of_511_and_513_bytes(spark):
    line = normalise_line(generate_paragraph(random.Random(0), 12))[:510] + "a"
    result_df = remove_repeated_lines(
        create_texts_df(spark, [(0, line), (1, line + "ka")])
    )
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == [line, ""]


def test_preserves_edge_case_rows_and_empties_later_duplicate(spark):
    rows = make_edge_case_rows()
    actual = collect_rows(
        remove_repeated_lines(
            create_texts_df(spark, [*rows, (2_000, rows[5][1].upper())])
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        [*rows, (2_000, "")]
    )
    counts = {row["doc_id"]: (row["n_lines"], row["n_removed_lines"]) for row in actual}
    assert [counts[n] for n in (1_000, 1_001, 1_005, 2_000)] == [
        (0, 0),
        (0, 0),
        (8, 0),
        (8, 8),
    ]
    assert_input_columns_preserved(actual)


def test_deduplicated_lines_query_matches_brute_force(spark, tiny_dir):
    texts = [
        row.text
        for row in queries.read_documents(spark, tiny_dir).sort("doc_id").collect()
    ]
    actual = queries.deduplicated_lines(spark, tiny_dir).sort("doc_id").collect()
    assert [row.text for row in actual] == deduplicate_lines_brute_force(texts, 0.8)


def test_many_buckets_are_shuffled_in_batches(spark, monkeypatch):
    rng, batch_sizes = random.Random(0), []
    # Synthetic lines of equal length, each with a copy that has a typo.
    originals = ["".join(rng.choices("abcdefghijklmnop", k=40)) for _ in range(120)]
    texts = originals + [f"x{line[1:]}" for line in originals]

    def group_by_spy(df, *columns):
        if columns == ("band", "low", "high"):
            batch_sizes.append(df.count())
        return original_group_by(df, *columns)

    documents_df = create_texts_df(spark, list(enumerate(texts)))
    original_group_by = type(documents_df).groupBy
    monkeypatch.setattr(type(documents_df), "groupBy", group_by_spy)
    with override_core_count(4):
        result_df = remove_repeated_lines(documents_df, bucket_limit=60)
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == originals + [
        ""
    ] * 120
    assert sum(batch_sizes) == 8 * len(texts) and max(batch_sizes) < 3 * len(texts)
