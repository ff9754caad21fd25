"""Tests for passage deduplication on synthetic sentences against a sequential corpus scan."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from reviewmill.llm import queries
from reviewmill.llm.sentences import remove_repeated_passages
from tests.llm.corpora import (
    assert_input_columns_preserved,
    make_edge_case_rows,
    generate_paragraph,
    generate_sentence,
    create_texts_df,
)
from tests.support import collect_rows


def test_removes_sentences_in_later_duplicate_spans(spark):
    rng = random.Random(0)
    sentence_pool = [
        generate_sentence(rng, n_words) + " "
        for n_words in (1, 1, 2, 5, 6, 9, 14, 14, 30)
    ]
    documents = [rng.choices(sentence_pool, k=rng.randrange(12)) for _ in range(120)]

    def meets_min_length(span: tuple[str, ...]) -> bool:
        n_words = len("".join(span).split())
        return n_words >= 25 or (len(span) >= 3 and n_words >= 12)

    seen, expected = set(), []
    for sentences in documents:
        duplicate_indices, n_sentences = set(), len(sentences)
        for start, end in combinations(range(n_sentences + 1), 2):
            span = tuple(sentences[start:end])
            if span in seen and meets_min_length(span):
                duplicate_indices.update(range(start, end))
            seen.add(span)
        text = "".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
        expected.append((text, n_sentences, len(duplicate_indices)))

    rows = list(enumerate(map("".join, documents)))[::-1]
    actual_df = remove_repeated_passages(create_texts_df(spark, rows)).orderBy("doc_id")
    assert (
        actual_df.select("text", "n_sentences", "n_removed_sentences").collect()
        == expected
    )


def test_preserves_edge_case_rows_and_removes_reformatted_duplicate(spark):
    rng = random.Random(5)
    rows = make_edge_case_rows()
    prefix = "😀 " + generate_paragraph(rng, 2) + "\n"
    suffix = generate_paragraph(rng, 2)
    passage = "!  ".join(rows[5][1].split(". ")[-4:]).upper() + " "
    short_duplicates = [(1, "Yes. No. Well."), (2, "Yes. No. Well.")]
    documents_df = create_texts_df(
        spark, [*rows, *short_duplicates, (2_000, prefix + passage + suffix)]
    )
    actual = collect_rows(remove_repeated_passages(documents_df))
    expected = [*rows, *short_duplicates, (2_000, prefix + suffix)]
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)
    assert [row["removed_spans"] for row in actual if row["removed_spans"]] == [
        [{"start": len(prefix), "end": len(prefix + passage)}]
    ]
    assert_input_columns_preserved(actual)
    assert remove_repeated_passages(create_texts_df(spark, [])).collect() == []


def test_removes_long_duplicate_that_starts_and_ends_mid_sentence(spark):
    rng, texts, expected = random.Random(2), [], []
    for lengths in [(18, 9, 9, 24), (24, 3, 23), (30, 30), (70,), (24, 3, 22)]:
        passage = " ".join(
            generate_sentence(rng, n_words) for n_words in lengths
        ).removesuffix(".")
        first = f"One {passage} two."
        later = f"Three 😀 {passage} four."
        texts += [first, later]
        expected += [
            (first, 0),
            ("Three 😀 four.", len(lengths)) if sum(lengths) >= 50 else (later, 0),
        ]
    texts.append(generate_sentence(rng, 50))
    expected.append((texts[-1], 0))
    actual_df = remove_repeated_passages(
        create_texts_df(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    assert actual_df.select("text", "n_removed_sentences").collect() == expected


def test_query_empties_later_duplicate_documents(spark, data_dir, corpus_sql):
    results_by_id = {
        row.doc_id: row
        for row in queries.deduplicated_passages(spark, data_dir).collect()
    }
    documents = corpus_sql(
        "SELECT *, min(doc_id) OVER (PARTITION BY text) AS first FROM documents"
    )
    duplicates = [
        row
        for row in documents
        if row["doc_id"] > row["first"] and row["n_chars"] > 400
    ]
    assert len(results_by_id) == len(documents) and duplicates
    assert {results_by_id[row["doc_id"]].text for row in duplicates} == {""}
    for row in documents:
        result = results_by_id[row["doc_id"]]
        assert (result.text == row["text"]) == (result.n_removed_sentences == 0)
