"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewmill.workspace import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "count data doc_key document fingerprint found leak line lines origin own plan rank raw "
    "Results root usage variant"
).split()

SYLLABLES = {
    "aa": "ka lo mi tu ne so ra pi".split(),
    "bb": "sch ü ber ung ach tz ei ß".split(),
    "cc": "да ни ло ве ку ри сто мя".split(),
}


def generate_words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def generate_sentence(rng: random.Random, num_words: int = 9, lang: str = "aa") -> str:
    return " ".join(generate_words(rng, num_words, lang)).capitalize() + "."


def generate_paragraph(rng: random.Random, num_sentences: int, lang: str = "aa") -> str:
    return " ".join(generate_sentence(rng, lang=lang) for _ in range(num_sentences))


def create_texts_df(spark: SparkSession, rows) -> DataFrame:
    """Create a (doc_id, text) DataFrame and add each conflicting column, set to its own name."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").coalesce(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, a very long text, a duplicate row and non-unique IDs."""
    rng = random.Random(1)
    duplicate_text = generate_paragraph(rng, 5)
    return [
        (1_000, None),
        (1_001, ""),
        (1_002, " \t\n\x0b\r"),
        (1_003, "12 + 34 = ?"),
        (1_004, "Ünï\u00a0cödé 😀 K\x00L"),
        (1_005, "\n".join(generate_paragraph(rng, 400) for _ in range(8))),
        (1_006, duplicate_text),
        (1_006, duplicate_text),
        (1_007, generate_paragraph(rng, 5)),
        (1_007, generate_paragraph(rng, 5, "cc")),
        (None, generate_paragraph(rng, 5)),
        (None, None),
    ]


def assert_input_columns_preserved(rows: list[dict]) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
