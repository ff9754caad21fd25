"""Line-level quality filters: remove failing lines and flag documents that lose too much text.

Both operators run in a single pass over the documents without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    arrow_udf,
    coalesce,
    col,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    rtrim,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from reviewmill.llm.documents import (
    WORD,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)

# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
)
# Link labels that appear on a line of their own.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "home",
    "log in",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)

_MAX_BOILERPLATE_CHARS = 200
_THROUGH_LAST_SENTENCE = r"""(?s)^.*(?:[.!?…؟।]["'”’»)\]]*(?=\s|$)|[。！？])"""


def _has_high_pattern_density(
    line: Column, pattern: str, min_matches: int, chars_per_match: int
) -> Column:
    """Check for at least ``min_matches`` matches and one per ``chars_per_match`` characters."""
    threshold = greatest(lit(min_matches), length(line) / chars_per_match)
    return regexp_count(line, lit(pattern)) >= threshold


def is_navigation(line: Column) -> Column:
    """Detect standalone link labels, and menus or breadcrumbs made of short entries."""
    is_link_label = line.rlike(rf"(?iU)^\W*+(?:{'|'.join(NAVIGATION_PHRASES)})\W*+$")
    return is_link_label | _has_high_pattern_density(
        line, r"[|›•·>»](?<=\s.)(?=\s|$)", 2, 30
    )


def is_boilerplate(line: Column) -> Column:
    """Detect short boilerplate notices. Long lines are exempt, as prose may use the same phrases."""
    return (length(line) <= _MAX_BOILERPLATE_CHARS) & line.rlike(
        f"(?i)©|{'|'.join(BOILERPLATE_PHRASES)}"
    )


def is_badly_punctuated(line: Column) -> Column:
    """Check whether complete sentences cover under half of the line, or symbol runs are frequent."""
    sentence_chars = length(regexp_extract(line, _THROUGH_LAST_SENTENCE, 0))
    return (2 * sentence_chars < length(rtrim(line))) | _has_high_pattern_density(
        line, r"[!?#*$%&]{2,}", 2, 30
    )


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": is_badly_punctuated,
}


def clean_lines(
    documents: DataFrame,
    rules: Mapping[str, Callable[[Column], Column]] = LINE_RULES,
    max_lost_share: float = 0.5,
) -> DataFrame:
    """Remove lines that fail a rule from ``text``, and flag documents that lose too much.

    Adds ``removed_lines`` (each line's 0-based index and first failed rule), ``lost_share`` (the
    fraction of characters removed, counting only non-blank lines) and ``kept`` (whether that is at
    most ``max_lost_share``). Blank lines are preserved. A null, empty or blank text is unchanged,
    with ``lost_share`` 1 and ``kept`` false. Each input row produces one output row, including
    duplicates. Texts are never truncated, empty input returns no rows, and other columns pass
    through unless an output column has the same name.
    """

    def evaluate_line(line: Column, line_no: Column) -> Column:
        has_words = line.rlike(WORD)
        failures = [
            when(predicate(line), rule_name) for rule_name, predicate in rules.items()
        ]
        return struct(
            line_no.alias("line_no"),
            when(has_words, coalesce(*failures, lit(None).cast("string"))).alias(
                "rule"
            ),
            when(has_words, length(line)).otherwise(0).alias("chars"),
            line.alias("text"),
        )

    def count_chars(lines: Column) -> Column:
        return aggregate(lines["chars"], lit(0), lambda acc, x: acc + x)

    lines_col = unique_column_name(documents, "lines")
    evaluated = documents.withColumn(
        lines_col, transform(split(text_or_empty(), "\n"), evaluate_line)
    )
    failed = F.filter(lines_col, lambda line: line["rule"].isNotNull())
    passed = F.filter(lines_col, lambda line: line["rule"].isNull())
    lost_share = try_divide(count_chars(failed), count_chars(col(lines_col)))
    output_columns = {
        "text": when(col("text").isNotNull(), array_join(passed["text"], "\n")),
        "removed_lines": transform(
            failed, lambda line: line.dropFields("chars", "text")
        ),
        "lost_share": coalesce(lost_share, lit(1.0)),
        "kept": coalesce(lost_share <= max_lost_share, lit(False)),
    }
    return evaluated.withColumns(output_columns).drop(lines_col)


def _word_counts(text: bytes, ngram_size: int) -> dict[str, int]:
    words = text.split()
    ngrams = list(zip(*(words[offset:] for offset in range(ngram_size))))
    num_repeated = end = 0
    if len(set(ngrams)) < len(ngrams):
        counts = Counter(ngrams)
        for start in (idx for idx, ngram in enumerate(ngrams) if counts[ngram] > 1):
            num_repeated += start + ngram_size - max(start, end)
            end = start + ngram_size
    word_chars = len(b"".join(words).decode(errors="replace"))
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_repeat_words": num_repeated,
    }


def with_text_statistics(
    documents: DataFrame,
    ngram_size: int = 5,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add counts over the full ``text``, and a ``base_failed`` flag for short or repetitive texts.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (markup
    characters), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by an n-gram of ``ngram_size`` words that occurs more than
    once in the text). All are 0 for a null or empty text.
    """
    field_names = ["n_words", "word_chars", "n_repeat_words"]

    @arrow_udf(", ".join(f"{name} long" for name in field_names))
    def compute_word_counts(texts: pa.Array) -> pa.Array:
        counts = [_word_counts(text.as_py(), ngram_size) for text in texts]
        return pa.array(counts, pa.struct([(name, pa.int64()) for name in field_names]))

    lines = F.filter(split(text_or_empty(), "\n"), lambda line: line.rlike(WORD))
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return with_struct_fields(
        documents, compute_word_counts(text_or_empty().cast("binary"))
    ).withColumns(
        {
            "n_symbols": regexp_count(text_or_empty(), lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (size(lines) - size(array_distinct(lines))).cast("long"),
            "base_failed": (col("n_words") < min_words) | is_repetitive,
        }
    )
