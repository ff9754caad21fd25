"""Review text cleaning and tokenisation. All functions propagate nulls."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    split,
)
from pyspark.sql.types import StringType

# Code points counted as emoji: symbols and dingbats, then pictographs.
EMOJI = r"[\x{2600}-\x{2BFF}\x{1F300}-\x{1FAFF}]"

# The second alternative consumes an unclosed tag in one match, keeping the search linear-time.
_TAG_OR_UNCLOSED = r"<[^>\n]*+>|(<[^>\n]*+)"


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~regexp_like(text, lit(r"\P{IsWhite_Space}"))


def strip_tags(text: Column | str) -> Column:
    """Remove tags, matching from each ``<`` to the next ``>`` on the same line."""
    return regexp_replace(text, _TAG_OR_UNCLOSED, "$1")


def cleaned(text: Column | str) -> Column:
    """Strip tags, replace everything except ASCII letters with spaces, and lowercase."""
    return lower(regexp_replace(strip_tags(text), "[^A-Za-z]", " "))


def split_at_spaces(text: Column | str) -> Column:
    return array_remove(split(text, " "), "")


def extract_alpha_tokens(text: Column | str) -> Column:
    """Extract sequences of ASCII letters as lowercase tokens."""
    return split_at_spaces(lower(regexp_replace(text, "[^A-Za-z]+", " ")))


def words(text: Column | str) -> Column:
    """Strip tags and extract lowercase alphabetic tokens."""
    return extract_alpha_tokens(strip_tags(text))


def emoji(text: Column | str) -> Column:
    """Extract all emoji code points in order."""
    return regexp_extract_all(text, lit(EMOJI), 0)


def tokens(text: Column | str) -> Column:
    """Return the word tokens followed by the emoji tokens."""
    return concat(words(text), emoji(text))


def remove_single_letters(terms: Column | str) -> Column:
    return F.filter(terms, lambda term: length(term) > 1)


def feature_words(text: Column | str) -> Column:
    """Extract words of two or more letters for use as classifier features."""
    return remove_single_letters(words(text))


def non_ascii_pieces(text: Column | str) -> Column:
    """Extract whitespace-delimited tokens that start with an emoji or other non-ASCII character."""
    token_pattern = r"[^\x00-\x7F\p{IsWhite_Space}]\P{IsWhite_Space}*+"
    return regexp_extract_all(
        text, lit(rf"(?:\A|\p{{IsWhite_Space}})({token_pattern})"), 1
    )


@pandas_udf(StringType())
def _normalize_unicode_lower(texts: pd.Series) -> pd.Series:
    """Lowercase and apply NFKD in a UDF, since Spark has no built-in Unicode normalisation."""
    return texts.str.lower().str.normalize("NFKD")


def fold_accents(text: Column | str) -> Column:
    """Lowercase the text, strip accents and drop any remaining non-ASCII characters."""
    return regexp_replace(_normalize_unicode_lower(text), r"[^\x00-\x7F]+", "")


def extract_word_tokens(text: Column | str) -> Column:
    """Extract tokens of two or more ASCII letters, digits or underscores."""
    return regexp_extract_all(text, lit(r"\w{2,}"), 0)
