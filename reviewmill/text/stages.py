"""Custom text preprocessing stages for rules that a lookup table cannot express.

A stage is any Column-to-Column function: a Spark expression, or a pandas or Arrow UDF that wraps
a library. This module provides some common stages.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    regexp_replace,
    transform,
)

from reviewmill.functions.text import extract_alpha_tokens, split_at_spaces
from reviewmill.plans.warehouse import Warehouse
from reviewmill.sources.tables import read_table
from reviewmill.text.lexicon import Lexicon

Stage = Callable[[Column], Column]

# Common affixes of the reviews' language.
SUFFIXES = ("kun", "nyo", "en")
PREFIXES = ("mu", "bor", "da", "tur")


def build_affix_stemmer(
    suffixes: Sequence[str], prefixes: Sequence[str], min_stem_length: int = 4
) -> Stage:
    """Build a stage that strips at most one suffix and then one prefix from each word.

    An affix is stripped only if at least ``min_stem_length`` characters remain.
    """

    def build_alternation(affixes: Iterable[str]) -> str:
        return f"(?:{'|'.join(map(re.escape, affixes))})"

    def strip_affixes(text: Column) -> Column:
        without_suffix = regexp_replace(
            text,
            rf"(?<=\S{{{min_stem_length}}}){build_alternation(suffixes)}(?!\S)",
            "",
        )
        return regexp_replace(
            without_suffix,
            rf"(?<!\S){build_alternation(prefixes)}(?=\S{{{min_stem_length}}})",
            "",
        )

    return strip_affixes


def shorten_letter_runs(tokens: Column) -> Column:
    """Collapse runs of three or more identical letters to one, e.g. 'baguuus' to 'bagus'."""
    return transform(
        tokens, lambda token: regexp_replace(token, r"(\p{L})\1{2,}+", "$1")
    )


@dataclass(frozen=True)
class TextPipeline:
    """Four preprocessing stages, each applied once in field order. Stages set to None are skipped.

    ``stemmer`` and ``remover`` map strings to strings, ``tokenizer`` splits the result into an
    array, and ``formaliser`` transforms that array. ``remover`` may also be a stored table of stop
    words.
    """

    stemmer: Stage | None = None
    remover: Stage | DataFrame | None = None
    tokenizer: Stage = split_at_spaces
    formaliser: Stage | None = None

    def apply(self, documents: DataFrame, key: str, text_column: str) -> DataFrame:
        """Return ``key``, the ``processed`` text after the first two stages, and its ``terms``.

        The first stage receives lowercase ASCII alphabetic tokens joined by single spaces.
        """
        text = array_join(extract_alpha_tokens(text_column), " ")
        text = self.stemmer(text) if self.stemmer else text
        if isinstance(self.remover, DataFrame):
            words = documents.select(key, split_at_spaces(text).alias("words"))
            documents = Lexicon(stop_words=self.remover).apply(words, key)
            text = array_join("words", " ")
        elif self.remover:
            text = self.remover(text)
        terms = self.tokenizer(col("processed"))
        terms = self.formaliser(terms) if self.formaliser else terms
        processed = documents.select(key, text.alias("processed"))
        return processed.withColumn("terms", coalesce(terms, array()))


def prepare_with_custom_stages(
    spark: SparkSession, data_dir: str, *, stages: TextPipeline | None = None
) -> DataFrame:
    """Preprocess topic mart reviews with a custom stemmer, remover, tokenizer and formaliser.

    The default pipeline strips common affixes, removes stop words and collapses repeated letters.
    """
    stages = stages or TextPipeline(
        stemmer=build_affix_stemmer(SUFFIXES, PREFIXES),
        remover=read_table(spark, data_dir, "stop_words"),
        formaliser=shorten_letter_runs,
    )
    reviews = Warehouse(spark, data_dir).mart_topic_reviews.dropna(subset="review")
    preprocessed = stages.apply(reviews, "review_id", "review")
    return preprocessed.withColumnRenamed("processed", "review_processed")
