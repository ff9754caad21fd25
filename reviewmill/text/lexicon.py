"""Dictionary-based preprocessing: stemming, stop word removal and slang normalization."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from reviewmill.operators.documents import explode_terms, regroup_terms
from reviewmill.operators.joins import can_broadcast, join_lookup
from reviewmill.sources.tables import read_table


@dataclass(frozen=True)
class Lexicon:
    """Stored lookup tables for the three stages. A stage is skipped if its table is None.

    ``stems`` and ``slang`` have one ``replacement`` per ``word``; ``stop_words`` has a ``word``
    column. Entries match whole words exactly.
    """

    stems: DataFrame | None = None
    stop_words: DataFrame | None = None
    slang: DataFrame | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        stem: bool = True,
        drop_stop_words: bool = True,
        formalise: bool = True,
    ) -> Lexicon:
        def read_word_forms(kind: str) -> DataFrame:
            return read_table(spark, data_dir, "word_forms").filter(col("kind") == kind)

        return cls(
            read_word_forms("stem") if stem else None,
            read_table(spark, data_dir, "stop_words") if drop_stop_words else None,
            read_word_forms("slang") if formalise else None,
        )

    def apply(self, documents: DataFrame, key: str) -> DataFrame:
        """Stem the ``words`` array, remove its stop words and add ``terms`` with slang normalized.

        Each stage runs once: a slang replacement is not looked up again, is kept even if it is a
        stop word, and remains a single term even if it contains a space.
        """
        only_stop_words = (
            self.stems is None and self.slang is None and self.stop_words is not None
        )
        if only_stop_words and can_broadcast(self.stop_words):
            return _remove_stop_words(documents, self.stop_words).withColumn(
                "words", col("terms")
            )

        words = explode_terms(documents, key, "words")
        words = _replace(words, self.stems, "term")
        if self.stop_words is not None:
            stop_terms = self.stop_words.select(col("word").alias("term")).distinct()
            flagged = join_lookup(
                words, stop_terms.withColumn("is_stop", lit(True)), "term"
            )
            words = flagged.withColumn("term", when(isnull("is_stop"), col("term")))
        words = _replace(words, self.slang, "formal")
        term_struct = when(
            col("term").isNotNull(), struct("position", "term", "formal")
        )
        grouped = regroup_terms(
            words, key, sort_array(collect_list(term_struct)).alias("kept")
        )
        output_columns = {"words": col("kept.term"), "terms": col("kept.formal")}
        return grouped.withColumns(output_columns).drop("kept")


def _remove_stop_words(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    stop_word_list = stop_words.select("word").toArrow()["word"].unique().to_pylist()
    remover = StopWordsRemover(inputCol="words", outputCol="terms", caseSensitive=True)
    null_filled = documents.withColumn("words", coalesce("words", array()))
    return remover.setStopWords(stop_word_list).transform(null_filled)


def _replace(
    words: DataFrame, replacements: DataFrame | None, output_column: str
) -> DataFrame:
    if replacements is None:
        return words.withColumn(output_column, col("term"))
    joined = join_lookup(
        words, replacements.select(col("word").alias("term"), "replacement"), "term"
    )
    return joined.withColumn(output_column, coalesce("replacement", "term")).drop(
        "replacement"
    )
