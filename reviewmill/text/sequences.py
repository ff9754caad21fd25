"""Frequency-ranked word index and token ID sequences used as neural network input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit, size

from reviewmill.functions import labels
from reviewmill.functions.arrays import one_hot, pad_sequence
from reviewmill.sources.stored import StoredTable
from reviewmill.text.reviews import load_tokenised_reviews
from reviewmill.text.term_ids import TermIdEncoder
from reviewmill.text.vocabulary import rank_terms, compute_term_statistics
from reviewmill.workspace import materialize, resolve_output_folder

PADDING_ID = 0


def fit_word_index(documents: DataFrame, cap: int | None = None) -> DataFrame:
    """Assign term IDs from 1 by descending frequency, keeping only IDs below ``cap`` if set."""
    index = rank_terms(
        compute_term_statistics(documents), "occurrences", start=PADDING_ID + 1
    )
    return index if cap is None else materialize(index.filter(col("term_id") < cap))


def word_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, cap: int = 50_000
) -> DataFrame:
    """Save a frequency-ranked index of words and emoji, marking IDs below ``cap`` as ``in_use``."""
    index = fit_word_index(load_tokenised_reviews(spark, data_dir)).select(
        col("term").alias("token"),
        col("term_id").alias("token_id"),
        "occurrences",
        col("doc_freq").alias("reviews"),
        (col("term_id") < cap).alias("in_use"),
        lit(cap).alias("cap"),
    )
    return (
        _get_index_table(spark, resolve_output_folder(spark, output_dir))
        .replace(index)
        .read()
        .drop("cap")
    )


def _get_index_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/text/word_index")


def get_or_create_word_index(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Return ``term`` and ``term_id`` of saved ``in_use`` tokens, building the index if missing."""
    table = _get_index_table(spark, output_dir)
    if not table.folders():
        word_index(spark, data_dir, output_dir)
    return (
        table.read()
        .filter("in_use")
        .select("token", "token_id")
        .toDF("term", "term_id")
    )


def padded_sequences(
    spark: SparkSession, data_dir: str, cap: int = 10_000, length: int = 120
) -> DataFrame:
    """Encode each review as exactly ``length`` token IDs, with a one-hot sentiment label."""
    reviews = materialize(load_tokenised_reviews(spark, data_dir))
    encoded = TermIdEncoder(fit_word_index(reviews, cap)).translate(
        reviews, "review_id"
    )
    return encoded.select(
        "review_id",
        pad_sequence(col("term_ids"), length).alias("token_ids"),
        least(size("term_ids"), lit(length)).alias("used"),
        one_hot(labels.sentiment("score"), len(labels.SENTIMENT_NAMES)).alias(
            "label_one_hot"
        ),
    )
