"""Load, deduplicate, clean and tokenize review text for downstream analysis and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat, size

from reviewmill.functions import labels, text
from reviewmill.operators.ranking import get_latest_per_key
from reviewmill.sources.tables import read_table
from reviewmill.text.lexicon import Lexicon

DEDUP_ORDER_COLUMNS = ("fetched_at", "review_text", "score")


def load_deduplicated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetched ``review_text`` and ``score`` per Play Store ``review_id``."""
    raw_reviews = read_table(spark, data_dir, "play_reviews").select(
        "review_id", *DEDUP_ORDER_COLUMNS
    )
    return get_latest_per_key(raw_reviews, ["review_id"], DEDUP_ORDER_COLUMNS).drop(
        "fetched_at"
    )


def review_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated reviews with non-null text."""
    return load_deduplicated_reviews(spark, data_dir).filter(
        col("review_text").isNotNull()
    )


def graded_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with a sentiment ``label``: 0 for negative, 1 for neutral, 2 for positive."""
    return review_texts(spark, data_dir).withColumn("label", labels.sentiment("score"))


def polar_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-neutral reviews with a binary ``label``: 0 for negative, 1 for positive."""
    labelled = review_texts(spark, data_dir).withColumn(
        "label", labels.polarity("score")
    )
    return labelled.filter(col("label").isNotNull())


def load_tokenised_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``review_id``, ``score`` and ``terms`` (word and emoji tokens) for each review."""
    terms = text.tokens("review_text").alias("terms")
    return review_texts(spark, data_dir).select("review_id", "score", terms)


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three cleaned variants per review: letters only, with emoji and without stop words."""
    reviews = review_texts(spark, data_dir).withColumn(
        "cleaned", text.cleaned("review_text")
    )
    emoji_text = array_join(text.non_ascii_pieces("review_text"), " ")
    variants = reviews.select(
        "review_id",
        "cleaned",
        concat("cleaned", emoji_text).alias("with_emoji"),
        text.split_at_spaces("cleaned").alias("words"),
    )
    lexicon = Lexicon.read(spark, data_dir, stem=False, formalise=False)
    return lexicon.apply(variants, "review_id").select(
        "review_id",
        "cleaned",
        "with_emoji",
        array_join("words", " ").alias("without_stop_words"),
    )


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each review into words followed by emoji, and count both."""
    tokenized = review_texts(spark, data_dir).withColumns(
        {"words": text.words("review_text"), "emoji": text.emoji("review_text")}
    )
    return tokenized.select(
        "review_id",
        concat("words", "emoji").alias("tokens"),
        size("words").alias("word_count"),
        size("emoji").alias("emoji_count"),
    )
