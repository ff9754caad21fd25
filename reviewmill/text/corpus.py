"""Topic corpus preprocessing: tokenization, stemming, stop word removal and slang normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, asc_nulls_last, col, size

from reviewmill.functions.text import extract_alpha_tokens
from reviewmill.plans.marts import REVIEW_MART_COLUMNS
from reviewmill.plans.warehouse import REPORT_YEAR, Warehouse
from reviewmill.sources.formats import CSV
from reviewmill.sources.stored import StoredTable
from reviewmill.sources.tables import read_table, repartition_small_scan
from reviewmill.text.lexicon import Lexicon
from reviewmill.text.reviews import review_texts
from reviewmill.text.vocabulary import build_pruned_vocabulary, term_counts
from reviewmill.workspace import materialize, resolve_output_folder

MIN_TERMS = 2


def preprocess_documents(
    documents: DataFrame,
    key: str,
    text_column: str,
    lexicon: Lexicon,
    min_terms: int = MIN_TERMS,
) -> DataFrame:
    """Add ``words`` and ``terms``; drop rows with null text or fewer than ``min_terms`` terms."""
    tokenized = documents.filter(col(text_column).isNotNull()).withColumn(
        "words", extract_alpha_tokens(text_column)
    )
    return lexicon.apply(tokenized, key).filter(size("terms") >= min_terms)


def load_preprocessed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``review_id`` and ``terms`` from the topic corpus, materialized for reuse."""
    return materialize(topic_corpus(spark, data_dir).select("review_id", "terms"))


def load_preprocessed_tagged_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``document_no``, ``topic_tag`` and ``terms`` from the manually tagged dataset.

    Rows without a tag are included.
    """
    tagged = repartition_small_scan(
        read_table(spark, data_dir, "tagged_reviews").drop("score")
    )
    preprocessed = preprocess_documents(
        tagged, "document_no", "review_text", Lexicon.read(spark, data_dir)
    )
    return preprocessed.select("document_no", "topic_tag", "terms")


def preprocess_reviews_for_year(
    spark: SparkSession, data_dir: str, year: int
) -> DataFrame:
    """Return the year's review mart with processed text before and after slang normalization."""
    mart = Warehouse(spark, data_dir, year=year).keep("app_dimension").mart_year_reviews
    return preprocess_documents(
        mart, "review_id", "review", Lexicon.read(spark, data_dir)
    ).select(
        *REVIEW_MART_COLUMNS,
        array_join("words", " ").alias("review_processed"),
        array_join("terms", " ").alias("review_formal_processed"),
    )


def export_csv(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Overwrite a CSV export, including a header, and read it back with the input schema."""
    spark = df.sparkSession
    path = f"{resolve_output_folder(spark, output_dir)}/exports/{name}"
    return StoredTable(spark, path, df.schema, CSV).replace(df).read()


def topic_corpus(
    spark: SparkSession,
    data_dir: str,
    stem: bool = True,
    drop_stop_words: bool = True,
    formalise: bool = True,
) -> DataFrame:
    """Preprocess reviews for topic models, dropping those with fewer than two terms."""
    lexicon = Lexicon.read(spark, data_dir, stem, drop_stop_words, formalise)
    preprocessed = preprocess_documents(
        review_texts(spark, data_dir), "review_id", "review_text", lexicon
    )
    processed_text = array_join("words", " ").alias("review_processed")
    return preprocessed.select("review_id", processed_text, "terms")


def topic_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the topic vocabulary, pruning rare and very common terms."""
    vocabulary = build_pruned_vocabulary(load_preprocessed_reviews(spark, data_dir))
    return (
        _vocabulary_table(spark, resolve_output_folder(spark, output_dir))
        .replace(vocabulary)
        .read()
    )


def _vocabulary_table(spark: SparkSession, output_dir: str) -> StoredTable:
    return StoredTable(spark, f"{output_dir}/text/topic_vocabulary")


def get_or_create_topic_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Return the topic vocabulary saved in ``output_dir``, building it first if it is missing."""
    table = _vocabulary_table(spark, output_dir)
    return (
        table.read()
        if table.folders()
        else topic_vocabulary(spark, data_dir, output_dir)
    )


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of topic vocabulary terms in each preprocessed review."""
    corpus = load_preprocessed_reviews(spark, data_dir)
    counts = term_counts(corpus, "review_id", build_pruned_vocabulary(corpus))
    return counts.select("review_id", "term_id", "term", "term_count")


def export_processed_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Export a year's reviews with their processed text as CSV, oldest first, for labelling."""
    processed = materialize(preprocess_reviews_for_year(spark, data_dir, year))
    # Also sort by review_id to avoid partition skew when many dates are equal or null.
    ordered = processed.orderBy(asc_nulls_last("created_date"), "review_id")
    return export_csv(ordered, output_dir, "processed_reviews")
