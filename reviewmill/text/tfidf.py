"""Smoothed, L2-normalized TF-IDF weights, with one row per document and term."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, sqrt

from reviewmill.functions import text
from reviewmill.sources.tables import read_table, repartition_small_scan
from reviewmill.text.reviews import review_texts
from reviewmill.text.vocabulary import term_counts, compute_term_statistics
from reviewmill.workspace import materialize


def inverse_document_frequency(num_documents: int) -> Column:
    """Return the smoothed IDF computed from the ``doc_freq`` column and the corpus size."""
    return 1 + log((1 + num_documents) / (1 + col("doc_freq")))


def compute_tfidf(documents: DataFrame, key: str) -> DataFrame:
    """Compute TF-IDF for ``terms``. Empty documents count towards the IDF but produce no rows."""
    documents = materialize(documents.select(key, "terms"))
    counts = term_counts(
        documents, key, materialize(compute_term_statistics(documents))
    )
    raw_weight = col("term_count") * inverse_document_frequency(documents.count())
    l2_norm = sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy(key)))
    return counts.select(
        key, "term", "term_count", "doc_freq", (raw_weight / l2_norm).alias("weight")
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for words of two or more letters in each review."""
    reviews = review_texts(spark, data_dir)
    return compute_tfidf(
        reviews.withColumn("terms", text.feature_words("review_text")), "review_id"
    )


def tfidf_accent_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for words and numbers in each tagged review, with accents folded to ASCII."""
    tagged = repartition_small_scan(
        read_table(spark, data_dir, "tagged_reviews").dropna(subset="review_text")
    )
    terms = text.extract_word_tokens(text.fold_accents("review_text"))
    return compute_tfidf(tagged.withColumn("terms", terms), "document_no")
