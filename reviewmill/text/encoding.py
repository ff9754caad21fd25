"""Encode new text using previously saved vocabularies without modifying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from reviewmill.functions import text
from reviewmill.functions.arrays import array_sum
from reviewmill.models.features import TermCounts, TokenIds
from reviewmill.operators.ranking import get_latest_per_key
from reviewmill.plans.staging import ios_review_text
from reviewmill.sources.tables import read_table
from reviewmill.text.corpus import preprocess_documents, get_or_create_topic_vocabulary
from reviewmill.text.lexicon import Lexicon
from reviewmill.text.sequences import get_or_create_word_index
from reviewmill.workspace import resolve_output_folder, run_concurrently


def encode_new_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode App Store reviews with the saved word index and topic vocabulary.

    The latest version of each review is encoded as ``token_ids`` for the neural networks and as a
    bag of words (``term_ids``, ``term_counts``) for the topic models. Out-of-vocabulary counts
    indicate when the vocabularies need rebuilding. The vocabularies are built from Play Store
    reviews only if they have not been saved yet.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    sequence_encoder, bow_encoder = run_concurrently(
        spark,
        lambda: TokenIds.of(get_or_create_word_index(spark, data_dir, output_dir)),
        lambda: TermCounts.of(
            get_or_create_topic_vocabulary(spark, data_dir, output_dir)
        ),
    )
    order_columns = ["updated_at", "title", "review_text"]
    raw_reviews = read_table(spark, data_dir, "ios_reviews").select(
        "review_id", *order_columns
    )
    latest = get_latest_per_key(raw_reviews, ["review_id"], order_columns)
    reviews = latest.select("review_id", ios_review_text().alias("review"))
    preprocessed = preprocess_documents(
        reviews, "review_id", "review", Lexicon.read(spark, data_dir), min_terms=0
    )

    with_length = preprocessed.select(
        "review_id", "review", "terms", size("terms").alias("length")
    )
    bow_features = bow_encoder.encode(with_length, "review_id").select(
        "review_id",
        text.tokens("review").alias("terms"),
        col("features.indices").alias("bag_ids"),
        col("features.values").cast("array<int>").alias("term_counts"),
        (col("length") - array_sum("features.values"))
        .cast("int")
        .alias("unknown_terms"),
    )
    return sequence_encoder.encode(
        bow_features.withColumn("length", size("terms")), "review_id"
    ).select(
        "review_id",
        col("features").alias("token_ids"),
        (col("length") - size("features")).alias("unknown_tokens"),
        col("bag_ids").alias("term_ids"),
        "term_counts",
        "unknown_terms",
    )
