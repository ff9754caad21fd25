"""Streaming job that scores reviews with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from reviewmill.models.base import TextModel
from reviewmill.models.store import ModelStore
from reviewmill.plans.sentiment import sentiment_naive_bayes
from reviewmill.plans.staging import ios_review_text
from reviewmill.sources.stored import StoredTable
from reviewmill.streaming.runner import BATCHES, StreamJob
from reviewmill.workspace import materialize

MODEL_NAME = "sentiment_naive_bayes"

_PREDICTIONS_SCHEMA = "review_id string, app_name string, fetched_at timestamp, probability double, predicted int"


def score_ios_reviews(job: StreamJob, ios_df: DataFrame, model: TextModel) -> DataFrame:
    """Append a prediction for each streamed row with a title and text; return the full table."""
    table = StoredTable(
        job.spark, f"{job.output_dir}/mart/ios_predictions", _PREDICTIONS_SCHEMA
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Duplicates of a review are scored separately, so each row needs a surrogate key.
        # Materialize to keep the keys stable, because scoring may read the rows more than once.
        keyed_df = materialize(
            batch_df.withColumn("row", monotonically_increasing_id())
        )
        table.append(model.score(keyed_df, "row", "review"), f"batch{batch_id}")

    text = ios_review_text().alias("review")
    reviews_df = ios_df.select("review_id", "app_name", "fetched_at", text)
    job.run(reviews_df.filter(col("review").isNotNull()), score_batch)
    return table.read()


def stream_score_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Score incoming App Store reviews with the saved Play Store naive Bayes model.

    The model is trained first if the output folder has no saved version.
    """
    job = StreamJob(spark, output_dir, "score_sentiment")
    store = ModelStore(spark, job.output_dir)
    if not store.versions(MODEL_NAME):
        sentiment_naive_bayes(spark, data_dir, job.output_dir)
    return score_ios_reviews(
        job, job.source(data_dir, "ios_reviews", batches), store.load(MODEL_NAME)
    )
