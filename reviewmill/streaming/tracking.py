"""Streaming aggregations over fetched reviews and app listings.

Results are independent of row order and micro-batch boundaries. No watermark is set, so
late-arriving rows are always included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    current_timestamp,
    lit,
    struct,
    try_divide,
)

from reviewmill.functions import labels, times
from reviewmill.plans.staging import (
    APP_STORE,
    DEFAULT_VERSION,
    PLAY_STORE,
    VERSION_VARIES,
)
from reviewmill.sources.stored import MergeOnReadTable, StoredTable
from reviewmill.streaming.runner import BATCHES, StreamJob
from reviewmill.text.reviews import DEDUP_ORDER_COLUMNS
from reviewmill.workspace import materialize

_RELEASE_KEY = ("platform", "app_name", "app_version")
_DAILY_SCHEMA = (
    "app_name string, review_day date, postings bigint, negative bigint, neutral bigint, "
    "positive bigint, rated bigint, stars double"
)


def aggregate_review_states(play_reviews: DataFrame) -> DataFrame:
    """Return each review's first and latest state, fetch count and whether it ever had a reply."""
    snapshot = struct(*DEDUP_ORDER_COLUMNS)
    states = play_reviews.groupBy("review_id").agg(
        F.max(snapshot).alias("last"),
        F.min(snapshot).alias("first"),
        count("*").alias("copies"),
        bool_or(col("reply_text").isNotNull()).alias("answered"),
    )
    return states.select(
        "review_id",
        "last.review_text",
        "last.score",
        col("last.fetched_at").alias("last_fetched_at"),
        col("first.score").alias("first_score"),
        col("first.fetched_at").alias("first_fetched_at"),
        "copies",
        "answered",
    )


def aggregate_app_releases(
    play_details: DataFrame, ios_details: DataFrame
) -> DataFrame:
    """Return first and last seen times and the latest rating per platform, app and version.

    Placeholder versions are excluded.
    """

    def select_snapshots(
        details: DataFrame, platform: str, rating_count_column: str
    ) -> DataFrame:
        snapshot = struct(
            col("fetched_at").alias("last_seen"),
            "updated_at",
            col("score").alias("rating"),
            col(rating_count_column).alias("rating_count"),
        )
        with_platform = details.withColumn("platform", lit(platform))
        return with_platform.select(
            *_RELEASE_KEY, "fetched_at", snapshot.alias("snapshot")
        )

    return (
        select_snapshots(play_details, PLAY_STORE, "ratings")
        .unionByName(select_snapshots(ios_details, APP_STORE, "reviews"))
        .filter(~col("app_version").isin(DEFAULT_VERSION, VERSION_VARIES))
        .groupBy(*_RELEASE_KEY)
        .agg(F.min("fetched_at").alias("first_seen"), F.max("snapshot").alias("latest"))
        .select(*_RELEASE_KEY, "first_seen", "latest.*")
    )


def _aggregate_daily_counts(days: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in days.columns[2:])
    return days.groupBy("app_name", "review_day").agg(*sums)


def count_daily_sentiment(job: StreamJob, play_reviews: DataFrame) -> DataFrame:
    """Count postings by sentiment per app and creation date. Edits count again; refetches do not.

    Deduplicates with an aggregation, which combines duplicates map-side, because ``dropDuplicates``
    would shuffle them all to one task. A posting is new if its first and last batch times match.
    """
    postings = (
        play_reviews.filter(col("created_at").isNotNull())
        .withColumn("batch_time", current_timestamp())
        .groupBy("app_name", "review_id", "created_at", "score")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    changes = StoredTable(
        job.spark, f"{job.output_dir}/mart/daily_sentiment", _DAILY_SCHEMA
    )
    totals = MergeOnReadTable(changes, _aggregate_daily_counts)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        day = times.utc_day("created_at").alias("review_day")
        increments = (
            batch.filter("is_new")
            .groupBy("app_name", day)
            .agg(
                count("*").alias("postings"),
                *labels.sentiment_counts("score"),
                count("score").alias("rated"),
                F.sum(col("score").cast("double")).alias("stars"),
            )
        )
        # A replayed batch is not rewritten, but must still be consumed to update the state store.
        totals.add(materialize(increments), f"batch{batch_id}")

    job.run(postings, process_batch)
    mean_rating = try_divide("stars", "rated")
    return totals.read().withColumn("mean_rating", mean_rating).drop("rated", "stars")


def stream_latest_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain the latest state of each Play Store review across refetches and edits."""
    job = StreamJob(spark, output_dir, "latest_reviews")
    states = aggregate_review_states(job.source(data_dir, "play_reviews", batches))
    return job.keep_latest(states, ["review_id"], "mart/review_states")


def stream_app_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Detect app versions in the listing snapshots of both stores and track their latest rating."""
    job = StreamJob(spark, output_dir, "app_releases")
    play, ios = (
        job.source(data_dir, table, batches)
        for table in ("play_details", "ios_details")
    )
    return job.keep_latest(
        aggregate_app_releases(play, ios), _RELEASE_KEY, "mart/app_releases"
    )


def stream_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain negative, neutral and positive review counts per app and creation date."""
    job = StreamJob(spark, output_dir, "daily_sentiment")
    return count_daily_sentiment(job, job.source(data_dir, "play_reviews", batches))
