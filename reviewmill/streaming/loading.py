"""Streaming ingestion and staging of reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from reviewmill.operators.ranking import get_ranking_columns
from reviewmill.plans import staging
from reviewmill.plans.landing import get_raw_table, get_rejected_table
from reviewmill.sources.feeds import PLAY_REVIEWS
from reviewmill.sources.json_records import parse_records, split_records
from reviewmill.sources.stored import MergeOnReadTable, StoredTable
from reviewmill.sources.tables import read_table
from reviewmill.streaming.runner import BATCHES, UpsertTable, StreamJob
from reviewmill.workspace import materialize, run_concurrently

_COUNTS_SCHEMA = (
    "app_name string, file_day date, files bigint, loaded bigint, rejected bigint, "
    "newest_review timestamp"
)


def load_review_files(job: StreamJob, landing_files: DataFrame) -> DataFrame:
    """Ingest a stream of landing files and return the running counts per app and day.

    Writes are tagged with the batch ID, so replaying a micro-batch is idempotent. Files already
    ingested by the batch loader are counted, but not loaded again.
    """
    spark = job.spark
    raw_table = get_raw_table(spark, job.output_dir, PLAY_REVIEWS)
    rejected_table = get_rejected_table(spark, job.output_dir, PLAY_REVIEWS)
    changelog = StoredTable(
        spark, f"{job.output_dir}/reports/play_review_loads", _COUNTS_SCHEMA
    )
    counts_table = MergeOnReadTable(changelog, _aggregate_counts)
    is_valid = col("problem").isNull()

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = materialize(
            parse_records(split_records(batch_df, PLAY_REVIEWS), PLAY_REVIEWS)
        )
        file_counts = batch_df.select("app_name", "file_day", lit(1).alias("files"))
        line_counts = parsed.select(
            "app_name",
            "file_day",
            is_valid.cast("int").alias("loaded"),
            (~is_valid).cast("int").alias("rejected"),
            when(is_valid, col("created_at")).alias("newest_review"),
        )
        deltas = _aggregate_counts(
            file_counts.unionByName(line_counts, allowMissingColumns=True)
        )
        label = f"batch{batch_id}"
        min_file_id, max_file_id = batch_df.agg(
            F.min("file_id"), F.max("file_id")
        ).first()
        in_batch = col("file_id").between(min_file_id, max_file_id)
        run_concurrently(
            spark,
            lambda: raw_table.append_new(
                parsed.filter(is_valid), ["file_id"], label, in_batch
            ),
            lambda: rejected_table.append_new(
                parsed.filter(~is_valid), ["file_id"], label, in_batch
            ),
            lambda: counts_table.add(deltas, label),
        )

    job.run(landing_files.filter(col("feed") == PLAY_REVIEWS.name), load_batch)
    return counts_table.read()


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("files", "loaded", "rejected"))
    max_review_ts = F.max("newest_review").alias("newest_review")
    return (
        counts.fillna(0).groupBy("app_name", "file_day").agg(*sum_exprs, max_review_ts)
    )


def stream_load_play_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Load Play Store review files as they land, counting loaded and rejected lines per day."""
    job = StreamJob(spark, output_dir, "load_play_reviews")
    return load_review_files(job, job.source(data_dir, "landing_files", batches))


def _deduplicate_reviews(play_reviews: DataFrame, ios_reviews: DataFrame) -> DataFrame:
    """Return the latest record per platform and review key, as a ``play`` or ``ios`` struct."""

    def pack_records(
        df: DataFrame, platform: str, struct_col: str, order_col: str
    ) -> DataFrame:
        row = struct(*get_ranking_columns(df, staging.REVIEW_KEY, [order_col])).alias(
            struct_col
        )
        return df.select(lit(platform).alias("platform"), *staging.REVIEW_KEY, row)

    combined = pack_records(
        play_reviews, staging.PLAY_STORE, "play", "fetched_at"
    ).unionByName(
        pack_records(ios_reviews, staging.APP_STORE, "ios", "updated_at"),
        allowMissingColumns=True,
    )
    return combined.groupBy("platform", *staging.REVIEW_KEY).agg(
        F.max("play").alias("play"), F.max("ios").alias("ios")
    )


def _conform_reviews(reviews: DataFrame, tracked_apps: DataFrame) -> DataFrame:
    def unpack(column: str, timestamp_col: str) -> DataFrame:
        df = reviews.filter(col(column).isNotNull()).select(
            *staging.REVIEW_KEY, f"{column}.*"
        )
        return df.withColumn("run_at", staging.get_run_timestamp(timestamp_col))

    return staging.conform_play_reviews(
        unpack("play", "created_at"), tracked_apps
    ).unionByName(
        staging.conform_ios_reviews(unpack("ios", "updated_at"), tracked_apps)
    )


def stage_reviews(
    job: StreamJob,
    play_reviews: DataFrame,
    ios_reviews: DataFrame,
    tracked_apps: DataFrame,
) -> DataFrame:
    """Upsert streams of fetched reviews into a staging table and return the staged reviews.

    The streaming state holds the latest record for each review. There is no watermark because
    records can arrive arbitrarily late. If the latest record falls outside every daily run's date
    range, it is still upserted but filtered out on read, which removes the review from the result.
    """
    latest_reviews = _deduplicate_reviews(play_reviews, ios_reviews)
    staging_table = UpsertTable(
        job.spark,
        f"{job.output_dir}/staging/streamed_reviews",
        _conform_reviews(latest_reviews, tracked_apps),
        ["platform", *staging.REVIEW_KEY],
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_table.upsert(
            _conform_reviews(materialize(batch_df), tracked_apps), batch_id
        )

    job.run(latest_reviews, upsert_batch)
    return staging_table.read().filter(staging.ALL_DAYS.cover("created_date"))


def stream_stage_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream reviews from both stores into staging, matching the output of the daily batch runs."""
    job = StreamJob(spark, output_dir, "stage_reviews")
    play, ios = (
        job.source(data_dir, table, batches)
        for table in ("play_reviews", "ios_reviews")
    )
    return stage_reviews(job, play, ios, read_table(spark, data_dir, "tracked_apps"))
