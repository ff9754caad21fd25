"""Audit reports on warehouse completeness and the relationship between its two fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    lead,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)

from reviewmill.functions import labels, times
from reviewmill.operators.ranking import get_latest_per_key
from reviewmill.plans import facts
from reviewmill.plans.staging import ALL_DAYS, REVIEW_KEY, RUN_TIME_OF_DAY
from reviewmill.plans.warehouse import Warehouse
from reviewmill.sources.tables import read_table


def replay_daily_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which reviews the daily runs missed or left stale because of late-arriving data.

    Each daily run sees records fetched by 01:00 the next day. Instead of replaying every run, this
    computes the interval of runs in which each review snapshot is the latest one visible. A
    snapshot was staged if its creation date falls within that interval.
    """
    tracked_apps = read_table(spark, data_dir, "tracked_apps")
    snapshots = read_table(spark, data_dir, "play_reviews").join(
        tracked_apps, "app_name", "left_semi"
    )
    shifted_fetch_time = timestamp_micros(
        unix_micros("fetched_at") - RUN_TIME_OF_DAY - 1
    )
    snapshots = snapshots.withColumn("first_run", times.utc_day(shifted_fetch_time))

    # Deduplicate first so the window sees at most one snapshot per review and run day.
    latest_per_run = get_latest_per_key(
        snapshots, [*REVIEW_KEY, "first_run"], ["fetched_at"]
    )
    next_run = lead("first_run").over(
        Window.partitionBy(*REVIEW_KEY).orderBy("first_run")
    )
    intervals = latest_per_run.withColumns(
        {"next_run": next_run, "day": times.utc_day("created_at")}
    )

    day = col("day")
    is_latest = col("next_run").isNull()
    is_staged = (
        ALL_DAYS.cover("created_at")
        & (day >= col("first_run"))
        & (is_latest | (day < col("next_run")))
    )
    return intervals.groupBy(*REVIEW_KEY).agg(
        count_if(is_staged).alias("times_staged"),
        F.max(when(is_staged, day)).alias("last_run_day"),
        max_by("score", when(is_staged, day)).alias("staged_rating"),
        F.max(when(is_latest, col("score"))).alias("latest_rating"),
    )


def _get_keyed_reviews(warehouse: Warehouse) -> DataFrame:
    return facts.with_dimension_keys(
        warehouse.current_reviews, *warehouse.small_dimensions
    )


def fact_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews with matched, fallback or missing dimension keys per app and platform."""
    reviews = _get_keyed_reviews(Warehouse(spark, data_dir).keep("app_dimension"))
    return reviews.groupBy("app_name", "platform").agg(
        count("*").alias("reviews"),
        count("version_key").alias("exact_version"),
        (count("app_key") - count("version_key")).alias("default_version"),
        count_if(isnull("app_key")).alias("no_app"),
        count_if(isnull("user_name") | isnull("user_image")).alias("no_user"),
        count_if(isnull("review_date_key")).alias("no_date"),
        count_if(isnull("review_time_key")).alias("no_time"),
    )


def release_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each released version's store rating to its aggregated review metrics."""
    warehouse = Warehouse(spark, data_dir).keep("current_details")
    review_metrics = (
        _get_keyed_reviews(warehouse)
        .groupBy("app_key")
        .agg(
            count("*").alias("reviews"),
            *labels.sentiment_counts("rating"),
            avg("rating").alias("mean_rating"),
        )
        .drop("neutral")
    )
    versions = facts.filter_released_versions(warehouse.current_details).select(
        col("id").alias("app_key"),
        "app_id",
        "version",
        "platform",
        "updated_date",
        col("rating").alias("store_rating"),
    )
    return versions.join(review_metrics, "app_key", "left").fillna(
        0, ["reviews", "negative", "positive"]
    )
