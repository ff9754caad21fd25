"""The input tables, each a Parquet file or folder named ``<table>.parquet`` in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmill.sources.feeds import IOS_DETAILS, PLAY_DETAILS
from reviewmill.sources.folders import count_input_files, is_within_size_limit

SCHEMAS = {
    "play_reviews": (
        "review_id string, app_name string, user_name string, user_image string, "
        "review_text string, score bigint, thumbs_up_count bigint, app_version string, "
        "created_at timestamp, reply_text string, replied_at timestamp, fetched_at timestamp"
    ),
    "ios_reviews": (
        "review_id string, app_name string, user_name string, user_url string, "
        "app_version string, score bigint, title string, review_text string, review_url string, "
        "updated_at timestamp, fetched_at timestamp"
    ),
    "play_details": f"app_name string, {PLAY_DETAILS.schema}",
    "ios_details": f"app_name string, {IOS_DETAILS.schema}, fetched_at timestamp",
    "landing_files": (
        "file_id bigint, feed string, app_name string, file_day date, file_text string"
    ),
    "tagged_reviews": "document_no bigint, review_text string, score bigint, topic_tag bigint",
    "tracked_apps": "app_name string, play_app_id string, ios_app_id bigint",
    "calendar_days": (
        "date_key bigint, day_serial bigint, day_of_week string, day_of_month string, "
        "day_name string, day_abbrev string, weekday_flag string, week_num_in_year string, "
        "month_num string, month_name string, month_abbrev string, quarter_num string, "
        "year_num string, yearmo string"
    ),
    "clock_seconds": (
        "time_key bigint, time_id string, hour_num string, minute_num string, "
        "second_num string, meridiem string, time_of_day string"
    ),
    "stop_words": "word string, list_name string",
    "word_forms": "word string, kind string, replacement string",
    "word_vectors": "word string, embedding array<float>",
    "embeddings": "vec_id bigint, embedding array<float>",
}

_ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    An input with at least one row group per core is returned as is, to avoid shuffling large
    tables.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if count_input_files(df) < parallelism and is_within_size_limit(
        df, parallelism * _ROW_GROUP_BYTES
    ):
        return df.repartition(parallelism)
    return df
