"""Jobs that rebuild one dimension, fact or mart from raw data and return the written table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reviewmill.plans import dimensions, marts
from reviewmill.plans.warehouse import (
    REPORT_YEAR,
    TOPIC_FIRST_DAY,
    TOPIC_LAST_DAY,
    Warehouse,
    register_views,
    get_stored_table,
)
from reviewmill.sources.formats import build_delimited_format
from reviewmill.sources.tables import SCHEMAS

CALENDAR_SHEET_FORMAT = build_delimited_format(";", line_end=None)
TIME_SHEET_FORMAT = build_delimited_format(",", line_end=None)


def load_date_dimension(
    spark: SparkSession, sheet_path: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the date dimension from the calendar sheet, a semicolon-separated file."""
    sheet_df = CALENDAR_SHEET_FORMAT.reader(spark, SCHEMAS["calendar_days"]).load(
        sheet_path
    )
    table = get_stored_table(spark, output_dir, "date_dimension")
    return table.replace(dimensions.build_date_dim(sheet_df)).read()


def load_time_dimension(
    spark: SparkSession, sheet_path: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the time dimension from the time-of-day sheet, a comma-separated file."""
    sheet_df = TIME_SHEET_FORMAT.reader(spark, SCHEMAS["clock_seconds"]).load(
        sheet_path
    )
    table = get_stored_table(spark, output_dir, "time_dimension")
    return table.replace(dimensions.build_time_dim(sheet_df)).read()


def query_warehouse(spark: SparkSession, output_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement over the tables that were written to an output folder."""
    register_views(spark, output_dir)
    return spark.sql(statement)


def current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged row for each review, across both stores and the backfill."""
    return Warehouse(spark, data_dir).current_reviews


def current_app_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged listing for each app version, with its hash key."""
    return Warehouse(spark, data_dir).current_details


def app_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the app dimension: the attributes of each app version, excluding measures."""
    return Warehouse(spark, data_dir, output_dir).publish("app_dimension")


def review_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the review dimension: the text and reply of each review, with a hash key."""
    return Warehouse(spark, data_dir, output_dir).publish("review_dimension")


def user_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the user dimension: each distinct user name and image, with a hash key."""
    return Warehouse(spark, data_dir, output_dir).publish("user_dimension")


def review_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the review fact; unmatched versions fall back to the app's default row."""
    return (
        Warehouse(spark, data_dir, output_dir)
        .keep("app_dimension")
        .publish("review_fact")
    )


def app_info_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the app-info fact: price, rating, counts and size of each released version."""
    return (
        Warehouse(spark, data_dir, output_dir)
        .keep("current_details")
        .publish("app_info_fact")
    )


def mart_app_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the denormalised review mart from the review fact and its five dimensions."""
    warehouse = Warehouse(spark, data_dir, output_dir).keep(
        "staged_reviews", "app_dimension"
    )
    return warehouse.keep("current_reviews", "user_dimension").publish(
        "mart_app_reviews"
    )


def mart_year_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = REPORT_YEAR,
) -> DataFrame:
    """Rebuild the denormalised review mart for one calendar year."""
    warehouse = Warehouse(spark, data_dir, output_dir, year=year)
    return warehouse.keep("app_dimension").publish("mart_year_reviews")


def mart_update_insight(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the mart of store rating and counts for each released version."""
    warehouse = Warehouse(spark, data_dir, output_dir).keep("current_details")
    return warehouse.publish("mart_update_insight")


def mart_update_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the release calendar: the release date of each version."""
    warehouse = Warehouse(spark, data_dir, output_dir).keep("current_details")
    return warehouse.publish("mart_update_release")


def mart_sentiment_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the sentiment dataset: reviews labelled negative, neutral or positive by rating."""
    return Warehouse(spark, data_dir, output_dir).publish("mart_sentiment_dataset")


def mart_sentiment_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: int = 10_000,
    size: int = 66_000,
    seed: int = 42,
) -> DataFrame:
    """Rebuild the training sample: non-neutral reviews balanced across the frequent ratings."""
    sentiment_df = (
        Warehouse(spark, data_dir).keep("mart_sentiment_dataset").mart_sentiment_dataset
    )
    sample_df = marts.sentiment_sample(sentiment_df, threshold, size, seed)
    return (
        get_stored_table(spark, output_dir, "mart_sentiment_sample")
        .replace(sample_df)
        .read()
    )


def mart_topic_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = TOPIC_FIRST_DAY,
    last_day: date = TOPIC_LAST_DAY,
) -> DataFrame:
    """Rebuild the mart of review texts for topic modelling over an inclusive date range."""
    warehouse = Warehouse(spark, data_dir, output_dir, topic_days=(first_day, last_day))
    return warehouse.publish("mart_topic_reviews")
