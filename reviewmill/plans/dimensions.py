"""Build the latest state of staged records and the five dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewmill.functions import keys
from reviewmill.functions.parsing import integer_or_zero, spreadsheet_date
from reviewmill.operators.ranking import get_latest_per_key

APP_MEASURES = (
    "original_price",
    "rating",
    "rating_count",
    "review_count",
    "size_in_byte",
)

_CALENDAR_NUMERIC_COLUMNS = (
    "day_of_week day_of_month week_num_in_year month_num quarter_num year_num yearmo"
).split()
_TIME_NUMERIC_COLUMNS = ("hour_num", "minute_num", "second_num")


def get_latest_reviews(staged_reviews: DataFrame) -> DataFrame:
    """Return the latest row per review ID; ties prefer the Play Store, then the max app name."""
    return get_latest_per_key(
        staged_reviews, ["review_id"], ["run_at", "platform", "app_name"]
    )


def get_latest_details(staged_details: DataFrame) -> DataFrame:
    """Return the latest staged row per app version, with its surrogate key as ``id``.

    The key excludes the platform, so a version listed in both stores under the same app ID is
    deduplicated to one row. Ties prefer the Play Store.
    """
    keyed_df = staged_details.select(keys.app_key("app_id", "version").alias("id"), "*")
    return get_latest_per_key(
        keyed_df, ["id"], ["run_at", "updated_date", "platform", "screenshots"]
    )


def build_app_dim(current_details: DataFrame) -> DataFrame:
    """Build the app dimension with the descriptive attributes of each app version."""
    return current_details.drop(*APP_MEASURES, "updated_date", "run_at")


def reviews(current_reviews: DataFrame) -> DataFrame:
    """Build the review dimension with the text and reply of each review."""
    review_key = keys.surrogate_key("review_id").alias("id")
    return current_reviews.select(
        review_key, "review_id", "review", "reply", "replied_at", "platform"
    )


def build_user_dim(staged_reviews: DataFrame) -> DataFrame:
    """Build the user dimension from every distinct name and image pair ever staged."""
    distinct_users = staged_reviews.select("user_name", "user_image").distinct()
    return distinct_users.select(
        keys.user_key("user_name", "user_image").alias("id"), "*"
    )


def build_date_dim(calendar_sheet: DataFrame) -> DataFrame:
    """Cast the calendar sheet to dates, integers and booleans; unparseable numbers become 0."""
    typed_columns = {
        name: integer_or_zero(col(name)) for name in _CALENDAR_NUMERIC_COLUMNS
    } | {
        "day_serial": spreadsheet_date(col("day_serial")),
        "weekday_flag": col("weekday_flag").eqNullSafe("Weekday"),
    }
    return calendar_sheet.withColumns(typed_columns).withColumnRenamed(
        "day_serial", "full_date"
    )


def build_time_dim(time_sheet: DataFrame) -> DataFrame:
    """Cast the time-of-day sheet's numeric columns to integers; unparseable numbers become 0."""
    typed_columns = {name: integer_or_zero(col(name)) for name in _TIME_NUMERIC_COLUMNS}
    return time_sheet.withColumns(typed_columns).withColumnRenamed(
        "time_id", "clock_time"
    )
