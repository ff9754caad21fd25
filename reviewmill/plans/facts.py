"""Build the two fact tables. Lookups are unique per key, so joins never drop or duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from reviewmill.functions import keys, times
from reviewmill.operators.joins import join_lookup
from reviewmill.plans.dimensions import APP_MEASURES
from reviewmill.plans.staging import DEFAULT_VERSION

REVIEW_FACT_COLUMNS = (
    "app_key review_key user_key review_date_key review_time_key rating thumbs_up_count"
).split()


def with_app_key(
    df: DataFrame, app_dim: DataFrame, app_id_col: str, version_col: str
) -> DataFrame:
    """Add the ``app_key`` of the matching version, falling back to the app's default row.

    ``version_key`` holds the version match without the fallback. If several dimension rows match,
    the smallest key is used. Null join keys never match.
    """

    def build_join_key(*cols):
        return struct(*(col(name).alias(f"part_{i}") for i, name in enumerate(cols)))

    valid_apps = app_dim.dropna(subset=["alt_app_id", "platform", "version"])
    version_lookup = valid_apps.groupBy(
        build_join_key("alt_app_id", "platform", "version").alias("_version")
    ).agg(F.min("id").alias("version_key"))
    default_lookup = (
        valid_apps.filter(col("version") == DEFAULT_VERSION)
        .groupBy(build_join_key("alt_app_id", "platform").alias("_app"))
        .agg(F.min("id").alias("_default_key"))
    )
    df = df.withColumns(
        {
            "_version": build_join_key(app_id_col, "platform", version_col),
            "_app": build_join_key(app_id_col, "platform"),
        }
    )
    joined_df = join_lookup(
        join_lookup(df, version_lookup, "_version"), default_lookup, "_app"
    )
    keyed_df = joined_df.withColumn("app_key", coalesce("version_key", "_default_key"))
    return keyed_df.drop("_version", "_app", "_default_key")


def with_date_time_keys(
    df: DataFrame, timestamp_col: str, date_dim: DataFrame, time_dim: DataFrame
) -> DataFrame:
    """Add ``date_key`` and ``time_key``; fractional seconds have no match in the time dimension."""
    date_lookup = date_dim.groupBy(col("full_date").alias("_day")).agg(
        F.min("date_key").alias("date_key")
    )
    time_lookup = time_dim.groupBy(
        times.parse_clock_text(col("clock_time")).alias("_second")
    ).agg(F.min("time_key").alias("time_key"))
    df = df.withColumns(
        {
            "_day": times.utc_day(timestamp_col),
            "_second": times.whole_second_of_day(timestamp_col),
        }
    )
    return join_lookup(
        join_lookup(df, date_lookup, "_day"), time_lookup, "_second"
    ).drop("_day", "_second")


def with_dimension_keys(
    current_reviews: DataFrame,
    app_dim: DataFrame,
    date_dim: DataFrame,
    time_dim: DataFrame,
) -> DataFrame:
    """Add the five dimension keys to the current reviews, keeping all existing columns.

    The review and user keys are hashed from the row's own values, which avoids joining the two
    large dimensions.
    """
    keyed_df = with_app_key(current_reviews, app_dim, "app_id", "app_version")
    hash_keys = {
        "review_key": keys.surrogate_key("review_id"),
        "user_key": keys.user_key("user_name", "user_image"),
    }
    return (
        with_date_time_keys(keyed_df, "created_date", date_dim, time_dim)
        .withColumnsRenamed(
            {"date_key": "review_date_key", "time_key": "review_time_key"}
        )
        .withColumns(hash_keys)
    )


def reviews(
    current_reviews: DataFrame,
    app_dim: DataFrame,
    date_dim: DataFrame,
    time_dim: DataFrame,
) -> DataFrame:
    """Build one fact row per review with its dimension keys, rating and thumbs-up count."""
    return with_dimension_keys(current_reviews, app_dim, date_dim, time_dim).select(
        *REVIEW_FACT_COLUMNS
    )


def filter_released_versions(current_details: DataFrame) -> DataFrame:
    """Filter to released versions, excluding default rows and unknown versions."""
    return current_details.filter(col("version") != DEFAULT_VERSION)


def build_app_info(
    current_details: DataFrame,
    app_dim: DataFrame,
    date_dim: DataFrame,
    time_dim: DataFrame,
) -> DataFrame:
    """Build one fact row per released version with its price, rating, counts and size."""
    keyed_df = with_app_key(
        filter_released_versions(current_details), app_dim, "alt_app_id", "version"
    )
    return with_date_time_keys(keyed_df, "updated_date", date_dim, time_dim).select(
        "app_key",
        *APP_MEASURES,
        col("date_key").alias("updated_date_key"),
        col("time_key").alias("updated_time_key"),
    )
