"""Build denormalized marts for analysts and models from the fact and dimension tables."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from reviewmill.functions import keys, labels, times
from reviewmill.operators.joins import join_lookup
from reviewmill.operators.sampling import common_strata, stratified_sample
from reviewmill.plans.facts import with_app_key, with_date_time_keys
from reviewmill.workspace import materialize

REVIEW_MART_COLUMNS = (
    "app_name app_id alt_app_id review_id user_name user_image review rating thumbs_up_count "
    "app_version created_date reply replied_at platform"
).split()
_INSIGHT_COLUMNS = (
    "app_id alt_app_id version platform rating rating_count review_count updated_date"
).split()


def _with_timestamp(
    fact: DataFrame,
    key_prefix: str,
    output_col: str,
    date_dim: DataFrame,
    time_dim: DataFrame,
) -> DataFrame:
    """Add a timestamp rebuilt from the fact's date and time keys; null if either key is null."""
    date_key = f"{key_prefix}_date_key"
    time_key = f"{key_prefix}_time_key"
    date_lookup = date_dim.select(col("date_key").alias(date_key), "full_date")
    time_lookup = time_dim.select(
        col("time_key").alias(time_key),
        times.parse_clock_text(col("clock_time")).alias("second_of_day"),
    )
    joined_df = join_lookup(
        join_lookup(fact, date_lookup, date_key), time_lookup, time_key
    )
    timestamp = times.timestamp_from_day_micros(
        "full_date", col("second_of_day") * times.SECOND
    )
    return joined_df.withColumn(output_col, timestamp).drop(
        "full_date", "second_of_day"
    )


def _select_app_attributes(app_dim: DataFrame) -> DataFrame:
    """Select the app dimension columns used by the review marts."""
    version = col("version").alias("app_version")
    return app_dim.select(
        col("id").alias("app_key"), "app_name", "app_id", "alt_app_id", version
    )


def _with_short_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.withColumns({name: keys.shorten_key(name) for name in key_cols})


def _with_authors(
    fact: DataFrame, user_dim: DataFrame, current_reviews: DataFrame
) -> DataFrame:
    """Add ``user_name`` and ``user_image``; ``fact`` and ``user_dim`` must have short keys.

    Name and image are hashed without a separator, so ('ab', 'c') and ('a', 'bc') collide.
    ``current_reviews`` is read only when keys collide, to resolve the author of each review.
    """
    author = struct("user_name", "user_image")
    authors = user_dim.dropna(subset="id").select(
        col("id").alias("user_key"), author.alias("sole")
    )
    colliding_keys = materialize(
        authors.groupBy("user_key").count().filter(col("count") > 1)
    )
    if colliding_keys.isEmpty():
        return join_lookup(fact, authors, "user_key").select(*fact.columns, "sole.*")

    review_authors = current_reviews.select(
        keys.shorten_key(keys.surrogate_key("review_id")).alias("review_key"),
        keys.shorten_key(keys.user_key("user_name", "user_image")).alias("user_key"),
        author.alias("own"),
    )
    resolved_authors = (
        join_lookup(review_authors, colliding_keys, "user_key")
        .dropna(subset="count")
        .select("review_key", "own")
    )
    joined_df = join_lookup(
        fact, authors.join(colliding_keys, "user_key", "left_anti"), "user_key"
    )
    joined_df = joined_df.join(resolved_authors, "review_key", "left").withColumn(
        "own", coalesce("own", "sole")
    )
    return joined_df.select(*fact.columns, "own.*")


def build_app_reviews(
    fact: DataFrame,
    review_dim: DataFrame,
    user_dim: DataFrame,
    current_reviews: DataFrame,
    app_dim: DataFrame,
    date_dim: DataFrame,
    time_dim: DataFrame,
) -> DataFrame:
    """Build the review mart with one denormalized row per review fact row.

    Review text is joined last so it is shuffled only once. Joins use short keys because
    full-length keys do not compress and would take more space than the text.
    """
    fact = _with_short_keys(fact, "app_key", "review_key", "user_key")
    review_dim, user_dim, app_dim = (
        _with_short_keys(dim, "id") for dim in (review_dim, user_dim, app_dim)
    )
    mart_df = join_lookup(
        _with_authors(fact, user_dim, current_reviews),
        _select_app_attributes(app_dim),
        "app_key",
    )
    mart_df = _with_timestamp(mart_df, "review", "created_date", date_dim, time_dim)
    text_df = review_dim.withColumnRenamed("id", "review_key")
    return mart_df.join(text_df, "review_key", "left").select(*REVIEW_MART_COLUMNS)


def build_app_reviews_between(
    current_reviews: DataFrame,
    app_dim: DataFrame,
    date_dim: DataFrame,
    time_dim: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the rows of ``build_app_reviews`` for an inclusive date range.

    ``current_reviews`` already has the text and author, so the two large dimensions are not joined.
    """
    filtered_df = _filter_by_date_range(
        current_reviews, date_dim, time_dim, start_date, end_date
    )
    has_author = col("user_name").isNotNull() & col("user_image").isNotNull()
    mart_df = (
        with_app_key(filtered_df, app_dim, "app_id", "app_version")
        .drop("app_name", "app_id", "app_version")
        .withColumns({c: when(has_author, col(c)) for c in ("user_name", "user_image")})
    )
    return join_lookup(mart_df, _select_app_attributes(app_dim), "app_key").select(
        *REVIEW_MART_COLUMNS
    )


def build_update_insight(
    app_info_fact: DataFrame,
    app_dim: DataFrame,
    date_dim: DataFrame,
    time_dim: DataFrame,
) -> DataFrame:
    """Return the store rating, rating count and review count of each released version."""
    app_lookup = app_dim.select(
        col("id").alias("app_key"), "app_id", "alt_app_id", "version", "platform"
    )
    mart_df = join_lookup(app_info_fact, app_lookup, "app_key")
    return _with_timestamp(
        mart_df, "updated", "updated_date", date_dim, time_dim
    ).select(*_INSIGHT_COLUMNS)


def build_update_release(
    app_info_fact: DataFrame,
    app_dim: DataFrame,
    date_dim: DataFrame,
    time_dim: DataFrame,
) -> DataFrame:
    """Return the release timestamp of each app version."""
    insight_df = build_update_insight(app_info_fact, app_dim, date_dim, time_dim)
    return insight_df.select("app_id", "alt_app_id", "version", "updated_date")


def sentiment_dataset(current_reviews: DataFrame) -> DataFrame:
    """Return each review's text with a three-class sentiment label derived from its rating.

    ``current_reviews`` has both the text and the rating, which avoids joining the fact table to
    the review dimension.
    """
    return current_reviews.select(
        keys.surrogate_key("review_id").alias("review_key"),
        "review",
        "rating",
        labels.sentiment("rating").alias("sentiment"),
    )


def sentiment_sample(
    dataset: DataFrame, threshold: int, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` non-neutral texts per rating with more than ``threshold`` reviews.

    For small datasets, ``threshold`` is capped at 2% of the row count and ``size`` at 10%.
    """
    row_count = dataset.count()
    eligible_ratings = common_strata(dataset, "rating", min(threshold, row_count / 50))
    is_eligible = (col("sentiment") != labels.NEUTRAL) & col("review").isNotNull()
    size = min(size, math.ceil(row_count / 10))
    sampled_df = stratified_sample(
        dataset.filter(is_eligible), "rating", "review_key", size, seed
    )
    return sampled_df.join(eligible_ratings, "rating", "left_semi").select(
        *dataset.columns
    )


def review_texts(
    current_reviews: DataFrame, date_dim: DataFrame, time_dim: DataFrame
) -> DataFrame:
    """Return the text, rating and date of each ``build_app_reviews`` row, without large joins."""
    keyed_df = with_date_time_keys(current_reviews, "created_date", date_dim, time_dim)
    matched_timestamp = when(
        isnotnull("date_key") & isnotnull("time_key"), col("created_date")
    )
    return keyed_df.select(
        "review_id", "review", "rating", matched_timestamp.alias("created_date")
    )


def build_topic_reviews(
    current_reviews: DataFrame,
    date_dim: DataFrame,
    time_dim: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return the text and rating of the reviews in an inclusive date range."""
    filtered_df = _filter_by_date_range(
        current_reviews, date_dim, time_dim, start_date, end_date
    )
    return filtered_df.select("review_id", "review", "rating", "created_date")


def _filter_by_date_range(
    reviews: DataFrame,
    date_dim: DataFrame,
    time_dim: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Keep in-range reviews that match ``date_dim``; null timestamps with no ``time_dim`` match."""
    filtered_df = reviews.filter(
        times.utc_day("created_date").between(start_date, end_date)
    )
    keyed_df = with_date_time_keys(
        filtered_df, "created_date", date_dim, time_dim
    ).dropna(subset="date_key")
    matched_timestamp = when(col("time_key").isNotNull(), col("created_date"))
    return keyed_df.withColumn("created_date", matched_timestamp).drop(
        "date_key", "time_key"
    )
