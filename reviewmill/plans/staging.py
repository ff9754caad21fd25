"""Staging: deduplicate fetched reviews and listings and conform both stores to common schemas.

A daily run selects the latest record per key before filtering to the run date. A review that was
edited later therefore moves to the date of the edit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    nullif,
    right,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from reviewmill.functions import times
from reviewmill.functions.parsing import (
    parse_decimal,
    parse_listing_date,
    parse_megabytes,
)
from reviewmill.operators.ranking import get_latest_per_key

PLAY_STORE, APP_STORE = "Play Store", "App Store"

# Placeholders in Play Store listings for values that vary by device.
VERSION_VARIES = "Bervariasi berdasarkan perangkat"
MIN_OS_VARIES = "Bervariasi"

DEFAULT_VERSION = ""
MIGRATION_TIME = datetime(2021, 4, 4, tzinfo=UTC)
BACKFILL_AGE = timedelta(days=7)
RUN_TIME_OF_DAY = times.HOUR

REVIEW_COLUMNS = (
    "app_name app_id review_id user_name user_image review rating thumbs_up_count app_version "
    "created_date reply replied_at platform run_at"
).split()
DETAIL_COLUMNS = (
    "app_id alt_app_id app_name url version description platform genre_id genre rating "
    "rating_count review_count original_price is_on_sale is_free currency size_in_byte "
    "min_os_version released_date updated_date screenshots recent_changes developer developer_id "
    "developer_email developer_website content_rating run_at"
).split()

REVIEW_KEY = ("app_name", "review_id")

_LISTING_FIELDS = (
    "app_name app_id app_version title store_url description genre genre_id score reviews is_free "
    "currency size_text min_os_version updated_at screenshots recent_changes developer "
    "developer_id developer_website content_rating fetched_at"
).split()
_PLAY_LISTING_FIELDS = [
    *_LISTING_FIELDS,
    *"ratings original_price is_on_sale released_text developer_email".split(),
]
_IOS_LISTING_FIELDS = [*_LISTING_FIELDS, "ios_app_id", "price", "released_at"]

# Deduplication keys that identify a version, and ordering columns that select its latest snapshot.
_PLAY_VERSION = ("app_name", "app_id", "app_version")
_PLAY_RECENCY = ("fetched_at",)
_IOS_VERSION = (*_PLAY_VERSION, "screenshots")
_IOS_RECENCY = ("updated_at", "fetched_at")


@dataclass(frozen=True)
class RunDateRange:
    """An inclusive range of run dates; a bound of None leaves that end open."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self):
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The first run day {self.first} is after the last, {self.last}"
            )

    @classmethod
    def of(cls, first_day: date | None, last_day: date | None) -> RunDateRange:
        """Build a range: a single date if only ``first_day`` is set, unbounded if neither is."""
        return cls(first_day, last_day or first_day)

    def __str__(self) -> str:
        return f"{self.first or 'start'}_{self.last or 'end'}"

    def overlap(self, other: RunDateRange) -> bool:
        starts, ends = zip(
            *((d.first or date.min, d.last or date.max) for d in (self, other))
        )
        return max(starts) <= min(ends)

    def cover(self, timestamp_column: str) -> Column:
        """Return a predicate for timestamps in the range; each day ends at 23:59:59.000000."""
        in_range = times.micros_of_day(timestamp_column) <= times.DAY - times.SECOND
        if self.first:
            in_range &= col(timestamp_column) >= times.timestamp_from_day_micros(
                self.first
            )
        if self.last:
            in_range &= col(timestamp_column) < times.timestamp_from_day_micros(
                self.last, times.DAY
            )
        return in_range


ALL_DAYS = RunDateRange()


def get_run_timestamp(timestamp_column: str) -> Column:
    """Return the ``run_at`` of the daily run that covers the given timestamp."""
    return times.timestamp_from_day_micros(
        times.utc_day(timestamp_column), RUN_TIME_OF_DAY
    )


def _filter_candidate_records(
    df: DataFrame, keys: Sequence[str], order_column: str, in_range: Column
) -> DataFrame:
    """Keep ``in_range`` records and any that could supersede them, avoiding a full scan and sort.

    A superseding record is no older than the oldest in-range record, a bound that is pushed down to
    the scan. It also shares a key with an in-range record; hash collisions only add harmless rows.
    """
    has_no_nulls = count(order_column) == count("*")
    (min_micros,) = (
        df.filter(in_range)
        .agg(when(has_no_nulls, unix_micros(F.min(order_column))))
        .first()
    )
    if min_micros is not None:
        df = df.filter(col(order_column) >= timestamp_micros(lit(min_micros)))
    key_hashes = df.filter(in_range).select(xxhash64(*keys).alias("touched")).distinct()
    return df.join(key_hashes, xxhash64(*keys) == col("touched"), "left_semi")


def _get_latest_daily_records(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    timestamp_column: str,
    days: RunDateRange,
) -> DataFrame:
    """Select the latest record per key, filter to the run dates and add ``run_at``."""
    if days.first:
        df = _filter_candidate_records(
            df, keys, order_by[0], days.cover(timestamp_column)
        )
    latest = get_latest_per_key(df, keys, order_by).filter(days.cover(timestamp_column))
    return latest.withColumn("run_at", get_run_timestamp(timestamp_column))


def _join_tracked_apps(
    df: DataFrame, tracked_apps: DataFrame, id_column: str
) -> DataFrame:
    """Keep the rows of tracked apps and add the store-specific app id as ``tracked_id``."""
    app_ids = tracked_apps.select(
        "app_name", col(id_column).cast("string").alias("tracked_id")
    )
    return df.join(app_ids, "app_name")


def conform_play_reviews(reviews: DataFrame, tracked_apps: DataFrame) -> DataFrame:
    """Map deduplicated Play Store reviews with a ``run_at`` column to the common review schema."""
    columns = {
        "app_id": col("tracked_id"),
        "review": col("review_text"),
        "rating": col("score"),
        "created_date": col("created_at"),
        "reply": coalesce("reply_text", lit("")),
        "replied_at": coalesce("replied_at", times.timestamp_literal(times.EPOCH)),
        "platform": lit(PLAY_STORE),
    }
    tracked = _join_tracked_apps(reviews, tracked_apps, "play_app_id")
    return tracked.withColumns(columns).select(*REVIEW_COLUMNS)


def ios_review_text() -> Column:
    """Concatenate an App Store review's title and body; the result is null if either is null."""
    return concat("title", lit(", "), "review_text")


def conform_ios_reviews(reviews: DataFrame, tracked_apps: DataFrame) -> DataFrame:
    """Map deduplicated App Store reviews with a ``run_at`` column to the common review schema."""
    columns = {
        "app_id": col("tracked_id"),
        "user_image": lit(""),
        "review": ios_review_text(),
        "rating": col("score"),
        "thumbs_up_count": lit(0).cast("bigint"),
        "created_date": col("updated_at"),
        "reply": lit(""),
        "replied_at": times.timestamp_literal(times.EPOCH),
        "platform": lit(APP_STORE),
    }
    tracked = _join_tracked_apps(reviews, tracked_apps, "ios_app_id")
    return tracked.withColumns(columns).select(*REVIEW_COLUMNS)


def staged_play_reviews(
    play_reviews: DataFrame, tracked_apps: DataFrame, days: RunDateRange = ALL_DAYS
) -> DataFrame:
    """Return the latest fetched record of each Play Store review created on the run dates."""
    latest = _get_latest_daily_records(
        play_reviews, REVIEW_KEY, ["fetched_at"], "created_at", days
    )
    return conform_play_reviews(latest, tracked_apps)


def staged_ios_reviews(
    ios_reviews: DataFrame, tracked_apps: DataFrame, days: RunDateRange = ALL_DAYS
) -> DataFrame:
    """Return the latest edit of each App Store review, if it was made on the run dates."""
    latest = _get_latest_daily_records(
        ios_reviews, REVIEW_KEY, ["updated_at"], "updated_at", days
    )
    return conform_ios_reviews(latest, tracked_apps)


def backfilled_play_reviews(
    play_reviews: DataFrame, tracked_apps: DataFrame, run_at: datetime = MIGRATION_TIME
) -> DataFrame:
    """Return the latest fetched record of each review created over a week before ``run_at``."""
    latest = get_latest_per_key(play_reviews, REVIEW_KEY, ["fetched_at"])
    historical = latest.filter(_is_backfilled(run_at))
    return conform_play_reviews(
        historical.withColumn("run_at", times.timestamp_literal(run_at)), tracked_apps
    )


def stage_and_backfill_play_reviews(
    play_reviews: DataFrame, tracked_apps: DataFrame, days: RunDateRange = ALL_DAYS
) -> DataFrame:
    """Return the rows for both the daily runs and the backfill in a single deduplication pass."""
    daily_run_at = when(days.cover("created_at"), get_run_timestamp("created_at"))
    backfill_run_at = when(
        _is_backfilled(MIGRATION_TIME), times.timestamp_literal(MIGRATION_TIME)
    )
    latest = get_latest_per_key(play_reviews, REVIEW_KEY, ["fetched_at"])
    reviews_by_run = latest.withColumn(
        "run_at", explode(array(daily_run_at, backfill_run_at))
    )
    return conform_play_reviews(reviews_by_run.dropna(subset="run_at"), tracked_apps)


def _is_backfilled(run_at: datetime) -> Column:
    return col("created_at") < times.timestamp_literal(run_at - BACKFILL_AGE)


def _shared_listing_columns() -> dict[str, Column]:
    return {
        "app_name": col("title"),
        "url": col("store_url"),
        "rating": col("score"),
        "review_count": col("reviews"),
        "updated_date": col("updated_at"),
    }


def _play_listing_columns() -> dict[str, Column]:
    return _shared_listing_columns() | {
        "alt_app_id": col("tracked_id"),
        "version": nullif("app_version", lit(VERSION_VARIES)),
        "platform": lit(PLAY_STORE),
        "rating_count": col("ratings"),
        "original_price": parse_decimal(col("original_price")),
        "size_in_byte": parse_megabytes(col("size_text")),
        "min_os_version": nullif("min_os_version", lit(MIN_OS_VARIES)),
        "released_date": parse_listing_date(col("released_text")),
        "content_rating": right("content_rating", lit(2)),
    }


def _ios_listing_columns() -> dict[str, Column]:
    return _shared_listing_columns() | {
        "alt_app_id": col("ios_app_id").cast("string"),
        "version": col("app_version"),
        "platform": lit(APP_STORE),
        "genre_id": col("genre_id").cast("string"),
        "rating_count": col("reviews"),
        "original_price": col("price").cast("double"),
        "is_on_sale": lit(False),
        "size_in_byte": parse_decimal(col("size_text")),
        "released_date": col("released_at"),
        "developer_id": col("developer_id").cast("string"),
        "developer_email": lit(""),
    }


def _unknown_version_columns(run_at: datetime) -> dict[str, Column]:
    """Return the defaults that replace version-specific columns in an 'unknown version' row."""
    return {
        "app_name": col("app_name"),
        "alt_app_id": col("tracked_id"),
        "version": lit(DEFAULT_VERSION),
        **dict.fromkeys(("description", "min_os_version", "recent_changes"), lit("")),
        **dict.fromkeys(
            ("rating", "original_price", "size_in_byte"), lit(None).cast("double")
        ),
        **dict.fromkeys(("rating_count", "review_count"), lit(None).cast("bigint")),
        "is_on_sale": lit(None).cast("boolean"),
        "screenshots": array().cast("array<string>"),
        "updated_date": times.timestamp_literal(times.EPOCH),
        "run_at": times.timestamp_literal(run_at),
    }


def _select_snapshots(details: DataFrame, fields: Sequence[str]) -> DataFrame:
    return details.select(*fields).withColumn(
        "screenshots", coalesce("screenshots", array())
    )


def staged_play_details(
    play_details: DataFrame, tracked_apps: DataFrame, days: RunDateRange = ALL_DAYS
) -> DataFrame:
    """Return the parsed latest snapshot of each Play Store version released on the run dates."""
    snapshots = _select_snapshots(play_details, _PLAY_LISTING_FIELDS)
    latest = _get_latest_daily_records(
        snapshots, _PLAY_VERSION, _PLAY_RECENCY, "updated_at", days
    )
    tracked = _join_tracked_apps(latest, tracked_apps, "play_app_id")
    return tracked.withColumns(_play_listing_columns()).select(*DETAIL_COLUMNS)


def staged_ios_details(
    ios_details: DataFrame, tracked_apps: DataFrame, days: RunDateRange = ALL_DAYS
) -> DataFrame:
    """Return the latest snapshot per App Store version and screenshot set released in ``days``."""
    snapshots = _select_snapshots(ios_details, _IOS_LISTING_FIELDS)
    latest = _get_latest_daily_records(
        snapshots, _IOS_VERSION, _IOS_RECENCY, "updated_at", days
    )
    tracked = _join_tracked_apps(latest, tracked_apps, "ios_app_id")
    return tracked.withColumns(_ios_listing_columns()).select(*DETAIL_COLUMNS)


def default_play_versions(
    play_details: DataFrame, tracked_apps: DataFrame, run_at: datetime = MIGRATION_TIME
) -> DataFrame:
    """Build an 'unknown version' row for each Play Store app from its latest snapshot."""
    snapshots = _select_snapshots(play_details, _PLAY_LISTING_FIELDS)
    latest = get_latest_per_key(snapshots, ["app_name"], _PLAY_RECENCY)
    columns = _play_listing_columns() | _unknown_version_columns(run_at)
    tracked = _join_tracked_apps(latest, tracked_apps, "play_app_id")
    return tracked.withColumns(columns).select(*DETAIL_COLUMNS)


def default_ios_versions(
    ios_details: DataFrame, tracked_apps: DataFrame, run_at: datetime = MIGRATION_TIME
) -> DataFrame:
    """Build an 'unknown version' row for each App Store app from its latest release."""
    snapshots = _select_snapshots(ios_details, _IOS_LISTING_FIELDS)
    latest = get_latest_per_key(snapshots, ["app_name"], _IOS_RECENCY)
    columns = _ios_listing_columns() | _unknown_version_columns(run_at)
    tracked = _join_tracked_apps(latest, tracked_apps, "ios_app_id")
    return tracked.withColumns(columns).select(*DETAIL_COLUMNS)


def get_latest_snapshots(
    play_details: DataFrame, ios_details: DataFrame
) -> list[DataFrame]:
    """Return each store's latest snapshot per version, enough for daily runs and default rows."""
    return [
        get_latest_per_key(_select_snapshots(details, fields), version_keys, order_by)
        for details, fields, version_keys, order_by in (
            (play_details, _PLAY_LISTING_FIELDS, _PLAY_VERSION, _PLAY_RECENCY),
            (ios_details, _IOS_LISTING_FIELDS, _IOS_VERSION, _IOS_RECENCY),
        )
    ]
