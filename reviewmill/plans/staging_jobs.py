"""Jobs that append to the two staging tables.

A daily job processes ``first_day`` alone, ``first_day`` through ``last_day``, or all dates if
neither is given. Runs are idempotent: a rerun replaces the earlier run's rows and gives the same
result as a first run. Each job returns the stored rows for its own runs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from reviewmill.plans import staging
from reviewmill.plans.staging import APP_STORE, MIGRATION_TIME, PLAY_STORE, RunDateRange
from reviewmill.plans.staging_table import RunScope
from reviewmill.plans.warehouse import get_stored_table
from reviewmill.sources.tables import read_table

_DESTINATIONS = {
    "play_reviews": ("staged_reviews", PLAY_STORE),
    "ios_reviews": ("staged_reviews", APP_STORE),
    "play_details": ("staged_details", PLAY_STORE),
    "ios_details": ("staged_details", APP_STORE),
}


def _stage_source(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    source: str,
    transform: Callable[..., DataFrame],
    runs: RunDateRange | datetime,
) -> DataFrame:
    target_table, platform = _DESTINATIONS[source]
    raw, tracked_apps = (
        read_table(spark, data_dir, table) for table in (source, "tracked_apps")
    )
    scope = (
        RunScope(platform, runs)
        if isinstance(runs, RunDateRange)
        else RunScope(platform, None, runs)
    )
    return (
        get_stored_table(spark, output_dir, target_table)
        .stage(transform(raw, tracked_apps, runs), scope)
        .read(scope)
    )


def stage_play_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Stage the latest fetched record of each Play Store review created on the run dates."""
    days = RunDateRange.of(first_day, last_day)
    return _stage_source(
        spark, data_dir, output_dir, "play_reviews", staging.staged_play_reviews, days
    )


def stage_ios_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Stage the latest edit of each App Store review, with title and body concatenated."""
    days = RunDateRange.of(first_day, last_day)
    return _stage_source(
        spark, data_dir, output_dir, "ios_reviews", staging.staged_ios_reviews, days
    )


def stage_play_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Stage one Play Store listing per version, parsing localised dates, sizes and placeholders."""
    days = RunDateRange.of(first_day, last_day)
    return _stage_source(
        spark, data_dir, output_dir, "play_details", staging.staged_play_details, days
    )


def stage_ios_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Stage one App Store listing per version and set of screenshots."""
    days = RunDateRange.of(first_day, last_day)
    return _stage_source(
        spark, data_dir, output_dir, "ios_details", staging.staged_ios_details, days
    )


def backfill_play_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = MIGRATION_TIME,
) -> DataFrame:
    """Backfill all Play Store reviews created over a week before ``run_at`` in a single batch."""
    transform = staging.backfilled_play_reviews
    return _stage_source(spark, data_dir, output_dir, "play_reviews", transform, run_at)


def default_versions_play(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = MIGRATION_TIME,
) -> DataFrame:
    """Stage one fallback row per Play Store app for reviews with no matching listing version."""
    transform = staging.default_play_versions
    return _stage_source(spark, data_dir, output_dir, "play_details", transform, run_at)


def default_versions_ios(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_at: datetime = MIGRATION_TIME,
) -> DataFrame:
    """Stage one fallback row per App Store app for reviews with no matching listing version."""
    return _stage_source(
        spark, data_dir, output_dir, "ios_details", staging.default_ios_versions, run_at
    )
