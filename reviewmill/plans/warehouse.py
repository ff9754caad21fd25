"""Dependencies and storage locations of the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession

from reviewmill.plans import dimensions, facts, marts, staging
from reviewmill.plans.staging_table import RunScope, StagingTable
from reviewmill.sources.folders import glob_paths
from reviewmill.sources.formats import COMPACT_PARQUET
from reviewmill.sources.stored import StoredTable
from reviewmill.sources.tables import read_table
from reviewmill.workspace import materialize, resolve_output_folder, map_concurrently

REPORT_YEAR = 2021
TOPIC_FIRST_DAY = date(2020, 11, 1)
TOPIC_LAST_DAY = date(2021, 12, 1)

STAGING_TABLES = ("staged_reviews", "staged_details")


def get_table_layer(name: str) -> str:
    if name in STAGING_TABLES:
        return "staging"
    return "mart" if name.startswith("mart_") else "warehouse"


def get_stored_table(
    spark: SparkSession, output_dir: str | None, name: str
) -> StoredTable:
    """Return the named warehouse table, located in its layer's folder."""
    table_cls = StagingTable if name in STAGING_TABLES else StoredTable
    path = f"{resolve_output_folder(spark, output_dir)}/{get_table_layer(name)}/{name}"
    return table_cls(spark, path, file_format=COMPACT_PARQUET)


def register_views(spark: SparkSession, output_dir: str) -> list[str]:
    """Register each written table in the three layers as a temp view and return the names."""
    names = []
    for path in glob_paths(spark, f"{output_dir}/{{staging,warehouse,mart}}/*"):
        name = path.rsplit("/", 1)[1]
        table = (StagingTable if name in STAGING_TABLES else StoredTable)(spark, path)
        if table.folders():
            names.append(name)
            table.read().createOrReplaceTempView(name)
    return names


class Warehouse:
    """Expose each warehouse table as an attribute whose plan is built on first access.

    A table starts as a lazy plan over the raw tables. After ``publish`` or ``keep``, the attribute
    is a scan of the written files, and tables planned afterwards read from those files. ``loaded``
    holds raw tables that override those in the data folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        *,
        days: staging.RunDateRange = staging.ALL_DAYS,
        with_migrations: bool = True,
        year: int = REPORT_YEAR,
        topic_days: tuple[date, date] = (TOPIC_FIRST_DAY, TOPIC_LAST_DAY),
        loaded: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output_dir = resolve_output_folder(spark, output_dir)
        self.days = days
        self.with_migrations = with_migrations
        self.year = year
        self.topic_days = topic_days
        self.loaded = loaded or {}

    def raw(self, name: str) -> DataFrame:
        if name in self.loaded:
            return self.loaded[name]
        return read_table(self.spark, self.data_dir, name)

    def publish(self, name: str, label: str = "") -> DataFrame:
        """Write a table, replacing only these runs in a staging table and overwriting any other.

        If a write with this ``label`` is already committed, skip the write and just read the table.
        """
        table = get_stored_table(self.spark, self.output_dir, name)
        if not label or label not in table.labels():
            if name in STAGING_TABLES:
                migration = staging.MIGRATION_TIME if self.with_migrations else None
                table.stage(
                    getattr(self, name), RunScope(None, self.days, migration), label
                )
            else:
                table.replace(getattr(self, name), label)
        setattr(self, name, table.read())
        return getattr(self, name)

    def keep(self, *names: str) -> Warehouse:
        """Materialize independent tables to scratch space so that several steps can reuse them."""
        dfs = [getattr(self, name) for name in names]
        materialize_table = partial(materialize, file_format=COMPACT_PARQUET)
        for name, materialized_df in zip(
            names, map_concurrently(self.spark, materialize_table, dfs)
        ):
            setattr(self, name, materialized_df)
        return self

    @cached_property
    def staged_reviews(self) -> DataFrame:
        play_df = self.raw("play_reviews")
        tracked_apps_df = self.raw("tracked_apps")
        if self.with_migrations:
            staged_play_df = staging.stage_and_backfill_play_reviews(
                play_df, tracked_apps_df, self.days
            )
        else:
            staged_play_df = staging.staged_play_reviews(
                play_df, tracked_apps_df, self.days
            )
        staged_ios_df = staging.staged_ios_reviews(
            self.raw("ios_reviews"), tracked_apps_df, self.days
        )
        return staged_play_df.unionByName(staged_ios_df)

    @cached_property
    def staged_details(self) -> DataFrame:
        play_df, ios_df, tracked_apps_df = map(
            self.raw, ("play_details", "ios_details", "tracked_apps")
        )
        if self.with_migrations:
            # Scan each snapshot history once instead of rescanning it for the default rows.
            play_df, ios_df = staging.get_latest_snapshots(play_df, ios_df)
        staged_dfs = [
            staging.staged_play_details(play_df, tracked_apps_df, self.days),
            staging.staged_ios_details(ios_df, tracked_apps_df, self.days),
        ]
        if self.with_migrations:
            staged_dfs.append(staging.default_play_versions(play_df, tracked_apps_df))
            staged_dfs.append(staging.default_ios_versions(ios_df, tracked_apps_df))
        return reduce(DataFrame.unionByName, staged_dfs)

    @cached_property
    def current_reviews(self) -> DataFrame:
        return dimensions.get_latest_reviews(self.staged_reviews)

    @cached_property
    def current_details(self) -> DataFrame:
        return dimensions.get_latest_details(self.staged_details)

    @cached_property
    def date_dimension(self) -> DataFrame:
        return dimensions.build_date_dim(self.raw("calendar_days"))

    @cached_property
    def time_dimension(self) -> DataFrame:
        return dimensions.build_time_dim(self.raw("clock_seconds"))

    @cached_property
    def app_dimension(self) -> DataFrame:
        return dimensions.build_app_dim(self.current_details)

    @cached_property
    def review_dimension(self) -> DataFrame:
        return dimensions.reviews(self.current_reviews)

    @cached_property
    def user_dimension(self) -> DataFrame:
        return dimensions.build_user_dim(self.staged_reviews)

    @property
    def small_dimensions(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The app, date and time dimensions shared by both fact tables."""
        return self.app_dimension, self.date_dimension, self.time_dimension

    @cached_property
    def review_fact(self) -> DataFrame:
        return facts.reviews(self.current_reviews, *self.small_dimensions)

    @cached_property
    def app_info_fact(self) -> DataFrame:
        return facts.build_app_info(self.current_details, *self.small_dimensions)

    @cached_property
    def mart_app_reviews(self) -> DataFrame:
        large_tables = self.review_dimension, self.user_dimension, self.current_reviews
        return marts.build_app_reviews(
            self.review_fact, *large_tables, *self.small_dimensions
        )

    @cached_property
    def review_texts(self) -> DataFrame:
        return marts.review_texts(
            self.current_reviews, self.date_dimension, self.time_dimension
        )

    @cached_property
    def mart_year_reviews(self) -> DataFrame:
        year_bounds = date(self.year, 1, 1), date(self.year, 12, 31)
        return marts.build_app_reviews_between(
            self.current_reviews, *self.small_dimensions, *year_bounds
        )

    @cached_property
    def mart_update_insight(self) -> DataFrame:
        return marts.build_update_insight(self.app_info_fact, *self.small_dimensions)

    @cached_property
    def mart_update_release(self) -> DataFrame:
        return marts.build_update_release(self.app_info_fact, *self.small_dimensions)

    @cached_property
    def mart_sentiment_dataset(self) -> DataFrame:
        return marts.sentiment_dataset(self.current_reviews)

    @cached_property
    def mart_topic_reviews(self) -> DataFrame:
        return marts.build_topic_reviews(
            self.current_reviews,
            self.date_dimension,
            self.time_dimension,
            *self.topic_days,
        )
