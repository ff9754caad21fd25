"""Ingest landing files into the raw tables, audit deliveries, and export review files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    date_sub,
    explode,
    left,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    split_part,
    struct,
    substr,
    to_date,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reviewmill.functions.text import is_blank
from reviewmill.functions.times import (
    DAY,
    epoch_seconds,
    micros_of_day,
    timestamp_from_day_micros,
    utc_day,
)
from reviewmill.sources import feeds
from reviewmill.sources.feeds import Feed
from reviewmill.sources.formats import JSON_LINES
from reviewmill.sources.json_records import FILE_COLUMNS, parse_records, split_records
from reviewmill.sources.stored import StoredTable
from reviewmill.sources.tables import SCHEMAS, read_table, repartition_small_scan
from reviewmill.workspace import (
    materialize,
    resolve_output_folder,
    make_scratch_path,
    map_concurrently,
)

_FILE_SCHEMA = "file_id bigint, app_name string, file_day date"
_EXPORT_SCHEMA = (
    "app_name string, file_day date, review_id string, user_name string, user_image string, "
    "review_text string, score bigint, thumbs_up_count bigint, app_version string, "
    "created_epoch bigint, reply_text string, replied_epoch bigint, fetched_epoch bigint"
)
_PLAY_LISTING_OVERVIEW = (
    "file_id app_name app_id title app_version score ratings reviews histogram size_text "
    "released_text is_free screenshots updated_at fetched_at"
).split()
_IOS_LISTING_OVERVIEW = (
    "file_id app_name ios_app_id app_id title app_version genres score reviews size_text "
    "is_free screenshots released_at updated_at"
).split()


def get_raw_table(spark: SparkSession, output_dir: str, feed: Feed) -> StoredTable:
    """Return the table of a feed's accepted records and their source file metadata.

    It is partitioned by app unless the feed has one record per file, which would create tiny files.
    """
    schema = f"{_FILE_SCHEMA}, {feed.schema}"
    partition_col = None if feed.layout == "object" else "app_name"
    return StoredTable(
        spark, f"{output_dir}/raw/{feed.name}", schema, split_by=partition_col
    )


def get_rejected_table(spark: SparkSession, output_dir: str, feed: Feed) -> StoredTable:
    """Return the table of a feed's rejected records, with source file and rejection reason."""
    schema = f"{_FILE_SCHEMA}, record string, problem string"
    return StoredTable(spark, f"{output_dir}/rejected/{feed.name}", schema)


def load_feed(
    landing_files: DataFrame, feed: Feed, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the feed's new files into its raw table and return that table.

    The raw table tracks which files have been loaded and is written last, so a load interrupted
    at any point is safe to rerun.
    """
    spark = landing_files.sparkSession
    output_dir = resolve_output_folder(spark, output_dir)
    raw_table = get_raw_table(spark, output_dir, feed)
    new_files = raw_table.unseen(
        repartition_small_scan(landing_files.filter(col("feed") == feed.name)),
        ["file_id"],
    )
    records = split_records(new_files, feed)
    if feed.layout == "table":
        records = _round_trip_json_lines(materialize(records))
    parsed_df = materialize(parse_records(records, feed))
    is_valid = col("problem").isNull()
    get_rejected_table(spark, output_dir, feed).append_new(
        parsed_df.filter(~is_valid), ["file_id"]
    )
    return raw_table.append(parsed_df.filter(is_valid)).read()


def load_all_feeds(landing_files: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Load every feed, and return the raw tables with the columns that staging reads.

    A missing ``fetched_at`` defaults to the end of the record's ``file_day``.
    """

    def load_for_staging(feed: Feed) -> DataFrame:
        fetched_at_cols = [col("fetched_at")] if "fetched_at" in feed.columns else []
        fetched_at = coalesce(
            *fetched_at_cols, timestamp_from_day_micros("file_day", DAY)
        )
        df = load_feed(landing_files, feed, output_dir).withColumn(
            "fetched_at", fetched_at
        )
        return df.select(*StructType.fromDDL(SCHEMAS[feed.name]).names)

    raw_dfs = map_concurrently(
        landing_files.sparkSession, load_for_staging, feeds.FEEDS
    )
    return {feed.name: df for feed, df in zip(feeds.FEEDS, raw_dfs)}


def delivered_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read files matching ``<landing_dir>/<feed>/<app>/<YYYY-MM-DD>*`` as ``landing_files`` rows.

    ``file_id`` is a hash of the feed, app and file name, so it is stable as more files arrive.
    Spark skips zero-byte files.
    """
    date_glob = "[0-9]" * 4 + "-[0-9][0-9]" * 2 + "*"
    files = spark.read.format("binaryFile").load(
        f"{landing_dir}/*/*", pathGlobFilter=date_glob
    )
    feed, app, file_name = (
        split_part("path", lit("/"), lit(index)) for index in (-3, -2, -1)
    )
    return files.select(
        xxhash64(feed, app, file_name).alias("file_id"),
        feed.alias("feed"),
        app.alias("app_name"),
        to_date(left(file_name, lit(10))).alias("file_day"),
        make_valid_utf8(col("content").cast("string")).alias("file_text"),
    )


def write_json_lines(records: DataFrame, path: str) -> None:
    """Write valid ``split_records`` rows as JSON Lines, each a nested record plus file metadata."""
    file_metadata = to_json(struct(*FILE_COLUMNS))
    line = concat(lit('{"record":'), "record", lit(","), substr(file_metadata, lit(2)))
    records.filter(col("problem").isNull()).select(line).write.text(path)


def _round_trip_json_lines(records: DataFrame) -> DataFrame:
    spark = records.sparkSession
    path = make_scratch_path(spark, "json-lines")
    write_json_lines(records, path)
    reloaded_df = JSON_LINES.reader(spark, f"{_FILE_SCHEMA}, record string").load(path)
    return reloaded_df.unionByName(
        records.filter(col("problem").isNotNull()), allowMissingColumns=True
    )


def load_play_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load Play Store reviews from JSON Lines files, rejecting malformed lines individually."""
    files = read_table(spark, data_dir, "landing_files")
    return load_feed(files, feeds.PLAY_REVIEWS, output_dir).drop("file_id")


def load_ios_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert and load record-oriented or column-oriented App Store review documents."""
    files = read_table(spark, data_dir, "landing_files")
    return load_feed(files, feeds.IOS_REVIEWS, output_dir).drop("file_id")


def load_play_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load Play Store listing snapshots with all their fields and return the overview columns."""
    files = read_table(spark, data_dir, "landing_files")
    return load_feed(files, feeds.PLAY_DETAILS, output_dir).select(
        *_PLAY_LISTING_OVERVIEW
    )


def load_ios_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load App Store listing snapshots with all their fields and return the overview columns."""
    files = read_table(spark, data_dir, "landing_files")
    return load_feed(files, feeds.IOS_DETAILS, output_dir).select(
        *_IOS_LISTING_OVERVIEW
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records the loaders would accept and reject in each file, as a dry run."""
    files = read_table(spark, data_dir, "landing_files")

    def validate_feed(feed: Feed) -> DataFrame:
        records = split_records(
            repartition_small_scan(files.filter(col("feed") == feed.name)), feed
        )
        return parse_records(records, feed).select("file_id", "problem")

    is_known_feed = col("feed").isin([feed.name for feed in feeds.FEEDS])
    unknown_feed_files = files.filter(~is_known_feed & ~is_blank("file_text")).select(
        "file_id", lit("unknown feed").alias("problem")
    )
    counts = (
        reduce(
            DataFrame.unionByName, map(validate_feed, feeds.FEEDS), unknown_feed_files
        )
        .groupBy("file_id")
        .agg(
            count_if(col("problem").isNull()).alias("accepted"),
            count("problem").alias("rejected"),
        )
    )
    none_accepted = col("accepted") == 0
    none_rejected = col("rejected") == 0
    status = (
        when(none_accepted & none_rejected, "empty")
        .when(none_rejected, "ok")
        .when(none_accepted, "failed")
        .otherwise("partial")
    )
    audit_df = files.drop("file_text").join(counts, "file_id", "left")
    return audit_df.fillna(0, ["accepted", "rejected"]).withColumn("status", status)


def daily_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tracked apps with no landing file for each feed and day of the delivery period."""
    files = read_table(spark, data_dir, "landing_files")
    tracked_apps = read_table(spark, data_dir, "tracked_apps").select("app_name")
    expected_df = (
        files.agg(sequence(F.min("file_day"), F.max("file_day")).alias("days"))
        .select(explode("days").alias("file_day"))
        .select(
            explode(lit([feed.name for feed in feeds.FEEDS])).alias("feed"), "file_day"
        )
    )
    # Both collect_set results are bounded by the number of tracked apps, regardless of file count.
    delivered_df = (
        files.join(tracked_apps, "app_name", "left_semi")
        .groupBy("feed", "file_day")
        .agg(count("*").alias("files"), collect_set("app_name").alias("apps"))
    )
    all_apps = tracked_apps.agg(collect_set("app_name")).scalar()
    delivered_apps = coalesce("apps", array())
    return expected_df.join(delivered_df, ["feed", "file_day"], "left").select(
        "feed",
        "file_day",
        coalesce("files", lit(0)).alias("files"),
        size(delivered_apps).cast("bigint").alias("apps_delivered"),
        sort_array(array_except(all_apps, delivered_apps)).alias("missing_apps"),
    )


def export_play_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export reviews in daily windows as JSON Lines, partitioned by app, and read them back.

    Both window boundaries are inclusive, so a review created exactly at midnight is exported for
    two days. Timestamps are written as whole Unix epoch seconds.
    """
    reviews = read_table(spark, data_dir, "play_reviews").filter(
        col("created_at").isNotNull()
    )
    created_day = utc_day("created_at")
    is_midnight = micros_of_day("created_at") == 0
    file_days = when(
        is_midnight, array(date_sub(created_day, 1), created_day)
    ).otherwise(array(created_day))
    records = reviews.withColumn("file_day", explode(file_days)).withColumns(
        {
            f"{prefix}_epoch": epoch_seconds(f"{prefix}_at")
            for prefix in ("created", "replied", "fetched")
        }
    )
    path = f"{resolve_output_folder(spark, output_dir)}/exports/play_review_files"
    return (
        StoredTable(spark, path, _EXPORT_SCHEMA, JSON_LINES, "app_name")
        .replace(records)
        .read()
    )
