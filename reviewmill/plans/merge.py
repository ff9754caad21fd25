"""Incrementally upsert fetched reviews into a table of the latest record per review."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when, xxhash64

from reviewmill.functions.times import timestamp_literal
from reviewmill.operators.ranking import get_latest_per_key, get_ranking_columns
from reviewmill.sources.stored import MergeOnReadTable, StoredTable
from reviewmill.sources.tables import read_table
from reviewmill.workspace import resolve_output_folder

SECOND_LOAD_START = datetime(2021, 12, 1, tzinfo=UTC)


def _deduplicate_reviews(merged: DataFrame) -> DataFrame:
    """Return the latest fetched record per review, with the first and last load containing it."""
    ranking_cols = get_ranking_columns(
        merged.drop("first_load", "last_load"), ["review_id"], ["fetched_at"]
    )
    latest_df = merged.groupBy("review_id").agg(
        F.max(struct(*ranking_cols)).alias("winner"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    )
    return latest_df.select("*", "winner.*").select(*merged.columns)


def _fingerprint_load(load_df: DataFrame) -> str:
    """Return an order-independent fingerprint of a load's rows, including duplicates."""
    row_hash = xxhash64(*load_df.columns, *map(isnull, load_df.columns))
    row_count, hash_sum = load_df.agg(
        count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}rows_{int(hash_sum or 0) % 2**64:016x}"


def merge_load(
    table: StoredTable, load_df: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Upsert fetched reviews into the table of latest records and return the updated table.

    The latest fetched record replaces the whole row, including nulls. ``outcome`` shows whether the
    latest load ``inserted`` a review, ``updated`` it or did not contain it (``kept``). Only the
    load's deduplicated rows are written, and the write is atomic. The merge is idempotent: a load
    is identified by ``load_id``, which defaults to a hash of its rows.
    """
    load_id = load_id or _fingerprint_load(load_df)
    merged_table = MergeOnReadTable(table, _deduplicate_reviews)
    latest_load_num = len({*table.labels(), load_id} - {""})
    latest_df = get_latest_per_key(load_df, ["review_id"], ["fetched_at"])
    merged_table.add(
        latest_df.withColumns(
            dict.fromkeys(("first_load", "last_load"), lit(latest_load_num))
        ),
        load_id,
    )
    outcome = (
        when(col("first_load") == latest_load_num, "inserted")
        .when(col("last_load") == latest_load_num, "updated")
        .otherwise("kept")
    )
    return merged_table.read().select(*load_df.columns, outcome.alias("outcome"))


def merge_fetched_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: datetime = SECOND_LOAD_START,
) -> DataFrame:
    """Upsert the reviews fetched at or after ``since`` into the table of latest records.

    Earlier records are read only for the initial load, when the table does not exist yet. Loads are
    identified by their content, so rerunning the job is a no-op until new records arrive.
    """
    reviews = read_table(spark, data_dir, "play_reviews")
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/raw/latest_play_reviews"
    )
    is_new = col("fetched_at") >= timestamp_literal(since)
    if not table.folders():
        merge_load(table, reviews.filter(~is_new), "history")
    return merge_load(table, reviews.filter(is_new))
