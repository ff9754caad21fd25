"""Tests for streaming jobs, covering interruption, recovery and late-arriving rows."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from reviewmill import jobs
from reviewmill.session import DEFAULT_SPARK_CONF
from reviewmill.streaming import streaming_sql
from reviewmill.streaming.runner import BATCH_BYTES_SETTING, UpsertTable
from tests.support import (
    assert_same_rows,
    query,
    session_settings,
    stopping_after_writes,
    utc,
    write_file,
)

# Number of writes up to the end of the second micro-batch, including any vocabulary write.
SECOND_BATCH_WRITE = {
    "stream_load_play_reviews": 5,
    "stream_stage_reviews": 2,
    "stream_latest_reviews": 2,
    "stream_app_releases": 2,
    "stream_daily_sentiment": 2,
    "stream_score_sentiment": 3,
}


def count_committed_batches(output_dir: str) -> int:
    return len(list(Path(output_dir).glob("streams/*/progress/commits/[0-9]*")))


@pytest.mark.parametrize("name", SECOND_BATCH_WRITE)
def test_restart_between_write_and_commit_preserves_exactly_once_output(
    spark, awkward_dir, output_dir, name
):
    job = getattr(jobs, name)
    with stopping_after_writes(SECOND_BATCH_WRITE[name]):
        job(spark, awkward_dir, output_dir, batches=4)
    assert count_committed_batches(output_dir) == 1
    resumed_df = job(spark, awkward_dir, output_dir, batches=4)
    assert count_committed_batches(output_dir) == 4
    assert_same_rows(
        resumed_df, query(awkward_dir, getattr(streaming_sql, name.upper()))
    )


def test_stream_and_batch_loads_share_raw_table(spark, awkward_dir, tmp_path):
    expected_df = jobs.load_play_reviews(spark, awkward_dir)
    loaders = [jobs.stream_load_play_reviews, jobs.load_play_reviews]
    for folder, ordered_loaders in (
        ("stream-first", loaders),
        ("batch-first", loaders[::-1]),
    ):
        for load in ordered_loaders:
            load(spark, awkward_dir, str(tmp_path / folder))
        assert_same_rows(
            jobs.load_play_reviews(spark, awkward_dir, str(tmp_path / folder)),
            expected_df,
        )


def test_supports_disk_backed_state_store(spark, awkward_dir):
    state_conf = {
        key: value for key, value in DEFAULT_SPARK_CONF.items() if "stateStore" in key
    }
    with session_settings(spark, state_conf):
        actual_df = jobs.stream_daily_sentiment(spark, awkward_dir, batches=2)
    assert_same_rows(
        actual_df, query(awkward_dir, streaming_sql.STREAM_DAILY_SENTIMENT)
    )


def test_invalid_latest_record_removes_review_and_stale_record_does_not_restore_it(
    spark, tmp_path, output_dir
):
    app = {"app_name": "shop", "play_app_id": "play.shop", "ios_app_id": 1}
    write_file(tmp_path / "tracked_apps.parquet", "tracked_apps", [app])
    write_file(tmp_path / "ios_reviews.parquet" / "none.parquet", "ios_reviews", [])

    def stage_and_get_ratings(
        fetched_at: str, created_at: str | None, score: int
    ) -> list[int]:
        record = {
            "review_id": "1",
            "app_name": "shop",
            "score": score,
            "fetched_at": utc(fetched_at),
        }
        record["created_at"] = created_at and utc(created_at)
        write_file(
            tmp_path / "play_reviews.parquet" / f"{score}.parquet",
            "play_reviews",
            [record],
        )
        return [
            row.rating
            for row in jobs.stream_stage_reviews(
                spark, str(tmp_path), output_dir
            ).collect()
        ]

    assert stage_and_get_ratings("2021-01-02", "2021-01-01", score=1) == [1]
    assert stage_and_get_ratings("2021-01-09", None, score=2) == []
    assert stage_and_get_ratings("2021-01-05", "2021-01-01", score=3) == []
    assert stage_and_get_ratings("2021-01-10", "2021-01-08", score=4) == [4]


def make_fetched_reviews(*review_ids: str) -> list[dict]:
    base_record = {"app_name": "shop", "fetched_at": utc("2021-01-02")}
    return [base_record | {"review_id": review_id} for review_id in review_ids]


def test_single_file_source_ingests_only_appended_rows(spark, tmp_path, output_dir):
    def ingest_and_get_counts(*review_ids: str) -> dict[str, int]:
        write_file(
            tmp_path / "play_reviews.parquet",
            "play_reviews",
            make_fetched_reviews(*review_ids),
        )
        state_df = jobs.stream_latest_reviews(spark, str(tmp_path), output_dir)
        return dict(state_df.select("review_id", "copies").collect())

    assert ingest_and_get_counts("old") == {"old": 1}
    for _ in range(2):
        assert ingest_and_get_counts("old", "new", "old") == {"old": 2, "new": 1}
    assert count_committed_batches(output_dir) == 2


def test_directory_source_respects_batch_byte_limit(spark, tmp_path, output_dir):
    for review_id in "abcdefgh":
        path = tmp_path / "play_reviews.parquet" / f"{review_id}.parquet"
        write_file(path, "play_reviews", make_fetched_reviews(review_id))
    with session_settings(spark, {BATCH_BYTES_SETTING: path.stat().st_size * 9 // 2}):
        assert jobs.stream_latest_reviews(spark, str(tmp_path), output_dir).count() == 8
    assert count_committed_batches(output_dir) == 2


def test_upsert_table_compaction_preserves_rows(spark, output_dir):
    def make_batch(batch_id: int):
        return spark.range(batch_id, batch_id + 2).withColumn("seen", lit(batch_id))

    table = UpsertTable(spark, output_dir, make_batch(0), ["id"], fold_after=2)
    for batch_id in (0, 1, 1, 2, 3):
        table.upsert(make_batch(batch_id), batch_id)
        assert len(table.stored.folders()) <= 2
    assert sorted(map(tuple, table.read().collect())) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
