"""Tests for daily warehouse runs, restarts and star schema edge cases."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from reviewmill import jobs
from reviewmill.plans import staging_sql, warehouse_sql
from reviewmill.plans.landing import get_raw_table
from reviewmill.plans.nightly import STEPS
from reviewmill.plans.warehouse import get_stored_table
from reviewmill.sources.feeds import FEEDS
from tests.support import (
    assert_same_rows,
    get_column_types,
    query,
    collect_rows,
    stopping_after_writes,
    utc,
    write_tables,
)

TABLES = [name for step in STEPS for name in step]
DAILY_JOBS = [
    "stage_play_reviews",
    "stage_ios_reviews",
    "stage_play_details",
    "stage_ios_details",
]


@pytest.mark.parametrize("name", DAILY_JOBS)
def test_overlapping_date_ranges_match_full_load(spark, awkward_dir, output_dir, name):
    job = getattr(jobs, name)
    all_rows = query(awkward_dir, getattr(staging_sql, name.upper()))
    single_day_rows = [
        row for row in all_rows if row["run_at"] == utc("2021-01-01 01:00")
    ]
    assert single_day_rows
    assert_same_rows(
        job(spark, awkward_dir, output_dir, date(2021, 1, 1)), single_day_rows
    )
    job(spark, awkward_dir, output_dir, last_day=date(2021, 3, 28))
    final_df = job(spark, awkward_dir, output_dir, date(2015, 1, 1), date(2022, 1, 1))
    assert_same_rows(final_df, all_rows)


def test_daily_and_migration_jobs_share_staging_tables(spark, awkward_dir, output_dir):
    migrations = [
        "backfill_play_reviews",
        "default_versions_play",
        "default_versions_ios",
    ]
    for name in [*migrations, *DAILY_JOBS, *migrations]:
        expected_job_rows = query(awkward_dir, getattr(staging_sql, name.upper()))
        assert_same_rows(
            getattr(jobs, name)(spark, awkward_dir, output_dir), expected_job_rows
        )
    for table in ("staged_reviews", "staged_details"):
        expected = query(awkward_dir, getattr(staging_sql, table.upper()))
        assert_same_rows(get_stored_table(spark, output_dir, table).read(), expected)


def assert_complete_warehouse(spark, data_dir: str, output_dir: str, report_df) -> None:
    row_counts = {row.table_name: row.row_count for row in report_df.collect()}
    assert sorted(row_counts) == sorted(TABLES) and len(row_counts) == 15
    for name in set(TABLES) - {"date_dimension", "time_dimension"}:
        expected = query(data_dir, getattr(warehouse_sql, name.upper()))
        assert_same_rows(get_stored_table(spark, output_dir, name).read(), expected)
        assert row_counts[name] == len(expected)


@pytest.mark.parametrize("writes", [2, 6, 13])
def test_nightly_run_resumes_without_rewriting_tables(
    spark, awkward_dir, output_dir, writes
):
    with stopping_after_writes(writes):
        jobs.nightly_warehouse_run(spark, awkward_dir, output_dir)
    report_df = jobs.nightly_warehouse_run(spark, awkward_dir, output_dir)
    assert_complete_warehouse(spark, awkward_dir, output_dir, report_df)
    assert all(
        len(get_stored_table(spark, output_dir, name).labels()) == 1 for name in TABLES
    )


def test_incremental_runs_match_single_backfill(spark, awkward_dir, output_dir):
    jobs.nightly_warehouse_run(
        spark, awkward_dir, output_dir, last_day=date(2021, 9, 1)
    )
    for _ in range(2):
        date_range = date(2021, 9, 1), date(2022, 1, 1)
        report_df = jobs.nightly_warehouse_run(
            spark, awkward_dir, output_dir, *date_range
        )
    assert_complete_warehouse(spark, awkward_dir, output_dir, report_df)


def test_builds_queryable_warehouse_from_deliveries(
    spark, tiny_dir, tmp_path, output_dir
):
    report_df = jobs.warehouse_from_deliveries(spark, tiny_dir, output_dir)
    reference_tables = ("tracked_apps", "calendar_days", "clock_seconds")
    tables = {name: query(tiny_dir, f"FROM {name}") for name in reference_tables}
    for feed in FEEDS:
        tables[feed.name] = collect_rows(get_raw_table(spark, output_dir, feed).read())
        for row in tables[feed.name]:
            row["fetched_at"] = row.get("fetched_at") or utc(
                str(row["file_day"] + timedelta(1))
            )
    assert_complete_warehouse(
        spark, write_tables(tmp_path / "loaded", **tables), output_dir, report_df
    )

    sql = "SELECT count(*) FROM review_fact JOIN review_dimension ON review_key = id"
    (joined_count,) = jobs.query_warehouse(spark, output_dir, sql).first()
    assert (
        joined_count == report_df.filter("table_name = 'review_fact'").first().row_count
    )


def test_merge_is_resumable_and_idempotent(spark, awkward_dir, output_dir):
    with stopping_after_writes(1):
        jobs.merge_fetched_reviews(spark, awkward_dir, output_dir)
    for _ in range(2):
        merged_df = jobs.merge_fetched_reviews(spark, awkward_dir, output_dir)
        assert_same_rows(
            merged_df, query(awkward_dir, staging_sql.MERGE_FETCHED_REVIEWS)
        )


def test_merge_needs_no_raw_history_and_distinguishes_same_size_inputs(
    spark, tmp_path, output_dir
):
    def write_reviews(fetch_date: str, *reviews: tuple[str, int | None]) -> str:
        base_record = {"app_name": "shop", "fetched_at": utc(fetch_date)}
        rows = [
            base_record | {"review_id": key, "score": score} for key, score in reviews
        ]
        return write_tables(tmp_path / fetch_date, play_reviews=rows)

    jobs.merge_fetched_reviews(
        spark, write_reviews("2021-01-01", ("a", 1), ("b", 2)), output_dir
    )
    merged_df = jobs.merge_fetched_reviews(
        spark, write_reviews("2022-01-01", ("b", None), ("c", 3)), output_dir
    )
    assert {(row.review_id, row.score, row.outcome) for row in merged_df.collect()} == {
        ("a", 1, "kept"),
        ("b", None, "updated"),
        ("c", 3, "inserted"),
    }

    same_size_input_dir = write_reviews("2022-01-02", ("a", 5), ("d", 4))
    for _ in range(2):
        merged_df = jobs.merge_fetched_reviews(spark, same_size_input_dir, output_dir)
        assert sorted(
            (row.review_id, row.score, row.outcome) for row in merged_df.collect()
        ) == [
            ("a", 5, "updated"),
            ("b", None, "kept"),
            ("c", 3, "kept"),
            ("d", 4, "inserted"),
        ]


def test_user_key_collision_preserves_user_attributes(spark, tmp_path):
    review = {
        "app_name": "shop",
        "created_at": utc("2021-05-05"),
        "fetched_at": utc("2021-05-06"),
    }
    users = {"1": ("ab", "c"), "2": ("a", "bc")}
    input_dir = write_tables(
        tmp_path,
        tracked_apps=[
            {"app_name": "shop", "play_app_id": "play.shop", "ios_app_id": 1}
        ],
        play_reviews=[
            review | {"review_id": review_id, "user_name": name, "user_image": image}
            for review_id, (name, image) in users.items()
        ],
    )
    assert len({row.id for row in jobs.user_dimension(spark, input_dir).collect()}) == 1
    mart_rows = jobs.mart_app_reviews(spark, input_dir).collect()
    assert sorted(
        (row.review_id, (row.user_name, row.user_image)) for row in mart_rows
    ) == [*users.items()]


def test_marts_filter_by_requested_period(spark, awkward_dir):
    year_rows = collect_rows(
        jobs.mart_year_reviews(spark, awkward_dir, year=2020).dropna(
            subset="created_date"
        )
    )
    assert {row["created_date"].year for row in year_rows} == {2020}
    day = date(2021, 12, 31)
    reviews_df = jobs.mart_topic_reviews(
        spark, awkward_dir, first_day=day, last_day=day
    )
    assert {
        row["created_date"].date()
        for row in collect_rows(reviews_df.dropna(subset="created_date"))
    } == {day}


def test_sentiment_sample_respects_size_and_seed(spark, tiny_dir):
    first_sample, second_sample = (
        jobs.mart_sentiment_sample(spark, tiny_dir, size=5, seed=seed).collect()
        for seed in (1, 2)
    )
    assert (
        sorted(row.rating for row in first_sample)
        == [1] * 5 + [2] * 5 + [4] * 5 + [5] * 5
    )
    assert set(first_sample) != set(second_sample)


def test_date_dimension_parses_exported_csv(spark, tmp_path):
    lines = [
        ";".join(get_column_types("calendar_days")),
        "20210101;44197; 5 ;1;Friday;Fri;Weekday;#REF!;;January;Jan;1;2021;202101",
        "20210102;44198;6;2.0;Saturday;;weekday;53;1;January;Jan;1;2021;202101",
    ]
    (tmp_path / "calendar.csv").write_bytes("\r\n".join(lines).encode())
    rows = jobs.load_date_dimension(spark, str(tmp_path / "calendar.csv")).collect()
    assert sorted(map(tuple, rows)) == [
        (
            20210101,
            date(2021, 1, 1),
            5,
            1,
            "Friday",
            "Fri",
            True,
            0,
            0,
            "January",
            "Jan",
            1,
            2021,
            202101,
        ),
        (
            20210102,
            date(2021, 1, 2),
            6,
            0,
            "Saturday",
            None,
            False,
            53,
            1,
            "January",
            "Jan",
            1,
            2021,
            202101,
        ),
    ]


def test_time_dimension_parses_exported_csv(spark, tmp_path):
    header = ",".join(get_column_types("clock_seconds"))
    (tmp_path / "clock.csv").write_text(f"{header}\n62,00:01:01,#N/A, 1,1,AM,Night\n")
    (row,) = jobs.load_time_dimension(spark, str(tmp_path / "clock.csv")).collect()
    assert (
        row == (62, "00:01:01", 0, 1, 1, "AM", "Night") and row.clock_time == "00:01:01"
    )
