"""Tests for staging reruns after reviews and listings change. All rows are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from reviewmill import jobs
from reviewmill.plans import staging
from reviewmill.plans.nightly import STEPS
from reviewmill.plans.warehouse import get_stored_table
from reviewmill.sources.tables import read_table
from tests.support import assert_same_rows, utc, write_tables

APP = {"app_name": "shop", "play_app_id": "play.shop", "ios_app_id": 1}

# Each tuple is (review ID or app version, day written, day fetched, rating). Days are in May 2021.
FIRST_FETCHES = [("kept", 1, 2, 3), ("refetched", 1, 2, 1), ("edited", 1, 2, 2)]
LATER_FETCHES = [("refetched", 1, 9, 5), ("edited", 8, 9, 4)]


def write_fetched_reviews(data_dir, fetches: list[tuple]) -> str:
    reviews, listings, files = [], [], []
    for index, (key, written_at, fetched_at, rating) in enumerate(fetches):
        written_at = utc(f"2021-05-0{written_at}")
        fetched_at = utc(f"2021-05-0{fetched_at} 00:0{index}")
        base_row = APP | {
            "created_at": written_at,
            "updated_at": written_at,
            "fetched_at": fetched_at,
        }
        reviews.append(base_row | {"review_id": key, "score": rating})
        listings.append(
            base_row | {"app_id": "shop", "app_version": key, "score": float(rating)}
        )
        timestamps = {
            "at": int(written_at.timestamp()),
            "dag_execution_date": int(fetched_at.timestamp()),
        }
        line = json.dumps({"reviewId": key, "score": rating} | timestamps)
        metadata = {
            "file_id": index,
            "feed": "play_reviews",
            "file_day": fetched_at.date(),
        }
        files.append(APP | metadata | {"file_text": line})
    tables = dict.fromkeys(("play_reviews", "ios_reviews"), reviews)
    tables |= dict.fromkeys(("play_details", "ios_details"), listings)
    return write_tables(data_dir, tracked_apps=[APP], landing_files=files, **tables)


@pytest.fixture(scope="module")
def before(tmp_path_factory) -> str:
    return write_fetched_reviews(tmp_path_factory.mktemp("before"), FIRST_FETCHES)


@pytest.fixture(scope="module")
def after(tmp_path_factory) -> str:
    return write_fetched_reviews(
        tmp_path_factory.mktemp("after"), FIRST_FETCHES + LATER_FETCHES
    )


def collect_run_days_and_ratings(staged_df) -> list[tuple]:
    return sorted(map(tuple, staged_df.selectExpr("day(run_at)", "rating").collect()))


@pytest.mark.parametrize(
    "source", ["play_reviews", "ios_reviews", "play_details", "ios_details"]
)
def test_rerun_overwrites_previous_run(spark, before, after, output_dir, source):
    job = getattr(jobs, f"stage_{source}")
    assert collect_run_days_and_ratings(job(spark, before, output_dir)) == [
        (1, 1),
        (1, 2),
        (1, 3),
    ]
    assert collect_run_days_and_ratings(
        job(spark, after, output_dir, date(2021, 5, 1))
    ) == [(1, 3), (1, 5)]
    assert collect_run_days_and_ratings(job(spark, after, output_dir)) == [
        (1, 3),
        (1, 5),
        (8, 4),
    ]
    staged_table = get_stored_table(spark, output_dir, f"staged_{source.split('_')[1]}")
    assert_same_rows(staged_table.read(), job(spark, after))
    assert len(staged_table.superseded_folders()) == 1


@pytest.mark.parametrize(
    "job", [jobs.nightly_warehouse_run, jobs.warehouse_from_deliveries]
)
def test_full_rerun_matches_fresh_run(spark, before, after, tmp_path, job):
    rerun_dir = str(tmp_path / "used")
    fresh_dir = str(tmp_path / "fresh")
    for data_dir, output_dir in (
        (before, rerun_dir),
        (after, rerun_dir),
        (after, fresh_dir),
    ):
        job(spark, data_dir, output_dir)
    for name in sum(STEPS, ()):
        assert_same_rows(
            *(
                get_stored_table(spark, path, name).read()
                for path in (rerun_dir, fresh_dir)
            )
        )
    mart_df = jobs.query_warehouse(
        spark, rerun_dir, "SELECT review_id, rating FROM mart_app_reviews"
    )
    assert dict(mart_df.collect()) == {"kept": 3, "refetched": 5, "edited": 4}


def test_single_day_run_pushes_down_fetch_filter_and_prunes_other_days(
    spark, after, output_dir, capsys
):
    day = date(2021, 5, 8)
    raw_df, apps_df = (
        read_table(spark, after, name) for name in ("play_reviews", "tracked_apps")
    )
    staging.staged_play_reviews(
        raw_df, apps_df, staging.RunDateRange(day, day)
    ).explain("formatted")
    scans = [
        part
        for part in capsys.readouterr().out.split("\n\n")
        if "play_reviews." in part
    ]
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(fetched_at" in scan for scan in scans
    )

    jobs.stage_play_reviews(spark, after, output_dir, date(2021, 5, 1))
    files = jobs.stage_play_reviews(spark, after, output_dir, day).inputFiles()
    assert files and all("2021-05-08_2021-05-08" in path for path in files)
