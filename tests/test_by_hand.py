"""Tests for audits and release tables on a small dataset with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from reviewmill import jobs
from tests.support import assert_same_rows, sha512_base64, utc, write_tables

MAY_1, MAY_2, MAY_3 = (date(2021, 5, day) for day in (1, 2, 3))
NOON = utc("2021-05-01 12:00")
UNLISTED_DAY = utc("2021-05-03 12:00")
FIRST_KEY = sha512_base64("play.shop, 1.0")
SECOND_KEY = sha512_base64("play.shop, 2.0")

# (review_id, app_version, score, user_name, created_at, fetched_at)
REVIEWS = [
    ("prompt", "1.0", 5, "ani", NOON, "2021-05-02 01:00"),
    ("changed", "1.0", 4, "budi", NOON, "2021-05-01 13:00"),
    ("changed", "1.0", 2, "budi", NOON, "2021-05-05"),
    ("late", "0.9", 1, None, UNLISTED_DAY, "2021-05-04 01:00:01"),
]
# (feed, app_name, file_day, file_text)
FILES = [
    ("play_reviews", "shop", MAY_1, '{"score": 1}\n\n{"score": 1}\n{"score": "1"}'),
    ("play_reviews", "shop", MAY_1, " "),
    ("ios_reviews", "mall", MAY_3, '[{"score": 5}]'),
    ("ios_details", "untracked", MAY_3, "<html>"),
]
DELIVERED = {
    ("play_reviews", MAY_1): (2, 1, ["mall"]),
    ("ios_reviews", MAY_3): (1, 1, ["shop"]),
}

EXPECTED = {
    "replay_daily_staging": [
        ("shop", "prompt", 1, MAY_1, 5, 5),
        ("shop", "changed", 1, MAY_1, 4, 2),
        ("shop", "late", 0, None, None, 1),
    ],
    "fact_key_coverage": [("shop", "Play Store", 3, 2, 1, 0, 1, 1, 0)],
    "release_review_summary": [
        (FIRST_KEY, "play.shop", "1.0", "Play Store", NOON, 4.5, 2, 1, 1, 3.5),
        (
            SECOND_KEY,
            "play.shop",
            "2.0",
            "Play Store",
            UNLISTED_DAY,
            3.0,
            0,
            0,
            0,
            None,
        ),
    ],
    "app_info_fact": [
        (FIRST_KEY, None, 4.5, 70, 7, 15_500_000.0, 20210501, 43_200),
        (SECOND_KEY, None, 3.0, 70, 7, 15_500_000.0, None, 43_200),
    ],
    "mart_update_insight": [
        ("play.shop", "play.shop", "1.0", "Play Store", 4.5, 70, 7, NOON),
        ("play.shop", "play.shop", "2.0", "Play Store", 3.0, 70, 7, None),
    ],
    "mart_update_release": [
        ("play.shop", "play.shop", "1.0", NOON),
        ("play.shop", "play.shop", "2.0", None),
    ],
    "landing_file_audit": [
        (0, *FILES[0][:3], 2, 1, "partial"),
        (1, *FILES[1][:3], 0, 0, "empty"),
        (2, *FILES[2][:3], 1, 0, "ok"),
        (3, *FILES[3][:3], 0, 1, "failed"),
    ],
    "daily_delivery_check": [
        (feed, day, *DELIVERED.get((feed, day), (0, 0, ["mall", "shop"])))
        for feed in ("play_reviews", "ios_reviews", "play_details", "ios_details")
        for day in (MAY_1, MAY_2, MAY_3)
    ],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory) -> str:
    def to_records(columns: str, rows, **common_fields) -> list[dict]:
        return [dict(zip(columns.split(), row)) | common_fields for row in rows]

    listing_fields = {
        "app_id": "play.shop",
        "ratings": 70,
        "reviews": 7,
        "size_text": "15,5M",
    }
    return write_tables(
        tmp_path_factory.mktemp("by-hand"),
        tracked_apps=to_records(
            "app_name play_app_id ios_app_id",
            [("shop", "play.shop", 1), ("mall", "play.mall", 2)],
        ),
        calendar_days=[{"date_key": 20210501, "day_serial": 44_317}],
        clock_seconds=[{"time_key": 43_200, "time_id": "12:00:00"}],
        play_reviews=to_records(
            "review_id app_version score user_name created_at fetched_at",
            [(*review[:-1], utc(review[-1])) for review in REVIEWS],
            app_name="shop",
            user_image="picture",
        ),
        play_details=to_records(
            "app_version score updated_at fetched_at",
            [("1.0", 4.5, NOON, NOON), ("2.0", 3.0, UNLISTED_DAY, UNLISTED_DAY)],
            app_name="shop",
            **listing_fields,
        ),
        landing_files=to_records(
            "file_id feed app_name file_day file_text",
            [(file_id, *file) for file_id, file in enumerate(FILES)],
        ),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_rows(spark, small_dir, name):
    actual_df = getattr(jobs, name)(spark, small_dir)
    assert_same_rows(
        actual_df,
        [dict(zip(actual_df.columns, row, strict=True)) for row in EXPECTED[name]],
    )
