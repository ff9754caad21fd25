"""Tests for landing file ingestion. The malformed files are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from reviewmill import jobs
from reviewmill.plans.landing import load_feed, get_raw_table, get_rejected_table
from reviewmill.sources import feeds
from reviewmill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_column_types,
    collect_rows,
    stopping_after_writes,
    utc,
    write_tables,
)


def write_landing_files(data_dir, feed: str, *texts: str) -> str:
    metadata = {"feed": feed, "app_name": "shop", "file_day": date(2021, 1, 1)}
    files = [
        metadata | {"file_id": file_id, "file_text": text}
        for file_id, text in enumerate(texts)
    ]
    return write_tables(data_dir, landing_files=files)


def test_rejected_lines_are_stored_with_file_id_and_reason(spark, tmp_path, output_dir):
    lines = [
        '{"score": 5}',
        '{"score": 5.0, "at": "1"}',
        "",
        '{"score": 4',
        '{"score": 3} and more',
    ]
    data_dir = write_landing_files(tmp_path, "play_reviews", "", "\n".join(lines))
    assert [
        row.score
        for row in jobs.load_play_reviews(spark, data_dir, output_dir).collect()
    ] == [5]
    rejected = (
        get_rejected_table(spark, output_dir, feeds.PLAY_REVIEWS).read().collect()
    )
    assert {(row.file_id, row.record, row.problem) for row in rejected} == {
        (1, lines[1], "wrong type: score, at"),
        (1, lines[3], "not a complete JSON object"),
        (1, lines[4], "not a complete JSON object"),
    }


def test_non_string_values_in_string_fields_load_as_json_text(spark, tmp_path):
    line = (
        '{"reviewId": 7, "userName": true, "content": {"z":[1],"a":"é"}, '
        '"reviewCreatedVersion": 2.0}'
    )
    (row,) = jobs.load_play_reviews(
        spark, write_landing_files(tmp_path, "play_reviews", line)
    ).collect()
    actual = (row.review_id, row.user_name, row.review_text, row.app_version)
    assert actual == ("7", "true", '{"z":[1],"a":"é"}', "2.0")


def test_non_string_values_in_string_fields_preserve_source_formatting(spark, tmp_path):
    line = (
        '{"note": {"reviewCreatedVersion": 9.9, "x": "}"}, "reviewCreatedVersion" : 2.10, '
        '"userName": "\\"reviewId\\": 1", "reviewId": -1E+3, "content": [1.50, {"a": "]"}]}'
    )
    (row,) = jobs.load_play_reviews(
        spark, write_landing_files(tmp_path, "play_reviews", line)
    ).collect()
    assert (row.app_version, row.review_id) == ("2.10", "-1E+3")
    assert (row.user_name, row.review_text) == ('"reviewId": 1', '[1.50, {"a": "]"}]')


@pytest.mark.parametrize("feed", ["play_reviews", "ios_reviews"])
def test_duplicate_json_keys_use_last_value(spark, tmp_path, feed):
    records = [
        '{"score": 1}',
        '{"score": 2, "other": 1, "other": 2}',
        '{"score": 9, "score": 3}',
    ]
    text = "\n".join(records) if feed == "play_reviews" else f"[{','.join(records)}]"
    loaded_df = getattr(jobs, f"load_{feed}")(
        spark.newSession(), write_landing_files(tmp_path, feed, text)
    )
    assert sorted(row.score for row in loaded_df.collect()) == [1, 2, 3]


def test_record_and_column_oriented_json_load_same_rows(spark, tmp_path):
    records = [
        {"id": "1", "text": 'a"\n😀', "score": 5},
        {"id": "2", "updated": "2021-01-01T00:00:00Z"},
    ]
    columns = {
        name: {
            str(index): record[name]
            for index, record in enumerate(records)
            if name in record
        }
        for name in ("id", "text", "score", "updated")
    }
    by_record, by_column = (
        collect_rows(
            jobs.load_ios_reviews(
                spark,
                write_landing_files(
                    tmp_path / name, "ios_reviews", json.dumps(payload)
                ),
            )
        )
        for name, payload in (("records", records), ("columns", columns))
    )
    assert_same_rows(by_record, by_column)
    assert {(row["review_text"], row["updated_at"]) for row in by_record} == {
        ('a"\n😀', None),
        (None, utc("2021-01-01")),
    }


@pytest.mark.parametrize("writes", [1, 2])
def test_interrupted_or_repeated_load_ingests_each_file_exactly_once(
    spark, tmp_path, output_dir, writes
):
    texts = ['{"score": 1}\n{"score": 1}\nbroken', "all broken", '{"score": 2}']
    with stopping_after_writes(writes):
        jobs.load_play_reviews(
            spark,
            write_landing_files(tmp_path / "a", "play_reviews", *texts[:2]),
            output_dir,
        )
    data_dir = write_landing_files(tmp_path / "b", "play_reviews", *texts)
    for _ in range(2):
        loaded_df = jobs.load_play_reviews(spark, data_dir, output_dir)
        assert sorted(row.score for row in loaded_df.collect()) == [1, 1, 2]
        assert (
            get_rejected_table(spark, output_dir, feeds.PLAY_REVIEWS).read().count()
            == 2
        )


def test_raw_table_contains_all_declared_fields(spark, tiny_dir, output_dir):
    jobs.load_play_details(spark, tiny_dir, output_dir)
    raw_df = get_raw_table(spark, output_dir, feeds.PLAY_DETAILS).read()
    assert (
        raw_df.drop("file_id", "file_day").dtypes
        == read_table(spark, tiny_dir, "play_details").dtypes
    )
    assert len(feeds.PLAY_DETAILS.fields) == 54
    assert (
        raw_df.filter("developer_slug IS NOT NULL AND size(top_comments) >= 0").count()
        > 0
    )


def test_feed_schema_can_be_declared_in_json(spark, tmp_path):
    schema = [
        {"name": "postId", "column": "post_id", "type": "INTEGER"},
        {"name": "tags", "type": "STRING", "mode": "REPEATED"},
    ]
    feed = feeds.Feed.from_json("posts", "lines", json.dumps(schema))
    data_dir = write_landing_files(
        tmp_path, "posts", '{"postId": 1}\n{"tags": ["a", 1]}\n{"tags": ["a"]}'
    )
    loaded_df = load_feed(read_table(spark, data_dir, "landing_files"), feed).select(
        "post_id", "tags"
    )
    assert_same_rows(
        loaded_df, [{"post_id": 1, "tags": []}, {"post_id": None, "tags": ["a"]}]
    )
    with pytest.raises(ValueError, match="Unknown type"):
        feeds.Feed.from_json("posts", "lines", '[{"name": "x", "type": "COLOUR"}]')


def test_delivered_files_reads_directory_tree_into_landing_rows(spark, tmp_path):
    texts = {
        ("play_reviews", "shop é", "2021-01-01.json"): '{"content": "😀"}\r\n{}\n',
        ("play_reviews", "shop é", "2021-01-01-again.json"): "{}",
        ("ios_details", "mall", "2021-02-03.json"): "{\n}",
    }
    for parts, text in (
        texts | {("ios_details", "mall", "notes.txt"): "no delivery"}
    ).items():
        tmp_path.joinpath(*parts[:2]).mkdir(parents=True, exist_ok=True)
        tmp_path.joinpath(*parts).write_bytes(text.encode())
    files_df = jobs.delivered_files(spark, str(tmp_path))
    assert dict(files_df.dtypes) == get_column_types("landing_files")
    rows = files_df.collect()
    assert len({row.file_id for row in rows}) == 3
    assert {row[1:] for row in rows} == {
        (feed, app, date.fromisoformat(name[:10]), text)
        for (feed, app, name), text in texts.items()
    }


def test_empty_export_overwrites_previous_export(spark, tiny_dir, tmp_path, output_dir):
    assert jobs.export_play_review_files(spark, tiny_dir, output_dir).count() > 0
    assert (
        jobs.export_play_review_files(
            spark, write_tables(tmp_path), output_dir
        ).collect()
        == []
    )
