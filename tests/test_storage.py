"""Tests for stored tables, file formats and the shared scratch folder."""

from __future__ import annotations

import csv
import itertools
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error, when

from reviewmill.sources import folders
from reviewmill.sources.formats import CSV, JSON_LINES
from reviewmill.sources.stored import StoredTable
from reviewmill.workspace import materialize, get_shared_folder
from tests.support import assert_same_rows, utc

EDGE_CASE_CHARS = [
    "",
    "a",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "\x00",
    "﻿",
    " ",
    "😀",
]


def ids(table: StoredTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_replace_supersedes_earlier_appends(spark, output_dir):
    table = StoredTable(spark, output_dir)
    table.append(spark.range(2))
    snapshot_df = table.append(spark.range(2, 4)).read()
    table.replace(snapshot_df.filter("id > 2"))
    table.append(spark.range(9, 10))
    assert ids(StoredTable(spark, output_dir)) == [3, 9]
    assert snapshot_df.count() == 4
    superseded = [path.rsplit("=")[-1] for path in table.superseded_folders()]
    assert superseded == ["000001-append", "000002-append"]


def test_failed_write_leaves_table_unchanged(spark, output_dir):
    table = StoredTable(spark, output_dir)
    table.replace(spark.range(2))
    failing_col = when(col("id") < 90, col("id")).otherwise(raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(spark.range(100).withColumn("id", failing_col), "second")
    assert ids(table) == [0, 1]
    table.replace(spark.range(5, 6), "second")
    assert ids(table) == [5]


def test_labelled_write_is_idempotent(spark, output_dir):
    for _ in range(2):
        StoredTable(spark, output_dir).append(spark.range(2), "batch-1")
    assert ids(StoredTable(spark, output_dir)) == [0, 1]


def test_append_new_skips_existing_keys_with_null_safe_equality(spark, output_dir):
    table = StoredTable(spark, output_dir)
    table.append_new(spark.createDataFrame([(1, None)], "id int, key string"), ["key"])
    incoming_df = spark.createDataFrame(
        [(2, None), (3, ""), (4, "")], "id int, key string"
    )
    table.append_new(incoming_df, ["key"])
    assert ids(table) == [1, 3, 4]


def test_missing_table_reads_as_empty_only_with_schema(spark, output_dir):
    assert ids(StoredTable(spark, output_dir, "id int")) == []
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, output_dir).read()


@pytest.mark.parametrize("file_format", [CSV, JSON_LINES], ids=["csv", "json"])
def test_edge_case_strings_round_trip(spark, output_dir, file_format):
    texts = [
        None,
        "null",
        "\\N",
        *map("".join, itertools.product(EDGE_CASE_CHARS, repeat=3)),
    ]
    rows = [
        (text, i, utc("2021-03-04 05:06:07.000008"), text)
        for i, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "first string, id int, moment timestamp, last string"
    )
    table = StoredTable(spark, output_dir, df.schema, file_format)
    assert_same_rows(table.replace(df).read(), df)


def test_csv_output_is_readable_by_standard_parser(spark, output_dir):
    texts = ['say "a,b"', "two\nlines", "return\ronly", " spaced ", "back\\slash"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(
        1
    )
    StoredTable(spark, output_dir, df.schema, CSV).replace(df)
    (path,) = Path(output_dir).rglob("part-*.csv")
    with path.open(newline="") as csv_file:
        assert [row["text"] for row in csv.DictReader(csv_file)] == texts


def test_write_text_does_not_overwrite_existing_file(spark, output_dir):
    folders.write_text(spark, f"{output_dir}/note", "é😀")
    with pytest.raises(FileExistsError):
        folders.write_text(spark, f"{output_dir}/note", "other")
    assert folders.read_text(spark, f"{output_dir}/note") == "é😀"


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_cluster_requires_configured_shared_folder():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs://shared/scratch/"
    assert get_shared_folder(mock_spark) == "hdfs://shared/scratch"
