"""Tests for ranking, lookups and sampling against plain Python reference results."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, count, desc, spark_partition_id, udf, when

from reviewmill.operators.documents import explode_terms, regroup_terms
from reviewmill.operators.joins import (
    BROADCAST_BYTES_SETTING,
    HOT_KEYS_SETTING,
    join_lookup,
)
from reviewmill.operators.ranking import get_latest_per_key, with_global_row_number
from reviewmill.text.term_ids import TermIdEncoder
from reviewmill.workspace import Scratch, materialize
from tests.support import NO_BROADCAST_CONF, assert_same_rows, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_assert_same_rows_ignores_order_and_detects_differences():
    rows = [{"a": 1, "b": [0.5]}, {"a": 1, "b": [0.5]}, {"a": None, "b": []}]
    assert_same_rows(rows, rows[::-1])
    for other in (
        rows[1:],
        [*rows[:2], {"a": "", "b": []}],
        [{"a": 1, "b": [0.5001]}, *rows[1:]],
    ):
        with pytest.raises(AssertionError):
            assert_same_rows(rows, other)


def test_latest_per_key_breaks_ties_by_remaining_columns(spark):
    rows = [
        ("k", None, 2),
        ("k", "￿", 2),
        ("k", "😀", 2),
        ("k", "😎", 1),
        (None, "a", None),
    ]
    df = spark.createDataFrame(rows * 2, "key string, text string, seen int")
    actual = get_latest_per_key(df, ["key"], ["seen"]).collect()
    assert Counter(map(tuple, actual)) == {("k", "😀", 2): 1, (None, "a", None): 1}


def test_latest_per_key_partially_deduplicates_before_shuffle(spark, capsys):
    get_latest_per_key(
        spark.range(9).withColumn("key", col("id") % 2), ["key"], ["id"]
    ).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[-1]


@pytest.mark.parametrize("size", [0, 3, 5_000])
def test_global_row_numbers_are_contiguous_across_range_partitions(spark, size):
    rows = [(1 if n % 3 else n % 50, f"word{n}") for n in range(size)]
    df = spark.createDataFrame(rows, "uses int, word string")
    with session_settings(spark, NO_COALESCE_CONF):
        actual = with_global_row_number(
            df, [desc("uses"), "word"], "rank", start=1
        ).collect()
    expected = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert {row.rank: (row.uses, row.word) for row in actual} == dict(
        enumerate(expected, 1)
    )


@pytest.mark.parametrize("usage", [None, "uses"])
def test_large_lookup_join_avoids_skew_from_hot_and_null_keys(spark, usage):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    df = spark.range(30_000, numPartitions=8).withColumn("key", key)
    lookup_df = materialize(
        spark.range(20_000).selectExpr("id AS key", "if(id = 0, 10000, id % 2) AS uses")
    )
    settings = NO_COALESCE_CONF | {
        BROADCAST_BYTES_SETTING: 0,
        HOT_KEYS_SETTING: 5,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        joined_df = join_lookup(df, lookup_df, "key", usage)
        assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
        partition_sizes = Counter(
            joined_df.select(spark_partition_id(), "uses").toArrow()[0].to_pylist()
        )
    assert max(partition_sizes.values()) < 3_000


def test_planning_chained_large_lookups_reads_only_keys_without_materializing_rows(
    spark,
):
    calls = spark.sparkContext.accumulator(0)

    @udf("long")
    def payload(key):
        calls.add(1)
        return key

    df = spark.range(100).withColumn("payload", payload("id"))
    lookup_df = materialize(spark.range(50).selectExpr("id", "id AS a", "-id AS b"))
    with session_settings(spark, NO_BROADCAST_CONF):
        joined_df = join_lookup(
            join_lookup(df, lookup_df.drop("a"), "id"), lookup_df.drop("b"), "id"
        )
        assert calls.value == 0
        actual = joined_df.collect()
    assert sorted(actual) == [
        (n, n, *((-n, n) if n < 50 else (None, None))) for n in range(100)
    ]


def test_scratch_release_deletes_files(spark):
    scratch = Scratch(spark.range(3))
    scratch_dir = Path(urlparse(scratch.rows.inputFiles()[0]).path).parent
    scratch.release()
    assert scratch_dir.parent.exists() and not scratch_dir.exists()


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF], ids=["small", "large"])
def test_encodes_term_ids_with_and_without_broadcast(spark, settings):
    ids = {
        term: index
        for index, term in enumerate(["x" * 500, "😀", *(f"w{n}" for n in range(30))])
    }
    rng = random.Random(0)
    texts = [
        rng.choices([*ids, "unknown"], k=rng.choice([0, 1, 2, 40])) for _ in range(200)
    ]
    rows = [(key, str(key), terms) for key, terms in enumerate([None, *texts])]
    documents_df = spark.createDataFrame(
        rows, "key int, note string, terms array<string>"
    )
    vocabulary_df = materialize(
        spark.createDataFrame(list(ids.items()), "term string, term_id int")
    )
    with session_settings(spark, settings):
        actual = TermIdEncoder(vocabulary_df).translate(documents_df, "key").collect()
    assert sorted(map(tuple, actual)) == [
        (key, note, [ids[term] for term in terms or [] if term in ids])
        for key, note, terms in rows
    ]


def test_explode_and_regroup_preserve_all_documents(spark):
    rows = [(1, "text", ["a", "b", "a"]), (2, None, []), (3, "", None)]
    documents_df = spark.createDataFrame(
        rows, "key int, note string, terms array<string>"
    )
    counts_df = regroup_terms(
        explode_terms(documents_df, "key"), "key", count("term").alias("terms")
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (1, "text", 3),
        (2, None, 0),
        (3, "", 0),
    ]


@pytest.fixture(scope="module")
def strata(spark):
    rng = random.Random(1)
    rows = [(f"id{n}", rng.choice([1] * 20 + [2] * 5 + [None])) for n in range(3_000)]
    return spark.createDataFrame([*rows, ("alone", 3)], "key string, stratum int")


def get_expected_sample_order(strata, stratum: int) -> list[str]:
    stratum_keys = [row.key for row in strata.collect() if row.stratum == stratum]
    return sorted(
        stratum_keys, key=lambda key: hashlib.md5(f"7{key}".encode()).hexdigest()
    )
