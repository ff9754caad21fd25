"""Tests for column expressions using hand-written cases."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, length, lit

from reviewmill.functions import arrays, keys, labels, parsing, text, times
from tests.support import is_held_out, sha512_base64, utc


def evaluate_column_function(
    spark, function, values: list, data_type: str = "string"
) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return df.select(function(col("value"))).toArrow()[0].to_pylist()


CASES = [
    (
        parsing.parse_listing_date,
        {
            "12 Agu 2014": utc("2014-08-12"),
            "29 Feb 2020": utc("2020-02-29"),
            **dict.fromkeys(
                ["29 Feb 2021", "12 Aug 2014", "Mei 1, 2020", "1 Des 2020\n", "", None]
            ),
        },
    ),
    (
        parsing.parse_megabytes,
        {
            "48M": 48e6,
            "8,2M": 8_200_000.0,
            **dict.fromkeys(["8.2M", "900k", "1,2G", "M", None]),
        },
    ),
    (
        parsing.parse_decimal,
        {
            " 12 ": 12.0,
            "9.5": 9.5,
            **dict.fromkeys(["1e3", "NaN", "1d", "Rp 9.000", "", None]),
        },
    ),
    (
        parsing.integer_or_zero,
        {
            " -7 ": -7,
            "+7": 7,
            **dict.fromkeys(["7.0", "#REF!", "1" * 19, "7\n", "", None], 0),
        },
    ),
    (
        times.parse_iso_time,
        {
            "2021-01-01T23:00:00-07:00": utc("2021-01-02 06:00"),
            "2021-01-01T10:30+0530": utc("2021-01-01 05:00"),
            "2021-01-01T00:00:00.25Z": utc("2021-01-01 00:00:00.25"),
            **dict.fromkeys(
                ["2021-01-01T00:00:00", "2021-02-30T00:00:00Z", "Invalid Date"]
            ),
        },
    ),
    (
        times.parse_clock_text,
        {"00:00:00": 0, "23:59:59": 86_399, "24:00:00": None, "1:02:03": None},
    ),
    (
        text.strip_tags,
        {
            "a<b>c": "ac",
            "a <<b>> c": "a > c",
            "a<\n>b<\r>": "a<\n>b",
            "<3 <3": "<3 <3",
            None: None,
        },
    ),
    (text.cleaned, {"Ok<br>é😀1 X": "ok    x", "K": " "}),
    (
        text.tokens,
        {
            "👍🏽 Bagus2kali <😀>café": ["bagus", "kali", "caf", "👍", "🏽", "😀"],
            "123": [],
            None: None,
        },
    ),
    (text.non_ascii_pieces, {"a😀 😀a é\tb": ["😀a", "é"], "": []}),
    (text.fold_accents, {"CAFÉ café ﬁ a😀b": "cafe cafe fi ab", None: None}),
    (
        keys.surrogate_key,
        {"é😀": sha512_base64("é😀"), "": sha512_base64(""), None: None},
    ),
]


@pytest.mark.parametrize(
    ("function", "cases"), CASES, ids=[f.__name__ for f, _ in CASES]
)
def test_string_functions_return_expected_values(spark, function, cases):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, list(cases))))
        == cases
    )


def test_strip_tags_handles_unclosed_tags_in_linear_time(spark):
    assert evaluate_column_function(
        spark, lambda value: length(text.strip_tags(value)), ["<" * 10**6]
    ) == [10**6]


def test_app_key_distinguishes_null_and_empty_versions(spark):
    actual = evaluate_column_function(
        spark, lambda version: keys.app_key(lit("app"), version), [None, "", "1"]
    )
    assert actual == [sha512_base64(source) for source in ("app", "app, ", "app, 1")]


def test_holdout_depends_only_on_key(spark):
    key_values = list(range(-20, 20))
    actual = evaluate_column_function(
        spark, lambda _: keys.is_holdout("value"), key_values, "bigint"
    )
    assert actual == [is_held_out(key) for key in key_values]


def test_labels_apply_same_thresholds_to_out_of_range_ratings(spark):
    ratings = [None, 0, 2, 3, 4, 9]
    assert evaluate_column_function(
        spark, lambda _: labels.sentiment("value"), ratings, "int"
    ) == [1, 0, 0, 1, 2, 2]
    polarities = evaluate_column_function(
        spark, lambda _: labels.polarity("value"), ratings, "int"
    )
    assert polarities == [None, 0, 0, None, 1, 1]


def test_pre_epoch_timestamps_round_down(spark):
    timestamps = [utc("1969-12-31 23:59:59.5")]
    assert evaluate_column_function(
        spark, times.epoch_seconds, timestamps, "timestamp"
    ) == [-1]
    assert evaluate_column_function(spark, times.utc_day, timestamps, "timestamp") == [
        date(1969, 12, 31)
    ]


def test_out_of_range_epoch_seconds_return_null(spark):
    actual = evaluate_column_function(
        spark, times.from_epoch_seconds, [2**62, 60], "bigint"
    )
    assert actual == [None, utc("1970-01-01 00:01")]


def test_pad_sequence_pads_right_and_truncates_left(spark):
    sequences = [[], [1, 2], [1, 2, 3], [1, 2, 3, 4]]
    actual = evaluate_column_function(
        spark, lambda ids: arrays.pad_sequence(ids, 3), sequences, "array<int>"
    )
    assert actual == [[0, 0, 0], [1, 2, 0], [1, 2, 3], [2, 3, 4]]


def test_argmax_returns_first_index_on_ties(spark):
    assert evaluate_column_function(
        spark, arrays.argmax, [[0.2, 0.4, 0.4]], "array<double>"
    ) == [1]


def test_is_finite_nonzero_vector_rejects_invalid_vectors(spark):
    vectors = [[0.0, 1.0], [0.0, -0.0], [1.0], [1.0, None], [1.0, float("nan")], None]
    actual = evaluate_column_function(
        spark,
        lambda vector: arrays.is_finite_nonzero_vector(vector, 2),
        vectors,
        "array<float>",
    )
    assert actual == [True] + [False] * 5
