"""Tests that every job expressible in SQL matches its reference on typical and edge-case data."""

from __future__ import annotations

import pytest

from reviewmill import jobs
from reviewmill.embeddings import pretrained_sql
from reviewmill.plans import (
    landing_sql,
    profiling_sql,
    sentiment_sql,
    staging_sql,
    topics_sql,
    warehouse_sql,
)
from reviewmill.streaming import streaming_sql
from reviewmill.text import text_sql
from tests.support import NO_BROADCAST_CONF, assert_same_rows, query, session_settings

REFERENCE_QUERIES = {
    name: getattr(module, name.upper())
    for module in (
        landing_sql,
        staging_sql,
        warehouse_sql,
        text_sql,
        profiling_sql,
        sentiment_sql,
        topics_sql,
        pretrained_sql,
        streaming_sql,
    )
    for name in jobs.__all__
    if hasattr(module, name.upper())
}


def assert_job_matches_sql(spark, data_dir: str, job_name: str) -> None:
    expected = query(data_dir, REFERENCE_QUERIES[job_name])
    assert expected
    assert_same_rows(getattr(jobs, job_name)(spark, data_dir), expected)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_sql_on_typical_data(spark, data_dir, name):
    assert_job_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_sql_on_edge_cases_in_non_utc_time_zone(spark, awkward_dir, name):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_job_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "review_fact",
        "mart_app_reviews",
        "mart_year_reviews",
        "clean_review_text",
        "topic_corpus",
        "padded_sequences",
        "tfidf_weights",
        "sentiment_naive_bayes",
        "stream_score_sentiment",
    ],
)
def test_job_matches_sql_with_broadcast_disabled(spark, awkward_dir, name):
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_job_matches_sql(spark, awkward_dir, name)
