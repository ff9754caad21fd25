"""Tests for the size of the join keys used to build the review mart."""

from __future__ import annotations

from reviewmill.plans.warehouse import Warehouse
from tests.support import assert_same_rows


def test_review_mart_does_not_shuffle_full_length_join_keys(
    spark, tiny_dir, monkeypatch
):
    warehouse = Warehouse(spark, tiny_dir).keep("current_reviews", "app_dimension")
    warehouse.keep("review_fact", "user_dimension")
    original_join = type(warehouse.review_fact).join
    max_key_lengths = []

    def join_spy(left, right, on, *how):
        if on in ("review_key", "user_key"):
            max_key_lengths.append(
                right.selectExpr(f"coalesce(max(octet_length({on})), 0)").first()[0]
            )
        return original_join(left, right, on, *how)

    monkeypatch.setattr(type(warehouse.review_fact), "join", join_spy)
    mart_df = warehouse.mart_app_reviews
    assert 0 < max(max_key_lengths) <= 18
    columns = ["review_id", "review", "rating"]
    assert_same_rows(mart_df.select(columns), warehouse.current_reviews.select(columns))
