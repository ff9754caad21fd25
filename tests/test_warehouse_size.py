"""Tests for the on-disk size of warehouse tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame

from reviewmill.plans.warehouse import Warehouse
from reviewmill.workspace import materialize


def get_table_size_bytes(df: DataFrame) -> int:
    return sum(Path.from_uri(uri).stat().st_size for uri in df.inputFiles())


def test_warehouse_tables_are_smaller_than_default_writes(spark, tiny_dir, output_dir):
    warehouse = Warehouse(spark, tiny_dir, output_dir).keep("current_reviews")
    for df in (warehouse.current_reviews, warehouse.publish("review_dimension")):
        assert get_table_size_bytes(df) < 0.8 * get_table_size_bytes(materialize(df))
