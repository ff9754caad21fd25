"""Shared helpers for building document keys and attaching operator results to documents.

A documents DataFrame has an integer ``doc_id`` and a ``text``. Other columns pass through an
operator unchanged, except that a result replaces a column of the same name.

The join key between passes is the document's id and a hash of its text. Rows with duplicate or null
ids are therefore processed separately if their texts differ, and null ids sort last.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    transform,
)

from reviewmill.operators.joins import can_broadcast

KEY = ["doc_key", "variant"]
KEY_SCHEMA = "doc_key long, variant int"
WORD = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the expressions for the ``KEY`` columns, which are never null."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("doc_key"),
        F.hash("doc_id", "text").alias("variant"),
    ]


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def word_count() -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    return regexp_count(text_or_empty(), lit(WORD)).cast("long")


def bind_once(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element.

    A separate column is not enough, since a later filter inlines its expression into the loop.
    """
    return transform(array(value), func)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column; the struct is computed once."""
    temp_name = unique_column_name(df, "results")
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its files pass the size check.

    Otherwise, the join falls back to a shuffle.
    """
    return broadcast(df) if can_broadcast(df) else df


def join_document_results(
    documents: DataFrame, results: DataFrame, name: str, how: str = "left"
) -> DataFrame:
    """Join ``results`` (one row per ``KEY``) to the documents as the struct column ``name``."""
    doc_key, variant = key_columns()
    join_condition = (doc_key == col(name)["doc_key"]) & (
        variant == col(name)["variant"]
    )
    return documents.join(results.select(struct("*").alias(name)), join_condition, how)
