"""Explode documents into one row per term for lookup joins, then regroup them by document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    lit,
    posexplode_outer,
    struct,
    when,
)

_PASSTHROUGH_COLUMN = "_carried"


def explode_terms(
    documents: DataFrame, key: str, terms_col: str = "terms"
) -> DataFrame:
    """Explode ``terms_col`` into rows of ``key``, ``position`` and ``term``.

    A document without terms produces one row with a null term. Passthrough columns are stored only
    on the document's first row, to avoid duplicating a long text for every term.
    """
    passthrough_cols = [
        name for name in documents.columns if name not in (key, terms_col)
    ]
    exploded = documents.select(
        key, *passthrough_cols, posexplode_outer(terms_col).alias("position", "term")
    )
    if not passthrough_cols:
        return exploded
    is_first = coalesce("position", lit(0)) == 0
    return exploded.select(
        key,
        "position",
        "term",
        when(is_first, struct(*passthrough_cols)).alias(_PASSTHROUGH_COLUMN),
    )


def regroup_terms(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Group ``explode_terms`` output by document, returning passthrough columns and aggregates.

    Map-side aggregation means that only about one row per document is shuffled.
    """
    if _PASSTHROUGH_COLUMN not in df.columns:
        return df.groupBy(key).agg(*aggregates)
    grouped = df.groupBy(key).agg(
        collect_list(_PASSTHROUGH_COLUMN)[0].alias(_PASSTHROUGH_COLUMN), *aggregates
    )
    return grouped.select(key, f"{_PASSTHROUGH_COLUMN}.*", *grouped.columns[2:])
