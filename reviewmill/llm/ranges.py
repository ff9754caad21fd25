"""Half-open ranges [start, end) of positions within a document, stored as arrays of structs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    collect_list,
    concat,
    sort_array,
    struct,
    zip_with,
)


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("long").alias("start"), end.cast("long").alias("end"))


def merge_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect disjoint [start, end) rows into sorted ``ranges`` per key, merging adjacent ones."""
    collected = df.groupBy(*keys).agg(
        *(collect_list(name).alias(name) for name in ("start", "end"))
    )
    starts = sort_array(array_except("start", "end"))
    ends = sort_array(array_except("end", "start"))
    return collected.select(*keys, zip_with(starts, ends, span).alias("ranges"))


def complement_ranges(ranges: Column, start: Column, end: Column) -> Column:
    """Return the parts of [``start``, ``end``) not covered by the sorted, disjoint ``ranges``.

    A null ``ranges`` is treated as empty, so the whole interval is returned.
    """
    starts = concat(array(start), coalesce(ranges["end"], array()))
    ends = concat(coalesce(ranges["start"], array()), array(end))
    return F.filter(zip_with(starts, ends, span), lambda gap: gap["start"] < gap["end"])
