"""Remove long duplicate byte strings using a depth-limited radix sort of all suffixes.

Suffixes are sorted on their first ``depth`` bytes only, in most-significant-digit passes. Singleton
groups drop out of the sort, and the groups that remain at full depth are exactly the duplicate
strings.

1. The leading digit, which serves as the partition key, is the suffix's *anchor*: the hash of the
   minimizer n-gram in those bytes. Adjacent suffixes usually share an anchor, so they are shuffled
   as a single run. This pass shuffles no text.
2. Runs with non-unique anchors are joined to their bytes. Identical runs are combined into one with
   a count before the shuffle, so even a passage in a third of all documents is sorted only once.
3. Tasks sort each anchor's bucket by the raw bytes. An oversized bucket, such as one caused by a
   common line in many contexts, is first repartitioned using full-depth anchors.

Only unique suffixes are returned, so duplicate groups never need to be exploded into their members.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from reviewmill.llm.documents import (
    KEY,
    KEY_SCHEMA,
    broadcast_if_small,
    join_document_results,
    key_columns,
    text_or_empty,
    unique_column_name,
    bind_once,
)
from reviewmill.llm.ranges import complement_ranges, merge_ranges, span
from reviewmill.llm.steps import store
from reviewmill.llm.suffix_sort import SUFFIXES_PER_CHUNK, anchored_runs, sort_buckets

_ANCHOR_BYTES = 64
_CHUNK_KEY = [*KEY, "origin"]
_RUN_SCHEMA = (
    f"{KEY_SCHEMA}, origin long, copies long, anchor long, start long, end long"
)


def _slice_chunks(chunks: DataFrame, ranges: Column, depth: int) -> DataFrame:
    """Slice chunks into one smaller chunk per suffix range."""

    def slice_chunk(suffix_range: Column) -> Column:
        offset = (suffix_range["start"] - col("origin") + 1).cast("int")
        length = (suffix_range["end"] - suffix_range["start"] + depth - 1).cast("int")
        data = substring("data", offset, length).alias("data")
        return struct(suffix_range["start"].alias("origin"), data)

    return chunks.select(*KEY, "copies", inline(transform(ranges, slice_chunk)))


def _split_into_chunks(documents: DataFrame, depth: int) -> DataFrame:
    """Split documents into bounded chunks that cover all suffixes of at least ``depth`` bytes."""
    full_texts = documents.filter(octet_length("text") >= depth).select(
        *key_columns(),
        lit(0).cast("long").alias("origin"),
        lit(1).cast("long").alias("copies"),
        col("text").cast("binary").alias("data"),
    )
    starts = sequence(lit(0), F.length("data") - depth, lit(SUFFIXES_PER_CHUNK))
    return _slice_chunks(
        full_texts,
        transform(starts, lambda start: span(start, start + SUFFIXES_PER_CHUNK)),
        depth,
    )


def _build_suffix_runs(
    chunks: DataFrame, depth: int, width: int, with_data: bool
) -> DataFrame:
    schema = f"{_RUN_SCHEMA}, {'data binary' if with_data else 'recurs boolean'}"
    split_into_runs = partial(
        anchored_runs, depth=depth, width=width, with_data=with_data
    )
    return chunks.mapInArrow(split_into_runs, schema)


def _singleton_aggregates(*names: str) -> list[Column]:
    """Build aggregates that are valid only for single-row groups, the only groups reported."""
    return [F.max(name).alias(name) for name in names]


def _find_unique_suffixes(
    chunks: DataFrame, depth: int, width: int, bucket_limit: int
) -> DataFrame:
    """Return ranges of suffixes whose first ``depth`` bytes occur only once across all chunks."""
    occurrences = F.sum(col("copies") + col("recurs").cast("long")).alias("uses")
    by_anchor = _build_suffix_runs(chunks, depth, width, with_data=False).groupBy(
        "anchor"
    )
    singletons = by_anchor.agg(
        occurrences, *_singleton_aggregates(*_CHUNK_KEY, "start", "end")
    ).filter("uses = 1")
    singletons = store(merge_ranges(singletons, _CHUNK_KEY))

    suffix_count = F.length("data") - depth + 1
    unresolved = complement_ranges(
        col("ranges"), col("origin"), col("origin") + suffix_count
    )
    joined = chunks.join(singletons.hint("shuffle_hash"), _CHUNK_KEY, "left")
    runs = _build_suffix_runs(
        _slice_chunks(joined, unresolved, depth), depth, width, with_data=True
    )
    runs = runs.withColumn("origin", col("start")).groupBy("anchor", "data")
    runs = store(
        runs.agg(F.sum("copies").alias("copies"), *_singleton_aggregates(*_CHUNK_KEY))
    )

    unique_ranges = singletons.select(*KEY, inline("ranges"))
    bucket_size = F.sum(suffix_count).alias("suffixes")
    if width < depth:
        skewed_anchors = (
            runs.groupBy("anchor")
            .agg(bucket_size)
            .filter(col("suffixes") > bucket_limit)
        )
        if not (skewed_anchors := broadcast_if_small(store(skewed_anchors))).isEmpty():
            skewed_runs = runs.join(skewed_anchors, "anchor", "left_semi").drop(
                "anchor"
            )
            unique_ranges = unique_ranges.unionByName(
                _find_unique_suffixes(skewed_runs, depth, depth, bucket_limit)
            )
            runs = runs.join(skewed_anchors, "anchor", "left_anti")
    bucket_chunks = collect_list(struct(*_CHUNK_KEY, "copies", "data")).alias("pieces")
    buckets = runs.groupBy("anchor").agg(bucket_chunks, bucket_size)
    schema = f"{KEY_SCHEMA}, start long, end long"
    return unique_ranges.unionByName(
        buckets.mapInArrow(partial(sort_buckets, depth=depth), schema)
    )


def remove_repeated_bytes(
    documents: DataFrame, depth: int = 200, bucket_limit: int = 1 << 16
) -> DataFrame:
    """Remove every byte covered by a substring of ``depth`` bytes that occurs more than once.

    Text is processed as UTF-8, and substrings never cross documents. All occurrences are removed,
    including overlapping ones and those in the same document. Adds ``n_bytes`` (input size),
    ``removed_spans`` (maximal byte ranges [start, end)) and the remaining ``kept_bytes``, which are
    also decoded into ``text`` with partially removed characters replaced by U+FFFD.

    Null text has zero bytes and stays null. Identical rows count as duplicates of each other.
    ``bucket_limit`` caps the number of suffixes sorted together and does not affect the result.
    Text is never truncated, empty input returns no rows, and other columns pass through unless an
    output column has the same name.
    """
    if depth < 2:
        raise ValueError("A repeated string must have at least two bytes.")
    width = min(_ANCHOR_BYTES, depth // 2)
    unique_ranges = _find_unique_suffixes(
        _split_into_chunks(documents, depth), depth, width, bucket_limit
    )
    unique_ranges = store(merge_ranges(unique_ranges, KEY))

    unique_col, retained_col = (
        unique_column_name(documents, name) for name in ("found", "kept")
    )
    n_bytes = octet_length(text_or_empty()).cast("long")

    def to_retained_range(suffix_range: Column) -> Column:
        """Map a range of unique suffixes to the bytes that no adjacent duplicate overlaps."""
        start = when(
            suffix_range["start"] > 0, suffix_range["start"] + depth - 1
        ).otherwise(0)
        return span(
            start,
            when(suffix_range["end"] + depth > n_bytes, n_bytes).otherwise(
                suffix_range["end"]
            ),
        )

    def concat_retained_bytes(data: Column) -> Column:
        def extract_range(bounds: Column) -> Column:
            start = bounds["start"].cast("int")
            end = bounds["end"].cast("int")
            return substring(data, start + 1, end - start).cast("string")

        return array_join(transform(retained_col, extract_range), "").cast("binary")

    ranges = transform(coalesce(col(unique_col)["ranges"], array()), to_retained_range)
    ranges = when(n_bytes < depth, array(span(lit(0), n_bytes))).otherwise(ranges)
    joined = join_document_results(
        documents, unique_ranges.hint("shuffle_hash"), unique_col
    )
    joined = joined.withColumn(
        retained_col, F.filter(ranges, lambda bounds: bounds["start"] < bounds["end"])
    )
    results = {
        "n_bytes": n_bytes,
        "removed_spans": complement_ranges(col(retained_col), lit(0), n_bytes),
        "kept_bytes": bind_once(text_or_empty().cast("binary"), concat_retained_bytes),
    }
    text = when(
        col("text").isNotNull(), make_valid_utf8(col("kept_bytes").cast("string"))
    )
    return (
        joined.withColumns(results)
        .withColumn("text", text)
        .drop(unique_col, retained_col)
    )
