"""Exact and near-duplicate line removal across a corpus.

Lines are normalised, and exact duplicates are reduced to their first occurrence before the shuffle.
Each distinct line gets a fingerprint of eight independent SimHashes. Similar lines have similar
lengths, so lines are grouped into length bands. Within a band, all fingerprints are compared by
matrix multiplication and candidate pairs are verified by edit similarity. Large bands are split
into buckets, and each bucket pair is compared within one task. Pairs that are already connected are
skipped, so a large cluster of variants is not verified pair by pair. Bucket pairs are processed in
batches, each of which shuffles about one copy of the lines and then frees it, so disk usage grows
only with the corpus size.

Editing a fifth of a line can flip over a third of its fingerprint bits. No block of bits is both
stable and selective enough to be a blocking key, so the cost is quadratic in the size of a band.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from reviewmill.llm.buffers import (
    to_byte_buffer,
    byte_lengths,
    byte_masks,
    uint64_windows,
    slice_by_budget,
    mix_hash64,
)
from reviewmill.llm.components import EDGE_SCHEMA, to_star_edges, with_roots
from reviewmill.llm.documents import (
    KEY,
    join_document_results,
    key_columns,
    text_or_empty,
    unique_column_name,
    bind_once,
)
from reviewmill.llm.edits import EncodedLines, allowed_edits, are_similar
from reviewmill.llm.hamming import majority_bits
from reviewmill.llm.steps import store
from reviewmill.operators.arrow import as_numbers, spans, get_start_offsets
from reviewmill.workspace import with_setting

FINGERPRINT_BITS = 512
# Gives over 99% recall on lines with typos scattered over a fifth of their characters.
MAX_DISTANCE = 200
BUCKET_LIMIT = 1 << 17

_CONTENT_CHAR_CLASS = r"\p{L}\p{M}\p{N}"
_CHUNK_BYTES = 1 << 16
_GRAM_BITS = np.uint64(47)
# Fingerprints are only comparable for the same n-gram size, so all lines use one size.
_GRAM_BYTES = 4
_ZONES = 4
# Each task holds two buckets and a working copy of their texts outside the executor heap.
_BUCKET_BYTES = 16 << 20
_ROW_OVERHEAD_BYTES = FINGERPRINT_BITS // 8 + 48
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20)
_ROWS_AT_ONCE, _COLUMNS_AT_ONCE = 1 << 10, 1 << 11
_PAIRS_PER_CHUNK = 1 << 14


def normalize_line(line: Column) -> Column:
    """Lowercase a line and join its alphanumeric tokens with single spaces."""
    return trim(regexp_replace(lower(line), f"[^{_CONTENT_CHAR_CLASS}]+", " "))


def line_fingerprints(lines: pa.Array) -> pa.Array:
    """Concatenate independent SimHashes of each line's set of single bytes and byte n-grams.

    Long lines in the same language share many n-grams, so each n-gram is tagged with the quarter of
    the line it occurs in. Single bytes and padding give short lines enough features that are
    unaffected by an edit.
    """
    fingerprints = np.zeros((len(lines), FINGERPRINT_BITS // 64), np.int64)
    padding = pa.scalar(" " * (_GRAM_BYTES - 1), lines.type)
    for chunk in slice_by_budget(byte_lengths(lines) + 1, _CHUNK_BYTES):
        data, lengths = to_byte_buffer(
            pc.binary_join_element_wise(padding, padding, lines[chunk])
        )
        counts = lengths - _GRAM_BYTES + 1
        ngrams = uint64_windows(data)[
            spans(get_start_offsets(lengths), counts)
        ] & byte_masks(_GRAM_BYTES)
        zones = (
            spans(np.zeros_like(counts), counts) * _ZONES // np.repeat(counts, counts)
        )
        features = np.concatenate([ngrams | zones.astype(np.uint64) << 56, data])
        line_tags = np.arange(len(lengths) + 1, dtype=np.uint64) << _GRAM_BITS
        feature_tags = np.concatenate(
            [np.repeat(line_tags[:-1], counts), np.repeat(line_tags[:-1], lengths)]
        )
        tagged = np.sort(feature_tags | mix_hash64(features) >> (64 - _GRAM_BITS))
        distinct = tagged[np.diff(tagged, append=line_tags[-1:]) > 0]
        hashes = distinct & (line_tags[1] - 1)
        feature_counts = np.diff(np.searchsorted(distinct, line_tags))
        for hash_idx in range(fingerprints.shape[1]):
            hashes = mix_hash64(hashes)
            fingerprints[chunk, hash_idx] = majority_bits(hashes, feature_counts)
    return pa.array(
        [fingerprint.tobytes() for fingerprint in fingerprints], pa.binary()
    )


def _get_distinct_lines(documents: DataFrame) -> DataFrame:
    """Return one row per distinct normalised line.

    The columns are ``line`` (a unique id), ``text``, ``fingerprint`` and ``place`` (the location of
    the first occurrence).
    """
    lines = posexplode(split("text", "\n")).alias("line_no", "raw")
    lines = documents.select(*key_columns(), "text").select(*KEY, lines)
    lines = lines.filter(col("raw").rlike(f"[{_CONTENT_CHAR_CLASS}]"))
    location = struct(*KEY, "line_no").alias("place")
    normalized = lines.select(location, normalize_line(col("raw")).alias("text"))
    distinct = normalized.groupBy("text").agg(F.min("place").alias("place"))

    @arrow_udf("binary")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return line_fingerprints(texts)

    fingerprinted = distinct.withColumn("fingerprint", compute_fingerprints("text"))
    return store(fingerprinted.withColumn("line", monotonically_increasing_id()))


def _bucket_lines_in_batches(
    lines: DataFrame, min_similarity: float, bucket_limit: int
) -> Iterator[DataFrame]:
    """Bucket lines so that any two of similar length share a (``band``, ``low``, ``high``) key.

    Each line is also replicated to the next band up, flagged as ``guest``. ``low`` and ``high``
    identify a bucket pair within a band, and one of them is the line's own ``bucket``. A bucket
    pair never spans batches. Each yielded batch is about the size of the input, or of two buckets
    per core if that is larger.
    """
    band_width = (
        1e-6 - math.log(min(min_similarity, 0.9)) if min_similarity > 0 else math.inf
    )
    is_replica = explode(lit([False, True])).alias("guest")
    band = floor(log(length("text")) / band_width) + col("guest").cast("long")
    banded = lines.select("line", "text", "fingerprint", is_replica).withColumn(
        "band", band
    )
    band_bytes = F.sum(octet_length("text")) + _ROW_OVERHEAD_BYTES * count("*")
    band_load = greatest(count("*") / bucket_limit, band_bytes / _BUCKET_BYTES)
    band_sizes = store(
        banded.groupBy("band").agg(
            band_load.alias("load"), ceil(band_load).alias("buckets")
        )
    )
    load, buckets = col("load"), col("buckets")
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    batches_needed = ceil(
        F.sum(load * buckets) / greatest(F.sum(load) / 2, lit(2 * parallelism))
    )
    num_batches, num_partitions = band_sizes.agg(
        batches_needed, ceil(F.sum(buckets * (buckets + 1)) / batches_needed)
    ).first()

    bucketed = banded.join(broadcast(band_sizes.drop("load")), "band")
    bucketed = bucketed.withColumn("bucket", pmod(xxhash64("line"), "buckets"))
    bucketed = bucketed.withColumn(
        "other", explode(sequence(lit(0), col("buckets") - 1))
    )
    pair_keys = {"low": least("bucket", "other"), "high": greatest("bucket", "other")}
    bucketed = bucketed.withColumns(pair_keys).drop("buckets", "other")
    assigned_batch = expr("band + high * (high + 1) div 2 + low") % (num_batches or 1)
    for batch_id in range(num_batches or 1):
        yield bucketed.filter(assigned_batch == batch_id).repartition(
            num_partitions or 1, "band", *pair_keys
        )


def _find_near_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield chunks of (left, right) index pairs within a Hamming distance of ``radius``.

    The distance is linear in the right fingerprint's bits, and one float32 packs two distances
    exactly, at ten bits each. Both are biased so that their top bit is set if they exceed the radius.
    """
    bits = np.unpackbits(np.pad(left, ((0, len(left) % 2), (0, 0))), axis=1).astype(
        np.float32
    )
    weights = 1 - 2 * bits if radius < FINGERPRINT_BITS else np.zeros_like(bits)
    biases = (weights < 0).sum(1, np.int32, keepdims=True) + max(511 - radius, 0)
    weights = weights[::2] + 1024 * weights[1::2]
    biases = biases[::2] + 1024 * biases[1::2]
    overflow_masks = np.array([512, 512 << 10], np.int32)
    pending = []
    for start in range(0, len(right), _COLUMNS_AT_ONCE):
        right_bits = np.unpackbits(right[start : start + _COLUMNS_AT_ONCE], axis=1)
        flags = (weights @ right_bits.astype(np.float32).T).astype(np.int32)
        flags += biases
        flags &= overflow_masks[0] | overflow_masks[1]
        cells = np.flatnonzero(flags != overflow_masks[0] | overflow_masks[1])
        hits, lanes = np.nonzero(flags.take(cells)[:, None] & overflow_masks == 0)
        row, column = np.divmod(cells[hits], len(right_bits))
        pending.append(np.column_stack([2 * row + lanes, start + column]))
        if sum(map(len, pending)) >= _PAIRS_PER_CHUNK or start + len(right_bits) == len(
            right
        ):
            pairs, pending = np.concatenate(pending), []
            yield pairs[pairs[:, 0] < len(left)]


def _find_candidate_pairs(
    bucket_pair: pa.Table, lengths: np.ndarray, radius: int, min_similarity: float
) -> Iterator[np.ndarray]:
    """Yield chunks of (longer, shorter) line indices with similar lengths and fingerprints."""
    fingerprints = to_byte_buffer(bucket_pair["fingerprint"].combine_chunks())[
        0
    ].reshape(len(bucket_pair), -1)
    buckets = as_numbers(bucket_pair["bucket"])
    is_replica = as_numbers(bucket_pair["guest"])
    window_starts = np.searchsorted(
        lengths, lengths - allowed_edits(lengths, min_similarity)
    )
    low = bucket_pair["low"][0].as_py()
    high = bucket_pair["high"][0].as_py()
    for left_bucket, right_bucket in {(low, high), (high, low)}:
        left_rows = np.flatnonzero((buckets == left_bucket) & ~is_replica)
        right_rows = np.flatnonzero(buckets == right_bucket)
        for chunk in slice_by_budget(1 + lengths[left_rows] // 1024, _ROWS_AT_ONCE):
            left = left_rows[chunk]
            right = right_rows[
                (right_rows >= window_starts[left[0]]) & (right_rows < left[-1])
            ]
            for matches in _find_near_pairs(
                fingerprints[left], fingerprints[right], radius
            ):
                pairs = np.column_stack([left[matches[:, 0]], right[matches[:, 1]]])
                pairs = pairs[
                    (window_starts[pairs[:, 0]] <= pairs[:, 1])
                    & (pairs[:, 1] < pairs[:, 0])
                ]
                # Strided chunks span all rows, so the first one connects most of a cluster.
                num_chunks = 1 + (1 + lengths[pairs[:, 0]] // 1024).sum() // (
                    2 * _PAIRS_PER_CHUNK
                )
                yield from (pairs[offset::num_chunks] for offset in range(num_chunks))


def _build_similarity_edges(
    bucket_pair: pa.Table, radius: int, min_similarity: float
) -> pa.Table:
    """Return edges that connect all similar lines in a bucket pair.

    Texts account for most of the memory, so only the other columns are reordered by text length.
    """
    texts = bucket_pair["text"]
    order = as_numbers(pc.sort_indices(pc.utf8_length(texts)))
    bucket_pair = bucket_pair.drop_columns("text").take(order)
    encoded = EncodedLines(texts, order)
    roots = np.arange(len(texts))
    components = {}
    for pairs in _find_candidate_pairs(
        bucket_pair, encoded.lengths, radius, min_similarity
    ):
        unconnected = pairs[roots[pairs[:, 0]] != roots[pairs[:, 1]]]
        for left, right in encoded.possibly_similar(
            unconnected, min_similarity
        ).tolist():
            if roots[left] == roots[right]:
                continue
            if are_similar(
                texts[order[left]].as_py(), texts[order[right]].as_py(), min_similarity
            ):
                to_merge = (
                    components.pop(root, [root]) for root in (roots[left], roots[right])
                )
                smaller, larger = sorted(to_merge, key=len)
                larger += smaller
                roots[smaller], components[larger[0]] = larger[0], larger
    edges = to_star_edges(as_numbers(bucket_pair["line"]), np.arange(len(roots)), roots)
    return pa.Table.from_batches([edges])


def _find_first_occurrences(
    lines: DataFrame, radius: int, min_similarity: float, bucket_limit: int
) -> DataFrame:
    """Return the earliest ``place`` in each connected component of similar lines."""
    if radius < 0 or bucket_limit < 1:
        raise ValueError("The distance must not be negative, and the limit at least 1.")

    def build_edges(bucket_pair: pa.Table) -> pa.Table:
        return _build_similarity_edges(bucket_pair, radius, min_similarity)

    with with_setting(lines.sparkSession, *_ARROW_BATCH_BYTES_CONF):
        edge_batches = [
            store(
                batch.groupBy("band", "low", "high").applyInArrow(
                    build_edges, EDGE_SCHEMA
                )
            )
            for batch in _bucket_lines_in_batches(lines, min_similarity, bucket_limit)
        ]
    edges = reduce(DataFrame.union, edge_batches)
    clustered = with_roots(lines.select("line", "place"), edges, "line")
    return store(
        clustered.groupBy("root").agg(F.min("place").alias("place")).select("place")
    )


def remove_repeated_lines(
    documents: DataFrame,
    max_distance: int = MAX_DISTANCE,
    min_similarity: float = 0.8,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Deduplicate similar lines across the corpus, adding ``n_lines`` and ``n_removed_lines``.

    Comparison ignores case and punctuation. Two lines match if their fingerprints differ in at most
    ``max_distance`` bits and their edit similarity is at least ``min_similarity``. For each
    connected component, ``text`` keeps only the first occurrence in the document with the smallest
    id. The default distance suits a similarity of 0.8 or more. Setting it to ``FINGERPRINT_BITS``
    matches on edit similarity alone.

    Lines without a letter or digit are always kept. A null text stays null and has zero lines, and
    a text with every line removed becomes empty. Rows with the same id and text count as one
    document and get the same result. ``bucket_limit`` never affects the result. Texts are never
    truncated, empty input returns no rows, and other columns pass through unless an output column
    has the same name.
    """
    lines = _get_distinct_lines(documents)
    retained = _find_first_occurrences(
        lines, max_distance, min_similarity, bucket_limit
    ).select("place.*")
    retained = retained.groupBy(*KEY).agg(collect_list("line_no").alias("numbers"))

    result_col, raw_col, kept_col = (
        unique_column_name(documents, name) for name in ("found", "raw", "kept")
    )
    joined = join_document_results(documents, retained.hint("shuffle_hash"), result_col)
    blank_indices = transform(
        raw_col, lambda line, idx: when(~line.rlike(f"[{_CONTENT_CHAR_CLASS}]"), idx)
    )
    kept_indices = concat(
        coalesce(col(result_col)["numbers"], array()), array_compact(blank_indices)
    )
    with_lines = joined.withColumn(raw_col, split(text_or_empty(), "\n"))
    with_lines = with_lines.withColumn(kept_col, sort_array(kept_indices))
    kept_lines = bind_once(
        raw_col, lambda all_lines: transform(kept_col, lambda idx: get(all_lines, idx))
    )
    output_columns = {
        "text": when(col("text").isNotNull(), array_join(kept_lines, "\n")),
        "n_lines": when(col("text") != "", size(raw_col)).otherwise(0).cast("long"),
        "n_removed_lines": (size(raw_col) - size(kept_col)).cast("long"),
    }
    return with_lines.withColumns(output_columns).drop(result_col, raw_col, kept_col)
