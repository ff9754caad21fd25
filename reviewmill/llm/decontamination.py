"""Benchmark contamination detection using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of shingles, tagged with their offsets. A document span
that contains ``needed`` of a window's ``n`` shingles must contain one of any ``n - needed + 1`` of
them, so only that many, the rarest in the corpus, are used as join keys.

1. A first pass counts the benchmark's shingles across the corpus to rank them by frequency.
2. A second pass emits a probe, with its context, for each prefix shingle found in a document.
3. The probes are joined to the prefix index and filtered by length and position: the window must
   be no longer than the document and must fit at the position that the shingle implies.
4. Candidates are verified word by word, so hash collisions cannot cause false matches.

Texts are not shuffled. Tasks hold only a Bloom filter of bounded size, and the benchmark stays a
DataFrame; a very large one only lets more false-positive probes reach the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrow_udf,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from reviewmill.llm.buffers import (
    to_byte_buffer,
    byte_lengths,
    byte_masks,
    uint64_windows,
    extract_byte_ranges,
    slice_by_budget,
    mix_hash64,
)
from reviewmill.llm.documents import (
    KEY,
    broadcast_if_small,
    join_document_results,
    key_columns,
    text_or_empty,
    unique_column_name,
)
from reviewmill.operators.arrow import as_numbers, build_list_column, get_start_offsets
from reviewmill.workspace import materialize

_SPACE = ord(" ")
# Lowercase ASCII letters, keep digits and non-ASCII bytes, and map everything else to a space.
_FOLDED = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_BYTES_AT_ONCE = 1 << 18
_MAX_FILTER_CELLS = 1 << 22
_FILTER_SHIFTS = (40, 46, 52, 58)


class _TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, with each word's byte range, text index and position."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    positions: np.ndarray
    counts: np.ndarray


def _tokenize(texts: pa.Array) -> Iterator[_TokenizedTexts]:
    for chunk in slice_by_budget(byte_lengths(texts), _BYTES_AT_ONCE):
        data, lengths = to_byte_buffer(texts[chunk])
        delimited = np.insert(data, np.cumsum(lengths), _SPACE)
        data = np.frombuffer(delimited.tobytes().translate(_FOLDED), np.uint8)
        starts, ends = (
            np.flatnonzero(np.diff(data != _SPACE, prepend=False)).reshape(-1, 2).T
        )
        counts = np.diff(np.searchsorted(starts, np.cumsum(lengths + 1)), prepend=0)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        positions = np.arange(len(starts)) - get_start_offsets(counts)[text_indices]
        yield _TokenizedTexts(data, starts, ends, text_indices, positions, counts)


def _hash_shingles(
    words: _TokenizedTexts, widths: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the starting word indices and hashes of all shingles of each width.

    A word is hashed by its length and its first and last eight bytes.
    """
    lengths = words.ends - words.starts
    byte_windows = uint64_windows(words.data)
    masks = byte_masks(lengths)
    heads = byte_windows[words.starts]
    tails = byte_windows[np.maximum(words.starts, words.ends - 8)]
    word_hashes = mix_hash64(heads & masks) + (tails & masks) * lengths.view(np.uint64)
    remaining = words.counts[words.owners] - words.positions
    for width in widths:
        hashes = mix_hash64(word_hashes)
        for offset in range(1, width):
            hashes = mix_hash64(hashes[:-1] + word_hashes[offset:])
        starts = np.flatnonzero(remaining >= width)
        yield starts, hashes[starts].view(np.int64)


def _extract_passages(
    words: _TokenizedTexts, first_indices: np.ndarray, last_indices: np.ndarray
) -> pa.Array:
    starts = words.starts[first_indices]
    return extract_byte_ranges(words.data, starts, words.ends[last_indices] - starts)


def _build_benchmark_windows(
    benchmark: DataFrame, window_size: int, shingle_size: int
) -> DataFrame:
    """Return each item's distinct windows as ``item_id``, ``words`` and hashed ``shingles``."""

    def shingle_chunk(words: _TokenizedTexts) -> pa.Array:
        widths = range(1, shingle_size + 1)
        effective_widths = np.minimum(words.counts, shingle_size)[words.owners]
        hashes = np.zeros(len(words.starts), np.int64)
        for width, (starts, width_hashes) in zip(widths, _hash_shingles(words, widths)):
            hashes[starts] = np.where(
                effective_widths[starts] == width, width_hashes, 0
            )
        word_indices = np.arange(len(words.starts))
        list_columns = [
            build_list_column(values, words.owners, len(words.counts))
            for values in (_extract_passages(words, word_indices, word_indices), hashes)
        ]
        return pa.StructArray.from_arrays(list_columns, ["words", "shingles"])

    @arrow_udf("words array<binary>, shingles array<long>")
    def shingle_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([shingle_chunk(words) for words in _tokenize(texts)])

    items = benchmark.select(
        "item_id", shingle_texts(text_or_empty().cast("binary")).alias("item")
    )
    num_words = size("item.words")
    length = least(num_words, lit(window_size))
    num_shingles = greatest(length - shingle_size + 1, lit(1))
    windows = transform(
        when(num_words > 0, sequence(lit(1), num_words - length + 1)),
        lambda start: struct(
            F.slice("item.words", start, length).cast("array<string>").alias("words"),
            F.slice("item.shingles", start, num_shingles).alias("shingles"),
        ),
    )
    return items.select("item_id", inline(windows)).distinct()


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of at most 32 MiB; each ``shingle`` sets four bits of one block."""
    num_blocks = min(_MAX_FILTER_CELLS, 2 << shingles.count().bit_length())
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {s}) & 63))" for s in _FILTER_SHIFTS
    )
    block_index = col("shingle").bitwiseAND(num_blocks - 1)
    block_masks = shingles.groupBy(block_index).agg(bit_or(expr(mask_sql))).toArrow()
    blocks = np.zeros(num_blocks, np.int64)
    blocks[as_numbers(block_masks[0])] = as_numbers(block_masks[1])
    return shingles.sparkSession.sparkContext.broadcast(blocks)


def _probe_bloom_filter(
    words: _TokenizedTexts, widths: Sequence[int], blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return starting word indices and hashes of shingles that pass the filter, in text order."""
    starts, hashes = map(np.concatenate, zip(*_hash_shingles(words, widths)))
    for shift in _FILTER_SHIFTS:
        hits = np.flatnonzero(
            blocks[hashes & (len(blocks) - 1)] >> (hashes >> shift & 63) & 1
        )
        starts, hashes = starts[hits], hashes[hits]
    order = np.argsort(starts)
    return starts[order], hashes[order]


def _count_corpus_shingles(
    documents: DataFrame, widths: Sequence[int], bloom_filter: Broadcast
) -> DataFrame:
    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [
                _probe_bloom_filter(words, widths, bloom_filter.value)[1]
                for words in _tokenize(batch[0])
            ]
            hash_counts = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.record_batch(list(hash_counts), ["shingle", "uses"])

    texts = documents.select(text_or_empty().cast("binary").alias("text"))
    partial_counts = texts.mapInArrow(count_shingles, "shingle long, uses long")
    return partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))


def _build_prefix_index(
    members: DataFrame, shingle_counts: DataFrame, containment: float
) -> DataFrame:
    """Index each window by its prefix: the rarest shingles, one of which any match must contain."""
    entry = struct(coalesce("uses", lit(0)).alias("uses"), "shingle", "offset")
    windows = members.join(shingle_counts, "shingle", "left").groupBy(
        "item_id", "words"
    )
    ranked = windows.agg(sort_array(collect_list(entry)).alias("by_rarity"))
    num_shingles = size("by_rarity")
    min_overlap = greatest(
        ceil(F.round(num_shingles * containment, 9)).cast("int"), lit(1)
    )
    prefix = inline(F.slice("by_rarity", 1, num_shingles - min_overlap + 1))
    return ranked.select(
        "item_id", "words", min_overlap.alias("needed"), prefix
    ).filter("uses > 0")


def _build_probes(
    window_size: int, widths: Sequence[int], bloom_filter: Broadcast
) -> Column:
    """Return a struct of ``n_words`` and ``probes``: candidate prefix shingles with context.

    The context covers every word that could fall in a window containing the shingle.
    """

    def probe_chunk(words: _TokenizedTexts) -> pa.Array:
        starts, hashes = _probe_bloom_filter(words, widths, bloom_filter.value)
        text_indices = words.owners[starts]
        positions = words.positions[starts]
        lookback = np.minimum(positions, window_size - 1)
        lookahead = np.minimum(words.counts[text_indices] - positions, window_size)
        fields = [
            hashes,
            positions,
            lookback,
            _extract_passages(words, starts - lookback, starts + lookahead - 1),
        ]
        probes = pa.StructArray.from_arrays(
            fields, ["shingle", "position", "before", "context"]
        )
        probe_lists = build_list_column(probes, text_indices, len(words.counts))
        return pa.StructArray.from_arrays(
            [words.counts, probe_lists], ["n_words", "probes"]
        )

    probe_schema = (
        "struct<shingle: long, position: long, before: long, context: binary>"
    )

    @arrow_udf(f"n_words long, probes array<{probe_schema}>")
    def extract_probes(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([probe_chunk(words) for words in _tokenize(texts)])

    return extract_probes(text_or_empty().cast("binary"))


def _find_occurrences(
    probes: DataFrame, prefix_index: DataFrame, shingle_size: int
) -> DataFrame:
    """Join probes to the index and return each verified match's ``item_id`` and word ``span``."""
    length = size("words")
    start = col("position") - col("offset")
    in_bounds = (length <= col("n_words")) & start.between(0, col("n_words") - length)
    candidates = probes.join(broadcast_if_small(prefix_index), "shingle").filter(
        in_bounds
    )

    slice_start = greatest(col("before") - col("offset"), lit(0)).cast("int") + 1
    candidate_words = F.slice(
        split(col("context").cast("string"), " +"), slice_start, length
    )
    match_flags = zip_with(
        candidate_words, "words", lambda a, b: when(a == b, "=").otherwise("x")
    )
    shingle_pattern = concat(lit("(?=={"), least(length, lit(shingle_size)), lit("})"))
    overlap = regexp_count(array_join(match_flags, ""), shingle_pattern)
    span = struct(start.alias("start"), (start + length).alias("end"))
    verified = candidates.filter(overlap >= col("needed"))
    return verified.select(*KEY, "item_id", span.alias("span"))


def _find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    shingle_size: int,
    containment: float,
) -> DataFrame:
    if not (1 <= shingle_size <= window_size and 0 < containment <= 1):
        raise ValueError(
            "A shingle must fit into a window, and containment lie in (0, 1]."
        )
    windows = materialize(
        _build_benchmark_windows(benchmark, window_size, shingle_size)
    )
    width = least(size("words"), lit(shingle_size))
    widths = windows.agg(collect_set(width)).first()[0] or [shingle_size]
    window_shingles = windows.select(
        "item_id", "words", posexplode("shingles").alias("offset", "shingle")
    )
    shingle_counts = _count_corpus_shingles(
        documents, widths, _build_bloom_filter(window_shingles)
    )
    prefix_index = materialize(
        _build_prefix_index(window_shingles, shingle_counts, containment)
    )

    probe_struct = _build_probes(
        window_size, widths, _build_bloom_filter(prefix_index)
    ).alias("read")
    scanned = documents.select("doc_id", *key_columns(), probe_struct).select(
        "doc_id", *KEY, "read.*"
    )
    scanned = materialize(scanned)
    probes = scanned.select(*KEY, "n_words", inline("probes"))
    matches = _find_occurrences(probes, prefix_index, shingle_size).groupBy(*KEY)
    matches = matches.agg(
        collect_set("span").alias("spans"), collect_set("item_id").alias("items")
    )
    sorted_arrays = {
        name: sort_array(coalesce(name, array())) for name in ("spans", "items")
    }
    return scanned.drop("probes").join(matches, KEY, "left").withColumns(sorted_arrays)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    shingle_size: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``benchmark`` matches for each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_size`` consecutive
    words of an item, or all words of a shorter item. It matches a span of the same length that has
    at least the fraction ``containment`` of its shingles at the same offsets; the default requires
    an exact match. ASCII case and punctuation are ignored.

    ``spans`` lists the word positions [start, end) of the matches, ``n_hit`` counts the words they
    cover, and ``items`` lists the distinct matched item ids. Null texts are treated as empty on
    both sides. An item with a null id still matches but is omitted from ``items``. Duplicate
    documents each produce a row, duplicate items count once, and an empty benchmark matches
    nothing. Texts are never truncated, empty input returns no rows, and other columns are ignored.
    """
    overlaps = _find_overlaps(
        documents, benchmark, window_size, shingle_size, containment
    )
    positions = transform(
        "spans", lambda span: sequence(span["start"], span["end"] - 1)
    )
    n_hit = size(array_distinct(flatten(positions))).cast("long")
    return overlaps.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans", "items")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 10,
    shingle_size: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving the input schema."""
    overlaps = _find_overlaps(
        documents, benchmark, window_size, shingle_size, containment
    )
    contaminated_keys = broadcast_if_small(
        materialize(overlaps.filter(size("spans") > 0).select(*KEY))
    )
    return join_document_results(
        documents, contaminated_keys, unique_column_name(documents, "leak"), "left_anti"
    )
