"""Deduplicate passages using sliding spans of sentences.

Spans are generated forward and backward from every sentence and grouped by a 128-bit hash. An
aggregation with a map-side combine finds the first occurrence of each. First occurrences are joined
back to the documents, and every other span is a duplicate. This avoids skew on common passages.

A long passage that starts or ends mid-sentence may not contain a full span. Word windows are hashed
at only those positions and then processed in the same way as spans.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest

from reviewmill.llm.buffers import byte_lengths, slice_by_budget
from reviewmill.llm.documents import (
    KEY,
    KEY_SCHEMA,
    join_document_results,
    key_columns,
    unique_column_name,
    with_struct_fields,
)
from reviewmill.llm.ranges import merge_ranges
from reviewmill.llm.steps import store
from reviewmill.operators.arrow import spans

# A sentence ends at a newline, CJK terminal punctuation, or terminal punctuation before whitespace.
_SENTENCE_END = re.compile(
    r"""([.!?…؟।。！？\n](?:(?<=[。！？\n])\s*|["'”’»)\]]*\s+|["'”’»)\]]*\Z))"""
)
_WORD = re.compile(r"\S+")
_CHUNK_BYTES = 1 << 22
_RANGE_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_RESULT_TYPE = pa.struct(
    [
        ("text", pa.string()),
        ("n_sentences", pa.int64()),
        ("n_removed_sentences", pa.int64()),
        ("removed_spans", pa.list_(_RANGE_TYPE)),
    ]
)


@dataclass(frozen=True)
class SpanSize:
    """Length thresholds for treating a run of sentences as a duplicate.

    A run must meet both ``sentences`` and ``min_words``, since short sentences repeat by chance.
    A run of ``enough_words`` always qualifies, which catches passages of one or two long sentences.
    Any ``window_words`` consecutive words also qualify, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 12
    enough_words: int = 25
    window_words: int = 50

    def spans(self, sentences: list[list[str]]) -> list[tuple[int, int]]:
        """Return the shortest qualifying runs [start, end) that start or end at each sentence.

        Together they cover every sentence of any longer run, so no other run needs to be hashed.
        """
        word_counts = [len(sentence) for sentence in sentences]
        n = len(sentences)
        backward = (
            (n - end, n - start) for start, end in self._forward(word_counts[::-1])
        )
        return sorted({*self._forward(word_counts), *backward})

    def windows(self, sentences: list[list[str]]) -> list[tuple[int, int]]:
        """Return each run [start, end) of ``window_words`` words with no span strictly inside it.

        This depends only on the run's own text, so either all of its occurrences are listed or none.
        """
        word_counts = [len(sentence) for sentence in sentences]
        cum_words, ends, starts = (
            [0, *accumulate(word_counts)],
            dict(self._forward(word_counts)),
            [],
        )
        for i in range(len(word_counts)):
            last_start = (
                cum_words[ends.get(i + 1, len(word_counts))] - self.window_words
            )
            starts += range(cum_words[i], min(cum_words[i + 1], last_start + 1))
        return [(start, start + self.window_words) for start in starts]

    def _forward(self, word_counts: list[int]) -> Iterable[tuple[int, int]]:
        cum_words = np.cumsum([0, *word_counts])
        min_ends = np.searchsorted(cum_words, cum_words[:-1] + self.min_words)
        max_ends = np.searchsorted(cum_words, cum_words[:-1] + self.enough_words)
        ends = np.minimum(
            np.maximum(np.arange(len(word_counts)) + self.sentences, min_ends), max_ends
        )
        return enumerate(ends[ends <= len(word_counts)].tolist())


def _split_sentences(text: str) -> tuple[list[list[str]], list[int]]:
    """Return each sentence's words, and the sentence start offsets followed by the text length."""
    parts = _SENTENCE_END.split(text)
    sentences = []
    offsets = []
    offset = 0
    for body, terminator in zip(parts[::2], [*parts[1::2], ""]):
        if words := body.split():
            sentences.append(words)
            offsets.append(offset)
        offset += len(body) + len(terminator)
    return sentences, [*offsets, offset]


def _span_hashes(text: str, size: SpanSize) -> list[bytes]:
    sentences, _ = _split_sentences(text)
    normalized = [" ".join(words).lower().encode() for words in sentences]
    return [
        xxh3_128_digest(b"\n".join(normalized[start:end]))
        for start, end in size.spans(sentences)
    ]


def _window_hashes(text: str, size: SpanSize) -> list[bytes]:
    sentences, _ = _split_sentences(text)
    words = " ".join(map(" ".join, sentences)).lower().encode().split(b" ")
    return [
        xxh3_128_digest(b" ".join(words[start:end]))
        for start, end in size.windows(sentences)
    ]


def _hash_runs(
    batches: Iterable[pa.RecordBatch], hashes_of: Callable[[str], list[bytes]]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_budget(byte_lengths(batch["text"]), _CHUNK_BYTES):
            hashes = [hashes_of(text) for text in batch["text"][row_slice].to_pylist()]
            counts = np.array([len(doc_hashes) for doc_hashes in hashes])
            high, low = (
                np.frombuffer(b"".join(map(b"".join, hashes)), np.int64)
                .reshape(-1, 2)
                .T
            )
            keys = (
                batch[row_slice]
                .select(KEY)
                .take(np.repeat(np.arange(len(counts)), counts))
            )
            columns = [*keys.columns, spans(np.zeros_like(counts), counts), high, low]
            yield pa.record_batch(columns, [*KEY, "number", "high", "low"])


def _find_first_occurrences(
    texts: DataFrame, hashes_of: Callable[[str], list[bytes]]
) -> DataFrame:
    """Return, per document, the index ``ranges`` of the runs that first occur in it."""
    schema = f"{KEY_SCHEMA}, number long, high long, low long"
    hashed = texts.mapInArrow(partial(_hash_runs, hashes_of=hashes_of), schema)
    first_runs = hashed.groupBy("high", "low").agg(
        F.min(struct(*KEY, "number")).alias("first")
    )
    range_columns = {"start": col("number"), "end": col("number") + 1}
    return store(
        merge_ranges(first_runs.select("first.*").withColumns(range_columns), KEY)
    )


def _get_duplicate_runs(
    runs: list[tuple[int, int]], first_ranges: list[dict] | None
) -> list[tuple[int, int]]:
    first_indices = {
        i
        for bounds in first_ranges or []
        for i in range(bounds["start"], bounds["end"])
    }
    return [run for i, run in enumerate(runs) if i not in first_indices]


def _word_offsets(
    text: str, offsets: list[int], cum_words: list[int], word_indices: list[int]
) -> list[int]:
    """Map word indices to text offsets, given each sentence's offset and first word index."""
    result = []
    for i, indices in groupby(
        word_indices, lambda index: bisect_right(cum_words, index) - 1
    ):
        starts = [word.start() for word in _WORD.finditer(text, *offsets[i : i + 2])]
        result += [
            starts[n - cum_words[i]] if n > cum_words[i] else offsets[i]
            for n in indices
        ]
    return result


def _remove_duplicate_runs(
    text: str | None,
    first_spans: list | None,
    first_windows: list | None,
    size: SpanSize,
) -> tuple:
    sentences, offsets = _split_sentences(text or "")
    cum_words = [0, *accumulate(map(len, sentences))]
    runs = [(cum_words[start], cum_words[end]) for start, end in size.spans(sentences)]
    duplicates = _get_duplicate_runs(runs, first_spans) + _get_duplicate_runs(
        size.windows(sentences), first_windows
    )
    if not duplicates:
        return text, len(sentences), 0, []
    is_duplicate = np.zeros(cum_words[-1] + 1, bool)
    for start, end in duplicates:
        is_duplicate[start:end] = True
    transitions = np.flatnonzero(np.diff(is_duplicate, prepend=False)).tolist()
    boundaries = _word_offsets(text, offsets, cum_words, transitions)
    has_duplicate = np.logical_or.reduceat(is_duplicate, cum_words[:-1])
    retained_ranges = zip([0, *boundaries[1::2]], [*boundaries[::2], len(text)])
    removed_ranges = list(zip(boundaries[::2], boundaries[1::2]))
    return (
        "".join(text[a:b] for a, b in retained_ranges),
        len(sentences),
        int(has_duplicate.sum()),
        removed_ranges,
    )


def remove_repeated_passages(
    documents: DataFrame, size: SpanSize = SpanSize()
) -> DataFrame:
    """Remove duplicate sentence spans and word windows from ``text``, keeping the first occurrence.

    Occurrences are ordered by document id, then by position. Sentences are compared ignoring case,
    spacing and terminal punctuation, and are removed along with their trailing whitespace.
    Adds ``n_sentences``, ``n_removed_sentences`` and ``removed_spans`` (code point ranges
    [start, end) of the input). A sentence partially removed by a window counts as removed.

    Text that is null, empty or shorter than a span is unchanged, and fully duplicated text becomes
    empty. Rows with the same id and text are treated as one document and get the same result.
    Text is never truncated, empty input returns no rows, and other columns pass through unless an
    output column has the same name.
    """
    text = make_valid_utf8("text")
    texts = documents.where(col("text").isNotNull()).select(
        *key_columns(), text.alias("text")
    )
    # Run sequentially so that the two shuffles are never on disk at the same time.
    span_ranges = _find_first_occurrences(texts, partial(_span_hashes, size=size)).toDF(
        *KEY, "spans"
    )
    window_ranges = _find_first_occurrences(
        texts, partial(_window_hashes, size=size)
    ).toDF(*KEY, "windows")
    first_occurrences = store(span_ranges.join(window_ranges, KEY, "full"))

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def deduplicate(
        texts: pa.Array, first_spans: pa.Array, first_windows: pa.Array
    ) -> pa.Array:
        rows = zip(texts, first_spans, first_windows)
        results = (
            _remove_duplicate_runs(*(value.as_py() for value in row), size)
            for row in rows
        )
        return pa.array(results, _RESULT_TYPE)

    ranges_col = unique_column_name(documents, "found")
    joined = join_document_results(
        documents, first_occurrences.hint("shuffle_hash"), ranges_col
    )
    results = deduplicate(text, col(ranges_col)["spans"], col(ranges_col)["windows"])
    return with_struct_fields(joined, results).drop(ranges_col)
