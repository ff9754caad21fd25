"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing.

Grouping reads each text once and never shuffles it. Documents are deduplicated by fingerprint
before the search, and each bucket emits one edge per member rather than one per pair, so the cost
of a large duplicate cluster is linear in its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, struct
from xxhash import xxh64_intdigest

from reviewmill.llm.buffers import byte_lengths, slice_by_budget
from reviewmill.llm.components import EDGE_SCHEMA, to_star_edges, with_roots
from reviewmill.llm.documents import key_columns, text_or_empty, unique_column_name
from reviewmill.llm.hamming import (
    BUCKET_LIMIT,
    build_buckets,
    covering_masks,
    majority_bits,
    find_near_pairs,
)
from reviewmill.llm.steps import store
from reviewmill.operators.arrow import as_numbers
from reviewmill.operators.joins import join_lookup
from reviewmill.operators.ranking import get_top_n_per_group

_HASH_SEED = 42
_CHUNK_BYTES = 1 << 18


def _shingle_hashes(text: bytes, width: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(width, len(words)))))
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    return np.fromiter(hashes, np.uint64)


def _simhash(shingle_size: int) -> Column:
    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for chunk in slice_by_budget(byte_lengths(texts), _CHUNK_BYTES):
            hashes = [
                _shingle_hashes(text, shingle_size) for text in texts[chunk].to_pylist()
            ]
            counts = np.array([len(doc_hashes) for doc_hashes in hashes])
            fingerprints[chunk] = majority_bits(np.concatenate(hashes), counts)
        return pa.array(fingerprints)

    return compute_fingerprints(text_or_empty().cast("binary"))


def _build_similarity_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for members, left, right in find_near_pairs(batches, radius):
        yield to_star_edges(
            as_numbers(members.flatten().field("fingerprint")), left, right
        )


def _with_representatives(
    documents: DataFrame, shingle_size: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and cluster representative (``leader``)."""
    document_key = struct(*key_columns(), "doc_id").alias("document")
    fingerprinted = store(
        documents.select(document_key, _simhash(shingle_size).alias("fingerprint"))
    )
    distinct = store(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("document").alias("leader"), count("*").alias("n")
        )
    )
    buckets = build_buckets(distinct, covering_masks, max_distance, bucket_limit)
    edges = buckets.mapInArrow(
        partial(_build_similarity_edges, radius=max_distance), EDGE_SCHEMA
    )

    clustered = store(with_roots(distinct, edges, "fingerprint"))
    components = clustered.groupBy("root").agg(
        F.min("leader").alias("leader"), F.sum("n").alias("size")
    )
    components = store(components.filter(col("size") > 1))
    duplicates = join_lookup(
        clustered.drop("leader"), components, "root", "size"
    ).filter(col("size") > 1)
    assignments = join_lookup(
        fingerprinted, store(duplicates.drop("root", "size")), "fingerprint", "n"
    )
    return assignments.select(
        "document", "fingerprint", coalesce("leader", "document").alias("leader")
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's ``doc_id``, signed integer ``fingerprint`` and ``component_id``.

    Texts are split into words on ASCII whitespace, and only A to Z are lowercased. A fingerprint
    bit is set if it is set in over half of the XXH64 hashes of the text's shingles, including
    repeats. A text shorter than ``shingle_size`` words forms a single shingle. A null or blank text
    has fingerprint 0 and is matched like any other.

    Fingerprints match within a Hamming distance of ``max_distance``. ``component_id`` is the
    smallest id in the connected component, or null if all its ids are null. Duplicate rows are
    preserved. ``bucket_limit`` bounds how much a task compares at once and never affects the
    result. Texts are never truncated, empty input returns no rows, and other columns are ignored.
    """
    assignments = _with_representatives(
        documents, shingle_size, max_distance, bucket_limit
    )
    return assignments.select(
        "document.doc_id",
        "fingerprint",
        assignments.leader.doc_id.alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 2,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster found by ``near_duplicate_groups``.

    Ties between rows with the same id are broken by row content.
    """
    assignments = _with_representatives(
        documents, shingle_size, max_distance, bucket_limit
    )
    join_key = unique_column_name(documents, "document")
    rank_col = unique_column_name(documents, "rank")
    representatives = assignments.filter(col("document") == col("leader")).select(
        col("leader").alias(join_key)
    )
    keyed = documents.withColumn(join_key, struct(*key_columns(), "doc_id"))
    tiebreaker = struct("*").dropFields("text").cast("string")
    deduplicated = get_top_n_per_group(keyed, [join_key], [tiebreaker], 1, rank_col)
    return deduplicated.join(representatives, join_key, "left_semi").drop(
        join_key, rank_col
    )
