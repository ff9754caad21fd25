"""SimHash fingerprints and Hamming distance search without an all-pairs comparison.

A family of masks *covers* a radius if any two fingerprints within it agree on all bits of at least
one mask. Fingerprints are bucketed by their masked bits, once per mask. Those in an oversized
bucket differ only in the bits outside its mask, so the same family, built over these bits, splits
the bucket without losing a pair. This repeats until no bucket exceeds the size limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    sequence,
    size,
)

from reviewmill.llm.buffers import cut, slice_by_budget
from reviewmill.llm.documents import broadcast_if_small
from reviewmill.llm.steps import store
from reviewmill.operators.arrow import as_numbers, get_start_offsets

MaskFamily = Callable[[Sequence[int], int], list[int]]

BUCKET_LIMIT = 512

_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_COMPARISONS_PER_CHUNK = 1 << 22


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each consecutive group of ``counts`` hashes.

    One addition counts eight bit positions, each in its own byte, for up to 255 hashes.
    """
    group_indices, offsets, _ = cut(counts, 255)
    chunk_starts = get_start_offsets(counts)[group_indices] + offsets
    first_chunks = np.flatnonzero(offsets == 0)
    fingerprints = np.zeros(len(counts), np.uint64)
    non_empty = counts > 0
    for shift in np.arange(8, dtype=np.uint64):
        packed_counts = np.add.reduceat(
            (hashes >> shift) & _LOW_BIT_OF_EACH_BYTE, chunk_starts
        )
        bit_counts = np.add.reduceat(
            packed_counts.view(np.uint8).reshape(-1, 8), first_chunks, dtype=np.int64
        )
        fingerprints[non_empty] |= (
            2 * bit_counts > counts[non_empty, None]
        ).ravel().view(np.uint64) << shift
    return fingerprints.view(np.int64)


def covering_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Build the masks for covering locality-sensitive hashing (Pagh, 2016) over the given bits.

    Each bit is labelled with a non-zero binary vector of length ``radius`` + 1, and a vector's mask
    selects the bits whose label has an odd dot product with it. For any ``radius`` labels, some
    vector is orthogonal to all of them, so its mask excludes those bits. Masks select over half of
    the bits.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    labels = {bit: vectors[i % len(vectors)] for i, bit in enumerate(bits)}
    return [
        sum(
            1 << bit
            for bit, label in labels.items()
            if (label & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def pigeonhole_masks(bits: Sequence[int], radius: int) -> list[int]:
    """Partition the bits into ``radius`` + 1 blocks, so ``radius`` flips leave one unchanged."""
    return [
        sum(1 << bit for bit in bits[block :: radius + 1])
        for block in range(radius + 1)
    ]


def _refine_masks(mask: int, family: MaskFamily, radius: int) -> list[int]:
    return [
        mask | extra_bits
        for extra_bits in family(
            [bit for bit in range(64) if not mask >> bit & 1], radius
        )
    ]


def build_buckets(
    fingerprints: DataFrame, family: MaskFamily, radius: int, limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return buckets of 2 to ``limit`` ``members``; every pair within ``radius`` shares a bucket.

    ``fingerprints`` is a materialized DataFrame of distinct ``fingerprint`` values; each member is
    a struct with that field. Only the indices of masks with an oversized bucket are collected to
    the driver.
    """
    if not 0 <= radius < limit.bit_length():
        raise ValueError(
            "The radius must not be negative, and the limit at least 2 ** radius."
        )
    pending = fingerprints.select("fingerprint", lit(0).alias("table"))
    masks_to_refine, bucket_dfs, bucket_key = {0: 0}, [], ["table", "bits"]
    while masks_to_refine:
        refined_masks = [
            _refine_masks(mask, family, radius) for mask in masks_to_refine.values()
        ]
        masks, fanout = list(chain.from_iterable(refined_masks)), len(refined_masks[0])
        first_table_id = fanout * (
            array_position(lit(list(masks_to_refine)), col("table")) - 1
        ).cast("int")
        mask = lit(np.array(masks, np.uint64).view(np.int64))[col("table")]
        bucketed = pending.withColumn(
            "table", explode(sequence(first_table_id, first_table_id + fanout - 1))
        )
        bucketed = bucketed.withColumn("bits", col("fingerprint").bitwiseAND(mask))

        oversized = store(
            bucketed.groupBy(*bucket_key).count().filter(col("count") > limit)
        )
        table_ids = oversized.agg(collect_set("table")).first()[0]
        if masks_to_refine := {table_id: masks[table_id] for table_id in table_ids}:
            pending = store(
                bucketed.join(broadcast_if_small(oversized), bucket_key, "left_semi")
            )
            bucketed = bucketed.join(
                broadcast_if_small(oversized), bucket_key, "left_anti"
            )
        members = collect_list("fingerprint").alias("fingerprint")
        bucket_dfs.append(
            bucketed.groupBy(*bucket_key).agg(members).filter(size("fingerprint") > 1)
        )
    return reduce(DataFrame.union, bucket_dfs).select(
        arrays_zip("fingerprint").alias("members")
    )


def find_near_pairs(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[tuple[pa.ListArray, np.ndarray, np.ndarray]]:
    """Yield chunks of buckets with the flattened member indices of pairs within ``radius``."""
    for batch in batches:
        sizes = as_numbers(batch["members"].value_lengths()).astype(np.int64)
        for chunk in slice_by_budget(sizes**2 // 2, _COMPARISONS_PER_CHUNK):
            members = batch["members"][chunk]
            fingerprints = as_numbers(members.flatten().field("fingerprint")).view(
                np.uint64
            )
            num_following = (
                np.repeat(np.cumsum(sizes[chunk]), sizes[chunk])
                - np.arange(len(fingerprints))
                - 1
            )
            order = np.argsort(num_following)
            ordered = fingerprints[order]
            left_indices = []
            right_indices = []
            for lag, start in enumerate(np.cumsum(np.bincount(num_following)), 1):
                left = order[start:]
                within_radius = (
                    np.bitwise_count(ordered[start:] ^ fingerprints[lag:][left])
                    <= radius
                )
                left_indices.append(left[within_radius])
                right_indices.append(left_indices[-1] + lag)
            yield members, np.concatenate(left_indices), np.concatenate(right_indices)
