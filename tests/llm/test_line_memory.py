"""Tests for per-task memory usage when building similarity edges between synthetic lines."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lpad, octet_length

from reviewmill.llm import lines


def test_building_similarity_edges_uses_one_working_copy_of_texts():
    rng, count = random.Random(0), 40_000
    texts = [rng.randbytes(rng.randrange(480, 520)).hex() for _ in range(count)]
    fingerprints = [rng.randbytes(lines.FINGERPRINT_BITS // 8) for _ in texts]
    texts[0], fingerprints[0] = f"{texts[-1]} é", fingerprints[-1]
    columns = {"line": np.arange(count), "text": texts, "fingerprint": fingerprints}
    columns |= dict.fromkeys(("bucket", "low", "high"), np.zeros(count, int))
    table = pa.table(columns | {"guest": np.arange(count) > 0})
    chunked_table = pa.Table.from_batches(table.to_batches(10_000))

    tracemalloc.start()
    try:
        edges = lines._build_similarity_edges(chunked_table, 0, 0.8)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * chunked_table["text"].nbytes
    assert edges.to_pylist() == [{"node": 0, "root": count - 1}]


def test_comparison_group_size_is_bounded_when_all_lines_have_equal_length(spark):
    text = lpad(col("id").cast("string"), 400, "a")
    fingerprint = lit(bytes(64))
    lines_df = (
        spark.range(100_000)
        .select("id", text, fingerprint)
        .toDF("line", "text", "fingerprint")
    )
    total_bytes = F.sum(octet_length("text") + octet_length("fingerprint")).alias(
        "held"
    )
    for batch_df in lines._bucket_lines_in_batches(lines_df, 0.8, lines.BUCKET_LIMIT):
        groups = batch_df.groupBy("band", "low", "high").agg(total_bytes).collect()
        assert max(group.held for group in groups) < 32 << 20
