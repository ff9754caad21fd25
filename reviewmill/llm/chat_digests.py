"""Checksums for auditing a training set, computed by parsing the formatted conversations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    length,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from reviewmill.llm.chat import extract_loss_text, parse_turns

_COUNTS = ("n_turns", "loss_chars", "formatted_chars")
_DIGESTS = ("turns_sha256", "loss_sha256")


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute one checksum row per conversation using only the ``format_conversations`` output.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, with a newline after each
    value. ``loss_sha256`` hashes the ``loss_chars`` unescaped code points in the loss mask.
    Segments of a long conversation are hashed incrementally and never concatenated in memory.
    """
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns(col("text")),
            "learnt": extract_loss_text(col("text"), col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: format_string("%s\n%s\n", turn.role, turn.text)
    )
    segments_df = parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").cast("binary").alias("turns_sha256"),
        length("learnt").cast("long").alias("loss_chars"),
        col("learnt").cast("binary").alias("loss_sha256"),
        length("text").cast("long").alias("formatted_chars"),
        "segment",
        "n_segments",
    )
    unsplit_df = segments_df.where("n_segments = 1").drop("segment", "n_segments")
    unsplit_df = unsplit_df.withColumns({name: sha2(name, 256) for name in _DIGESTS})
    schema = to_arrow_schema(unsplit_df.schema)

    def aggregate_segments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, segments in groupby(rows, itemgetter("conv_id")):
            counts, hashers = dict.fromkeys(_COUNTS, 0), {
                name: sha256() for name in _DIGESTS
            }
            for segment in segments:
                counts = {name: total + segment[name] for name, total in counts.items()}
                for name, hasher in hashers.items():
                    hasher.update(segment[name])
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **counts, **digests}], schema
            )

    split_df = segments_df.where("n_segments > 1").repartition("conv_id")
    sorted_df = split_df.sortWithinPartitions("conv_id", "segment")
    return unsplit_df.union(sorted_df.mapInArrow(aggregate_segments, unsplit_df.schema))
