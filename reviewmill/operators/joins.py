"""Skew-aware joins against lookup tables that grow with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from reviewmill.sources.folders import is_within_size_limit
from reviewmill.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.reviewmill.lookup.broadcastBytes"
HOT_KEYS_SETTING = "spark.reviewmill.lookup.hotKeys"

_BROADCAST_BYTES = 16 << 20
_HOT_KEYS = 100_000


def can_broadcast(df: DataFrame, as_arrays: bool = False) -> bool:
    """Return whether the input files of ``df`` fit within the broadcast size limit.

    ``df`` must not have more rows than its input files. With ``as_arrays`` the limit is four times
    higher, because plain arrays use a fraction of the memory of a hash table.
    """
    max_bytes = df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_BROADCAST_BYTES))
    return is_within_size_limit(df, int(max_bytes) * (4 if as_arrays else 1))


def get_hot_key_limit(spark: SparkSession) -> int:
    """Return the maximum number of keys to broadcast when the full table is too large."""
    return int(spark.conf.get(HOT_KEYS_SETTING, str(_HOT_KEYS)))


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, frequency_col: str | None = None
) -> DataFrame:
    """Left-join ``df`` to a materialized ``lookup`` table with at most one row per ``key``.

    A lookup table with small input files is broadcast in full. Otherwise, only the entries for a
    bounded number of hot keys are broadcast. Rows with a hot or null join key avoid the shuffle,
    and the remaining keys are too infrequent to cause skew. In that case ``df`` is read twice, so
    it must be deterministic.

    ``frequency_col`` names a column of ``lookup`` that holds each key's frequency. If omitted,
    frequencies are estimated by sampling only the join key column. The choice of hot keys never
    affects the result.
    """
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), key, "left")

    if frequency_col is None:
        frequency_col = "count"
        key_counts = df.select(key).sample(0.01, seed=0).groupBy(key).count()
    else:
        key_counts = lookup
    hot_keys = materialize(_find_hot_keys(key_counts, frequency_col).select(key))
    hot_entries = lookup.join(broadcast(hot_keys), key, "left_semi")
    flagged = df.join(broadcast(hot_keys.withColumn("_hot", lit(True))), key, "left")
    is_hot_or_null = col("_hot").isNotNull() | col(key).isNull()
    broadcast_joined = flagged.filter(is_hot_or_null).join(
        broadcast(hot_entries), key, "left"
    )
    shuffle_joined = flagged.filter(~is_hot_or_null).join(lookup, key, "left")
    return broadcast_joined.unionByName(shuffle_joined).drop("_hot")


def _find_hot_keys(key_counts: DataFrame, frequency_col: str) -> DataFrame:
    """Return keys with a frequency above total / hot key limit; at most that many can qualify."""
    total_frequency = key_counts.agg(F.sum(frequency_col)).scalar()
    return key_counts.filter(
        col(frequency_col)
        > total_frequency / get_hot_key_limit(key_counts.sparkSession)
    )
