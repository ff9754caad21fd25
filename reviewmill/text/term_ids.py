"""Encode document terms as IDs using a vocabulary of any size."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    exists,
    isnull,
    octet_length,
    when,
)

from reviewmill.functions.arrays import collect_ordered
from reviewmill.operators.arrow import as_numbers, build_list_column
from reviewmill.operators.documents import explode_terms, regroup_terms
from reviewmill.operators.joins import can_broadcast, get_hot_key_limit, join_lookup

_MAX_HOT_TERM_LENGTH = 100


class TermIdEncoder:
    """Map each ``term`` to its ``term_id`` in a stored vocabulary ranked by descending frequency.

    A small vocabulary is broadcast in full, so encoding needs no shuffle. For a large vocabulary,
    only the most frequent terms are broadcast, and only documents containing other terms are
    exploded and joined to the full table. Exploding every document costs about three times as much
    and shuffles them all.
    """

    def __init__(self, vocabulary: DataFrame):
        spark = vocabulary.sparkSession
        self._table = hot_terms = vocabulary.select("term", "term_id")
        self._is_whole = can_broadcast(vocabulary)
        if not self._is_whole:
            is_short = octet_length("term") <= _MAX_HOT_TERM_LENGTH
            hot_terms = hot_terms.filter(
                is_short & (col("term_id") < get_hot_key_limit(spark))
            )
        terms, ids = (
            as_numbers(column).tolist() for column in hot_terms.toArrow().columns
        )
        self._common = spark.sparkContext.broadcast(dict(zip(terms, ids)))

    def translate(self, documents: DataFrame, key: str) -> DataFrame:
        """Replace ``terms`` with ``term_ids`` in the same order; drop out-of-vocabulary terms."""
        broadcast_ids = self._common
        is_fully_broadcast = self._is_whole

        @arrow_udf("array<int>")
        def lookup_ids(term_lists: pa.Array) -> pa.Array:
            terms = term_lists.flatten().dictionary_encode()
            distinct_ids = pa.array(
                map(broadcast_ids.value.get, as_numbers(terms.dictionary)), pa.int32()
            )
            ids = distinct_ids.take(terms.indices)
            row_indices = as_numbers(term_lists.value_parent_indices())
            mask = (
                as_numbers(ids.is_valid())
                if is_fully_broadcast
                else np.ones(len(ids), bool)
            )
            return build_list_column(
                ids.filter(mask), row_indices[mask], len(term_lists)
            )

        if is_fully_broadcast:
            return documents.withColumn("term_ids", lookup_ids("terms")).drop("terms")

        # Mark the UDF nondeterministic so Spark does not re-evaluate it in each of the two filters.
        partly_encoded = documents.withColumn(
            "term_ids", lookup_ids.asNondeterministic()("terms")
        )
        has_missing_ids = exists("term_ids", isnull)
        fully_encoded = partly_encoded.filter(~has_missing_ids).drop("terms")
        return fully_encoded.unionByName(
            self._fill_gaps(partly_encoded.filter(has_missing_ids), key)
        )

    def _fill_gaps(self, documents: DataFrame, key: str) -> DataFrame:
        zipped = documents.withColumn("terms", arrays_zip("terms", "term_ids")).drop(
            "term_ids"
        )
        resolved_id = col("term.term_ids")
        exploded = explode_terms(zipped, key).withColumns(
            {
                "common_id": resolved_id,
                "term": when(resolved_id.isNull(), col("term.terms")),
            }
        )
        ids = collect_ordered("position", coalesce("common_id", "term_id")).alias(
            "term_ids"
        )
        return regroup_terms(join_lookup(exploded, self._table, "term"), key, ids)
