"""Build vocabularies from ``terms`` arrays, keeping them as DataFrames regardless of size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    posexplode,
    size,
)

from reviewmill.operators.joins import join_lookup
from reviewmill.operators.ranking import with_global_row_number

_TERMS_PER_TASK = 500_000


def compute_term_statistics(documents: DataFrame) -> DataFrame:
    """Return total ``occurrences`` and document frequency (``doc_freq``) for each ``term``.

    Each array is concatenated with its distinct terms, so both counts are computed in a single
    pass that shuffles only partial aggregates.
    """
    exploded = documents.select(size("terms").alias("length"), "terms").select(
        "length",
        posexplode(concat("terms", array_distinct("terms"))).alias("at", "term"),
    )
    is_occurrence = col("at") < col("length")
    return exploded.groupBy("term").agg(
        count_if(is_occurrence).alias("occurrences"),
        count_if(~is_occurrence).alias("doc_freq"),
    )


def rank_terms(statistics: DataFrame, count_column: str, start: int = 0) -> DataFrame:
    """Assign ``term_id`` in descending order of ``count_column``, breaking ties by term."""
    ranked = with_global_row_number(
        statistics, [desc(count_column), "term"], "term_id", start
    )
    return ranked.withColumn("term_id", col("term_id").cast("int"))


def build_pruned_vocabulary(
    documents: DataFrame,
    min_documents: int = 15,
    max_share: float = 0.5,
    keep: int = 100_000,
) -> DataFrame:
    """Return the top ``keep`` terms by document frequency, excluding rare and very common terms.

    ``documents`` is scanned twice.
    """
    in_frequency_range = col("doc_freq").between(
        min_documents, max_share * documents.count()
    )
    ranked = rank_terms(
        compute_term_statistics(documents).filter(in_frequency_range), "doc_freq"
    )
    return ranked.filter(col("term_id") < keep).select(
        "term", "term_id", "doc_freq", "occurrences"
    )


def term_counts(documents: DataFrame, key: str, vocabulary: DataFrame) -> DataFrame:
    """Return ``term_count`` and the vocabulary columns per document and in-vocabulary term.

    Documents are repartitioned by ``key`` before exploding, so individual terms are not shuffled
    and downstream per-document steps can reuse the partitioning. Bounding the number of terms per
    partition takes an extra scan of ``documents``.
    """
    total_terms = documents.agg(F.sum(size("terms"))).first()[0] or 0
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_terms / _TERMS_PER_TASK))
    terms = (
        documents.select(key, "terms")
        .repartition(num_partitions, key)
        .select(key, explode("terms"))
    )
    counts = terms.groupBy(key, col("col").alias("term")).agg(
        count("*").alias("term_count")
    )
    return join_lookup(counts, vocabulary, "term", "doc_freq").filter(
        col("doc_freq").isNotNull()
    )
