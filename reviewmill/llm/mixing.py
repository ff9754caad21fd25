"""Source mixing: upsample and downsample documents to target weights using only Spark expressions.

Sizes are partially aggregated per source before the shuffle, and sampling rates are joined back to
the documents with a lookup that never shuffles a frequent source. Sources stay in a DataFrame
throughout, so the approach scales to one source per website.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reviewmill.llm.documents import unique_column_name, with_struct_fields
from reviewmill.operators.joins import join_lookup
from reviewmill.operators.ranking import with_global_row_number
from reviewmill.workspace import materialize


def source_sizes(documents: DataFrame, size: Column) -> DataFrame:
    """Return the ``documents`` count and total ``source_size`` per ``source``, including null."""
    total_size = coalesce(F.sum(size), lit(0))
    return documents.groupBy("source").agg(
        count("*").alias("documents"), total_size.alias("source_size")
    )


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each source a ``weight`` round-robin, in code point order with nulls last."""
    ranked = with_global_row_number(sources, [asc_nulls_last("source")], "weight")
    weight_idx = (col("weight") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_idx]
    )


def repetition_rates(
    sources: DataFrame, budget_ratio: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add each source's ``target`` size and the sampling ``rate`` needed to reach it.

    A budget of ``budget_ratio`` times the total size is allocated by ``weight``. Each target is
    capped at ``max_rate`` times the source's size, and the excess is redistributed until no source
    exceeds its cap. A source with zero size or no positive weight gets a target and rate of 0.
    """
    sources = materialize(sources.withColumn("weight", greatest("weight", lit(0.0))))
    weight = col("weight")
    size = col("source_size")
    max_target = size * float(max_rate)

    scale = 0.0
    while True:
        is_capped = weight * scale >= max_target
        remaining_budget = budget_ratio * F.sum(size) - max_rate * F.sum(
            when(is_capped, size).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale

    target = least(weight * scale, max_target)
    rate = coalesce(try_divide(target, size), lit(0.0))
    return sources.withColumns({"target": target, "rate": rate})


def _join_source_plans(
    documents: DataFrame, rates: DataFrame, plan: Column
) -> DataFrame:
    """Join ``plan``, a named expression over ``rates``, onto the documents by source."""
    join_key, count_col = (
        unique_column_name(documents, name) for name in ("origin", "usage")
    )
    null_safe_source = struct("source").alias(join_key)
    plans = rates.select(null_safe_source, plan, col("documents").alias(count_col))
    return join_lookup(
        documents.select("*", null_safe_source), plans, join_key, count_col
    ).drop(join_key, count_col)


def _should_add_extra_copy(rate: Column, seed: Column) -> Column:
    uniform_draw = shiftrightunsigned(xxhash64(seed, "doc_id"), 11) / 2.0**53
    return uniform_draw < rate - floor(rate)


def with_best_seeds(
    rates: DataFrame,
    documents: DataFrame,
    size: Column,
    seeds: Sequence[int] = range(32),
) -> DataFrame:
    """Add the first ``seed`` for which ``resample_sources`` comes closest to each source's target.

    A few long documents can dominate a small source, so a single draw can miss the target by half.
    All seeds are evaluated in one aggregation. Selecting the best seed biases the sample: the extra
    copy of a dominant document no longer has a probability of exactly the rate's fractional part.
    Sources with no documents are omitted.
    """
    doc_sizes = documents.select(
        "doc_id", "source", coalesce(size, lit(0)).alias("size")
    )
    with_plan = _join_source_plans(doc_sizes, rates, struct("*").alias("plan"))
    rate = col("plan.rate")
    shortfall = col("plan.target") - floor(rate) * col("plan.source_size")

    def evaluate_seed(seed: Column) -> Column:
        extra_size = F.sum(
            when(_should_add_extra_copy(rate, seed), col("size")).otherwise(0)
        )
        return struct(extra_size.alias("extra"), seed.alias("seed"))

    def compute_error(trial: Column) -> Column:
        return struct(
            F.abs(trial["extra"] - shortfall).alias("miss"), trial["seed"].alias("seed")
        )

    outcomes = array(*(evaluate_seed(lit(seed)) for seed in seeds)).alias("outcomes")
    best_seed = array_min(transform("outcomes", compute_error))["seed"].alias("seed")
    return materialize(
        with_plan.groupBy("plan").agg(outcomes).select("plan.*", best_seed)
    )


def resample_sources(
    documents: DataFrame,
    rates: DataFrame,
    seed: Column | int = 0,
    list_unused: bool = False,
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability rate - floor(rate).

    Adds the source's ``source_size``, ``target`` and ``rate``, and a 1-based ``copy`` number.
    With ``list_unused``, each unsampled document appears once with a null ``copy``.

    Sampling uses a hash of ``doc_id`` and ``seed`` (an integer or a column of ``rates``), so it is
    deterministic across reruns and task retries. Rows with the same id, including null, share one
    sampling decision and are not deduplicated. Documents whose source is missing from ``rates`` are
    not sampled. Null and empty texts are sampled like any other in their source. Empty input
    returns no rows, and other columns pass through unless an output column has the same name.
    """
    plan_col = unique_column_name(documents, "plan")
    fields = struct("source_size", "target", "rate", lit(seed).alias("seed"))
    joined = _join_source_plans(documents, rates, fields.alias(plan_col))
    plan = col(plan_col)
    with_plan = with_struct_fields(joined, plan.dropFields("seed"))

    num_copies = floor("rate") + _should_add_extra_copy(col("rate"), plan["seed"]).cast(
        "long"
    )
    copy_numbers = when(num_copies > 0, sequence(lit(1), num_copies.cast("int")))
    explode_fn = explode_outer if list_unused else explode
    return with_plan.withColumn("copy", explode_fn(copy_numbers)).drop(plan_col)
