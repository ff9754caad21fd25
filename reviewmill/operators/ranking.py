"""Top-N selection, deduplication and row numbering without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from reviewmill.workspace import materialize

# monotonically_increasing_id() stores the row position in these low bits, the partition id above.
_POSITION_BITS = 33


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit within each task before the shuffle, so each
    task emits at most ``n`` rows per group regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def get_ranking_columns(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[str]:
    """Return ``order_by`` followed by the other non-key columns, in schema order, as tie-breakers.

    Only identical rows can tie, so the ranking never depends on input order.
    """
    return [*order_by, *(name for name in df.columns if name not in (*keys, *order_by))]


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest row by ``get_ranking_columns`` (nulls lowest)."""
    sort_exprs = [
        desc_nulls_last(name) for name in get_ranking_columns(df, keys, order_by)
    ]
    return get_top_n_per_group(df, keys, sort_exprs, 1, "_recency").drop("_recency")


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers following ``order_by``, which must define a total order.

    Rows are sorted into range partitions, and each partition offsets its row positions by the
    sizes of the preceding partitions. Only one count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = lit(list(accumulate(preceding_sizes, initial=start)))
    position = col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    return sorted_df.withColumn(output_col, offsets[partition_id] + position)
