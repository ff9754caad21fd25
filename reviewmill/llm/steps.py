"""Materialize intermediate results so the next step of a long job reads from shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewmill.workspace import materialize, eager_shuffle_cleanup


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark clean up its upstream shuffle files.

    Those files are never read again. If left to garbage collection, shuffle files from all steps
    would accumulate on executor disks, and several of the shuffles are as large as the corpus.
    """
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df)
