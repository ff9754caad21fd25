"""Shared scratch space for intermediate results and helpers for running steps concurrently."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewmill.sources.folders import resolve_hadoop_path
from reviewmill.sources.formats import PARQUET, FileFormat

Item = TypeVar("Item")
Result = TypeVar("Result")

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reviewmill-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's shared scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/reviewmill-{app_id}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch path for a trial run."""
    return (
        str(output_dir).rstrip("/")
        if output_dir
        else make_scratch_path(spark, "output")
    )


class Scratch:
    """A DataFrame written to its own scratch directory. Call ``release`` once nothing reads it."""

    def __init__(self, rows: DataFrame, file_format: FileFormat = PARQUET):
        self._spark = rows.sparkSession
        self._path = make_scratch_path(self._spark, "step")
        file_format.writer(rows).save(self._path)
        self.rows = file_format.reader(self._spark, rows.schema).load(self._path)

    def release(self) -> None:
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, file_format: FileFormat = PARQUET) -> DataFrame:
    """Write ``rows`` to the shared directory and return a DataFrame backed by the written files.

    The result survives executor loss, allows downstream column pruning and gives the planner
    accurate size statistics for choosing broadcast joins.
    """
    return Scratch(rows, file_format).rows


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. Use only for settings that do not affect results.

    When concurrent steps request the same value, the first to set it restores the original.
    """
    previous_value = spark.conf.get(name)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files when a step ends rather than wait for garbage collection."""
    return with_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(func, item) for item in items))
