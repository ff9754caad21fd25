"""Helpers for building input tables and comparing results."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import unicodedata
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from reviewmill.models.matrices import HELD_BYTES_SETTING, Matrix
from reviewmill.operators.joins import BROADCAST_BYTES_SETTING, HOT_KEYS_SETTING
from reviewmill.sources.stored import StoredTable
from reviewmill.sources.tables import SCHEMAS

# Settings that force the large-table code paths regardless of table size.
NO_BROADCAST_CONF = {
    BROADCAST_BYTES_SETTING: 0,
    HELD_BYTES_SETTING: 0,
    HOT_KEYS_SETTING: 8,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def get_column_types(table: str) -> dict[str, str]:
    return dict(column.split() for column in SCHEMAS[table].split(", "))


def write_file(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of an input table to Parquet, filling missing columns with nulls."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in get_column_types(table).items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for table in SCHEMAS:
        write_file(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def sha512_base64(text: str) -> str:
    return base64.b64encode(hashlib.sha512(text.encode()).digest()).decode()


def lower_nfkd(text: str) -> str:
    return unicodedata.normalize("NFKD", text.lower())


def is_held_out(key: object) -> bool:
    return hashlib.md5(str(key).encode()).hexdigest() < "4"


def query(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query on the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for udf in (sha512_base64, lower_nfkd):
            conn.create_function(udf.__name__, udf, ["VARCHAR"], "VARCHAR")
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def _sort_key(value: object) -> str:
    if isinstance(value, float):
        return f"{value + 0.0:.5f}"
    if isinstance(value, list):
        return str([_sort_key(element) for element in value])
    return repr(value.timestamp() if isinstance(value, datetime) else value)


def _agree(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_agree, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, counting duplicates and ignoring row order."""
    left, right = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data,
            key=lambda row: [_sort_key(value) for value in row.values()],
        )
        for data in (actual, expected)
    )
    for left_row, right_row in zip(left, right):
        assert list(left_row) == list(
            right_row
        ), f"columns {list(left_row)} instead of {list(right_row)}"
        differences = {
            c: (left_row[c], right_row[c])
            for c in left_row
            if not _agree(left_row[c], right_row[c])
        }
        assert (
            not differences
        ), f"{differences} in {left_row} ({len(left)} rows, {len(right)} expected)"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def to_dense_matrix(rows: list[dict], width: int) -> np.ndarray:
    """Convert the rows' sparse ``features`` vectors to a dense matrix."""
    matrix = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        matrix[i, row["features"]["indices"]] = row["features"]["values"]
    return matrix


def collect_matrix(matrix: Matrix) -> np.ndarray:
    return np.array(matrix.table().toArrow().sort_by("row")["values"].to_pylist())


def override_core_count(count: int):
    """Patch ``defaultParallelism`` so the library plans tasks for ``count`` cores."""
    return mock.patch.object(SparkContext, "defaultParallelism", count)


def mean_class_recall(rows: list[dict], label: str = "label") -> float:
    classes = {row[label] for row in rows}
    hits_by_class = [
        [row["predicted"] == c for row in rows if row[label] == c] for c in classes
    ]
    return sum(sum(hits) / len(hits) for hits in hits_by_class) / len(classes)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stop(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_after_writes(count: int) -> Iterator[None]:
    """Inject a failure right after ``count`` stored-table writes and assert that the job fails."""
    original_write = StoredTable._write
    write_counter = itertools.count(1)

    def write_then_fail(*args):
        write_number = next(write_counter)
        result = original_write(*args) if write_number <= count else None
        if write_number >= count:
            raise Stop("stopped on purpose")
        return result

    with mock.patch.object(StoredTable, "_write", write_then_fail):
        with pytest.raises((Stop, StreamingQueryException), match="stopped on purpose"):
            yield
