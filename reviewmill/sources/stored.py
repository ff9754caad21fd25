"""Output tables with atomic appends and overwrites, so readers never see a partial write."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from reviewmill.sources.folders import glob_paths
from reviewmill.sources.formats import PARQUET, FileFormat
from reviewmill.workspace import create_local_dataframe

_LABEL_PATTERN = r"[\w.-]*"
_WRITE_FOLDER_PATTERN = re.compile(
    rf"(.*/write=(\d+)-(replace|append)-?({_LABEL_PATTERN}))(?:/_SUCCESS)?"
)


class TableWrite(NamedTuple):
    """Metadata for a single write, stored as one subfolder of a table."""

    number: int
    replaces: bool
    label: str
    path: str

    @property
    def name(self) -> str:
        """The value of the ``write`` partition column for this write's rows."""
        return self.path.rsplit("/write=", 1)[1]


class StoredTable:
    """A table stored as a folder with one numbered subfolder per write.

    The current snapshot is the last committed ``replace`` plus all later committed ``append``
    writes. Interrupted writes lack Spark's ``_SUCCESS`` marker and are ignored. Nothing is deleted,
    so a job can read the table it is overwriting. Writes with a ``label`` are idempotent, which
    makes job restarts and micro-batch replays safe. Concurrent writers are not supported.

    ``split_by`` names a non-null string column to partition by.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: FileFormat = PARQUET,
        split_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self.split_by = split_by

    def present_writes(self) -> list[TableWrite]:
        """Return the writes in the current snapshot, oldest first."""
        writes = self._writes()
        return writes[
            max((i for i, write in enumerate(writes) if write.replaces), default=0) :
        ]

    def folders(self) -> list[str]:
        """Return the paths of the writes in the current snapshot."""
        return [write.path for write in self.present_writes()]

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return [write.label for write in self._writes()]

    def read(self) -> DataFrame:
        """Read the current snapshot. An unwritten table with a declared schema reads as empty."""
        return self._scan(self.present_writes())

    def _scan(
        self, writes: Sequence[TableWrite], predicate: Column | None = None
    ) -> DataFrame:
        if not writes:
            if self.schema is None:
                raise FileNotFoundError(f"No table has been written to {self.path}")
            return create_local_dataframe(self.spark, [], self.schema)
        reader = self.file_format.reader(self.spark, self.schema).option(
            "basePath", self.path
        )
        df = reader.load([write.path for write in writes])
        df = (df if predicate is None else df.filter(predicate)).drop("write")
        if self.split_by:
            # Spark reads an empty-string partition value back as null.
            df = df.withColumn(self.split_by, coalesce(self.split_by, lit("")))
        return df.select(*self.schema.names) if self.schema else df

    def replace(self, df: DataFrame, label: str = "") -> Self:
        """Overwrite the table with ``df``."""
        return self._write(df, "replace", label)

    def append(self, df: DataFrame, label: str = "") -> Self:
        """Append ``df`` to the table."""
        return self._write(df, "append", label)

    def append_new(
        self,
        df: DataFrame,
        keys: Sequence[str],
        label: str = "",
        key_filter: Column | None = None,
    ) -> Self:
        """Append only the rows whose ``keys`` are not already in the table (see ``unseen``)."""
        return self.append(self.unseen(df, keys, key_filter), label)

    def unseen(
        self, df: DataFrame, keys: Sequence[str], key_filter: Column | None = None
    ) -> DataFrame:
        """Return the rows whose ``keys`` are not in the table, using a null-safe anti join.

        ``key_filter`` is a predicate on the keys that every row of ``df`` must satisfy. It is
        pushed down to the scan, which can then skip most of the historical data.
        """
        if not self.folders():
            return df
        existing_df = (
            self.read() if key_filter is None else self.read().filter(key_filter)
        )
        existing_df = existing_df.select(
            *(col(key).alias(f"held_{key}") for key in keys)
        ).distinct()
        join_conditions = [col(key).eqNullSafe(col(f"held_{key}")) for key in keys]
        return df.join(existing_df, join_conditions, "left_anti")

    def superseded_folders(self) -> list[str]:
        """Return the paths of overwritten and interrupted writes that are safe to delete."""
        latest_number = max((write.number for write in self._writes()), default=0)
        older_paths = (
            write.path
            for write in self._writes(finished=False)
            if write.number < latest_number
        )
        return sorted(set(older_paths) - set(self.folders()))

    def _writes(self, finished: bool = True) -> list[TableWrite]:
        paths = glob_paths(
            self.spark, f"{self.path}/write=*{'/_SUCCESS' if finished else ''}"
        )
        parsed_paths = (
            match.groups()
            for match in map(_WRITE_FOLDER_PATTERN.fullmatch, paths)
            if match
        )
        return sorted(
            TableWrite(int(number), mode == "replace", label, path)
            for path, number, mode, label in parsed_paths
        )

    def _write(self, df: DataFrame, mode: str, label: str) -> Self:
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        if self.schema is None:
            self.schema = df.schema
        if not label or label not in self.labels():
            number = (
                max((write.number for write in self._writes(finished=False)), default=0)
                + 1
            )
            df = df.select(*self.schema.names)
            if self.split_by:
                # Rebalance to avoid small files and split skewed partitions.
                df = df.hint("rebalance", self.split_by)
            self.file_format.writer(df).save(
                f"{self.path}/write={number:06d}-{mode}{'-' if label else ''}{label}",
                partitionBy=self.split_by,
                **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"},
            )
        return self


class MergeOnReadTable:
    """A stored changelog that ``fold`` merges into the current rows at read time.

    ``add`` writes only the changes. Every ``fold_after`` writes, the table is compacted to its
    current rows, which bounds the read cost. ``fold`` must preserve the schema.
    """

    def __init__(
        self,
        stored: StoredTable,
        fold: Callable[[DataFrame], DataFrame],
        fold_after: int = 32,
    ):
        self.stored = stored
        self.fold = fold
        self.fold_after = fold_after

    def add(self, changes_df: DataFrame, label: str = "") -> None:
        self.stored.append(changes_df, label)
        if len(self.stored.folders()) > self.fold_after:
            self.stored.replace(self.fold(self.stored.read()))

    def read(self) -> DataFrame:
        return self.fold(self.stored.read())
