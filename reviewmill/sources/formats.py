"""File formats with read and write options that round-trip any string losslessly."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with its read and write options."""

    source: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def reader(
        self, spark: SparkSession, schema: StructType | str | None
    ) -> DataFrameReader:
        reader = spark.read.format(self.source).options(**self.read_options)
        return reader.schema(schema) if schema else reader

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.source).options(**self.write_options)


_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timeZone": "UTC",
}


def build_delimited_format(separator: str, line_end: str | None = "\n") -> FileFormat:
    """Build a delimited text format with a header row.

    An empty field is null and ``""`` is an empty string. With ``line_end=None`` the reader
    auto-detects line endings, which is needed for externally produced files.
    """
    options = {
        "sep": separator,
        "header": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **({"lineSep": line_end} if line_end else {}),
        **_TIMESTAMP_OPTIONS,
    }
    read_options = {
        "multiLine": "true",
        "enforceSchema": "false",
        # Fields equal to this sentinel are read as null, so it must never match real data.
        "nullValue": uuid.uuid4().hex,
        # Defaults to the NUL character, which the reader would then drop from quoted strings.
        "charToEscapeQuoteEscaping": '"',
    }
    return FileFormat("csv", {**options, **read_options}, options)


PARQUET = FileFormat("parquet")
# Snappy only compresses repeated sequences, which are rare in hashes and short strings.
COMPACT_PARQUET = FileFormat("parquet", write_options={"compression": "zstd"})
JSON_LINES = FileFormat(
    "json", {"mode": "FAILFAST", **_TIMESTAMP_OPTIONS}, _TIMESTAMP_OPTIONS
)
CSV = build_delimited_format(",")
