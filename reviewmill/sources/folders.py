"""Hadoop FileSystem helpers that work on any storage Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching each name, as ``df.inputFiles()`` would."""
    return len(df._jdf.inputFiles())


def is_within_size_limit(df: DataFrame, max_bytes: int) -> bool:
    """Return whether ``df`` has input files and their total size is at most ``max_bytes``."""
    spark = df.sparkSession
    file_uris = df._jdf.inputFiles()
    total_bytes = 0
    for uri in file_uris:
        fs, hadoop_path = resolve_hadoop_path(spark, spark._jvm.java.net.URI(uri))
        total_bytes += fs.getFileStatus(hadoop_path).getLen()
        if total_bytes > max_bytes:
            return False
    return len(file_uris) > 0
