"""File system operations that Spark's readers and writers do not provide.

These use Spark's Hadoop configuration, so paths can be local, on HDFS or in an object store.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from martwright.operators.sizing import is_plain_scan


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing `path` is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_names_descending(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield a directory's entry names in descending order, or nothing if it does not exist."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{directory}/*")
    for entry in reversed(file_system.globStatus(pattern)):
        yield entry.getPath().getName()


def fingerprint(*dfs: DataFrame) -> str:
    """Hash input file metadata, or return a random ID if any DataFrame is not a plain scan."""
    if not all(map(is_plain_scan, dfs)):
        return uuid.uuid4().hex
    digest = hashlib.sha256()
    for df in dfs:
        for path in sorted(df.inputFiles()):
            file_system, hadoop_path = _resolve_hadoop_path(
                df.sparkSession, unquote(path)
            )
            status = file_system.getFileStatus(hadoop_path)
            digest.update(
                f"{path} {status.getLen()} {status.getModificationTime()}\n".encode()
            )
    return digest.hexdigest()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent directories as needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


class TemporaryFolder:
    """A temporary directory under `parent`, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
