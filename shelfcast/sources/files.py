"""Hadoop file system helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(base_path: str, *segments: str) -> str:
    """Join path segments; ``base_path`` may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_directory(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the entry names in ``directory`` in any order, or nothing if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if fs.exists(hadoop_path):
        yield from (status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the first non-empty data file, if any; ``path`` may be a directory tree or a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)

    def iter_data_files(statuses: Iterable) -> Iterator[str]:
        for status in statuses:
            if status.isDirectory():
                yield from iter_data_files(
                    filter(_is_data_path, fs.listStatus(status.getPath()))
                )
            elif status.getLen():
                yield status.getPath().toString()

    return next(iter_data_files(fs.globStatus(hadoop_path) or ()), None)


def _is_data_path(status) -> bool:
    return not status.getPath().getName().startswith(("_", "."))


def read_head_and_tail(
    spark: SparkSession, path: str, n_bytes: int
) -> tuple[bytes, bytes]:
    """Return the first and last ``n_bytes`` bytes of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        head = bytes(stream.readNBytes(n_bytes))
        stream.seek(max(0, fs.getFileStatus(hadoop_path).getLen() - n_bytes))
        return head, bytes(stream.readNBytes(n_bytes))


class TemporaryFolder:
    """A newly created directory that is deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self.path = join(parent, f"{name}-{uuid.uuid4().hex}")
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        if self._file_system.exists(self._location):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
