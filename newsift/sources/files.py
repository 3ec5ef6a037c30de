"""Hadoop file system utilities for small files such as metadata, reports and neural networks."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

from newsift.errors import InputError

_CHECKSUM_FS_CLASS = "org.apache.hadoop.fs.ChecksumFileSystem"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for a path. Local writes create no ``.crc`` files."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if is_instance_of(spark.sparkContext._gateway, fs, _CHECKSUM_FS_CLASS):
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority resolved by the cluster."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise a descriptive ``InputError`` if an input path does not exist."""
    if not exists(spark, path):
        raise InputError(f"no {description} at {path}")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files matching a path or glob, including directory contents."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


def _iter_file_statuses(fs: Any, directory: Any) -> Iterator[Any]:
    """Lazily yield the FileStatus of each entry in a directory."""
    statuses = fs.listStatusIterator(directory)
    while statuses.hasNext():
        yield statuses.next()


def compute_fingerprint(spark: SparkSession, path: str) -> str:
    """Hash every file's path, size and modification time to identify an input across runs."""
    fs, hadoop_path = get_fs_and_path(spark, path)

    def hash_status(status: Any) -> int:
        if status.isDirectory():
            return sum(map(hash_status, _iter_file_statuses(fs, status.getPath())))
        metadata = (
            status.getPath().toString(),
            status.getLen(),
            status.getModificationTime(),
        )
        return int.from_bytes(hashlib.sha256(repr(metadata).encode()).digest())

    return f"{sum(map(hash_status, fs.globStatus(hadoop_path) or [])):x}"


def list_empty_files(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the URI-encoded names of non-hidden, zero-byte files, which Spark scans skip."""
    for status in _iter_file_statuses(*get_fs_and_path(spark, directory)):
        if status.getLen() == 0 and status.isFile():
            name = status.getPath().toUri().getRawPath().rpartition("/")[2]
            if not name.startswith(("_", ".")):
                yield name


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, hadoop_path = get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


@contextmanager
def staged_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` on success, or ``path`` itself if it is new.

    Existing output stays in place until the write succeeds, and is then archived in a sibling
    ``_replaced`` directory.
    """
    if not exists(spark, path):
        yield path
        return
    parent, _, name = qualify_path(spark, path).rpartition("/")
    timestamped_name = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    yield f"{parent}/_incoming/{timestamped_name}"
    make_folder(spark, f"{parent}/_replaced")
    move(spark, path, f"{parent}/_replaced/{timestamped_name}")
    move(spark, f"{parent}/_incoming/{timestamped_name}", path)


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read an entire file, or only its first ``limit`` bytes."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a file, creating parent directories as needed."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON object, or return None if the file is missing or only partially written.

    A truncated object is never valid JSON, so a file written last can serve as a commit marker
    for everything written before it.
    """
    if not exists(spark, path):
        return None
    try:
        return json.loads(read_bytes(spark, path))
    except ValueError:
        return None


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a JSON object to a file, creating parent directories as needed."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())
