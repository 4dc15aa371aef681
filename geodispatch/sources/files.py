"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Matches what Spark writes to a table directory: data files, markers, checksums, staging and partition directories.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?(part-|_)|\.spark-staging-|\w+=")

_SMALL_FILE_BYTES = 16 << 20
_SPARE_FILES = 32


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def iter_file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Yield the size in bytes of each data file at or under a path or glob pattern. Directories are listed lazily."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    for match in fs.globStatus(hadoop_path):
        listing = fs.listFiles(match.getPath(), True)
        while listing.hasNext():
            status = listing.next()
            if not status.getPath().getName().startswith(("_", ".")):
                yield status.getLen()


def is_fragmented(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory has too many small files for its total size."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return False
    summary = fs.getContentSummary(hadoop_path)
    return (
        summary.getFileCount() > _SPARE_FILES + summary.getLength() / _SMALL_FILE_BYTES
    )


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def appearing_whole(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``path`` on success. ``path`` must not already exist."""
    staging_path = f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    yield staging_path
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, staging_path)[1], hadoop_path
    ):
        raise OSError(f"Could not move {staging_path} to {path}.")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    path = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def validate_overwrite_path(spark: SparkSession, path: str) -> None:
    """Raise if the path holds anything other than previous Spark output, so a mistyped path is not overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    if fs.isFile(hadoop_path) or not all(map(_SPARK_OUTPUT_PATTERN.match, names)):
        raise FileExistsError(
            f"{path} is not the output of an earlier run, so it will not be replaced."
        )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read a marker file as text, or return None if it does not exist."""
    return read_bytes(spark, path).decode() if exists(spark, path) else None


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a marker file, overwriting it if it exists."""
    write_bytes(spark, path, text.encode())


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, so it resolves identically on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Convert a fully qualified Spark path to a PyArrow file system and path, for use in Python workers."""
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))
