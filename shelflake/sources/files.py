"""Helpers for file listings and small JSON metadata files on Hadoop-compatible file systems."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Write option that enables the _SUCCESS marker, which some clusters disable.
MARK_COMPLETION = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def write_with_success_marker(
    rows: DataFrame, folder: str, format: str = "parquet"
) -> None:
    """Write ``rows`` to a new folder with the ``_SUCCESS`` marker for :func:`is_committed`."""
    rows.write.options(**MARK_COMPLETION).save(folder, format)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the Spark job that wrote ``folder`` committed."""
    return exists(spark, f"{folder}/_SUCCESS")


def children(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of the entries in ``folder``, or nothing if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            yield statuses.next().getPath().getName()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def iter_file_sizes(spark: SparkSession, path: str) -> Iterator[int]:
    """Lazily yield the size in bytes of each file at or under ``path``, recursively."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        yield statuses.next().getLen()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_job_metadata(spark: SparkSession, path: str) -> dict:
    """Read a JSON metadata file. Return an empty dict if it is missing or partially written."""
    try:
        return json.loads(read_bytes(spark, path)) if exists(spark, path) else {}
    except json.JSONDecodeError:
        return {}


def write_note(spark: SparkSession, path: str, note: dict | None = None) -> None:
    """Write a small JSON metadata file. Omit ``note`` to write a marker file."""
    write_bytes(spark, path, json.dumps(note or {}).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary subfolder of ``parent`` and delete it on exit, even after an error."""
    temp_folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_folder)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def safety_copy(rows: DataFrame, folder: str, label: str) -> Iterator[DataFrame]:
    """Back up ``rows`` to a new subfolder and yield the copy, so the source can be overwritten.

    The backup is deleted on success. On failure it is retained and can be located with
    :func:`find_leftover_backups`.
    """
    spark = rows.sparkSession
    backup_folder = f"{folder}/{label}-{uuid.uuid4().hex}"
    write_with_success_marker(rows, backup_folder)
    yield spark.read.schema(rows.schema).parquet(backup_folder)
    fs, hadoop_path = _get_filesystem_and_path(spark, backup_folder)
    fs.delete(_get_filesystem_and_path(spark, f"{backup_folder}/_SUCCESS")[1], False)
    fs.delete(hadoop_path, True)


def find_leftover_backups(spark: SparkSession, folder: str, label: str) -> list[str]:
    """Return the paths of committed backups left by interrupted runs."""
    paths = [
        f"{folder}/{name}"
        for name in children(spark, folder)
        if name.startswith(f"{label}-")
    ]
    return sorted(path for path in paths if is_committed(spark, path))


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
