"""Shared Spark helpers for the corpus operators: checkpointing, keys, and code distribution."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from shelflake.session import materialize, new_work_path
from shelflake.sources import files

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def checkpoint_step(
    df: DataFrame, compression: str | None = None, within: str | None = None
) -> DataFrame:
    """Materialize ``df`` as a table in the shared folder and clean up its upstream shuffle files.

    A multi-step job then only needs enough disk for its largest step rather than for all of them.
    The cleanup setting is enabled temporarily and does not affect the results of other queries in
    the session.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df, compression, within)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def document_key(docs: DataFrame) -> Column:
    """Build a document key that tolerates null or reused IDs. Duplicate rows share a key."""
    return struct(
        docs["doc_id"].cast("long").alias("id"), xxhash64(docs["text"]).alias("mark")
    )


def digest(content: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of ``content``, or null for null input."""
    return unhex(substring(sha2(content, 256), 1, 32))


def encode_utf8(text: Column) -> Column:
    """Encode ``text`` as UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers, even if not installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    # A package imported from an archive has already been distributed by spark-submit.
    if context in _SHIPPED_CONTEXTS or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_work_path(spark, 'code')}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, path))
    _SHIPPED_CONTEXTS.add(context)
