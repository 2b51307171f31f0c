"""Spark session configuration and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelflake.sources import files

SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("shelflake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine may do without the setting.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelflake-"))
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/shelflake/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary folder under the shared folder and delete it when the context exits."""
    return files.temporary_folder(spark, f"{get_shared_folder(spark)}/shelflake")


def materialize(
    rows: DataFrame, compression: str | None = None, within: str | None = None
) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read the result back.

    The result survives executor loss, truncates the lineage and gives the optimizer accurate size
    statistics. If ``within`` is a :func:`scratch_folder`, the data is deleted with that folder.
    """
    spark = rows.sparkSession
    path = (
        f"{within}/step-{uuid.uuid4().hex}" if within else new_work_path(spark, "step")
    )
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist it when the context exits."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` as overrides, leaving the original session unchanged."""
    new_session = spark.newSession()
    defaults = new_session.conf.getAll
    for key, value in spark.conf.getAll.items() - defaults.items():
        with suppress(
            AnalysisException
        ):  # Static configs cannot be set and are application-wide.
            new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def with_session_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind a batch or streaming DataFrame to a :func:`clone_session` with ``settings``."""
    spark = rows.sparkSession
    view_name = f"shelflake_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        database = spark.conf.get("spark.sql.globalTempDatabase")
        return clone_session(spark, settings).table(f"{database}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
