"""Predefined queries: functions of ``(spark, data_dir)`` over a directory of Parquet tables.

A query that runs a job writes to a new directory under ``spark.checkpoint.dir`` and returns the
job's output. Where a query can be expressed in plain SQL, the DuckDB equivalent is defined next to
it as ``<NAME>_SQL``, and the tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every query function in this package, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(__path__, prefix=f"{__name__}."):
        queries.update(
            inspect.getmembers(importlib.import_module(module.name), _is_query)
        )
    return queries


def _is_query(member: object) -> bool:
    is_public_function = inspect.isfunction(member) and not member.__name__.startswith(
        "_"
    )
    return is_public_function and "data_dir" in inspect.signature(member).parameters
