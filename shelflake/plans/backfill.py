"""Backfill historical partitions of the Silver tables from Bronze."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflake.functions.dates import days_between
from shelflake.operators.events import SILVER_TABLES, silver_sales
from shelflake.operators.periods import filter_date_range, filter_partitions
from shelflake.sources import tables
from shelflake.sources.lake import Lake
from shelflake.streaming.medallion import drain_silver

_MAX_ATTEMPTS = 5


def backfill_silver(
    bronze: DataFrame,
    path: str,
    start: date,
    end: date,
    transform: Callable[[DataFrame], DataFrame] = silver_sales,
) -> None:
    """Overwrite the partitions from ``start`` through ``end`` with line items derived from Bronze.

    The backfill is idempotent and does not read or write any other partition. For a table that a
    stream appends to, use :func:`backfill_lake`.
    """
    line_items = transform(filter_date_range(bronze, start, end))
    tables.replace_partitions(
        line_items, path, "business_date", days_between(start, end)
    )


def backfill_lake(
    spark: SparkSession, lake: Lake, days: Collection[date | None]
) -> None:
    """Backfill the given dates in both Silver tables of a lake. Ingestion may keep running.

    This drains the Silver streams, which must not run elsewhere at the same time: events they have
    not yet consumed would otherwise be duplicated.
    """
    if not days:
        return
    is_streaming = any(
        tables.is_streaming_table(spark, path) for path, _ in lake.tables().values()
    )
    bronze = (
        _read_consumed_bronze(spark, lake, days)
        if is_streaming
        else lake.scan(spark, "bronze")
    )
    if bronze.isEmpty():
        raise ValueError(
            f"{lake.bronze} is missing or empty, and would leave these dates empty."
        )
    for name, transform in SILVER_TABLES.items():
        path, _ = lake.tables()[name]
        line_items = transform(filter_partitions(bronze, "business_date", days))
        if is_streaming:
            landed_files = tables.list_landed_files(spark, path)
            tables.replace_streamed_partitions(
                line_items, path, days, landed_files, lake.format
            )
        else:
            tables.replace_partitions(
                line_items, path, "business_date", days, format=lake.format
            )


def _read_consumed_bronze(
    spark: SparkSession, lake: Lake, days: Collection[date | None]
) -> DataFrame:
    """Return a Bronze snapshot whose events for ``days`` are exactly those Silver has consumed."""

    def count_landed_files() -> int:
        return filter_partitions(
            tables.list_landed_files(spark, lake.bronze), "business_date", days
        ).count()

    for _ in range(_MAX_ATTEMPTS):
        initial_file_count = count_landed_files()
        bronze = lake.scan(spark, "bronze")
        drain_silver(spark, lake)
        if count_landed_files() == initial_file_count:
            return bronze
    raise RuntimeError(
        "These dates keep receiving events. Pause the ingest to rebuild them."
    )
