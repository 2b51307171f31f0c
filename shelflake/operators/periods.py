"""Date filters that allow partition pruning on date-partitioned tables."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lit

from shelflake.functions.dates import LOOKBACK_DAYS


def filter_by_date(df: DataFrame, day: date) -> DataFrame:
    """Return the rows for one business date."""
    return df.filter(col("business_date") == day)


def filter_date_range(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return the rows with a business date from ``start_date`` to ``end_date``, inclusive."""
    return df.filter(col("business_date").between(start_date, end_date))


def filter_trailing_window(
    df: DataFrame, day: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the rows for ``day`` and the preceding ``lookback_days`` (eight dates by default)."""
    return filter_date_range(df, day - timedelta(days=lookback_days), day)


def get_snapshot_bounds(
    snapshots: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> tuple[date | None, date | None]:
    """Return the earliest snapshot date and the start of the window ending at the latest snapshot.

    Both are collected as Python dates so that filters on them can prune partitions and row groups.
    """
    window_start = date_sub(F.max("snapshot_date"), lookback_days)
    return tuple(snapshots.agg(F.min("snapshot_date"), window_start).first())


def null_safe_isin(column: str, values: Collection) -> Column:
    """Check if ``column`` is in ``values``, where ``None`` matches null. Never returns null."""
    # Compare as strings, because a date from a clock reset to year 1 cannot be made a literal.
    is_match = (
        col(column).cast("string").isin([str(v) for v in values if v is not None])
    )
    return coalesce(is_match, lit(False)) | (col(column).isNull() & lit(None in values))


def filter_partitions(df: DataFrame, column: str, values: Collection) -> DataFrame:
    """Return the rows whose ``column`` is in ``values``. ``None`` selects the null partition."""
    return df.filter(null_safe_isin(column, values))
