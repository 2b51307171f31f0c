"""Reconciliation of stored tables against their expected contents.

Dates are first compared by checksums, which are partially aggregated map-side, so that full rows
are shuffled only for mismatched dates.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from shelflake.functions.aggregates import total
from shelflake.operators.events import SILVER_TABLES
from shelflake.operators.periods import filter_partitions

DATE_COLUMNS = {
    "bronze": "business_date",
    "sales": "business_date",
    "returns": "business_date",
    "books": "last_updated",
    "books_history": "snapshot_date",
}


def date_checksums(df: DataFrame, date_column: str) -> DataFrame:
    """Compute the row count (``rows``) and an order-independent ``checksum`` per ``row_date``."""
    row_hash = _value_hash(struct(*df.columns), df.schema)
    return df.groupBy(col(date_column).alias("row_date")).agg(
        count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(28, 0)")).cast("string").alias("checksum"),
    )


def compare_dates(source: DataFrame, replica: DataFrame, date_column: str) -> DataFrame:
    """Compare source and replica row counts and checksums per date, adding a ``status`` column."""
    checksums = [
        date_checksums(df, date_column).toDF(
            "row_date", f"{side}_rows", f"{side}_checksum"
        )
        for side, df in {"source": source, "replica": replica}.items()
    ]
    status = (
        when(col("source_rows") != col("replica_rows"), "count_differs")
        .when(col("source_checksum") != col("replica_checksum"), "content_differs")
        .otherwise("equal")
    )
    return (
        checksums[0]
        .unionByName(checksums[1], allowMissingColumns=True)
        .groupBy("row_date")
        .agg(
            *[total(name).alias(name) for name in ("source_rows", "replica_rows")],
            *[
                F.max(name).alias(name)
                for name in ("source_checksum", "replica_checksum")
            ],
        )
        .withColumn("status", status)
    )


def audit_replica(
    source: Mapping[str, DataFrame], replica: Mapping[str, DataFrame]
) -> DataFrame:
    """Run :func:`compare_dates` for each ``dataset``: three lake tables and two catalog tables."""
    audits = [
        compare_dates(source[name], replica[name], column).select(
            lit(name).alias("dataset"), "*"
        )
        for name, column in DATE_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, audits)


def stale_dates(bronze: DataFrame, silver: Mapping[str, DataFrame]) -> DataFrame:
    """Find dates where the stored ``sales`` or ``returns`` differ from those derived from Bronze.

    Lines are matched one-to-one on all columns; unmatched lines count as missing or extra.
    """
    mismatches = [
        _find_unmatched_lines(SILVER_TABLES[name](bronze), stored).select(
            lit(name).alias("silver_table"), "*"
        )
        for name, stored in silver.items()
    ]
    return reduce(DataFrame.unionByName, mismatches)


def _find_unmatched_lines(expected: DataFrame, stored: DataFrame) -> DataFrame:
    mismatches = compare_dates(expected, stored, "business_date").filter(
        col("status") != "equal"
    )
    mismatched_dates = [row.row_date for row in mismatches.select("row_date").collect()]
    lines = expected.withColumn("due", lit(1)).unionByName(
        stored.withColumn("due", lit(0))
    )
    expected_count = col("due")
    stored_count = col("held")
    return (
        filter_partitions(lines, "business_date", mismatched_dates)
        .groupBy(*expected.columns)
        .agg(
            F.sum(expected_count).alias("due"), F.sum(1 - expected_count).alias("held")
        )
        .groupBy("business_date")
        .agg(
            F.sum(expected_count).alias("expected_lines"),
            F.sum(stored_count).alias("stored_lines"),
            F.sum(expected_count - least(expected_count, stored_count)).alias(
                "missing_lines"
            ),
            F.sum(stored_count - least(expected_count, stored_count)).alias(
                "extra_lines"
            ),
        )
    )


def _value_hash(value: Column, data_type: DataType) -> Column:
    """Hash a value, distinguishing null positions and null from empty, unlike Spark's own hash."""
    if isinstance(data_type, StructType):
        parts = [_value_hash(value[field.name], field.dataType) for field in data_type]
    elif isinstance(data_type, ArrayType):
        parts = [
            transform(
                value, lambda element: _value_hash(element, data_type.elementType)
            )
        ]
    else:
        parts = [value]
    return xxhash64(value.isNull(), *parts)
