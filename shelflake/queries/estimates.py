"""Fast approximate queries with known error bounds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import sketches
from shelflake.queries.inputs import FIRST_DAY, LAST_DAY, Tables
from shelflake.session import new_work_path
from shelflake.sources.tables import table_scan


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of purchase value per store."""
    return sketches.estimate_purchase_quantiles(Tables(spark, data_dir).bronze)


def approx_heavy_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent books (heavy hitters) per event type in bounded memory."""
    return sketches.estimate_frequent_books(Tables(spark, data_dir).bronze)


def approx_trailing_customers(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Write a sketch per store and day, then estimate distinct customers per trailing window."""
    path = new_work_path(spark, "customer-sketches")
    daily_sketches = sketches.build_daily_customer_sketches(
        Tables(spark, data_dir).bronze
    )
    daily_sketches.write.parquet(path)
    return sketches.estimate_trailing_customers(
        table_scan(spark, path, daily_sketches.schema), start, end
    )
