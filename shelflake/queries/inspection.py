"""Profiling and audit queries for the Bronze and Silver tables."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from shelflake import schemas
from shelflake.operators import profiling
from shelflake.operators.events import filter_trading_hours
from shelflake.operators.periods import filter_by_date
from shelflake.queries.inputs import INSPECTED_DAY, LINES_CTE, Tables
from shelflake.session import run_concurrently, new_work_path
from shelflake.sources.tables import append_rows, table_scan

INSPECTED_RETURNS_DAY = date(2026, 3, 1)

_PREVIEW_COLUMNS = (
    "event_ts",
    "kafka_offset",
    "event_type",
    "store_id",
    "customer_id",
    "total_amount",
)
_BASKET_UNITS_EXPR = """
if(items IS NULL, NULL, coalesce(list_sum([item.quantity FOR item IN items]), 0))::BIGINT
"""


def bronze_day_profile(
    spark: SparkSession, data_dir: str, day: date = INSPECTED_DAY
) -> DataFrame:
    """Count Bronze events for a business date, in total and by event type."""
    return profiling.count_events_by_type(Tables(spark, data_dir).bronze, day)


BRONZE_DAY_PROFILE_SQL = f"""
SELECT event_type, count(*) AS event_count, (sum(count(*)) OVER ())::BIGINT AS day_count
FROM raw_events WHERE business_date = '{INSPECTED_DAY}' GROUP BY event_type
"""


def day_preview(
    spark: SparkSession, data_dir: str, day: date = INSPECTED_DAY
) -> DataFrame:
    """Return the first ten Bronze events for a business date."""
    events = filter_by_date(Tables(spark, data_dir).bronze, day).select(
        *_PREVIEW_COLUMNS
    )
    return profiling.preview(
        events, order_by=[asc_nulls_last(name) for name in _PREVIEW_COLUMNS]
    )


DAY_PREVIEW_SQL = f"""
SELECT row_number() OVER (ORDER BY {", ".join(_PREVIEW_COLUMNS)})::INT AS place, {", ".join(_PREVIEW_COLUMNS)}
FROM raw_events WHERE business_date = '{INSPECTED_DAY}' QUALIFY place <= 10
"""


def basket_unit_stats(
    spark: SparkSession, data_dir: str, day: date = INSPECTED_DAY
) -> DataFrame:
    """Summarize units per purchase for one day: count, mean, standard deviation, range and quartiles."""
    return profiling.compute_basket_stats(Tables(spark, data_dir).bronze, day)


BASKET_UNIT_STATS_SQL = f"""
WITH summary AS (
    SELECT count(units) AS n, count(*) AS baskets, avg(units) AS mean, stddev_samp(units) AS std,
        list(units ORDER BY units) AS sorted
    FROM (
        SELECT {_BASKET_UNITS_EXPR} AS units FROM raw_events
        WHERE event_type = 'purchase' AND business_date = '{INSPECTED_DAY}'
    )
)
SELECT n AS basket_count, baskets - n AS null_count, mean AS mean_units, std AS std_units,
    sorted[1] AS min_units, sorted[1 + (n + 1) // 4] AS p25, sorted[1 + n // 2] AS p50,
    sorted[1 + (3 * n - 1) // 4] AS p75, sorted[n] AS max_units
FROM summary
"""


def silver_day_profile(
    spark: SparkSession,
    data_dir: str,
    sales_day: date = INSPECTED_DAY,
    returns_day: date = INSPECTED_RETURNS_DAY,
) -> DataFrame:
    """Compute the line item count and mean unit price for one day of each Silver table."""
    return _inspect_silver_tables(
        Tables(spark, data_dir), profiling.avg_unit_price, sales_day, returns_day
    )


SILVER_DAY_PROFILE_SQL = f"""
WITH {LINES_CTE}
SELECT 'sales' AS silver_table, DATE '{INSPECTED_DAY}' AS business_date, count(*) AS line_count,
    avg(unit_price) AS avg_unit_price
FROM sales WHERE business_date = '{INSPECTED_DAY}'
UNION ALL
SELECT 'returns', DATE '{INSPECTED_RETURNS_DAY}', count(*), avg(unit_price)
FROM returned WHERE business_date = '{INSPECTED_RETURNS_DAY}'
"""


def silver_lines_by_isbn(
    spark: SparkSession,
    data_dir: str,
    sales_day: date = INSPECTED_DAY,
    returns_day: date = INSPECTED_RETURNS_DAY,
) -> DataFrame:
    """Rank ISBNs by line item count for one day of each Silver table."""
    return _inspect_silver_tables(
        Tables(spark, data_dir), profiling.lines_by_isbn, sales_day, returns_day
    )


SILVER_LINES_BY_ISBN_SQL = f"""
WITH {LINES_CTE}
SELECT silver_table, isbn, count(*) AS line_count,
    row_number() OVER (PARTITION BY silver_table ORDER BY count(*) DESC, isbn) AS place
FROM (
    SELECT 'sales' AS silver_table, isbn FROM sales WHERE business_date = '{INSPECTED_DAY}'
    UNION ALL
    SELECT 'returns', isbn FROM returned WHERE business_date = '{INSPECTED_RETURNS_DAY}'
)
GROUP BY silver_table, isbn
"""


def lake_rows_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the row counts of Bronze and both Silver tables by business date."""
    return profiling.count_lake_rows(Tables(spark, data_dir).bronze)


LAKE_ROWS_BY_DATE_SQL = f"""
WITH {LINES_CTE}
SELECT business_date, count(*) FILTER (kind = 'bronze') AS bronze_rows,
    count(*) FILTER (kind = 'sales') AS sales_rows,
    count(*) FILTER (kind = 'returns') AS returns_rows
FROM (
    SELECT business_date, 'bronze' AS kind FROM raw_events
    UNION ALL SELECT business_date, 'sales' FROM sales
    UNION ALL SELECT business_date, 'returns' FROM returned
)
GROUP BY business_date
"""


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze partitioned by date, count the rows in each file and summarize by partition."""
    work_dir = new_work_path(spark, "layout")
    append_rows(Tables(spark, data_dir).bronze, f"{work_dir}/bronze", "business_date")
    file_stats = profiling.rows_per_file(
        table_scan(spark, f"{work_dir}/bronze", schemas.BRONZE)
    )
    file_stats.write.parquet(f"{work_dir}/files")
    return profiling.summarize_file_layout(
        table_scan(spark, f"{work_dir}/files", file_stats.schema)
    )


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and offset range for each of the ten latest ingest batches."""
    return profiling.ingest_progress(Tables(spark, data_dir).bronze)


INGEST_PROGRESS_SQL = """
SELECT ingest_ts, count(*) AS row_count, min(kafka_offset) AS min_offset,
    max(kafka_offset) AS max_offset
FROM raw_events GROUP BY ingest_ts ORDER BY ingest_ts DESC LIMIT 10
"""


def ingest_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingest delays to help decide when to compact a business date partition."""
    return profiling.profile_ingest_delays(Tables(spark, data_dir).bronze)


INGEST_DELAY_PROFILE_SQL = """
SELECT (ingest_ts::DATE - business_date)::INT AS days_late, count(*) AS row_count,
    count(DISTINCT business_date) AS dates_affected,
    sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS arrived_share
FROM raw_events WHERE business_date IS NOT NULL GROUP BY days_late
"""


def trading_hours_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out customer events outside trading hours, keeping all other events."""
    return filter_trading_hours(Tables(spark, data_dir).bronze).select(
        "kafka_offset",
        "event_type",
        "store_id",
        "customer_id",
        "event_ts",
        "total_amount",
    )


TRADING_HOURS_EVENTS_SQL = f"""
SELECT kafka_offset, event_type, store_id, customer_id, event_ts, total_amount FROM raw_events
WHERE event_type IS NULL OR event_type NOT IN {schemas.CUSTOMER_EVENT_TYPES}
    OR (event_ts::TIME >= '08:00' AND event_ts::TIME < '17:00')
"""


def basket_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each event's basket total and units, and flag mismatches with ``total_amount``."""
    return profiling.audit_basket_totals(Tables(spark, data_dir).bronze)


BASKET_TOTAL_AUDIT_SQL = f"""
SELECT kafka_offset, event_type, total_amount,
    if(items IS NULL, NULL, round(coalesce(
        list_sum([item.price * item.quantity FOR item IN items IF item.quantity > 0]), 0), 2))
        AS basket_total,
    {_BASKET_UNITS_EXPR} AS basket_units, abs(total_amount - basket_total) > 0.005 AS mismatch
FROM raw_events
"""


def resent_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate Bronze events and measure how much they inflate total amounts."""
    return profiling.audit_duplicate_events(Tables(spark, data_dir).bronze)


RESENT_EVENT_AUDIT_SQL = f"""
SELECT store_id, event_type, count(*) AS row_count, count(*) FILTER (copy_no > 1) AS extra_rows,
    max(copy_no) AS max_copies, coalesce(sum(total_amount) FILTER (copy_no > 1), 0) AS extra_amount
FROM (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(schemas.EVENT.names)}) AS copy_no
    FROM raw_events WHERE event_type IS NOT NULL
)
GROUP BY ALL
"""


def _inspect_silver_tables(
    tables: Tables,
    profile_fn: Callable[[DataFrame, date], DataFrame],
    sales_day: date,
    returns_day: date,
) -> DataFrame:
    sales, returns = run_concurrently(
        tables.spark,
        [
            partial(profile_fn, tables.sales, sales_day),
            partial(profile_fn, tables.returns, returns_day),
        ],
    )
    labelled_sales = sales.select(lit("sales").alias("silver_table"), "*")
    return labelled_sales.unionByName(
        returns.withColumn("silver_table", lit("returns"))
    )
