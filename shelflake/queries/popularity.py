"""End-of-day popularity updates for a single business date or a date range."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelflake.plans import day_cycle
from shelflake.queries.inputs import LAST_DAY, LINES_CTE, REPORT_DAY, UNITS_EXPR, Tables
from shelflake.session import new_work_path
from shelflake.sources.catalog_store import CatalogStore
from shelflake.sources.lake import Lake

_ONE_DAY = timedelta(days=1)


def _build_snapshots_sql(end_date: date) -> str:
    """Build SQL for the snapshots after each daily open and close, from ``REPORT_DAY`` through ``end_date``."""
    return f"""
WITH RECURSIVE {LINES_CTE},
sold AS (SELECT isbn, business_date - 1 AS snapshot_date, {UNITS_EXPR} AS units FROM sales GROUP BY ALL),
evenings AS (
    SELECT isbn, title, base_popularity, real_world_popularity, sales_popularity,
        DATE '{REPORT_DAY}' - 1 AS snapshot_date
    FROM books
    UNION ALL
    SELECT isbn, title, base_popularity * 0.995,
        if(real_world_popularity < 0, 0, real_world_popularity * 0.97) * 0.97,
        if(units IS NULL, sales_popularity, 0.8 * sales_popularity + 0.2::DOUBLE * units),
        snapshot_date + 1
    FROM evenings LEFT JOIN sold USING (isbn, snapshot_date) WHERE snapshot_date < '{end_date}'
)
SELECT * FROM evenings WHERE snapshot_date >= '{REPORT_DAY}'
"""


def popularity_day_close(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Run the end-of-day close on a stored catalog and history, and return the updated catalog."""
    tables = Tables(spark, data_dir)
    catalog = CatalogStore(spark, new_work_path(spark, "catalog"))
    catalog.seed(tables.books, tables.history, closed_through=day - _ONE_DAY)
    day_cycle.close_day(catalog, tables.sales, day)
    return catalog.books()


POPULARITY_DAY_CLOSE_SQL = f"""
WITH {LINES_CTE},
sold AS (SELECT isbn, {UNITS_EXPR} AS units FROM sales WHERE business_date = '{REPORT_DAY}' GROUP BY ALL)
SELECT books.* REPLACE (
    base_popularity * 0.995 AS base_popularity,
    real_world_popularity * 0.97 AS real_world_popularity,
    if(units IS NULL, sales_popularity, 0.8 * sales_popularity + 0.2::DOUBLE * units)
        AS sales_popularity,
    DATE '{REPORT_DAY}' AS last_updated
)
FROM books LEFT JOIN sold USING (isbn)
"""


def business_day_cycle(
    spark: SparkSession, data_dir: str, start_date: date = REPORT_DAY, num_days: int = 2
) -> DataFrame:
    """Run the full daily cycle for ``num_days`` days from ``start_date`` and return the final history."""
    tables = Tables(spark, data_dir)
    lake = replace(
        Lake.at(new_work_path(spark, "lake")), bronze=tables.path("raw_events")
    )
    catalog = CatalogStore(spark, lake.catalog)
    catalog.seed(tables.books, tables.history, closed_through=start_date - _ONE_DAY)
    for _ in range(num_days):
        day_cycle.run_next_day(catalog, lake)
    return catalog.history()


BUSINESS_DAY_CYCLE_SQL = f"""
{_build_snapshots_sql(REPORT_DAY + _ONE_DAY)}
UNION ALL
SELECT * FROM books_history WHERE snapshot_date NOT IN ('{REPORT_DAY}', '{REPORT_DAY + _ONE_DAY}')
"""


def popularity_replay(
    spark: SparkSession,
    data_dir: str,
    start_date: date = REPORT_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Backfill the catalog over a date range and return the snapshots written for those dates."""
    tables = Tables(spark, data_dir)
    catalog = CatalogStore(spark, new_work_path(spark, "catalog"))
    catalog.seed(tables.books, None, closed_through=start_date - _ONE_DAY)
    day_cycle.replay_days(catalog, tables.sales, start_date, end_date)
    return catalog.history()


POPULARITY_REPLAY_SQL = _build_snapshots_sql(LAST_DAY)
