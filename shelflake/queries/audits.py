"""Queries that reconcile stored tables with their sources."""

from pyspark.sql import DataFrame, SparkSession

from shelflake import schemas
from shelflake.operators import audits
from shelflake.queries.inputs import LINES_CTE, REPLICAS, Tables

_SILVER_COLUMNS = ", ".join(schemas.SILVER.names)
_SOURCES = ["raw_events", "stored_sales", "stored_returns", "books", "books_history"]


def silver_stale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which the stored Silver tables differ from Bronze and need a backfill."""
    tables = Tables(spark, data_dir)
    return audits.stale_dates(tables.bronze, tables.stored_silver)


SILVER_STALE_DATES_SQL = f"""
WITH {LINES_CTE},
expected AS (
    SELECT 'sales' AS silver_table, {_SILVER_COLUMNS} FROM sales
    UNION ALL SELECT 'returns', {_SILVER_COLUMNS} FROM returned
),
held AS (
    SELECT 'sales' AS silver_table, {_SILVER_COLUMNS} FROM stored_sales
    UNION ALL SELECT 'returns', {_SILVER_COLUMNS} FROM stored_returns
)
SELECT silver_table, business_date, count(*) FILTER (side = 'expected') AS expected_lines,
    count(*) FILTER (side = 'held') AS stored_lines,
    count(*) FILTER (side = 'missing') AS missing_lines,
    count(*) FILTER (side = 'extra') AS extra_lines
FROM (
    SELECT 'expected' AS side, * FROM expected
    UNION ALL SELECT 'held', * FROM held
    UNION ALL SELECT 'missing', * FROM (FROM expected EXCEPT ALL FROM held)
    UNION ALL SELECT 'extra', * FROM (FROM held EXCEPT ALL FROM expected)
)
GROUP BY ALL HAVING missing_lines + extra_lines > 0
"""


def replica_content_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and replica row counts and checksums for each dataset and date."""
    tables = Tables(spark, data_dir)
    catalog_tables = {"books": tables.books, "books_history": tables.history}
    source_tables = {"bronze": tables.bronze, **tables.stored_silver, **catalog_tables}
    return audits.audit_replica(source_tables, tables.replicas)


# SQL equivalent of replica_content_audit, without the checksum columns.
REPLICA_DIFFERENCES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, {date_col} AS row_date, sum(due)::BIGINT AS source_rows,
        sum(held)::BIGINT AS replica_rows,
        CASE WHEN source_rows <> replica_rows THEN 'count_differs'
            WHEN bool_or(due <> held) THEN 'content_differs' ELSE 'equal' END AS status
    FROM (
        SELECT * EXCLUDE (side), sum(side) AS due, sum(1 - side) AS held
        FROM (SELECT 1 AS side, * FROM {source} UNION ALL SELECT 0, * FROM {REPLICAS[dataset][0]})
        GROUP BY ALL
    )
    GROUP BY {date_col}
    """
    for (dataset, date_col), source in zip(
        audits.DATE_COLUMNS.items(), _SOURCES, strict=True
    )
)
