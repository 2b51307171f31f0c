"""Queries over the daily catalog snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import history
from shelflake.queries.inputs import INSPECTED_DAY, Tables


def popularity_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot with its combined popularity and the change since the previous one."""
    return history.popularity_deltas(Tables(spark, data_dir).history)


POPULARITY_DELTAS_SQL = """
SELECT *, combined_popularity - prev_popularity AS popularity_delta
FROM (
    SELECT *, lag(combined_popularity) OVER (
        PARTITION BY isbn ORDER BY snapshot_date, combined_popularity DESC NULLS LAST, title,
            base_popularity, real_world_popularity, sales_popularity) AS prev_popularity
    FROM (
        SELECT *, base_popularity + real_world_popularity + sales_popularity AS combined_popularity
        FROM books_history
    )
)
"""


def catalog_as_of(
    spark: SparkSession, data_dir: str, day: date = INSPECTED_DAY
) -> DataFrame:
    """Return each book's title and scores as of the end of ``day``."""
    return history.catalog_as_of(Tables(spark, data_dir).history, day)


CATALOG_AS_OF_SQL = f"""
SELECT * FROM books_history WHERE snapshot_date <= '{INSPECTED_DAY}'
QUALIFY row_number() OVER (
    PARTITION BY isbn
    ORDER BY snapshot_date DESC, base_popularity, real_world_popularity, sales_popularity, title
) = 1
"""


def title_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a book's title with its validity period (SCD Type 2)."""
    return history.title_versions(Tables(spark, data_dir).history)


TITLE_VERSIONS_SQL = """
WITH changes AS (
    SELECT isbn, snapshot_date, min(title) AS title FROM books_history WHERE title IS NOT NULL
    GROUP BY isbn, snapshot_date
    QUALIFY min(title) IS DISTINCT FROM
        lag(min(title)) OVER (PARTITION BY isbn ORDER BY snapshot_date)
)
SELECT isbn, (row_number() OVER book)::INT AS version_no, title, snapshot_date AS valid_from,
    lead(snapshot_date) OVER book AS valid_to
FROM changes WINDOW book AS (PARTITION BY isbn ORDER BY snapshot_date)
"""


def history_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and conflicting book snapshots per calendar date."""
    return history.audit_snapshots(Tables(spark, data_dir).history)


HISTORY_SNAPSHOT_AUDIT_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
        AS snapshot_date
    FROM books_history
),
debuts AS (SELECT isbn, min(snapshot_date) AS debut FROM books_history GROUP BY isbn),
recorded AS (
    SELECT isbn, snapshot_date, count(*) AS n, count(DISTINCT h) AS variants
    FROM books_history h GROUP BY ALL
)
SELECT snapshot_date, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS book_count,
    count(*) FILTER (n IS NULL) AS missing_books, count(*) FILTER (n > 1) AS repeated_books,
    count(*) FILTER (variants > 1) AS conflicting_books
FROM days JOIN debuts ON debut <= snapshot_date LEFT JOIN recorded USING (isbn, snapshot_date)
GROUP BY snapshot_date
"""
