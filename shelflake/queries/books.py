"""Book-level sales queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import books
from shelflake.queries.inputs import (
    REPORT_WINDOW_PREDICATE,
    LINES_CTE,
    REPORT_DAY,
    REVENUE_EXPR,
    UNITS_EXPR,
    Tables,
)
from shelflake.schemas import CUSTOMER_EVENT_TYPES

_BOOK_EVENTS_CTE = """
mentions AS (SELECT *, unnest(list_distinct([item.isbn FOR item IN items])) AS isbn FROM raw_events)
"""


def book_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each book was browsed, added to a cart, purchased and returned."""
    return books.conversion_funnel(Tables(spark, data_dir).bronze)


BOOK_CONVERSION_FUNNEL_SQL = f"""
WITH {_BOOK_EVENTS_CTE}
SELECT isbn, count(*) FILTER (event_type = 'browse') AS browse_count,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    count(*) FILTER (event_type = 'return') AS return_count,
    cart_count / nullif(browse_count, 0) AS cart_rate,
    purchase_count / nullif(cart_count, 0) AS purchase_rate
FROM mentions WHERE event_type IN {CUSTOMER_EVENT_TYPES} GROUP BY isbn
"""


def unsold_books(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Return catalog books with no sales in the report window, and so no sales score update."""
    tables = Tables(spark, data_dir)
    return books.unsold_books(tables.bronze, tables.books, day)


UNSOLD_BOOKS_SQL = f"""
WITH {_BOOK_EVENTS_CTE}, sold AS (SELECT * FROM mentions WHERE event_type = 'purchase')
SELECT isbn, genre, sales_popularity,
    (SELECT max(business_date) FROM sold s WHERE s.isbn = b.isbn AND business_date < '{REPORT_DAY}')
        AS last_sold,
    (SELECT count(*) FROM mentions m
        WHERE m.isbn = b.isbn AND event_type = 'browse' AND {REPORT_WINDOW_PREDICATE}) AS browse_count
FROM books b WHERE isbn NOT IN (SELECT isbn FROM sold WHERE {REPORT_WINDOW_PREDICATE})
"""


def book_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate of each book and of its genre."""
    tables = Tables(spark, data_dir)
    return books.return_rates(tables.bronze, tables.books)


BOOK_RETURN_RATES_SQL = f"""
WITH {LINES_CTE},
per_book AS (
    SELECT isbn, b.genre,
        coalesce(sum(quantity) FILTER (event_type = 'purchase'), 0)::BIGINT AS units_sold,
        coalesce(sum(quantity) FILTER (event_type = 'return'), 0)::BIGINT AS units_returned
    FROM lines LEFT JOIN books b USING (isbn)
    WHERE isbn IS NOT NULL AND event_type IN ('purchase', 'return') GROUP BY ALL
)
SELECT *, if(units_sold > 0, units_returned / units_sold, NULL) AS return_rate,
    if(sum(units_sold) OVER kin > 0, sum(units_returned) OVER kin / sum(units_sold) OVER kin, NULL)
        AS genre_return_rate
FROM per_book WINDOW kin AS (PARTITION BY genre)
"""


def revenue_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sold books by revenue and assign ABC classes by cumulative revenue share."""
    return books.classify_abc(Tables(spark, data_dir).sales)


REVENUE_ABC_CLASSES_SQL = f"""
WITH {LINES_CTE},
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(cents) OVER best AS so_far,
        sum(cents) OVER () AS overall
    FROM (SELECT isbn, round({REVENUE_EXPR} * 100)::BIGINT AS cents FROM sales GROUP BY isbn)
    WHERE isbn IS NOT NULL AND cents > 0 WINDOW best AS (ORDER BY cents DESC, isbn)
)
SELECT isbn, cents / 100 AS revenue, place, so_far / overall AS cumulative_share,
    CASE
        WHEN (so_far - cents) * 100 < overall * 80 THEN 'A'
        WHEN (so_far - cents) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
"""


def weekly_sales_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weekly bestsellers per genre across stores, with prior-week rank and weeks listed."""
    tables = Tables(spark, data_dir)
    return books.weekly_bestsellers(tables.sales, tables.books)


WEEKLY_SALES_CHART_SQL = f"""
WITH {LINES_CTE},
weekly AS (
    SELECT date_trunc('week', business_date)::DATE AS week_start, b.genre, isbn, {UNITS_EXPR} AS units
    FROM sales JOIN books b USING (isbn)
    WHERE business_date IS NOT NULL AND b.genre IS NOT NULL GROUP BY ALL HAVING units > 0
),
chart AS (
    SELECT week_start, genre,
        row_number() OVER (PARTITION BY week_start, genre ORDER BY units DESC, isbn)::INT AS place,
        isbn, units
    FROM weekly QUALIFY place <= 15
)
SELECT *,
    (SELECT place FROM chart WHERE isbn = c.isbn AND week_start = c.week_start - 7) AS last_place,
    (SELECT count(*) FROM chart WHERE isbn = c.isbn AND week_start <= c.week_start)::INT
        AS weeks_on_list
FROM chart c
"""


def sales_by_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales across editions that share a title and author but have different ISBNs."""
    tables = Tables(spark, data_dir)
    return books.sales_by_work(tables.sales, tables.books)


SALES_BY_WORK_SQL = rf"""
WITH {LINES_CTE},
editions AS (
    SELECT isbn, trim(regexp_replace(lower(title), '[\s\pZ]+', ' ', 'g')) AS name,
        trim(regexp_replace(lower(author), '[\s\pZ]+', ' ', 'g')) AS writer,
        if(name <> '' AND writer <> '', [name, writer], [isbn]) AS work
    FROM books
)
SELECT min(isbn) AS work_isbn, count(DISTINCT isbn) AS edition_count, {UNITS_EXPR} AS units,
    {REVENUE_EXPR} AS revenue
FROM editions LEFT JOIN sales USING (isbn) GROUP BY work
"""


def catalog_sales_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sold ISBNs that are missing from the catalog or differ from it in title or genre."""
    tables = Tables(spark, data_dir)
    return books.find_catalog_mismatches(tables.sales, tables.books)


CATALOG_SALES_MISMATCHES_SQL = f"""
WITH {LINES_CTE}
SELECT s.isbn, b.isbn IS NOT NULL AS in_catalog, count(*) AS line_count,
    count(b.isbn) FILTER (s.title IS DISTINCT FROM b.title) AS title_mismatches,
    count(b.isbn) FILTER (s.genre IS DISTINCT FROM b.genre) AS genre_mismatches,
    {REVENUE_EXPR} AS revenue
FROM sales s LEFT JOIN books b ON s.isbn = b.isbn WHERE s.isbn IS NOT NULL
GROUP BY s.isbn, b.isbn HAVING NOT in_catalog OR title_mismatches > 0 OR genre_mismatches > 0
"""


def inventory_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running stock change per store and book from adjustments, sales and returns."""
    return books.inventory_balance(Tables(spark, data_dir).bronze)


INVENTORY_DAILY_BALANCE_SQL = f"""
WITH {LINES_CTE},
movements AS (
    SELECT store_id, isbn, business_date,
        sum(if(event_type = 'inventory_adjustment', quantity, 0))::BIGINT AS adjusted_units,
        sum(if(event_type = 'purchase', quantity, 0))::BIGINT AS sold_units,
        sum(if(event_type = 'return', quantity, 0))::BIGINT AS returned_units
    FROM lines
    WHERE event_type IN ('inventory_adjustment', 'purchase', 'return') AND store_id IS NOT NULL
        AND isbn IS NOT NULL AND business_date IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(adjusted_units + returned_units - sold_units) OVER (
    PARTITION BY store_id, isbn ORDER BY business_date)::BIGINT AS balance
FROM movements
"""
