"""Store-level sales queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import stores
from shelflake.queries.inputs import (
    DATE_SPINE_SUBQUERY,
    FIRST_DAY,
    LAST_DAY,
    LINES_CTE,
    REVENUE_EXPR,
    UNITS_EXPR,
    Tables,
)

_STORE_CALENDAR_CTE = f"""
calendar AS (
    SELECT store_id, day AS business_date, (
        SELECT round({REVENUE_EXPR}, 2) FROM sales WHERE store_id = s.store_id AND business_date = day
    ) AS total_sales
    FROM stores s, ({DATE_SPINE_SUBQUERY})
)"""


def selling_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales with the store dimension to find stores without sales and unknown store IDs."""
    tables = Tables(spark, data_dir)
    return stores.reconcile_stores(tables.sales, tables.stores)


SELLING_STORES_SQL = f"""
WITH {LINES_CTE}
SELECT store_id, bool_or(on_list) AS listed, bool_or(NOT on_list) AS has_sales
FROM (SELECT store_id, true AS on_list FROM stores UNION ALL SELECT store_id, false FROM sales)
GROUP BY store_id
"""


def net_sales_by_store_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net sales (gross sales minus returns) by store and business date."""
    return stores.net_sales(Tables(spark, data_dir).bronze)


NET_SALES_BY_STORE_DAY_SQL = f"""
WITH {LINES_CTE}
SELECT store_id, business_date, coalesce(sum(line_total) FILTER (sign = 1), 0) AS gross_sales,
    coalesce(sum(line_total) FILTER (sign = -1), 0) AS returned_amount,
    round(gross_sales - returned_amount, 2) AS net_sales,
    coalesce(sum(sign * quantity), 0)::BIGINT AS net_units
FROM (SELECT *, 1 AS sign FROM sales UNION ALL SELECT *, -1 FROM returned)
GROUP BY store_id, business_date
"""


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate end-of-day store totals that missed sales ingested after the business date."""
    return stores.restated_sales(Tables(spark, data_dir).bronze)


LATE_SALES_RESTATEMENT_SQL = f"""
WITH {LINES_CTE}
SELECT business_date, store_id, coalesce(sum(line_total) FILTER (delay <= 0), 0) AS reported_sales,
    {REVENUE_EXPR} AS final_sales, count(*) FILTER (delay > 0) AS late_lines,
    max(delay)::INT AS max_days_late
FROM (SELECT *, ingest_ts::DATE - business_date AS delay FROM sales)
GROUP BY ALL HAVING late_lines > 0
"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard sales cube over store, genre and week, including all subtotals."""
    return stores.sales_cube(Tables(spark, data_dir).sales)


SALES_CUBE_SQL = f"""
WITH {LINES_CTE}
SELECT grouping(store_id) = 1 AS all_stores, grouping(genre) = 1 AS all_genres,
    grouping(week_start) = 1 AS all_weeks, store_id, genre, week_start, count(*) AS line_count,
    {UNITS_EXPR} AS units, {REVENUE_EXPR} AS revenue, count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, date_trunc('week', business_date)::DATE AS week_start FROM sales)
GROUP BY CUBE (store_id, genre, week_start) HAVING count(*) > 0
"""


def payment_loyalty_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each store's purchases by payment method and loyalty membership."""
    return stores.payment_mix(Tables(spark, data_dir).bronze)


PAYMENT_LOYALTY_MIX_SQL = """
SELECT store_id, payment_method, loyalty_member, count(*) AS purchase_count,
    coalesce(sum(total_amount), 0) AS takings, avg(total_amount) AS avg_purchase,
    count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS store_share
FROM raw_events WHERE event_type = 'purchase' GROUP BY store_id, payment_method, loyalty_member
"""


def store_sales_moving_average(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Return gap-filled daily sales per store with a trailing average, month-to-date total and 7-day lag."""
    tables = Tables(spark, data_dir)
    return stores.add_rolling_metrics(
        stores.build_store_calendar(tables.sales, tables.stores, start_date, end_date)
    )


STORE_SALES_MOVING_AVERAGE_SQL = f"""
WITH {LINES_CTE}, {_STORE_CALENDAR_CTE}
SELECT *, avg(total_sales) OVER (series ROWS 7 PRECEDING) AS trailing_avg,
    sum(total_sales) OVER (PARTITION BY store_id, month(business_date) ORDER BY business_date)
        AS month_to_date,
    lag(total_sales, 7) OVER series AS week_ago_sales
FROM calendar WINDOW series AS (PARTITION BY store_id ORDER BY business_date)
"""


def store_sales_anomalies(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Detect daily sales outliers relative to each store's median for the same day of the week."""
    tables = Tables(spark, data_dir)
    return stores.detect_sales_anomalies(
        stores.build_store_calendar(tables.sales, tables.stores, start_date, end_date)
    )


STORE_SALES_ANOMALIES_SQL = f"""
WITH {LINES_CTE}, {_STORE_CALENDAR_CTE},
centred AS (
    SELECT *, round(total_sales * 100) AS cents,
        median(cents) OVER (PARTITION BY store_id, dayofweek(business_date)) AS usual
    FROM calendar
),
scaled AS (
    SELECT *, median(abs(cents - usual)) OVER (PARTITION BY store_id, dayofweek(business_date))
        AS deviation
    FROM centred
)
SELECT store_id, business_date, total_sales, usual / 100 AS usual_sales, deviation / 100 AS spread,
    (cents - usual) / deviation AS score
FROM scaled WHERE deviation > 0 AND abs(cents - usual) > 5 * deviation
"""


def store_genre_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of catalog books sold per store and featured genre, including genres with no books."""
    tables = Tables(spark, data_dir)
    return stores.genre_coverage(tables.stores, tables.books, tables.sales)


STORE_GENRE_COVERAGE_SQL = f"""
WITH {LINES_CTE},
featured AS (SELECT DISTINCT store_id, unnest(genres) AS genre FROM stores),
sold AS (SELECT store_id, b.genre, isbn, quantity FROM sales JOIN books b USING (isbn))
SELECT store_id, f.genre, (SELECT count(*) FROM books b WHERE b.genre = f.genre) AS catalog_books,
    count(DISTINCT isbn) AS books_sold, {UNITS_EXPR} AS units,
    books_sold / nullif((SELECT count(*) FROM books b WHERE b.genre = f.genre), 0) AS coverage
FROM featured f LEFT JOIN sold USING (store_id, genre)
WHERE f.genre IS NOT NULL GROUP BY store_id, f.genre
"""


def store_event_silences(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Find event gaps of over 30 minutes in each store's trading hours, which suggest point-of-sale outages."""
    tables = Tables(spark, data_dir)
    return stores.find_event_gaps(tables.bronze, tables.stores, start_date, end_date)


STORE_EVENT_SILENCES_SQL = f"""
WITH open AS (
    SELECT store_id, day, day + INTERVAL 8 HOUR AS opening, day + INTERVAL 17 HOUR AS closing
    FROM stores, ({DATE_SPINE_SUBQUERY})
),
marks AS (
    SELECT store_id, day, unnest([opening, closing]) AS mark FROM open
    UNION SELECT store_id, day, event_ts FROM open JOIN raw_events USING (store_id)
    WHERE event_ts BETWEEN opening AND closing
)
SELECT store_id, day AS silence_date,
    lag(mark) OVER (PARTITION BY store_id, day ORDER BY mark) AS silence_start, mark AS silence_end,
    (epoch_us(silence_end) - epoch_us(silence_start)) / 6e7 AS silent_minutes
FROM marks QUALIFY silent_minutes > 30
"""
