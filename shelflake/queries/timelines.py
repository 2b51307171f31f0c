"""Temporal queries: price history, as-of joins and cohort retention."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import prices, shoppers
from shelflake.queries.inputs import LINES_CTE, Tables

# The `winners` CTE deduplicates price updates, keeping the lowest price per store, ISBN and timestamp.
DEDUPED_PRICE_UPDATES_CTE = """
winners AS (
    SELECT store_id, isbn, event_ts, min(unit_price) AS price, count(*) AS updates FROM lines
    WHERE event_type = 'price_update' AND store_id IS NOT NULL AND isbn IS NOT NULL
        AND event_ts IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL
)"""


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price validity intervals (SCD Type 2) for each store and book."""
    return prices.price_intervals(
        prices.get_price_updates(Tables(spark, data_dir).bronze)
    )


PRICE_INTERVALS_SQL = f"""
WITH {LINES_CTE}, {DEDUPED_PRICE_UPDATES_CTE}
SELECT store_id, isbn, event_ts AS valid_from,
    lead(event_ts) OVER (PARTITION BY store_id, isbn ORDER BY event_ts) AS valid_to,
    price, previous_price
FROM (
    SELECT *, lag(price) OVER (PARTITION BY store_id, isbn ORDER BY event_ts) AS previous_price
    FROM winners QUALIFY price IS DISTINCT FROM previous_price
)
"""


def sales_at_posted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sales line item's unit price with the store's posted price at the time of sale."""
    tables = Tables(spark, data_dir)
    return prices.sales_at_posted_price(tables.bronze, tables.books)


SALES_AT_POSTED_PRICE_SQL = f"""
WITH {LINES_CTE}, {DEDUPED_PRICE_UPDATES_CTE},
priced AS (
    SELECT *, (
        SELECT arg_max(w.price, w.event_ts) FROM winners w
        WHERE w.store_id = s.store_id AND w.isbn = s.isbn AND w.event_ts <= s.event_ts
    ) AS updated
    FROM sales s WHERE isbn IS NOT NULL
)
SELECT store_id, event_ts, isbn, quantity, unit_price, coalesce(updated, price) AS posted_price,
    CASE WHEN updated IS NOT NULL THEN 'update' WHEN price IS NULL THEN 'none' ELSE 'catalog' END
        AS price_source,
    abs(unit_price - posted_price) > 0.005 AS differs
FROM priced LEFT JOIN books USING (isbn)
"""


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned line item to the customer's latest purchase of that book as of the return."""
    return shoppers.match_returns(Tables(spark, data_dir).bronze)


RETURNS_MATCHED_TO_SALES_SQL = f"""
WITH {LINES_CTE}
SELECT r.store_id, r.customer_id, r.isbn, r.quantity, r.event_ts AS return_ts,
    s.event_ts AS sale_ts, s.store_id AS sale_store_id, s.unit_price AS sale_price
FROM (SELECT *, row_number() OVER () AS line_no FROM returned) r
LEFT JOIN sales s ON s.customer_id = r.customer_id AND s.isbn = r.isbn AND s.event_ts <= r.event_ts
QUALIFY row_number() OVER (
    PARTITION BY line_no ORDER BY s.event_ts DESC, s.store_id, s.unit_price) = 1
"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and revenue for customer cohorts defined by first purchase week."""
    return shoppers.compute_cohort_retention(Tables(spark, data_dir).sales)


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {LINES_CTE},
bought AS (
    SELECT customer_id, line_total, date_trunc('week', business_date)::DATE AS week,
        min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM sales WHERE customer_id IS NOT NULL AND business_date IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    coalesce(sum(line_total), 0) AS revenue
FROM bought JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""
