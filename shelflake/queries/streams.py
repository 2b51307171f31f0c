"""Streaming queries. Each processes all available input into a new table and returns that table."""

from pyspark.sql import DataFrame, SparkSession

from shelflake import schemas
from shelflake.plans.chain import run_pipeline
from shelflake.queries.inputs import (
    LINES_CTE,
    REVENUE_EXPR,
    UNITS_EXPR,
    Tables,
    build_lines_cte,
)
from shelflake.queries.messages import PARSED_MESSAGES_CTE
from shelflake.queries.timelines import DEDUPED_PRICE_UPDATES_CTE
from shelflake.session import new_work_path
from shelflake.sources.lake import Lake
from shelflake.sources.tables import table_scan
from shelflake.sources.topic import read_topic_stream
from shelflake.streaming import medallion, resends, shoppers, totals
from shelflake.streaming.sinks import DRAIN, await_all


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream topic messages into the Bronze table."""
    path, checkpoint = _new_stream_paths(spark, "bronze")
    messages = read_topic_stream(spark, Tables(spark, data_dir).path("topic_messages"))
    await_all([medallion.stream_bronze(messages, path, checkpoint, DRAIN)])
    return table_scan(spark, path, schemas.BRONZE)


def silver_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze events into the Silver sales table."""
    path, checkpoint = _new_stream_paths(spark, "sales")
    bronze_path = Tables(spark, data_dir).path("raw_events")
    await_all([medallion.stream_sales(spark, bronze_path, path, checkpoint, DRAIN)])
    return table_scan(spark, path, schemas.SILVER)


SILVER_SALES_STREAM_SQL = (
    f"WITH {LINES_CTE} SELECT {', '.join(schemas.SILVER.names)} FROM sales"
)


def silver_returns_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream Bronze events into the Silver returns table."""
    path, checkpoint = _new_stream_paths(spark, "returns")
    bronze_path = Tables(spark, data_dir).path("raw_events")
    await_all([medallion.stream_returns(spark, bronze_path, path, checkpoint, DRAIN)])
    return table_scan(spark, path, schemas.SILVER)


SILVER_RETURNS_STREAM_SQL = (
    f"WITH {LINES_CTE} SELECT {', '.join(schemas.SILVER.names)} FROM returned"
)


def topic_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from the topic and return Gold totals by date and store."""
    topic_path = Tables(spark, data_dir).path("topic_messages")
    return run_pipeline(spark, topic_path, Lake.at(new_work_path(spark, "lake")))


TOPIC_TO_GOLD_SQL = f"""
WITH {PARSED_MESSAGES_CTE}, {build_lines_cte("parsed")}
SELECT business_date, store_id, count(DISTINCT (kafka_partition, kafka_offset)) AS event_count,
    count(*) FILTER (event_type = 'purchase') AS sale_lines,
    coalesce(sum(line_total) FILTER (event_type = 'purchase'), 0) AS total_sales,
    count(*) FILTER (event_type = 'return') AS return_lines,
    coalesce(sum(line_total) FILTER (event_type = 'return'), 0) AS total_returns
FROM lines GROUP BY ALL
"""


def stream_gold_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily sales per store, including late-arriving events."""
    path, checkpoint = _new_stream_paths(spark, "store-sales")
    await_all(
        [
            totals.keep_store_sales(
                Tables(spark, data_dir).bronze_stream, path, checkpoint
            )
        ]
    )
    return table_scan(spark, path, totals.STORE_SALES_SCHEMA, missing_ok=True)


STREAM_GOLD_STORE_SALES_SQL = f"""
WITH {LINES_CTE}
SELECT store_id, business_date, count(*) AS line_count, {UNITS_EXPR} AS units, {REVENUE_EXPR} AS total_sales
FROM sales GROUP BY ALL
"""


def stream_author_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily units and revenue per catalog author."""
    path, checkpoint = _new_stream_paths(spark, "author-sales")
    tables = Tables(spark, data_dir)
    await_all(
        [totals.keep_author_sales(tables.bronze_stream, tables.books, path, checkpoint)]
    )
    return totals.author_sales(spark, path)


STREAM_AUTHOR_SALES_SQL = f"""
WITH {LINES_CTE}
SELECT business_date, author, {UNITS_EXPR} AS total_quantity, {REVENUE_EXPR} AS total_revenue
FROM sales LEFT JOIN books USING (isbn) GROUP BY ALL
"""


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each store's events by type in hourly event-time windows."""
    path, checkpoint = _new_stream_paths(spark, "traffic")
    await_all(
        [
            totals.keep_hourly_traffic(
                Tables(spark, data_dir).bronze_stream, path, checkpoint
            )
        ]
    )
    return table_scan(spark, path, totals.HOURLY_TRAFFIC_SCHEMA, missing_ok=True)


STREAM_HOURLY_TRAFFIC_SQL = """
SELECT store_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS event_count,
    count(*) FILTER (event_type = 'browse') AS browse_count,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_count,
    count(*) FILTER (event_type = 'purchase') AS purchase_count,
    count(*) FILTER (event_type = 'return') AS return_count,
    count(*) FILTER (ingest_ts > event_ts + INTERVAL 1 HOUR) AS delayed_count
FROM raw_events WHERE event_ts IS NOT NULL GROUP BY ALL
"""


def stream_trending_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three books by units sold in each one-hour window, sliding every 15 minutes."""
    path, checkpoint = _new_stream_paths(spark, "trending")
    await_all(
        [
            totals.keep_window_units(
                Tables(spark, data_dir).bronze_stream, path, checkpoint
            )
        ]
    )
    return totals.trending_books(spark, path)


STREAM_TRENDING_BOOKS_SQL = f"""
WITH {LINES_CTE},
windowed AS (
    SELECT isbn, quantity,
        time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM sales WHERE event_ts IS NOT NULL AND isbn IS NOT NULL
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY {UNITS_EXPR} DESC, isbn)::INT AS place,
    isbn, {UNITS_EXPR} AS units
FROM windowed GROUP BY window_start, isbn HAVING units > 0 QUALIFY place <= 3
"""


def stream_current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert price updates to maintain the current price per store and book."""
    path, checkpoint = _new_stream_paths(spark, "prices")
    await_all(
        [
            totals.keep_current_prices(
                Tables(spark, data_dir).bronze_stream, path, checkpoint
            )
        ]
    )
    return totals.current_prices(spark, path)


STREAM_CURRENT_PRICES_SQL = f"""
WITH {LINES_CTE}, {DEDUPED_PRICE_UPDATES_CTE}
SELECT store_id, isbn, arg_max(price, event_ts) AS price, max(event_ts) AS updated_ts,
    sum(updates)::BIGINT AS update_count
FROM winners GROUP BY ALL
"""


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream so that each resent event appears only once."""
    path, checkpoint = _new_stream_paths(spark, "first-copies")
    await_all(
        [
            resends.keep_first_copies(
                Tables(spark, data_dir).bronze_stream, path, checkpoint
            )
        ]
    )
    return resends.first_copies(spark, path)


STREAM_DROP_RESENDS_SQL = f"""
SELECT DISTINCT {", ".join(schemas.EVENT.names)} FROM raw_events WHERE event_type IS NOT NULL
"""


def stream_cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each cart line item to its first purchase within the next hour, or flag it as abandoned."""
    path, checkpoint = _new_stream_paths(spark, "carts")
    await_all(
        [shoppers.keep_carts(Tables(spark, data_dir).bronze_stream, path, checkpoint)]
    )
    return shoppers.cart_outcomes(spark, path)


STREAM_CART_OUTCOMES_SQL = f"""
WITH {LINES_CTE}
SELECT *, purchase_ts IS NULL AS abandoned
FROM (
    SELECT customer_id, store_id, isbn, event_ts AS cart_ts, (
        SELECT min(s.event_ts) FROM sales s
        WHERE s.customer_id = c.customer_id AND s.isbn = c.isbn
            AND s.event_ts BETWEEN c.event_ts AND c.event_ts + INTERVAL 60 MINUTE
    ) AS purchase_ts
    FROM lines c
    WHERE event_type = 'add_to_cart' AND customer_id IS NOT NULL AND isbn IS NOT NULL
        AND event_ts IS NOT NULL
)
"""


def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's events into store visits using a 30-minute inactivity gap."""
    path, checkpoint = _new_stream_paths(spark, "visits")
    await_all(
        [shoppers.keep_visits(Tables(spark, data_dir).bronze_stream, path, checkpoint)]
    )
    return shoppers.customer_visits(spark, path)


STREAM_CUSTOMER_VISITS_SQL = f"""
WITH gaps AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY customer_id, store_id ORDER BY event_ts)
        AS gap
    FROM raw_events
    WHERE event_type IN {schemas.CUSTOMER_EVENT_TYPES} AND customer_id IS NOT NULL
        AND store_id IS NOT NULL AND event_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (
        PARTITION BY customer_id, store_id ORDER BY event_ts) AS visit
    FROM gaps
)
SELECT customer_id, store_id, min(event_ts) AS visit_start, max(event_ts) AS visit_end,
    count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchase_count,
    coalesce(sum(total_amount) FILTER (event_type = 'purchase'), 0) AS spent
FROM numbered GROUP BY customer_id, store_id, visit
"""


def _new_stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    """Return new output table and checkpoint paths for a streaming query."""
    work_dir = new_work_path(spark, name)
    return f"{work_dir}/table", f"{work_dir}/checkpoint"
