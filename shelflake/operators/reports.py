"""Sales metrics for the end-of-day report, computed from Silver sales lines.

Sales are gross: returns are not subtracted. Lines with a null store, book or author form their own
group. Ranking ties are broken by ascending key, nulls last.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, explode, lit

from shelflake.functions.aggregates import total
from shelflake.functions.dates import LOOKBACK_DAYS, event_date, report_dates
from shelflake.operators.periods import (
    filter_date_range,
    filter_by_date,
    filter_trailing_window,
)
from shelflake.operators.ranking import get_top_k_per_group, get_top_k


def preaggregate_sales(sales: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sum sales to one row per key. The result can replace the input in any sum over those keys."""
    return sales.groupBy(*keys).agg(
        total("quantity").alias("quantity"), total("line_total").alias("line_total")
    )


def total_sales_today(sales: DataFrame, day: date) -> DataFrame:
    """Return the day's gross sales as a single row."""
    return filter_by_date(sales, day).agg(
        total("line_total").alias("total_sales_today")
    )


def store_sales_trailing(
    sales: DataFrame, day: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Sum gross sales per store and date in the trailing window, omitting days with no lines."""
    trailing_sales = filter_trailing_window(sales, day, lookback_days)
    return trailing_sales.groupBy("store_id", "business_date").agg(
        total("line_total").alias("total_sales")
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Sum chain-wide gross sales per business date."""
    by_date = sales.groupBy(col("business_date").alias("sales_date"))
    return by_date.agg(total("line_total").alias("total_sales"))


def daily_sales_by_store(sales: DataFrame) -> DataFrame:
    """Sum gross sales per store and calendar date of the event."""
    by_store = sales.groupBy(
        "store_id", event_date(col("event_ts")).alias("sales_date")
    )
    return by_store.agg(total("line_total").alias("total_sales"))


def distinct_stores(sales: DataFrame) -> DataFrame:
    """Return the distinct stores that have sales lines."""
    return sales.select("store_id").distinct()


def sales_trend(sales: DataFrame) -> DataFrame:
    """Compute chain-wide and per-store daily sales in one scan, labeled by ``grain``."""
    event_day = event_date(col("event_ts")).alias("event_ts")
    daily_totals = preaggregate_sales(sales, ["store_id", "business_date", event_day])
    store_sales = daily_sales_by_store(daily_totals).select(
        lit("store").alias("grain"), "*"
    )
    chain_sales = daily_sales(daily_totals).withColumn("grain", lit("chain"))
    return store_sales.unionByName(chain_sales, allowMissingColumns=True)


def enrich_with_authors(sales: DataFrame, books: DataFrame) -> DataFrame:
    """Add ``in_catalog`` and the current catalog's ``author`` to every line."""
    authors = books.select("isbn", lit(True).alias("in_catalog"), "author")
    return sales.join(authors, "isbn", "left").fillna({"in_catalog": False})


def daily_sales_by_author(sales: DataFrame, books: DataFrame) -> DataFrame:
    """Sum units and revenue per business date and author."""
    daily_book_sales = enrich_with_authors(
        preaggregate_sales(sales, ["isbn", "business_date"]), books
    )
    return _aggregate_sales(daily_book_sales, "business_date", "author")


def top_books(sales: DataFrame, day: date, k: int = 3) -> DataFrame:
    """Return a day's top ``k`` books by units sold. Each spelling of a title ranks separately."""
    books = _aggregate_sales(filter_by_date(sales, day), "isbn", "title")
    return get_top_k(books, _order_by_units_desc("isbn", "title"), k)


def top_books_per_store_day(sales: DataFrame, k: int = 3) -> DataFrame:
    """Compute :func:`top_books` for each store and business date."""
    dated_sales = sales.filter(col("business_date").isNotNull())
    books = _aggregate_sales(dated_sales, "store_id", "business_date", "isbn", "title")
    return get_top_k_per_group(
        books, ["store_id", "business_date"], _order_by_units_desc("isbn", "title"), k
    )


def top_authors(
    sales: DataFrame,
    books: DataFrame,
    day: date,
    k: int = 5,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the top ``k`` authors by units sold in the trailing window.

    Lines are pre-aggregated per book so that bestsellers do not skew the join.
    """
    book_sales = preaggregate_sales(
        filter_trailing_window(sales, day, lookback_days), ["isbn"]
    )
    author_sales = _aggregate_sales(enrich_with_authors(book_sales, books), "author")
    return get_top_k(author_sales, _order_by_units_desc("author"), k)


def top_authors_by_report_date(
    sales: DataFrame,
    books: DataFrame,
    start_date: date,
    end_date: date,
    k: int = 5,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute :func:`top_authors` for each report date in a range, in one scan of the sales."""
    sales_in_range = filter_date_range(
        sales, start_date - timedelta(days=lookback_days), end_date
    )
    window_end_dates = report_dates(
        col("business_date"), start_date, end_date, lookback_days
    )
    author_sales = (
        daily_sales_by_author(sales_in_range, books)
        .withColumn("report_date", explode(window_end_dates))
        .groupBy("report_date", "author")
        .agg(*[F.sum(name).alias(name) for name in ("total_quantity", "total_revenue")])
    )
    return get_top_k_per_group(
        author_sales, ["report_date"], _order_by_units_desc("author"), k
    )


def _aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    column_mapping = {"quantity": "total_quantity", "line_total": "total_revenue"}
    return preaggregate_sales(sales, keys).withColumnsRenamed(column_mapping)


def _order_by_units_desc(*tie_breakers: str) -> list[Column]:
    return [desc("total_quantity"), *map(asc_nulls_last, tie_breakers)]
