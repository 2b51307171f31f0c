"""Customer behavior: return matching, cohort retention, cart conversion and sessionization.

Many people can share one walk-in ID, so these operators must tolerate skew on ``customer_id``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, floor, when

from shelflake.functions.aggregates import total, sum_if
from shelflake.functions.dates import (
    event_date,
    minute_of_day,
    minutes_interval,
    week_start,
)
from shelflake.operators.events import filter_events_by_type, get_line_items_by_type
from shelflake.operators.joins import as_of_join
from shelflake.operators.ordered import PrecedingLast, add_running_aggregates
from shelflake.schemas import ADD_TO_CART, CUSTOMER_EVENT_TYPES, PURCHASE, RETURN

CART_CONVERSION_MINUTES = 60
VISIT_GAP_MINUTES = 30

_CUSTOMER_BOOK_KEYS = ("customer_id", "isbn")
_VISIT_KEYS = ("customer_id", "store_id")


def match_returns(bronze: DataFrame) -> DataFrame:
    """Match each returned line to the customer's latest prior purchase of the book, if any."""
    sale_columns = ["store_id", "unit_price"]
    lines = get_line_items_by_type(bronze, PURCHASE, RETURN).select(
        "event_type", *_CUSTOMER_BOOK_KEYS, "event_ts", "quantity", *sale_columns
    )
    return as_of_join(
        lines,
        col("event_type") == PURCHASE,
        _CUSTOMER_BOOK_KEYS,
        "event_ts",
        sale_columns,
    ).select(
        "store_id",
        *_CUSTOMER_BOOK_KEYS,
        "quantity",
        col("event_ts").alias("return_ts"),
        col("match.event_ts").alias("sale_ts"),
        col("match.store_id").alias("sale_store_id"),
        col("match.unit_price").alias("sale_price"),
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by week of first purchase."""
    week = col("week")
    cohort_week = col("cohort_week")
    cohort_size = F.max("active_customers").over(Window.partitionBy(cohort_week))
    return (
        sales.dropna(subset=["customer_id", "business_date"])
        .groupBy("customer_id", week_start(col("business_date")).alias("week"))
        .agg(total("line_total").alias("revenue"))
        .withColumn("cohort_week", F.min(week).over(Window.partitionBy("customer_id")))
        .groupBy(
            cohort_week,
            (datediff(week, cohort_week) / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .select(
            cohort_week,
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            (col("active_customers") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def build_cart_timeline(bronze: DataFrame) -> DataFrame:
    """Return cart and purchase lines with a customer, book and timestamp, flagged by ``is_cart``."""
    lines = get_line_items_by_type(bronze, ADD_TO_CART, PURCHASE).dropna(
        subset=[*_CUSTOMER_BOOK_KEYS, "event_ts"]
    )
    is_cart = (col("event_type") == ADD_TO_CART).alias("is_cart")
    return lines.select(
        "customer_id", "store_id", "isbn", "event_ts", "unit_price", is_cart
    )


def match_carts_to_purchases(timeline: DataFrame) -> DataFrame:
    """Add ``purchase_ts`` to each cart line: the first purchase within an hour, or null."""
    event_ts = col("event_ts")
    is_cart = col("is_cart")
    next_purchase_ts = col("next_purchase")
    latest_first = [event_ts.desc(), is_cart]
    with_next_purchase = add_running_aggregates(
        timeline,
        _CUSTOMER_BOOK_KEYS,
        latest_first,
        next_purchase=PrecedingLast(when(~is_cart, event_ts)),
    )
    is_converted = is_cart & (
        next_purchase_ts <= event_ts + minutes_interval(CART_CONVERSION_MINUTES)
    )
    return with_next_purchase.withColumn(
        "purchase_ts", when(is_converted, next_purchase_ts)
    ).drop("next_purchase")


def get_visit_events(bronze: DataFrame) -> DataFrame:
    """Return the customer events with a non-null customer, store and timestamp."""
    events = filter_events_by_type(bronze, *CUSTOMER_EVENT_TYPES).dropna(
        subset=[*_VISIT_KEYS, "event_ts"]
    )
    return events.select(*_VISIT_KEYS, "event_ts", "event_type", "total_amount")


def visit_pieces(events: DataFrame) -> DataFrame:
    """Pre-aggregate :func:`get_visit_events` into partial visits by 30-minute tumbling window.

    Events in the same window always belong to one visit, so they can be combined before any
    shuffle. Even a skewed customer ID produces at most 48 partial visits per store and day.
    """
    event_ts = col("event_ts")
    is_purchase = col("event_type") == PURCHASE
    time_bucket = floor(minute_of_day(event_ts) / VISIT_GAP_MINUTES).alias("slot")
    return (
        events.groupBy(
            *_VISIT_KEYS, event_date(event_ts).alias("visit_date"), time_bucket
        )
        .agg(
            F.min(event_ts).alias("visit_start"),
            F.max(event_ts).alias("visit_end"),
            count("*").alias("event_count"),
            count_if(is_purchase).alias("purchase_count"),
            sum_if(is_purchase, "total_amount").alias("spent"),
        )
        .drop("slot")
    )


def merge_visits(
    partial_visits: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Merge partial visits that overlap or are at most 30 minutes apart, per ``extra_keys`` group."""
    keys = [*_VISIT_KEYS, *extra_keys]
    visit_window = Window.partitionBy(*keys).orderBy("visit_start", "visit_end")
    max_previous_end = F.max("visit_end").over(
        visit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_visit = col("visit_start") > max_previous_end + minutes_interval(
        VISIT_GAP_MINUTES
    )
    return (
        partial_visits.withColumn("after_gap", is_new_visit)
        .withColumn("visit_no", count_if("after_gap").over(visit_window))
        .groupBy(*keys, "visit_no")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            *[
                F.sum(name).alias(name)
                for name in ("event_count", "purchase_count", "spent")
            ],
        )
        .drop("visit_no")
    )


def is_near_midnight() -> Column:
    """Check if a single-day visit is close enough to midnight to extend into an adjacent day."""
    gap = minutes_interval(VISIT_GAP_MINUTES)
    return event_date(col("visit_start") - gap) != event_date(col("visit_end") + gap)
