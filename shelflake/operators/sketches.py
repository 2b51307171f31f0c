"""Approximate aggregations using mergeable sketches of bounded size."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from shelflake.functions.dates import LOOKBACK_DAYS, report_dates
from shelflake.operators.events import filter_events_by_type
from shelflake.operators.periods import filter_date_range
from shelflake.schemas import PURCHASE

_PERCENTILES = (25, 50, 75, 99)
_COUNTERS_PER_FREQUENT_BOOK = 10


def estimate_purchase_quantiles(bronze: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quartiles and p99 of purchase value per store, with rank error ``1/accuracy``."""
    quantiles = [percent / 100 for percent in _PERCENTILES]
    quantile_columns = [
        col("values")[i].alias(f"p{percent}") for i, percent in enumerate(_PERCENTILES)
    ]
    return (
        filter_events_by_type(bronze, PURCHASE)
        .filter(col("total_amount").isNotNull())
        .groupBy("store_id")
        .agg(
            count("*").alias("purchase_count"),
            percentile_approx("total_amount", quantiles, accuracy).alias("values"),
        )
        .select("store_id", "purchase_count", *quantile_columns)
    )


def estimate_frequent_books(bronze: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the books that appear in at least ``min_share`` of each event type's lines.

    Books below half that share are never returned. The frequent-items sketch has an error of at
    most ``3.5 / num_counters`` of the lines. At the size used here, that is under a quarter of
    ``min_share``, which is the margin on either side of the cutoff.
    """
    num_candidates = round(2 / min_share)
    num_counters = num_candidates * _COUNTERS_PER_FREQUENT_BOOK
    frequent_items = call_function(
        "approx_top_k", col("isbn"), lit(num_candidates), lit(num_counters)
    )
    return (
        bronze.select("event_type", explode("items.isbn").alias("isbn"))
        .dropna()
        .groupBy("event_type")
        .agg(frequent_items.alias("frequent"), count("*").alias("kind_lines"))
        .select(
            "event_type",
            inline("frequent").alias("isbn", "line_estimate"),
            "kind_lines",
        )
        .filter(col("line_estimate") >= 0.75 * min_share * col("kind_lines"))
    )


def build_daily_customer_sketches(bronze: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog customer sketch per store and date, with ``2**precision`` registers."""
    valid_events = bronze.dropna(subset=["store_id", "customer_id", "business_date"])
    # Hash the ID first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), precision)
    return valid_events.groupBy("store_id", "business_date").agg(
        sketch.alias("customers")
    )


def estimate_trailing_customers(
    sketches: DataFrame,
    start_date: date,
    end_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Merge daily sketches to estimate distinct customers per store in each report date's window."""
    window_end_dates = report_dates(
        col("business_date"), start_date, end_date, lookback_days
    )
    return (
        filter_date_range(
            sketches, start_date - timedelta(days=lookback_days), end_date
        )
        .withColumn("report_date", explode(window_end_dates))
        .groupBy("store_id", "report_date")
        .agg(hll_sketch_estimate(hll_union_agg("customers")).alias("customer_estimate"))
    )
