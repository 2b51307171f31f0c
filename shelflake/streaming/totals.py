"""Dashboard tables, updated incrementally from a stream of Bronze events.

Totals per store and day or hour have low cardinality, so they stay in Spark's state store
indefinitely and each batch upserts those that changed. Totals per author or book grow with the
catalog, so they are stored only in the table, and each batch writes just its increments.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    pmod,
    struct,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from shelflake.functions.aggregates import total
from shelflake.functions.dates import event_date, minutes_interval
from shelflake.operators.events import counts_by_event_type, silver_sales
from shelflake.operators.joins import lookup_join
from shelflake.operators.prices import PRICE_KEYS, get_price_updates
from shelflake.operators.ranking import get_top_k_per_group
from shelflake.operators.reports import daily_sales_by_author
from shelflake.session import with_session_settings
from shelflake.streaming.sinks import DRAIN, FOLD_EVERY, MergeRule, Trigger

STORE_SALES_SCHEMA = "store_id string, business_date date, line_count long, units long, total_sales double"
HOURLY_TRAFFIC_SCHEMA = (
    "store_id string, hour_start timestamp_ntz, event_count long, browse_count long, "
    "cart_count long, purchase_count long, return_count long, delayed_count long"
)
AUTHOR_SALES_SCHEMA = (
    "business_date date, author string, total_quantity long, total_revenue double"
)
WINDOW_UNITS_SCHEMA = "window_start timestamp_ntz, isbn string, units long"
CURRENT_PRICES_SCHEMA = "store_id string, isbn string, price double, updated_ts timestamp_ntz, update_count long"

_STATE_PARTITIONS = 8


def keep_store_sales(
    bronze: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN
) -> StreamingQuery:
    """Maintain line counts, units and sales per store and business date (:data:`STORE_SALES_SCHEMA`)."""
    totals_df = (
        silver_sales(bronze)
        .groupBy("store_id", "business_date")
        .agg(
            count("*").alias("line_count"),
            total("quantity").alias("units"),
            total("line_total").alias("total_sales"),
        )
    )
    keys = ["store_id", "business_date"]
    return _upsert_totals(totals_df, keys, "business_date", path, checkpoint, trigger)


def keep_hourly_traffic(
    bronze: DataFrame, path: str, checkpoint: str, trigger: Trigger = DRAIN
) -> StreamingQuery:
    """Maintain event counts per store and hour (:data:`HOURLY_TRAFFIC_SCHEMA`).

    An event counts as delayed if it was ingested more than an hour after its event time.
    """
    is_delayed = col("ingest_ts") > col("event_ts") + minutes_interval(60)
    hour_start = col("window.start")
    totals_df = (
        bronze.groupBy("store_id", window("event_ts", "1 hour"))
        .agg(
            count("*").alias("event_count"),
            *counts_by_event_type(),
            count_if(is_delayed).alias("delayed_count"),
        )
        .withColumns({"hour_start": hour_start, "event_date": event_date(hour_start)})
        .drop("window")
    )
    keys = ["store_id", "hour_start"]
    return _upsert_totals(totals_df, keys, "event_date", path, checkpoint, trigger)


def keep_author_sales(
    bronze: DataFrame,
    books: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = DRAIN,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Maintain daily sales totals for the authors in ``books``. Read with :func:`author_sales`."""
    rule = MergeRule(
        "business_date",
        _merge_author_totals,
        partial(daily_sales_by_author, books=books),
    )
    sales_df = silver_sales(bronze).select(
        "business_date", "isbn", "quantity", "line_total"
    )
    return rule.start(sales_df, path, checkpoint, trigger, fold_every)


def author_sales(spark: SparkSession, path: str) -> DataFrame:
    """Read the current daily sales totals per author (:data:`AUTHOR_SALES_SCHEMA`)."""
    return MergeRule("business_date", _merge_author_totals).read(
        spark, path, AUTHOR_SALES_SCHEMA
    )


def keep_window_units(
    bronze: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = DRAIN,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Maintain units per book in one-hour windows sliding every 15 minutes (:data:`WINDOW_UNITS_SCHEMA`).

    All books are retained, because a late sale can move any of them into :func:`trending_books`.
    """

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        window_start = col("window.start")
        return (
            batch_df.groupBy(window("event_ts", "60 minutes", "15 minutes"), "isbn")
            .agg(F.sum("quantity").alias("units"))
            .select(
                event_date(window_start).alias("window_date"),
                window_start.alias("window_start"),
                "*",
            )
            .drop("window")
        )

    sales_df = silver_sales(bronze).select("event_ts", "isbn", "quantity").dropna()
    rule = MergeRule("window_date", _merge_window_totals, aggregate_batch)
    return rule.start(sales_df, path, checkpoint, trigger, fold_every)


def trending_books(spark: SparkSession, path: str, k: int = 3) -> DataFrame:
    """Return the ``k`` best-selling books per window from a :func:`keep_window_units` table."""
    units_df = MergeRule("window_date", _merge_window_totals).read(
        spark, path, WINDOW_UNITS_SCHEMA
    )
    sold_df = units_df.filter(col("units") > 0)
    return get_top_k_per_group(sold_df, ["window_start"], [desc("units"), "isbn"], k)


def keep_current_prices(
    bronze: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = DRAIN,
    fold_every: int = FOLD_EVERY,
    buckets: int = 16,
) -> StreamingQuery:
    """Maintain the latest price per store and book. Read with :func:`current_prices`.

    A late-arriving update never overwrites a newer one. The table is hash-partitioned into
    ``buckets`` partitions, and that count must not change for the lifetime of the table.
    """
    updates_df = get_price_updates(bronze).withColumnRenamed("event_ts", "updated_ts")
    bucket = pmod(xxhash64(*PRICE_KEYS), lit(buckets))
    bucketed_df = updates_df.withColumns(
        {"update_count": lit(1).cast("long"), "bucket": bucket}
    )
    return MergeRule("bucket", _merge_latest_prices).start(
        bucketed_df, path, checkpoint, trigger, fold_every
    )


def current_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest price per store and book (:data:`CURRENT_PRICES_SCHEMA`)."""
    return MergeRule("bucket", _merge_latest_prices).read(
        spark, path, CURRENT_PRICES_SCHEMA
    )


def _upsert_totals(
    totals_df: DataFrame,
    keys: Sequence[str],
    partition_by: str,
    path: str,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Upsert a streaming aggregate. It is combined map-side, so a few shuffle partitions suffice."""
    rule = MergeRule(
        partition_by,
        lambda old, new: lookup_join(old, new, keys, "left_anti").unionByName(new),
    )
    shuffle_settings = {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    return rule.start(
        with_session_settings(totals_df, shuffle_settings), path, checkpoint, trigger, 1
    )


def _merge_latest_prices(old: DataFrame, new: DataFrame) -> DataFrame:
    latest_update = F.max(struct("updated_ts", -col("price"), "price"))
    grouped_updates = old.unionByName(new).groupBy("bucket", *PRICE_KEYS)
    return grouped_updates.agg(
        latest_update["price"].alias("price"),
        latest_update["updated_ts"].alias("updated_ts"),
        F.sum("update_count").alias("update_count"),
    )


def _merge_totals(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in new.columns if name not in keys]
    return old.unionByName(new).groupBy(*keys).agg(*sum_exprs)


_merge_author_totals = partial(_merge_totals, keys=["business_date", "author"])
_merge_window_totals = partial(
    _merge_totals, keys=["window_date", "window_start", "isbn"]
)
