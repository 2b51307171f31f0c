"""Store performance metrics: net sales, restatements, trends and anomalies."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    lag,
    lit,
    median,
    sequence,
    trunc,
    weekday,
    when,
)

from shelflake.functions.aggregates import to_cents, safe_divide, total, sum_if
from shelflake.functions.dates import (
    LOOKBACK_DAYS,
    event_date,
    minute_of_day,
    minutes_interval,
    week_start,
)
from shelflake.operators.events import filter_events_by_type, get_line_items_by_type
from shelflake.operators.periods import filter_date_range
from shelflake.operators.reports import preaggregate_sales, distinct_stores
from shelflake.schemas import PURCHASE, RETURN


def find_event_gaps(
    bronze: DataFrame,
    stores: DataFrame,
    start_date: date,
    end_date: date,
    gap_minutes: int = 30,
    opening_hours: tuple[int, int] = (8, 17),
) -> DataFrame:
    """Find gaps longer than ``gap_minutes`` in each store's events during opening hours.

    No such gap fits within a time bucket of that length, so only each bucket's first and last
    timestamps are shuffled, regardless of event volume.
    """
    event_ts = col("event_ts")
    day = col("silence_date")
    opening_ts, closing_ts = (
        day.cast("timestamp_ntz") + minutes_interval(60 * hour)
        for hour in opening_hours
    )
    events = (
        bronze.select("store_id", event_date(event_ts).alias("silence_date"), event_ts)
        .filter(day.between(start_date, end_date))
        .filter(event_ts.between(opening_ts, closing_ts))
    )
    date_spine = explode(sequence(lit(start_date), lit(end_date))).alias("silence_date")
    boundary_events = stores.select("store_id", date_spine).select(
        "*", explode(array(opening_ts, closing_ts))
    )
    time_buckets = (
        events.union(boundary_events)
        .groupBy("store_id", day, floor(minute_of_day(event_ts) / gap_minutes))
        .agg(F.min(event_ts).alias("silence_end"), F.max(event_ts).alias("latest"))
        .join(stores, "store_id", "left_semi")
    )
    previous_ts = lag("latest").over(
        Window.partitionBy("store_id", day).orderBy("silence_end")
    )
    gaps = time_buckets.select(
        "store_id", day, previous_ts.alias("silence_start"), "silence_end"
    )
    duration = col("silence_end") - col("silence_start")
    seconds = duration.cast("interval second").cast("decimal(18, 6)").cast("double")
    return gaps.filter(duration > minutes_interval(gap_minutes)).withColumn(
        "silent_minutes", seconds / 60
    )


def store_day_totals(
    bronze: DataFrame, sales: DataFrame, returns: DataFrame
) -> DataFrame:
    """Aggregate events, sales and returns per date and store, each from its own lake table."""
    keys = ["business_date", "store_id"]
    one, amount = lit(1), col("line_total")
    combined = bronze.select(*keys, one.alias("event_count"))
    for lines in (
        sales.select(*keys, one.alias("sale_lines"), amount.alias("total_sales")),
        returns.select(*keys, one.alias("return_lines"), amount.alias("total_returns")),
    ):
        combined = combined.unionByName(lines, allowMissingColumns=True)
    measures = [name for name in combined.columns if name not in keys]
    return combined.groupBy(*keys).agg(*[total(name).alias(name) for name in measures])


def reconcile_stores(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Reconcile the store list with sales, flagging each store with ``listed`` and ``has_sales``."""
    listed_stores = stores.select("store_id", lit(True).alias("listed"))
    stores_with_sales = distinct_stores(sales).withColumn("has_sales", lit(True))
    return listed_stores.join(stores_with_sales, "store_id", "full").fillna(False)


def net_sales(bronze: DataFrame) -> DataFrame:
    """Compute gross sales minus returns per store and date.

    A return is attributed to its own store and date, not those of the original sale.
    """
    is_purchase = col("event_type") == PURCHASE
    gross_sales = sum_if(is_purchase, "line_total")
    returned_amount = sum_if(~is_purchase, "line_total")
    return (
        get_line_items_by_type(bronze, PURCHASE, RETURN)
        .groupBy("store_id", "business_date")
        .agg(
            gross_sales.alias("gross_sales"),
            returned_amount.alias("returned_amount"),
            F.round(gross_sales - returned_amount, 2).alias("net_sales"),
            (sum_if(is_purchase, "quantity") - sum_if(~is_purchase, "quantity")).alias(
                "net_units"
            ),
        )
    )


def restated_sales(bronze: DataFrame) -> DataFrame:
    """Find the stores and dates whose end-of-day report missed late-arriving sales."""
    days_late = datediff(event_date(col("ingest_ts")), "business_date")
    return (
        get_line_items_by_type(
            bronze.filter(col("business_date").isNotNull()), PURCHASE
        )
        .groupBy("business_date", "store_id")
        .agg(
            sum_if(days_late <= 0, "line_total").alias("reported_sales"),
            total("line_total").alias("final_sales"),
            count_if(days_late > 0).alias("late_lines"),
            F.max(days_late).alias("max_days_late"),
        )
        .filter(col("late_lines") > 0)
    )


def sales_cube(sales: DataFrame) -> DataFrame:
    """Build a cube of lines, units, revenue and exact customer counts by store, genre and week.

    Lines are first pre-aggregated to one row per customer and cell, which bounds the skew from a
    shared walk-in ID. Each customer's rows are then expanded into the eight grouping sets within
    one task, so the expanded rows are never shuffled.
    """
    grouping_flags = {
        "store_id": "all_stores",
        "genre": "all_genres",
        "week_start": "all_weeks",
    }
    sum_exprs = [F.sum(name).alias(name) for name in ("line_count", "units", "revenue")]
    cells = (
        sales.withColumn("week_start", week_start(col("business_date")))
        .groupBy(*grouping_flags, "customer_id")
        .agg(
            count("*").alias("line_count"),
            total("quantity").alias("units"),
            total("line_total").alias("revenue"),
        )
        .repartition("customer_id")
    )
    for dimension, flag in grouping_flags.items():
        cells = cells.withColumn(flag, explode(lit([False, True])))
        cells = cells.withColumn(dimension, when(~col(flag), col(dimension)))
    keys = [*grouping_flags.values(), *grouping_flags]
    customer_totals = cells.groupBy(*keys, "customer_id").agg(*sum_exprs)
    return customer_totals.groupBy(*keys).agg(
        *sum_exprs, count("customer_id").alias("customer_count")
    )


def payment_mix(bronze: DataFrame) -> DataFrame:
    """Aggregate each store's purchases by payment method and loyalty membership."""
    payment_stats = (
        filter_events_by_type(bronze, PURCHASE)
        .groupBy("store_id", "payment_method", "loyalty_member")
        .agg(
            count("*").alias("purchase_count"),
            total("total_amount").alias("takings"),
            avg("total_amount").alias("avg_purchase"),
        )
    )
    store_purchases = F.sum("purchase_count").over(Window.partitionBy("store_id"))
    return payment_stats.withColumn(
        "store_share", col("purchase_count") / store_purchases
    )


def build_store_calendar(
    sales: DataFrame, stores: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return ``total_sales`` for every listed store and date in a range, filling gaps with 0."""
    keys = ["store_id", "business_date"]
    date_spine = explode(sequence(lit(start_date), lit(end_date))).alias(
        "business_date"
    )
    daily_totals = preaggregate_sales(
        filter_date_range(sales, start_date, end_date), keys
    )
    calendar = stores.select("store_id", date_spine).join(daily_totals, keys, "left")
    return calendar.select(*keys, coalesce("line_total", lit(0.0)).alias("total_sales"))


def add_rolling_metrics(
    calendar: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Add trailing mean, month-to-date and week-ago sales to :func:`build_store_calendar` output."""
    store_window = Window.partitionBy("store_id").orderBy("business_date")
    month_window = store_window.partitionBy("store_id", trunc("business_date", "month"))
    return calendar.withColumn("total_sales", F.round("total_sales", 2)).select(
        "*",
        avg("total_sales")
        .over(store_window.rowsBetween(-lookback_days, 0))
        .alias("trailing_avg"),
        F.sum("total_sales").over(month_window).alias("month_to_date"),
        lag("total_sales", 7).over(store_window).alias("week_ago_sales"),
    )


def detect_sales_anomalies(calendar: DataFrame, mad_threshold: int = 5) -> DataFrame:
    """Find outliers in :func:`build_store_calendar` output against the store's weekday median.

    The spread is the median absolute deviation (MAD), which is robust to outliers. It is computed
    in cents so that the medians and the comparison are exact.
    """
    weekday_window = Window.partitionBy("store_id", "weekday")
    deviation = col("sold") - col("usual")
    mad = col("spread_cents")
    return (
        calendar.withColumns(
            {"sold": to_cents(col("total_sales")), "weekday": weekday("business_date")}
        )
        .withColumn("usual", median("sold").over(weekday_window))
        .withColumn("spread_cents", median(F.abs(deviation)).over(weekday_window))
        .filter((mad > 0) & (F.abs(deviation) > mad_threshold * mad))
        .select(
            "store_id",
            "business_date",
            (col("sold") / 100).alias("total_sales"),
            (col("usual") / 100).alias("usual_sales"),
            (mad / 100).alias("spread"),
            (deviation / mad).alias("score"),
        )
    )


def genre_coverage(stores: DataFrame, books: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare distinct books sold with books in the catalog for each genre a store features."""
    genres = explode(array_distinct(array_compact("genres"))).alias("genre")
    catalog_counts = books.groupBy("genre").agg(count("*").alias("catalog_books"))
    genre_sales = (
        preaggregate_sales(sales, ["store_id", "isbn"])
        .join(books.select("isbn", "genre"), "isbn")
        .groupBy("store_id", "genre")
        .agg(count("*").alias("books_sold"), F.sum("quantity").alias("units"))
    )
    return (
        stores.select("store_id", genres)
        .join(catalog_counts, "genre", "left")
        .join(genre_sales, ["store_id", "genre"], "left")
        .fillna(0)
        .withColumn("coverage", safe_divide("books_sold", "catalog_books"))
    )
