"""Profiling and data quality checks for the Bronze and Silver tables."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    floor,
    lit,
    sha2,
    sqrt,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from shelflake import schemas
from shelflake.functions.aggregates import total, sum_if
from shelflake.functions.baskets import basket_lines, basket_total, basket_units
from shelflake.functions.dates import event_date
from shelflake.operators.events import filter_events_by_type, normalize_signed_zeros
from shelflake.operators.ordered import SortOrder
from shelflake.operators.periods import filter_by_date
from shelflake.operators.ranking import add_global_rank, get_top_k

AMOUNT_TOLERANCE = 0.005


def count_rows_by_date(table: DataFrame, **extra_counts: Column) -> DataFrame:
    """Compute a lake table's ``row_count`` and any ``extra_counts`` per business date."""
    extra_aggs = [expr.alias(name) for name, expr in extra_counts.items()]
    return table.groupBy("business_date").agg(
        count("*").alias("row_count"), *extra_aggs
    )


def silver_line_count(event_type: str) -> Column:
    """Return an aggregate over Bronze that counts the expected Silver lines for an event type."""
    return sum_if(col("event_type") == event_type, basket_lines(col("items")))


def count_lake_rows(bronze: DataFrame) -> DataFrame:
    """Count Bronze rows and the expected rows of both Silver tables per business date."""
    return count_rows_by_date(
        bronze,
        sales_rows=silver_line_count(schemas.PURCHASE),
        returns_rows=silver_line_count(schemas.RETURN),
    ).withColumnRenamed("row_count", "bronze_rows")


def row_count(table: DataFrame, day: date) -> DataFrame:
    """Count the rows for one business date."""
    return filter_by_date(table, day).agg(count("*").alias("row_count"))


def count_events_by_type(bronze: DataFrame, day: date) -> DataFrame:
    """Count one day's events by type, and add a daily total summed from those counts."""
    type_counts = (
        filter_by_date(bronze, day)
        .groupBy("event_type")
        .agg(count("*").alias("event_count"))
    )
    return type_counts.withColumn(
        "day_count", F.sum("event_count").over(Window.partitionBy())
    )


def avg_unit_price(lines: DataFrame, day: date) -> DataFrame:
    """Compute one day's line count and mean unit price, not weighted by quantity."""
    return filter_by_date(lines, day).agg(
        lit(day).alias("business_date"),
        count("*").alias("line_count"),
        avg("unit_price").alias("avg_unit_price"),
    )


def lines_by_isbn(lines: DataFrame, day: date) -> DataFrame:
    """Count one day's sales or returns lines per book, ranked by descending count."""
    counts = (
        filter_by_date(lines, day).groupBy("isbn").agg(count("*").alias("line_count"))
    )
    return add_global_rank(counts, [desc("line_count"), asc_nulls_last("isbn")])


def preview(
    table: DataFrame, n: int = 10, order_by: SortOrder | None = None
) -> DataFrame:
    """Return the top ``n`` rows with their ranks, or ``n`` arbitrary rows if no order is given."""
    return get_top_k(table, order_by, n) if order_by else table.limit(n)


def compute_basket_stats(bronze: DataFrame, day: date) -> DataFrame:
    """Compute the count, mean, standard deviation and exact quartiles of a day's units per purchase.

    All statistics are derived from a histogram with one row per basket size. A quartile is the
    sorted value at index ``(n - 1) * q``, rounded half up.
    """
    units, baskets = col("units"), col("baskets")
    valid_baskets = when(units.isNotNull(), baskets)
    running_window = Window.orderBy(units)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        filter_events_by_type(filter_by_date(bronze, day), schemas.PURCHASE)
        .groupBy(basket_units(col("items")).alias("units"))
        .agg(count("*").alias("baskets"))
        .select(
            "*",
            F.sum(valid_baskets).over(running_window).alias("reached"),
            F.sum(valid_baskets).over(full_window).alias("n"),
            (
                F.sum(units * baskets).over(full_window)
                / F.sum(valid_baskets).over(full_window)
            ).alias("mean"),
        )
    )

    def quartile(q: float) -> Column:
        return F.min(when(col("reached") > floor((col("n") - 1) * q + 0.5), units))

    sum_of_squares = F.sum(baskets * (units - col("mean")) ** 2)
    return histogram.agg(
        total(valid_baskets).alias("basket_count"),
        sum_if(units.isNull(), baskets).alias("null_count"),
        F.max("mean").alias("mean_units"),
        sqrt(try_divide(sum_of_squares, F.sum(valid_baskets) - 1)).alias("std_units"),
        F.min(units).alias("min_units"),
        quartile(0.25).alias("p25"),
        quartile(0.5).alias("p50"),
        quartile(0.75).alias("p75"),
        F.max(units).alias("max_units"),
    )


def audit_basket_totals(bronze: DataFrame) -> DataFrame:
    """Recompute each event's total and units, and flag totals that are off by over half a cent."""
    recomputed = bronze.select(
        "kafka_offset",
        "event_type",
        "total_amount",
        basket_total(col("items")).alias("basket_total"),
        basket_units(col("items")).alias("basket_units"),
    )
    difference = F.abs(col("total_amount") - col("basket_total"))
    return recomputed.withColumn("mismatch", difference > AMOUNT_TOLERANCE)


def audit_duplicate_events(bronze: DataFrame) -> DataFrame:
    """Count duplicate events and sum their amounts per store and event type.

    Columns used only to detect duplicates are shuffled as a single SHA-256 digest.
    """
    report_columns = ("store_id", "event_type", "total_amount")
    copies = col("copies")
    digest_schema = StructType(
        [field for field in schemas.EVENT if field.name not in report_columns]
    )
    # Cast strings to binary, or JSON would serialize all invalid UTF-8 bytes identically.
    binary_struct = struct(*digest_schema.names).cast(
        digest_schema.simpleString().replace(":string", ":binary")
    )
    return (
        normalize_signed_zeros(bronze.filter(col("event_type").isNotNull()))
        .groupBy(
            *report_columns, unhex(sha2(to_json(binary_struct), 256)).alias("digest")
        )
        .agg(count("*").alias("copies"))
        .groupBy("store_id", "event_type")
        .agg(
            F.sum(copies).alias("row_count"),
            F.sum(copies - 1).alias("extra_rows"),
            F.max(copies).alias("max_copies"),
            total((copies - 1) * col("total_amount")).alias("extra_amount"),
        )
    )


def ingest_progress(bronze: DataFrame, num_batches: int = 10) -> DataFrame:
    """Return the row count and offset range of the latest batches, identified by ``ingest_ts``."""
    batches = bronze.groupBy("ingest_ts").agg(
        count("*").alias("row_count"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
    )
    return batches.orderBy(desc("ingest_ts")).limit(num_batches)


def profile_ingest_delays(bronze: DataFrame) -> DataFrame:
    """Count rows by days from business date to ingestion, with the cumulative share ingested."""
    days_late = datediff(event_date(col("ingest_ts")), "business_date").alias(
        "days_late"
    )
    delays = (
        bronze.filter(col("business_date").isNotNull())
        .groupBy(days_late)
        .agg(
            count("*").alias("row_count"),
            count_distinct("business_date").alias("dates_affected"),
        )
    )
    running_window = Window.orderBy("days_late")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    arrived_share = F.sum("row_count").over(running_window) / F.sum("row_count").over(
        full_window
    )
    return delays.withColumn("arrived_share", arrived_share)


def rows_per_file(table: DataFrame, day: date | None = None) -> DataFrame:
    """Count the rows in each data file of a stored table, optionally for a single date."""
    df = table if day is None else filter_by_date(table, day)
    with_file_path = df.select(
        "business_date", col("_metadata.file_path").alias("file_path")
    )
    return with_file_path.groupBy("business_date", "file_path").agg(
        count("*").alias("row_count")
    )


def summarize_file_layout(file_stats: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`rows_per_file` per date partition."""
    return file_stats.groupBy("business_date").agg(
        F.sum("row_count").alias("total_rows"),
        count("*").alias("file_count"),
        F.min("row_count").alias("min_file_rows"),
        F.max("row_count").alias("max_file_rows"),
    )


def silver_profile(lines: DataFrame) -> DataFrame:
    """Profile a stored Silver table by date: line, book and file counts, mean price and freshness."""
    book_stats = lines.groupBy("business_date", "isbn").agg(
        count("*").alias("lines"),
        F.sum("unit_price").alias("price_sum"),
        count("unit_price").alias("prices"),
        F.max("event_ts").alias("last_event_ts"),
    )
    sort_key = when(col("isbn").isNotNull(), struct(-col("lines"), "isbn"))
    return (
        book_stats.unionByName(rows_per_file(lines), allowMissingColumns=True)
        .groupBy("business_date")
        .agg(
            F.sum("lines").alias("line_count"),
            count("isbn").alias("isbn_count"),
            F.min(sort_key)["isbn"].alias("top_isbn"),
            try_divide(F.sum("price_sum"), F.sum("prices")).alias("avg_unit_price"),
            F.max("last_event_ts").alias("last_event_ts"),
            count("file_path").alias("file_count"),
        )
    )
