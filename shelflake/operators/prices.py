"""History of the prices posted by each store.

Updates are applied in event-time order, regardless of arrival order. Ties between simultaneous
updates for the same store and book are resolved by taking the lowest price.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from shelflake.operators.events import get_line_items_by_type
from shelflake.operators.joins import as_of_join
from shelflake.operators.ordered import (
    PrecedingLast,
    find_skewed_keys,
    add_running_aggregates,
)
from shelflake.operators.profiling import AMOUNT_TOLERANCE
from shelflake.schemas import PRICE_UPDATE, PURCHASE

PRICE_KEYS = ("store_id", "isbn")


def get_price_updates(bronze: DataFrame) -> DataFrame:
    """Return the price updates with a non-null store, book, timestamp and price."""
    lines = get_line_items_by_type(bronze, PRICE_UPDATE)
    return lines.select(
        *PRICE_KEYS, "event_ts", col("unit_price").alias("price")
    ).dropna()


def price_intervals(updates: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity intervals for each price. ``valid_to`` is exclusive."""
    price = col("price")
    valid_from = col("valid_from")
    skewed_keys = find_skewed_keys(updates, PRICE_KEYS)
    deduplicated = updates.groupBy(
        *PRICE_KEYS, col("event_ts").alias("valid_from")
    ).agg(F.min(price).alias("price"))
    with_previous = add_running_aggregates(
        deduplicated,
        PRICE_KEYS,
        [valid_from],
        skewed_keys,
        previous_price=PrecedingLast(price),
    )
    changes = with_previous.filter(~price.eqNullSafe(col("previous_price")))
    intervals = add_running_aggregates(
        changes,
        PRICE_KEYS,
        [valid_from.desc()],
        skewed_keys,
        valid_to=PrecedingLast(valid_from),
    )
    return intervals.select(
        *PRICE_KEYS, "valid_from", "valid_to", "price", "previous_price"
    )


def sales_at_posted_price(bronze: DataFrame, books: DataFrame) -> DataFrame:
    """Join each sales line to the store's price as of the sale, falling back to the catalog."""
    columns = ["store_id", "event_ts", "isbn", "quantity", "unit_price"]
    is_update = col("event_type") == PRICE_UPDATE
    is_valid = col("isbn").isNotNull() & (~is_update | col("unit_price").isNotNull())
    lines = get_line_items_by_type(bronze, PURCHASE, PRICE_UPDATE).select(
        "event_type", *columns
    )
    store_price = col("match.unit_price")
    catalog_price = col("price")
    posted_price = coalesce(store_price, catalog_price)
    price_source = when(store_price.isNotNull(), "update").when(
        catalog_price.isNotNull(), "catalog"
    )
    return (
        as_of_join(
            lines.filter(is_valid), is_update, PRICE_KEYS, "event_ts", ["unit_price"]
        )
        .join(books.select("isbn", "price"), "isbn", "left")
        .select(
            *columns,
            posted_price.alias("posted_price"),
            price_source.otherwise("none").alias("price_source"),
            (F.abs(col("unit_price") - posted_price) > AMOUNT_TOLERANCE).alias(
                "differs"
            ),
        )
    )
