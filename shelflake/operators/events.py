"""From topic messages to Bronze events to Silver lines, and back to messages.

Everything here works row by row, so the same functions serve batches and streams. Nothing is
deduplicated: a basket may well hold the same book twice, and Bronze records what was sent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    hour,
    localtimestamp,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)

from shelflake import schemas
from shelflake.functions.dates import event_date, parse_event_time
from shelflake.functions.json_text import parse_json_object, decode_utf8


def parse_event(value: Column) -> Column:
    """A message as a struct of :data:`schemas.EVENT`; null unless it is a well-formed object.

    A quantity may be written in any way, such as ``2.0``, but must be a whole number.
    """

    def with_whole_quantity(item: Column) -> Column:
        whole = item.quantity.try_cast("int")
        return item.withField("quantity", when(whole == item.quantity, whole))

    def convert(event: Column) -> Column:
        return event.withField("items", transform(event["items"], with_whole_quantity))

    return transform(
        array(parse_json_object(decode_utf8(value), schemas.RAW_EVENT)), convert
    )[0]


def parse_events(messages: DataFrame) -> DataFrame:
    """One event per message. An unreadable message gives an event whose fields are all null."""
    event = parse_event(col("value"))
    return messages.select(event.alias("event"), "kafka_offset").select(
        "event.*", "kafka_offset"
    )


def enrich_events(parsed: DataFrame) -> DataFrame:
    """Complete parsed events into Bronze rows: when they were ingested and when they happened."""
    timed = parsed.withColumns(
        {"ingest_ts": localtimestamp(), "event_ts": parse_event_time(col("timestamp"))}
    )
    return timed.withColumn("business_date", event_date(col("event_ts")))


def encode_events(events: DataFrame) -> DataFrame:
    """Events as UTF-8 JSON messages, with nulls written out. :func:`parse_events` undoes it."""
    text = to_json(struct(*schemas.EVENT.names), {"ignoreNullFields": "false"})
    return events.select("kafka_offset", text.cast("binary").alias("value"))


def filter_events_by_type(bronze: DataFrame, *kinds: str) -> DataFrame:
    """The events of the given kinds. Case and white space matter."""
    return bronze.filter(col("event_type").isin(*kinds))


def counts_by_event_type() -> list[Column]:
    """Aggregates that count the rows of each kind of customer event."""
    names = ("browse_count", "cart_count", "purchase_count", "return_count")
    return [
        count_if(col("event_type") == kind).alias(name)
        for kind, name in zip(schemas.CUSTOMER_EVENT_TYPES, names, strict=True)
    ]


def filter_trading_hours(
    bronze: DataFrame, open_hour: int = 8, close_hour: int = 17
) -> DataFrame:
    """Keep customer events only while the shops are open, and all other events at any time."""
    by_customer = col("event_type").isin(*schemas.CUSTOMER_EVENT_TYPES)
    shop_open = hour("event_ts").between(open_hour, close_hour - 1)
    return bronze.filter(when(by_customer, shop_open).otherwise(True))


def normalize_signed_zeros(events: DataFrame) -> DataFrame:
    """Turn a total or price of -0.0 into 0.0, as grouping by it does."""
    items = transform("items", lambda item: item.withField("price", item.price + 0.0))
    return events.withColumns(
        {"items": items, "total_amount": col("total_amount") + 0.0}
    )


def explode_items(events: DataFrame) -> DataFrame:
    """One row per basket item, beside its event's columns.

    A null or empty basket gives one row without item values, so that the event is still counted.
    """
    # Exploding whole items would make the scan read every item field. Indexing one array per field
    # lets it skip those a query does not use, and titles are most of a basket's bytes.
    fields = schemas.ITEM.names
    arrays = events.withColumns({name: col("items")[name] for name in fields}).drop(
        "items"
    )
    lines = (
        arrays.select("*", posexplode_outer("quantity").alias("_index", "_element"))
        .withColumns({name: get(name, "_index") for name in fields})
        .drop("_index", "_element")
        .withColumnRenamed("price", "unit_price")
    )
    return lines.withColumn("line_total", col("quantity") * col("unit_price"))


def get_line_items_by_type(bronze: DataFrame, *kinds: str) -> DataFrame:
    """The basket lines of the events of the given kinds."""
    return explode_items(filter_events_by_type(bronze, *kinds))


def silver_sales(bronze: DataFrame) -> DataFrame:
    """The Silver sales lines: one per purchased item."""
    return get_line_items_by_type(bronze, schemas.PURCHASE).select(
        *schemas.SILVER.names
    )


def silver_returns(bronze: DataFrame) -> DataFrame:
    """The Silver returns lines: one per returned item, with amounts that stay positive."""
    return get_line_items_by_type(bronze, schemas.RETURN).select(*schemas.SILVER.names)


SILVER_TABLES = {"sales": silver_sales, "returns": silver_returns}
