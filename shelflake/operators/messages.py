"""Data quality checks for the event topic: invalid messages, schema drift and offset gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    exists,
    inline,
    lit,
    reverse,
    when,
)

from shelflake import schemas
from shelflake.functions.dates import parse_time
from shelflake.functions.json_text import (
    field_types,
    is_json_object,
    json_shape,
    decode_utf8,
)
from shelflake.operators.events import parse_event
from shelflake.operators.ordered import (
    PrecedingLast,
    add_running_aggregates_by_position,
)


def validate_messages(messages: DataFrame, stores: DataFrame) -> DataFrame:
    """Add each message's parsed ``event`` and first rejection ``reason``, which is null if valid.

    Empty baskets and duplicate messages are valid.
    """

    def is_invalid_item(item: Column) -> Column:
        missing_isbn = coalesce(item.isbn, lit("")) == ""
        return missing_isbn | item.price.isNull() | item.quantity.isNull()

    event = col("event")
    known_stores = stores.select(col("store_id").alias("_known_store"))
    reason = (
        when(event.isNull(), "unreadable")
        .when(
            event.event_type.isNull() | ~event.event_type.isin(*schemas.EVENT_TYPES),
            "bad_type",
        )
        .when(parse_time(event.timestamp).isNull(), "bad_timestamp")
        .when(col("_known_store").isNull(), "unknown_store")
        .when(event.items.isNull() | exists(event.items, is_invalid_item), "bad_items")
    )
    return (
        messages.withColumn("event", parse_event(col("value")))
        .join(known_stores, event.store_id == col("_known_store"), "left")
        .withColumn("reason", reason)
        .drop("_known_store")
    )


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level fields of parseable messages: JSON type, count, and first and last seen.

    Messages are pre-aggregated by JSON shape, so only the few distinct shapes need to be parsed
    into fields. If a message has duplicate field names, the last value is used.
    """
    text, fields = col("text"), col("fields")
    shapes = (
        messages.select("broker_ts", decode_utf8(col("value")).alias("text"))
        .groupBy(when(is_json_object(text), json_shape(text)).alias("shape"))
        .agg(
            count("*").alias("messages"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
        .withColumn("fields", reverse(field_types(col("shape"))))
        .withColumn("names", fields.field_name)
    )
    deduplicated_fields = F.filter(
        fields,
        lambda field, index: array_position("names", field.field_name) == index + 1,
    )
    return (
        shapes.select("*", inline(deduplicated_fields))
        .groupBy("field_name", "json_type")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(schemas.EVENT.names))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find ranges of missing offsets between consecutive messages in each Kafka partition.

    A topic has few partitions, so each is split into fixed offset ranges for parallelism.
    """
    offset = col("kafka_offset")
    prev_offset = col("previous")
    with_prev_offset = add_running_aggregates_by_position(
        messages, ["kafka_partition"], "kafka_offset", previous=PrecedingLast(offset)
    )
    return with_prev_offset.filter(offset - prev_offset > 1).select(
        "kafka_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing_count"),
        col("broker_ts").alias("resumed_ts"),
    )
