"""The three streaming queries that load the lake: topic to Bronze, and Bronze to each Silver table.

They are stateless and use no watermark. Late events are written to their event date's partition.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, try_element_at
from pyspark.sql.streaming import StreamingQuery

from shelflake import schemas
from shelflake.operators.events import (
    enrich_events,
    parse_events,
    silver_returns,
    silver_sales,
)
from shelflake.sources import files
from shelflake.sources.lake import Lake
from shelflake.sources.tables import read_table_stream
from shelflake.sources.topic import read_topic_stream
from shelflake.streaming.sinks import (
    DRAIN,
    Trigger,
    append_stream,
    await_all,
    processing_time_trigger,
)

BRONZE_TRIGGER = processing_time_trigger(0)
SILVER_TRIGGER = processing_time_trigger(180)


def stream_bronze(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = BRONZE_TRIGGER,
    format: str = "parquet",
) -> StreamingQuery:
    """Append all ``read_topic_stream`` messages to Bronze. Malformed ones never fail the query."""
    return append_stream(
        enrich_events(parse_events(messages)), path, checkpoint, trigger, format
    )


def stream_sales(
    spark: SparkSession,
    bronze_path: str,
    path: str,
    checkpoint: str,
    trigger: Trigger = SILVER_TRIGGER,
    format: str = "parquet",
) -> StreamingQuery:
    """Append purchase line items from Bronze to the Silver sales table."""
    bronze = read_table_stream(spark, bronze_path, schemas.BRONZE, format=format)
    return append_stream(silver_sales(bronze), path, checkpoint, trigger, format)


def stream_returns(
    spark: SparkSession,
    bronze_path: str,
    path: str,
    checkpoint: str,
    trigger: Trigger = SILVER_TRIGGER,
    format: str = "parquet",
) -> StreamingQuery:
    """Append return line items from Bronze to the Silver returns table."""
    bronze = read_table_stream(spark, bronze_path, schemas.BRONZE, format=format)
    return append_stream(silver_returns(bronze), path, checkpoint, trigger, format)


def start_bronze(
    spark: SparkSession, topic: str, lake: Lake, trigger: Trigger = BRONZE_TRIGGER
) -> StreamingQuery:
    """Start the lake's Bronze stream from its checkpoint."""
    messages = read_topic_stream(spark, topic)
    if lake.inherited_offsets:
        offsets = from_json(
            lit(json.dumps(lake.inherited_offsets)), "map<string, long>"
        )
        last_offset = try_element_at(offsets, col("kafka_partition").cast("string"))
        messages = messages.filter(
            last_offset.isNull() | (col("kafka_offset") > last_offset)
        )
    return stream_bronze(
        messages, lake.bronze, f"{lake.checkpoints}/bronze", trigger, lake.format
    )


def start_sales(
    spark: SparkSession, lake: Lake, trigger: Trigger = SILVER_TRIGGER
) -> StreamingQuery:
    """Start the lake's Silver sales stream from its checkpoint."""
    checkpoint = f"{lake.checkpoints}/sales"
    return stream_sales(
        spark, lake.bronze, lake.sales, checkpoint, trigger, lake.format
    )


def start_returns(
    spark: SparkSession, lake: Lake, trigger: Trigger = SILVER_TRIGGER
) -> StreamingQuery:
    """Start the lake's Silver returns stream from its checkpoint."""
    checkpoint = f"{lake.checkpoints}/returns"
    return stream_returns(
        spark, lake.bronze, lake.returns, checkpoint, trigger, lake.format
    )


def drain_silver(spark: SparkSession, lake: Lake) -> None:
    """Process all available Bronze data into both Silver tables, then stop."""
    if files.exists(spark, lake.bronze):
        await_all(
            start_query(spark, lake, DRAIN)
            for start_query in (start_sales, start_returns)
        )


def drain_lake(spark: SparkSession, topic: str, lake: Lake) -> None:
    """Process all available topic messages through Bronze and both Silver tables, then stop."""
    await_all([start_bronze(spark, topic, lake, DRAIN)])
    drain_silver(spark, lake)
