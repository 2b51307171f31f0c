"""Read and write the event topic, addressed as ``kafka://host:port/name`` or a Parquet folder.

Kafka topics require the Spark Kafka connector on the classpath.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelflake import schemas
from shelflake.sources import files
from shelflake.sources.tables import repartition_if_few_splits, read_table_stream

_KAFKA_PREFIX = "kafka://"
_MAX_BATCH_MESSAGES = 500_000_000


def is_kafka(topic: str) -> bool:
    """Return whether the address refers to a Kafka topic rather than a folder."""
    return topic.startswith(_KAFKA_PREFIX)


def build_kafka_options(topic: str) -> dict[str, str]:
    """Build Kafka source options that start at the earliest offset and tolerate data loss."""
    servers, topic_name = _parse_kafka_address(topic)
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic_name,
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": str(_MAX_BATCH_MESSAGES),
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the :data:`schemas.MESSAGE` schema."""
    return records.select(
        col("offset").alias("kafka_offset"),
        col("partition").cast("long").alias("kafka_partition"),
        col("timestamp").cast("timestamp_ntz").alias("broker_ts"),
        "value",
    )


def read_topic_stream(
    spark: SparkSession, topic: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the topic as a stream. ``options`` are passed to the Kafka connector."""
    if not is_kafka(topic):
        messages = read_table_stream(spark, topic, schemas.MESSAGE)
        # Only repartition a single file, since a folder can grow after the stream starts.
        is_single_file = files.is_file(spark, topic)
        return (
            repartition_if_few_splits(messages, topic, "kafka_offset")
            if is_single_file
            else messages
        )
    min_partitions = str(spark.sparkContext.defaultParallelism)
    kafka_options = {
        **build_kafka_options(topic),
        "minPartitions": min_partitions,
        **(options or {}),
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**kafka_options).load()
    )


def read_kafka_batch(
    spark: SparkSession, topic: str, offsets: str | None = None
) -> DataFrame:
    """Batch-read a Kafka topic from ``offsets`` (``startingOffsets`` JSON) or the beginning."""
    options = build_kafka_options(topic) | (
        {"startingOffsets": offsets} if offsets else {}
    )
    del options["maxOffsetsPerTrigger"]
    return from_kafka_records(spark.read.load(format="kafka", **options))


def publish_messages(messages: DataFrame, topic: str) -> None:
    """Publish unkeyed messages to the topic. On Kafka, task retries may produce duplicates."""
    if not is_kafka(topic):
        messages.write.mode("append").parquet(topic)
        return
    servers, topic_name = _parse_kafka_address(topic)
    writer = messages.select("value").write.format("kafka")
    writer.option("kafka.bootstrap.servers", servers).option("topic", topic_name).save()


def _parse_kafka_address(topic: str) -> tuple[str, str]:
    servers, _, topic_name = topic.removeprefix(_KAFKA_PREFIX).partition("/")
    if not servers or not topic_name:
        raise ValueError(f"Expected kafka://host:port/name, not {topic!r}.")
    return servers, topic_name
