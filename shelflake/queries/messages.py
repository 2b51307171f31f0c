"""Queries that publish, validate and profile messages on the event topic."""

from pyspark.sql import DataFrame, SparkSession

from shelflake import schemas
from shelflake.operators import messages
from shelflake.operators.events import encode_events
from shelflake.plans.quarantine import quarantine_messages
from shelflake.queries.inputs import Tables
from shelflake.session import new_work_path
from shelflake.sources.tables import table_scan
from shelflake.sources.topic import publish_messages

# CTEs for `documents` (messages with decoded JSON payloads) and `parsed` (typed events).
PARSED_MESSAGES_CTE = r"""
documents AS (
    SELECT * EXCLUDE (value, text),
        CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS doc
    FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
),
parsed AS (
    SELECT *, event_ts::DATE AS business_date
    FROM (
        SELECT *, if(regexp_full_match(timestamp, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?'),
            try_cast(timestamp AS TIMESTAMP), NULL) AS event_ts
        FROM (
            SELECT *, unnest(from_json(doc, '{
                "event_type": "VARCHAR", "timestamp": "VARCHAR", "store_id": "VARCHAR",
                "store_name": "VARCHAR", "customer_id": "VARCHAR",
                "items": [{"isbn": "VARCHAR", "title": "VARCHAR", "genre": "VARCHAR",
                    "price": "DOUBLE", "quantity": "INTEGER"}],
                "total_amount": "DOUBLE", "payment_method": "VARCHAR", "loyalty_member": "BOOLEAN"
            }'))
            FROM documents
        )
    )
)"""


def encode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish Bronze events as JSON messages and return the topic's contents."""
    topic_path = new_work_path(spark, "topic")
    publish_messages(encode_events(Tables(spark, data_dir).bronze), topic_path)
    return table_scan(spark, topic_path, schemas.MESSAGE).select(
        "kafka_offset", "value"
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages into valid events and quarantined records, and return the rejection reasons."""
    tables = Tables(spark, data_dir)
    output_dir = new_work_path(spark, "messages")
    quarantined = quarantine_messages(
        tables.messages, tables.stores, output_dir
    ).quarantined
    return quarantined.select("kafka_partition", "kafka_offset", "reason")


MESSAGE_QUARANTINE_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT kafka_partition, kafka_offset,
    CASE
        WHEN doc IS NULL THEN 'unreadable'
        WHEN (event_type IN {schemas.EVENT_TYPES}) IS NOT TRUE THEN 'bad_type'
        WHEN event_ts IS NULL OR length(timestamp) < 19 THEN 'bad_timestamp'
        WHEN (store_id IN (SELECT store_id FROM stores)) IS NOT TRUE THEN 'unknown_store'
        WHEN items IS NULL OR len(items) > len([
            i FOR i IN items IF i.isbn <> '' AND i.price IS NOT NULL AND i.quantity IS NOT NULL
        ]) THEN 'bad_items'
    END AS reason
FROM parsed WHERE reason IS NOT NULL
"""


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level fields for schema drift, with their JSON types and first and last seen times."""
    return messages.profile_message_fields(Tables(spark, data_dir).messages)


MESSAGE_FIELD_CENSUS_SQL = f"""
WITH {PARSED_MESSAGES_CTE}
SELECT field.key AS field_name,
    CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(field.type)
    END AS json_type,
    count(*) AS message_count, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen,
    field.key IN {tuple(schemas.EVENT.names)} AS in_schema
FROM documents, json_each(doc) AS field GROUP BY ALL
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing offsets, which ingestion silently skips."""
    return messages.find_offset_gaps(Tables(spark, data_dir).offsets)


TOPIC_OFFSET_GAPS_SQL = """
SELECT kafka_partition,
    lag(kafka_offset) OVER (PARTITION BY kafka_partition ORDER BY kafka_offset) + 1
        AS first_missing,
    kafka_offset - 1 AS last_missing, kafka_offset - first_missing AS missing_count,
    broker_ts AS resumed_ts
FROM topic_messages QUALIFY missing_count > 0
"""
