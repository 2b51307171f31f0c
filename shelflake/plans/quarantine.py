"""Split topic messages into valid typed events and quarantined messages."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shelflake import schemas
from shelflake.operators.messages import validate_messages
from shelflake.sources.tables import overwrite_table, table_scan


class QuarantineResult(NamedTuple):
    """The stored valid events and the stored messages that failed validation."""

    valid: DataFrame
    quarantined: DataFrame


def quarantine_messages(
    messages: DataFrame, stores: DataFrame, output_dir: str
) -> QuarantineResult:
    """Validate each message and write it to one of two partitions under ``<output_dir>/messages``.

    ``verdict=valid`` holds the typed events. ``verdict=quarantined`` holds invalid messages with
    their raw payload and rejection reason, so they can be fixed and replayed. Both partitions are
    written in a single pass and committed together.
    """
    is_invalid = col("reason").isNotNull()
    path = f"{output_dir}/messages"
    kafka_columns = ["kafka_partition", "kafka_offset", "broker_ts"]
    routing_columns = {
        "verdict": when(is_invalid, "quarantined").otherwise("valid"),
        "value": when(is_invalid, col("value")),
        "event": when(~is_invalid, col("event")),
    }
    validated = validate_messages(messages, stores).withColumns(routing_columns)
    rows = validated.select(*kafka_columns, "event.*", "value", "reason", "verdict")
    overwrite_table(rows, path, "verdict", rebalance=False)
    stored = table_scan(messages.sparkSession, path, rows.schema)
    verdict = col("verdict")
    return QuarantineResult(
        stored.filter(verdict == "valid").select(*kafka_columns, *schemas.EVENT.names),
        stored.filter(verdict == "quarantined").select(
            *kafka_columns, "value", "reason"
        ),
    )
