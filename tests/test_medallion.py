"""Test the medallion pipeline (topic to Bronze, Silver and Gold) across restarts."""

from pathlib import Path

import pytest

from shelflake import schemas
from shelflake.plans.chain import run_pipeline
from shelflake.sources.tables import table_scan
from shelflake.sources.topic import read_topic_stream
from shelflake.streaming import medallion
from shelflake.streaming.lag import get_kafka_lag
from shelflake.streaming.sinks import DRAIN, await_all
from tests.compare import assert_rows_equal
from tests.rows import (
    DEFAULT_DATE,
    serialize_event,
    event,
    append_parquet_file,
    make_message,
)


def write_event_messages(topic_dir: Path, *events: dict) -> str:
    return append_parquet_file(
        topic_dir,
        [make_message(n, serialize_event(e)) for n, e in enumerate(events)],
        schemas.MESSAGE,
    )


def remove_batch_log_entry(log_dir: str, batch_id: int) -> None:
    """Delete a batch's log entry to simulate a crash just before the stream wrote it."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        Path(log_dir, name).unlink(missing_ok=True)


def test_kafka_lag_is_summed_across_partitions():
    offsets = {
        "endOffset": {"t": {"0": 10, "1": 5}},
        "latestOffset": {"t": {"0": 14, "1": 6}},
    }
    assert get_kafka_lag({"sources": [offsets]}) == 5


def test_table_format_is_configurable(spark, tmp_path):
    messages = read_topic_stream(
        spark, write_event_messages(tmp_path / "topic", event(items=["A", "B"]))
    )
    bronze_path = f"{tmp_path}/bronze"
    silver_path = f"{tmp_path}/silver"
    await_all(
        [medallion.stream_bronze(messages, bronze_path, f"{tmp_path}/b", DRAIN, "orc")]
    )
    await_all(
        [
            medallion.stream_sales(
                spark, bronze_path, silver_path, f"{tmp_path}/s", DRAIN, "orc"
            )
        ]
    )
    sales = table_scan(spark, silver_path, schemas.SILVER, format="orc")
    assert_rows_equal(
        sales.select("isbn", "business_date"),
        [("A", DEFAULT_DATE), ("B", DEFAULT_DATE)],
    )


def test_new_checkpoint_is_rejected_for_populated_table(spark, tmp_path):
    bronze_path = append_parquet_file(tmp_path / "bronze", [event()])
    sales_path = f"{tmp_path}/sales"
    await_all(
        [
            medallion.stream_sales(
                spark, bronze_path, sales_path, f"{tmp_path}/first", DRAIN
            )
        ]
    )
    with pytest.raises(ValueError, match="knows nothing about"):
        medallion.stream_sales(
            spark, bronze_path, sales_path, f"{tmp_path}/second", DRAIN
        )
