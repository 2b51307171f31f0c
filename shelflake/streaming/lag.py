"""Lag monitoring for the lake's three streaming queries."""

import json
from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from shelflake import schemas
from shelflake.operators.events import filter_events_by_type
from shelflake.operators.profiling import silver_line_count
from shelflake.session import materialize
from shelflake.sources import files
from shelflake.sources.lake import Lake
from shelflake.sources.tables import table_scan
from shelflake.sources.topic import is_kafka, read_kafka_batch


def compute_stream_lag(
    spark: SparkSession,
    topic: str,
    lake: Lake,
    queries: Mapping[str, StreamingQuery] | None = None,
    since: date | None = None,
) -> DataFrame:
    """Return committed and pending row counts for each of ``bronze``, ``sales`` and ``returns``.

    Counts come from the data committed at call time, so they are valid across restarts and can be
    computed from any process. ``queries`` adds the status of queries running in this process.
    ``since`` limits the two Silver counts to recent dates to keep the check cheap.
    """

    def filter_recent(df: DataFrame) -> DataFrame:
        return df if since is None else df.filter(col("business_date") >= since)

    def build_status(name: str, df: DataFrame, expected_count: Column) -> DataFrame:
        query = (queries or {}).get(name)
        progress = query.lastProgress if query else None
        stats_df = df.agg(
            count("*").alias("committed_rows"),
            F.max("event_ts").alias("newest_event_ts"),
        )
        return stats_df.select(
            lit(name).alias("stream"),
            lit(query.isActive if query else None).cast("boolean").alias("is_active"),
            lit(progress.batchId if progress else None).cast("long").alias("batch_id"),
            "*",
            (expected_count - col("committed_rows")).alias("rows_behind"),
        )

    # Snapshot each table before its source, so a commit in between cannot cause negative lag.
    sales, returns, bronze = (
        lake.scan(spark, name) for name in ("sales", "returns", "bronze")
    )
    if is_kafka(topic):
        bronze_query = (queries or {}).get("bronze")
        progress = bronze_query.lastProgress if bronze_query else None
        if progress:
            backlog = lit(get_kafka_lag(json.loads(progress.json)))
        else:
            offsets = read_committed_offsets(spark, f"{lake.checkpoints}/bronze")
            backlog = read_kafka_batch(spark, topic, offsets).agg(count("*")).scalar()
        message_count = col("committed_rows") + backlog
    else:
        message_count = (
            table_scan(spark, topic, schemas.MESSAGE).agg(count("*")).scalar()
        )

    def count_expected_lines(event_type: str) -> Column:
        return (
            filter_events_by_type(filter_recent(bronze), event_type)
            .agg(silver_line_count(event_type))
            .scalar()
        )

    status_dfs = [
        build_status("bronze", bronze, message_count),
        build_status(
            "sales", filter_recent(sales), count_expected_lines(schemas.PURCHASE)
        ),
        build_status(
            "returns", filter_recent(returns), count_expected_lines(schemas.RETURN)
        ),
    ]
    # Materialize now: in a plan with several reports, Spark would reuse one folder scan for all.
    return materialize(reduce(DataFrame.unionByName, status_dfs))


def read_committed_offsets(spark: SparkSession, checkpoint: str) -> str | None:
    """Read a single-source query's last committed offsets, or ``None`` before the first commit."""
    batch_ids = filter(str.isdigit, files.children(spark, f"{checkpoint}/commits"))
    if (batch_id := max(batch_ids, key=int, default=None)) is None:
        return None
    return (
        files.read_bytes(spark, f"{checkpoint}/offsets/{batch_id}")
        .decode()
        .splitlines()[-1]
    )


def get_kafka_lag(progress: Mapping) -> int:
    """Return the total offset lag after a batch. Kafka retention makes row counts unreliable."""
    source = progress["sources"][0]
    return sum(
        latest_offset - source["endOffset"][topic_name].get(partition, 0)
        for topic_name, partition_offsets in (source["latestOffset"] or {}).items()
        for partition, latest_offset in partition_offsets.items()
    )


def get_consumed_kafka_offsets(query: StreamingQuery) -> dict[str, int]:
    """Return the last offset the query consumed from each partition of its Kafka topic."""
    [end_offsets] = json.loads(query.lastProgress.json)["sources"][0][
        "endOffset"
    ].values()
    return {partition: end_offset - 1 for partition, end_offset in end_offsets.items()}
