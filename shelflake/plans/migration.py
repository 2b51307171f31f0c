"""Migrate a lake to another table format."""

from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelflake import schemas
from shelflake.session import run_concurrently
from shelflake.sources import files, settled, tables
from shelflake.sources.catalog_store import CatalogStore
from shelflake.sources.lake import Lake
from shelflake.sources.topic import is_kafka
from shelflake.streaming.lag import get_consumed_kafka_offsets
from shelflake.streaming.medallion import drain_silver, start_bronze
from shelflake.streaming.sinks import DRAIN, await_all


def migrate_lake(
    spark: SparkSession, source: Lake, target: Lake, topic: str | None = None
) -> Lake:
    """Copy the three tables and the catalog into ``target``, and return it ready for ingestion.

    Rows are written as the initial version of each target partition, which the Silver streams do
    not reprocess. If the source lake consumes a topic, stop its streams and pass ``topic``: the
    source is drained one last time, and the target resumes after its last offsets. Otherwise the
    source is not modified. A retry copies only what is missing or has changed since the failed run.
    """
    if target.declaration(spark):
        return Lake.open(spark, target.root)
    checkpoint_dir = f"{target.checkpoints}/migration"
    if not files.exists(spark, checkpoint_dir) and any(
        files.children(spark, target.root)
    ):
        raise ValueError(f"{target.root} already holds data.")
    files.write_note(spark, f"{checkpoint_dir}/begun")
    offsets = {
        **source.inherited_offsets,
        **_drain_and_get_offsets(spark, source, topic),
    }

    def migrate_table(name: str) -> None:
        fingerprints = tables.compute_file_fingerprints(spark, source.tables()[name][0])
        checkpoint = {
            str(day): fingerprint for day, fingerprint in fingerprints.items()
        }
        if checkpoint != files.read_job_metadata(spark, f"{checkpoint_dir}/{name}"):
            path = target.tables()[name][0]
            df = source.scan(spark, name)
            landed_files = tables.list_landed_files(spark, path)
            tables.replace_streamed_partitions(
                df,
                path,
                fingerprints,
                landed_files,
                target.format,
                settled.INITIAL_VERSION,
            )
            files.write_note(spark, f"{checkpoint_dir}/{name}", checkpoint)

    run_concurrently(spark, [partial(migrate_table, name) for name in source.tables()])
    source_store, target_store = (
        CatalogStore(spark, lake.catalog, lake.format) for lake in (source, target)
    )
    target_store.take_over(source_store)
    target = replace(target, inherited_offsets=offsets)
    target.declare(spark)
    return target


def _drain_and_get_offsets(
    spark: SparkSession, lake: Lake, topic: str | None
) -> dict[str, int]:
    """Drain the lake's streams and return the last consumed offset of each topic partition."""
    if not files.exists(spark, f"{lake.checkpoints}/bronze"):
        return {}
    if topic is None:
        raise ValueError(
            f"{lake.root} follows a topic. Name it, or it would be ingested twice."
        )

    def get_latest_offsets() -> dict[str, int]:
        messages = tables.table_scan(spark, topic, schemas.MESSAGE)
        by_partition = messages.groupBy(col("kafka_partition").cast("string"))
        return dict(by_partition.agg(F.max("kafka_offset")).collect())

    offsets = None if is_kafka(topic) else get_latest_offsets()
    bronze_stream = start_bronze(spark, topic, lake, DRAIN)
    await_all([bronze_stream])
    if is_kafka(topic):
        offsets = get_consumed_kafka_offsets(bronze_stream)
    elif offsets != get_latest_offsets():
        raise RuntimeError(
            f"{topic} grew while it was drained. Pause its producers and try again."
        )
    drain_silver(spark, lake)
    return offsets
