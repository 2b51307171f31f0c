"""Exactly-once streaming sinks that append to or merge into a partitioned table."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelflake.operators.periods import filter_partitions, null_safe_isin
from shelflake.session import cached, with_session_settings
from shelflake.sources import files
from shelflake.sources.tables import (
    append_rows,
    replace_partitions,
    overwrite_table,
    table_scan,
    get_affected_partitions,
)

Trigger = Mapping[str, str | bool]

DRAIN: Trigger = {"availableNow": True}
FOLD_EVERY = 40

_DELTAS, _MERGES = "_deltas", "_merges"
# Compaction metadata is written twice, so a crash during one write leaves the other copy intact.
_FOLD_NOTES = ("folded.json", "folded-copy.json")

# Even a small batch writes one file per date, which is slow if coalesced into a single task.
_SMALL_TASKS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}


def processing_time_trigger(seconds: int) -> Trigger:
    """Return a fixed-interval trigger. Use :data:`DRAIN` to process available data and stop."""
    return {"processingTime": f"{seconds} seconds"}


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = []
    try:
        active_queries.extend(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def append_stream(
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger,
    format: str = "parquet",
) -> StreamingQuery:
    """Append to a table partitioned by ``business_date``. Readers see only committed batches.

    Late data spreads each batch across many dates. Rebalancing writes one file per past date
    instead of one per task, while still distributing the current date across many tasks.
    """
    rebalanced_df = with_session_settings(stream_df, _SMALL_TASKS).hint(
        "rebalance", "business_date"
    )
    writer = (
        rebalanced_df.writeStream.partitionBy("business_date")
        .format(format)
        .option("path", path)
    )
    return _start(writer, stream_df, path, checkpoint, trigger)


@dataclass(frozen=True)
class MergeRule:
    """Defines how batches merge into a plain Parquet table, at a cost proportional to batch size.

    Each batch is written as a small delta, and :meth:`read` merges the deltas on read. Every
    ``fold_every``-th batch compacts them into the affected partitions. The table itself holds the
    streaming state, so rows may arrive arbitrarily late.

    ``merge`` combines stored rows with changes: batches optionally pre-aggregated by ``summarize``.
    If ``appends`` is set, it returns only the rows that are not stored yet. Spark cannot push
    filters or projections from these two callbacks down to the source, so apply those to the stream.

    The first batch contains the entire backlog. The optional ``seed`` replaces ``merge`` for it and
    returns the same rows already clustered by partition, which avoids another shuffle on write.
    """

    partition_by: str
    merge: Callable[[DataFrame, DataFrame], DataFrame]
    summarize: Callable[[DataFrame], DataFrame] | None = None
    appends: bool = False
    seed: Callable[[DataFrame], DataFrame] | None = None

    def start(
        self,
        stream_df: DataFrame,
        path: str,
        checkpoint: str,
        trigger: Trigger,
        fold_every: int,
    ) -> StreamingQuery:
        """Start merging ``stream_df`` into the table at ``path``."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.apply(batch_df, batch_id, path, fold_every)

        writer = with_session_settings(stream_df, _SMALL_TASKS).writeStream.outputMode(
            "update"
        )
        return _start(
            writer.foreachBatch(write_batch), stream_df, path, checkpoint, trigger
        )

    def apply(
        self, batch_df: DataFrame, batch_id: int, path: str, fold_every: int
    ) -> None:
        """Apply a batch idempotently, regardless of how often or where earlier attempts failed.

        The first batch has nothing to merge with, so it is safe to rewrite. So is a delta, which
        reuses the directory of an already compacted one.
        """
        spark = batch_df.sparkSession
        changes_df = self.summarize(batch_df) if self.summarize else batch_df
        batches_since_compaction = batch_id - _get_last_compacted_batch(spark, path)
        if batch_id == 0:
            initial_df = (
                self.seed(changes_df)
                if self.seed
                else self.merge(changes_df.limit(0), changes_df)
            )
            replace_partitions(
                initial_df, path, self.partition_by, rebalance=not self.seed
            )
        elif (
            0 < batches_since_compaction < fold_every
            and not _find_unfinished_compaction(spark, path)
        ):
            delta_df = changes_df.withColumn("_batch", lit(batch_id).cast("long")).hint(
                "rebalance"
            )
            overwrite_table(
                delta_df,
                f"{path}/{_DELTAS}/{batches_since_compaction}",
                **files.MARK_COMPLETION,
            )
        else:
            with cached(changes_df):
                changes_df.count()  # A stateful query only commits its state when the batch is consumed.
                if batches_since_compaction:
                    self._fold(changes_df, batch_id, path)

    def read(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> DataFrame:
        """Read the table, including batches that have not been compacted yet."""
        table_df = table_scan(spark, path, schema, missing_ok=True)
        if backup_path := _find_unfinished_compaction(spark, path):
            merged_df = spark.read.parquet(backup_path)
            affected_partitions = get_affected_partitions(merged_df, self.partition_by)
        elif (deltas_df := _deltas(spark, path)) is not None:
            affected_partitions = get_affected_partitions(deltas_df, self.partition_by)
            merged_df = self._merged(
                deltas_df.drop("_batch"), path, affected_partitions
            )
        else:
            return table_df
        stored_df = table_scan(spark, path, merged_df.schema)
        unchanged_df = stored_df.filter(
            ~null_safe_isin(
                self.partition_by, [] if self.appends else affected_partitions
            )
        )
        return unchanged_df.unionByName(merged_df).select(*table_df.columns)

    def _fold(self, changes_df: DataFrame, batch_id: int, path: str) -> None:
        """Compact pending changes, backing up merged rows before an overwrite so a retry can publish them."""
        spark = changes_df.sparkSession
        backup_label = (
            f"after-{_get_last_compacted_batch(changes_df.sparkSession, path)}"
        )
        if (deltas_df := _deltas(spark, path)) is not None:
            changes_df = changes_df.unionByName(
                deltas_df.filter(col("_batch") < batch_id).drop("_batch")
            )

        def publish(merged_df: DataFrame) -> None:
            (append_rows if self.appends else replace_partitions)(
                merged_df, path, self.partition_by
            )
            for name in _FOLD_NOTES:
                files.write_note(
                    spark, f"{path}/{_MERGES}/{name}", {"batch_id": batch_id}
                )

        if backup_path := _find_unfinished_compaction(spark, path):
            publish(spark.read.parquet(backup_path))
        elif affected_partitions := get_affected_partitions(
            changes_df, self.partition_by
        ):
            merged_df = self._merged(changes_df, path, affected_partitions)
            if self.appends:
                publish(merged_df)
            else:
                with files.safety_copy(
                    merged_df, f"{path}/{_MERGES}", backup_label
                ) as backup_df:
                    publish(backup_df)

    def _merged(
        self, changes_df: DataFrame, path: str, affected_partitions: list
    ) -> DataFrame:
        table_df = table_scan(
            changes_df.sparkSession, path, changes_df.schema, missing_ok=True
        )
        return self.merge(
            filter_partitions(table_df, self.partition_by, affected_partitions),
            changes_df,
        )


def _get_last_compacted_batch(spark: SparkSession, path: str) -> int:
    """Return the ID of the last batch compacted into the table's partitions."""
    metadata_copies = [
        files.read_job_metadata(spark, f"{path}/{_MERGES}/{name}")
        for name in _FOLD_NOTES
    ]
    return max(metadata.get("batch_id", 0) for metadata in metadata_copies)


def _find_unfinished_compaction(spark: SparkSession, path: str) -> str | None:
    backup_paths = files.find_leftover_backups(
        spark, f"{path}/{_MERGES}", f"after-{_get_last_compacted_batch(spark, path)}"
    )
    return backup_paths[0] if backup_paths else None


def _deltas(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the changes since the last compaction, each tagged with its ``_batch`` ID."""
    delta_dirs = [
        f"{path}/{_DELTAS}/{name}"
        for name in files.children(spark, f"{path}/{_DELTAS}")
    ]
    committed_dirs = [
        delta_dir for delta_dir in delta_dirs if files.is_committed(spark, delta_dir)
    ]
    if not committed_dirs:
        return None
    return spark.read.parquet(*committed_dirs).filter(
        col("_batch") > _get_last_compacted_batch(spark, path)
    )


def _start(
    writer: DataStreamWriter,
    stream_df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    spark = stream_df.sparkSession
    if not files.exists(spark, f"{checkpoint}/metadata") and any(
        files.children(spark, path)
    ):
        raise ValueError(
            f"{path} holds data that the new checkpoint {checkpoint} knows nothing about. "
            "Resume from the table's own checkpoint, or write to an empty location."
        )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
