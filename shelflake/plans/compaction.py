"""Compact the small files of a date-partitioned table without changing its rows."""

from datetime import date
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    lit,
    pmod,
)
from pyspark.sql.types import StructType

from shelflake.operators.periods import filter_partitions
from shelflake.session import clone_session
from shelflake.sources import files, tables

TARGET_FILE_BYTES = 256 << 20

_COPIES = "_compaction"
_LABEL = "rows"
_RECOVERED = "_RECOVERED"

# Read each file in its own task, so that writing the scan back out preserves the file layout.
_NO_FILE_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def compact_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    target_file_bytes: int = TARGET_FILE_BYTES,
    before: date | None = None,
    format: str = "parquet",
) -> list[date | None]:
    """Compact the partitions whose file count can be at least halved, and return their dates.

    For a streaming table, compacted partitions are written alongside the table, so its stream and
    readers can keep running.

    For a batch table, rows are backed up before their partitions are overwritten. If the job fails
    in between, the next run first restores any missing rows. Concurrent writes to these partitions
    are unsafe; use ``before`` to exclude recent dates and the null partition.
    """
    _recover_interrupted_compaction(spark, path, schema, format)
    landed_files = (
        tables.list_landed_files(spark, path)
        if tables.is_streaming_table(spark, path)
        else None
    )
    table_files = tables.list_table_files(spark, path, landed_files)
    if before is not None:
        table_files = table_files.filter(col("business_date") < before)
    fragmented = (
        table_files.groupBy("business_date")
        .agg(
            count("*").alias("files"),
            ceil(F.sum("length") / target_file_bytes).alias("need"),
        )
        .filter(col("files") >= 2 * col("need"))
    )
    target_file_counts = {row.business_date: row.need for row in fragmented.collect()}
    if not target_file_counts:
        return []
    table = tables.table_scan(
        spark, path, schema, format=format, with_files=True, landed=landed_files
    )
    rows = filter_partitions(table, "business_date", target_file_counts)
    compacted = repartition_by_file_count(
        rows, col("business_date"), target_file_counts
    )
    if landed_files is not None:
        tables.replace_streamed_partitions(
            compacted, path, target_file_counts, landed_files, format, rebalance=False
        )
        return list(target_file_counts)
    with files.safety_copy(compacted, f"{path}/{_COPIES}", _LABEL) as backup:
        by_file = clone_session(spark, _NO_FILE_SPLIT_SETTINGS).read.parquet(
            *map(unquote, backup.inputFiles())
        )
        tables.replace_partitions(
            by_file, path, "business_date", rebalance=False, format=format
        )
    return list(target_file_counts)


def repartition_by_file_count(
    df: DataFrame, date_col: Column, file_counts: dict[date | None, int]
) -> DataFrame:
    """Repartition a file scan so that each date has one task per target file.

    Rows are assigned by a hash of their values and source file name, which is deterministic across
    task retries.
    """
    date_key = coalesce(date_col.cast("string"), lit(""))
    index = array_position(lit([str(day or "") for day in file_counts]), date_key).cast(
        "int"
    )
    *offsets, num_partitions = accumulate(file_counts.values(), initial=0)
    offset, file_count = (
        element_at(lit(list(values)), index)
        for values in (offsets, file_counts.values())
    )
    columns = [name for name in df.columns if name != "_metadata"]
    row_hash = F.hash("_metadata.file_name", *columns)
    with_partition_id = df.select(
        *columns, (offset + pmod(row_hash, file_count)).alias("_task")
    )
    return with_partition_id.repartitionById(num_partitions, "_task").drop("_task")


def _recover_interrupted_compaction(
    spark: SparkSession, path: str, schema: StructType, format: str
) -> None:
    """Restore missing rows from an interrupted run's backup, preserving rows written since."""
    for backup_path in files.find_leftover_backups(spark, f"{path}/{_COPIES}", _LABEL):
        if not files.exists(spark, f"{backup_path}/{_RECOVERED}"):
            backup = tables.table_scan(spark, backup_path, schema)
            days = tables.get_affected_partitions(backup, "business_date")
            table = tables.table_scan(spark, path, schema, format=format)
            missing_rows = backup.exceptAll(
                filter_partitions(table, "business_date", days)
            )
            tables.append_rows(missing_rows, path, "business_date", format=format)
            files.write_note(spark, f"{backup_path}/{_RECOVERED}")
