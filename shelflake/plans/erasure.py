"""Erase the IDs of inactive customers from a lake while preserving every row and amount."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shelflake.functions.dates import event_date
from shelflake.operators.periods import filter_partitions
from shelflake.session import materialize, run_concurrently
from shelflake.sources import files, tables
from shelflake.sources.lake import Lake
from shelflake.streaming.medallion import drain_silver

log = logging.getLogger(__name__)

_COPIES, _LABEL = "_erasure", "rows"


def erase_inactive_customers(
    spark: SparkSession, lake: Lake, cutoff: date
) -> DataFrame:
    """Null out every customer ID that was last ingested before ``cutoff``.

    Returns the ``erased_rows`` count per dataset and date; other partitions are untouched. Bronze is
    processed last, so a retry can still identify the customers to erase. In a streaming lake, the
    Silver streams are drained first. Superseded files are no longer read, but remain in storage
    until they are expired; see :func:`tables.list_superseded_files`.
    """
    if tables.is_streaming_table(spark, lake.bronze):
        drain_silver(spark, lake)
        log.warning(
            "Erased ids remain in the superseded files of %s. Expire those.", lake.root
        )
    by_customer = (
        lake.scan(spark, "bronze").dropna(subset="customer_id").groupBy("customer_id")
    )
    last_seen = by_customer.agg(event_date(F.max("ingest_ts")).alias("last_seen"))
    inactive = materialize(last_seen.filter(col("last_seen") < cutoff))
    erase = partial(_erase_from_dataset, spark, lake, inactive)
    silver_counts = run_concurrently(
        spark, [partial(erase, "sales"), partial(erase, "returns")]
    )
    return reduce(DataFrame.unionByName, silver_counts, erase("bronze"))


def _erase_from_dataset(
    spark: SparkSession, lake: Lake, inactive: DataFrame, name: str
) -> DataFrame:
    path, schema = lake.tables()[name]
    _restore_missing_partitions(spark, lake, name)
    landed_files = tables.list_landed_files(spark, path)
    table = tables.table_scan(
        spark, path, schema, True, lake.format, landed=landed_files
    )
    erased_counts = materialize(
        table.join(inactive, "customer_id", "left_semi")
        .groupBy(lit(name).alias("dataset"), "business_date")
        .agg(count("*").alias("erased_rows"))
    )
    days = tables.get_affected_partitions(erased_counts, "business_date")
    redacted = (
        filter_partitions(table, "business_date", days)
        .join(inactive, "customer_id", "left")
        .withColumn("customer_id", when(col("last_seen").isNull(), col("customer_id")))
        .select(*schema.names)
    )
    if days and tables.is_streaming_table(spark, path):
        tables.replace_streamed_partitions(
            redacted, path, days, landed_files, lake.format
        )
    elif days:
        with files.safety_copy(redacted, f"{path}/{_COPIES}", _LABEL) as backup:
            tables.replace_partitions(backup, path, "business_date", format=lake.format)
    return erased_counts


def _restore_missing_partitions(spark: SparkSession, lake: Lake, name: str) -> None:
    """Restore missing partitions from an interrupted run's backup.

    A failure while Spark swaps partitions leaves each one unchanged, fully replaced or missing.
    """
    path, schema = lake.tables()[name]
    for backup_path in files.find_leftover_backups(spark, f"{path}/{_COPIES}", _LABEL):
        backup = tables.table_scan(spark, backup_path, schema)
        days = set(tables.get_affected_partitions(backup, "business_date"))
        missing_days = days - tables.compute_file_fingerprints(spark, path).keys()
        missing_rows = filter_partitions(backup, "business_date", missing_days)
        tables.append_rows(missing_rows, path, "business_date", format=lake.format)
