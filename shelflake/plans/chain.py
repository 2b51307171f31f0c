"""Run the end-to-end pipeline: topic, Bronze, both Silver tables and the Gold store totals."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators.periods import filter_partitions
from shelflake.operators.stores import store_day_totals
from shelflake.sources import files
from shelflake.sources.lake import Lake
from shelflake.sources.tables import (
    compute_file_fingerprints,
    replace_partitions,
    table_scan,
)
from shelflake.streaming.medallion import drain_lake


def run_pipeline(spark: SparkSession, topic: str, lake: Lake) -> DataFrame:
    """Drain the three streams, then update and return the Gold totals per date and store.

    The update is incremental: only dates whose files changed in a source table are recomputed. File
    fingerprints are saved last, so the next run reprocesses those dates after a failure.
    """
    drain_lake(spark, topic, lake)
    gold_path = f"{lake.gold}/store_days"
    fingerprints_path = f"{gold_path}/_totalled_files.json"
    previous = files.read_job_metadata(spark, fingerprints_path)
    current = compute_file_fingerprints(
        spark, *[path for path, _ in lake.tables().values()]
    )
    changed_days = [
        day
        for day, fingerprint in current.items()
        if previous.get(str(day)) != fingerprint
    ]
    tables = {
        name: filter_partitions(lake.scan(spark, name), "business_date", changed_days)
        for name in lake.tables()
    }
    totals = store_day_totals(**tables)
    replace_partitions(totals, gold_path, "business_date", format=lake.format)
    files.write_note(
        spark,
        fingerprints_path,
        {str(day): fingerprint for day, fingerprint in current.items()},
    )
    return table_scan(spark, gold_path, totals.schema, format=lake.format)
