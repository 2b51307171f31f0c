"""A deduplicated event table maintained alongside Bronze, storing each resent event only once."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from shelflake import schemas
from shelflake.functions.dates import event_date, parse_event_time
from shelflake.operators.events import normalize_signed_zeros
from shelflake.operators.ordered import CROWDED_ROWS_SETTING, find_skewed_keys
from shelflake.session import with_session_settings
from shelflake.streaming.sinks import DRAIN, FOLD_EVERY, MergeRule, Trigger

# Event rows are wide, so use a lower skew threshold: fewer of them are enough to overload a task.
_SKEW_SETTINGS = {CROWDED_ROWS_SETTING: "20000"}


def _event_digest() -> Column:
    return unhex(sha2(to_json(struct(*schemas.EVENT.names)), 256))


def _parse_event_date() -> Column:
    return event_date(parse_event_time(col("timestamp")))


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and cluster them by date in one shuffle, adding dates and digests after it.

    Range partitioning on the timestamp string colocates both duplicates and dates, and a hash
    splits hot timestamps. Events with too many duplicates for one task to sort are combined map-side.
    """
    event_columns = schemas.EVENT.names
    fingerprint = xxhash64(*event_columns)
    is_skewed = fingerprint.isin(
        find_skewed_keys(with_session_settings(events, _SKEW_SETTINGS), event_columns)
    )
    skewed_df = events.filter(is_skewed).select(*event_columns, "digest").distinct()
    combined_df = (
        events.filter(~is_skewed)
        .select(*event_columns)
        .unionByName(skewed_df, allowMissingColumns=True)
    )
    # Range partitions are uneven. Doubling their count keeps the largest smaller than a hash partition.
    num_partitions = 2 * int(
        events.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    dedup_window = Window.partitionBy(
        "event_date", "timestamp", fingerprint, "digest"
    ).orderBy("digest")
    return normalize_signed_zeros(
        combined_df.repartitionByRange(num_partitions, "timestamp", fingerprint)
        .withColumns(
            {
                "digest": coalesce("digest", _event_digest()),
                "event_date": _parse_event_date(),
            }
        )
        .withColumn("copy_no", row_number().over(dedup_window))
        .filter(col("copy_no") == 1)
        .drop("copy_no")
    )


# Duplicates share an event date regardless of arrival time, so the anti join only needs to read
# the SHA-256 digests in the matching date partitions.
_DEDUP_RULE = MergeRule(
    "event_date",
    lambda old, new: new.distinct().join(old.select("digest"), "digest", "left_anti"),
    lambda batch_df: batch_df.withColumns(
        {"digest": _event_digest(), "event_date": _parse_event_date()}
    ),
    appends=True,
    seed=_deduplicate_events,
)


def keep_first_copies(
    bronze: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = DRAIN,
    fold_every: int = FOLD_EVERY,
) -> StreamingQuery:
    """Append the first occurrence of each event. Read with :func:`first_copies`."""
    events = bronze.filter(col("event_type").isNotNull()).select(*schemas.EVENT.names)
    return _DEDUP_RULE.start(events, path, checkpoint, trigger, fold_every)


def first_copies(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated events."""
    return _DEDUP_RULE.read(spark, path, schemas.EVENT)
