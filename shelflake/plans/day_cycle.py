"""Run the business day cycle: open, catch up Silver, close, export and advance.

Each stage is idempotent: it first checks the catalog store to see whether it has already completed,
so a failed job can be restarted without decaying scores twice. Days must be processed in order.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from shelflake.functions.dates import days_between
from shelflake.operators import popularity
from shelflake.plans.catalog import export_catalog
from shelflake.sources import files
from shelflake.sources.catalog_store import CLOSE, OPEN, CatalogStore
from shelflake.sources.lake import Lake
from shelflake.streaming.medallion import start_sales
from shelflake.streaming.sinks import DRAIN, await_all

REPLAY_DAYS_PER_PASS = 31


def open_day(store: CatalogStore, day: date) -> None:
    """Apply the opening decay for ``day`` unless it has already been applied."""
    if not store.is_opened(day):
        store.require_turn(day)
        store.commit(popularity.opening_decay(store.books()), OPEN, day)


def close_day(store: CatalogStore, sales: DataFrame, day: date) -> None:
    """Decay the scores, blend in the day's sales, and write a snapshot to the history table.

    The snapshot is taken from the committed catalog and overwrites the day's partition. Rerunning
    the close therefore restores a missing snapshot and changes nothing else.
    """
    if not store.is_closed(day):
        store.require_turn(day)
        store.commit(popularity.close_catalog(store.books(), sales, day), CLOSE, day)
    latest_close = store.latest(CLOSE)
    if latest_close is not None and latest_close.day == day:
        store.write_history(popularity.snapshot_history(store.books(latest_close), day))


def run_next_day(
    store: CatalogStore, lake: Lake, sales_stream: StreamingQuery | None = None
) -> date:
    """Run or resume the first unfinished business day, and return its date.

    The close waits until Silver sales has caught up with Bronze. Pass ``sales_stream`` if it is
    running in this session. Otherwise it is drained here and must not run elsewhere concurrently.
    """
    spark, day = store.spark, store.next_day()
    open_day(store, day)
    if sales_stream is not None:
        sales_stream.processAllAvailable()
    elif files.exists(spark, lake.bronze):
        await_all([start_sales(spark, lake, DRAIN)])
    close_day(store, lake.scan(spark, "sales"), day)
    export_catalog(store.books(), store.history(), lake.extracts)
    store.finish(day)
    return day


def replay_days(
    store: CatalogStore,
    sales: DataFrame,
    start: date,
    end: date,
    days_per_pass: int = REPLAY_DAYS_PER_PASS,
) -> None:
    """Open and close every day in the range that is not yet closed, in batches of ``days_per_pass``.

    Each batch writes the history before committing the catalog, so it is safe to retry on failure.
    """
    pending_days = [day for day in days_between(start, end) if not store.is_closed(day)]
    if pending_days and store.is_opened(pending_days[0]):
        raise ValueError(
            f"{pending_days[0]} is already open. Close it before replaying later days."
        )
    for offset in range(0, len(pending_days), days_per_pass):
        batch_days = pending_days[offset : offset + days_per_pass]
        store.require_turn(batch_days[0])
        books = store.books()
        store.write_history(
            popularity.replay_popularity(books, sales, batch_days[0], batch_days[-1])
        )
        closing_snapshot = store.history().filter(
            col("snapshot_date") == batch_days[-1]
        )
        store.commit(
            popularity.restore_scores(books, closing_snapshot), CLOSE, batch_days[-1]
        )
    store.finish(end)
