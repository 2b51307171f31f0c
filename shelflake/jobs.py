"""Job entry points bound to a lake's paths. The CLI exposes each public method as a command."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelflake import schemas
from shelflake.functions.dates import days_between
from shelflake.operators import audits, events, profiling
from shelflake.operators.periods import filter_by_date
from shelflake.plans import (
    backfill,
    catalog,
    chain,
    compaction,
    day_cycle,
    erasure,
    gold,
    migration,
    quarantine,
    replication,
)
from shelflake.sources import files
from shelflake.sources.bestsellers import read_bestseller_lists
from shelflake.sources.catalog_store import CatalogStore
from shelflake.sources.database import jdbc_scan
from shelflake.sources.lake import Lake
from shelflake.sources.tables import (
    read_stream_with_history,
    list_superseded_files,
    table_scan,
    get_affected_partitions,
)
from shelflake.sources.topic import publish_messages
from shelflake.streaming import medallion, resends, shoppers, totals
from shelflake.streaming.lag import compute_stream_lag
from shelflake.streaming.sinks import DRAIN, await_all, processing_time_trigger


class LakeJobs:
    """Ingestion, reporting and maintenance jobs for the lake at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._lake = Lake.open(spark, root)
        self._store = CatalogStore(spark, self._lake.catalog, self._lake.format)

    def create(self, format: str) -> None:
        """Create an empty lake in parquet or orc format. Without this step, Parquet is used."""
        if any(files.children(self._spark, self._lake.root)):
            raise ValueError(
                f"{self._lake.root} already holds data. Migrate it instead."
            )
        Lake.at(self._lake.root, format=format).declare(self._spark)

    def ingest(self, topic: str, drain: bool = False) -> None:
        """Stream the topic into Bronze, continuously or until it is drained."""
        trigger = DRAIN if drain else medallion.BRONZE_TRIGGER
        await_all([medallion.start_bronze(self._spark, topic, self._lake, trigger)])

    def silver(self, drain: bool = False) -> None:
        """Stream Bronze into both Silver tables, continuously or until it is drained."""
        trigger = DRAIN if drain else medallion.SILVER_TRIGGER
        start_funcs = (medallion.start_sales, medallion.start_returns)
        await_all(start(self._spark, self._lake, trigger) for start in start_funcs)

    def catch_up(self, topic: str) -> DataFrame:
        """Drain the topic through Bronze and Silver, then write daily store totals to Gold."""
        return chain.run_pipeline(self._spark, topic, self._lake)

    def lag(self, topic: str, since: date | None = None) -> DataFrame:
        """Show how far the Bronze and Silver tables lag behind their sources."""
        return compute_stream_lag(self._spark, topic, self._lake, since=since)

    def follow(
        self, tables: list[str], seconds: int = 180, drain: bool = False
    ) -> None:
        """Stream Bronze into Gold tables under gold/live, in periodic micro-batches.

        Available tables are store_sales, author_sales, hourly_traffic, window_units,
        current_prices, first_copies, carts and visits.
        """
        writers = {
            "store_sales": totals.keep_store_sales,
            "author_sales": lambda bronze, *sink_args: totals.keep_author_sales(
                bronze, self._store.books(), *sink_args
            ),
            "hourly_traffic": totals.keep_hourly_traffic,
            "window_units": totals.keep_window_units,
            "current_prices": totals.keep_current_prices,
            "first_copies": resends.keep_first_copies,
            "carts": shoppers.keep_carts,
            "visits": shoppers.keep_visits,
        }
        if unknown := set(tables) - set(writers):
            raise ValueError(
                f"Unknown tables {sorted(unknown)}; choose from {list(writers)}."
            )
        lake = self._lake
        trigger = DRAIN if drain else processing_time_trigger(seconds)
        bronze = read_stream_with_history(
            self._spark, lake.bronze, schemas.BRONZE, lake.format
        )
        await_all(
            writers[name](
                bronze,
                f"{lake.gold}/live/{name}",
                f"{lake.checkpoints}/{name}",
                trigger,
            )
            for name in tables
        )

    def quarantine(self, messages: str, stores: str, target: str) -> DataFrame:
        """Split a folder of messages into valid events and quarantined records."""
        result = quarantine.quarantine_messages(
            table_scan(self._spark, messages, schemas.MESSAGE),
            table_scan(self._spark, stores, schemas.STORE),
            target,
        )
        return result.quarantined.groupBy("reason").count()

    def republish(self, topic: str) -> None:
        """Publish Bronze events to a topic."""
        publish_messages(events.encode_events(self._bronze()), topic)

    def seed_catalog(
        self, books: str, closed_through: date, history: str | None = None
    ) -> None:
        """Seed the lake's catalog from Parquet tables."""
        snapshots = (
            table_scan(self._spark, history, schemas.HISTORY) if history else None
        )
        self._store.seed(
            table_scan(self._spark, books, schemas.BOOKS), snapshots, closed_through
        )

    def seed_from_database(self, url: str, closed_through: date) -> None:
        """Seed the lake's catalog from the books and books_history tables of a JDBC database."""
        books, history = (
            jdbc_scan(self._spark, url, name).select(
                *[
                    col(field.name).cast(field.dataType).alias(field.name)
                    for field in schema
                ]
            )
            for name, schema in schemas.CATALOG_TABLES.items()
        )
        self._store.seed(books, history, closed_through)

    def load_catalog(
        self, source: str, day: date, lists: list[str] | None = None
    ) -> DataFrame:
        """Upsert bestseller lists into the catalog and show the skipped responses.

        The source is a table of fetched responses or, if lists are given, a folder of JSON files.
        """
        if lists:
            responses = read_bestseller_lists(self._spark, source, lists, day)
        else:
            responses = table_scan(self._spark, source, schemas.LIST_FETCH)
        return catalog.load_catalog(self._store, responses, day)

    def run_day(self) -> None:
        """Run the next unfinished business day: open, update Silver, close and export."""
        day_cycle.run_next_day(self._store, self._lake)

    def close_day(self, day: date) -> None:
        """Close a business day using the sales in Silver."""
        day_cycle.close_day(self._store, self._sales(), day)

    def replay(self, start: date, end: date) -> None:
        """Open and close a range of business days in one batch."""
        day_cycle.replay_days(self._store, self._sales(), start, end)

    def report(self, day: date) -> DataFrame:
        """Publish and show the end-of-day report."""
        history = self._store.history().filter(col("snapshot_date") <= day)
        books = self._store.books()
        sink = (self._lake.gold, self._lake.format)
        return gold.report_summary(
            gold.publish_report(self._sales(), books, history, day, *sink)
        )

    def backfill_authors(self, first: date, last: date) -> None:
        """Backfill the top authors for a range of report dates."""
        sink = (self._lake.gold, self._lake.format)
        gold.backfill_top_authors(
            self._sales(), self._store.books(), first, last, *sink
        )

    def export_csv(self, folder: str | None = None) -> None:
        """Overwrite the catalog and history CSV extracts, in the lake or the given folder."""
        books = self._store.books()
        history = self._store.history()
        catalog.export_catalog(books, history, folder or self._lake.extracts)

    def import_csv(self, folder: str | None = None) -> DataFrame:
        """Load CSV extracts from the lake or a folder into typed tables under gold/catalog.

        Invalid records are written to gold/catalog/rejected. Shows the outcome for all records.
        """
        source = folder or self._lake.extracts
        target = f"{self._lake.gold}/catalog"
        return catalog.csv_to_tables(self._spark, source, target, self._lake.format)

    def export_database(self, url: str) -> None:
        """Sync the lake's catalog tables to a JDBC database."""
        catalog.store_in_database(self._store.books(), self._store.history(), url)

    def replicate(self, target: str) -> None:
        """Sync this lake to a replica."""
        replication.replicate_lake(
            self._spark, self._lake, Lake.open(self._spark, target)
        )

    def audit_replica(self, target: str) -> DataFrame:
        """Compare a replica with this lake by checksum, listing mismatched dates first."""
        audit = replication.audit_lake(
            self._spark, self._lake, Lake.open(self._spark, target)
        )
        return audit.orderBy("status", "dataset", "row_date")

    def repair_replica(self, target: str) -> DataFrame:
        """Sync a replica, then recopy and show the date partitions whose content differs."""
        return replication.repair_lake(
            self._spark, self._lake, Lake.open(self._spark, target)
        )

    def migrate(self, target: str, format: str, topic: str | None = None) -> None:
        """Copy the data to a new lake in another file format, which can take over ingestion."""
        migration.migrate_lake(
            self._spark, self._lake, Lake.at(target, format=format), topic
        )

    def compact(
        self, file_bytes: int = compaction.TARGET_FILE_BYTES, before: date | None = None
    ) -> None:
        """Compact small files in Bronze and both Silver tables."""
        file_format = self._lake.format
        for path, schema in self._lake.tables().values():
            compaction.compact_table(
                self._spark, path, schema, file_bytes, before, file_format
            )

    def superseded(self) -> DataFrame:
        """List files superseded by compaction or partition rebuilds, so they can be expired."""
        paths = [path for path, _ in self._lake.tables().values()]
        return reduce(
            DataFrame.union,
            [list_superseded_files(self._spark, path) for path in paths],
        )

    def stale_dates(self) -> DataFrame:
        """Show the dates for which the Silver tables are out of sync with Bronze."""
        silver = {
            name: self._lake.scan(self._spark, name) for name in events.SILVER_TABLES
        }
        return audits.stale_dates(self._bronze(), silver)

    def backfill_silver(
        self, first: date | None = None, last: date | None = None
    ) -> None:
        """Backfill both Silver tables from Bronze for one date, a range or all stale dates."""
        if first or last:
            days = days_between(first or last, last or first)
        else:
            days = get_affected_partitions(self.stale_dates(), "business_date")
        backfill.backfill_lake(self._spark, self._lake, days)

    def erase_customers(self, cutoff: date) -> DataFrame:
        """Erase the ids of customers last seen before the cutoff, and show the rows affected."""
        return erasure.erase_inactive_customers(self._spark, self._lake, cutoff)

    def count_events(self, day: date) -> DataFrame:
        """Count a day's Bronze events without reading any columns."""
        return profiling.row_count(self._bronze(), day)

    def inspect_silver(self, day: date | None = None) -> DataFrame:
        """Profile the Silver date partitions: line items, books, mean price, freshness, files."""
        return self._per_silver_table(profiling.silver_profile, day)

    def silver_files(self, day: date | None = None) -> DataFrame:
        """List the data files of the Silver tables with their row counts."""
        return self._per_silver_table(profiling.rows_per_file, day)

    def silver_books(self, day: date) -> DataFrame:
        """Rank a day's books by line item count in the Silver tables."""
        books = self._per_silver_table(lambda df: profiling.lines_by_isbn(df, day), day)
        return books.orderBy("place")

    def silver_preview(self, day: date) -> DataFrame:
        """Show ten rows from each Silver table for the given day."""
        return self._per_silver_table(profiling.preview, day).drop("_metadata")

    def _per_silver_table(
        self, profile_func: Callable[[DataFrame], DataFrame], day: date | None
    ) -> DataFrame:
        profiles = []
        for name in events.SILVER_TABLES:
            silver_df = self._lake.scan(self._spark, name, with_files=True)
            profile_df = profile_func(
                filter_by_date(silver_df, day) if day else silver_df
            )
            profiles.append(profile_df.select(lit(name).alias("silver_table"), "*"))
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), profiles
        )

    def _bronze(self) -> DataFrame:
        return table_scan(
            self._spark, self._lake.bronze, schemas.BRONZE, format=self._lake.format
        )

    def _sales(self) -> DataFrame:
        return self._lake.scan(self._spark, "sales")
