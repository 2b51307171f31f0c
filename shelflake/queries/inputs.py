"""Shared query inputs: source tables, default dates and common SQL fragments."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelflake import schemas
from shelflake.operators.events import SILVER_TABLES, silver_returns, silver_sales
from shelflake.sources.tables import (
    repartition_if_few_splits,
    table_scan,
    read_table_stream,
)

FIRST_DAY = date(2026, 2, 1)
INSPECTED_DAY = date(2026, 3, 2)
REPORT_DAY = date(2026, 3, 7)
LAST_DAY = date(2026, 3, 31)

REPLICAS = {
    "bronze": ("replica_events", schemas.BRONZE),
    "sales": ("replica_sales", schemas.SILVER),
    "returns": ("replica_returns", schemas.SILVER),
    "books": ("replica_books", schemas.BOOKS),
    "books_history": ("replica_history", schemas.HISTORY),
}


@dataclass(frozen=True)
class Tables:
    """Reader for a data directory where each table is a file or subdirectory named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{table}.parquet"

    @property
    def bronze(self) -> DataFrame:
        """Ingested Bronze events."""
        return self._read("raw_events", schemas.BRONZE)

    @property
    def bronze_stream(self) -> DataFrame:
        """Ingested Bronze events as a streaming DataFrame."""
        return read_table_stream(self.spark, self.path("raw_events"), schemas.BRONZE)

    @property
    def sales(self) -> DataFrame:
        """Sales line items derived from Bronze events."""
        return silver_sales(self.bronze)

    @property
    def returns(self) -> DataFrame:
        """Returned line items derived from Bronze events."""
        return silver_returns(self.bronze)

    @property
    def stored_silver(self) -> dict[str, DataFrame]:
        """Persisted Silver tables, which may be inconsistent with Bronze."""
        return {
            name: self._read(f"stored_{name}", schemas.SILVER) for name in SILVER_TABLES
        }

    @property
    def replicas(self) -> dict[str, DataFrame]:
        """Replicas of the lake and catalog tables from a secondary location."""
        return {
            dataset: self._read(*table_spec) for dataset, table_spec in REPLICAS.items()
        }

    @property
    def messages(self) -> DataFrame:
        """Raw messages from the event topic."""
        return self._read_to_parse("topic_messages", schemas.MESSAGE, "kafka_offset")

    @property
    def offsets(self) -> DataFrame:
        """Partitions, offsets and broker timestamps of the messages on the event topic."""
        return self._read("topic_messages", schemas.MESSAGE).drop("value")

    @property
    def books(self) -> DataFrame:
        """Current book catalog."""
        return self._read("books", schemas.BOOKS)

    @property
    def history(self) -> DataFrame:
        """Daily catalog snapshots."""
        return self._read("books_history", schemas.HISTORY)

    @property
    def fetches(self) -> DataFrame:
        """Raw responses from the bestseller service."""
        return self._read_to_parse("bestseller_lists", schemas.LIST_FETCH, "fetch_id")

    @property
    def records(self) -> DataFrame:
        """Records from a CSV extract of the catalog tables."""
        return self._read_to_parse(
            "extract_records", schemas.EXTRACT_RECORD, "record_id"
        )

    @property
    def requests(self) -> DataFrame:
        """Requests to select a book from a given genre."""
        return self._read("pick_requests", schemas.PICK_REQUEST)

    @property
    def stores(self) -> DataFrame:
        """Store dimension table."""
        return self._read("stores", schemas.STORE)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return table_scan(self.spark, self.path(table), schema)

    def _read_to_parse(
        self, table: str, schema: StructType, partition_key: str
    ) -> DataFrame:
        return repartition_if_few_splits(
            self._read(table, schema), self.path(table), partition_key
        )


def build_lines_cte(events_table: str) -> str:
    """Build the ``lines``, ``sales`` and ``returned`` CTEs over an events table."""
    return f"""
lines AS (
    SELECT * EXCLUDE (item), item.isbn, item.title, item.genre, item.quantity,
        item.price AS unit_price, item.quantity * item.price AS line_total
    FROM (SELECT * EXCLUDE (items), unnest(if(len(items) > 0, items, [NULL])) AS item FROM {events_table})
),
sales AS (SELECT * FROM lines WHERE event_type = 'purchase'),
returned AS (SELECT * FROM lines WHERE event_type = 'return')"""


LINES_CTE = build_lines_cte("raw_events")
UNITS_EXPR = "coalesce(sum(quantity), 0)::BIGINT"
REVENUE_EXPR = "coalesce(sum(line_total), 0)"
REPORT_WINDOW_PREDICATE = (
    f"business_date BETWEEN DATE '{REPORT_DAY}' - 7 AND DATE '{REPORT_DAY}'"
)
DATE_SPINE_SUBQUERY = f"""
SELECT unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE AS day
"""
