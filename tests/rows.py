"""Test row builders. All books, stores and customers in the tests are synthetic."""

import json
import uuid
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflake import schemas

DEFAULT_DATE = date(2026, 3, 7)


def item(isbn="A", quantity=1, price=10.0, **fields) -> dict:
    book_fields = {"isbn": isbn, "title": isbn and f"Title {isbn}", "genre": "Fiction"}
    return {**book_fields, "price": price, "quantity": quantity, **fields}


def event(kind="purchase", at="2026-03-07T10:00:00", items=(), **fields) -> dict:
    """Build a Bronze event row. An ISBN string in `items` is expanded to a default item."""
    event_ts = at and datetime.fromisoformat(at)
    return {
        "event_type": kind,
        "timestamp": at,
        "store_id": "north",
        "store_name": "North",
        "customer_id": "c1",
        "items": (
            None
            if items is None
            else [item(i) if isinstance(i, str) else i for i in items]
        ),
        "total_amount": 10.0,
        "payment_method": "cash",
        "loyalty_member": True,
        "kafka_offset": 1,
        "ingest_ts": event_ts or datetime(2026, 3, 7),
        "event_ts": event_ts,
        "business_date": event_ts and event_ts.date(),
        **fields,
    }


def serialize_event(row: dict, **fields) -> str:
    return json.dumps({name: row[name] for name in schemas.EVENT.names} | fields)


def make_message(offset: int, value: str | bytes | None, partition=0) -> dict:
    return {
        "kafka_offset": offset,
        "kafka_partition": partition,
        "broker_ts": datetime(2026, 4, 1, 0, offset % 60),
        "value": value.encode() if isinstance(value, str) else value,
    }


def book(isbn="A", scores=(10.0, 4.0, 1.0), **fields) -> dict:
    return {
        "isbn": isbn,
        "title": f"Title {isbn}",
        "author": f"Author {isbn}",
        "genre": "Fiction",
        "price": 10.0,
        "is_classic": False,
        **dict(zip(schemas.SCORE_COLUMNS, scores, strict=True)),
        "last_updated": date(2026, 3, 6),
        **fields,
    }


def make_snapshot(
    isbn="A", snapshot_date="2026-03-06", scores=(10.0, 0.0, 0.0), **fields
) -> dict:
    return {
        "isbn": isbn,
        "title": f"Title {isbn}",
        **dict(zip(schemas.SCORE_COLUMNS, scores, strict=True)),
        "snapshot_date": date.fromisoformat(snapshot_date),
        **fields,
    }


def make_fetch(fetch_id: int, list_name: str, entries: list, **fields) -> dict:
    return {
        "fetch_id": fetch_id,
        "fetch_date": DEFAULT_DATE,
        "list_name": list_name,
        "http_status": 200,
        "body": json.dumps({"results": {"books": entries}}),
        **fields,
    }


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.BRONZE
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def append_parquet_file(
    directory: Path, rows: list[dict], schema: StructType = schemas.BRONZE
) -> str:
    """Write the rows to a new Parquet file in the directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
    pq.write_table(table, directory / f"{uuid.uuid4().hex}.parquet")
    return str(directory)


def list_data_files(directory: Path | str) -> set[Path]:
    """Return relative Parquet file paths, excluding the hidden paths that readers ignore."""
    paths = (path.relative_to(directory) for path in Path(directory).rglob("*.parquet"))
    return {path for path in paths if not any(part[0] in "_." for part in path.parts)}
