"""Schemas of the tables that the jobs read and write.

Point-of-sale systems report local time without a time zone, so all timestamps are
``timestamp_ntz`` and no result depends on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


BROWSE = "browse"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
RETURN = "return"
INVENTORY_ADJUSTMENT = "inventory_adjustment"
PRICE_UPDATE = "price_update"
CUSTOMER_EVENT_TYPES = (BROWSE, ADD_TO_CART, PURCHASE, RETURN)
EVENT_TYPES = (*CUSTOMER_EVENT_TYPES, INVENTORY_ADJUSTMENT, PRICE_UPDATE)

SCORE_COLUMNS = ("base_popularity", "real_world_popularity", "sales_popularity")

MESSAGE = _struct(
    kafka_offset=_LONG,
    kafka_partition=_LONG,
    broker_ts=_TIMESTAMP_NTZ,
    value=BinaryType(),
)

ITEM = _struct(isbn=_STRING, title=_STRING, genre=_STRING, price=_DOUBLE, quantity=_INT)

EVENT = _struct(
    event_type=_STRING,
    timestamp=_STRING,
    store_id=_STRING,
    store_name=_STRING,
    customer_id=_STRING,
    items=ArrayType(ITEM),
    total_amount=_DOUBLE,
    payment_method=_STRING,
    loyalty_member=_BOOLEAN,
)

# JSON has a single numeric type, so quantity is initially parsed as a double.
_RAW_ITEMS = ArrayType(
    _struct(**{f.name: f.dataType for f in ITEM} | {"quantity": _DOUBLE})
)
RAW_EVENT = _struct(**{f.name: f.dataType for f in EVENT} | {"items": _RAW_ITEMS})

BRONZE = StructType(
    [
        *EVENT,
        *_struct(
            kafka_offset=_LONG,
            ingest_ts=_TIMESTAMP_NTZ,
            event_ts=_TIMESTAMP_NTZ,
            business_date=_DATE,
        ),
    ]
)

SILVER = _struct(
    store_id=_STRING,
    customer_id=_STRING,
    business_date=_DATE,
    event_ts=_TIMESTAMP_NTZ,
    isbn=_STRING,
    title=_STRING,
    genre=_STRING,
    quantity=_INT,
    unit_price=_DOUBLE,
    line_total=_DOUBLE,
)

BOOKS = _struct(
    isbn=_STRING,
    title=_STRING,
    author=_STRING,
    genre=_STRING,
    price=_DOUBLE,
    is_classic=_BOOLEAN,
    **dict.fromkeys(SCORE_COLUMNS, _DOUBLE),
    last_updated=_DATE,
)

HISTORY = _struct(
    isbn=_STRING,
    title=_STRING,
    **dict.fromkeys(SCORE_COLUMNS, _DOUBLE),
    snapshot_date=_DATE,
)

CATALOG_TABLES = {"books": BOOKS, "books_history": HISTORY}

LIST_FETCH = _struct(
    fetch_id=_LONG, fetch_date=_DATE, list_name=_STRING, http_status=_INT, body=_STRING
)

LIST_ENTRY = _struct(
    primary_isbn13=_STRING,
    title=_STRING,
    author=_STRING,
    price=_STRING,
    rank=_INT,
    weeks_on_list=_INT,
)

LIST_DOCUMENT = _struct(results=_struct(books=ArrayType(LIST_ENTRY)))

RAW_LIST_DOCUMENT = _struct(results=_struct(books=ArrayType(_STRING)))

EXTRACT_RECORD = _struct(record_id=_LONG, file_name=_STRING, csv_text=_STRING)

PICK_REQUEST = _struct(request_id=_LONG, store_id=_STRING, genre=_STRING)

STORE = _struct(store_id=_STRING, store_name=_STRING, genres=ArrayType(_STRING))
