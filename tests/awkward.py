"""Small synthetic tables with many ties, duplicates, nulls, boundary values and malformed strings.

Values are drawn from small sets, so edge cases that are rare in real data occur frequently.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from shelflake import schemas
from tests.rows import (
    serialize_event,
    book,
    event,
    make_fetch,
    item,
    append_parquet_file,
    make_message,
    make_snapshot,
)

ISBNS = ["A", "B", "C", "D", "E", "F", "a", "é", "📚", "ｚ", ""]
STORES = ["north", "south", "NORTH", "", None]
CUSTOMERS = ["walk-in", "walk-in", "c1", "c2", "", None]
KINDS = [
    *schemas.EVENT_TYPES,
    "purchase",
    "purchase",
    "add_to_cart",
    "Purchase",
    "",
    None,
]
DAYS = [
    "02-01",
    "02-27",
    "02-28",
    "03-01",
    "03-02",
    "03-07",
    "03-07",
    "03-08",
    "03-20",
    "03-31",
]
TIMES = [
    "00:00:00",
    "00:15:00",
    "01:45:00",
    "02:15:00",
    "02:45:00",
    "07:59:59.999999",
    "08:00:00",
    "08:30:00",
    "09:00:00",
    "09:00:00.000001",
    "16:59:59.999999",
    "17:00:00",
    "23:45:00",
]
TITLES = [
    "Salt",
    "SALT",
    " salt\t",
    'The "Kiln", again',
    "Back\\slash",
    "Two\nlines",
    "",
    None,
]
AUTHORS = ["Ames", "AMES", " Ames ", "Cole", "Éla", "Dunn", "Voss", "", None]
GENRES = ["Fiction", "Fiction", "Children", "fiction", "", None]
SCORES = [0.0, 0.25, 1.0, 1.0, 7.5, 39.0, -2.0, 4.25e-05, None]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all edge case tables to ``output_dir`` and return its path."""
    rng = random.Random(seed)
    books = [_random_book(rng, isbn) for isbn in [*ISBNS[1:], *"GHIJKLMNOP"]]
    stores = [
        {
            "store_id": "north",
            "store_name": "North",
            "genres": ["Fiction", "Fiction", None, "Art"],
        },
        {"store_id": "south", "store_name": "South", "genres": ["Children", ""]},
        {"store_id": "idle", "store_name": "Idle", "genres": []},
    ]
    requests = [
        {"request_id": 3 * n, "genre": rng.choice([*GENRES, "Art"])} for n in range(60)
    ]
    tables = {
        "raw_events": (generate_edge_case_events(seed), schemas.BRONZE),
        "topic_messages": (generate_edge_case_messages(seed), schemas.MESSAGE),
        "books": (books, schemas.BOOKS),
        "books_history": (
            _add_duplicates(rng, [_random_snapshot(rng) for _ in range(150)]),
            schemas.HISTORY,
        ),
        "bestseller_lists": (
            [_random_fetch(rng, n) for n in range(30)],
            schemas.LIST_FETCH,
        ),
        "extract_records": (
            _random_extract_records(rng, books),
            schemas.EXTRACT_RECORD,
        ),
        "pick_requests": (requests, schemas.PICK_REQUEST),
        "stores": (stores, schemas.STORE),
    }
    for name, event_type in {
        "sales": schemas.PURCHASE,
        "returns": schemas.RETURN,
    }.items():
        lines = _to_silver_lines(generate_edge_case_events(seed), event_type)
        tables[f"stored_{name}"] = (_corrupt_rows(rng, lines), schemas.SILVER)
    source_tables = [
        "raw_events",
        "stored_sales",
        "stored_returns",
        "books",
        "books_history",
    ]
    for name in source_tables:
        rows, schema = tables[name]
        tables[f"replica_{name.split('_')[-1]}"] = (_corrupt_rows(rng, rows), schema)
    for name, (rows, schema) in tables.items():
        for part in range(2):
            append_parquet_file(output_dir / f"{name}.parquet", rows[part::2], schema)
    return str(output_dir)


def generate_edge_case_events(seed: int = 7, count: int = 1500) -> list[dict]:
    rng = random.Random(seed)
    return _add_duplicates(rng, [_random_event(rng) for _ in range(count)])


def generate_near_duplicate_events() -> list[dict]:
    """Return distinct purchases for one store, some differing only in where null or empty values occur."""
    all_null_item = dict.fromkeys(schemas.ITEM.names)
    item_lists = [
        None,
        [],
        [None],
        [None, None],
        [all_null_item],
        ["A"],
        ["A", "A"],
        ["A", None],
        [None, "A"],
    ]
    string_pairs = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        (None, None),
        ("null", None),
    ]
    return [
        *[event(items=items) for items in item_lists],
        *[
            event(store_name=name, customer_id=customer)
            for name, customer in string_pairs
        ],
        *[
            event(at=None, timestamp=text)
            for text in (None, "", "soon", "2026-02-30T10:00:00")
        ],
        event(total_amount=None),
        event(loyalty_member=None),
        event(items=[item(price=float("nan"))]),
    ]


def generate_edge_case_messages(seed: int = 7) -> list[dict]:
    rng = random.Random(seed)
    payloads = [
        None,
        b"",
        b"\xff\xfe{}",
        "null",
        "7",
        '"ping"',
        "[{}]",
        "{}",
        ' {"till": {"n": 1}}',
    ]
    for row in generate_edge_case_events(seed, 300):
        event_json = serialize_event(row)
        corrupted_variants = [
            event_json[: rng.randrange(len(event_json))],
            event_json + "}",
            serialize_event(row, items="unknown"),
            serialize_event(row, total_amount="unknown", loyalty_member="unknown"),
            serialize_event(
                row, timestamp=rng.choice(["2026-02-30T10:00:00", "07/03/2026", ""])
            ),
            serialize_event(
                row, **{'odd "name": 1': rng.choice(["12", 12, "[", True, "true"])}
            ),
        ]
        payloads.append(
            rng.choice(corrupted_variants) if rng.random() < 0.3 else event_json
        )
    offsets = sorted(
        rng.sample(range(2**18 - 300, 2**18 + 300), len(payloads) - 1)
    ) + [2**40]
    return [
        make_message(offset, payload, rng.choice([0, 0, 1]))
        for offset, payload in zip(offsets, payloads)
    ]


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _random_event(rng: random.Random) -> dict:
    choice = rng.choice
    timestamp = f"2026-{choice(DAYS)}T{choice(TIMES)}"
    items = [
        item(
            choice(["A", "A", "B", None, *ISBNS]),
            choice([1, 1, 2, 0, -3, None]),
            choice([10.0, 10.0, 0.0, 6.99, 24.35, None]),
            title=choice(["Salt", "Salt", *TITLES]),
            genre=choice(GENRES),
        )
        for _ in range(choice([0, 1, 1, 1, 2, 3, 6]))
    ]
    row = event(
        choice(KINDS),
        choice([timestamp] * 20 + [None]),
        choice([items] * 20 + [None, [None, *items]]),
        store_id=choice(["north", "north", *STORES]),
        customer_id=choice(CUSTOMERS),
        total_amount=choice([10.0, 20.0, 0.0, 6.99, None]),
        payment_method=choice(["cash", "cash ", None]),
        loyalty_member=choice([True, False, None]),
        kafka_offset=rng.randrange(20),
        ingest_ts=datetime.fromisoformat(timestamp)
        + timedelta(minutes=choice([0, 60, 61, 3000, -600])),
    )
    return row | {"business_date": None} if rng.random() < 0.03 else row


def _random_book(rng: random.Random, isbn: str) -> dict:
    return book(
        isbn,
        rng.choices(SCORES, k=3),
        title=rng.choice(TITLES),
        author=rng.choice(AUTHORS),
        genre=rng.choice(GENRES),
        price=rng.choice([10.0, 6.99, None]),
        is_classic=rng.choice([True, False, None]),
        last_updated=rng.choice([date(2026, 3, 6), None]),
    )


def _random_snapshot(rng: random.Random) -> dict:
    day = rng.choice(
        ["02-20", "02-26", "02-27", "02-28", "03-01", "03-02", "03-06", "03-07"]
    )
    scores = rng.choices(SCORES, k=3)
    return make_snapshot(
        rng.choice(["A", *ISBNS]), f"2026-{day}", scores, title=rng.choice(TITLES)
    )


def _random_fetch(rng: random.Random, fetch_id: int) -> dict:
    field_choices = {
        "primary_isbn13": [*ISBNS, "new-1", "new-2", None],
        "title": ["DON'T LOOK", " ÉTÉ 2ND-HAND\n", "U.S.A.", "1984", "iPOD", "", None],
        "author": AUTHORS,
        "price": ["0.00", "12.50", "n/a", "", 0, 17.5, None],
        "rank": [1, 35, 50, None],
        "weeks_on_list": [0, 10, 500, None],
    }
    entries = [
        {
            name: rng.choice(values)
            for name, values in field_choices.items()
            if rng.random() < 0.9
        }
        for _ in range(rng.randrange(5))
    ]
    list_names = [
        "New-Science-Fiction",
        "pocket-nonfiction",
        "childrens-fiction",
        "picture",
        "staff",
    ]
    row = make_fetch(
        fetch_id,
        rng.choice(list_names),
        entries,
        fetch_date=rng.choice([date(2026, 2, 28), date(2026, 3, 1), date(2026, 3, 7)]),
        http_status=rng.choice([200] * 5 + [429]),
    )
    return row | {
        "body": rng.choice([row["body"]] * 12 + [row["body"][:-2], None, "{}"])
    }


def _random_extract_records(rng: random.Random, books: list[dict]) -> list[dict]:
    source_rows = [("books.csv", row) for row in books[3:]]
    source_rows += [
        ("books.csv", _random_book(rng, rng.choice([*ISBNS, "gone"])))
        for _ in range(12)
    ]
    source_rows += [("books_history.csv", _random_snapshot(rng)) for _ in range(40)]
    csv_records = [
        ("books.csv", ",".join(schemas.BOOKS.names)),
        ("other.csv", "A,B,1,2,3,2026-01-31"),
    ]
    for name, row in source_rows:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            int(v) if isinstance(v, bool) else v for v in row.values()
        )
        text = buffer.getvalue().removesuffix("\r\n")
        corrupted_variants = [
            text + ",x",
            '"' + text,
            text + "x",
            text.rpartition(",")[0],
        ]
        csv_records.append(
            (name, rng.choice(corrupted_variants) if rng.random() < 0.25 else text)
        )
    return [
        dict(record_id=n, file_name=name, csv_text=csv_text)
        for n, (name, csv_text) in enumerate(csv_records)
    ]


def _to_silver_lines(events: list[dict], event_type: str) -> list[dict]:
    lines = []
    for row in (row for row in events if row["event_type"] == event_type):
        for line in (row | (entry or {}) for entry in row["items"] or [None]):
            price = line.get("price")
            quantity = line.get("quantity")
            line_total = None if None in (price, quantity) else price * quantity
            lines.append(line | {"unit_price": price, "line_total": line_total})
    return lines


def _corrupt_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Return the rows shuffled, with one dropped, one duplicated and a few modified."""
    _, *rows = rng.sample(rows, len(rows))
    modified_rows = [
        row | {"title": "", "items": row.get("items") or None} for row in rows[:4]
    ]
    return [*modified_rows, *rows[4:], rows[-1]]
