"""Test query boundary conditions and ties on small inputs with hand-computed results."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import unhex

from shelflake import schemas
from shelflake.operators.profiling import audit_duplicate_events
from shelflake.queries import discover_queries
from tests.awkward import generate_near_duplicate_events
from tests.compare import assert_rows_equal
from tests.rows import (
    DEFAULT_DATE,
    book,
    event,
    make_fetch,
    create_df,
    item,
    append_parquet_file,
    make_message,
    make_snapshot,
)

QUERIES = discover_queries()
SCHEMAS = {
    "raw_events": schemas.BRONZE,
    "books": schemas.BOOKS,
    "books_history": schemas.HISTORY,
    "bestseller_lists": schemas.LIST_FETCH,
    "topic_messages": schemas.MESSAGE,
    "stores": schemas.STORE,
}
NORTH = [{"store_id": "north"}]


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query_name: str, **tables: list[dict]):
        for name, rows in tables.items():
            append_parquet_file(tmp_path / f"{name}.parquet", rows, SCHEMAS[name])
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def make_event_on(
    month_day: str, *items, kind="purchase", time="10:00:00", **fields
) -> dict:
    return event(kind, f"2026-{month_day}T{time}", items, **fields)


def make_march_date(day: int) -> date:
    return date(2026, 3, day)


def test_sales_cube(ask):
    sales = [
        make_event_on("03-01", item(quantity=2)),
        make_event_on("03-02", "A", customer_id="c2"),
        make_event_on("03-02"),
    ]
    cube_df = (
        ask("sales_cube", raw_events=sales)
        .filter("all_stores")
        .drop("all_stores", "store_id")
    )
    first_week = date(2026, 2, 23)
    second_week = make_march_date(2)
    expected = [
        (True, True, None, None, 3, 3, 30.0, 2),
        (True, False, None, first_week, 1, 2, 20.0, 1),
        (True, False, None, second_week, 2, 1, 10.0, 2),
        (False, True, "Fiction", None, 2, 3, 30.0, 2),
        (False, True, None, None, 1, 0, 0.0, 1),
        (False, False, "Fiction", first_week, 1, 2, 20.0, 1),
        (False, False, "Fiction", second_week, 1, 1, 10.0, 1),
        (False, False, None, second_week, 1, 0, 0.0, 1),
    ]
    assert_rows_equal(cube_df, expected)


def test_exactly_five_median_absolute_deviations_is_not_an_anomaly(ask):
    sundays = [
        "02-01",
        "02-08",
        "02-15",
        "02-22",
        "03-01",
        "03-08",
        "03-15",
        "03-22",
        "03-29",
    ]
    amounts = [10.0, 10.0, 10.0, 10.1, 10.1, 9.9, 9.9, 10.5, 9.49]
    sales = [
        make_event_on(day, item(price=amount)) for day, amount in zip(sundays, amounts)
    ]
    anomalies_df = ask("store_sales_anomalies", raw_events=sales, stores=NORTH)
    assert_rows_equal(
        anomalies_df, [("north", make_march_date(29), 9.49, 10.0, 0.1, -5.1)]
    )


def test_moving_average(ask):
    sales = [
        make_event_on("02-01", "A"),
        make_event_on("02-22", item(quantity=3)),
        make_event_on("03-01", "A"),
    ]
    rows = ask("store_sales_moving_average", raw_events=sales, stores=NORTH).collect()
    metrics_by_day = {f"{row.business_date:%m-%d}": row[2:] for row in rows}
    assert len(metrics_by_day) == 59
    assert metrics_by_day["02-02"] == (0, 5, 10, None)
    assert metrics_by_day["02-08"] == (0, 1.25, 10, 10)
    assert metrics_by_day["02-09"] == (0, 0, 10, 0)
    assert metrics_by_day["03-01"] == (10, 5, 10, 30)


def test_late_sales_and_ingest_delays(ask):
    ingest_times = [
        datetime(2026, 3, 7, 23, 59, 59),
        datetime(2026, 3, 8),
        datetime(2026, 3, 10),
    ]
    sales = [make_event_on("03-07", "A", ingest_ts=ts) for ts in ingest_times] + [
        make_event_on("03-06", "A")
    ]
    assert_rows_equal(
        ask("late_sales_restatement", raw_events=sales),
        [(DEFAULT_DATE, "north", 10.0, 30.0, 2, 3)],
    )
    assert_rows_equal(
        ask("ingest_delay_profile"), [(0, 2, 2, 0.5), (1, 1, 1, 0.75), (3, 1, 1, 1.0)]
    )


def test_previous_rank_is_null_when_book_reenters_chart(ask):
    sales = [
        make_event_on("03-08", "B", "A"),
        make_event_on("03-09", "B", item("A", 0)),
        make_event_on("03-16", "A", "unlisted"),
    ]
    chart_df = ask("weekly_sales_chart", raw_events=sales, books=[book("A"), book("B")])
    expected = [
        (make_march_date(2), 1, "A", None, 1),
        (make_march_date(2), 2, "B", None, 1),
        (make_march_date(9), 1, "B", 2, 2),
        (make_march_date(16), 1, "A", None, 2),
    ]
    assert_rows_equal(chart_df.drop("genre", "units"), expected)


def test_revenue_classes_change_at_exactly_80_and_95_percent(ask):
    prices = {"B": 40.0, "A": 40.0, "C": 15.0, "D": 5.0, "E": 0.0}
    sale = make_event_on(
        "03-07", *[item(isbn, 1, price) for isbn, price in prices.items()]
    )
    expected = [
        ("A", 1, 0.4, "A"),
        ("B", 2, 0.8, "A"),
        ("C", 3, 0.95, "B"),
        ("D", 4, 1.0, "C"),
    ]
    assert_rows_equal(
        ask("revenue_abc_classes", raw_events=[sale]).drop("revenue"), expected
    )


def test_sales_by_work_groups_editions_by_normalized_title(ask):
    titles = {"A": "Été  Noir", "B": " ÉTÉ\nNOIR ", "C": "Ete Noir", "D": " ", "E": " "}
    books = [book(isbn, title=title, author="Ames") for isbn, title in titles.items()]
    works_df = ask(
        "sales_by_work", raw_events=[make_event_on("03-07", "A", "B", "D")], books=books
    )
    assert_rows_equal(
        works_df,
        [("A", 2, 2, 20.0), ("C", 1, 0, 0.0), ("D", 1, 1, 10.0), ("E", 1, 0, 0.0)],
    )


def test_title_versions_and_snapshot_audit(ask):
    titles = [(1, "x"), (1, "x"), (2, None), (4, "y"), (4, "z"), (5, "x")]
    history = [
        make_snapshot("A", str(make_march_date(day)), title=title)
        for day, title in titles
    ]
    history.append(make_snapshot("B", "2026-03-02", title=None))
    expected_versions = [
        (1, "x", make_march_date(1), make_march_date(4)),
        (2, "y", make_march_date(4), make_march_date(5)),
        (3, "x", make_march_date(5), None),
    ]
    assert_rows_equal(
        ask("title_versions", books_history=history).drop("isbn"), expected_versions
    )
    expected_counts = [
        (2, 1, 0, 1, 0),
        (2, 2, 0, 0, 0),
        (0, 0, 2, 0, 0),
        (2, 1, 1, 1, 1),
        (1, 1, 1, 0, 0),
    ]
    assert_rows_equal(
        ask("history_snapshot_audit"),
        [(make_march_date(n), *row) for n, row in enumerate(expected_counts, 1)],
    )


def test_simultaneous_price_updates_resolve_to_lowest_price(ask):
    updates = [
        ("03-01", 9.0),
        ("03-02", 12.0),
        ("03-02", 9.0),
        ("03-03", 7.0),
        ("03-04", None),
    ]
    events = [
        make_event_on(day, item(price=price), kind="price_update")
        for day, price in updates
    ]
    initial_ts = datetime(2026, 3, 1, 10)
    change_ts = datetime(2026, 3, 3, 10)
    intervals_df = ask("price_intervals", raw_events=events).drop("store_id", "isbn")
    assert_rows_equal(
        intervals_df, [(initial_ts, change_ts, 9.0, None), (change_ts, None, 7.0, 9.0)]
    )


def test_offset_gaps_are_detected_per_partition(ask):
    messages = [
        make_message(5, None),
        make_message(6, ""),
        make_message(8, ""),
        make_message(7, "", partition=1),
    ]
    gaps_df = ask(
        "topic_offset_gaps", topic_messages=[*messages, make_message(200_040, "")]
    )
    resume_times = datetime(2026, 4, 1, 0, 8), datetime(2026, 4, 1)
    assert_rows_equal(
        gaps_df,
        [(0, 7, 7, 1, resume_times[0]), (0, 9, 200_039, 200_031, resume_times[1])],
    )


def test_duplicate_events_differ_only_in_offset(ask):
    events = [
        make_event_on("03-07", "A", "B", kafka_offset=offset) for offset in range(3)
    ]
    events += [
        make_event_on("03-07", "B", "A"),
        make_event_on("03-07", kind=None),
        make_event_on("03-07", kind=None),
    ]
    audit_df = ask("resent_event_audit", raw_events=events)
    assert_rows_equal(audit_df, [("north", "purchase", 4, 2, 3, 20.0)])


def test_duplicate_audit_treats_near_duplicates_as_distinct(ask):
    events = generate_near_duplicate_events()
    null_store_events = [event(store_id=None, total_amount=None)] * 3
    audit_df = ask("resent_event_audit", raw_events=events * 2 + null_store_events)
    n = len(events)
    expected_north = ("north", "purchase", 2 * n, n, 2, 10.0 * (n - 1))
    assert_rows_equal(audit_df, [expected_north, (None, "purchase", 3, 2, 3, 0.0)])


def test_duplicate_audit_ignores_sign_of_zero(ask):
    events = [
        event(items=[item(price=zero)], total_amount=zero) for zero in (0.0, -0.0)
    ]
    assert_rows_equal(
        ask("resent_event_audit", raw_events=events),
        [("north", "purchase", 2, 1, 2, 0.0)],
    )


def test_duplicate_audit_compares_strings_bytewise(spark):
    # The customer IDs are deliberately corrupt: synthetic bytes that are not valid UTF-8.
    events_df = create_df(
        spark, [event(customer_id=hex_id) for hex_id in ("FF", "FF", "FE")]
    )
    corrupt_df = events_df.withColumn(
        "customer_id", unhex("customer_id").cast("string")
    )
    assert_rows_equal(
        audit_duplicate_events(corrupt_df), [("north", "purchase", 3, 1, 2, 10.0)]
    )


def test_duplicate_audit_is_empty_when_all_messages_are_malformed(ask):
    assert_rows_equal(ask("resent_event_audit", raw_events=[event(None)] * 2), [])


def test_trading_hours_include_opening_time_and_exclude_closing_time(ask):
    times = ["07:59:59.999999", "08:00:00", "16:59:59.999999", "17:00:00"]
    events = [
        make_event_on("03-07", time=time, kafka_offset=n)
        for n, time in enumerate(times)
    ]
    events += [event(at=None, kafka_offset=4), event("Purchase", None, kafka_offset=5)]
    filtered_df = ask("trading_hours_events", raw_events=events).select("kafka_offset")
    assert_rows_equal(filtered_df, [(1,), (2,), (5,)])


def test_ingest_progress_returns_ten_latest_batches(ask):
    events = [make_event_on(f"03-{day:02}", kafka_offset=day) for day in range(1, 12)]
    batches_df = ask(
        "ingest_progress", raw_events=[*events, make_event_on("03-11", kafka_offset=3)]
    )
    assert_rows_equal(
        batches_df.drop("ingest_ts"), [*[(1, n, n) for n in range(2, 11)], (2, 3, 11)]
    )


def test_bestseller_sales_cover_week_before_and_after_listing(ask):
    units_by_day = {
        "02-27": 1,
        "02-28": 2,
        "03-06": 4,
        "03-07": 8,
        "03-13": 16,
        "03-14": 32,
    }
    ranks = [("x", 9), ("x", 4), ("y", None)]
    result_df = ask(
        "bestseller_rank_sales",
        raw_events=[
            make_event_on(day, item(quantity=quantity))
            for day, quantity in units_by_day.items()
        ],
        bestseller_lists=[
            make_fetch(n, name, [{"primary_isbn13": "A", "rank": rank}])
            for n, (name, rank) in enumerate(ranks)
        ],
    )
    assert_rows_equal(result_df, [(DEFAULT_DATE, "A", 2, 4, True, 6, 24)])


def test_inventory_balance_can_be_negative(ask):
    events = [
        make_event_on("03-01", item(quantity=3), item(quantity=None)),
        make_event_on(
            "03-04", item(quantity=10), item(quantity=-2), kind="inventory_adjustment"
        ),
        make_event_on("03-04", "A", kind="return"),
    ]
    balance_df = ask("inventory_daily_balance", raw_events=events).drop(
        "store_id", "isbn"
    )
    assert_rows_equal(
        balance_df,
        [(make_march_date(1), 0, 3, 0, -3), (make_march_date(4), 8, 0, 1, 6)],
    )


def test_smoothing_backtest(ask):
    backtest_df = ask(
        "smoothing_backtest",
        raw_events=[make_event_on("03-29", item(quantity=8))],
        books=[book()],
    )
    errors = {"sold_days": (8, 4, 4), "every_day": (8, 4, 2)}
    expected = [
        (50, rule, 59, sum(e) / 59, math.hypot(*e) / 59**0.5)
        for rule, e in errors.items()
    ]
    assert_rows_equal(backtest_df.filter("keep_percent = 50"), expected)


def test_event_gap_of_exactly_30_minutes_is_not_reported(ask):
    events = [
        make_event_on("03-08", time=time)
        for time in ("07:59:00", "08:30:00", "09:00:00.6", "16:30:00")
    ]
    gaps_df = ask("store_event_silences", raw_events=events, stores=NORTH).select(
        "silent_minutes"
    )
    assert_rows_equal(gaps_df, [(30.01,), (449.99,), *[(540.0,)] * 58])


def test_cohort_retention(ask):
    sales = [
        make_event_on("03-02", "A"),
        make_event_on("03-08", customer_id="c2"),
        make_event_on("03-16", "A", "B"),
    ]
    cohorts_df = ask(
        "customer_cohort_retention",
        raw_events=[*sales, make_event_on("03-09", customer_id=None)],
    )
    assert_rows_equal(
        cohorts_df,
        [
            (make_march_date(2), 0, 2, 2, 1.0, 10.0),
            (make_march_date(2), 2, 2, 1, 0.5, 20.0),
        ],
    )
