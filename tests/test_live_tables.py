"""Tables streamed from Bronze are unaffected by arrival order, batching, restarts or replays."""

import shutil
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelflake import schemas
from shelflake.queries import streams
from shelflake.queries.inputs import Tables
from shelflake.sources import files
from shelflake.sources.tables import table_scan, read_table_stream
from shelflake.streaming import resends, shoppers, sinks, totals
from shelflake.streaming.sinks import MergeRule, await_all
from tests.awkward import generate_edge_case_events, generate_near_duplicate_events
from tests.compare import assert_rows_equal, collect_sorted_rows, sql_over
from tests.faults import stopped_at
from tests.rows import DEFAULT_DATE, list_data_files, event, item, append_parquet_file


def scan(schema):
    return partial(table_scan, schema=schema)


LIVE_TABLES = {
    "gold_store_sales": (totals.keep_store_sales, scan(totals.STORE_SALES_SCHEMA)),
    "hourly_traffic": (totals.keep_hourly_traffic, scan(totals.HOURLY_TRAFFIC_SCHEMA)),
    "author_sales": (totals.keep_author_sales, totals.author_sales),
    "trending_books": (totals.keep_window_units, totals.trending_books),
    "current_prices": (totals.keep_current_prices, totals.current_prices),
    "drop_resends": (resends.keep_first_copies, resends.first_copies),
    "cart_outcomes": (shoppers.keep_carts, shoppers.cart_outcomes),
    "customer_visits": (shoppers.keep_visits, shoppers.customer_visits),
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Write each list of events to a file and run a stream to completion, one micro-batch per file."""

    def run_stream(start_stream, *batches, **options) -> str:
        for events in batches:
            append_parquet_file(tmp_path / "bronze", events)
        bronze = read_table_stream(
            spark, f"{tmp_path}/bronze", schemas.BRONZE, max_batch_bytes=1
        )
        path = f"{tmp_path}/table"
        await_all(
            [
                start_stream(
                    bronze, path=path, checkpoint=f"{tmp_path}/checkpoint", **options
                )
            ]
        )
        return path

    return run_stream


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_out_of_order_batches_with_replay_match_batch_query(
    spark, awkward_dir, deliver, name
):
    (start_stream, read_table), events = LIVE_TABLES[name], generate_edge_case_events()
    options = (
        {"books": Tables(spark, awkward_dir).books} if name == "author_sales" else {}
    )
    if name not in ("gold_store_sales", "hourly_traffic"):
        options["fold_every"] = 2
    deliver(start_stream, events[0::4], **options)
    with stopped_at(MergeRule, "apply", after=True):
        deliver(start_stream, events[1::4], **options)
    path = deliver(start_stream, events[2::4], events[3::4], **options)
    expected = sql_over(awkward_dir).sql(getattr(streams, f"STREAM_{name.upper()}_SQL"))
    assert_rows_equal(read_table(spark, path), expected)


def test_merge_recovers_from_failure_at_any_step(spark, tmp_path, deliver):
    sale = [event(at="2026-03-07T10:00:00", items=["A"])]

    def delete_partition():
        shutil.rmtree(tmp_path / "table" / f"window_date={DEFAULT_DATE}")

    faults = [
        stopped_at(sinks, "replace_partitions", after=True),
        stopped_at(files, "safety_copy"),
        stopped_at(sinks, "replace_partitions", delete_partition),
        stopped_at(files, "write_note"),
    ]
    for fault, expected_units in zip(faults, [1, 1, 2, 2]):
        with fault:
            deliver(totals.keep_window_units, sale, fold_every=1)
        assert (
            totals.trending_books(spark, f"{tmp_path}/table").first().units
            == expected_units
        )
    trending = totals.trending_books(spark, deliver(totals.keep_window_units))
    assert [row.units for row in trending.collect()] == [len(faults)] * 4


def test_batch_rewrites_only_affected_date_partitions(deliver):
    path = deliver(totals.keep_store_sales, [event(), event(at="2026-03-01T10:00:00")])
    files_before = list_data_files(path)
    deliver(totals.keep_store_sales, [event(items=["A"])], [event("browse")])
    assert {file.parts[0] for file in files_before - list_data_files(path)} == {
        f"business_date={DEFAULT_DATE}"
    }


@pytest.mark.parametrize("name", list(LIVE_TABLES)[3:])
def test_small_batch_into_large_table_has_bounded_write_amplification(deliver, name):
    def make_events(count):
        event_type = "price_update" if name == "current_prices" else "purchase"
        return [
            event(event_type, items=[str(n)], customer_id=str(n)) for n in range(count)
        ]

    start_stream, _ = LIVE_TABLES[name]
    files_before = set(
        Path(deliver(start_stream, make_events(5000))).rglob("*.parquet")
    )
    files_after = set(Path(deliver(start_stream, make_events(100))).rglob("*.parquet"))
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        <= 4 * 100
    )


def test_merge_handles_year_one_timestamps(spark, deliver):
    sale = [event(at="0001-01-01T10:00:00", items=["A"])]
    table = table_scan(
        spark, deliver(totals.keep_store_sales, sale, sale), totals.STORE_SALES_SCHEMA
    )
    assert_rows_equal(table, [("north", date(1, 1, 1), 2, 2, 20.0)])


def test_late_event_merges_two_visits_across_midnight(spark, deliver):
    timestamps = [
        "2026-03-06T23:40:00",
        "2026-03-07T00:40:00",
        "2026-03-07T01:10:00.000001",
    ]
    path = deliver(
        shoppers.keep_visits, [event("browse", timestamp) for timestamp in timestamps]
    )
    assert shoppers.customer_visits(spark, path).count() == 3
    deliver(shoppers.keep_visits, [event(at="2026-03-07T00:10:00")])
    first_ts, second_ts, third_ts = map(datetime.fromisoformat, timestamps)
    visits = shoppers.customer_visits(spark, path).drop("customer_id", "store_id")
    assert_rows_equal(
        visits, [(first_ts, second_ts, 3, 1, 10.0), (third_ts, third_ts, 1, 0, 0.0)]
    )


def test_late_price_update_does_not_overwrite_newer_price(spark, deliver):
    def make_price_batch(timestamp, price):
        return [event("price_update", timestamp, [item(price=price)])]

    deliver(totals.keep_current_prices, [event("browse")])
    deliver(totals.keep_current_prices, make_price_batch("2026-03-07T10:00:00", 12.0))
    path = deliver(
        totals.keep_current_prices, make_price_batch("2026-03-01T10:00:00", 8.0)
    )
    expected = [("north", "A", 12.0, datetime(2026, 3, 7, 10), 2)]
    assert_rows_equal(totals.current_prices(spark, path), expected)


@pytest.mark.parametrize("copies", [1, 40_000])
def test_deduplication_keeps_each_near_duplicate_once(spark, deliver, copies):
    def make_zero_price_event(zero):
        return event(items=[item(price=zero)], total_amount=zero)

    distinct_events = [*generate_near_duplicate_events(), make_zero_price_event(0.0)]
    expected = sorted(
        repr(tuple(row[name] for name in schemas.EVENT.names))
        for row in distinct_events
    )
    input_events = [
        *generate_near_duplicate_events(),
        make_zero_price_event(-0.0),
        event(None),
    ]
    for batch in (
        input_events * 3 + [make_zero_price_event(-0.0)] * copies,
        input_events,
    ):
        table = resends.first_copies(spark, deliver(resends.keep_first_copies, batch))
        assert sorted(map(repr, collect_sorted_rows(table))) == expected


def test_first_batch_without_valid_events_leaves_table_empty(spark, deliver):
    path = deliver(resends.keep_first_copies, [event(None)])
    assert resends.first_copies(spark, path).count() == 0
    deliver(resends.keep_first_copies, [event(), event()])
    assert resends.first_copies(spark, path).count() == 1
