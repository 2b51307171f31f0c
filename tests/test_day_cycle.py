"""Tests for opening, closing and replaying business days."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from shelflake import schemas
from shelflake.operators.events import silver_sales
from shelflake.plans import day_cycle
from shelflake.sources.catalog_store import CatalogStore
from shelflake.sources.tables import table_scan
from shelflake.streaming.medallion import start_sales
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.faults import stopped_at
from tests.rows import (
    DEFAULT_DATE,
    book,
    event,
    create_df,
    item,
    append_parquet_file,
    make_snapshot,
)

BOOKS = [
    book("A", (39.0, 10.0, 0.0)),
    book("B", (20.0, -1.0, 5.0)),
    book("C", (None, None, None)),
    book("D", (5.0, 0.0, 2.0)),
]
EVENTS = [
    event(items=[item("A", 2), item("B", None), "A", "C", "unknown"]),
    event("return", items=["D"]),
    event(at="2026-03-09T09:00:00", items=[item("A", -1), "D"]),
]
EXPECTED_SCORES_AFTER_ONE_DAY = [
    ("A", 38.805, 9.409, 0.6),
    ("B", 19.9, 0.0, 4.0),
    ("C", None, None, None),
    ("D", 4.975, 0.0, 2.0),
]


def create_seeded_store(spark, root) -> CatalogStore:
    store = CatalogStore(spark, str(root))
    history = create_df(
        spark, [make_snapshot("A"), make_snapshot("A")], schemas.HISTORY
    )
    store.seed(create_df(spark, BOOKS, schemas.BOOKS), history, date(2026, 3, 6))
    return store


def select_scores(df):
    return df.select("isbn", *schemas.SCORE_COLUMNS)


def test_close_day_without_sales_only_decays_scores_and_is_idempotent(spark, tmp_path):
    store = create_seeded_store(spark, tmp_path)
    sales = table_scan(spark, f"{tmp_path}/absent", schemas.SILVER, missing_ok=True)
    for day in (DEFAULT_DATE, DEFAULT_DATE, date(2026, 3, 6)):
        day_cycle.close_day(store, sales, day)
    decayed_scores = [
        ("A", 38.805, 9.7, 0.0),
        ("B", 19.9, -0.97, 5.0),
        *EXPECTED_SCORES_AFTER_ONE_DAY[2:],
    ]
    assert_rows_equal(select_scores(store.books()), decayed_scores)
    assert {row.last_updated for row in store.books().collect()} == {DEFAULT_DATE}
    assert store.history().count() == 6


def test_partially_written_state_is_ignored(spark, tmp_path):
    store = create_seeded_store(spark, tmp_path)
    append_parquet_file(
        tmp_path / "books" / f"000002-close-{DEFAULT_DATE}", BOOKS[:1], schemas.BOOKS
    )
    assert store.books().count() == 4
    with pytest.raises(ValueError, match="before it is closed"):
        store.finish(DEFAULT_DATE)


def test_replay_matches_daily_jobs_exactly(spark, tmp_path):
    sales = silver_sales(create_df(spark, EVENTS))
    end_date = date(2026, 3, 10)
    daily_store, replayed_store, resumed_store = (
        create_seeded_store(spark, tmp_path / name) for name in "abc"
    )
    for day in (DEFAULT_DATE + timedelta(days=n) for n in range(4)):
        day_cycle.open_day(daily_store, day)
        day_cycle.close_day(daily_store, sales, day)
    day_cycle.replay_days(replayed_store, sales, DEFAULT_DATE, end_date)
    day_cycle.replay_days(resumed_store, sales, DEFAULT_DATE, DEFAULT_DATE)
    with stopped_at(CatalogStore, "commit"):
        day_cycle.replay_days(resumed_store, sales, DEFAULT_DATE, end_date)
    day_cycle.replay_days(resumed_store, sales, DEFAULT_DATE, end_date, days_per_pass=2)
    for store in (replayed_store, resumed_store):
        assert collect_sorted_rows(store.history()) == collect_sorted_rows(
            daily_store.history()
        )
        assert collect_sorted_rows(store.books()) == collect_sorted_rows(
            daily_store.books()
        )
        assert store.next_day() == date(2026, 3, 11)


def test_replay_rejects_already_open_day(spark, tmp_path):
    store = create_seeded_store(spark, tmp_path)
    day_cycle.open_day(store, DEFAULT_DATE)
    with pytest.raises(ValueError, match="already open"):
        day_cycle.replay_days(
            store, silver_sales(create_df(spark, EVENTS)), DEFAULT_DATE, DEFAULT_DATE
        )


def test_jobs_reject_skipped_days(spark, tmp_path):
    store = create_seeded_store(spark, tmp_path)
    sales = silver_sales(create_df(spark, EVENTS))
    paths_before = set(tmp_path.rglob("*"))
    later_date = DEFAULT_DATE + timedelta(days=2)
    jobs = [
        lambda: day_cycle.open_day(store, later_date),
        lambda: day_cycle.close_day(store, sales, later_date),
        lambda: day_cycle.replay_days(store, sales, later_date, later_date),
    ]
    for job in jobs:
        with pytest.raises(ValueError, match=f"next day to close is {DEFAULT_DATE}"):
            job()
    assert set(tmp_path.rglob("*")) == paths_before
