"""Test the end-of-day report against a worked example."""

from datetime import date

import pytest

from shelflake import schemas
from shelflake.operators.events import silver_sales
from shelflake.operators.profiling import compute_basket_stats
from shelflake.operators.reports import distinct_stores
from shelflake.sources.tables import replace_partitions, table_scan
from tests.compare import assert_rows_equal
from tests.rows import book, event, create_df, item, make_snapshot

REPORT_DAY = date(2026, 3, 9)
EVENTS = [
    event(at="2026-03-01T09:00:00", items=["A"]),
    event(at="2026-03-02T10:00:00", items=[item("C", 2, 20.0)], store_id="east"),
    event(at="2026-03-09T08:00:00", items=[item("A", 2), item("B", 1, 5.0), "A"]),
    event(
        at="2026-03-09T12:00:00",
        items=[item("Z", 2, 8.0), item("C", 1, 20.0)],
        store_id="east",
    ),
    event(at="2026-03-09T13:00:00", items=[], store_id="west"),
    event("return", "2026-03-09T14:00:00", ["A"]),
]
SCORES = {
    "A": {"02-28": 10.0, "03-01": 50.0, "03-02": 56.0, "03-09": 55.0},
    "B": {"03-05": 30.0, "03-08": 26.0, "03-09": 28.0},
    "C": {"03-09": 99.0},
}


@pytest.fixture(scope="module")
def inputs(spark):
    books = [
        book("A", author="Ames"),
        book("B", author="Ames"),
        book("C", author="Cole"),
    ]
    history = [
        make_snapshot(isbn, f"2026-{day}", (score, 0.0, 0.0))
        for isbn, scores_by_day in SCORES.items()
        for day, score in scores_by_day.items()
    ]
    sales = silver_sales(create_df(spark, EVENTS))
    return (
        sales,
        create_df(spark, books, schemas.BOOKS),
        create_df(spark, history, schemas.HISTORY),
    )


def test_distinct_stores_includes_store_with_only_an_empty_purchase(inputs):
    assert_rows_equal(distinct_stores(inputs[0]), [("north",), ("east",), ("west",)])


@pytest.mark.parametrize(
    "units, expected",
    [
        ([1, 2, 3, 4], (4, 1, 2.5, (5 / 3) ** 0.5, 1, 2, 3, 3, 4)),
        ([-2], (1, 1, -2.0, None, -2, -2, -2, -2, -2)),
        ([], (0, 1, *[None] * 7)),
    ],
)
def test_basket_quartiles_use_nearest_index(spark, units, expected):
    baskets = [None, *[[item(quantity=count)] for count in units]]
    events = [event(at=f"{REPORT_DAY}T10:00:00", items=items) for items in baskets]
    assert_rows_equal(
        compute_basket_stats(create_df(spark, events), REPORT_DAY), [expected]
    )
