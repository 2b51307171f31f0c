"""Check that every query with reference SQL returns the same rows as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelflake.operators.ordered import CROWDED_ROWS_SETTING
from shelflake.queries import discover_queries
from tests.compare import (
    NO_COALESCE_SETTINGS,
    assert_rows_equal,
    session_settings,
    sql_over,
)

QUERIES = discover_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
ORDERED_BY_KEY = [
    "popularity_deltas",
    "price_intervals",
    "returns_matched_to_sales",
    "sales_at_posted_price",
    "stream_cart_outcomes",
]


def compare(spark, data_dir, name):
    assert_rows_equal(
        QUERIES[name](spark, data_dir),
        sql_over(data_dir).cursor().sql(REFERENCE_SQL[name]),
    )


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark stages."""
    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for test in selected_tests:
        folder = test.callspec.params["folder"]
        name = test.callspec.params["name"]
        data_dir = request.getfixturevalue(folder)
        futures[folder, name] = pool.submit(compare, spark.newSession(), data_dir, name)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_query_matches_reference_sql(comparisons, folder, name):
    comparisons[folder, name].result()


@pytest.mark.parametrize("name", ORDERED_BY_KEY)
def test_query_matches_reference_sql_when_skewed_keys_are_split(
    spark, awkward_dir, name
):
    with session_settings(spark, {CROWDED_ROWS_SETTING: "15", **NO_COALESCE_SETTINGS}):
        compare(spark, awkward_dir, name)
