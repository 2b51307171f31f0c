"""Sketches and random samples stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt

import pytest
from pyspark.sql.functions import array, col, lit, struct, when

from shelflake import schemas
from shelflake.operators.sampling import weighted_sample
from shelflake.operators.sketches import estimate_frequent_books
from shelflake.queries import estimates
from shelflake.queries.catalog import weighted_book_sample
from shelflake.queries.inputs import DATE_SPINE_SUBQUERY, LINES_CTE
from tests.compare import (
    NO_COALESCE_SETTINGS,
    assert_rows_equal,
    collect_sorted_rows,
    session_settings,
    sql_over,
)
from tests.rows import book, create_df


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    sql = """
        SELECT store_id, list(total_amount ORDER BY total_amount) FROM raw_events
        WHERE event_type = 'purchase' AND total_amount IS NOT NULL GROUP BY ALL"""
    amounts_by_store = dict(sql_over(data_dir).sql(sql).fetchall())
    actual = collect_sorted_rows(estimates.approx_basket_quantiles(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (store, len(amounts)) for store, amounts in amounts_by_store.items()
    }
    for store, n, *values in actual:
        for quantile, value in zip((0.25, 0.5, 0.75, 0.99), values, strict=True):
            min_rank = bisect_left(amounts_by_store[store], value) + 1
            max_rank = bisect_right(amounts_by_store[store], value)
            assert min_rank <= max_rank
            assert min_rank - 1 - 0.005 * n <= quantile * n <= max_rank + 1 + 0.005 * n


def test_heavy_hitters_include_frequent_books_and_exclude_rare_books(spark, data_dir):
    sql = f"""
        WITH {LINES_CTE}
        SELECT event_type, isbn, count(*), sum(count(*)) OVER (PARTITION BY event_type) FROM lines
        WHERE event_type IS NOT NULL AND isbn IS NOT NULL GROUP BY event_type, isbn"""
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_heavy_books(spark, data_dir))
    }
    for event_type, isbn, line_count, n in sql_over(data_dir).sql(sql).fetchall():
        if (event_type, isbn) in actual:
            estimate, total_lines = actual.pop((event_type, isbn))
            assert (
                line_count >= 0.001 * n
                and abs(estimate - line_count) <= 0.001 * n
                and total_lines == n
            )
        else:
            assert line_count < 0.002 * n
    assert not actual


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    isbn = (
        when(bucket < 20, "heavy")
        .when(bucket < 29, "light")
        .otherwise(col("id").cast("string"))
    )
    events = spark.range(1_000_000).select(
        lit("browse").alias("event_type"),
        array(struct(isbn.alias("isbn"))).alias("items"),
    )
    [actual] = estimate_frequent_books(events).collect()
    assert actual.isbn == "heavy" and abs(actual.line_estimate - 2000) <= 1000


def test_approx_distinct_customers_are_within_relative_error(spark, data_dir):
    sql = f"""
        SELECT store_id, day, count(DISTINCT customer_id)
        FROM raw_events JOIN ({DATE_SPINE_SUBQUERY}) ON business_date BETWEEN day - 7 AND day
        WHERE store_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL"""
    actual = collect_sorted_rows(estimates.approx_trailing_customers(spark, data_dir))
    for estimate, exact in zip(
        actual, collect_sorted_rows(sql_over(data_dir).sql(sql)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert abs(estimate[2] - exact[2]) <= 0.03 * exact[2]


def test_samples_one_matching_book_per_request_for_stocked_genres(spark, data_dir):
    sampled = weighted_book_sample(spark, data_dir)
    run_sql = sql_over(data_dir).sql
    expected_sql = "SELECT request_id, genre FROM pick_requests WHERE genre IN (SELECT genre FROM books)"
    assert_rows_equal(sampled.drop("isbn"), run_sql(expected_sql))
    stocked_books = collect_sorted_rows(run_sql("SELECT genre, isbn FROM books"))
    assert set(collect_sorted_rows(sampled.drop("request_id"))) <= set(stocked_books)


def test_sampling_follows_weights_and_is_deterministic_per_seed(spark):
    scores = {
        "big": (150.0, 40.0, 10.0),
        "low": (0.2, -5.0, 0.0),
        "unknown": (30.0, None, 0.0),
    }
    scores |= {f"n{n}": (float(n), 0.5, 0.0) for n in range(1, 20)}
    weights = {isbn: 1 if None in s else max(sum(s), 1) for isbn, s in scores.items()}
    books = create_df(
        spark, [book(isbn, s) for isbn, s in scores.items()], schemas.BOOKS
    )
    requests = spark.range(100_000).select(
        (col("id") * 7).alias("request_id"), lit("Fiction").alias("genre")
    )
    sampled = collect_sorted_rows(weighted_sample(requests, books))
    counts = Counter(isbn for _, _, isbn in sampled)
    for isbn, weight in weights.items():
        expected = len(sampled) * weight / sum(weights.values())
        assert abs(counts[isbn] - expected) <= 4 * sqrt(expected)
    with session_settings(spark, NO_COALESCE_SETTINGS):
        assert (
            collect_sorted_rows(
                weighted_sample(requests.repartition(5), books.repartition(3))
            )
            == sampled
        )
    assert collect_sorted_rows(weighted_sample(requests, books, seed=1)) != sampled
