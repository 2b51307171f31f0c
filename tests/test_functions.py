"""Test column functions against worked examples and Python's string methods."""

import csv
import io
from datetime import date, datetime

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from shelflake.functions import baskets, dates, listings, scores, text
from tests.rows import event, create_df, item


def assert_column_function_results(spark, function, cases: dict, input_type=None):
    inputs = spark.createDataFrame(
        pa.table({"x": pa.array(list(cases), input_type or pa.string())})
    )
    assert dict(inputs.select("x", function(col("x"))).collect()) == cases


def test_uppercase_titles_are_converted_to_title_case(spark):
    cases = {"SALT-MARSH": "Salt-Marsh", "DON'T GO": "Don'T Go", "2ND ÉTÉ": "2Nd Été"}
    unchanged = ["U.S.A.", "1984", "Already Fine", "iPOD", "", None]
    assert_column_function_results(
        spark, text.normalize_title, cases | {title: title for title in unchanged}
    )


@given(
    st.lists(st.text("ABÉİСАДΟΣ灯📚 '-.2b", max_size=12), min_size=200, max_size=200)
)
def test_normalize_title_matches_python_title_case(spark, titles):
    assert_column_function_results(
        spark,
        text.normalize_title,
        {t: t.title() if t.isupper() else t for t in titles},
    )


def test_unicode_whitespace_is_trimmed_and_collapsed(spark):
    assert_column_function_results(
        spark,
        text.strip_space,
        {"\t\u00a0a \n b\u2003\n": "a \n b", " \n": "", None: None},
    )
    assert_column_function_results(
        spark, text.fold_text, {" ÉTÉ\u00a0\t à,  B\n": "été à, b", "\u2003": ""}
    )


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    invalid = ["", "n/a", "NaN", "Infinity", "3d", "0x10", "1e999", " 1", "1\n", "1,5"]
    valid = {"12.50": 12.5, "-.5": -0.5, "4.25e-05": 4.25e-05, "7.": 7.0}
    assert_column_function_results(
        spark, text.parse_number, valid | dict.fromkeys(invalid)
    )


def test_timestamps_are_parsed_without_time_zone(spark):
    valid = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-31T23:59:59.9999999": datetime(2026, 3, 31, 23, 59, 59, 999999),
    }
    invalid = [
        "2026-02-30T10:15:00",
        "2026-03-07T24:00:00",
        "2026",
        "07/03/2026 10:15",
        "",
        None,
    ]
    assert_column_function_results(
        spark, dates.parse_time, valid | dict.fromkeys(invalid)
    )


def test_weeks_start_on_monday(spark):
    monday = date(2026, 3, 2)
    assert_column_function_results(
        spark, dates.week_start, {monday: monday, date(2026, 3, 8): monday}, pa.date32()
    )


def test_map_genre_uses_first_matching_keyword(spark):
    cases = {
        "New-Science-Fiction": "Sci-Fi",
        "pocket-nonfiction": "Non-Fiction",
        "essay-non-fiction": "Fiction",
        "small-business": "Non-Fiction",
        "childrens-fiction": "Fiction",
        "picture-stories": "Children",
        "staff-choice": "Fiction",
    }
    assert_column_function_results(spark, listings.map_genre, cases)


def test_list_popularity_scores(spark):
    assert_column_function_results(
        spark, scores.base_popularity, {None: 40, 1: 39, 35: 5, 50: 5}, pa.int32()
    )
    assert_column_function_results(
        spark,
        scores.real_world_popularity,
        {None: 0, 10: 2.5, 400: 100, 500: 100},
        pa.int32(),
    )


def test_imputed_prices_are_uniform_over_price_range(spark):
    price = listings.fill_price(lit(0.0), lit("Children"), col("id").cast("string"))
    prices = [row[0] for row in spark.range(20_000).select(price).collect()]
    assert set(prices) == {cents / 100 for cents in range(699, 1300)}
    assert abs(sum(prices) / len(prices) - 9.99) < 0.05


def test_basket_aggregates(spark):
    max_int = 2**31 - 1
    cases = [
        (
            [item("A", 2, 6.99), item("A", -3), item("B", None), None],
            (13.98, -1, ["A", "B"], 4),
        ),
        (
            [item("A", max_int, None), item(None, max_int, None)],
            (0.0, 2 * max_int, ["A"], 2),
        ),
        ([], (0.0, 0, [], 1)),
        (None, (None, None, None, 1)),
    ]
    aggregates = [
        baskets.basket_total,
        baskets.basket_units,
        baskets.basket_isbns,
        baskets.basket_lines,
    ]
    events = create_df(spark, [event(items=items) for items, _ in cases])
    actual = events.select(
        *[function(col("items")) for function in aggregates]
    ).collect()
    assert actual == [expected for _, expected in cases]
