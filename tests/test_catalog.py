"""Tests for catalog loading and for CSV and database import/export."""

import csv
import io
import random
from pathlib import Path

import pytest
from hypothesis import strategies as st

from shelflake import schemas
from shelflake.operators.catalog import explode_list_entries, parse_fetches
from tests.compare import assert_rows_equal
from tests.rows import book, make_fetch, create_df


def entry(isbn, **fields):
    defaults = {
        "title": " SALT-MARSH\n",
        "price": "12.50",
        "rank": 4,
        "weeks_on_list": 10,
    }
    return {"primary_isbn13": isbn, **defaults, **fields}


def test_malformed_entries_do_not_affect_valid_entries(spark):
    raw_entries = ["stray", entry("A", rank="n/a"), 7, [entry("nested")], entry("B")]
    entries = explode_list_entries(
        parse_fetches(
            create_df(spark, [make_fetch(1, "x", raw_entries)], schemas.LIST_FETCH)
        )
    )
    assert_rows_equal(
        entries.select("entry_no", "isbn", "rank"), [(2, "A", None), (5, "B", 4)]
    )


TEXT_STRATEGY = st.none() | st.text('a ,"\\\n\r\t#é📚', min_size=1, max_size=6)
BOOK_STRATEGY = st.builds(
    book,
    isbn=TEXT_STRATEGY,
    title=TEXT_STRATEGY,
    author=TEXT_STRATEGY,
    price=st.none() | st.floats(allow_nan=False, allow_infinity=False),
    is_classic=st.none() | st.booleans(),
)
