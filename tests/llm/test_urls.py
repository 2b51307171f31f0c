"""Tests for URL rule edge cases and model predictions on held-out sites."""

from itertools import permutations

import pyarrow as pa

from shelflake.llm.urls import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    classify_urls,
    train_url_model,
)
from tests.llm.corpus import (
    get_executed_plan,
    has_no_python_udfs,
    table,
    with_conflicting_columns,
)

RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "a.example.org", "/en"),
    UrlRule(ALLOW, "net"),
    UrlRule(BLOCK, "net"),
]
CASES = [
    (
        "http://WWW.Example.ORG/en/12?q=/x#y",
        "www.example.org",
        "/en/12",
        "example.org/en/1",
        BLOCK,
    ),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
    ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", ALLOW),
    ("http://a.example.org/en/1", "a.example.org", "/en/1", "a.example.org/en", ALLOW),
    ("http://net/", "net", "/", "net/", BLOCK),
    ("http://example.org?to=http://b.net/", "example.org", "", None, ALLOW),
    ("x://É.org:80/a\nb#c", "É.org:80", "/a\nb", None, ALLOW),
    ("://a.com/" + "long/" * 20_000, "a.com", "/" + "long/" * 20_000, None, ALLOW),
    ("example.org/en/1", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def create_labelled_urls_df(spark, rows):
    return table(spark, rows, url=pa.string(), blocked=pa.bool_())


def test_parses_urls_and_applies_rules(spark):
    pages = with_conflicting_columns(table(spark, CASES, url=pa.string()))
    classified_df = classify_urls(pages, UrlModel(-1.0), RULES)
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == CASES
    )
    assert classify_urls(pages.limit(0), UrlModel(0)).collect() == []


def test_classifies_held_out_sites(spark):
    # The sites are synthetic.
    words = {
        True: "casino poker pills jackpot betting replica lottery".split(),
        False: "library museum garden science recipes history weather".split(),
    }
    rows = [
        (f"https://{a}-{b}.example.com/{n}", blocked)
        for blocked in words
        for n, (a, b) in enumerate(permutations(words[blocked], 2))
    ]
    noisy_rows = [(None, True), ("https://a.example.com/", None), rows[0]]
    model = train_url_model(
        create_labelled_urls_df(spark, rows[::2] + noisy_rows), max_examples=40
    )
    classified_df = classify_urls(
        create_labelled_urls_df(
            spark, [*rows[1::2], ("http://a.org/casino/poker", True)]
        ),
        model,
    )
    assert all((row.verdict == BLOCK) == row.blocked for row in classified_df.collect())
    assert has_no_python_udfs(classified_df) and "Exchange" not in get_executed_plan(
        classified_df
    )


def test_handles_empty_or_single_class_training_set(spark):
    assert train_url_model(create_labelled_urls_df(spark, [])).intercept < 0
    assert (
        train_url_model(
            create_labelled_urls_df(spark, [("http://a.example.com", True)])
        ).intercept
        > 0
    )
