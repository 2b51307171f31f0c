"""Tests for main text extraction: per-host template detection and tolerant HTML parsing."""

import pyarrow as pa

from shelflake.llm.site_templates import extract_main_text
from tests.llm.corpus import generate_text, table, with_conflicting_columns

COLUMNS = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
SAMPLE_HTML = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style>
<script>var end = "</p>";</script></head><body class="menu-open"><header><h1>Site</h1></header>
<nav><a href="/">Home</a></nav><div class="cookieNotice">Cookies</div><div id="ad-wrapper"><main>
<article><header><h1>Fish &amp; chips</h1></header><!-- <p>draft</p> -->
<p title="a > b"><b>One\n  two</b>,&nbsp;thr<i>ee</i><br>four<p>1 < 2 &#233;&lt;p&gt;</p>
<div class="ad">Buy</div><form><label>Mail</label><input></form><ul><li>A<li><a href=x>B</a></ul>
<section id="comments"><article><p>First!</p></article></section></article></main></div>
<aside><article>Teaser</article></aside><footer>&copy; Site"""
CASES = [
    (SAMPLE_HTML, "Fish & chips\nOne two, three four\n1 < 2 é<p>\nA\nB"),
    (
        "<div><a href=a>Home</a> | <a href=b>About</a></div><P>Only this</P></b></div>",
        "Only this",
    ),
    (
        "<table><tr><td>a<td>b<tr><td>c</table><span hidden>no</span>tail<a href",
        "a\nb\nc\ntail",
    ),
    ("<div>" * 20_000 + "deep", "deep"),
    ("<p>word " * 20_000, "\n".join(["word"] * 20_000)),
    (f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#{'0' * 5000};", "\ufffd A \ufffd"),
    ("plain text", "plain text"),
    ("<script>never closed", ""),
    ("", ""),
    (None, ""),
]


def texts(spark, rows):
    pages = table(spark, [(n, *row) for n, row in enumerate(rows)], **COLUMNS)
    extracted_df = extract_main_text(
        with_conflicting_columns(pages).withColumn("text", pages.url)
    )
    return [row.text for row in extracted_df.orderBy("page_id").collect()]


def test_extracts_text_from_valid_and_malformed_html(spark):
    assert texts(spark, [(None, html) for html, _ in CASES]) == [
        text for _, text in CASES
    ]


def test_removes_boilerplate_per_host(spark):
    def make_non_semantic_page(n):
        return f"<div id=x{n}><p>Welcome in</p></div><p>{generate_text(n, 20)}</p><div>Call <b>us</b></div>"

    def make_article_page(n):
        optional_paragraph = "<p>As I say.</p>" * (n < 4)
        return f"<article><p>{generate_text(n, 20)} <b>so</b></p>{optional_paragraph}<p>Do subscribe</p></article>"

    cases = [
        (f"http://Big.example/{n}", make_non_semantic_page(n), generate_text(n, 20))
        for n in range(5)
    ]
    cases += [
        (
            "http://copies.example/",
            make_non_semantic_page(0),
            f"Welcome in\n{generate_text(0, 20)}\nCall us",
        )
    ] * 9
    cases += [
        (
            None,
            make_non_semantic_page(n),
            f"Welcome in\n{generate_text(n, 20)}\nCall us",
        )
        for n in range(5)
    ]
    cases += [
        (
            f"http://blog.example/{n}",
            make_article_page(n),
            f"{generate_text(n, 20)} so" + "\nAs I say." * (n < 4),
        )
        for n in range(10)
    ]
    assert texts(spark, [case[:2] for case in cases]) == [case[2] for case in cases]


def test_handles_empty_input(spark):
    assert texts(spark, []) == []
