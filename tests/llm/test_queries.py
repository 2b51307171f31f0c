"""Tests for the built-in queries on the sample tables against reference implementations."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelflake.llm import queries
from tests.llm.test_near_duplicates import cluster_brute_force
from tests.llm.test_packing import encode_text
from tests.llm.test_repeats import remove_repeats_brute_force


def rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="module")
def docs(sample_dir):
    return rows(sample_dir, "documents", "doc_id", "text")


def test_packed_pieces(spark, sample_dir, docs):
    ids_by_doc = {
        doc_id: np.array([*encode_text(text), 1], "<u4") for doc_id, text in docs
    }
    pieces = queries.pack_documents(spark, sample_dir).collect()
    token_counts = Counter()
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(token_ids.tobytes())
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert token_counts.total() > 0.995 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_near_duplicate_documents(spark, sample_dir, docs):
    actual = queries.find_near_duplicate_documents(spark, sample_dir).collect()
    assert {row.doc_id: row.cluster_id for row in actual} == cluster_brute_force(docs)


def test_benchmark_contamination(spark, sample_dir, docs):
    items = [text.casefold() for (text,) in rows(sample_dir, "benchmark", "text")]
    casefolded = {doc_id: text.casefold() for doc_id, text in docs}
    expected_ids = {
        doc_id
        for doc_id, text in casefolded.items()
        if any(item in text for item in items)
    }
    actual = (
        queries.detect_benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    )
    assert expected_ids and {row.doc_id for row in actual} == expected_ids


def test_repeated_substrings(spark, sample_dir, docs):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in remove_repeats_brute_force(docs, 200)
    ]
    assert sorted(
        queries.find_repeated_substrings(spark, sample_dir).collect()
    ) == sorted(expected)


def test_document_licences(spark, sample_dir, docs):
    expected_ids = {
        doc_id for doc_id, text in docs if re.search("(?i)licens|rights reserved", text)
    }
    actual = (
        queries.detect_document_licences(spark, sample_dir)
        .filter("category != 'none'")
        .collect()
    )
    assert expected_ids and {row.doc_id for row in actual} == expected_ids


def test_page_texts(spark, sample_dir):
    def extract_article_text(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (html.unescape(re.sub("<br?>", "", part)).split() for part in parts)
        return "\n".join(" ".join(words) for words in blocks if words)

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in rows(sample_dir, "pages", "page_id", "html")
    }
    actual = queries.extract_page_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)
