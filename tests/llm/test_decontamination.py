"""Tests that retrieval matches exhaustive BM25 and that leaks are distinguished from chance overlap."""

import numpy as np
import pyarrow as pa
import pytest

from shelflake.llm.arrays import mix64
from shelflake.llm.bm25 import Bm25Index
from shelflake.llm.decontamination import (
    LeakSearchConfig,
    contamination_report,
    drop_contaminated,
    split_question_answer,
)
from tests.llm.corpus import documents, replace_random_words, generate_text, table

SHORT = generate_text(901, 14)
LONG = generate_text(902, 400)
QUESTION = generate_text(903, 30)
ANSWER = generate_text(904, 8)


def items(spark, rows):
    return split_question_answer(
        table(spark, rows, item_id=pa.int64(), text=pa.string())
    )


@pytest.fixture
def benchmark(spark):
    rows = [
        (1, SHORT),
        (1, SHORT),
        (9, SHORT),
        (2, LONG),
        (3, f"{QUESTION}?\nAnswer: {ANSWER}"),
    ]
    return items(
        spark, [*rows, (4, None), (5, ""), (6, "ba de"), (None, generate_text(905, 20))]
    )


@pytest.mark.parametrize("threshold", [0.1, 0.35, 0.7])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(1)
    entry_ids = np.repeat(np.arange(300), rng.integers(3, 25, 300))
    terms = rng.zipf(1.3, len(entry_ids)) % 500
    query_matrix = rng.random((80, 500)) < 3 / np.arange(1, 501) ** 0.6
    term_freqs = np.zeros((300, 500))
    np.add.at(term_freqs, (entry_ids, terms), 1)
    doc_lengths = term_freqs.sum(axis=1, keepdims=True)
    doc_freqs = (term_freqs > 0).sum(axis=0)
    impacts = np.log1p((300 - doc_freqs + 0.5) / (doc_freqs + 0.5)) * term_freqs * 2.2
    impacts /= term_freqs + 1.2 * (0.25 + 0.75 * doc_lengths / doc_lengths.mean())
    scores = query_matrix @ impacts.T / impacts.sum(axis=1)

    index = Bm25Index(entry_ids, mix64(terms.astype(np.uint64)), block_size=4)
    query_ids, query_terms = np.nonzero(query_matrix)
    known, term_ids = index.known_terms(mix64(query_terms.astype(np.uint64)))
    hits = sorted(index.search(query_ids[known], term_ids, threshold))
    assert (
        hits
        and [list(hit[:2]) for hit in hits] == np.argwhere(scores >= threshold).tolist()
    )
    assert [hit[2] for hit in hits] == pytest.approx(scores[scores >= threshold])


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(index_bytes=1500)]
)
def test_detects_contamination_at_any_position(spark, benchmark, search):
    leaks = {
        n: (f"{generate_text(n, n)} {SHORT} {generate_text(n + 500, 40)}", 1)
        for n in range(140)
    }
    leaks |= {
        200: (f"{generate_text(200, 60_000)} {SHORT.upper().replace(' ', ',  ')}", 1),
        201: (f"{generate_text(201, 50)} {replace_random_words(LONG, 0, 30)}", 2),
        202: (f"{QUESTION} {generate_text(202, 9)} {ANSWER}", 3),
        203: (QUESTION, 3),
        204: (generate_text(905, 20), None),
        None: (SHORT, 1),
    }
    words = SHORT.split(" ")
    clean_texts = [
        None,
        "",
        "ba de",
        " ".join(words[::-1]),
        LONG[:300],
        generate_text(300, 5000),
    ]
    clean_texts += [" ".join(words[:6]), " ".join(words[6:12])]
    rows = [(doc_id, text) for doc_id, (text, _) in leaks.items()] + list(
        enumerate(clean_texts, 300)
    )
    report = contamination_report(
        documents(spark, [*rows, rows[0]]), benchmark, search
    ).collect()
    assert len(report) == len(rows) + 1
    flagged = {row.doc_id: row for row in report if row.contaminated}
    assert {doc_id: row.item_id for doc_id, row in flagged.items()} == {
        doc_id: item_id for doc_id, (_, item_id) in leaks.items()
    }
    assert flagged[0][2:] == (2, 1, pytest.approx(1), 1, 1, None)
    assert (flagged[202].answer_overlap, flagged[203].answer_overlap) == (1, 0)


def test_require_answer_keeps_question_only_documents(spark, benchmark):
    docs_df = documents(
        spark, [(1, QUESTION), (1, f"{QUESTION} {ANSWER}"), (2, SHORT), (3, None)]
    )
    clean_df = drop_contaminated(
        docs_df, benchmark, LeakSearchConfig(require_answer=True)
    )
    assert clean_df.columns == docs_df.columns
    assert {row[:2] for row in clean_df.collect()} == {(1, QUESTION), (3, None)}


def test_handles_empty_inputs(spark, benchmark):
    assert contamination_report(documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(documents(spark, [(1, SHORT)]), items(spark, [])).count() == 1
    )
