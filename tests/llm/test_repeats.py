"""Tests for repeated substring removal against a brute-force sliding-window count."""

import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelflake.llm.anchors import find_anchor_runs
from shelflake.llm.burrows_wheeler import compute_lcp_array, sort_rotations
from shelflake.llm.repeats import remove_repeated_substrings
from tests.llm.corpus import documents, replace_random_words, generate_text

PERIODIC_TEXT_STRATEGY = st.lists(
    st.tuples(st.text("ab\0", max_size=5), st.integers(1, 12)), max_size=5
).map(lambda parts: "".join(unit * repeats for unit, repeats in parts).encode())


def remove_repeats_brute_force(rows, length):
    bodies = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        b[i : i + length] for _, b in bodies for i in range(len(b) - length + 1)
    )
    for doc_id, body in bodies:
        removal_mask = bytearray(len(body))
        for i in range(len(body) - length + 1):
            if window_counts[body[i : i + length]] > 1:
                removal_mask[i : i + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        yield doc_id, len(body), spans, bytes(
            byte for byte, removed in zip(body, removal_mask) if not removed
        )


def assert_matches_brute_force(spark, rows, length, **options):
    actual = remove_repeated_substrings(
        documents(spark, rows), length, **options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in actual
    ]
    assert Counter(actual) == Counter(remove_repeats_brute_force(rows, length))


@settings(max_examples=300)
@given(PERIODIC_TEXT_STRATEGY.filter(len), st.integers(2, 40))
def test_lcp_array_from_bwt_matches_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    rotations = [(text * (limit + 1))[i : i + limit] for i in range(len(text))]
    order = sort_rotations(data, limit)
    assert order.tolist() == sorted(range(len(text)), key=rotations.__getitem__)
    expected = [
        len(commonprefix([rotations[a], rotations[b]]))
        for a, b in zip(order, order[1:])
    ]
    assert compute_lcp_array(data[order - 1], limit).tolist() == [0, *expected]


@settings(max_examples=300)
@given(st.lists(PERIODIC_TEXT_STRATEGY, min_size=1, max_size=4), st.integers(8, 20))
def test_identical_windows_have_same_anchor(texts, anchor_length):
    anchors, covered = {}, []
    for text_index, first, last, key, may_repeat in zip(
        *find_anchor_runs(pa.array(texts), 20, anchor_length)
    ):
        windows = [texts[text_index][i : i + 20] for i in range(first, last + 1)]
        assert all(anchors.setdefault(window, key) == key for window in windows)
        assert may_repeat or len(set(windows)) == len(windows)
        covered += [(text_index, i) for i in range(first, last + 1)]
    assert covered == [
        (n, i) for n, text in enumerate(texts) for i in range(len(text) - 19)
    ]


def test_removal_matches_brute_force(spark):
    passage = "".join(f"{n:04}" for n in range(200))
    long_text = generate_text(50, 30_000)
    texts = [
        replace_random_words(generate_text(n // 3, 300), n, n % 3 * 4)
        for n in range(30)
    ]
    texts += [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{passage[300:499]}>",
        passage[300:499],
    ]
    texts += [passage[500:620], passage[620:740], f"({passage[500:740]})"]
    texts += [
        "a" * 200,
        "b" * 201,
        "c" * 50_000,
        "xyz" * 67,
        "xy" * 101,
        "語" * 70,
        None,
        "",
    ]
    texts += [
        f"é{generate_text(51, 60)}é",
        f"©{generate_text(51, 60)}è",
        long_text,
        replace_random_words(long_text, 1, 300),
    ]
    texts += [
        f"{generate_text(52, 80)} {generate_text(53, 80)} {generate_text(52, 80)}"
    ]
    null_or_duplicate_id_rows = [
        (None, generate_text(54, 90)),
        (None, generate_text(55, 90)),
        *[(99, generate_text(56, 90))] * 2,
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *null_or_duplicate_id_rows], 200
    )


def test_splitting_skewed_keys_matches_brute_force(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 6)} {generate_text(0, 5 + n % 4)} {generate_text(n % 90, 6)}",
        )
        for n in range(300)
    ]
    assert_matches_brute_force(
        spark, rows + [(300 + n, "-" * (40 + n)) for n in range(60)], 48, key_bytes=1500
    )


def test_handles_empty_input_and_rejects_length_below_minimum(spark):
    assert_matches_brute_force(spark, [], 200)
    with pytest.raises(ValueError):
        remove_repeated_substrings(documents(spark, []), 7)
