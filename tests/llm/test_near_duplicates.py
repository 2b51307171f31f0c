"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelflake.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
    weighted_minhash_samples,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    get_component_min_ids,
)


def cluster_brute_force(rows, idf_floor=0.5):
    def count_shingles(text):
        words = re.findall(r"[^\W_]+", text.casefold())
        return Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    texts = [(doc_id, text) for doc_id, text in rows if text is not None]
    bags = {text: count_shingles(text) for _, text in texts}
    doc_freq = Counter(shingle for bag in bags.values() for shingle in bag)
    idf = {
        shingle: 1 + math.log((1 + len(texts)) / (1 + n))
        for shingle, n in doc_freq.items()
    }
    max_idf = 1 + math.log((1 + len(texts)) / 2)
    idf = {
        shingle: idf_floor * max_idf + (1 - idf_floor) * raw_idf
        for shingle, raw_idf in idf.items()
    }
    weight = {
        text: sum(n * idf[s] for s, n in bag.items()) for text, bag in bags.items()
    }

    def is_similar(a, b):
        overlap = sum(
            min(bags[a][s], bags[b][s]) * idf[s]
            for s in bags[a].keys() & bags[b].keys()
        )
        return (
            a == b or overlap > 0 and overlap >= 0.8 * (weight[a] + weight[b] - overlap)
        )

    edges = [(i, j) for (i, a), (j, b) in combinations(texts, 2) if is_similar(a, b)]
    return get_component_min_ids([doc_id for doc_id, _ in rows], edges)


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(0)
    shingles = rng.integers(0, 2**63, 600).astype(np.uint64)
    a = rng.uniform(1, 30, 600)
    b = a * rng.choice([0.3, 1, 1, 2], 600)
    collisions = (
        weighted_minhash_samples(shingles, a, 4000)
        == weighted_minhash_samples(shingles, b, 4000)
    ).all(axis=0)
    assert collisions.mean() == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.025
    )


@pytest.mark.parametrize("idf_floor", [0, 0.5])
@pytest.mark.parametrize("block_bytes", [4 << 20, 20_000])
def test_clusters_match_brute_force(spark, block_bytes, idf_floor):
    texts = [
        replace_random_words(generate_text(n // 4, 200), n, n % 4 * (n // 4 % 3 + 1))
        for n in range(80)
    ]
    texts += [
        replace_random_words(generate_text(100, 300), n, n % 5) for n in range(60)
    ]
    chain = [generate_text(101, 200)]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], step, 2))
    long_text = generate_text(102, 30_000)
    texts += [
        *chain,
        long_text,
        replace_random_words(long_text, 0, 50),
        "again " * 400,
        "again " * 380,
        "again " * 100,
    ]
    texts += [
        None,
        None,
        "",
        "",
        "?!",
        "!?",
        "Two words",
        "two, WORDS!",
        "two other words",
    ]
    rows = list(enumerate(texts))[::-1]
    docs = documents(spark, rows)
    actual = cluster_near_duplicates(
        docs, idf_floor=idf_floor, block_bytes=block_bytes
    ).collect()
    expected = cluster_brute_force(rows, idf_floor)
    assert {row.doc_id: row.cluster_id for row in actual} == expected
    assert {row.doc_id for row in actual if row.kept} == set(expected.values())
    assert 40 < len(set(expected.values())) < 120


def test_near_duplicates_covering_a_third_of_corpus_form_one_cluster(spark):
    original = generate_text(0, 200)
    near_duplicates = [
        original,
        *[replace_random_words(original, n, 2) for n in range(299)],
    ]
    rows = list(
        enumerate([*near_duplicates, *[generate_text(n, 50) for n in range(1, 601)]])
    )
    actual = cluster_near_duplicates(documents(spark, rows)).collect()
    assert {row.doc_id for row in actual if row.kept} == {0, *range(300, 900)}


def test_deduplication_keeps_one_row_per_cluster(spark, new_tables):
    a = generate_text(1, 200)
    b = generate_text(2, 200)
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, replace_random_words(a, 0, 1)),
        (None, b),
        (8, None),
        (9, None),
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [rows[0], *rows[4:]]
    )
    written_columns = sorted(pq.read_table(path).column_names for path in new_tables())
    assert written_columns == [["doc_id", "node"], ["node", "component"]]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
