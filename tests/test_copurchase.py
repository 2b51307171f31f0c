"""Tests for basket mining against brute force, with a low threshold to exercise large baskets."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelflake.operators import copurchase, pairs
from shelflake.operators.components import connected_components
from tests.compare import assert_rows_equal
from tests.rows import event, create_df

BULK_SIZE = 4


def generate_baskets() -> list[list[str]]:
    rng = random.Random(5)
    isbns = [f"b{n:02d}" for n in range(30)]
    baskets = [
        sorted(rng.sample(isbns, rng.choice([1, 2, 2, 3, 4, 7, 15]))) for _ in range(50)
    ]
    return [
        *baskets,
        *rng.choices(baskets, k=6),
        ["alone"],
        ["alone"],
        ["solo"],
        list("uvwxyz"),
    ]


BASKETS = generate_baskets()
SUPPORT_COUNTS = Counter(
    s for basket in BASKETS for size in (1, 2, 3) for s in combinations(basket, size)
)


def create_baskets_df(spark, baskets):
    return copurchase.purchase_baskets(
        create_df(spark, [event(items=basket) for basket in baskets])
    )


@pytest.fixture(scope="module")
def baskets(spark):
    return create_baskets_df(
        spark, [[*basket, None, basket[0]] for basket in BASKETS] + [[], None]
    )


def test_copurchased_pairs_match_brute_force(baskets):
    expected = []
    for (a, b), pair_count in (
        (s, n) for s, n in SUPPORT_COUNTS.items() if len(s) == 2 and n >= 2
    ):
        count_a = SUPPORT_COUNTS[a,]
        count_b = SUPPORT_COUNTS[b,]
        expected.append(
            (
                a,
                b,
                pair_count,
                count_a,
                count_b,
                pair_count * len(BASKETS) / count_a / count_b,
            )
        )
    assert_rows_equal(
        copurchase.find_copurchased_pairs(baskets, bulk_size=BULK_SIZE), expected
    )


def test_frequent_itemsets_match_brute_force(baskets):
    expected = []
    for itemset, count in SUPPORT_COUNTS.items():
        min_subset_count = min(
            SUPPORT_COUNTS[subset] for subset in combinations(itemset, len(itemset) - 1)
        )
        if count >= 3:
            padded = (*itemset, None, None)[:3]
            expected.append(
                (
                    *padded,
                    len(itemset),
                    count,
                    count / min_subset_count if min_subset_count else None,
                )
            )
    assert_rows_equal(
        copurchase.find_frequent_itemsets(baskets, bulk_size=BULK_SIZE), expected
    )


def test_pagerank_matches_brute_force(baskets):
    graph = {isbn: Counter() for basket in BASKETS for isbn in basket}
    for a, b in (pair for basket in BASKETS for pair in permutations(basket, 2)):
        graph[a][b] += 1
    scores = dict.fromkeys(graph, 1 / len(graph))

    def transition_probability(a, b):
        return graph[a][b] / graph[a].total() if graph[a] else 1 / len(graph)

    for _ in range(4):
        contributions = {
            b: sum(scores[a] * transition_probability(a, b) for a in graph)
            for b in graph
        }
        scores = {
            b: 0.15 / len(graph) + 0.85 * total for b, total in contributions.items()
        }
    actual = copurchase.compute_pagerank(baskets, iterations=4, bulk_size=BULK_SIZE)
    assert_rows_equal(
        actual, [(isbn, len(graph[isbn]), score) for isbn, score in scores.items()]
    )


def test_large_basket_is_not_exploded_into_all_pairs(spark):
    baskets_df = create_baskets_df(
        spark, [[str(n) for n in range(20_000)], ["1", "2"], ["2", "new"]]
    )
    candidates_df = pairs.generate_candidate_pairs(baskets_df, min_baskets=2).select(
        "a", "b"
    )
    assert_rows_equal(candidates_df, [("1", "2"), ("1", "2"), ("2", "new")])


def test_chain_and_star_graphs_each_form_one_component(spark, new_tables):
    chain = spark.range(300).select(col("id").alias("a"), (col("id") + 1).alias("b"))
    star = spark.range(1001, 1200).select(lit(1000).cast("long").alias("a"), "id")
    labels = connected_components(chain.union(star))
    actual = labels.groupBy("component").agg(F.min("node"), F.max("node"), F.count("*"))
    assert_rows_equal(actual.drop("component"), [(0, 300, 301), (1000, 1199, 200)])
    assert len(new_tables()) == 1


def test_duplicate_large_basket_below_min_support_is_not_exploded(spark):
    large_basket = [str(n) for n in range(1500)]
    baskets_df = create_baskets_df(
        spark, [large_basket, large_basket, *[[isbn] for isbn in large_basket]]
    )
    assert pairs.generate_candidate_pairs(baskets_df, min_baskets=3).isEmpty()
    assert pairs.generate_candidate_pairs(
        baskets_df, min_baskets=2, min_percent=70
    ).isEmpty()
