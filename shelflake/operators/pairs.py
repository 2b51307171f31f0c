"""Exact item co-occurrence counts that avoid enumerating every pair in large baskets.

A basket table has a ``basket_id``, a sorted array of distinct ``items``, and the number of
``copies`` of that basket. Baskets of up to ``size_threshold`` items are exploded without a shuffle,
which yields a bounded number of rows per item. Baskets above the threshold are considered large.
Each item's largest such baskets are not exploded for that item, and are only probed for candidate
pairs generated elsewhere. This is the prefix filter of set-similarity joins (Chaudhuri, Ganti and
Kaushik, ICDE 2006).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from shelflake.operators.joins import lookup_join
from shelflake.operators.ordered import PrecedingSum, add_running_aggregates
from shelflake.operators.ranking import get_first_per_group
from shelflake.session import materialize

LARGE_BASKET_SIZE = 128


def deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Deduplicate baskets by ``items``, summing their ``copies``, and assign a ``basket_id``."""
    deduplicated = baskets.groupBy("items").agg(F.sum("copies").alias("copies"))
    return materialize(
        deduplicated.withColumn("basket_id", monotonically_increasing_id())
    )


def split_large_baskets(
    baskets: DataFrame, size_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split baskets into ``(small, large)``, where ``large`` is ``None`` if there are none."""
    is_large = size("items") > size_threshold
    large_baskets = baskets.filter(is_large)
    return (
        (baskets, None)
        if large_baskets.isEmpty()
        else (baskets.filter(~is_large), large_baskets)
    )


def members(baskets: DataFrame) -> DataFrame:
    """Explode to one row per basket and ``item``, with the basket's ``size`` and ``copies``."""
    return baskets.select(
        "basket_id",
        "copies",
        size("items").alias("size"),
        explode("items").alias("item"),
    )


def partners(small_baskets: DataFrame) -> DataFrame:
    """Count co-occurrences of each ``item`` and ``partner`` in small baskets, as ``shared``."""
    return (
        small_baskets.select("copies", "items", explode("items").alias("item"))
        .select("copies", "item", explode("items").alias("partner"))
        .filter(col("item") != col("partner"))
        .groupBy("item", "partner")
        .agg(F.sum("copies").alias("shared"))
    )


def generate_candidate_pairs(
    baskets: DataFrame,
    min_baskets: int,
    size_threshold: int = LARGE_BASKET_SIZE,
    min_percent: int = 0,
) -> DataFrame:
    """Return ``(basket_id, copies, a, b)`` for every occurrence of each potentially frequent pair.

    The minimum support is ``min_baskets`` and ``min_percent`` of each item's baskets. An item is
    pruned from its large baskets, largest first, while their cumulative copies stay below that
    support. If a pair reaches it through large baskets alone, the smallest of them therefore
    retains both items.
    """
    small_baskets, large_baskets = split_large_baskets(baskets, size_threshold)
    if large_baskets is None:
        return _explode_pairs(small_baskets)
    large_items = members(large_baskets)
    copies = col("copies")
    item_support = members(baskets).groupBy("item").agg(F.sum(copies).alias("baskets"))
    ranked = add_running_aggregates(
        large_items, ["item"], [desc("size"), "basket_id"], larger=PrecedingSum(copies)
    )
    running_copies = col("larger") + copies
    below_support = (running_copies < min_baskets) | (
        running_copies * 100 < col("baskets") * min_percent
    )
    pruned = materialize(
        lookup_join(ranked, item_support, ["item"]).filter(below_support)
    )
    retained = large_items.join(pruned, ["basket_id", "item"], "left_anti")
    trimmed = retained.groupBy("basket_id", "copies").agg(
        sort_array(collect_list("item")).alias("items")
    )
    pairs = _explode_pairs(small_baskets).unionByName(
        _explode_pairs(trimmed, spread=True)
    )
    candidates = materialize(pairs.select("a", "b").distinct())

    def probe_pruned(
        pruned_col: str, other_col: str, basket_items: DataFrame
    ) -> DataFrame:
        pruned_items = pruned.select(
            "basket_id", "copies", col("item").alias(pruned_col)
        )
        other_items = basket_items.select("basket_id", col("item").alias(other_col))
        return candidates.join(pruned_items, pruned_col).join(
            other_items, ["basket_id", other_col], "left_semi"
        )

    return pairs.unionByName(probe_pruned("a", "b", large_items)).unionByName(
        probe_pruned("b", "a", retained)
    )


def find_frequent_pairs(candidate_pairs: DataFrame, min_baskets: int) -> DataFrame:
    """Return the pairs ``a < b`` from :func:`generate_candidate_pairs` that meet minimum support."""
    pair_counts = candidate_pairs.groupBy("a", "b").agg(F.sum("copies").alias("shared"))
    return pair_counts.filter(col("shared") >= min_baskets)


def count_cooccurring_items(
    small_basket_partners: DataFrame, large_baskets: DataFrame | None
) -> DataFrame:
    """Count the distinct co-occurring items (``partners``) of each item that has any.

    Of an item's large baskets, the largest is counted from its size alone. Only partners from the
    item's other baskets are enumerated, then anti-joined against that basket.
    """
    small_pairs = small_basket_partners.select("item", "partner")
    if large_baskets is None:
        return small_pairs.groupBy("item").agg(count("*").alias("partners"))
    large_items = members(large_baskets)
    largest = materialize(
        get_first_per_group(large_items, ["item"], [desc("size"), "basket_id"])
    )
    basket_contents = large_items.select("basket_id", col("item").alias("partner"))
    large_pairs = (
        large_items.join(largest, ["basket_id", "item"], "left_anti")
        .join(large_baskets.select("basket_id", "items"), "basket_id")
        .hint("rebalance")
        .select("item", explode(array_remove("items", col("item"))).alias("partner"))
    )
    outside_largest = (
        lookup_join(small_pairs.unionByName(large_pairs).distinct(), largest, ["item"])
        .join(basket_contents, ["basket_id", "partner"], "left_anti")
        .select("item", lit(1).alias("partners"))
    )
    within_largest = largest.select("item", (col("size") - 1).alias("partners"))
    counts = outside_largest.unionByName(within_largest)
    return counts.groupBy("item").agg(F.sum("partners").alias("partners"))


def _explode_pairs(baskets: DataFrame, spread: bool = False) -> DataFrame:
    """Explode baskets into pairs ``a < b``. ``spread`` rebalances each basket across tasks."""
    following_items = F.slice("items", col("index") + 2, size("items"))
    exploded = baskets.select("*", posexplode("items").alias("index", "a")).select(
        "basket_id", "copies", "a", following_items.alias("later")
    )
    if spread:
        exploded = exploded.hint("rebalance")
    return exploded.select("basket_id", "copies", "a", explode("later").alias("b"))
