"""Market basket analysis: co-purchased pairs, frequent itemsets, clusters and PageRank.

The functions take the output of :func:`purchase_baskets`. All counts are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from shelflake.functions.baskets import basket_isbns
from shelflake.operators import pairs
from shelflake.operators.components import connected_components
from shelflake.operators.events import filter_events_by_type
from shelflake.operators.joins import lookup_join, add_group_aggregates
from shelflake.schemas import PURCHASE
from shelflake.session import materialize, scratch_folder

_ITERATIONS_PER_PLAN = 5


def purchase_baskets(bronze: DataFrame) -> DataFrame:
    """Return each distinct non-empty set of purchased ISBNs with its purchase count."""
    items = sort_array(basket_isbns(col("items"))).alias("items")
    baskets = filter_events_by_type(bronze, PURCHASE).select(
        items, lit(1).alias("copies")
    )
    return pairs.deduplicate_baskets(baskets.filter(size("items") > 0))


def find_copurchased_pairs(
    baskets: DataFrame,
    min_support: int = 2,
    bulk_size: int = pairs.LARGE_BASKET_SIZE,
    min_percent: int = 0,
) -> DataFrame:
    """Find book pairs that co-occur in at least ``min_support`` baskets, with their ``lift``.

    The shared baskets must also make up at least ``min_percent`` of each book's baskets.
    """
    candidate_pairs = pairs.generate_candidate_pairs(
        baskets, min_support, bulk_size, min_percent
    )
    frequent_pairs = _with_basket_counts(
        pairs.find_frequent_pairs(candidate_pairs, min_support), baskets
    )
    frequent_pairs = frequent_pairs.filter(
        col("shared") * 100 >= greatest("baskets_a", "baskets_b") * min_percent
    )
    total_baskets = baskets.agg(F.sum("copies").cast("double")).scalar()
    support_product = col("baskets_a").cast("double") * col("baskets_b")
    return frequent_pairs.select(
        col("a").alias("isbn_a"),
        col("b").alias("isbn_b"),
        col("shared").alias("pair_baskets"),
        "baskets_a",
        "baskets_b",
        (col("shared") * total_baskets / support_product).alias("lift"),
    )


def find_frequent_itemsets(
    baskets: DataFrame, min_support: int = 3, bulk_size: int = pairs.LARGE_BASKET_SIZE
) -> DataFrame:
    """Find itemsets of one to three books that occur in at least ``min_support`` baskets.

    ``confidence`` is the highest confidence among the itemset's association rules.

    A frequent triple consists of two frequent pairs with the same first book, so each basket is
    rewritten as its frequent pairs, grouped by first book, and pair mining runs a second time.
    """
    candidate_pairs = pairs.generate_candidate_pairs(baskets, min_support, bulk_size)
    frequent_pairs = materialize(
        pairs.find_frequent_pairs(candidate_pairs, min_support)
    )
    pair_baskets = pairs.deduplicate_baskets(
        candidate_pairs.join(frequent_pairs, ["a", "b"])
        .groupBy("basket_id", "copies", "a")
        .agg(sort_array(collect_list(struct("a", "b", "shared"))).alias("items"))
        .filter(size("items") > 1)
    )
    candidate_triples = pairs.generate_candidate_pairs(
        pair_baskets, min_support, bulk_size
    )
    triple_itemsets = (
        pairs.find_frequent_pairs(candidate_triples, min_support)
        .select("a.a", "a.b", "b.b", "shared", least("a.shared", "b.shared"))
        .toDF("isbn_1", "isbn_2", "isbn_3", "basket_count", "rarest_subset")
        .join(frequent_pairs.toDF("isbn_2", "isbn_3", "last_two"), ["isbn_2", "isbn_3"])
        .withColumn("rarest_subset", least("rarest_subset", "last_two"))
    )
    pair_itemsets = (
        _with_basket_counts(frequent_pairs, baskets)
        .select("a", "b", "shared", least("baskets_a", "baskets_b"))
        .toDF("isbn_1", "isbn_2", "basket_count", "rarest_subset")
    )
    singletons = _basket_counts(baskets).toDF("isbn_1", "basket_count")
    isbn_columns = ["isbn_1", "isbn_2", "isbn_3"]
    return (
        triple_itemsets.unionByName(pair_itemsets, allowMissingColumns=True)
        .unionByName(
            singletons.filter(col("basket_count") >= min_support),
            allowMissingColumns=True,
        )
        .select(
            *isbn_columns,
            sum(isnotnull(name).cast("int") for name in isbn_columns).alias("set_size"),
            "basket_count",
            (col("basket_count") / col("rarest_subset")).alias("confidence"),
        )
    )


def cluster_copurchased_books(
    baskets: DataFrame, min_support: int = 2, min_percent: int = 5
) -> DataFrame:
    """Cluster books into the connected components of the co-purchase graph.

    Two books have an edge if they share at least ``min_support`` baskets and those make up at
    least ``min_percent`` of each book's baskets. A cluster is identified by its smallest ISBN.
    """
    frequent_pairs = find_copurchased_pairs(
        baskets, min_support, min_percent=min_percent
    )
    edges = frequent_pairs.select("isbn_a", "isbn_b").toDF("a", "b")
    labels = connected_components(edges).withColumnRenamed("node", "isbn")
    books = pairs.members(baskets).select(col("item").alias("isbn")).distinct()
    clustered = materialize(
        books.join(labels, "isbn", "left").withColumn(
            "component", coalesce("component", "isbn")
        )
    )
    with_cluster_stats = add_group_aggregates(
        clustered, ["component"], group_isbn=F.min("isbn"), group_size=count("*")
    )
    return with_cluster_stats.drop("component")


def compute_pagerank(
    baskets: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    bulk_size: int = pairs.LARGE_BASKET_SIZE,
) -> DataFrame:
    """Compute PageRank on the co-purchase graph, weighting edges by shared basket count.

    Dangling nodes (books with no edges) distribute their score across all books. They all have
    the same score, so their contribution is a single scalar per iteration.
    """
    small_baskets, large_baskets = pairs.split_large_baskets(baskets, bulk_size)
    weighted_degree = F.sum(col("copies") * (col("size") - 1)).alias("link_weight")
    books = materialize(pairs.members(baskets).groupBy("item").agg(weighted_degree))
    num_nodes, num_dangling = books.agg(
        count("*"), count_if(col("link_weight") == 0)
    ).first()
    num_nodes = max(num_nodes, 1)
    target_nodes = books.withColumnRenamed("item", "partner")
    edges = materialize(pairs.partners(small_baskets).join(target_nodes, "partner"))

    base_score = 1 / num_nodes
    scores = books.filter(col("link_weight") > 0).withColumn("score", lit(base_score))
    with scratch_folder(baskets.sparkSession) as scratch_dir:
        for iteration in range(iterations):
            if iteration and (
                large_baskets is not None or iteration % _ITERATIONS_PER_PLAN == 0
            ):
                scores = materialize(scores, within=scratch_dir)
            base_score = (1 - damping + damping * base_score * num_dangling) / num_nodes
            contributions = _compute_contributions(
                scores, edges, large_baskets
            ).groupBy("item", "link_weight")
            scores = contributions.agg(
                (base_score + damping * F.sum("amount")).alias("score")
            )
        scores = materialize(scores)

    return (
        books.join(scores, "item", "left")
        .join(pairs.count_cooccurring_items(edges, large_baskets), "item", "left")
        .select(
            col("item").alias("isbn"),
            coalesce("partners", lit(0)).alias("neighbour_count"),
            coalesce("score", lit(base_score)).alias("score"),
        )
    )


def _compute_contributions(
    scores: DataFrame, edges: DataFrame, large_baskets: DataFrame | None
) -> DataFrame:
    """Compute the PageRank contributions each book receives in one iteration.

    Large baskets need no pairwise edges: contributions are summed per basket, and each book
    receives that sum minus its own contribution.
    """
    contribution = (col("score") / col("link_weight")).alias("offer")
    edge_contributions = lookup_join(
        edges, scores.select("item", contribution), ["item"]
    ).select(
        col("partner").alias("item"),
        "link_weight",
        (col("offer") * col("shared")).alias("amount"),
    )
    if large_baskets is None:
        return edge_contributions
    basket_items = pairs.members(large_baskets).join(
        scores.select("item", "link_weight", contribution), "item"
    )
    basket_contributions = add_group_aggregates(
        basket_items, ["basket_id"], pool=F.sum("offer")
    ).select(
        "item",
        "link_weight",
        ((col("pool") - col("offer")) * col("copies")).alias("amount"),
    )
    return edge_contributions.unionByName(basket_contributions)


def _basket_counts(baskets: DataFrame) -> DataFrame:
    return pairs.members(baskets).groupBy("item").agg(F.sum("copies").alias("baskets"))


def _with_basket_counts(book_pairs: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add ``baskets_a`` and ``baskets_b``: the number of baskets containing each book of a pair."""
    counts = _basket_counts(baskets)
    for side in "ab":
        book_pairs = lookup_join(
            book_pairs, counts.toDF(side, f"baskets_{side}"), [side]
        )
    return book_pairs
