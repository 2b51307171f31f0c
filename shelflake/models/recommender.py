"""Book recommendations for repeat buyers, based on co-purchases."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    sequence,
    stack,
    when,
)

from shelflake.operators.copurchase import find_copurchased_pairs, purchase_baskets
from shelflake.operators.events import silver_sales
from shelflake.operators.joins import lookup_join, add_group_aggregates
from shelflake.operators.ordered import (
    PrecedingSum,
    find_skewed_keys,
    add_running_aggregates,
)
from shelflake.operators.ranking import add_global_rank, get_top_k_per_group
from shelflake.session import materialize, run_concurrently

# Smoothing term added to each book's basket count, so low-support pairs are not overrated.
_PRIOR_BASKETS = 10


class Recommender:
    """An item-to-item recommender, fitted on purchases before ``cutoff``.

    Two books are related if they co-occur in at least ``min_baskets`` baskets of any size. The
    affinity from A to B is the smoothed fraction of A's baskets that also contain B. A candidate's
    score is its highest affinity from any book the customer owns. Bestsellers fill remaining slots.
    """

    def __init__(
        self, bronze: DataFrame, cutoff: date, k: int = 10, min_baskets: int = 2
    ):
        self._k = k
        customer_events = bronze.dropna(subset="customer_id")
        is_training = col("business_date") < cutoff
        sales = silver_sales(customer_events).dropna(subset="isbn")
        training = sales.filter(is_training).select("customer_id", "isbn")
        self._later = sales.filter(~is_training).select("customer_id", "isbn")

        def build_ownership_tables() -> tuple[DataFrame, DataFrame]:
            owned = materialize(
                add_running_aggregates(
                    training.distinct(),
                    ["customer_id"],
                    ["isbn"],
                    find_skewed_keys(training, ["customer_id"]),
                    owned_before=PrecedingSum(lit(1)),
                )
            )
            owner_counts = owned.groupBy("isbn").agg(count("*").alias("owners"))
            return owned, materialize(
                add_global_rank(owner_counts, [desc("owners"), "isbn"])
            )

        (self._owned, self._bestsellers), self._affinities = run_concurrently(
            bronze.sparkSession,
            [
                build_ownership_tables,
                lambda: _affinities(customer_events.filter(is_training), min_baskets),
            ],
        )

    def recommendations(self) -> DataFrame:
        """Return the top ``k`` unowned books for each customer who owns at least two books.

        For a customer with ``n`` books, only each book's top ``k + n`` related books can qualify.
        The join is limited to the tiers covering those ranks, and the result is still exact.
        """
        owned_with_counts = add_group_aggregates(
            self._owned, ["customer_id"], books=count("*")
        )
        tiers = explode(sequence(lit(0), _rank_tier(col("books") + self._k - 1)))
        related = (
            owned_with_counts.filter(col("books") > 1)
            .withColumn("tier", tiers)
            .join(self._affinities, ["isbn", "tier"])
            .select("customer_id", col("related").alias("isbn"), "points")
        )
        candidates = related.unionByName(self._bestseller_candidates(self._owned))
        return self._best_unowned(candidates, self._owned)

    def hits(self, recommendations: DataFrame) -> DataFrame:
        """Count recommendations purchased on or after the cutoff, for the model and a baseline.

        The baseline recommends the books with the most owners. It is computed only for customers
        with purchases in the holdout period, since no others can produce a hit.
        """
        holdout = materialize(
            self._later.join(self._repeat_buyers(), "customer_id", "left_semi")
        )
        holdout_customers = holdout.select("customer_id").distinct()
        owned = lookup_join(
            self._owned, holdout_customers, ["customer_id"], "left_semi"
        )
        baseline = self._best_unowned(self._bestseller_candidates(owned), owned)

        def count_hits(predictor: str, predictions: DataFrame) -> DataFrame:
            matches = predictions.join(holdout.distinct(), ["customer_id", "isbn"])
            return matches.agg(
                lit(predictor).alias("predictor"), count("*").alias("hits")
            )

        return count_hits("model", recommendations).unionByName(
            count_hits("baseline", baseline)
        )

    def _repeat_buyers(self) -> DataFrame:
        return self._owned.filter(col("owned_before") == 1).select("customer_id")

    def _bestseller_candidates(self, owned: DataFrame) -> DataFrame:
        """Return the top ``k + n`` bestsellers per owner of ``n`` books, so ``k`` remain unowned.

        A customer's second book generates the first ``k + 2`` ranks, and each further book adds
        one. Scores are negative, so these candidates rank below any book with an affinity.
        """
        owned_before = col("owned_before")
        max_rank = owned_before + 1 + self._k
        ranks = explode(
            sequence(when(owned_before == 1, 1).otherwise(max_rank), max_rank)
        )
        customer_ranks = owned.filter(owned_before > 0).select(
            "customer_id", ranks.alias("place")
        )
        return customer_ranks.join(self._bestsellers, "place").select(
            "customer_id", "isbn", (-col("place")).alias("points")
        )

    def _best_unowned(self, candidates: DataFrame, owned: DataFrame) -> DataFrame:
        """Return each customer's top ``k`` unowned candidates, ranked by maximum ``points``.

        Owned books are unioned in with null ``points``, which marks them for exclusion.
        """
        points = col("points")
        scored = (
            candidates.unionByName(
                owned.select("customer_id", "isbn"), allowMissingColumns=True
            )
            .groupBy("customer_id", "isbn")
            .agg(
                F.max(points).alias("score"),
                bool_or(points.isNull()).alias("owned"),
            )
            .filter(~col("owned"))
        )
        top_k = get_top_k_per_group(
            scored, ["customer_id"], [desc("score"), "isbn"], self._k
        )
        return top_k.select("customer_id", "place", "isbn")


def _affinities(bronze: DataFrame, min_baskets: int) -> DataFrame:
    """Compute the affinity (``points``) and rank ``tier`` of each book's ``related`` books."""
    pairs = materialize(find_copurchased_pairs(purchase_baskets(bronze), min_baskets))
    both_directions = stack(
        lit(2), "isbn_a", "isbn_b", "baskets_a", "isbn_b", "isbn_a", "baskets_b"
    )
    directed = pairs.select(
        "pair_baskets", both_directions.alias("isbn", "related", "baskets")
    )
    affinity = col("pair_baskets") / (col("baskets") + _PRIOR_BASKETS)
    scored = directed.select("isbn", "related", affinity.alias("points"))
    ranked = add_running_aggregates(
        scored, ["isbn"], [desc("points"), "related"], better=PrecedingSum(lit(1))
    )
    return ranked.withColumn("tier", _rank_tier(col("better")))


def _rank_tier(rank: Column) -> Column:
    """Map a zero-based rank to a tier: 0 for the first 16 ranks, plus 1 for each doubling."""
    return greatest(length(F.bin(rank)) - 4, lit(0))
