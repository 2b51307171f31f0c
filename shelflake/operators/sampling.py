"""Popularity-weighted sampling of books within a genre."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shelflake.functions.scores import sampling_weight
from shelflake.operators.joins import lookup_join, add_group_aggregates
from shelflake.operators.ordered import PrecedingSum, add_running_aggregates_distributed

_WEIGHT_SCALE = 100_000


def add_sampling_weights(books: DataFrame) -> DataFrame:
    """Add each book's sampling ``weight``, genre totals and probability (``pick_share``)."""
    weighted = books.withColumn("weight", sampling_weight())
    with_genre_totals = add_group_aggregates(
        weighted, ["genre"], genre_books=count("*"), genre_weight=F.sum("weight")
    )
    return with_genre_totals.withColumn(
        "pick_share", col("weight") / col("genre_weight")
    )


def weighted_sample(requests: DataFrame, books: DataFrame, seed: int = 0) -> DataFrame:
    """Sample one book per request, with replacement. Requests for an empty genre are dropped.

    Each book covers a range of its genre's cumulative weight, and each request hashes to a point
    in one of those ranges. Integer weights keep the ranges contiguous and the result independent
    of row order. The range join uses buckets as wide as the average range, so each request is
    compared with about two books rather than its whole genre.
    """
    weight = col("tickets")
    range_start = col("first_ticket")
    sample_point = col("ticket")
    range_end = range_start + weight - 1

    def to_bucket(position: Column) -> Column:
        return floor(position / col("drawer_width"))

    weighted = books.filter(col("genre").isNotNull()).select(
        "genre", "isbn", floor(sampling_weight() * _WEIGHT_SCALE).alias("tickets")
    )
    genre_stats = weighted.groupBy("genre").agg(
        F.sum(weight).alias("genre_tickets"),
        ceil(F.sum(weight) / count("*")).alias("drawer_width"),
    )
    ranges = add_running_aggregates_distributed(
        weighted, ["genre"], ["isbn"], first_ticket=PrecedingSum(weight)
    )
    bucketed_ranges = lookup_join(ranges, genre_stats, ["genre"], "inner").withColumn(
        "drawer", explode(sequence(to_bucket(range_start), to_bucket(range_end)))
    )
    samples = (
        lookup_join(
            requests.select("request_id", "genre"), genre_stats, ["genre"], "inner"
        )
        .withColumn("ticket", pmod(xxhash64(lit(seed), "request_id"), "genre_tickets"))
        .select(
            "request_id", "genre", "ticket", to_bucket(sample_point).alias("drawer")
        )
    )
    matched = samples.join(bucketed_ranges, ["genre", "drawer"]).filter(
        sample_point.between(range_start, range_end)
    )
    return matched.select("request_id", "genre", "isbn")
