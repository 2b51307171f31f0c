"""Ranking and top-k operators. Ranks are 1-based and stored in a ``place`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from shelflake.operators.ordered import (
    SortOrder,
    RunningAggregate,
    PrecedingSum,
    add_running_aggregates_distributed,
)


def get_top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task emits only its local top ``k``, avoiding a full sort."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), *df.columns)


def get_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group.

    Spark also applies this limit before the shuffle, so even a large group shuffles at most
    ``k`` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    non_key_columns = [name for name in df.columns if name not in keys]
    return df.select(*keys, rank.alias("place"), *non_key_columns).filter(
        col("place") <= k
    )


def get_first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the first row of each group, preserving the input schema."""
    return get_top_k_per_group(df, keys, order_by, 1).select(*df.columns)


def add_global_rank(
    df: DataFrame, order_by: SortOrder, **aggregates: RunningAggregate
) -> DataFrame:
    """Add a global rank and any running ``aggregates`` without a single-partition sort."""
    ranked = add_running_aggregates_distributed(
        df, [], order_by, place=PrecedingSum(lit(1)), **aggregates
    )
    return ranked.withColumn("place", col("place") + 1)
