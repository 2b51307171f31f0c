"""Joins that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_first, col, struct, when

from shelflake.operators.ordered import PrecedingLast, add_running_aggregates


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a computed lookup table with one row per key, using null-safe equality.

    Spark broadcasts ``lookup`` if it is small enough, and otherwise splits skewed partitions.
    That skew optimization only applies when the join itself shuffles both sides. A plain join to
    an aggregate on the same keys does not, but this null-safe join does.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def add_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without moving a group to one task, as a window would."""
    aggregated = df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return lookup_join(df, aggregated, keys)


def as_of_join(
    timeline: DataFrame,
    is_right: Column,
    keys: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Match each left row to the latest right row with the same key at or before its time.

    The added ``match`` struct holds the right row's time and ``value_columns``. Ties go to the
    smallest values, compared column by column with nulls last. Null keys and times never match.

    Both sides are passed as one table, with ``is_right`` identifying the right rows, so the input
    is read once and no row has more than one match.
    """
    has_keys_and_time = reduce(
        and_, [col(name).isNotNull() for name in (*keys, time_column)]
    )
    right_row = col("_mark")
    tagged = timeline.withColumn(
        "_mark", when(is_right, struct(time_column, *value_columns))
    )
    order_by = [
        asc_nulls_first(time_column),
        right_row.isNull(),
        *[right_row[n].desc_nulls_first() for n in value_columns],
    ]
    filtered = tagged.filter(has_keys_and_time | ~is_right.eqNullSafe(True))
    return (
        add_running_aggregates(filtered, keys, order_by, match=PrecedingLast(right_row))
        .filter(right_row.isNull())
        .drop("_mark")
    )
