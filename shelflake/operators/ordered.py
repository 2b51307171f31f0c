"""Running aggregates over ordered rows, for keys too large to sort in one task.

A window sends all rows of a key to a single task. This module instead splits a skewed key into
consecutive blocks. Each block runs its own window and gets the aggregate of the preceding blocks
from a summary table with one row per block.

* :func:`add_running_aggregates` suits many keys, a few of them skewed. It splits only those.
* :func:`add_running_aggregates_distributed` suits few or no keys. It splits every key.
* :func:`add_running_aggregates_by_position` suits rows that are already numbered, and needs no
  sort to assign blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelflake.session import materialize

CROWDED_ROWS_SETTING = "spark.shelflake.crowdedKeyRows"
_CROWDED_ROWS = 200_000
_PROBES_PER_CROWDED_KEY = 100
_MOST_CROWDED_KEYS = 10_000
_BLOCK_BITS = 16


@dataclass(frozen=True)
class PrecedingSum:
    """The sum of ``value`` over the key's preceding rows; 0 on its first row."""

    value: Column

    def of_block(self, position_column: str) -> Column:
        return F.sum(self.value)

    def over(self, window: WindowSpec, block_prefix: Column) -> Column:
        return coalesce(F.sum(self.value).over(window), lit(0)) + coalesce(
            block_prefix, lit(0)
        )


@dataclass(frozen=True)
class PrecedingLast:
    """The last non-null ``value`` among the key's preceding rows; null if there is none."""

    value: Column

    def of_block(self, position_column: str) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), col(position_column)))

    def over(self, window: WindowSpec, block_prefix: Column) -> Column:
        return coalesce(last(self.value, ignorenulls=True).over(window), block_prefix)


RunningAggregate = PrecedingSum | PrecedingLast
SortOrder = Sequence[Column | str]


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys with more rows than one task should sort.

    Row counts are estimated from a sample in one pass. The result only affects how a key is
    processed, never the output. If there are too many skewed keys to list,
    :func:`add_running_aggregates` splits every key.
    """
    threshold = int(df.sparkSession.conf.get(CROWDED_ROWS_SETTING, str(_CROWDED_ROWS)))
    fraction = min(1.0, _PROBES_PER_CROWDED_KEY / threshold)
    sampled_keys = df.select(xxhash64(*keys).alias("key")).sample(fraction, seed=0)
    key_counts = (
        sampled_keys.groupBy("key").count().filter(col("count") >= threshold * fraction)
    )
    return [row.key for row in key_counts.orderBy("key").take(_MOST_CROWDED_KEYS + 1)]


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    skewed_keys: list[int] | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each running aggregate, computed per key in the given order.

    Pass ``skewed_keys`` to reuse one :func:`find_skewed_keys` estimate across several calls.
    """
    if skewed_keys is None:
        skewed_keys = find_skewed_keys(df, keys)
    window = _preceding_rows_window(keys, order_by)
    window_columns = {
        name: spec.over(window, lit(None)) for name, spec in aggregates.items()
    }
    if not skewed_keys:
        return df.withColumns(window_columns)
    within_key_limit = len(skewed_keys) <= _MOST_CROWDED_KEYS
    is_skewed = xxhash64(*keys).isin(skewed_keys) if within_key_limit else lit(True)
    # Repartition round-robin first to spread out co-located duplicates and let the sort sample the
    # rows without a rescan. Set the partition count explicitly: these rows compress so well that
    # Spark's size-based estimate would use too few tasks.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skewed_rows = df.filter(is_skewed).repartition(num_partitions)
    skewed_result = add_running_aggregates_distributed(
        skewed_rows, keys, order_by, num_partitions, **aggregates
    )
    return df.filter(~is_skewed).withColumns(window_columns).unionByName(skewed_result)


def add_running_aggregates_distributed(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    num_partitions: int | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like :func:`add_running_aggregates`, but split all rows into blocks via a distributed sort.

    The input partition id breaks ties, so even large runs of identical rows are spread out. Row
    positions are materialized because Spark may choose different range bounds each time it sorts.
    """
    repartition_args = [
        *([num_partitions] if num_partitions else []),
        *keys,
        *order_by,
        "_origin",
    ]
    numbered = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*repartition_args)
        .sortWithinPartitions(*keys, *order_by)
        .select(*df.columns, monotonically_increasing_id().alias("_position"))
    )
    return add_running_aggregates_by_position(
        numbered, keys, "_position", **aggregates
    ).drop("_position")


def add_running_aggregates_by_position(
    df: DataFrame,
    keys: Sequence[str],
    position_column: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like :func:`add_running_aggregates`, but ordered by ``position_column``.

    Positions must be integers and unique within each key.
    """
    df = df.withColumn("_block", shiftright(position_column, _BLOCK_BITS))
    block_keys = [*keys, "_block"]
    block_aggregates = df.groupBy(*block_keys).agg(
        *[
            spec.of_block(position_column).alias(name)
            for name, spec in aggregates.items()
        ]
    )
    block_window = _preceding_rows_window(keys, ["_block"])
    prefix_columns = [
        type(spec)(col(name)).over(block_window, lit(None)).alias(name)
        for name, spec in aggregates.items()
    ]
    block_prefixes = block_aggregates.select(
        struct(*block_keys).alias("_cell"), struct(*prefix_columns).alias("_carried")
    )
    row_window = _preceding_rows_window(["_cell"], [position_column])
    return (
        df.withColumn("_cell", struct(*block_keys))
        .join(block_prefixes, "_cell", "left")
        .withColumns(
            {
                name: spec.over(row_window, col("_carried")[name])
                for name, spec in aggregates.items()
            }
        )
        .drop("_block", "_cell", "_carried")
    )


def _preceding_rows_window(keys: Sequence[str], order_by: SortOrder) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
