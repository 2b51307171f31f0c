"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from shelflake.operators.joins import lookup_join
from shelflake.session import materialize, scratch_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a ``component`` id.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours,
    using a new salt. This shrinks the graph by a constant factor, so even a long chain converges
    in O(log n) iterations. The merge mappings are then composed from last to first.
    Only the final labels remain in the shared folder.
    """
    with scratch_folder(edges.sparkSession) as scratch_dir:
        mappings = []
        edges = materialize(edges, within=scratch_dir)
        while True:
            mappings.append(
                materialize(
                    _merge_targets(edges, salt=len(mappings)), within=scratch_dir
                )
            )
            contracted = _relabel(_relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            remaining_edges = contracted.filter(col("a") != col("b"))
            endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
            edges = materialize(
                remaining_edges.select(*endpoints).distinct(), within=scratch_dir
            )
            if edges.isEmpty():
                break
        labels = mappings.pop()
        while mappings:
            labels = _relabel(mappings.pop(), "component", labels)
        return materialize(labels)


def _merge_targets(edges: DataFrame, salt: int) -> DataFrame:
    a, b = (
        struct(xxhash64(endpoint, lit(salt)), col(endpoint).alias("id"))
        for endpoint in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(a, b).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("component"))


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unmatched nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    labelled = lookup_join(df, lookup, [column])
    return labelled.withColumn(column, coalesce("_label", column)).drop("_label")
