"""Pairwise comparison of bucket members in bounded-size tiles, without materializing the pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelflake.operators.joins import add_group_aggregates

TILE_KEY_COLUMNS = ["bucket", "low", "high"]


def replicate_to_tiles(
    members: DataFrame, chunk_fraction: Column, settled: Column | None = None
) -> DataFrame:
    """Replicate each ``node`` to the tiles where it is compared with the rest of its ``bucket``.

    Each bucket is split into chunks, and a member occupies ``chunk_fraction`` of a chunk. A tile
    holds chunks ``low`` and ``high``, and ``chunk`` records which one a member belongs to. Every
    pair is compared in exactly one tile, except that pairs of ``settled`` members may be skipped.
    """
    settled = lit(False) if settled is None else settled
    with_counts = add_group_aggregates(
        members,
        ["bucket"],
        members=count("*"),
        open=ceil(F.sum(when(~settled, chunk_fraction))),
        closed=ceil(F.sum(when(settled, chunk_fraction).otherwise(0))),
    ).filter((col("members") > 1) & (col("open") > 0))
    node_hash = xxhash64("node")
    open_chunks = col("open")
    chunk = when(settled, open_chunks + pmod(node_hash, "closed")).otherwise(
        pmod(node_hash, "open")
    )
    num_partners = when(settled, open_chunks).otherwise(open_chunks + col("closed"))
    return (
        with_counts.withColumn("chunk", chunk)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .select(
            *members.columns,
            "chunk",
            least("chunk", "partner").alias("low"),
            greatest("chunk", "partner").alias("high"),
        )
    )


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two chunks and a mask that selects each pair once."""
    chunks = tile["chunk"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(chunks == low)
    right = np.flatnonzero(chunks == high)
    return left, right, (left[:, None] < right) | (low != high)


def spanning_edges(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to fewer than ``num_nodes`` node-to-root edges with the same components."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(num_nodes))
    return non_roots, roots[non_roots]
