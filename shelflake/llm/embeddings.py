"""Near-duplicate detection for embeddings, prefiltered with RaBitQ codes (Gao and Long, 2024).

Each unit vector is randomly rotated and quantized to one sign bit per dimension, plus a correction
factor for the quantization loss. Comparing this code with another vector's 4-bit code gives an
unbiased estimate of their cosine similarity and an error bound. Only the codes are shuffled to the
LSH buckets; a full vector is joined back only if the bound cannot rule out one of its pairs.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    posexplode,
    struct,
    when,
)

from shelflake.llm.arrays import GOLDEN, to_binary_column, flatten_binary_column, mix64
from shelflake.llm.steps import digest, ship_package, checkpoint_step
from shelflake.llm.tiles import (
    TILE_KEY_COLUMNS,
    replicate_to_tiles,
    split_tile,
    spanning_edges,
)
from shelflake.operators.components import connected_components
from shelflake.operators.joins import lookup_join, add_group_aggregates

_CODE_COLUMNS = ["signs", "factor", "levels", "floor", "step"]
_ENCODED_SCHEMA = (
    "node binary, copies long, vector binary, buckets array<long>, "
    "signs binary, factor float, levels binary, floor float, step float"
)
_VECTOR_BATCH_SIZE = 2048


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    z_score: float = 4.5,
    chunk_size: int = 1024,
) -> DataFrame:
    """Cluster by ``embedding``; return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``.
    Candidates come from random-hyperplane LSH, with enough hash tables that a pair at the threshold
    is missed with probability ``miss_rate``, regardless of row count. A pair is verified exactly
    unless its estimate is more than ``z_score`` standard errors below the threshold.
    ``component_id`` is the smallest id in the connected component, and that row is marked ``kept``.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never
    linked, nor are vectors of different lengths. Identical vectors, including duplicate rows, are
    deduplicated before comparison and linked to each other. Non-null ids take precedence over null
    ids. Extra columns are ignored.
    """
    ship_package(embeddings.sparkSession)
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    node = when(
        is_finite & exists(vector, lambda x: x != 0), digest(vector.cast("string"))
    )
    keyed = checkpoint_step(
        embeddings.select("vec_id", "embedding", node.alias("node"))
    )
    num_bits = max(0, math.ceil(math.log2(2 * max(keyed.count(), 1) / chunk_size)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_bits
    num_tables = (
        1
        if collision_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
    )
    encoded = checkpoint_step(
        keyed.filter(col("node").isNotNull())
        .groupBy("node")
        .agg(
            count("*").alias("copies"),
            first("embedding").cast("array<double>").alias("x"),
        )
        .mapInArrow(
            lambda batches: _encode(batches, num_tables, num_bits), _ENCODED_SCHEMA
        )
    )
    matches = checkpoint_step(
        _compare_within_tiles(encoded, threshold, z_score, chunk_size)
    )
    edges = matches.selectExpr("node AS a", "root AS b").filter("a != b").distinct()
    link_counts = matches.select("node", "links").unionByName(
        encoded.select("node", (col("copies") - 1).alias("links"))
    )
    node_summary = (
        link_counts.groupBy("node")
        .agg(F.sum("links").alias("n_links"))
        .join(connected_components(edges), "node", "left")
    )
    singleton_id = when(col("node").isNull(), col("vec_id"))
    grouped = lookup_join(keyed.drop("embedding"), node_summary, ["node"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        struct(coalesce("component", "node"), singleton_id).alias("group"),
    )
    labelled = add_group_aggregates(
        grouped, ["group"], component_id=F.min("vec_id")
    ).drop("group")
    return labelled.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def quantize(unit_vectors: np.ndarray, seeds: np.ndarray) -> dict[str, pa.Array]:
    """Quantize unit vectors to sign bits with a correction factor and 4-bit levels with a scale.

    Levels use stochastic rounding, seeded per vector, so that they are also unbiased.
    """
    rotated = unit_vectors @ _random_rotation(unit_vectors.shape[1])
    dim = rotated.shape[1]
    floor = rotated.min(axis=1, keepdims=True)
    step = np.ptp(rotated, axis=1, keepdims=True) / 15
    noise = (
        mix64(seeds[:, None] + np.arange(dim, dtype=np.uint64) * GOLDEN) >> 40
    ) / 2**24
    levels = np.minimum((rotated - floor) / step + noise, 15).astype(np.uint8)
    return {
        "signs": _matrix_to_binary(np.packbits(rotated > 0, axis=1)),
        "factor": pa.array(np.abs(rotated).sum(axis=1) / math.sqrt(dim), pa.float32()),
        "levels": _matrix_to_binary(levels[:, : dim // 2] << 4 | levels[:, dim // 2 :]),
        "floor": pa.array(floor.ravel(), pa.float32()),
        "step": pa.array(step.ravel(), pa.float32()),
    }


def estimate_cosines(
    left: pa.Table, right: pa.Table, at: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise cosine estimates and each left row's standard error at similarity ``at``."""
    signs = (
        np.unpackbits(_binary_to_matrix(left["signs"], np.uint8), axis=1).astype(
            np.float32
        )
        * 2
        - 1
    )
    factor = left["factor"].to_numpy()[:, None]
    dim = signs.shape[1]
    packed = _binary_to_matrix(right["levels"], np.uint8)
    step = right["step"].to_numpy()[:, None]
    dequantized = (
        np.hstack([packed >> 4, packed & 15]) * step
        + right["floor"].to_numpy()[:, None]
    )
    variance = (1 - factor**2) * (1 - at**2) / (dim - 1) + step.max() ** 2 / 4
    return signs / (factor * math.sqrt(dim)) @ dequantized.T, np.sqrt(variance) / factor


def _encode(
    batches: Iterator[pa.RecordBatch], num_tables: int, num_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch["x"])
        for length in pc.unique(lengths).to_pylist():
            length_group = batch.filter(pc.equal(lengths, length))
            hyperplanes = np.random.default_rng([1, length]).standard_normal(
                (length, num_tables * num_bits)
            )
            salts = mix64(
                np.arange(num_tables, dtype=np.uint64) + np.uint64(length << 32)
            )
            for start in range(0, len(length_group), _VECTOR_BATCH_SIZE):
                chunk = length_group.slice(start, _VECTOR_BATCH_SIZE)
                vectors = chunk["x"].flatten().to_numpy().reshape(-1, length)
                # Power-of-two scaling is exact and avoids overflow or underflow in the norm.
                vectors = np.ldexp(
                    vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None]
                )
                unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                hash_bits = (unit_vectors @ hyperplanes > 0).reshape(
                    len(chunk), num_tables, num_bits
                )
                bucket_keys = (
                    hash_bits @ (np.uint64(1) << np.arange(num_bits, dtype=np.uint64))
                    + salts
                )
                yield pa.record_batch(
                    {
                        "node": chunk["node"],
                        "copies": chunk["copies"],
                        "vector": _matrix_to_binary(vectors),
                        "buckets": list(bucket_keys.view(np.int64)),
                        **quantize(
                            unit_vectors,
                            flatten_binary_column(chunk["node"])[0].view(np.uint64)[
                                ::2
                            ],
                        ),
                    }
                )


def _compare_within_tiles(
    encoded: DataFrame, threshold: float, z_score: float, chunk_size: int
) -> DataFrame:
    """Return the per-tile ``links`` count and component ``root`` of each linked ``node``."""

    def find_candidate_pairs(
        tile: pa.Table,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left, right, pair_mask = split_tile(tile)
        if pair_mask.any():
            estimate, std_error = estimate_cosines(
                tile.take(left), tile.take(right), threshold
            )
            pair_mask &= estimate >= threshold - z_score * std_error
        return left, right, pair_mask

    def filter_candidates(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right, pair_mask = find_candidate_pairs(tile)
        return tile.take(
            np.union1d(left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)])
        )

    def verify_candidates(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right, pair_mask = find_candidate_pairs(tile)
        buckets = pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(tile), -1)
        for prior_keys in buckets.T[: tile["table"][0].as_py()]:
            pair_mask &= (
                prior_keys[left, None] != prior_keys[right]
            )  # Count only a pair's first collision.
        vectors = _binary_to_matrix(tile["vector"], np.float64)
        copies = tile["copies"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        pair_mask &= (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        src, dst = np.nonzero(pair_mask)
        src, dst = left[src], right[dst]
        link_counts = np.bincount(
            np.append(src, dst), copies[np.append(dst, src)], len(tile)
        ).astype(np.int64)
        roots = np.arange(len(tile))
        roots.put(*spanning_edges(len(tile), src, dst))
        result = pa.table(
            {
                "node": tile["node"],
                "root": tile["node"].take(roots),
                "links": link_counts,
            }
        )
        return result.filter(link_counts > 0)

    codes = encoded.select(
        "node", *_CODE_COLUMNS, posexplode("buckets").alias("table", "bucket")
    )
    tiles = replicate_to_tiles(codes, lit(1 / chunk_size))
    return (
        tiles.groupBy(*TILE_KEY_COLUMNS)
        .applyInArrow(filter_candidates, tiles.schema)
        .join(encoded.select("node", "copies", "vector", "buckets"), "node")
        .groupBy(*TILE_KEY_COLUMNS)
        .applyInArrow(verify_candidates, "node binary, root binary, links long")
    )


@lru_cache(maxsize=4)
def _random_rotation(length: int) -> np.ndarray:
    """Return a random isometry into the next multiple of 64 dimensions, identical across tasks."""
    gaussian = np.random.default_rng([0, length]).standard_normal(
        (-(-length // 64) * 64, length)
    )
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(np.diag(r))).T


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_column(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _binary_to_matrix(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return (
        flatten_binary_column(column.combine_chunks())[0]
        .view(dtype)
        .reshape(len(column), -1)
    )
