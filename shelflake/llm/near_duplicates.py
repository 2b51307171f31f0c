"""Near-duplicate document detection using weighted MinHash over TF-IDF shingles.

Signatures use improved consistent weighted sampling (Ioffe, 2010): the probability that two texts
share a sample equals their weighted Jaccard similarity. Candidate pairs that share an LSH band are
verified exactly, and clusters are the connected components of the resulting similarity graph.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from shelflake.llm.arrays import GOLDEN, flatten_binary_column, concat_ranges, mix64
from shelflake.llm.shingles import BLOCK_BYTES, WeightedText, map_weighted_texts
from shelflake.llm.steps import digest, checkpoint_step
from shelflake.llm.tiles import (
    TILE_KEY_COLUMNS,
    replicate_to_tiles,
    split_tile,
    spanning_edges,
)
from shelflake.operators.components import connected_components
from shelflake.operators.joins import lookup_join, add_group_aggregates
from shelflake.session import scratch_folder

_SKETCH_SCHEMA = (
    "node binary, weight double, shared double, bytes long, buckets array<long>, "
    "elements binary, idf binary"
)
_SIMILARITY_TOLERANCE = 1e-7
_SHINGLE_BATCH_SIZE = 256
_COLUMN_BATCH_SIZE = 2048
_TEXTS_PER_CHUNK = 1024


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_size: int = 5,
    idf_floor: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``text_digest``, ``cluster_id`` and a ``kept`` flag for each document.

    Texts match if they are equal, or if the weighted Jaccard similarity of their shingles is at
    least ``threshold``, ignoring case and punctuation. With the default bands, the false negative
    rate is one in 20,000 at a similarity of 0.8, and one in two million at 0.85. ``cluster_id`` is
    the smallest ``doc_id`` in the connected component, and that document is the one kept.

    The more near duplicates a text has, the more frequent their shared shingles are, so plain IDF
    would miss large clusters. Each shingle's IDF is therefore at least ``idf_floor`` times that of
    the rarest. With the defaults, an unweighted similarity of 8/9 is enough in a cluster of any
    size. Set ``idf_floor`` to 0 for plain IDF.

    A null text forms its own cluster. A text without words, such as the empty string, is clustered
    only with exact duplicates. Duplicate rows get the same result, non-null ids take precedence
    over null ids, and extra columns are ignored. ``block_bytes`` bounds memory per task and does
    not affect the result.
    """

    def sketch_text(text: WeightedText) -> dict | None:
        return _build_sketch(text, threshold, bands, band_size)

    sketches = map_weighted_texts(
        docs, sketch_text, _SKETCH_SCHEMA, shingle_words, idf_floor, block_bytes
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        sketches = checkpoint_step(sketches, within=scratch_dir)
        components = connected_components(
            _find_similarity_edges(sketches, threshold, block_bytes, scratch_dir)
        )
    nodes = checkpoint_step(docs.select("doc_id", digest(docs["text"]).alias("node")))
    null_text_id = when(col("node").isNull(), col("doc_id"))
    cluster_key = struct(coalesce("component", "node"), null_text_id).alias("group")
    clustered = lookup_join(nodes, components, ["node"]).select(
        "doc_id", "node", cluster_key
    )
    return add_group_aggregates(
        clustered, ["group"], cluster_id=F.min("doc_id")
    ).select(
        "doc_id",
        col("node").alias("text_digest"),
        "cluster_id",
        col("doc_id").eqNullSafe(col("cluster_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row per cluster from :func:`cluster_near_duplicates`, with its columns unchanged.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    clusters = cluster_near_duplicates(docs, **options)
    canonical_keys = clusters.filter("kept").select(
        struct("doc_id", "text_digest").alias("key")
    )
    join_key = struct("doc_id", digest(docs["text"]).alias("text_digest"))
    unique_docs = docs.select(
        join_key.alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return unique_docs.join(canonical_keys, "key", "left_semi").select("row.*")


def weighted_minhash_samples(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Draw ``num_samples`` consistent samples, as a row of shingle indices and one of weight levels.

    Random values are hashed from the shingle and sample number, so they are identical across texts.
    """
    exponential, gamma = _quantile_tables()
    seeds = mix64(np.arange(1, num_samples + 1, dtype=np.uint64))[:, None]
    sample_idx = np.arange(num_samples)
    min_priority = np.full(num_samples, np.inf)
    samples = np.zeros((2, num_samples), np.int64)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        draws = (
            mix64(seeds ^ shingles[batch]).view(np.uint16).reshape(num_samples, -1, 4)
        )
        rate = gamma[draws[..., 0]]
        shift = draws[..., 1] * np.float32(2**-16)
        scale = exponential[draws[..., 2]] + exponential[draws[..., 3]]
        level = np.floor(np.log(weights[batch], dtype=np.float32) / rate + shift)
        priority = np.log(scale) - rate * (level - shift + 1)
        min_idx = priority.argmin(axis=1)
        is_new_min = priority[sample_idx, min_idx] < min_priority
        min_priority[is_new_min] = priority[sample_idx, min_idx][is_new_min]
        samples[:, is_new_min] = np.stack(
            [start + min_idx, level[sample_idx, min_idx]]
        )[:, is_new_min]
    return samples


@cache
def _quantile_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of Exp(1) and Gamma(2, 1) variates for every 16-bit draw."""
    draws = np.arange(1 << 16, dtype=np.uint64)
    exponential = -np.log((draws + 0.5) / len(draws)).astype(np.float32)
    return exponential, exponential + exponential[np.argsort(mix64(draws))]


def _build_sketch(
    text: WeightedText, threshold: float, bands: int, band_size: int
) -> dict | None:
    """Build the sketch used to find and verify a text's matches, or ``None`` if none are possible.

    Only shingles that occur in other texts can match, so their share of the weight is an upper
    bound on similarity. Only those are stored, and bands that sampled a unique shingle are dropped.
    """
    weights = text.occurrences * text.idf.astype(float)
    is_shared = text.texts > 1
    shared_fraction = weights[is_shared].sum() / weights.sum()
    if shared_fraction < threshold - _SIMILARITY_TOLERANCE:
        return None
    shingle_idx, levels = weighted_minhash_samples(
        text.shingles, weights, bands * band_size
    )
    signature = mix64(text.shingles[shingle_idx] + levels.astype(np.uint64) * GOLDEN)
    signature = mix64(signature + np.arange(len(signature), dtype=np.uint64))
    buckets = signature.reshape(bands, -1).sum(axis=1).view(np.int64)
    # Treating each occurrence as a distinct element turns a sum of minima into a weighted intersection.
    counts = text.occurrences[is_shared]
    occurrence_idx = concat_ranges(np.zeros_like(counts), counts).astype(np.uint64)
    elements = np.repeat(text.shingles[is_shared], counts) + occurrence_idx
    idf = np.repeat(text.idf[is_shared], counts)
    return {
        "node": text.node,
        "weight": weights.sum(),
        "shared": shared_fraction,
        "bytes": elements.nbytes + idf.nbytes,
        "buckets": buckets[is_shared[shingle_idx].reshape(bands, -1).all(axis=1)],
        "elements": elements.tobytes(),
        "idf": idf.tobytes(),
    }


def _find_similarity_edges(
    sketches: DataFrame, threshold: float, chunk_bytes: int, scratch_dir: str
) -> DataFrame:
    """Return edges ``(a, b)`` that transitively connect all similar texts sharing an LSH bucket.

    Each bucket's members are first compared with its leader, the text with the highest fraction of
    shared weight. Those that match are connected through it, so a large cluster of near duplicates
    takes linear time. Unmatched members are then compared with all members, tile by tile.
    """
    chunk_fraction = greatest(col("bytes") / chunk_bytes, lit(1 / _TEXTS_PER_CHUNK))
    bucketed = add_group_aggregates(
        sketches.select("node", "shared", "bytes", explode("buckets").alias("bucket")),
        ["bucket"],
        size=count("*"),
        roster=bit_xor(xxhash64("node")),
        leader=F.max(struct("shared", "node"))["node"],
    )
    # Deduplicate buckets with identical members, since a very similar pair collides in most bands.
    members = checkpoint_step(
        bucketed.filter(col("size") > 1)
        .select(col("roster").alias("bucket"), "size", "leader", "node", "bytes")
        .distinct(),
        within=scratch_dir,
    )
    members_by_leader = members.select(
        col("leader").alias("bucket"), "node", "bytes"
    ).distinct()
    leader_tiles = replicate_to_tiles(
        members_by_leader, chunk_fraction, settled=col("node") != col("bucket")
    )
    leader_edges = checkpoint_step(
        _verify(leader_tiles, sketches, threshold), within=scratch_dir
    )
    leader_matches = leader_edges.selectExpr(
        "a AS node", "b AS leader", "true AS matched"
    )
    candidates = members.filter(col("size") > 2).join(
        leader_matches, ["node", "leader"], "left"
    )
    is_connected = col("matched").isNotNull() | (col("node") == col("leader"))
    candidates = candidates.select(
        "bucket", "node", "bytes", is_connected.alias("settled")
    )
    member_edges = _verify(
        replicate_to_tiles(candidates, chunk_fraction, col("settled")),
        sketches,
        threshold,
    )
    return leader_edges.unionByName(
        checkpoint_step(member_edges.distinct(), within=scratch_dir)
    )


def _verify(tiles: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Verify each tile's candidate pairs and link each text ``a`` to its component's first text ``b``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("chunk", "ascending"), ("node", "ascending")])
        left, right, pair_mask = split_tile(tile)
        if pair_mask.any():
            pair_mask &= (
                _weighted_jaccard_matrix(tile, left, right)
                >= threshold - _SIMILARITY_TOLERANCE
            )
        rows, columns = np.nonzero(pair_mask)
        a, b = spanning_edges(len(tile), left[rows], right[columns])
        return pa.table({"a": tile["node"].take(a), "b": tile["node"].take(b)})

    vectors = sketches.select("node", "weight", "elements", "idf")
    tile_vectors = tiles.select(*TILE_KEY_COLUMNS, "chunk", "node").join(
        vectors, "node"
    )
    return tile_vectors.groupBy(*TILE_KEY_COLUMNS).applyInArrow(
        verify_tile, "a binary, b binary"
    )


def _weighted_jaccard_matrix(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the pairwise weighted Jaccard similarity between the left and right rows."""
    elements, offsets = flatten_binary_column(tile["elements"].combine_chunks())
    order = np.argsort(elements.view(np.uint64), kind="stable")
    is_repeat = np.diff(elements.view(np.uint64)[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    is_shared = equals_prev | equals_next
    col_idx = np.cumsum(~equals_prev[is_shared]) - 1
    row_idx = np.repeat(np.arange(len(tile)), np.diff(offsets) // 8)[order[is_shared]]
    idf = flatten_binary_column(tile["idf"].combine_chunks())[0].view(np.float32)[
        order[is_shared]
    ]
    intersection = np.zeros((len(left), len(right)))
    num_cols = col_idx.max(initial=-1) + 1
    for start in range(0, num_cols, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(col_idx, [start, start + _COLUMN_BATCH_SIZE]))
        matrix = np.zeros((len(tile), min(_COLUMN_BATCH_SIZE, num_cols - start)))
        matrix[row_idx[batch], col_idx[batch] - start] = idf[batch]
        intersection += matrix[left] @ np.sign(matrix[right]).T
    weight = tile["weight"].to_numpy()
    return intersection / (weight[left, None] + weight[right] - intersection)
