"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Documents are split into full-length pieces and one remainder. Planning needs only the histogram of
piece lengths, whose size is bounded by the sequence capacity. Spark then assigns the pieces to
their planned slots.
"""

import math
import os
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    from_json,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from shelflake.llm.arrays import (
    to_binary_column,
    iter_chunk_slices,
    concat_ranges,
    release_memory,
)
from shelflake.llm.steps import ship_package, encode_utf8, checkpoint_step
from shelflake.llm.tokens import encoder_for

DEFAULT_SEQUENCE_LENGTH = 2048

_CHUNK_BYTES = 4 << 20
_MIN_SHARD_SIZE = 512
_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian 32-bit
    integers); other columns are ignored. A null or empty text yields only the EOS token. Every row
    is treated as a document, including duplicates and rows with a null id. A document that fits in
    one sequence is not split.

    The tokenizer is read once, on the machine that submits the job. It defaults to
    ``byte_bpe_50k.json`` in the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    ship_package(docs.sparkSession)
    path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                token_ids, offsets = encoder_for(tokenizer_json.value).encode(
                    batch["text"][chunk]
                )
                token_ids = np.insert(token_ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][chunk], token_ids, np.diff(offsets) + 1, capacity
                )
                pa.default_memory_pool().release_unused()
        release_memory()

    text = encode_utf8(make_valid_utf8(docs["text"])).alias("text")
    return docs.select(docs["doc_id"].cast("long"), text).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def plan_sequences(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (piece lengths per sequence) and repeat counts that cover all pieces.

    Each pattern takes the longest remaining piece and the multiset that best fills the free space.
    Each iteration reduces the count of one length to below half, and below ``capacity``, so the
    number of iterations is bounded by the capacity regardless of the number of pieces.
    """
    remaining = {
        length: length_counts[length]
        for length in sorted(length_counts, reverse=True)
        if length_counts[length]
    }
    if not all(0 < length <= capacity for length in remaining):
        raise ValueError(f"Pieces must hold 1 to {capacity} tokens.")
    while remaining:
        longest = next(iter(remaining))
        pattern = _solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def pack_pieces(
    pieces: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``. Other columns pass through, except
    that existing ``sequence_id`` and ``offset`` columns are replaced. The layout is independent of
    partitioning; identical pieces are ordered arbitrarily. Empty input produces no sequences.
    """
    spark = pieces.sparkSession
    pieces = checkpoint_step(pieces.drop("sequence_id", "offset"), compression="zstd")
    length_counts = dict(pieces.groupBy("length").count().take(capacity + 1))
    slots = spark.createDataFrame(_build_slot_table(length_counts, capacity))
    ranked = _rank_within_length(pieces, length_counts, capacity)
    in_slot = col("rank").between(col("first_rank"), col("end_rank") - 1)
    return (
        ranked.join(broadcast(slots), "length")
        .filter(in_slot)
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``doc_ids``, their ``lengths`` and its padded ``ids``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
    lengths = np.minimum(doc_lengths[doc_idx] - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_idx],
            "ids": to_binary_column(
                token_ids, np.concatenate([[0], np.cumsum(lengths)])
            ),
        }
    )


def _solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter:
    """Find the multiset of lengths with the largest sum up to ``max_sum``, using a bitset.

    Lengths are given longest first and the search stops at the first exact fit, which saves short
    pieces for later sequences. Equal lengths are added in groups of 1, 2, 4, ... (binary splitting).
    """
    reachable, sum_mask = 1, (2 << max_sum) - 1
    steps = []
    for length, count in length_counts.items():
        count = min(count, max_sum // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & sum_mask
            count = count - group_size
            group_size = group_size * 2
        if reachable >> max_sum:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def _build_slot_table(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Map each length's rank ranges to slots. As with the plan, the capacity bounds the table size."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, repeats in plan_sequences(length_counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            rows.append(
                (length, first_rank, next_rank[length], sequence_id, count, offset)
            )
            offset += count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def _rank_within_length(
    pieces: DataFrame, length_counts: Mapping[int, int], capacity: int
) -> DataFrame:
    """Assign zero-based ranks within each piece length, sharding frequent lengths to avoid skew."""
    sizes = [length_counts.get(length, 1) for length in range(capacity + 1)]
    shards_per_length = [
        math.ceil(size / max(_MIN_SHARD_SIZE, math.isqrt(size))) for size in sizes
    ]
    shard_count = from_json(lit(str(shards_per_length)), "array<int>")[
        col("length").cast("int")
    ]
    sharded = pieces.select(
        "length",
        pmod(xxhash64("doc_id", "start"), shard_count).alias("shard"),
        struct("*").alias("piece"),
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_offsets = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_offsets.select(
        "length", "shard", (running_total - col("count")).alias("before")
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("piece")
    )
    return (
        sharded.withColumn("place", rank_in_shard)
        .join(shard_offsets, ["length", "shard"])
        .select("piece", "length", (col("before") + col("place") - 1).alias("rank"))
    )
