"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

Distinct texts are hash-partitioned into blocks of a few megabytes. Each block sends its sorted
shingle hashes and their partial counts to the owners of their hash ranges, and receives the global
counts in the same order. Shingles are therefore shuffled in packed arrays at under eight bytes
each, and even a shingle that occurs in every text is sent only once per block.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelflake.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    change_mask,
    flatten_binary_column,
    iter_chunk_slices,
    release_memory,
)
from shelflake.llm.steps import digest, ship_package, encode_utf8
from shelflake.llm.words import CHUNK_BYTES, ngram_hashes, word_hashes

BLOCK_BYTES = 4 << 20


class WeightedText(NamedTuple):
    """A distinct text's shingles in ascending order, with their term and document frequencies."""

    node: bytes
    shingles: np.ndarray
    occurrences: np.ndarray
    texts: np.ndarray
    idf: np.ndarray


def map_weighted_texts(
    docs: DataFrame,
    row_fn: Callable[[WeightedText], dict | None],
    schema: str,
    shingle_size: int,
    idf_floor: float,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``row_fn`` to each distinct text with at least one word and return the resulting rows.

    A text with fewer than ``shingle_size`` words forms a single shingle. A shingle found in ``n``
    distinct texts, among ``N`` documents with non-null text, has IDF ``1 + ln((1 + N) / (1 + n))``.
    Exact duplicates do not increase ``n``, so a heavily duplicated text is not mistaken for
    boilerplate. The IDF is then rescaled linearly so that 0 maps to ``idf_floor`` and the IDF of a
    shingle found in only one text maps to 1.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("text").dropna()
    num_docs, total_bytes = texts.agg(
        count("*"), F.sum(octet_length("text") + 64)
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_requests(block: pa.Table) -> pa.Table:
        requests = _build_doc_freq_requests(block, shingle_size, owners=num_blocks)
        release_memory()
        return requests

    def map_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        rows = map(
            row_fn,
            _iter_weighted_texts(block, responses, shingle_size, num_docs, idf_floor),
        )
        result = pa.Table.from_pylist([row for row in rows if row], arrow_schema)
        release_memory()
        return result

    by_block = (
        texts.select(
            digest(col("text")).alias("node"), encode_utf8(col("text")).alias("text")
        )
        .mapInArrow(_hash_words, "node binary, words binary")
        .withColumn("block", pmod(xxhash64("node"), lit(num_blocks)))
        .repartition("block")
        .distinct()
        .groupBy("block")
    )
    responses = (
        by_block.applyInArrow(
            build_requests, "block long, owner long, hashes binary, n binary"
        )
        .groupBy("owner")
        .applyInArrow(_compute_doc_freqs, "block long, owner long, n binary")
    )
    return by_block.cogroup(responses.groupBy("block")).applyInArrow(map_block, schema)


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.take(
            pc.index_in(pc.unique(batch["node"]), value_set=batch["node"])
        )
        for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES):
            words, offsets = word_hashes(batch["text"][chunk])
            columns = {
                "node": batch["node"][chunk],
                "words": to_binary_column(words, offsets),
            }
            yield pa.record_batch(columns).filter(np.diff(offsets) > 0)
    release_memory()


def _count_shingles(
    block: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their term frequencies, and the per-text offsets."""
    texts = [np.frombuffer(words, np.uint32) for words in block["words"].to_pylist()]
    hashes_by_text = [
        np.sort(ngram_hashes(words, min(shingle_size, len(words)))) for words in texts
    ]
    offsets = lengths_to_offsets([len(hashes) for hashes in hashes_by_text])
    shingles = np.concatenate(hashes_by_text)
    is_first = change_mask(shingles)
    is_first[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_first)
    return (
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
        np.searchsorted(run_starts, offsets),
    )


def _build_doc_freq_requests(
    block: pa.Table, shingle_size: int, owners: int
) -> pa.Table:
    hashes, doc_freqs = np.unique(
        _count_shingles(block, shingle_size)[0], return_counts=True
    )
    owner = ((hashes >> 32) * np.uint64(owners) >> 32).astype(np.int64)
    offsets = np.append(np.flatnonzero(change_mask(owner)), len(owner))
    # Sorted hashes share their high bytes, so transposing them into byte planes aids compression.
    byte_planes = hashes.view(np.uint8).reshape(-1, 8)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(offsets) - 1),
            "owner": owner[offsets[:-1]],
            "hashes": [
                byte_planes[start:end].T.tobytes() for start, end in pairwise(offsets)
            ],
            "n": to_binary_column(doc_freqs.astype(np.float32), offsets),
        }
    )


def _compute_doc_freqs(questions: pa.Table) -> pa.Table:
    byte_planes = [
        np.frombuffer(part, np.uint8) for part in questions["hashes"].to_pylist()
    ]
    hashes = np.concatenate(
        [part.reshape(8, -1).T.ravel() for part in byte_planes]
    ).view(np.uint64)
    counts, offsets = flatten_binary_column(questions["n"].combine_chunks())
    ranks = _dense_ranks(hashes)
    totals = np.bincount(ranks, counts.view(np.float32))[ranks].astype(np.float32)
    doc_freqs = to_binary_column(totals, offsets // totals.itemsize)
    return questions.select(["block", "owner"]).append_column("n", doc_freqs)


def _iter_weighted_texts(
    block: pa.Table,
    responses: pa.Table,
    shingle_size: int,
    num_docs: int,
    idf_floor: float,
) -> Iterator[WeightedText]:
    shingles, term_freqs, offsets = _count_shingles(block, shingle_size)
    totals = flatten_binary_column(responses.sort_by("owner")["n"].combine_chunks())[
        0
    ].view(np.float32)
    doc_freqs = totals[_dense_ranks(shingles)]
    max_idf = 1 + math.log((1 + num_docs) / 2)
    normalized_idf = (
        1 + np.log((1 + num_docs) / (1 + doc_freqs.astype(float)))
    ) / max_idf
    idf = (idf_floor + (1 - idf_floor) * normalized_idf).astype(np.float32)
    for node, (start, end) in zip(block["node"].to_pylist(), pairwise(offsets)):
        span = slice(start, end)
        yield WeightedText(
            node, shingles[span], term_freqs[span], doc_freqs[span], idf[span]
        )


def _dense_ranks(hashes: np.ndarray) -> np.ndarray:
    """Return each hash's zero-based dense rank. Uses merge sort to exploit presorted runs."""
    order = np.argsort(hashes, kind="stable")
    ranks = np.empty(len(hashes), np.int64)
    ranks[order] = np.cumsum(change_mask(hashes[order])) - 1
    return ranks
