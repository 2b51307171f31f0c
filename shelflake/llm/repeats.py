"""Exact substring deduplication: remove long byte sequences that occur more than once in a corpus.

A suffix array of the whole corpus would not fit on one machine, so the text is partitioned such
that identical windows are always co-located. Each window gets a content-defined anchor. Text whose
anchor occurs only once is guaranteed to be unique and is not shuffled. The rest is split into
segments, keyed by anchor, and compared byte by byte in small Burrows-Wheeler indexes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from shelflake.llm.anchors import MIN_ANCHOR_LENGTH, find_anchor_runs
from shelflake.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    change_mask,
    flatten_binary_column,
    iter_chunk_slices,
    concat_ranges,
    mix64,
)
from shelflake.llm.burrows_wheeler import compute_lcp_array, sort_rotations
from shelflake.llm.steps import (
    digest,
    document_key,
    ship_package,
    encode_utf8,
    checkpoint_step,
)
from shelflake.operators.joins import lookup_join

_DOC_KEY_SCHEMA = "doc struct<id: long, mark: long>"
_SEGMENT_SCHEMA = f"{_DOC_KEY_SCHEMA}, start long, key long, body binary"
_CHUNK_BYTES = 1 << 16
_INDEX_BYTES = 1 << 18
_REGION_BYTES = 1 << 14
_RARE_ANCHOR_THRESHOLD = 64


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 200, key_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every repeated substring of at least ``min_length`` bytes from each ``text``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    ``(start, end)`` byte offsets, and the remaining bytes in ``kept``. A span boundary may fall
    inside a multi-byte character. All occurrences are removed, including overlapping ones within
    a text. Matches never cross document boundaries.

    Null texts are treated as empty, and texts shorter than ``min_length`` are unchanged. Every row
    counts as a document, so duplicate rows match each other in full. IDs may be null; other columns
    are ignored. ``key_bytes`` limits how much text one index loads at once and does not affect
    the result.
    """
    if min_length < MIN_ANCHOR_LENGTH:
        raise ValueError(f"min_length must be at least {MIN_ANCHOR_LENGTH}.")
    ship_package(docs.sparkSession)
    bodies = docs.select(
        document_key(docs).alias("doc"), encode_utf8(docs["text"]).alias("body")
    )
    anchor_length = max(MIN_ANCHOR_LENGTH, 1 << (min_length // 3).bit_length() - 1)
    segments = _find_candidate_segments(bodies, min_length, anchor_length)
    segments = _split_skewed_keys(segments, min_length, anchor_length, key_bytes)
    repeated_spans = (
        segments.groupBy("key", "digest", "body")
        .agg(count("*").alias("copies"))
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(
            lambda batches: (
                _find_repeated_spans(block, min_length)
                for block in _iter_index_blocks(batches)
            ),
            "key long, digest binary, spans array<struct<start: long, end: long>>",
        )
    )
    span = struct(
        *[
            (col("start") + col("span")[field]).alias(field)
            for field in ("start", "end")
        ]
    )
    doc_spans = checkpoint_step(
        segments.drop("body")
        .join(repeated_spans, ["key", "digest"])
        .select("doc", "start", explode("spans").alias("span"))
        .groupBy("doc")
        .agg(collect_set(span).alias("spans"))
        .select(
            "doc",
            *[sort_array(f"spans.{field}").alias(field) for field in ("start", "end")],
        )
        .select("doc", _merge_spans(col("start"), col("end")).alias("spans"))
    )
    with_spans = bodies.join(doc_spans, "doc", "left").withColumn(
        "spans", coalesce("spans", array())
    )
    return with_spans.select(
        col("doc.id").alias("doc_id"),
        octet_length("body").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(col("body"), col("spans")).alias("kept"),
    )


def _find_candidate_segments(
    bodies: DataFrame, window_length: int, anchor_length: int
) -> DataFrame:
    """Return text segments covering every window whose anchor occurs more than once.

    A rare anchor is keyed by the region in which it first occurs. The anchors of a copied passage
    then share a key, so the passage is shuffled as one segment instead of many overlapping ones.
    """

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["body"], _CHUNK_BYTES):
                runs = find_anchor_runs(
                    batch["body"][chunk], window_length, anchor_length
                )
                yield pa.record_batch(
                    {
                        "doc": batch["doc"][chunk].take(runs.text),
                        "first": runs.first.astype(np.int32),
                        "last": runs.last.astype(np.int32),
                        "anchor": runs.anchor.view(np.int64),
                        "recurs": runs.recurs,
                    }
                )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["body"], _INDEX_BYTES):
                yield _merge_overlapping_runs(batch[chunk], window_length)

    schema = f"{_DOC_KEY_SCHEMA}, first int, last int, anchor long, recurs boolean"
    runs = checkpoint_step(bodies.mapInArrow(extract_runs, schema))
    region = xxhash64("doc", floor(col("first") / _REGION_BYTES))
    key = when(col("seen") <= _RARE_ANCHOR_THRESHOLD, col("region")).otherwise(
        col("anchor")
    )
    anchor_keys = (
        runs.groupBy("anchor")
        .agg(
            F.sum(1 + col("recurs").cast("int")).alias("seen"),
            F.min(region).alias("region"),
        )
        .filter(col("seen") > 1)
        .select("anchor", key.alias("key"))
    )
    candidates = lookup_join(
        runs, anchor_keys.hint("shuffle_hash"), ["anchor"], "inner"
    ).groupBy("doc")
    candidates = candidates.agg(
        collect_set(struct("key", "first", "last")).alias("runs")
    )
    return bodies.join(checkpoint_step(candidates), "doc").mapInArrow(
        extract_segments, _SEGMENT_SCHEMA
    )


def _merge_overlapping_runs(
    batch: pa.RecordBatch, window_length: int
) -> pa.RecordBatch:
    """Merge overlapping runs with the same text, key and region into one segment."""
    text_idx = pc.list_parent_indices(batch["runs"]).to_numpy()
    key, first, last = (field.to_numpy() for field in batch["runs"].flatten().flatten())
    order = np.lexsort([first, key, text_idx])
    text_idx = text_idx[order] - text_idx[0]
    key = key[order]
    first = first[order]
    last = last[order]
    is_start = change_mask(text_idx, key, first // _REGION_BYTES) | (
        first > np.roll(last, 1) + window_length
    )
    ends = last[np.roll(is_start, -1)] + window_length
    return _build_segment_batch(
        batch, text_idx[is_start], first[is_start], ends, key[is_start]
    )


def _build_segment_batch(
    batch: pa.RecordBatch,
    text_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    key: np.ndarray,
) -> pa.RecordBatch:
    data, offsets = flatten_binary_column(batch["body"])
    base_offset = (
        batch["start"].to_numpy()[text_idx]
        if "start" in batch.schema.names
        else np.int64(0)
    )
    content = data[concat_ranges(offsets[text_idx] + start, end - start)]
    return pa.record_batch(
        {
            "doc": batch["doc"].take(text_idx),
            "start": base_offset + start,
            "key": key,
            "body": to_binary_column(content, lengths_to_offsets(end - start)),
        }
    )


def _split_skewed_keys(
    segments: DataFrame, window_length: int, anchor_length: int, max_bytes: int
) -> DataFrame:
    """Split keys with over ``max_bytes`` of distinct text, using progressively longer anchors.

    Identical windows still share a key. Once the anchor covers the whole window, each key
    corresponds to a single string.
    """
    balanced_parts = []
    while True:
        segments = checkpoint_step(segments.withColumn("digest", digest(col("body"))))
        distinct_segments = segments.select(
            "key", "digest", octet_length("body").alias("n")
        ).distinct()
        key_sizes = distinct_segments.groupBy("key").agg(F.sum("n").alias("load"))
        skewed_keys = checkpoint_step(
            key_sizes.filter(col("load") > max_bytes).select("key")
        )
        if anchor_length == window_length or skewed_keys.isEmpty():
            return reduce(DataFrame.unionByName, balanced_parts, segments)
        balanced_parts.append(segments.join(skewed_keys, "key", "left_anti"))
        anchor_length = window_length - (window_length - anchor_length) // 3
        segments = _resegment(
            segments.join(skewed_keys, "key", "left_semi"), window_length, anchor_length
        )


def _resegment(
    segments: DataFrame, window_length: int, anchor_length: int
) -> DataFrame:
    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["body"], _REGION_BYTES):
                runs = find_anchor_runs(
                    batch["body"][chunk], window_length, anchor_length
                )
                parent_key = batch["key"][chunk].to_numpy()[runs.text].view(np.uint64)
                key = (mix64(parent_key) + runs.anchor).view(np.int64)
                yield _build_segment_batch(
                    batch[chunk], runs.text, runs.first, runs.last + window_length, key
                )

    return segments.mapInArrow(split_segments, _SEGMENT_SCHEMA)


def _iter_index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted segments into index-sized blocks, never splitting a key across blocks."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        key_starts = np.flatnonzero(change_mask(rows["key"].to_numpy()))
        byte_offsets = lengths_to_offsets(pc.binary_length(rows["body"]).to_numpy())[
            key_starts
        ]
        block_starts = key_starts[change_mask(byte_offsets // _INDEX_BYTES)].tolist()
        yield from (rows[start:end] for start, end in pairwise(block_starts))
        pending = [rows[block_starts[-1] :]]
    yield from pending


def _find_repeated_spans(block: pa.RecordBatch, window_length: int) -> pa.RecordBatch:
    """Index a block of distinct segments and return the spans of windows repeated within a key."""
    data, offsets = flatten_binary_column(block["body"])
    order = sort_rotations(data, window_length)
    window_id = np.cumsum(
        compute_lcp_array(data[order - 1], window_length) < window_length,
        dtype=np.int32,
    )
    lengths = np.diff(offsets)
    segment_idx = np.repeat(np.arange(len(block), dtype=np.int32), lengths)
    in_bounds = np.ones(len(data), bool)
    in_bounds[
        concat_ranges(
            offsets[1:] - window_length + 1, np.full(len(block), window_length - 1)
        )
    ] = False
    sorted_in_bounds = in_bounds[order]
    order = order[sorted_in_bounds]
    window_id = window_id[sorted_in_bounds]
    window_segment = segment_idx[order]
    # Identical windows are sorted by position, so those with the same key are adjacent.
    matches_prev = ~change_mask(window_id, block["key"].to_numpy()[window_segment])
    is_repeated = np.zeros(len(data) + 1, bool)
    is_repeated[order + 1] = (
        matches_prev
        | np.roll(matches_prev, -1)
        | (block["copies"].to_numpy() > 1)[window_segment]
    )
    run_starts, run_ends = (
        np.flatnonzero(is_repeated[1:] != is_repeated[:-1]).reshape(-1, 2).T
    )
    base_offset = offsets[segment_idx[run_starts]]
    span_bounds = [run_starts - base_offset, run_ends - 1 + window_length - base_offset]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    span_lists = pa.ListArray.from_arrays(
        np.searchsorted(run_starts, offsets).astype(np.int32), spans
    )
    result = pa.record_batch(
        {"key": block["key"], "digest": block["digest"], "spans": span_lists}
    )
    return result.filter(pc.greater(pc.list_value_length(span_lists), 0))


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted start and end offsets."""
    return zip_with(
        F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        ),
        F.filter(ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(body: Column, spans: Column) -> Column:
    gaps = zip_with(
        array_prepend(spans["end"], lit(0).cast("long")),
        array_append(spans["start"], octet_length(body).cast("long")),
        lambda start, end: substring(body, start + 1, end - start).cast("string"),
    )
    # array_join only accepts strings; casting between binary and string preserves the bytes.
    return array_join(gaps, "").cast("binary")
