"""Minimizers (Roberts et al., 2004): keys shared by identical windows and most adjacent ones."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelflake.llm.arrays import (
    change_mask,
    flatten_binary_column,
    concat_ranges,
    mix64,
)

MIN_ANCHOR_LENGTH = 8


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor (minimizer).

    Each run is identified by its text index and the start offsets of its first and last windows.
    """

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    texts: pa.Array, window_size: int, anchor_length: int
) -> AnchorRuns:
    """Group the sliding windows of binary texts into runs that share an anchor.

    A window's anchor is the minimum hash of its ``anchor_length``-byte substrings (k-mers). Every
    window belongs to exactly one run. Two windows in a run can only be identical if ``recurs`` is
    set, meaning the anchor repeats in that run. Run length is capped, even for repetitive text.
    """
    data, offsets = flatten_binary_column(texts)
    n_kmers = window_size - anchor_length + 1
    hashes = _substring_hashes(
        np.append(data, np.zeros(window_size, np.uint8)), anchor_length
    )
    min_hashes, span = hashes, 1
    while span < n_kmers:
        shift = min(span, n_kmers - span)
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        span = span + shift
    is_start = change_mask(min_hashes)
    ties = np.flatnonzero((hashes[n_kmers - 1 :] == min_hashes) & ~is_start)
    n_windows = np.maximum(np.diff(offsets) - window_size + 1, 0)
    max_run = 32 * n_kmers
    n_splits = -(-n_windows // max_run)
    is_start[
        np.repeat(offsets[:-1], n_splits)
        + concat_ranges(np.zeros_like(n_splits), n_splits) * max_run
    ] = True
    is_start[offsets[:-1] + n_windows] = True
    edges = np.flatnonzero(is_start)
    text = np.searchsorted(offsets, edges[:-1], "right") - 1
    in_bounds = edges[:-1] - offsets[text] < n_windows[text]
    text = text[in_bounds]
    first = edges[:-1][in_bounds]
    last = edges[1:][in_bounds] - 1
    recurs = np.searchsorted(ties, last, "right") > np.searchsorted(
        ties, first, "right"
    )
    return AnchorRuns(
        text, first - offsets[text], last - offsets[text], min_hashes[first], recurs
    )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    hashes = mix64(uint64_view)
    span = MIN_ANCHOR_LENGTH
    while span < length:
        shift = min(span, length - span)
        combined = hashes[:-shift] * (mix64(np.array([span], np.uint64)) | 1)[0]
        combined += hashes[shift:]
        hashes, span = combined, span + shift
    return hashes
