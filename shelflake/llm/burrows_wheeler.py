"""Longest common prefix (LCP) arrays from the Burrows-Wheeler transform (BWT) of a byte block.

Uses the breadth-first algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013), capped at a
maximum prefix length. Rotations therefore only need to be sorted by that many leading bytes.
"""

import numpy as np

from shelflake.llm.arrays import change_mask, concat_ranges

_RADIX_DEPTH = 14


def sort_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of cyclic ``data``, stably sorted by the first ``depth`` bytes."""
    pairs = data.astype(np.uint16) << 8 | np.roll(data, -1)
    prefix_len = min(depth, _RADIX_DEPTH)
    digits = [
        np.roll(pairs, -min(offset, prefix_len - 2))
        for offset in range(0, prefix_len, 2)
    ]
    order = np.lexsort(digits[::-1])
    changed = change_mask(*[digit.take(order) for digit in digits])
    ranks = np.empty(len(data), np.int32)
    while prefix_len < depth:
        shift = min(prefix_len, depth - prefix_len)
        keys = np.cumsum(changed)
        ranks[order] = keys
        keys <<= 32
        keys |= np.roll(ranks, -shift).take(order)
        perm = np.argsort(keys, kind="stable")
        order, changed, prefix_len = (
            order.take(perm),
            change_mask(keys.take(perm)),
            prefix_len + shift,
        )
    return order


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation and its predecessor, capped at ``max_lcp``.

    Level ``n`` contains the intervals of rows that share an ``n``-byte prefix. Backward extension
    by each byte produces the next level. An interval with a previously unvisited end position
    marks an LCP of exactly ``n``, and only those intervals are extended further.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[order] = np.arange(size)
    is_bucket_start = change_mask(bwt[order])
    prev_occurrence[order] = np.where(is_bucket_start, -1, np.roll(order, 1))
    next_occurrence[order] = np.where(
        np.roll(is_bucket_start, -1), size, np.roll(order, -1)
    )
    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([[0], [size]], np.int32)
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # A byte's first and last occurrences in an interval map to the extended interval's bounds.
        first_rows = rows[prev_occurrence.take(rows) < starts.repeat(widths)]
        last_rows = rows[next_occurrence.take(rows) >= ends.repeat(widths)]
        starts = np.sort(lf_mapping.take(first_rows))
        ends = np.sort(lf_mapping.take(last_rows)) + 1
        unvisited = lcp.take(ends) == max_lcp
        starts, ends = starts[unvisited], ends[unvisited]
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:-1]
