"""NumPy and Arrow helpers for the work inside tasks."""

import ctypes
import platform
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def release_memory() -> None:
    """Give freed memory back to the system, as a worker outlives its task and would sit on it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value; different values stay different."""
    mixed = values * _FIRST
    mixed ^= mixed >> 32
    mixed *= _SECOND
    mixed ^= mixed >> 29
    return mixed


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where consecutive parts of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before. The first one does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def iter_chunk_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Cut a binary column into runs of about ``size`` bytes. A value is never divided."""
    lengths = pc.binary_length(values).to_numpy()
    starts = np.flatnonzero(change_mask(lengths_to_offsets(lengths)[:-1] // size))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def flatten_binary_column(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column without nulls, and the bounds of its values among them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column that holds the raw bytes of ``values`` between consecutive bounds."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
