"""NumPy and Arrow helpers for executor-side code. Nested lists are stored as flat values plus ``offsets``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each string. The input must not contain nulls."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def get_data_buffer(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of non-null strings."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        [binary.offset, binary.offset + len(binary)]
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[1]]


def iter_chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split all rows into consecutive slices of about ``target_size`` in total size, to bound task memory."""
    chunk_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // target_size)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    )
