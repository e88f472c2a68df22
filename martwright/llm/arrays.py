"""Helpers for ragged arrays, represented as a flat array of values plus group offsets."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def group_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each group. Empty groups sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def balanced_batches(sizes: np.ndarray, batch_size: int) -> list[slice]:
    """Split consecutive groups into as few similarly sized batches as `batch_size` allows."""
    offsets = sizes_to_offsets(sizes)
    targets = np.linspace(
        0, offsets[-1], math.ceil(offsets[-1] / batch_size), endpoint=False
    )
    bounds = sorted({0, *np.searchsorted(offsets, targets).tolist(), len(sizes)})
    return [slice(start, end) for start, end in pairwise(bounds)]


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), sizes_to_offsets(sizes)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_binary(strings: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the bytes and offsets of an Arrow string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def to_binary(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one byte string per group."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
