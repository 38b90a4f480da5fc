"""Flat-array building blocks for the work inside a task.

Ragged data is held as one array of values with its *bounds*: item ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The golden-ratio multiplier and the two finalising multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FINALISER_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs of consecutive rows that are equal in all columns."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of set flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def iter_batch_slices(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive slices of the items, each holding less than ``size`` values beside those of its last item."""
    return (
        slice(start, end)
        for start, end in pairwise(find_run_offsets(bounds[:-1] // size).tolist())
    )


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def hashed(*columns: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of some integer columns."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        state += column.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
        for shift, multiplier in zip((30, 27), _FINALISER_MULTIPLIERS, strict=True):
            state ^= state >> shift
            state *= multiplier
        state ^= state >> 31
    return state


def overlapping_words(values: np.ndarray) -> np.ndarray:
    """A view of the eight bytes that start at each item, as far as eight are left."""
    count = max(len(values) - 8 // values.itemsize + 1, 0)
    return np.ndarray(count, "<u8", values, strides=(values.itemsize,))


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and the bounds of a text or binary column without nulls."""
    texts = whole(texts.cast(pa.large_binary()))
    if not len(texts):
        return np.empty(0, np.uint8), lengths_to_offsets([])
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and the bounds of a column of number lists without nulls."""
    lists = whole(lists)
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def remove_byte_ranges(
    data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Remove sorted, disjoint ranges from flat texts. Returns each text's ranges in its own offsets, and its rest."""
    own = np.searchsorted(starts, bounds)
    origins = np.repeat(bounds[:-1], np.diff(own))
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
    stays = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    spans = to_list_array(
        to_struct_array(start=starts - origins, end=ends - origins), own
    )
    return spans, to_binary_array(
        data[stays], bounds - lengths_to_offsets(ends - starts)[own]
    )


def release_memory() -> None:
    """Hand freed buffers back to the system. Arrow would keep them, and a worker outlives its tasks."""
    pa.default_memory_pool().release_unused()
