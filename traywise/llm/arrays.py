"""Small NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from traywise.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, a bijection with full avalanche."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment ID, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment ID and its index within that segment."""
    ids = segment_ids(sizes)
    return ids, np.arange(len(ids)) - sizes_to_offsets(sizes)[ids]


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which all columns are constant."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each value, and the unique values in order of appearance."""
    return pd.factorize(values)


def count_unique_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted unique pairs of two arrays and their counts. Values must be below 2**31."""
    packed = np.sort(major.astype(np.int64) << 32 | minor)
    starts, counts = find_runs(packed)
    packed = packed[starts]
    return packed >> 32, packed & 0xFFFFFFFF, counts


def chunk_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split a sequence into slices of roughly ``target_weight``, without splitting an element."""
    starts, sizes = find_runs(sizes_to_offsets(weights)[:-1] // target_weight)
    return (slice(int(start), int(start + size)) for start, size in zip(starts, sizes))


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build an Arrow list array from consecutive segments of ``values``."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def from_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and segment sizes of a list array, treating nulls as empty."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values, column.value_lengths().fill_null(0).to_numpy()


def to_binary_array(values: np.ndarray, sizes: np.ndarray | None = None) -> pa.Array:
    """Build a binary array from segments of ``values``, or from its rows if ``sizes`` is omitted.

    The JVM transfers a blob in a single copy, whereas it converts an array element by element.
    """
    sizes = np.full(len(values), values.shape[1]) if sizes is None else sizes
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    data = pa.py_buffer(np.ascontiguousarray(values).ravel().view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), data]
    )


def from_binary_array(
    column: pa.Array, dtype: type | np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary or string array's values, and the segment sizes."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
