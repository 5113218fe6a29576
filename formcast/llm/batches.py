"""Split and coalesce Arrow batches so that a task's memory usage is independent of partition size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices with about ``target_bytes`` of text each. Individual texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = run_starts((np.cumsum(lengths) - lengths) // target_bytes).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``target_bytes`` of data in ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch[column], target_bytes)
    )


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    column: str,
    target_bytes: int = SLICE_BYTES,
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Like ``split_batches``, but also split by the integer ``key`` column and yield ``(key value, batch)`` pairs."""
    for batch in batches:
        keys = batch[key].to_numpy()
        for value in np.unique(keys).tolist():
            yield from (
                (value, part)
                for part in split_batches(
                    [batch.filter(keys == value)], column, target_bytes
                )
            )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive small batches until they reach about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.get_total_buffer_size() + 1024
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key``, splitting at a group boundary once at least ``min_rows`` are buffered."""
    buffer, buffered_rows, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy(zero_copy_only=False)
        start = 0
        for boundary in run_starts(keys)[int(keys[0] == last_key) :].tolist():
            if buffered_rows + boundary - start >= min_rows:
                yield (
                    pa.concat_batches([*buffer, batch[start:boundary]])
                    if buffer
                    else batch[start:boundary]
                )
                buffer, buffered_rows, start = [], 0, boundary
        buffer.append(batch[start:])
        buffered_rows = buffered_rows + len(batch) - start
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)


def release_memory() -> None:
    """Release freed memory to the OS. In a reused worker, Arrow and glibc would each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at zero and ending with the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
