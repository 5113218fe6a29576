"""Shuffle large numbers of small integer records as compressed blocks, one per map batch and shard.

One Spark row per n-gram takes about ten times the size of its payload. Spark still partitions, sorts and transfers
the blocks, and recomputes them when an executor is lost.
"""

from __future__ import annotations

import marshal
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from formcast.llm.batches import run_starts
from formcast.llm.words import mix64

SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {"group": pa.int32(), "shard": pa.int32(), "data": pa.binary()}
)
_MERGE_THRESHOLD_RECORDS = 1 << 20

Columns = list[np.ndarray]


def serialize_columns(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Serialize and compress columns, delta-encoding the keys and byte-shuffling every column."""
    return zstandard.compress(
        marshal.dumps(
            [_encode_column(column) for column in (np.diff(keys, prepend=0), *values)]
        ),
        1,
    )


def deserialize_columns(data: bytes) -> Columns:
    deltas, *values = (
        _decode_column(*column) for column in marshal.loads(zstandard.decompress(data))
    )
    return [np.cumsum(deltas), *values]


def _encode_column(column: np.ndarray) -> tuple:
    """Byte-shuffle a column. Floats are dictionary-encoded first: they compress poorly, but a few values dominate."""
    if column.dtype.kind == "f":
        distinct, indices, counts = np.unique(
            column, return_inverse=True, return_counts=True
        )
        by_frequency = np.argsort(-counts)
        return (
            column.dtype.str,
            distinct[by_frequency].tobytes(),
            _encode_column(np.argsort(by_frequency).astype(np.int32)[indices]),
        )
    return (
        column.dtype.str,
        np.ascontiguousarray(column)
        .view(np.uint8)
        .reshape(-1, column.itemsize)
        .T.tobytes(),
        None,
    )


def _decode_column(
    dtype: str, data: bytes, encoded_indices: tuple | None
) -> np.ndarray:
    if encoded_indices:
        return np.frombuffer(data, dtype)[_decode_column(*encoded_indices)]
    return (
        np.frombuffer(data, np.uint8)
        .reshape(np.dtype(dtype).itemsize, -1)
        .T.copy()
        .view(dtype)
        .ravel()
    )


def hash_to_shard(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )


def partition_into_blocks(
    group: int, shard_ids: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Build one block per non-empty shard, preserving record order within each shard."""
    order = np.argsort(shard_ids, kind="stable")
    shard_starts = run_starts(shard_ids[order])
    spans = pairwise([*shard_starts.tolist(), len(order)])
    data = [
        serialize_columns(*(column[order[start:stop]] for column in columns))
        for start, stop in spans
    ]
    return pa.record_batch(
        [[group] * len(data), shard_ids[order[shard_starts]].astype(np.int32), data],
        SHUFFLE_BLOCK_SCHEMA,
    )


def shuffle_blocks(blocks: DataFrame, *sort_cols: str) -> DataFrame:
    return blocks.repartition("group", "shard").sortWithinPartitions(
        "group", "shard", *sort_cols
    )


def iter_block_groups(
    batches: Iterable[pa.RecordBatch], *sort_cols: str
) -> Iterator[tuple[tuple, Iterator[Columns]]]:
    """Yield each ``(group, shard, *sort_cols)`` key in the shuffled input with a lazy iterator over its blocks."""
    key_cols = ["group", "shard", *sort_cols]
    rows = (
        row
        for batch in batches
        for row in zip(zip(*batch.select(key_cols).to_pydict().values()), batch["data"])
    )
    for key, blocks in groupby(rows, itemgetter(0)):
        yield key, (deserialize_columns(data.as_py()) for _, data in blocks)


def summed(keys: np.ndarray, *values: np.ndarray) -> Columns:
    """Return the sorted distinct keys and the per-key sum of each value column."""
    order = np.argsort(keys)
    key_starts = run_starts(keys[order])
    return [
        keys[order[key_starts]],
        *(np.add.reduceat(column[order], key_starts) for column in values),
    ]


def merge_blocks(
    blocks: Iterable[Columns], reducer: Callable[..., Columns] = summed
) -> Columns:
    """Aggregate one or more blocks by key. Memory use scales with the number of distinct keys, not of blocks."""
    buffer = []
    n_buffered = 0
    threshold = _MERGE_THRESHOLD_RECORDS
    for columns in blocks:
        buffer.append(columns)
        n_buffered += len(columns[0])
        if n_buffered > threshold:
            buffer = [reducer(*map(np.concatenate, zip(*buffer)))]
            n_buffered = len(buffer[0][0])
            threshold = max(threshold, 2 * n_buffered)
    return reducer(*map(np.concatenate, zip(*buffer)))
