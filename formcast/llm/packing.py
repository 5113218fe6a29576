"""Best-fit packing of documents into training sequences, splitting only documents that exceed the sequence length."""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from formcast.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    release_memory,
    split_batches,
)
from formcast.llm.bin_search import best_fit_decreasing, improve_packing
from formcast.llm.frames import map_batches, map_groups, stored
from formcast.llm.tokens import TextEncoder

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PLACEMENT_SCHEMA = pa.schema(
    {"row": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
)


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``eos_token_id``, and split the result into chunks of ``capacity`` tokens.

    Only a document's first chunk may be shorter. Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``
    (token offset in the document), ``length`` and ``ids`` (little-endian uint32); other columns are dropped.
    Null or empty text yields only the EOS token. Each row is a separate document, even if its id is null or duplicated.
    """
    # The tokenizer is a single fixed-size file. Python workers reuse the broadcast value across tasks, which also
    # preserves the encoder's cache.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", 2 << 20):
            if "encoder" not in tokenizer_bc.value:
                tokenizer_bc.value["encoder"] = TextEncoder(
                    tokenizer_bc.value["definition"]
                )
            ids, offsets = tokenizer_bc.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id).astype("<u4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            n_chunks = -(-doc_lengths // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
            ends = doc_lengths[doc_idx] - capacity * (n_chunks[doc_idx] - 1 - chunk_idx)
            lengths = np.minimum(ends, capacity)
            id_bytes = binary_array(ids, 4 * lengths_to_offsets(lengths))
            yield pa.record_batch(
                [
                    batch["doc_id"].take(doc_idx),
                    chunk_idx,
                    ends - lengths,
                    lengths,
                    id_bytes,
                ],
                _CHUNK_SCHEMA,
            )
            release_memory()

    return map_batches(
        docs.select(col("doc_id").cast("long"), "text"), chunk_batches, _CHUNK_SCHEMA
    )


def pack_chunks(chunks: DataFrame, capacity: int, pool_size: int = 32_768) -> DataFrame:
    """Bin-pack rows by ``length`` into as few sequences as the heuristic finds; add ``sequence_id`` and ``offset``.

    A full-length chunk gets its own sequence. Shorter chunks are hash-partitioned into pools of about ``pool_size``
    rows, each packed independently using only the lengths. Offsets are contiguous from 0. Duplicate rows are placed
    individually. Rows whose length is null or not between 1 and ``capacity`` are kept, with null in both columns.
    """
    fields = struct("*").alias("fields")
    indexed = chunks.drop("sequence_id", "offset").select(
        fields, monotonically_increasing_id().alias("row")
    )
    indexed = stored(indexed, "pieces")
    length = col("fields.length").cast("long")
    short_chunks = indexed.filter(length.between(1, capacity - 1)).select(
        "row", length.alias("length")
    )
    pool_id = pmod(
        xxhash64("row"), lit(max(1, math.ceil(short_chunks.count() / pool_size)))
    )
    placements = map_groups(
        short_chunks.withColumn("pool", pool_id),
        "pool",
        lambda pool: _pack_pool(pool, capacity),
        _PLACEMENT_SCHEMA,
    )

    is_full = length.eqNullSafe(capacity)
    packed = (
        indexed.filter(~is_full)
        .join(placements, "row", "left")
        .select("fields.*", "sequence_id", "offset")
    )
    return packed.union(indexed.filter(is_full).select("fields.*", "row", lit(0)))


def _pack_pool(pool: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    """Bin-pack one pool, using the row id of each sequence's first chunk as its sequence id."""
    pool = pool.sort_by([("length", "ascending"), ("row", "ascending")])
    bins = improve_packing(
        best_fit_decreasing(pool["length"].to_pylist(), capacity), capacity
    )
    lengths = np.array([size for sizes in bins for size in sizes])
    counts = np.array([len(sizes) for sizes in bins])
    row_ids = np.empty(len(pool), np.int64)
    row_ids[np.argsort(lengths, kind="stable")] = pool["row"].to_numpy()
    bin_starts = np.repeat(lengths_to_offsets(counts)[:-1], counts)
    offsets = lengths_to_offsets(lengths)[:-1]
    return pa.record_batch(
        [row_ids, row_ids[bin_starts], offsets - offsets[bin_starts]], _PLACEMENT_SCHEMA
    )


def assemble_sequences(packed: DataFrame, capacity: int) -> DataFrame:
    """Aggregate the output of ``pack_chunks(chunk_documents(...))`` into one row per training sequence.

    Returns ``sequence_id``, ``doc_ids`` and ``lengths`` (in chunk order, for attention masks), ``n_tokens``
    and ``ids``. Full-length chunks bypass the shuffle.
    """
    chunk = struct("offset", "doc_id", "length", "ids")
    is_full = col("length") == capacity
    grouped = (
        packed.filter(~is_full)
        .groupBy("sequence_id")
        .agg(sort_array(collect_list(chunk)).alias("parts"))
    )
    return grouped.union(
        packed.filter(is_full).select("sequence_id", array(chunk))
    ).select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
        expr("aggregate(parts.length, 0L, (total, length) -> total + length)").alias(
            "n_tokens"
        ),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
