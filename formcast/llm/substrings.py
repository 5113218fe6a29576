"""Exact substring deduplication using the super-k-mer partitioning of k-mer counters (Li and Yan, 2015).

The minimiser of a window is the minimum hash of its shorter word n-grams, so equal windows have equal minimisers and
adjacent windows usually do. A super-k-mer is a run of windows with the same minimiser. It is shuffled to that
minimiser's bucket as a single string, where all windows are sorted and compared by their actual words.

Two optimisations keep buckets small. A first pass counts minimisers, so only super-k-mers whose minimiser occurs in
multiple documents are shuffled. A skewed minimiser is salted across several buckets, and the windows that remain in
each are then deduplicated across buckets by digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    least,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from formcast.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_batches,
    iter_slices,
)
from formcast.llm.frames import (
    make_arrow_udf,
    map_batches,
    map_groups,
    stored,
    with_struct_fields,
)
from formcast.llm.words import TokenizedTexts, as_bytes, window_hashes, window_ranks
from formcast.operators.keyed import prepare_lookup_join

_MAX_RUN_LENGTH = 128
_KEY_COLUMNS = ["doc_id", "variant"]
_KEY_TYPES = dict.fromkeys(_KEY_COLUMNS, pa.int64())
_MINIMISER_SCHEMA = pa.schema({**_KEY_TYPES, "minimisers": pa.list_(pa.int64())})
_SUPER_KMER_SCHEMA = pa.schema(
    {
        **_KEY_TYPES,
        "minimiser": pa.int64(),
        "salts": pa.int64(),
        "start": pa.int64(),
        "packed": pa.binary(),
    }
)
_DUPLICATE_SPAN_SCHEMA = pa.schema(
    {**_KEY_TYPES, "start": pa.int64(), "stop": pa.int64(), "undecided": pa.binary()}
)
_STRIPPED_TEXT_TYPE = pa.struct(
    {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, bucket_size: int = 512
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the original
    input, so the result is independent of processing order. Adds ``n_words`` (before removal) and ``n_removed``.
    Whitespace in the remaining text is preserved.

    A null text stays null and has zero words. Duplicates within a document, or among rows with the same id, are not
    removed. Rows with a null id are excluded from matching. A minimiser with more than ``bucket_size`` super-k-mers
    is salted, which does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("variant"),
        struct("*").alias("row"),
    )
    shared = _shared_minimisers(
        keyed_docs.select(*_KEY_COLUMNS, "row.text"), window, bucket_size
    )

    # Both joins below shuffle the same rows by the same key, so Spark reuses the exchange.
    super_kmers = map_batches(
        keyed_docs.join(shared, _KEY_COLUMNS, "left"),
        lambda batches: _extract_super_kmers(batches, window),
        _SUPER_KMER_SCHEMA,
    )
    bucket = xxhash64("minimiser", pmod(xxhash64(*_KEY_COLUMNS, "start"), "salts"))
    super_kmers = super_kmers.select(
        *_KEY_COLUMNS,
        bucket.alias("bucket"),
        expr("salts > 1 AS salted"),
        "start",
        "packed",
    )
    candidate_spans = map_groups(
        super_kmers,
        "bucket",
        lambda batch: _find_duplicate_spans(batch, window),
        _DUPLICATE_SPAN_SCHEMA,
        min_rows=2048,
    )

    # Confirmed duplicates have a null digest. Partition them by document to avoid skew on the null key.
    digest_window = Window.partitionBy(
        "undecided", when(isnull("undecided"), xxhash64(*_KEY_COLUMNS))
    )
    duplicate_spans = candidate_spans.withColumn(
        "first", F.min("doc_id").over(digest_window)
    ).filter("undecided IS NULL OR first < doc_id")
    spans_by_doc = duplicate_spans.groupBy(*_KEY_COLUMNS).agg(
        collect_set(struct("start", "stop")).alias("cuts")
    )

    remove_spans_udf = make_arrow_udf(_remove_spans, _STRIPPED_TEXT_TYPE)
    stripped = with_struct_fields(
        keyed_docs.join(spans_by_doc, _KEY_COLUMNS, "left"),
        remove_spans_udf("row.text", "cuts"),
    )
    row = col("row")
    for name in ("text", "n_words", "n_removed"):
        row = row.withField(name, col(name))
    return stripped.select(row.alias("row")).select("row.*")


def _shared_minimisers(texts: DataFrame, window: int, bucket_size: int) -> DataFrame:
    """Return each document's minimisers that also occur in another document, with the salt count for each."""

    def extract_minimisers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            text_indices, _, _, minimisers = _find_minimiser_runs(
                TokenizedTexts(batch["text"]), window
            )
            per_text = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(text_indices, minlength=len(batch))),
                minimisers,
            )
            yield pa.record_batch(
                [batch["doc_id"], batch["variant"], per_text], _MINIMISER_SCHEMA
            )

    doc_minimisers = stored(
        map_batches(
            texts.filter("doc_id IS NOT NULL"), extract_minimisers, _MINIMISER_SCHEMA
        ),
        "minimisers",
    )
    occurrences = doc_minimisers.select(
        *_KEY_COLUMNS, explode("minimisers").alias("minimiser")
    )
    # A window is emitted once per salt, so more than sqrt(count) salts would only move the skew to the next stage.
    num_salts = ceil(least(count("*") / bucket_size, sqrt(count("*"))))
    minimiser_stats = occurrences.groupBy("minimiser").agg(
        num_salts.alias("salts"), expr("min(doc_id) < max(doc_id) AS is_shared")
    )
    shared = occurrences.join(
        prepare_lookup_join(minimiser_stats.filter("is_shared")), "minimiser"
    )
    return stored(
        shared.groupBy(*_KEY_COLUMNS).agg(
            collect_set(struct("minimiser", "salts")).alias("shared")
        ),
        "shared",
    )


def _find_minimiser_runs(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, first and last word indices, and minimiser of each super-k-mer."""
    ngram_size = max(1, window // 3)
    min_hashes = window_hashes(words.hashes(), ngram_size).view(np.int64)
    covered = 1
    while (step := min(covered, window - ngram_size + 1 - covered)) > 0:
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    window_counts = np.maximum(words.counts - window + 1, 0)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    min_hashes = min_hashes[starts]
    # Periodic text has the same minimiser throughout, so also split at fixed intervals to bound the run length.
    run_offsets = run_starts(
        text_indices,
        min_hashes,
        (starts - words.bounds[text_indices]) // _MAX_RUN_LENGTH,
    )
    last_words = (
        starts[run_offsets] + np.diff(run_offsets, append=len(starts)) + window - 2
    )
    return (
        text_indices[run_offsets],
        starts[run_offsets],
        last_words,
        min_hashes[run_offsets],
    )


def _extract_super_kmers(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the super-k-mers of shared minimisers, skipping consecutive duplicate input rows."""
    for batch in split_batches(_distinct_candidate_texts(batches), "text"):
        words = TokenizedTexts(batch["text"])
        text_indices, first_words, last_words, minimisers = _find_minimiser_runs(
            words, window
        )
        shared = batch["shared"].flatten()
        shared_indices = pc.index_in(minimisers, shared.field("minimiser"))
        matched = np.flatnonzero(
            shared_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        text_indices = text_indices[matched]
        first_words = first_words[matched]
        last_words = last_words[matched]
        key_columns = batch.select(_KEY_COLUMNS).take(text_indices).columns
        num_salts = shared.field("salts").take(shared_indices.drop_null())
        columns = [
            *key_columns,
            minimisers[matched],
            num_salts,
            first_words - words.bounds[text_indices],
            words.passages(first_words, last_words),
        ]
        yield pa.record_batch(columns, _SUPER_KMER_SCHEMA)


def _distinct_candidate_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    texts = (
        batch.select([*_KEY_COLUMNS, "shared"]).append_column(
            "text", batch["row"].field("text")
        )
        for batch in batches
    )
    last_key = None
    for batch in filter(
        len,
        (
            batch.filter(batch["shared"].is_valid())
            for batch in split_batches(texts, "text", 4 << 20)
        ),
    ):
        doc_ids, variants = (batch[name].to_numpy() for name in _KEY_COLUMNS)
        yield batch.take(
            run_starts(doc_ids, variants)[int((doc_ids[0], variants[0]) == last_key) :]
        )
        last_key = doc_ids[-1], variants[-1]


def _find_duplicate_spans(buckets: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return word spans that also occur under a smaller ``doc_id``, plus unresolved windows from salted buckets."""
    words = TokenizedTexts(buckets["packed"])
    window_counts = words.counts - window + 1
    row_indices = np.repeat(np.arange(len(buckets)), window_counts)
    starts = concat_ranges(words.bounds[:-1], window_counts)
    ranks = window_ranks(words.ids(), starts, window)
    doc_ids = buckets["doc_id"].to_numpy()[row_indices]
    min_doc_ids = np.full(len(ranks), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, doc_ids)
    is_duplicate = min_doc_ids[ranks] < doc_ids

    run_offsets = run_starts(row_indices, is_duplicate)
    run_lengths = np.diff(run_offsets, append=len(is_duplicate))[
        is_duplicate[run_offsets]
    ]
    unresolved = np.flatnonzero(
        ~is_duplicate & buckets["salted"].to_numpy(zero_copy_only=False)[row_indices]
    )
    passages = words.passages(starts[unresolved], starts[unresolved] + window - 1)
    digests = [None] * len(run_lengths) + [
        sha256(b" ".join(passage.split())).digest() for passage in passages
    ]

    selected_windows = np.concatenate(
        [run_offsets[is_duplicate[run_offsets]], unresolved]
    )
    selected_rows = row_indices[selected_windows]
    start = (
        buckets["start"].to_numpy()[selected_rows]
        + starts[selected_windows]
        - words.bounds[selected_rows]
    )
    stop = start + np.concatenate([run_lengths, np.ones_like(unresolved)]) + window - 1
    return pa.record_batch(
        [
            *buckets.select(_KEY_COLUMNS).take(selected_rows).columns,
            start,
            stop,
            digests,
        ],
        _DUPLICATE_SPAN_SCHEMA,
    )


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_remove_spans_in_slice(texts[rows], cuts[rows]) for rows in iter_slices(texts)]
    )


def _remove_spans_in_slice(texts: pa.Array, cuts: pa.Array) -> pa.StructArray:
    """Remove the word spans in ``cuts``, including each removed word's trailing whitespace."""
    words = TokenizedTexts(texts)
    spans = cuts.flatten()
    word_offsets = np.repeat(
        words.bounds[:-1], cuts.value_lengths().fill_null(0).to_numpy()
    )
    start_counts, stop_counts = (
        np.bincount(
            word_offsets + spans.field(name).to_numpy(), minlength=len(words.starts) + 1
        )
        for name in ("start", "stop")
    )
    removed_words = np.flatnonzero(np.cumsum(start_counts - stop_counts))
    text_indices = np.searchsorted(words.bounds, removed_words, side="right") - 1
    next_starts = np.append(words.starts, len(words.data))[removed_words + 1]
    removed_lengths = (
        np.minimum(next_starts, words.origins[text_indices + 1] - 1)
        - words.starts[removed_words]
    )

    original_bytes = np.frombuffer(b"".join(as_bytes(texts)), np.uint8)
    remaining_bytes = np.delete(
        original_bytes,
        concat_ranges(words.starts[removed_words] - text_indices - 1, removed_lengths),
    )
    lengths = (
        np.diff(words.origins)
        - 1
        - np.bincount(text_indices, removed_lengths, len(texts)).astype(np.int64)
    )
    stripped = pc.if_else(
        texts.is_valid(),
        binary_array(remaining_bytes, lengths_to_offsets(lengths)).view(pa.string()),
        None,
    )
    columns = [stripped, words.counts, np.bincount(text_indices, minlength=len(texts))]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
