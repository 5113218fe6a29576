"""Finding passages of benchmark items in a corpus with one automaton (Aho and Corasick, 1975)."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    nvl,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    struct,
    transform,
    translate,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from formcast.llm.batches import lengths_to_offsets, iter_slices
from formcast.llm.frames import make_arrow_udf, join_lookup, stored, with_struct_fields
from formcast.llm.words import SPACE, TokenizedTexts, make_translation_table
from formcast.operators.keyed import union_all

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = make_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum()), lower=True
)
_SPAN_TYPE = pa.struct(
    dict.fromkeys(["word_start", "word_stop", "char_start", "char_stop"], pa.int64())
)
_MATCH_COLUMNS = ("spans", "item_ids")
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    max_pattern_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag the spans of each ``text`` that match ``window`` consecutive words in any of a benchmark item's ``fields``.

    Both sides are normalised: A-Z is lower-cased, and non-alphanumeric ASCII characters separate words. A field shorter
    than ``window`` yields one pattern; a null field or one without words yields none. Adds ``n_words``, ``spans``
    (merged matches, as half-open ranges of words and of code points in the original text), ``item_ids`` (distinct,
    sorted as strings), ``n_hit`` (number of words within spans) and ``contaminated``.

    Rows are evaluated independently, regardless of their ids. A null text has no words. An item with a null ``item_id``
    still matches but is omitted from ``item_ids``. An automaton uses about 50 bytes per pattern byte, so a benchmark
    whose patterns exceed ``max_pattern_bytes`` is sharded. Each additional shard rescans the texts and materialises its
    matches; the result is the same.
    """
    patterns = stored(_build_patterns(benchmark, window, fields), "patterns")
    pattern_bytes = (
        patterns.agg(F.sum(octet_length(concat_ws(" ", "pattern", "item_id")))).first()[
            0
        ]
        or 0
    )
    n_shards = max(1, math.ceil(pattern_bytes / max_pattern_bytes))

    def scan_shard(rows: DataFrame, shard: int) -> DataFrame:
        scan_udf = _build_scanner(
            patterns.where(pmod(xxhash64("pattern", "item_id"), lit(n_shards)) == shard)
        )
        return with_struct_fields(
            rows, scan_udf(make_valid_utf8("text"), *_MATCH_COLUMNS)
        )

    docs = docs.withColumns(
        {
            name: array().cast(from_arrow_type(_SCAN_RESULT_TYPE[name].type))
            for name in _MATCH_COLUMNS
        }
    )
    if n_shards > 1:
        docs = _join_matches(
            docs,
            (
                scan_shard(docs.select("text", *_MATCH_COLUMNS), shard)
                for shard in range(1, n_shards)
            ),
        )
    n_hit = expr(
        "aggregate(spans, 0L, (total, span) -> total + span.word_stop - span.word_start)"
    )
    return scan_shard(docs, 0).withColumns(
        {"n_hit": n_hit, "contaminated": size("spans") > 0}
    )


def _join_matches(docs: DataFrame, scans: Iterator[DataFrame]) -> DataFrame:
    """Join the unmerged matches from all ``scans`` onto ``docs``. Matches are materialised once per text digest."""
    digest = unhex(sha2("text", 256)).alias("digest")
    grouped_scans = (
        scan.where("size(spans) > 0").groupBy(digest, *_MATCH_COLUMNS) for scan in scans
    )
    matches = union_all(
        stored(grouped.agg(count("*").alias("uses")), "hits")
        for grouped in grouped_scans
    )
    match_aggs = (flatten(collect_list(name)).alias(name) for name in _MATCH_COLUMNS)
    matches = stored(
        matches.groupBy("digest").agg(F.max("uses").alias("uses"), *match_aggs), "hits"
    )

    value_bytes = (
        48 * size("spans")
        + 16 * size("item_ids")
        + octet_length(array_join("item_ids", ""))
    )
    joined = join_lookup(
        docs.select(digest, struct("*").alias("given")), matches, "digest", value_bytes
    )
    doc_struct = col("given")
    for name in _MATCH_COLUMNS:
        doc_struct = doc_struct.withField(name, nvl(name, f"given.{name}"))
    return joined.select(doc_struct.alias("given")).select("given.*")


def _build_patterns(
    benchmark: DataFrame, window: int, fields: Sequence[str]
) -> DataFrame:
    """Return the distinct n-grams of each item as space-separated normalised words."""
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    lowercased = translate(
        make_valid_utf8("text"),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )
    items = texts.select(
        "item_id", regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, window), " ")
    )
    return (
        items.where("size(words) > 0")
        .select("item_id", explode(ngrams).alias("pattern"))
        .distinct()
    )


def _build_scanner(patterns: DataFrame) -> Callable:
    """Build and broadcast an automaton, and return a UDF that adds its matches to the existing ones.

    ``patterns`` is collected to the driver, so the caller must have checked its size.
    """
    item_ids_by_pattern = defaultdict(list)
    for item_id, pattern in patterns.collect():
        item_ids_by_pattern[pattern].extend([] if item_id is None else [item_id])
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_idx, pattern in enumerate(item_ids_by_pattern):
        automaton.add_word(f" {pattern} ".encode().decode("latin-1"), pattern_idx)
    automaton.make_automaton()
    pattern_info = [
        (pattern.count(" ") + 1, ids) for pattern, ids in item_ids_by_pattern.items()
    ]
    broadcast = patterns.sparkSession.sparkContext.broadcast(
        (automaton if pattern_info else None, pattern_info)
    )

    def scan_batch(texts: pa.Array, spans: pa.Array, item_ids: pa.Array) -> pa.Array:
        chunks = [
            _scan_texts(texts[rows], spans[rows], item_ids[rows], *broadcast.value)
            for rows in iter_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    return make_arrow_udf(scan_batch, _SCAN_RESULT_TYPE)


def _scan_texts(
    texts: pa.Array,
    spans: pa.Array,
    item_ids: pa.Array,
    automaton: ahocorasick.Automaton | None,
    pattern_info: list,
) -> pa.StructArray:
    words = TokenizedTexts(texts, _NORMALIZATION_TABLE)
    word_ranges = [
        [(span["word_start"], span["word_stop"]) for span in existing]
        for existing in spans.to_pylist()
    ]
    matched_ids = [set(existing) for existing in item_ids.to_pylist()]
    for text_idx, stop, pattern_idx in (
        _find_matches(words, automaton) if pattern_info else ()
    ):
        length, pattern_item_ids = pattern_info[pattern_idx]
        if length <= stop:
            word_ranges[text_idx].append((stop - length, stop))
            matched_ids[text_idx].update(pattern_item_ids)
    merged_spans = [
        _merge_and_locate_spans(words, text_idx, ranges) if ranges else []
        for text_idx, ranges in enumerate(word_ranges)
    ]
    columns = [words.counts, merged_spans, [sorted(ids) for ids in matched_ids]]
    return pa.record_batch(columns, pa.schema(_SCAN_RESULT_TYPE)).to_struct_array()


def _find_matches(
    words: TokenizedTexts, automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, int, int]]:
    """Scan all words in one pass, separated by single spaces.

    Returns the text index, the exclusive end word index within that text, and the pattern index of each match.
    """
    data = np.frombuffer(words.data, np.uint8)
    keep_mask = data != SPACE
    keep_mask[0] = keep_mask[words.ends] = True
    matches = np.fromiter(
        automaton.iter(data[keep_mask].tobytes().decode("latin-1")),
        np.dtype((np.int64, 2)),
    )
    stops = np.searchsorted(
        lengths_to_offsets(words.ends - words.starts + 1), matches[:, 0]
    )
    text_indices = np.searchsorted(words.bounds, stops) - 1
    return zip(
        text_indices.tolist(),
        (stops - words.bounds[text_indices]).tolist(),
        matches[:, 1].tolist(),
    )


def _merge_and_locate_spans(
    words: TokenizedTexts, text_idx: int, word_ranges: list[tuple[int, int]]
) -> list[tuple[int, ...]]:
    """Merge overlapping or adjacent word ranges and compute their code point offsets in the original text."""
    starts, stops = np.array(sorted(word_ranges)).T
    stops = np.maximum.accumulate(stops)
    has_gap = starts[1:] > stops[:-1]
    starts = starts[np.append(True, has_gap)]
    stops = stops[np.append(has_gap, True)]

    byte_offset = words.origins[text_idx]
    word_offset = words.bounds[text_idx]
    data = np.frombuffer(words.data, np.uint8)[
        byte_offset : words.origins[text_idx + 1]
    ]
    char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
    char_starts = char_offsets[words.starts[word_offset + starts] - byte_offset]
    char_stops = char_offsets[words.ends[word_offset + stops - 1] - byte_offset]
    return list(
        zip(starts.tolist(), stops.tolist(), char_starts.tolist(), char_stops.tolist())
    )
