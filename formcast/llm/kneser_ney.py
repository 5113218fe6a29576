"""Interpolated modified Kneser-Ney trigram models (Chen and Goodman, 1998) whose counts stay sharded.

With ``a`` an n-gram's adjusted count, ``D`` its discount, and ``T`` and ``R`` the sums of ``a`` and ``D`` over its
context, let ``ratio = (a - D) / R`` and ``backoff = R / T``, or 0 and 1 for what was never seen. Then

    p(w | u, v) = backoff(u, v) * (ratio(u, v, w) + backoff(v) * (ratio(v, w) + p(w)))

In a document's total, a backoff can be charged to the trigram that ends in its context. A token then costs what its
word does, ``p(w) * backoff(w)``, times a factor that is 1 unless its last two words were seen together. All that this
factor needs lies in the shard of those two words (Brants et al., 2007).

Words have 64-bit keys and there may be any number of them. The values of words with short keys are broadcast. Those
of all others go to a shard of their own, and to the shards of the pairs that they occur in.
Several models, numbered by ``group``, are trained and applied in the same jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from formcast.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_batches_by_key,
)
from formcast.llm.frames import map_batches, stored
from formcast.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Columns,
    partition_into_blocks,
    merge_blocks,
    iter_block_groups,
    serialize_columns,
    hash_to_shard,
    shuffle_blocks,
    summed,
    deserialize_columns,
)
from formcast.llm.words import GOLDEN_GAMMA, mix64
from formcast.operators.keyed import union_all

BEGIN = 0
END = 1
FIRST_WORD = 2
SHORT_KEYS = (1 << 21) - 1
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Every entry has three words. END, which precedes nothing, fills up a shorter n-gram from the left. BEGIN, which
# follows no word, stands after a context for its backoff.
_EMPTY_ENTRIES = [np.zeros(0, np.int64), np.zeros(0, np.float32)]
_MIN_SHARD_LOAD = 1 << 16
_TEXT_BATCH_BYTES = 4 << 20
_UNITS_PER_NAT = 1 << 20
_COUNT_STAT_COLUMNS = ["entries", "total", "once", "twice", "thrice", "four_times"]
_COUNT_SCHEMA = pa.schema(
    {
        "group": pa.int32(),
        "order": pa.int32(),
        "data": pa.binary(),
        **dict.fromkeys(_COUNT_STAT_COLUMNS, pa.int64()),
    }
)
_COST_SCHEMA = pa.schema(
    {
        "group": pa.int32(),
        "doc_id": pa.int64(),
        "cost": pa.float64(),
        "n_tokens": pa.int64(),
    }
)

Encoder = Callable[[int, pa.Array], tuple[np.ndarray, np.ndarray]]
Discounts = Mapping[tuple[int, int], np.ndarray]


@dataclass(frozen=True)
class TrigramModels:
    """``counts`` holds adjusted counts by context, and ``per_word`` each model's values for words with short keys.

    ``p(w)`` is a word's discounted count as a share of ``totals``, plus ``unknown``: an equal part of the smoothing
    mass for each word of the vocabulary and for one unseen word.
    ``loads`` has a value for each shard of a model: its traffic relative to that of an ordinary shard.
    """

    encode: Encoder
    counts: DataFrame
    discounts: Discounts
    totals: Mapping[int, int]
    unknown: Mapping[int, float]
    per_word: Broadcast
    loads: Mapping[int, np.ndarray]


@dataclass(frozen=True)
class ShardBatch:
    """One of ``count`` equal parts of every model's shards."""

    number: int = 0
    count: int = 1

    def holds(self, group: int, shards: np.ndarray) -> np.ndarray:
        return (shards.astype(np.int32) + group) % self.count == self.number


def train_trigram_models(
    texts: DataFrame, encode: Encoder, shards: Mapping[int, int]
) -> TrigramModels:
    """Train a model per ``group`` on all trigrams of its ``text`` rows, in ``shards[group]`` shards. None is pruned.

    ``encode(group, texts)`` runs in tasks and gives the word keys of all texts and the number that each has. Keys
    from ``FIRST_WORD`` up to ``SHORT_KEYS`` take less room than others, with the same result. Even groups are counted
    first, and release their shuffle files before the odd ones begin.
    """

    def counted(part: DataFrame) -> DataFrame:
        by_suffix = map_batches(
            part.select("group", "text"),
            lambda rows: _count_trigrams(rows, encode, shards),
            SHUFFLE_BLOCK_SCHEMA,
        )
        by_context = map_batches(
            shuffle_blocks(by_suffix),
            lambda rows: _adjust_counts(rows, shards),
            SHUFFLE_BLOCK_SCHEMA,
        )
        return stored(
            map_batches(
                shuffle_blocks(by_context),
                lambda rows: _aggregate_counts(rows, shards),
                _COUNT_SCHEMA,
            ),
            "ngram-counts",
        )

    counts = union_all(
        counted(texts.where(pmod("group", lit(2)) == parity)) for parity in range(2)
    )
    grams = counts.where("order > 0")
    discounts = {}
    totals = {}
    unknown = {}
    for group, order, entries, total, *tally in (
        grams.groupBy("group", "order").sum(*_COUNT_STAT_COLUMNS).collect()
    ):
        discounts[group, order] = np.array([0, *estimate_discounts(*tally)])
        if order == 1:
            reserved = discounts[group, 1] @ [0, *tally[:2], entries - sum(tally[:2])]
            totals[group], unknown[group] = total, reserved / total / (entries + 1)

    summaries = map_batches(
        grams,
        lambda rows: _summarize_counts(rows, discounts, totals),
        SHUFFLE_BLOCK_SCHEMA,
    ).collect()
    per_word, loads = {}, {}
    for group in totals:
        parcels = (
            _decode_ngrams(deserialize_columns(row["data"]))
            for row in summaries
            if row["group"] == group
        )
        first, middle, last, values = map(np.concatenate, zip(*parcels))
        is_hot = first != END
        per_word[group] = _build_word_tables(
            middle[~is_hot], last[~is_hot], values[~is_hot]
        )
        loads[group] = 1 + np.bincount(
            _shard_for_pair(first, middle, shards[group])[is_hot],
            values[is_hot],
            shards[group],
        )
    shared = texts.sparkSession.sparkContext.broadcast(per_word)
    return TrigramModels(encode, counts, discounts, totals, unknown, shared, loads)


def score_texts(
    texts: DataFrame,
    models: TrigramModels,
    lanes_per_shard: Mapping[int, float],
    wave: ShardBatch = ShardBatch(),
) -> DataFrame:
    """Per ``group`` and ``doc_id``: ``cost``, the negative log-probability of its text, and its ``n_tokens``.

    A text's end is a token too. Wordless texts, null ids and groups without a model give no row. A shard is joined
    with its trigrams in ``lanes_per_shard[group]`` lanes, and in more if it holds a very frequent word pair.
    Only the groups that are given lanes are joined, and of those the shards of ``wave``. The costs and tokens of all
    waves add up to exactly those of the text.
    """
    encode = models.encode
    discounts = models.discounts
    per_word = models.per_word
    totals = models.totals
    unknown = models.unknown
    groups = models.loads.keys() & lanes_per_shard.keys()
    lanes = {
        group: np.ceil(models.loads[group] * lanes_per_shard[group]).astype(np.int64)
        for group in groups
    }
    counts = models.counts.where(col("group").isin(*lanes)).where("order != 1")
    asked = texts.where(col("group").isin(*lanes) & col("doc_id").isNotNull()).select(
        "group", "doc_id", "text"
    )
    requests = map_batches(
        asked,
        lambda rows: _emit_lookup_requests(rows, encode, lanes, wave),
        SHUFFLE_BLOCK_SCHEMA,
    )
    entries = map_batches(
        counts,
        lambda rows: _emit_model_entries(rows, discounts, totals, lanes, wave),
        SHUFFLE_BLOCK_SCHEMA,
    )

    both = entries.withColumn("is_request", lit(False)).union(
        requests.withColumn("is_request", lit(True))
    )
    joined = shuffle_blocks(both, "is_request")
    replies = map_batches(
        joined,
        lambda rows: _score_requests(rows, per_word.value, unknown, lanes),
        SHUFFLE_BLOCK_SCHEMA,
    )
    return map_batches(shuffle_blocks(replies), _sum_costs, _COST_SCHEMA)


def estimate_discounts(*tally: int) -> tuple[float, ...]:
    """Discounts for counts of 1, 2 and more, from how many n-grams count 1 to 4. Too little text gets fixed ones."""
    if not all(tally):
        return FALLBACK_DISCOUNTS
    scale = tally[0] / (tally[0] + 2 * tally[1])
    discounts = tuple(
        count - (count + 1) * scale * tally[count] / tally[count - 1]
        for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _is_long(words: np.ndarray) -> np.ndarray:
    return words.view(np.uint64) >= SHORT_KEYS


def _hash_ngrams(*words: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of each n-gram, from a column for each of its words."""
    keys = np.ones(1, np.uint64)
    for column in words:
        keys = mix64(keys * GOLDEN_GAMMA + np.asarray(column, np.int64).view(np.uint64))
    return keys.view(np.int64)


def _shard_for_pair(
    one: np.ndarray | int, other: np.ndarray, shards: int
) -> np.ndarray:
    return hash_to_shard(_hash_ngrams(one, other), shards)


def _encode_ngrams(grams: np.ndarray) -> np.ndarray:
    """Three words in one number that compresses well: their low 16 bits side by side, and their other 5 above those.

    ``SHORT_KEYS`` holds the place of a long key, which travels beside the codes.
    """
    first, middle, last = np.minimum(grams.view(np.uint64), SHORT_KEYS).view(np.int64)
    high = first >> 16 << 10 | middle >> 16 << 5 | last >> 16
    return high << 48 | (first & 0xFFFF) << 32 | (middle & 0xFFFF) << 16 | last & 0xFFFF


def _decode_ngrams(parcel: Columns) -> Columns:
    """From codes, long keys and values: the first, middle and last words, and the values."""
    codes, long_keys, *values = parcel
    grams = np.array(
        [
            codes >> 16 * place & 0xFFFF | (codes >> 48 + 5 * place & 31) << 16
            for place in (2, 1, 0)
        ]
    )
    grams[grams == SHORT_KEYS] = long_keys
    return [*grams, *values]


def _serialize_ngrams(grams: np.ndarray, *values: np.ndarray) -> bytes:
    codes = _encode_ngrams(grams)
    order = np.argsort(codes)
    grams = grams.take(order, axis=1)
    return serialize_columns(
        codes[order], grams[_is_long(grams)], *(column[order] for column in values)
    )


def _serialize_ngrams_by_document(grams: np.ndarray, doc_ids: np.ndarray) -> bytes:
    return serialize_columns(doc_ids, _encode_ngrams(grams), grams[_is_long(grams)])


def _partition_ngrams(
    group: int,
    shards: np.ndarray,
    grams: np.ndarray,
    *values: np.ndarray,
    packed: Callable = _serialize_ngrams,
) -> pa.RecordBatch:
    """A parcel for each shard that has n-grams."""
    order = np.argsort(shards, kind="stable")
    firsts = run_starts(shards[order])
    parts = np.split(order, firsts)[1:]
    data = [
        packed(grams.take(rows, axis=1), *(column[rows] for column in values))
        for rows in parts
    ]
    return pa.record_batch(
        [[group] * len(data), shards[order[firsts]].astype(np.int32), data],
        SHUFFLE_BLOCK_SCHEMA,
    )


def _stack_ngrams(*words: np.ndarray | int) -> np.ndarray:
    return np.array(np.broadcast_arrays(*words))


def _sum_ngram_counts(
    first: np.ndarray, middle: np.ndarray, last: np.ndarray, counts: np.ndarray
) -> Columns:
    keys = _hash_ngrams(first, middle, last)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return [
        *(words[order[starts]] for words in (first, middle, last)),
        np.add.reduceat(counts[order], starts),
    ]


def _build_ngram_lookup(
    keys: np.ndarray, values: np.ndarray
) -> Callable[..., np.ndarray]:
    """A search that takes the words of n-grams and gives the value of each, or 0."""
    index = pd.Index(keys)
    padded = np.append(values, 0)
    return lambda *words: padded[index.get_indexer(_hash_ngrams(*words))]


def _extract_trigrams(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A trigram for each word and for the end of each text that has words."""
    counts = counts[counts > 0]
    firsts = lengths_to_offsets(counts + 3)
    tokens = np.full(firsts[-1], BEGIN, np.int64)
    tokens[concat_ranges(firsts[:-1] + 2, counts)], tokens[firsts[1:] - 1] = words, END
    return tokens[concat_ranges(firsts[:-1], counts + 1) + np.arange(3)[:, None]]


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], encode: Encoder, shards: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    for group, batch in split_batches_by_key(
        batches, "group", "text", _TEXT_BATCH_BYTES
    ):
        trigrams = _extract_trigrams(*encode(group, batch["text"]))
        *words, counts = _sum_ngram_counts(*trigrams, np.ones_like(trigrams[0]))
        yield _partition_ngrams(
            group,
            _shard_for_pair(*words[1:], shards[group]),
            _stack_ngrams(*words),
            counts,
        )


def _adjust_counts(
    batches: Iterator[pa.RecordBatch], shards: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    """A shorter n-gram counts the distinct words before it. A text's first bigram has none and keeps its own count."""
    for (group, shard), parcels in iter_block_groups(batches):
        trigrams = _, middle, last, counts = merge_blocks(
            map(_decode_ngrams, parcels), _sum_ngram_counts
        )
        is_first = middle == BEGIN
        pairs = _sum_ngram_counts(
            *_stack_ngrams(END, middle, last), np.where(is_first, counts, 1)
        )
        words = _sum_ngram_counts(
            *_stack_ngrams(END, END, pairs[2]), np.ones_like(pairs[2])
        )
        table = np.hstack([words, pairs, [column[~is_first] for column in trigrams]])
        places = _shard_for_pair(
            table[0], np.where(table[1] == END, table[2], table[1]), shards[group]
        )
        yield _partition_ngrams(
            group,
            places,
            table[:3],
            table[3],
            np.full(len(places), shard, places.dtype),
        )


def _aggregate_counts(
    batches: Iterator[pa.RecordBatch], shards: Mapping[int, int]
) -> Iterator[pa.RecordBatch]:
    """The counts by order. Order 0 repeats those of words with long keys, once for each shard that needs them."""
    for (group, _), parcels in iter_block_groups(batches):
        *columns, sources = map(np.concatenate, zip(*map(_decode_ngrams, parcels)))
        orders = 3 - (columns[0] == END) - (columns[1] == END)
        for order in np.unique(orders).tolist():
            *words, counts = _sum_ngram_counts(
                *(column[orders == order] for column in columns)
            )
            tally = np.bincount(np.minimum(counts, 5), minlength=5)[1:5]
            rows = [
                [
                    group,
                    order,
                    _serialize_ngrams(_stack_ngrams(*words), counts),
                    len(counts),
                    counts.sum(),
                    *tally,
                ]
            ]
            if order == 1:
                own = words[2][_is_long(words[2])]
                asked = (orders == 1) & _is_long(columns[2])
                needed = _stack_ngrams(
                    END, END, np.concatenate([own, columns[2][asked]])
                )
                places = np.concatenate(
                    [_shard_for_pair(END, own, shards[group]), sources[asked]]
                )
                data = _serialize_ngrams(
                    needed,
                    _build_ngram_lookup(_hash_ngrams(*words), counts)(*needed),
                    places,
                )
                rows.append([group, 0, data, *[0] * len(_COUNT_STAT_COLUMNS)])
            yield pa.record_batch(list(map(list, zip(*rows))), _COUNT_SCHEMA)


def _deserialize_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, Columns]]:
    for batch in batches:
        for group, order, data in zip(
            batch["group"].tolist(), batch["order"].tolist(), batch["data"]
        ):
            yield group, order, _decode_ngrams(deserialize_columns(data.as_py()))


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts[np.minimum(counts, 3)]


def _interpolate(
    first: np.ndarray, middle: np.ndarray, counts: np.ndarray, discounts: np.ndarray
) -> Columns:
    """From n-grams that cover whole contexts: their ratios, the contexts, and those's log-backoffs and totals."""
    numbers, distinct = pd.factorize(_hash_ngrams(first, middle))
    examples = np.empty(len(distinct), np.int64)
    left = _apply_discounts(counts, discounts)
    examples[numbers] = np.arange(len(numbers))
    totals = np.bincount(numbers, counts)
    reserved = np.bincount(numbers, counts - left)
    contexts = _stack_ngrams(first[examples], middle[examples], BEGIN)
    return [left / reserved[numbers], contexts, np.log(reserved / totals), totals]


def _summarize_counts(
    batches: Iterator[pa.RecordBatch],
    discounts: Discounts,
    word_totals: Mapping[int, int],
) -> Iterator[pa.RecordBatch]:
    """Of bounded size: the share and log-backoff of each short key, and the pairs that weigh as much as a shard."""
    for group, order, (first, middle, last, counts) in _deserialize_counts(batches):
        _, grams, values, totals = _interpolate(
            first, middle, counts, discounts[group, order]
        )
        if order == 1:
            grams = _stack_ngrams(END, END, last)
            values = _apply_discounts(counts, discounts[group, 1]) / word_totals[group]
            wanted = ~_is_long(last)
        elif order == 2:
            wanted = ~_is_long(grams[1])
        else:
            wanted = 4 * totals > totals.sum()
            values = totals / max(totals[~wanted].sum(), _MIN_SHARD_LOAD)
        yield _partition_ngrams(
            group, np.zeros(wanted.sum(), np.int8), grams[:, wanted], values[wanted]
        )


def _build_word_tables(
    middle: np.ndarray, last: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Shares and log-backoffs by short key, and last a 0 for any other. A text's end pays for its beginning."""
    is_backoff = last == BEGIN
    words = np.where(is_backoff, middle, last)
    tables = np.zeros((2, words.max() + 2), np.float32)
    tables[is_backoff.astype(np.int8), words] = values
    tables[1, END] = tables[1, BEGIN]
    return tables


def _build_model_entries(
    order: int, columns: Columns, discounts: np.ndarray, total: int, shards: int
) -> Iterator[Columns]:
    """The shards, words and values of the entries that some stored counts give."""
    first, middle, last, counts, *places = columns
    if order == 0:
        yield [
            *places,
            _stack_ngrams(first, middle, last),
            _apply_discounts(counts, discounts) / total,
        ]
        return
    ratios, contexts, backoffs, _ = _interpolate(first, middle, counts, discounts)
    places = _shard_for_pair(middle, last, shards)
    yield [places, _stack_ngrams(first, middle, last), ratios]
    wanted = _is_long(contexts[1]) | (order == 3)
    yield [
        _shard_for_pair(*contexts[:2], shards)[wanted],
        contexts[:, wanted],
        backoffs[wanted],
    ]
    if order == 2:
        needed = _stack_ngrams(END, middle[_is_long(middle)], BEGIN)
        yield [
            places[_is_long(middle)],
            needed,
            _build_ngram_lookup(_hash_ngrams(*contexts), backoffs)(*needed),
        ]


def _emit_model_entries(
    batches: Iterator[pa.RecordBatch],
    discounts: Discounts,
    totals: Mapping[int, int],
    lanes: Mapping[int, np.ndarray],
    wave: ShardBatch,
) -> Iterator[pa.RecordBatch]:
    """Send ratios, backoffs and the shares of long keys to every lane of the shards that need them."""
    for group, order, columns in _deserialize_counts(batches):
        entries = _build_model_entries(
            order,
            columns,
            discounts[group, max(order, 1)],
            totals[group],
            len(lanes[group]),
        )
        for places, grams, values in entries:
            due = np.flatnonzero(wave.holds(group, places))
            parcels = _partition_ngrams(
                group,
                places[due],
                grams.take(due, axis=1),
                values[due].astype(np.float32),
            )
            shards = parcels["shard"].to_numpy()
            first_lanes = lengths_to_offsets(lanes[group])
            for lane in range(lanes[group][shards].max(initial=0)):
                yield _reassign_shards(parcels, first_lanes[shards] + lane).filter(
                    lanes[group][shards] > lane
                )


def _emit_lookup_requests(
    batches: Iterator[pa.RecordBatch],
    encode: Encoder,
    lanes: Mapping[int, np.ndarray],
    wave: ShardBatch,
) -> Iterator[pa.RecordBatch]:
    """Send each trigram and long key to a lane of its shard. The document decides which, as a repeated task would."""
    for group, batch in split_batches_by_key(
        batches, "group", "text", _TEXT_BATCH_BYTES
    ):
        words, counts = encode(group, batch["text"])
        grams = _extract_trigrams(words, counts)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts + (counts > 0))
        is_long = _is_long(grams[2])
        grams = np.hstack([grams, _stack_ngrams(END, END, grams[2, is_long])])
        doc_ids = np.append(doc_ids, doc_ids[is_long])
        shards = _shard_for_pair(*grams[1:], len(lanes[group]))
        due = np.flatnonzero(wave.holds(group, shards))
        grams = grams.take(due, axis=1)
        doc_ids = doc_ids[due]
        shards = shards[due]
        places = (
            lengths_to_offsets(lanes[group])[shards]
            + hash_to_shard(doc_ids, 2**31) % lanes[group][shards]
        )
        places = places.astype(np.min_scalar_type(lanes[group].sum()))
        yield _partition_ngrams(
            group, places, grams, doc_ids, packed=_serialize_ngrams_by_document
        )


def _reassign_shards(parcels: pa.RecordBatch, shards: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [parcels["group"], shards, parcels["data"]], SHUFFLE_BLOCK_SCHEMA
    )


def _score_requests(
    batches: Iterator[pa.RecordBatch],
    per_word: Mapping[int, np.ndarray],
    unknown: Mapping[int, float],
    lanes: Mapping[int, np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Hold one shard's entries, stream its requests past them, and send each document's partial cost home."""
    held = {}
    for (group, lane, is_request), parcels in iter_block_groups(batches, "is_request"):
        if is_request:
            find = _build_ngram_lookup(*held.get((group, lane), _EMPTY_ENTRIES))
            replies = merge_blocks(
                _partial_costs(request, find, per_word[group], unknown[group])
                for request in parcels
            )
            yield partition_into_blocks(
                group, hash_to_shard(replies[0], lanes[group].sum()), *replies
            )
        else:
            keyed = (
                (_hash_ngrams(*words), values)
                for *words, values in map(_decode_ngrams, parcels)
            )
            keys, values = map(np.concatenate, zip(*keyed))
            is_new = ~pd.Index(keys).duplicated()
            held = {(group, lane): [keys[is_new], values[is_new]]}


def _partial_costs(
    request: Columns, find: Callable, word_tables: np.ndarray, unknown: float
) -> Columns:
    """Per document, the cost of its requests in whole units, which add up alike in any order, and their tokens."""

    def of_words(
        table: np.ndarray, words: np.ndarray, find_long: Callable
    ) -> np.ndarray:
        values = table.take(words, mode="clip").astype(np.float64)
        is_long = _is_long(words)
        values[is_long] = find_long(words[is_long])
        return values

    doc_ids, (first, middle, last) = request[0], _decode_ngrams(request[1:])
    chances = unknown + of_words(
        word_tables[0], last, lambda keys: find(END, END, keys)
    )
    before, after = (
        of_words(word_tables[1], words, lambda keys: find(END, keys, BEGIN))
        for words in (middle, last)
    )
    is_token = middle != END
    ratios = find(END, middle, last) + find(first, middle, last) / np.exp(before)
    of_pair = (np.log1p(ratios / chances) + find(middle, last, BEGIN)) * is_token
    of_word = (np.log(chances) + after) * (is_token != _is_long(last))
    units = sum(
        np.rint(-logs * _UNITS_PER_NAT).astype(np.int64) for logs in (of_pair, of_word)
    )
    return summed(doc_ids, units, is_token.astype(np.int64))


def _sum_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (group, _), parcels in iter_block_groups(batches):
        doc_ids, units, tokens = merge_blocks(parcels)
        yield pa.record_batch(
            [np.full(len(doc_ids), group), doc_ids, units / _UNITS_PER_NAT, tokens],
            _COST_SCHEMA,
        )
