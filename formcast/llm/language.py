"""Language identification with span-level labels for mixed-language text.

Each word's candidate languages are those that use its script. Naive Bayes over character n-grams scores the word
for each candidate, and Viterbi decoding finds the best label sequence given a penalty for each language switch.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from formcast.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_batches_by_key,
    iter_slices,
)
from formcast.llm.frames import (
    make_arrow_udf,
    distinct_values,
    map_batches,
    position_in,
    with_struct_fields,
)
from formcast.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    partition_into_blocks,
    merge_blocks,
    iter_block_groups,
    hash_to_shard,
    shuffle_blocks,
    deserialize_columns,
)
from formcast.llm.scripts import (
    FEATURE_BITS,
    MAX_NGRAM_LENGTH,
    SCRIPT_COUNT,
    Alphabet,
    WordFeatures,
    alphabet,
)

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256

_NUM_FEATURES = 1 << FEATURE_BITS
_COUNT_SHARDS = 64
_MIN_SCRIPT_SHARE = 0.01
_BORROWED_SHARE = 0.01
_WRONG_SCRIPT_SCORE = -1e4
_SPAN_TYPE = pa.struct({"start": pa.int64(), "stop": pa.int64(), "lang": pa.string()})
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Feature log-probabilities per language (1 MB each), and a mask of which languages use each script."""

    languages: list[str]
    weights: np.ndarray
    written_in: np.ndarray


def fit_profiles(docs: DataFrame) -> LanguageProfiles:
    """Fit language profiles from the word features of every ``text`` with a non-null ``lang``.

    Features are hashed into a fixed-size table, so more than ``MAX_LANGUAGES`` distinct ``lang`` values are rejected.
    Languages with no words are omitted. Rows are not deduplicated.
    """
    languages = distinct_values(docs, "lang", MAX_LANGUAGES)
    char_tables_bc = docs.sparkSession.sparkContext.broadcast(alphabet())
    labelled = docs.filter("lang IS NOT NULL").select(
        position_in(languages, "lang").alias("group"), "text"
    )
    partial_counts = map_batches(
        labelled,
        lambda batches: _count_features(batches, char_tables_bc.value),
        SHUFFLE_BLOCK_SCHEMA,
    )

    counts = np.zeros((_NUM_FEATURES + SCRIPT_COUNT, len(languages)), np.float32)
    for row in map_batches(
        shuffle_blocks(partial_counts), _sum_feature_counts, SHUFFLE_BLOCK_SCHEMA
    ).collect():
        features, totals = deserialize_columns(row["data"])
        counts[features, row["group"]] = totals
    counts[0] = 0
    has_counts = counts.any(axis=0)
    feature_probs, script_shares = (
        part / part.sum(axis=0)
        for part in np.split(counts[:, has_counts], [_NUM_FEATURES])
    )
    # Smooth with a background distribution over all languages, so that an unseen feature favours none of them.
    smoothing = _BORROWED_SHARE * (
        feature_probs.sum(axis=1, keepdims=True) / max(has_counts.sum(), 1)
        + 1 / _NUM_FEATURES
    )
    fitted_languages = [
        language for language, is_fitted in zip(languages, has_counts) if is_fitted
    ]
    weights = np.ascontiguousarray(np.log(feature_probs + smoothing), np.float32)
    return LanguageProfiles(
        fitted_languages, weights, script_shares >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    switch_penalty: float = 12.0,
    max_word_penalty: float = 6.0,
) -> DataFrame:
    """Add ``spans`` (``start`` and ``stop`` in code points, ``lang``), ``lang_pred`` and ``score`` based on ``text``.

    ``lang_pred`` is the language whose spans cover the most letters, with ties going to the first by name. ``score``,
    from 0 to 1, is the fraction of all letters in those spans, each span weighted by its posterior; letters in a script
    that no profile uses contribute nothing. A word penalises a language that uses its script by at most
    ``max_word_penalty``, so a single loanword cannot trigger a switch.

    Null texts and texts without letters get ``und``, a score of 0 and no spans, as do all texts if ``profiles`` is
    empty. Rows are classified independently, regardless of their ids, and without a shuffle.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast((alphabet(), vars(profiles)))

    def predict(texts: pa.Array) -> pa.Array:
        char_tables = model_bc.value[0]
        local_profiles = LanguageProfiles(**model_bc.value[1])
        if not local_profiles.languages:
            return pa.array(
                [(UNDETERMINED_LANGUAGE, 0.0, [])] * len(texts), _PREDICTION_TYPE
            )
        feature_batches = (
            WordFeatures(texts[rows], char_tables)
            for rows in iter_slices(texts, 2 << 20)
        )
        return pa.concat_arrays(
            [
                _predict(words, local_profiles, switch_penalty, max_word_penalty)
                for words in feature_batches
            ]
        )

    return with_struct_fields(docs, make_arrow_udf(predict, _PREDICTION_TYPE)("text"))


def drop_language_outliers(
    docs: DataFrame,
    profiles: LanguageProfiles,
    margin: float = 1.5,
    tolerance: float = 500.0,
) -> DataFrame:
    """Drop rows whose ``text`` is unlikely under its ``lang_pred``, even if that language is the best match.

    A row is dropped if its log-likelihood is below the language's average by more than ``margin`` nats per feature plus
    ``tolerance``, which allows for a few names in a short text. Rows whose ``lang_pred`` has no profile are dropped too.
    Unlike a quantile cutoff, this removes nothing from a corpus without outliers. No shuffle is required.
    """
    mean_log_probs = np.array(
        [
            np.average(log_probs, weights=np.exp(log_probs, dtype=np.float64))
            for log_probs in profiles.weights.T
        ]
    )
    model_bc = docs.sparkSession.sparkContext.broadcast((alphabet(), profiles.weights))
    languages = profiles.languages

    def is_inlier(texts: pa.Array, predicted: pa.Array) -> pa.Array:
        char_tables, weights = model_bc.value
        labels = (
            pc.index_in(predicted, pa.array(languages, predicted.type))
            .fill_null(-1)
            .to_numpy()
        )
        keep_mask = labels >= 0
        for rows in iter_slices(texts, 2 << 20) if languages else ():
            words = WordFeatures(texts[rows], char_tables)
            log_likelihoods, feature_counts = _word_likelihoods(words, weights)
            word_labels = labels[rows][words.owners]
            shortfalls = (
                feature_counts[words.kinds] * (mean_log_probs[word_labels] - margin)
                - log_likelihoods[words.kinds, word_labels]
            )
            keep_mask[rows] &= (
                np.bincount(words.owners, shortfalls, len(words.counts)) <= tolerance
            )
        return pa.array(keep_mask)

    return docs.filter(make_arrow_udf(is_inlier, pa.bool_())("text", "lang_pred"))


def viterbi(
    scores: np.ndarray, word_counts: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the word labels that maximise each text's total score minus ``switch_penalty`` per label change.

    ``scores`` has one row per word, for concatenated texts of ``word_counts`` words. Each step is vectorised across texts.
    """
    active_counts = len(word_counts) - np.cumsum(np.bincount(word_counts))[:-1]
    starts_by_length = lengths_to_offsets(word_counts)[
        np.argsort(-word_counts, kind="stable")
    ]
    packed_indices = starts_by_length[
        concat_ranges(np.zeros_like(active_counts), active_counts)
    ] + np.repeat(np.arange(len(active_counts)), active_counts)
    steps = list(pairwise(lengths_to_offsets(active_counts).tolist()))

    # Forward pass: each cell holds the best path score ending in its label, relative to the best label at that word.
    lattice = np.ascontiguousarray(scores[packed_indices].T)
    previous = np.zeros((scores.shape[1], len(word_counts)), scores.dtype)
    for start, stop in steps:
        column = lattice[:, start:stop]
        column += np.maximum(previous[:, : stop - start], -switch_penalty)
        column -= np.maximum.reduce(column)
        previous = column

    labels = lattice.argmax(axis=0)
    keeps_label = lattice >= -switch_penalty
    positions = np.arange(len(packed_indices))
    for (next_start, next_stop), (start, _) in pairwise(reversed(steps)):
        next_labels = labels[next_start:next_stop]
        current = slice(start, start + next_stop - next_start)
        np.copyto(
            labels[current],
            next_labels,
            where=keeps_label[next_labels, positions[current]],
        )
    ordered_labels = np.empty_like(labels)
    ordered_labels[packed_indices] = labels
    return ordered_labels


def _count_features(
    batches: Iterator[pa.RecordBatch], char_tables: Alphabet
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's feature counts for each language, followed by its letter counts per script."""
    totals = defaultdict(lambda: np.zeros(_NUM_FEATURES + SCRIPT_COUNT, np.int64))
    for language, batch in split_batches_by_key(batches, "group", "text"):
        words = WordFeatures(batch["text"], char_tables)
        word_freqs = np.bincount(words.kinds)
        np.add.at(totals[language], words.word_features(), word_freqs)
        np.add.at(
            totals[language][_NUM_FEATURES:], words.scripts, word_freqs * words.letters
        )
        for features in words.gram_features():
            np.add.at(
                totals[language], features, np.repeat(word_freqs, np.diff(words.slots))
            )
    for language, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield partition_into_blocks(
            language, hash_to_shard(seen, _COUNT_SHARDS), seen, counts[seen]
        )


def _sum_feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (language, _), blocks in iter_block_groups(batches):
        features, counts = merge_blocks(blocks)
        yield partition_into_blocks(language, np.zeros_like(features), features, counts)


def _word_likelihoods(
    words: WordFeatures, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's log-likelihood per language and its feature count."""
    log_likelihoods = weights[words.word_features()].astype(np.float64)
    feature_counts = np.ones(len(words.letters), np.int64)
    for features in words.gram_features():
        log_likelihoods += np.add.reduceat(
            weights.take(features, axis=0) * (features != 0)[:, None], words.slots[:-1]
        )
        feature_counts += np.add.reduceat(features != 0, words.slots[:-1])
    return log_likelihoods, feature_counts


def _word_scores(
    words: WordFeatures, profiles: LanguageProfiles, max_word_penalty: float
) -> np.ndarray:
    """Return each distinct word's log-likelihood per language, relative to the best candidate for its script."""
    slot_scores = sum(
        profiles.weights.take(features, axis=0) for features in words.gram_features()
    )
    # Down-weight the n-grams: each letter appears in n-grams of several lengths, which are highly correlated.
    scores = (
        np.add.reduceat(slot_scores, words.slots[:-1]) / MAX_NGRAM_LENGTH
        + profiles.weights[words.word_features()]
    ) / 2
    candidates = profiles.written_in[words.scripts]
    scores -= np.where(candidates, scores, scores.min(axis=1, keepdims=True)).max(
        axis=1, keepdims=True
    )
    wrong_script_scores = np.float32(_WRONG_SCRIPT_SCORE) * candidates.any(
        axis=1, keepdims=True
    )
    return np.where(
        candidates, np.maximum(scores, -max_word_penalty), wrong_script_scores
    )


def _predict(
    words: WordFeatures,
    profiles: LanguageProfiles,
    switch_penalty: float,
    max_word_penalty: float,
) -> pa.StructArray:
    scores = _word_scores(words, profiles, max_word_penalty).take(words.kinds, axis=0)
    labels = viterbi(scores, words.counts, switch_penalty)

    first_words = run_starts(words.owners, labels)
    last_words = first_words + np.diff(first_words, append=len(labels)) - 1
    text_indices = words.owners[first_words]
    labels = labels[first_words]
    span_scores = np.add.reduceat(scores, first_words).astype(np.float64)
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    posteriors = odds[np.arange(len(first_words)), labels] / odds.sum(axis=1)
    known_script_letters = (
        words.letters * profiles.written_in.any(axis=1)[words.scripts]
    )

    letter_counts, weighted_counts = np.zeros(
        (2, len(words.counts), len(profiles.languages))
    )
    np.add.at(
        letter_counts,
        (text_indices, labels),
        np.add.reduceat(words.letters[words.kinds], first_words),
    )
    np.add.at(
        weighted_counts,
        (text_indices, labels),
        np.add.reduceat(known_script_letters[words.kinds], first_words) * posteriors,
    )
    best_labels = letter_counts.argmax(axis=1)
    has_letters = letter_counts.any(axis=1)
    confidence = weighted_counts[np.arange(len(best_labels)), best_labels] / np.maximum(
        letter_counts.sum(axis=1), 1
    )

    names = pa.array([*profiles.languages, UNDETERMINED_LANGUAGE])
    span_mask = has_letters[text_indices]
    spans = pa.StructArray.from_arrays(
        [words.starts[first_words], words.stops[last_words], names.take(labels)],
        type=_SPAN_TYPE,
    )
    spans = pa.ListArray.from_arrays(
        lengths_to_offsets(
            np.bincount(text_indices[span_mask], minlength=len(best_labels))
        ),
        spans.filter(span_mask),
    )
    predicted = names.take(np.where(has_letters, best_labels, len(profiles.languages)))
    return pa.StructArray.from_arrays(
        [predicted, confidence, spans], type=_PREDICTION_TYPE
    )
