"""Perplexity-based quality classifier: reject documents that score above a high quantile of the trusted documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, expr, lit, pmod, xxhash64

from formcast.llm.batches import split_batches_by_key, iter_slices
from formcast.llm.frames import (
    broadcast_if_small,
    distinct_values,
    map_batches,
    position_in,
    stored,
)
from formcast.llm.kneser_ney import (
    FIRST_WORD,
    SHORT_KEYS,
    Encoder,
    ShardBatch,
    score_texts,
    train_trigram_models,
)
from formcast.llm.language import MAX_LANGUAGES
from formcast.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    partition_into_blocks,
    merge_blocks,
    iter_block_groups,
    hash_to_shard,
    shuffle_blocks,
)
from formcast.llm.words import LOWERCASE_TABLE, TokenizedTexts
from formcast.operators.keyed import prepare_lookup_join, union_all
from formcast.session import create_small_dataframe

_WORD_COUNT_SCHEMA = pa.schema(
    {"language": pa.int32(), "word": pa.int64(), "uses": pa.int64()}
)
_BINS_PER_NAT = 1000
_REQUESTS_PER_ENTRY = 4


@dataclass(frozen=True)
class QualitySettings:
    """Classifier settings. Each language's threshold keeps the fraction ``quantile`` of its trusted documents.

    The other settings do not affect the result. Up to ``own_words`` of a language's most frequent words are encoded
    by rank, which is more compact than the 64-bit hash used for all other words. A shard holds the n-grams of about
    ``shard_words`` words. Each fold's shards are joined with its texts in ``waves`` sequential batches, each of which
    releases its shuffle files before the next starts.
    """

    quantile: float = 0.99
    own_words: int = 49_152
    shard_words: int = 1 << 19
    waves: int = 3


def classify_quality(
    docs: DataFrame, trusted: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``lang``, ``perplexity``, its language's ``threshold``, and ``kept``.

    Each ``lang`` has its own Kneser-Ney models, trained on all of its documents whose ``doc_id`` is in ``trusted``.
    Texts are hashed into two folds and each fold is scored by the model trained on the other, so a trusted text and
    its exact duplicates are never scored by a model trained on them. Words are split on ASCII whitespace, with A-Z
    lowercased. Thresholds come from a log-perplexity histogram of all trusted documents, with a bin width of 0.001.
    Every trusted word has its own counts, and an out-of-vocabulary word gets only its share of the smoothing mass.

    Null or blank text gets a null perplexity and is rejected. Text that cannot be scored, because its id or language
    is null or the other fold has no trusted text, also gets a null perplexity but is kept. Rows with the same id and
    language are scored together as one document. Other columns are dropped.
    """
    trusted = broadcast_if_small(trusted.select(col("doc_id").cast("long")), lit(8))
    docs = docs.select(col("doc_id").cast("long"), "lang", "text")
    languages = distinct_values(
        docs.join(trusted, "doc_id", "left_semi"), "lang", MAX_LANGUAGES
    )
    docs = docs.withColumn("language", position_in(languages, "lang"))

    scores = _compute_log_perplexities(
        docs.where("language IS NOT NULL"), trusted, len(languages), settings
    )
    thresholds = _compute_quantiles(
        scores.join(trusted, "doc_id", "left_semi"), settings.quantile
    )
    doc_metadata = docs.select(
        "doc_id",
        "lang",
        "language",
        col("text").rlike(r"\S").eqNullSafe(True).alias("has_words"),
    )
    scored_docs = doc_metadata.join(
        prepare_lookup_join(scores), ["doc_id", "language"], "left"
    )
    return scored_docs.join(broadcast(thresholds), "language", "left").selectExpr(
        "doc_id",
        "lang",
        "if(has_words, exp(log_perplexity), NULL) AS perplexity",
        "exp(log_threshold) AS threshold",
        "has_words AND coalesce(log_perplexity <= log_threshold, true) AS kept",
    )


def _compute_log_perplexities(
    docs: DataFrame, trusted: DataFrame, n_languages: int, settings: QualitySettings
) -> DataFrame:
    """Compute out-of-fold log perplexities. Models ``2 * language`` and ``2 * language + 1`` each train on one fold."""
    fold = pmod(xxhash64("text"), lit(2))
    groups = range(2 * n_languages)
    train_docs = docs.join(trusted, "doc_id", "left_semi")
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    encode, word_totals = _fit_vocabularies(
        train_docs, settings.own_words, n_partitions
    )
    words_per_shard = max(
        1, min(settings.shard_words, word_totals.total() // n_partitions)
    )
    shard_counts = {
        group: max(1, math.ceil(word_totals[group // 2] / 2 / words_per_shard))
        for group in groups
    }
    models = train_trigram_models(
        train_docs.withColumn("group", 2 * col("language") + fold), encode, shard_counts
    )

    doc_counts, train_counts = (
        dict(df.groupBy("language").count().collect()) for df in (docs, train_docs)
    )
    fanouts = {
        group: doc_counts[group // 2] / train_counts[group // 2] / _REQUESTS_PER_ENTRY
        for group in groups
    }
    docs_to_score = docs.withColumn("group", 2 * col("language") + 1 - fold)
    fanouts_by_fold = [
        {group: fanouts[group] for group in groups[fold_idx::2]}
        for fold_idx in range(2)
    ]
    shard_batches = [
        ShardBatch(batch_idx, settings.waves) for batch_idx in range(settings.waves)
    ]
    costs = union_all(
        stored(score_texts(docs_to_score, models, fold_fanouts, batch), "costs")
        for fold_fanouts in fanouts_by_fold
        for batch in shard_batches
    )
    per_document = costs.groupBy("doc_id", expr("int(group DIV 2) AS language"))
    return per_document.agg(expr("sum(cost) / sum(n_tokens) AS log_perplexity"))


def _compute_quantiles(scores: DataFrame, quantile: float) -> DataFrame:
    """Return, per language, the lowest bin edge with at least the fraction ``quantile`` of scores at or below it.

    Only the histogram is collected. Per-token loss is well under 100 nats, which bounds the number of bins.
    """
    bin_idx = ceil(col("log_perplexity") * _BINS_PER_NAT).alias("step")
    histogram = scores.groupBy("language", bin_idx).count().toArrow().to_pandas()
    thresholds = [
        (
            language,
            np.quantile(
                bins["step"], quantile, weights=bins["count"], method="inverted_cdf"
            )
            / _BINS_PER_NAT,
        )
        for language, bins in histogram.groupby("language")
    ]
    return create_small_dataframe(
        scores.sparkSession, thresholds, "language int, log_threshold double"
    )


def _fit_vocabularies(
    train_docs: DataFrame, max_vocab_size: int, n_shards: int
) -> tuple[Encoder, Counter]:
    """Return a word encoder for all languages and the total training word count per language.

    Words tied on frequency are either all included in the ranked vocabulary or all excluded.
    """
    if not 0 <= max_vocab_size <= SHORT_KEYS - FIRST_WORD:
        raise ValueError(f"own_words must be between 0 and {SHORT_KEYS - FIRST_WORD}")
    partial_counts = map_batches(
        train_docs.select("language", "text"),
        lambda batches: _count_words(batches, n_shards),
        SHUFFLE_BLOCK_SCHEMA,
    )
    word_counts = stored(
        map_batches(
            shuffle_blocks(partial_counts), _sum_word_counts, _WORD_COUNT_SCHEMA
        ),
        "word-counts",
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("language").orderBy(desc("uses"))
    )
    histogram = (
        word_counts.groupBy("language", "uses")
        .count()
        .withColumn("as_frequent", cumulative_count)
    )
    cutoffs = (
        histogram.where(col("as_frequent") <= max_vocab_size)
        .groupBy("language")
        .agg(F.min("uses").alias("least"))
    )
    vocab = (
        word_counts.join(broadcast(cutoffs), "language")
        .where("uses >= least")
        .toArrow()
    )
    vocab = vocab.sort_by([("uses", "descending"), ("word", "ascending")])

    word_totals = Counter(dict(word_counts.groupBy("language").sum("uses").collect()))
    language_ids = vocab["language"].to_numpy()
    hashes = vocab["word"].to_numpy()
    vocab_bc = train_docs.sparkSession.sparkContext.broadcast(
        {language: hashes[language_ids == language] for language in word_totals}
    )

    def encode(group: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_hashes, counts = _hash_words(texts)
        ranks = (
            pc.index_in(
                word_hashes, pa.array(vocab_bc.value.get(group // 2, []), pa.int64())
            )
            .fill_null(-1)
            .to_numpy()
        )
        return np.where(ranks < 0, word_hashes, FIRST_WORD + ranks), counts

    return encode, word_totals


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = [
        (words.hashes(), words.counts)
        for words in (
            TokenizedTexts(texts[rows], LOWERCASE_TABLE) for rows in iter_slices(texts)
        )
    ]
    hashes, counts = map(np.concatenate, zip(*parts))
    return hashes.view(np.int64), counts


def _count_words(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for language, batch in split_batches_by_key(batches, "language", "text", 8 << 20):
        words, counts = np.unique(_hash_words(batch["text"])[0], return_counts=True)
        yield partition_into_blocks(
            language, hash_to_shard(words, n_shards), words, counts
        )


def _sum_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (language, _), blocks in iter_block_groups(batches):
        words, counts = merge_blocks(blocks)
        yield pa.record_batch(
            [np.full(len(words), language), words, counts], _WORD_COUNT_SCHEMA
        )
