import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from formcast.llm import frames, kneser_ney, queries
from formcast.llm.kneser_ney import BEGIN, END
from formcast.llm.quality import QualitySettings, classify_quality
from tests.llm.corpus import create_documents_df

LABELLED_SCHEMA = "doc_id long, text string, lang string"


class ReferenceKneserNeyModel:
    """Recursive, dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts):
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for order in (3, 2):
            counts.update([ngram[1:] for ngram in counts if len(ngram) == order])
        self.following = defaultdict(dict)
        self.discounts = {}
        for ngram, count in counts.items():
            self.following[ngram[:-1]][ngram[-1]] = count
        for order in (1, 2, 3):
            n = Counter(count for ngram, count in counts.items() if len(ngram) == order)
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
        self.totals, self.reserved = Counter(), Counter()
        for ngram, count in counts.items():
            self.totals[ngram[:-1]] += count
            self.reserved[ngram[:-1]] += self.discounts[len(ngram)][min(count, 3)]

    @staticmethod
    def grams(text):
        tokens = (BEGIN, *text, END)
        return [tokens[max(0, stop - 3) : stop] for stop in range(2, len(tokens) + 1)]

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.following[()]) + 1)
        )
        next_token_counts = self.following.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_token_counts:
            return lower_order_prob
        count = next_token_counts.get(ngram[-1], 0)
        backoff_mass = self.reserved[ngram[:-1]]
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / self.totals[ngram[:-1]]


def sample_zipf_ids(seed, count):
    return random.Random(seed).choices(
        range(2, 900), [rank**-1.3 for rank in range(1, 899)], k=count
    )


@pytest.mark.parametrize(
    "long_from", [10_000, 30, 2], ids=["short keys", "mixed keys", "long keys"]
)
@pytest.mark.parametrize(("shards", "lanes"), [(1, 1), (7, 2.5)])
def test_sharded_scores_match_reference_model(spark, shards, lanes, long_from):
    def encode(group, texts):
        tokenized_texts = [text.split() for text in texts.to_pylist()]
        ids = np.array(sum(tokenized_texts, []), np.int64)
        return np.where(ids < long_from, ids, (-1) ** ids * ids << 40), np.array(
            [len(words) for words in tokenized_texts]
        )

    def create_texts_df(rows):
        text_rows = [
            (group, doc_id, " ".join(map(str, ids))) for group, doc_id, ids in rows
        ]
        return create_documents_df(
            spark, text_rows, "group int, doc_id long, text string"
        )

    train_rows = [(n % 2, n, sample_zipf_ids(n, n % 90)) for n in range(200)]
    eval_rows = [
        (n % 2, n * 2**40 - 9, sample_zipf_ids(-n, n) + [5000] * (n % 3))
        for n in range(1, 24)
    ] + train_rows[1:5]
    reference_models = [
        ReferenceKneserNeyModel(
            ids for row_group, _, ids in train_rows if row_group == group and ids
        )
        for group in (0, 1)
    ]
    models = kneser_ney.train_trigram_models(
        create_texts_df(train_rows), encode, {0: shards, 1: shards}
    )
    scores_df = kneser_ney.score_texts(
        create_texts_df([*eval_rows, (0, 77, []), (2, 78, [3]), (0, None, [3])]),
        models,
        {0: lanes, 1: lanes},
    )
    assert sorted(map(tuple, scores_df.collect())) == [
        (
            group,
            doc_id,
            pytest.approx(
                -sum(
                    math.log(reference_models[group].chance(ngram))
                    for ngram in ReferenceKneserNeyModel.grams(ids)
                )
            ),
            len(ids) + 1,
        )
        for group, doc_id, ids in sorted(eval_rows)
    ]


def test_large_vocabulary_has_no_word_id_collisions(spark):
    def make_text(seed):
        rare_words = random.Random(seed).choices(range(150_000), k=1000)
        return " ".join(
            [
                *(f"r{word}" for word in rare_words),
                *(f"w{word}" for word in sample_zipf_ids(seed, 200)),
            ]
        )

    # Synthetic junk documents that share no words with the trusted texts.
    junk_rows = [
        (1000 + n, " ".join(f"junk{n}x{k}" for k in range(50)), "aa") for n in range(10)
    ]
    docs_df = create_documents_df(
        spark,
        [(n, make_text(n), "aa") for n in range(260)] + junk_rows,
        LABELLED_SCHEMA,
    )
    rows = docs_df.selectExpr(
        "doc_id", "split(text, ' ') AS words", "pmod(xxhash64(text), 2) AS half"
    ).collect()
    reference_models = [
        ReferenceKneserNeyModel(
            row.words for row in rows if row.half == fold and row.doc_id < 260
        )
        for fold in (0, 1)
    ]
    assert all(len(model.following[()]) > 2**16 for model in reference_models)

    results_by_id = {
        row.doc_id: row
        for row in classify_quality(docs_df, docs_df.where("doc_id < 260")).collect()
    }
    for row in (row for row in rows if row.doc_id < 10 or row.doc_id >= 1000):
        log_probs = [
            math.log(reference_models[1 - row.half].chance(ngram))
            for ngram in ReferenceKneserNeyModel.grams(row.words)
        ]
        assert results_by_id[row.doc_id].perplexity == pytest.approx(
            math.exp(-np.mean(log_probs)), rel=1e-5
        )
    assert not any(results_by_id[doc_id].kept for doc_id, _, _ in junk_rows)


def test_edge_case_rows_are_classified_as_documented(spark):
    def make_text(seed, count=60):
        return " ".join(f"w{word}" for word in sample_zipf_ids(seed, count))

    clean_rows = [(n, make_text(n), "aa") for n in range(100)]
    edge_case_rows = [
        (200, None, "aa"),
        (201, " \n", "aa"),
        (202, make_text(202), None),
        (203, make_text(203), "untrusted"),
        (None, make_text(1), "aa"),
    ]
    edge_case_rows += [
        (204, "qq zz xx yy", "aa"),
        (205, make_text(205, 40_000), "aa"),
        (206, make_text(5), "aa"),
        (206, make_text(5), "aa"),
    ]
    edge_case_rows += [
        (300, "the only trusted text", "lonely"),
        (301, None, "wordless"),
    ]
    docs_df = create_documents_df(
        spark, clean_rows + edge_case_rows, LABELLED_SCHEMA
    ).selectExpr("*", "'x' AS language", "'y' AS `group`", "1 AS kept")
    trusted_df = create_documents_df(
        spark,
        [(n,) for n in [*range(100), 5, 200, 202, 300, 301, 999, None]],
        "doc_id long",
    )
    results = classify_quality(
        docs_df, trusted_df, QualitySettings(quantile=0.9, waves=2)
    ).collect()

    results_by_id = {row.doc_id: row for row in results}
    assert len(results) == len(clean_rows + edge_case_rows)
    assert 90 <= sum(results_by_id[n].kept for n in range(100)) <= 92
    assert {
        n: row.kept for n, row in results_by_id.items() if row.perplexity is None
    } == {
        **dict.fromkeys([200, 201, 301], False),
        **dict.fromkeys([202, 203, 300, None], True),
    }
    assert not results_by_id[204].kept and results_by_id[205].kept
    assert results_by_id[206].perplexity == results_by_id[5].perplexity


def test_results_are_unchanged_when_trusted_ids_exceed_broadcast_limit(
    spark, configure, monkeypatch
):
    docs_df = create_documents_df(
        spark,
        [(n, " ".join(map(str, sample_zipf_ids(n, 40))), "aa") for n in range(80)],
        LABELLED_SCHEMA,
    )

    def collect_classifications(num_batches):
        classified_df = classify_quality(
            docs_df,
            docs_df.where("doc_id < 60"),
            QualitySettings(quantile=0.8, waves=num_batches),
        )
        return (
            classified_df.selectExpr("doc_id", "round(perplexity, 2)", "kept")
            .orderBy("doc_id")
            .collect()
        )

    expected = collect_classifications(num_batches=2)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert collect_classifications(num_batches=1) == expected
    assert {row.kept for row in expected} == {True, False}


def test_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, "some words", "aa")], LABELLED_SCHEMA)
    assert classify_quality(docs_df, docs_df.limit(0)).collect() == [
        (1, "aa", None, None, True)
    ]
    assert classify_quality(docs_df.limit(0), docs_df).count() == 0


def test_separates_held_out_documents_by_quality(spark, medium_data):
    labels_df = queries.read_table(spark, medium_data, "labels")
    classified_df = classify_quality(
        queries.read_table(spark, medium_data, "documents"),
        labels_df.where("quality = 1 AND doc_id % 3 > 0"),
    )
    keep_rates = dict(
        classified_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
        .groupby("quality")
        .kept.mean()
    )
    assert keep_rates[1] > 0.9 and keep_rates[0] < 0.5


def test_shard_batch_scores_sum_to_unbatched_scores(spark):
    def encode(group, texts):
        tokenized_texts = [text.split() for text in texts.to_pylist()]
        ids = np.array(sum(tokenized_texts, []), np.int64)
        return np.where(ids < 30, ids, ids << 40), np.array(
            [len(words) for words in tokenized_texts]
        )

    rows = [(n % 2, n, " ".join(map(str, sample_zipf_ids(n, 80)))) for n in range(20)]
    texts_df = create_documents_df(spark, rows, "group int, doc_id long, text string")
    lanes = {0: 1, 1: 2}
    models = kneser_ney.train_trigram_models(
        texts_df.where("doc_id < 14"), encode, {0: 6, 1: 5}
    )
    expected = {
        row.doc_id: (row.cost, row.n_tokens)
        for row in kneser_ney.score_texts(texts_df, models, lanes).collect()
    }
    first_batch, second_batch = (
        kneser_ney.score_texts(
            texts_df, models, lanes, kneser_ney.ShardBatch(n, 2)
        ).collect()
        for n in range(2)
    )
    pairs = zip(sorted(first_batch), sorted(second_batch), strict=True)
    assert {
        left.doc_id: (left.cost + right.cost, left.n_tokens + right.n_tokens)
        for left, right in pairs
    } == expected
