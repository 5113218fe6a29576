import random
from collections import Counter
from hashlib import sha256

import pytest

from formcast.llm import queries
from formcast.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    get_final_plan,
    prose,
    split_words,
)


def brute_force(rows, window):
    """Yield the expected (doc_id, word count, removed word count, remaining text) for each row."""
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(doc for doc in tokenized_docs if doc[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized_docs:
        starts = [] if doc_id is None else range(len(words) - window + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_ngram[tuple(words[start : start + window])] < doc_id
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )


def collect_results(deduplicated_df):
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in deduplicated_df.collect()
    )


@pytest.mark.parametrize("bucket_size", [3, 512], ids=["salted", "plain"])
def test_injected_passage_removal_matches_brute_force(spark, bucket_size):
    passage = prose("passage", 130)
    rng = random.Random(0)
    texts = [
        prose(n, n) + passage[n : n + length] + prose(-n, 30)
        for n, length in enumerate([120, 49, 50, 51, 90] * 8, 1)
    ]
    texts += (
        [apply_random_edits(passage, 1, n) for n in range(12)]
        + [passage] * 9
        + [["la"] * 700, ["la"] * 60, ["la", "di"] * 90]
    )
    texts = [
        "".join(word + rng.choice([" ", "\n", " \t "]) for word in words)
        for words in texts
    ] + EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    rows += [rows[0], rows[0], (rows[4][0], texts[1]), (None, texts[0]), (None, None)]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, rows), bucket_size=bucket_size
    )
    assert collect_results(deduplicated_df) == Counter(brute_force(rows, 50))


@pytest.mark.parametrize("window", [1, 7])
def test_removal_matches_brute_force_with_small_vocabulary(spark, window):
    rows = [(n % 50, " ".join(random.Random(n).choices("abc", k=n))) for n in range(70)]
    assert collect_results(
        remove_repeated_passages(create_documents_df(spark, rows), window, 20)
    ) == Counter(brute_force(rows, window))


def test_preserves_remaining_text_and_other_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " é\tx\n\na  b\nc d\n"),
        (3, "A b c"),
        (4, None),
        (5, "z a b c \n"),
    ]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "'r' AS row", "'c' AS cuts", "'v' AS variant", "'old' AS n_words"
    )
    deduplicated_df = remove_repeated_passages(docs_df, window=3).orderBy("doc_id")
    assert deduplicated_df.columns == [*docs_df.columns, "n_removed"]
    assert [row.text for row in deduplicated_df.collect()] == [
        "a b c",
        " é\tx\n\nd\n",
        "A b c",
        None,
        "z ",
    ]
    assert deduplicated_df.first()[2:] == ("r", "c", "v", 3, 0)
    assert remove_repeated_passages(docs_df.limit(0)).count() == 0


def test_repeated_passages_query_matches_brute_force_and_shuffles_texts_once(
    spark, small_data, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = (
        queries.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*row[:3], sha256(row[3].encode()).hexdigest()) for row in brute_force(rows, 50)
    ]
    result_df = queries.repeated_passages(spark, small_data)
    assert "ReusedExchange" in get_final_plan(result_df)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert any(row[2] for row in expected)
