from itertools import combinations

import numpy as np
import pytest

from formcast.llm import frames, queries
from formcast.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    group_near_duplicates,
    super_minhash,
)
from formcast.llm.words import GOLDEN_GAMMA, mix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    compute_component_labels,
    lower_ascii,
    prose,
    split_words,
)


def brute_force(texts, threshold_percent):
    """Compute the expected groups by pairwise Jaccard similarity, using list indices as document IDs."""
    tokenized_texts = [split_words(lower_ascii(text)) for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized_texts
    ]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if not shingle_sets[a].isdisjoint(shingle_sets[b])
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(
            compute_component_labels(len(shingle_sets), edges)
        )
    ]


def compute_signature_without_early_stop(elements, num_slots):
    signature = [2**64 - 1] * num_slots
    for element in elements:
        permutation = list(range(num_slots))
        for rank, hash_value in enumerate(
            mix64(
                element + GOLDEN_GAMMA * np.arange(1, num_slots + 1, dtype=np.uint64)
            ).tolist()
        ):
            swap_index = rank + ((hash_value & 0xFFFFFF) * (num_slots - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 40 | hash_value >> 24
            )
    return signature


def test_early_stopping_does_not_change_signature():
    sizes = np.array([1, 0, 300, 2, 17, 60])
    elements = np.random.default_rng(0).integers(0, 2**64, sizes.sum(), np.uint64)
    expected = [
        compute_signature_without_early_stop(set_elements, 24)
        for set_elements in np.split(elements, sizes.cumsum()[:-1])
    ]
    assert super_minhash(elements, sizes, 24).tolist() == expected


def test_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (3000, 40), np.uint64)
    left_signatures, right_signatures = (
        super_minhash(subsets.ravel(), np.full(3000, 30), 64)
        for subsets in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 64


@pytest.mark.parametrize(
    "tile_words", [1 << 17, 900], ids=["whole buckets", "crowded buckets"]
)
def test_groups_match_brute_force(spark, tile_words):
    base_words = prose("base", 120)
    edit_chain = [prose("chain", 150)]
    boundary_words = [f"b{n}" for n in range(104)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    texts = (
        [apply_random_edits(base_words, n % 4, n) for n in range(60)]
        + edit_chain[::-1]
        + [boundary_words, boundary_words[:89], boundary_words[16:]]
    )
    texts = [" ".join(words) for words in texts] + [
        "A b",
        "a\n B",
        "a b c",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    groups_df = group_near_duplicates(
        create_documents_df(spark, enumerate(texts)),
        MinHashSettings(85, tile_words=tile_words),
    )
    expected = brute_force(texts, 85)
    assert sorted(map(tuple, groups_df.collect())) == expected
    assert [row[2] for row in expected[72:76]] == [60, 73, 73, 75]


def test_finds_pairs_at_threshold_among_texts_with_shared_passage(spark):
    passage = [f"p{n}" for n in range(174)]
    suffixes = [
        [f"t{n}.{k}" for k in range(15 if n % 20 == 7 else 16 + n % 5)]
        for n in range(60)
    ]
    texts = [" ".join(passage + suffix) for suffix in suffixes]
    groups_df = group_near_duplicates(
        create_documents_df(spark, enumerate(texts)),
        MinHashSettings(85, bands=12, tile_words=400),
    )
    expected = brute_force(texts, 85)
    assert sorted(map(tuple, groups_df.collect())) == expected
    assert [row[0] for row in expected if not row[3]] == [27, 47]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    rows = [
        (5, "same"),
        (5, "same"),
        (7, "SAME"),
        (None, "same"),
        (None, "alone"),
        (8, None),
        (9, None),
        (3, "a"),
        (3, "b"),
    ]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "'r' AS row", "'k' AS kept", "'n' AS rows"
    )
    actual = drop_near_duplicates(docs_df).orderBy("doc_id").collect()
    assert actual == [
        (*row, "r", "k", "n") for row in [(3, "b"), (5, "same"), (8, None), (9, None)]
    ]


def test_text_groups_query_matches_brute_force(spark, small_data):
    texts = [
        row.text
        for row in queries.read_table(spark, small_data, "documents")
        .orderBy("doc_id")
        .collect()
    ]
    assert sorted(
        map(tuple, queries.text_groups(spark, small_data).collect())
    ) == brute_force(texts, 85)
