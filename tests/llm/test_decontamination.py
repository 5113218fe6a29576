import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from formcast.llm import frames, queries
from formcast.llm.decontamination import find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_final_plan,
    lower_ascii,
    prose,
)

ITEMS_SCHEMA = "item_id long, text string"


def split_normalized_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_normalized_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_normalized_words(text), set(), set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), len(hit_positions), tuple(
            sorted(str(item_id) for item_id in matched_ids - {None})
        ), bool(hit_positions)


@pytest.mark.parametrize(
    ("max_pattern_bytes", "broadcast_bytes"),
    [(1 << 20, 1 << 20), (1500, 1 << 20), (1500, 600)],
    ids=["one automaton", "in parts", "in parts with many hits"],
)
def test_hits_match_brute_force(spark, monkeypatch, max_pattern_bytes, broadcast_bytes):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    question = prose("question", 40)
    items = [
        (10, " ".join(question)),
        (9, "-".join(question[5:25])),
        (2, "Short, Item!"),
        (2, "Short, Item!"),
    ]
    items += [(3, None), (4, "?!"), (None, "no id"), (5, "É"), (6, "la la")]
    texts = [
        ", ".join(prose(n, 5) + question[n : n + length]).replace("w", "W")
        for n, length in enumerate([9, 10, 30] * 4)
    ]
    texts += [
        "ends in short",
        "item begins",
        "SHORT_ITEM",
        "shorter item",
        "no id",
        "é",
        "É",
        "la la la x la",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    docs = create_documents_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    actual = find_contamination(
        docs,
        create_documents_df(spark, items, ITEMS_SCHEMA),
        max_pattern_bytes=max_pattern_bytes,
    ).collect()
    assert Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in actual
    ) == Counter(brute_force(rows, items))


@pytest.mark.parametrize(
    "max_pattern_bytes", [1 << 20, 12], ids=["one automaton", "in parts"]
)
def test_question_and_answer_spans_use_original_text_offsets(spark, max_pattern_bytes):
    text = "🙂 Ünrelated...  WHAT is\n the café?! Filler; Forty-Two."
    items_df = create_documents_df(
        spark,
        [("q1", "What is the café", "forty two")],
        "item_id string, question string, answer string",
    )
    docs = create_documents_df(spark, [(1, text)]).selectExpr(
        "*", "5 AS spans", "'kept' AS given", "7 AS `odd.name`"
    )
    docs = docs.selectExpr("*", "8 AS digest", "9 AS uses")
    result = find_contamination(
        docs,
        items_df,
        fields=["question", "answer"],
        max_pattern_bytes=max_pattern_bytes,
    ).first()
    assert [text[span.char_start : span.char_stop] for span in result.spans] == [
        "WHAT is\n the café",
        "Forty-Two",
    ]
    assert (
        result.item_ids,
        result.given,
        result["odd.name"],
        result.digest,
        result.uses,
    ) == (["q1"], "kept", 7, 8, 9)


def test_empty_tables(spark):
    docs = create_documents_df(spark, [(1, "some words")])
    items_df = create_documents_df(spark, [(1, "some words")], ITEMS_SCHEMA)
    assert find_contamination(docs, items_df.limit(0)).select(
        "n_words", "contaminated"
    ).collect() == [(2, False)]
    assert find_contamination(docs.limit(0), items_df).count() == 0


def test_query_matches_brute_force_in_one_scan_without_shuffle(spark, medium_data):
    rows = (
        queries.read_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force(
            rows, queries.read_table(spark, medium_data, "benchmark").collect()
        )
    ]
    actual_df = queries.benchmark_contamination(spark, medium_data)
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected)
    assert any(row[-1] for row in expected)
    plan = get_final_plan(actual_df.filter("contaminated"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
