"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re

from formcast.session import create_small_dataframe

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "\x00", "naïve café 🙂 é", "x" * 70_000]


def prose(seed, num_words: int, vocab_size: int = 3000) -> list[str]:
    rng = random.Random(seed)
    return [
        f"w{rng.randrange(vocab_size)}" + "é" * rng.choice([0, 0, 0, 1, 6])
        for _ in range(num_words)
    ]


def apply_random_edits(words: list[str], num_edits: int, seed) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return words


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def create_documents_df(spark, rows, ddl="doc_id long, text string"):
    return create_small_dataframe(spark, list(rows), ddl).repartition(3)


def compute_component_labels(num_nodes: int, edges) -> list[int]:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its connected component."""
    labels, edges = list(range(num_nodes)), list(edges)
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
