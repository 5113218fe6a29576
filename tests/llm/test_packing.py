import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations, permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from formcast.llm import queries, tokens
from formcast.llm.bin_search import best_fit_decreasing, improve_packing
from formcast.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003\u2029\u3000aéàß'7.,",
    "  ",
    "'s",
    "b?",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file())


def compute_expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, stop - capacity)
            yield doc_id, chunk_index, start, stop - start, np.array(
                token_ids[start:stop], "<u4"
            ).tobytes()


def sequences_of(packed_chunks, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_chunks, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 3000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    encoder = tokens.TextEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
            min_size=1,
            max_size=4,
        )
    )
    def assert_encodings_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        actual = [
            text_tokens.tolist() for text_tokens in np.split(token_ids, offsets[1:-1])
        ]
        assert actual == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_encodings_match()


def test_local_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([5, 4, 3, 3, 3, 2], 10)
    assert len(initial_bins) == 3
    assert sorted(map(sorted, improve_packing(initial_bins, 10))) == [
        [2, 3, 5],
        [3, 3, 4],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=30))
def test_local_search_preserves_items_and_reaches_local_optimum(sizes):
    initial_bins = best_fit_decreasing(sizes, 40)
    bins = improve_packing(initial_bins, 40)
    assert sorted(sum(bins, [])) == sorted(sizes)
    assert len(bins) <= len(initial_bins) and all(
        0 < sum(bin_items) <= 40 for bin_items in bins
    )
    for bin_a, bin_b in permutations(bins, 2):
        for num_from_a, num_from_b in [(0, 1), (1, 1), (2, 1)]:
            for delta in {
                sum(b) - sum(a)
                for a in combinations(bin_a, num_from_a)
                for b in combinations(bin_b, num_from_b)
            }:
                new_loads = sum(bin_a) + delta, sum(bin_b) - delta
                assert (
                    max(new_loads) > 40
                    or new_loads[0] ** 2 + new_loads[1] ** 2
                    <= sum(bin_a) ** 2 + sum(bin_b) ** 2
                )


def test_sequences_preserve_all_tokens_of_edge_case_and_duplicate_rows(
    spark, tokenizer
):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 63,
                " a" * 64,
                *(" ".join(prose(n, n % 40)) for n in range(90)),
            ]
        )
    ]
    rows += [rows[12], (12, "the same id"), (None, "no id")]
    docs_df = create_documents_df(spark, rows).selectExpr(
        "*", "1 AS piece", "'x' AS ids"
    )
    packed_df = pack_chunks(
        chunk_documents(docs_df, queries.tokenizer_file(), 64, 2), 64, pool_size=40
    )

    packed_chunks = packed_df.collect()
    assert Counter(tuple(row[:5]) for row in packed_chunks) == Counter(
        compute_expected_pieces(tokenizer, rows, 64)
    )
    assert {
        row.sequence_id: row[1:] for row in assemble_sequences(packed_df, 64).collect()
    } == {
        sequence_id: (
            [chunk.doc_id for chunk in chunks],
            [chunk.length for chunk in chunks],
            sum(chunk.length for chunk in chunks),
            b"".join(chunk.ids for chunk in chunks),
        )
        for sequence_id, chunks in sequences_of(packed_chunks, 64).items()
    }


def test_preserves_rows_with_invalid_lengths_and_conflicting_columns(spark):
    lengths = [None, 0, 11, 10, 5, 5]
    chunks_df = create_documents_df(
        spark,
        [(n, "r", "f", "o") for n in lengths],
        "length int, row string, fields string, offset string",
    )
    packed_chunks = pack_chunks(chunks_df, 10).collect()
    assert Counter((row.length, row.offset) for row in packed_chunks) == Counter(
        zip(lengths, [None, None, None, 0, 0, 5])
    )
    assert {(row.row, row.fields) for row in packed_chunks} == {("r", "f")}
    assert pack_chunks(chunks_df.limit(0), 10).count() == 0


def test_packing_query_uses_near_minimal_sequence_count(spark, medium_data, tokenizer):
    rows = (
        queries.read_table(spark, medium_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_chunks = queries.packed_pieces(spark, medium_data).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in compute_expected_pieces(tokenizer, rows, 1024)
    ]
    assert sorted(tuple(row[:5]) for row in packed_chunks) == sorted(expected)
    assert (
        len(sequences_of(packed_chunks, 1024))
        <= math.ceil(sum(row.length for row in packed_chunks) / 1024) + 2
    )
