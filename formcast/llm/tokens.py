"""Encode texts as token ids, using a cache to avoid tokenizing the same word repeatedly."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from formcast.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_slices,
)
from formcast.llm.words import SPACE, WHITE_SPACE, as_bytes, as_strings

MAX_REMEMBERED_BYTES = 12 << 20

_MARKS = b".,;:!?"
_MAY_BEGIN_WORD = bytes(byte in WHITE_SPACE + _MARKS for byte in range(256))
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_MAY_END_SPACE = np.isin(
    range(256),
    [
        chr(codepoint).encode()[-1]
        for codepoint in range(0x3001)
        if chr(codepoint).isspace()
    ],
)


def splits_at_word_boundaries(definition: dict) -> bool:
    """Return whether the tokenizer splits at every offset from ``word_starts``, as byte-level BPE does."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and all(
            not any(token["content"].encode().translate(_MAY_BEGIN_WORD))
            and not token["rstrip"]
            for token in definition.get("added_tokens", [])
        )
    )


def word_starts(data: bytes) -> np.ndarray:
    """Return the byte offsets at which ``data`` can safely be split into words.

    These are where ASCII whitespace follows a known non-whitespace character, or punctuation follows an ASCII letter.
    """
    byte_values = np.frombuffer(data, np.uint8)
    offsets = (
        np.flatnonzero(np.frombuffer(data.translate(_MAY_BEGIN_WORD), bool)[2:]) + 2
    )
    prev_bytes = byte_values[offsets - 1]
    # A two-byte UTF-8 character with a lead byte above 0xC2 is never whitespace.
    follows_non_space = ~_MAY_END_SPACE[prev_bytes] | (byte_values[offsets - 2] > 0xC2)
    return offsets[
        np.where(
            byte_values[offsets] <= SPACE, follows_non_space, _IS_LETTER[prev_bytes]
        )
    ]


class TextEncoder:
    """Encoder with a per-word cache. Produces the same ids as ``tokenizers`` without special tokens added."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the model's built-in word cache. It is thread-local and outlives the model, so a reused worker would
        # leak one per job. Clearing it does not free the memory.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        self._by_word = splits_at_word_boundaries(json.loads(definition))
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._lengths = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the offsets that delimit each text."""
        text_bytes = as_bytes(texts)
        data = b"".join(text_bytes)
        text_offsets = lengths_to_offsets(
            np.fromiter(map(len, text_bytes), np.int64, len(text_bytes))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[word_starts(data)] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        encoded = self._encode_distinct(words.dictionary).take(words.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            np.searchsorted(boundaries, text_offsets)
        ].astype(np.int64)

    def _encode_distinct(self, words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids, lengths = [self._ids], [self._lengths]
        for rows in iter_slices(new_words, 1 << 14):
            texts = as_strings(new_words[rows])
            new_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(new_ids), np.uint32))
            lengths.append(np.fromiter(map(len, new_ids), np.int32))
        ids = np.concatenate(ids)
        lengths = np.concatenate(lengths)
        if self._words.nbytes + new_words.nbytes <= MAX_REMEMBERED_BYTES:
            self._words, self._ids, self._lengths = (
                pa.concat_arrays([self._words, new_words]),
                ids,
                lengths,
            )
        token_indices = concat_ranges(
            lengths_to_offsets(lengths)[cache_indices], lengths[cache_indices]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths[cache_indices]), ids[token_indices]
        )
