"""Split text into single-script words and extract character n-gram features for language identification."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from formcast.llm.batches import (
    binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from formcast.llm.words import GOLDEN_GAMMA, as_strings, mix64

# Unicode blocks per script, as inclusive code point ranges. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2
FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 4
_CODE_POINT_LIMIT = 0x40000

Alphabet = tuple[np.ndarray, np.ndarray, np.ndarray]


@cache
def alphabet() -> Alphabet:
    """Build code point lookup tables: script id (0 if non-word), is-letter flag (false for marks) and lowercase."""
    characters = [chr(code_point) for code_point in range(_CODE_POINT_LIMIT)]
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    script_ids = (categories == "L").astype(np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=2):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id * np.isin(
                categories[first : last + 1], ["L", "M"]
            )
    return (
        script_ids,
        categories == "L",
        np.array([ord(character.lower()[0]) for character in characters], np.uint32),
    )


class WordFeatures:
    """Word segmentation of a batch of texts, with hashed features for each distinct word.

    Text ``t`` has ``counts[t]`` words. Word ``w`` spans code points ``starts[w]:stops[w]`` of text ``owners[w]``.
    ``kinds[w]`` is its distinct-word id, which indexes ``scripts`` (script id) and ``letters`` (letter count).
    """

    def __init__(self, texts: pa.Array, lookup_tables: Alphabet):
        script_table, is_letter, lowercase_table = lookup_tables
        strings = as_strings(texts)
        text_offsets = 1 + lengths_to_offsets(
            np.fromiter(map(len, strings), np.int64, len(strings)) + 1
        )
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), "<u4"
        )
        script_ids = script_table.take(code_points, mode="clip")
        boundaries = run_starts(script_ids)
        word_runs = np.flatnonzero(script_ids[boundaries])
        starts = boundaries[word_runs]
        stops = boundaries[word_runs + 1]
        self.counts = np.diff(np.searchsorted(starts, text_offsets))
        self.owners = np.repeat(np.arange(len(strings)), self.counts)
        self.starts, self.stops = (
            starts - text_offsets[self.owners],
            stops - text_offsets[self.owners],
        )

        encoded = binary_array(
            code_points[script_ids != 0], 4 * lengths_to_offsets(stops - starts)
        ).dictionary_encode()
        self.kinds = encoded.indices.to_numpy()
        representative_idx = np.empty(len(encoded.dictionary), np.int64)
        representative_idx[self.kinds] = np.arange(len(starts))
        lengths = (stops - starts)[representative_idx]
        vocab_code_points = code_points[
            concat_ranges(starts[representative_idx], lengths)
        ]
        self.scripts = script_ids[starts[representative_idx]]
        self.letters = np.diff(
            lengths_to_offsets(is_letter[vocab_code_points])[
                lengths_to_offsets(lengths)
            ]
        )

        # Concatenate the lowercased distinct words. Word k starts at ``slots[k]`` with a zero as its boundary marker.
        self.slots = lengths_to_offsets(lengths + 1)
        self._padded = np.zeros(self.slots[-1] + MAX_NGRAM_LENGTH, np.uint64)
        self._padded[concat_ranges(self.slots[:-1] + 1, lengths)] = lowercase_table[
            vocab_code_points
        ]

    def gram_features(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the feature index at every position. N-grams not within a word map to 0."""
        n_positions = self.slots[-1]
        hashes = np.zeros(n_positions, np.uint64)
        in_word = np.ones(n_positions, bool)
        for offset in range(MAX_NGRAM_LENGTH):
            code_points = self._padded[offset : offset + n_positions]
            hashes = (hashes + code_points + 1) * GOLDEN_GAMMA
            yield _feature_index(hashes) * (in_word if offset else code_points != 0)
            if offset:
                in_word &= code_points != 0

    def word_features(self) -> np.ndarray:
        """Return the whole-word feature index of each distinct word."""
        positions = concat_ranges(
            np.zeros(len(self.scripts), np.int64), np.diff(self.slots)
        ).view(np.uint64)
        return _feature_index(
            np.add.reduceat(
                mix64(self._padded[: len(positions)] + positions * GOLDEN_GAMMA),
                self.slots[:-1],
            )
        )


def _feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - FEATURE_BITS)).view(np.int64)
