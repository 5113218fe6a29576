"""Split a batch of texts into flat word arrays, and hash or rank sliding windows of words."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from formcast.llm.batches import binary_array, lengths_to_offsets, concat_ranges

SPACE = ord(" ")
WHITE_SPACE = b"\t\n\v\f\r "
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def make_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps ``separators`` to spaces and optionally lowercases A-Z."""
    uppercase, lowercase = (
        (ascii_uppercase.encode(), ascii_lowercase.encode()) if lower else (b"", b"")
    )
    return bytes.maketrans(separators + uppercase, b" " * len(separators) + lowercase)


CASE_SENSITIVE_TABLE = make_translation_table(WHITE_SPACE, lower=False)
LOWERCASE_TABLE = make_translation_table(WHITE_SPACE, lower=True)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text, treating nulls as empty. Invalid UTF-8, which Spark allows, is replaced with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser (Steele et al., 2014) to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    ``data`` holds the normalised texts separated by spaces. Text ``t`` starts at byte offset ``origins[t]`` and has
    ``counts[t]`` words, starting at word index ``bounds[t]``. Word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    def __init__(self, texts: pa.Array, table: bytes = CASE_SENSITIVE_TABLE):
        text_bytes = as_bytes(texts)
        self.data = b" ".join([b"", *text_bytes, b" " * 8]).translate(table)
        self.origins = 1 + lengths_to_offsets(
            np.fromiter(map(len, text_bytes), np.int64, len(text_bytes)) + 1
        )
        self._in_word = np.frombuffer(self.data, np.uint8) != SPACE
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1])
        self.starts = boundaries[::2] + 1
        self.ends = boundaries[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def passages(self, first_words: np.ndarray, last_words: np.ndarray) -> list[bytes]:
        """Return the text between each pair of first and last word indices, inclusive."""
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[first_words].tolist(), self.ends[last_words].tolist()
            )
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return mix64(
                (uint64_view[offsets] << excess_bits)
                ^ (remaining.view(np.uint64) * GOLDEN_GAMMA)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(
                self.starts[word_indices] + chunk_offsets,
                lengths[word_indices] - chunk_offsets,
            ),
        )
        return hashes

    def ids(self) -> np.ndarray:
        """Dictionary-encode the words as 1-based ids, which are only comparable within this batch."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._in_word]
        return (
            binary_array(word_bytes, lengths_to_offsets(self.ends - self.starts))
            .dictionary_encode()
            .indices.to_numpy()
            + 1
        )

    def padded(
        self, values: np.ndarray, pad_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-word ``values`` with ``pad_width`` zeros after each text, and each text's start offset."""
        offsets = self.bounds + pad_width * np.arange(len(self.bounds))
        padded_values = np.zeros(offsets[-1], values.dtype)
        padded_values[concat_ranges(offsets[:-1], self.counts)] = values
        return padded_values, offsets[:-1]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` values."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def window_ranks(ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return 0-based dense ranks of the windows of ``width`` ids at ``starts``, compared exactly without hashing."""
    windows = np.ascontiguousarray(sliding_window_view(ids, width)[starts])
    packed_windows = pa.Array.from_buffers(
        pa.binary(width * ids.itemsize), len(starts), [None, pa.py_buffer(windows)]
    )
    return pc.rank(packed_windows, tiebreaker="dense").to_numpy().astype(np.int64) - 1
