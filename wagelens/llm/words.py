"""Vectorized word tokenization and 64-bit hashing of words and word n-grams."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from wagelens.llm.arrays import GOLDEN_RATIO_64, sliding_uint64, mix64, sizes_to_offsets

_SHORT_WORD_BYTES = 32


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to a space."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


WHITESPACE_TRANSLATION = _build_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_TRANSLATION = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


class Words:
    """A batch of texts tokenized into one flat word sequence; text ``i`` starts at ``offsets[i]``."""

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        self._data = b" ".join([b"", *encoded, b""]).translate(translation_table)
        in_word = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[0::2].copy()
        self._ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in encoded])
        )
        self.counts = np.diff(self.offsets)

    def between(self, start_index: int, end_index: int) -> list[bytes]:
        """Return the normalized words in ``[start_index, end_index)`` of the flat sequence."""
        bounds = zip(
            self._starts[start_index:end_index].tolist(),
            self._ends[start_index:end_index].tolist(),
        )
        return [self._data[start:stop] for start, stop in bounds]

    def of_text(self, text_index: int) -> list[bytes]:
        """Return the normalized words of one text."""
        return self.between(self.offsets[text_index], self.offsets[text_index + 1])

    def hashes(self) -> np.ndarray:
        """Return one hash per word. Short words are hashed in vectorized passes of eight bytes each."""
        windows = sliding_uint64(self._data)
        lengths = self._ends - self._starts
        hashes = lengths.view(np.uint64) * GOLDEN_RATIO_64
        active = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            excess_bits = 8 * np.maximum(offset + 8 - lengths[active], 0).view(
                np.uint64
            )
            hashes[active] = mix64(
                hashes[active] ^ (windows[self._starts[active] + offset] << excess_bits)
            )
            active = np.flatnonzero(lengths > offset + 8)
        for i in active:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self._data[self._starts[i] : self._ends[i]]
            )
        return hashes


def rolling_hashes(
    word_hashes: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each n up to ``max_n``, yield n and the signed hash of the n-gram starting at each word.

    The output includes n-grams that cross text boundaries, which the caller must filter out.
    """
    ngram_hashes = word_hashes
    yield 1, ngram_hashes.view(np.int64)
    for n in range(2, max_n + 1):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_RATIO_64 + word_hashes[n - 1 :]
        yield n, ngram_hashes.view(np.int64)
