"""Vectorized word splitting for a block of UTF-8 texts, without allocating a Python object per word."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    PADDING,
    binary_array,
    lengths_to_offsets,
    hash_slices,
    mix64,
    element_row_indices,
)

WHITESPACE = b" \t\n\v\f\r"

# A word is a maximal run of bytes of the same nonzero class. Non-ASCII characters count as letters.
NON_WHITESPACE = bytes(byte not in WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
WORDS_AND_PUNCTUATION = bytes(
    is_non_space + is_alnum
    for is_non_space, is_alnum in zip(NON_WHITESPACE, ALPHANUMERIC)
)


class TokenizedTexts:
    """Words stored as offsets into a single buffer in which each text is surrounded by line feeds.

    Text ``i`` starts at byte ``text_bounds[i]`` and has ``counts[i]`` words, starting at word index ``bounds[i]``.
    """

    def __init__(
        self, texts: Sequence[bytes], byte_classes: bytes, lower_ascii: bool = False
    ) -> None:
        joined = b"\n".join([b"", *texts, b"\n" * PADDING])
        self.buffer = joined.lower() if lower_ascii else joined
        self.data = np.frombuffer(self.buffer, np.uint8)
        self._classes = np.frombuffer(joined.translate(byte_classes), np.uint8)
        boundaries = np.flatnonzero(self._classes[1:] != self._classes[:-1]) + 1
        if max(byte_classes) == 1:
            self.starts = boundaries[::2].copy()
            self.ends = boundaries[1::2].copy()
        else:
            start_indices = np.flatnonzero(self._classes[boundaries])
            self.starts = boundaries[start_indices]
            self.ends = boundaries[start_indices + 1]
        self.text_bounds = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return element_row_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_slices(self.data, self.starts, self.ends - self.starts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as an Arrow array."""
        return binary_array(
            self.data[self._classes != 0], lengths_to_offsets(self.ends - self.starts)
        )

    def single_spaced(self) -> bytes:
        """Return all words, each followed by one space.

        Words must be at least one byte apart, which is not guaranteed with multiple byte classes.
        """
        output = self.data.copy()
        keep_mask = self._classes != 0
        output[self.ends], keep_mask[self.ends] = ord(" "), True
        return output[keep_mask].tobytes()

    def count_bytes(self, target_bytes: bytes) -> np.ndarray:
        """Count the bytes in each text that are in ``target_bytes``, which must not include a line feed."""
        is_match = np.frombuffer(
            self.buffer.translate(bytes(byte in target_bytes for byte in range(256))),
            bool,
        )
        return np.diff(np.searchsorted(np.flatnonzero(is_match), self.text_bounds))


def hash_ngrams(
    word_hashes: np.ndarray, text_indices: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every word n-gram that lies within a single text."""
    num_windows = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:num_windows].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= np.uint64(0x9E3779B97F4A7C15)
        ngram_hashes += word_hashes[offset : offset + num_windows]
    start_indices = np.flatnonzero(
        text_indices[:num_windows]
        == text_indices[ngram_size - 1 : ngram_size - 1 + num_windows]
    )
    return start_indices, mix64(ngram_hashes[start_indices])
