"""Tokenise texts into words on ASCII whitespace (space and 0x09 to 0x0D)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from gridtally.llm.batches import to_binary_array, expand_ranges, sizes_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_SEED = 42

_SPACE = 0x20
_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


class WordBuffer:
    """Contiguous buffer of words from a batch of UTF-8 texts, each followed by a space so any n-gram is one slice.

    Word indices are global across the batch; text ``i`` covers the range ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.texts: list[bytes] = texts.to_pylist()
        joined_bytes = np.frombuffer(
            b" ".join([*self.texts, b""]).translate(_TO_SPACES), np.uint8
        )
        is_word_byte = joined_bytes != _SPACE
        is_word_end = ~is_word_byte & np.roll(is_word_byte, 1)
        normalised_bytes = joined_bytes[is_word_byte | is_word_end]

        self._text_offsets = sizes_to_offsets([len(text) + 1 for text in self.texts])
        self._source_ends = np.flatnonzero(is_word_end)
        self._data = normalised_bytes.tobytes()
        self._starts = np.concatenate(
            [[0], np.flatnonzero(normalised_bytes == _SPACE) + 1]
        )
        self.bounds = np.searchsorted(self._source_ends, self._text_offsets)
        self.counts = np.diff(self.bounds)

    def windows(self, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word index of every sliding window of ``n_words`` words within a text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - n_words + 1, 0))

    def phrases(
        self, start_indices: np.ndarray, n_words: np.ndarray | int
    ) -> list[bytes]:
        """Return the n-gram of ``n_words`` words at each start index, joined by single spaces."""
        return [
            self._data[start:end] for start, end in self._slices(start_indices, n_words)
        ]

    def hashes(
        self, start_indices: np.ndarray, n_words: np.ndarray | int
    ) -> np.ndarray:
        """Return the XXH64 hash of each n-gram that ``phrases`` returns for the same arguments."""
        data = self._data
        digests = [
            xxh64_intdigest(data[start:end], HASH_SEED)
            for start, end in self._slices(start_indices, n_words)
        ]
        return np.fromiter(digests, np.uint64, len(digests))

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words as small integer ids; two words share an id only if they are equal."""
        return (
            to_binary_array(self._data, self._starts)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def byte_offset(self, text_index: int, word_index: int) -> int:
        """Return a word's byte offset in its original text, or the text length if ``word_index`` is past the end."""
        if word_index >= self.counts[text_index]:
            return len(self.texts[text_index])
        global_index = self.bounds[text_index] + word_index
        word_length = self._starts[global_index + 1] - self._starts[global_index] - 1
        return (
            self._source_ends[global_index]
            - word_length
            - self._text_offsets[text_index]
        )

    def _slices(self, start_indices: np.ndarray, n_words: np.ndarray | int) -> zip:
        return zip(
            self._starts[start_indices].tolist(),
            (self._starts[start_indices + n_words] - 1).tolist(),
        )
