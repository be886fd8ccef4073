"""An interpolated Kneser-Ney character model for a single language, stored in sorted arrays of hashes.

Each n-gram is packed into a 64-bit integer with its last character in the low bits, so masking drops the first
character and shifting drops the last.
See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1999).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from gridtally.llm.batches import sizes_to_offsets

# Multiplication by an odd number is a bijection modulo 2**64, so n-gram hashes never collide.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_DISCOUNT_RANGE = (0.1, 0.9)


def extract_char_ngrams(
    texts: Sequence[bytes], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each character, and the offsets that delimit each text's n-grams.

    Letters are lowercased, and each run of non-letters after a word collapses to one boundary character (code 0).
    Texts are left-padded with boundary characters. A text with no letters produces no n-grams.
    """
    bits_per_char = 64 // order
    lowercased = [text.decode(errors="replace").lower() for text in texts]
    code_points = np.frombuffer(" ".join([*lowercased, ""]).encode("utf-32-le"), "<u4")
    alphabet = np.arange(code_points.max(initial=0) + 1, dtype="<u4")
    codes = np.where(
        np.strings.isalpha(alphabet.view("<U1")),
        alphabet % min(2**bits_per_char - 1, 2**31) + 1,
        0,
    ).take(code_points)
    is_letter = codes != 0
    char_positions = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    offsets = np.searchsorted(
        char_positions, sizes_to_offsets([len(text) + 1 for text in lowercased])
    )

    characters = codes.take(char_positions).astype(np.uint64)
    ngrams = characters.copy()
    for lag in range(1, order):
        ngrams[lag:] |= characters[:-lag] << np.uint64(bits_per_char * lag)
    for position in range(order - 1):
        ngrams[offsets[:-1][np.diff(offsets) > position] + position] &= _suffix_mask(
            position + 1, bits_per_char
        )
    return ngrams, offsets


class NgramLookup:
    """A read-only map from n-grams to floats, using binary search over sorted hashes."""

    def __init__(self, ngrams: np.ndarray, values: np.ndarray, default: float) -> None:
        hashes = ngrams * _HASH_FACTOR
        sort_idx = np.argsort(hashes)
        self._hashes = hashes[sort_idx]
        self._values = values[sort_idx].astype(np.float32)
        self._default = default

    def get(self, ngrams: np.ndarray) -> np.ndarray:
        hashes = ngrams * _HASH_FACTOR
        positions = np.searchsorted(self._hashes[:-1], hashes)
        return np.where(
            self._hashes[positions] == hashes, self._values[positions], self._default
        )


class KneserNeyModel:
    """A character model built from distinct highest-order n-grams and their counts. Requires at least one n-gram."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._bits = 64 // order
        self._levels = []
        for length in range(order, 0, -1):
            singletons = np.count_nonzero(counts == 1)
            doubletons = np.count_nonzero(counts == 2)
            discount = np.clip(
                (singletons + 1) / (singletons + 2 * doubletons + 2), *_DISCOUNT_RANGE
            )
            contexts, context_idx, num_successors = np.unique(
                ngrams >> self._bits, return_inverse=True, return_counts=True
            )
            context_totals = np.bincount(context_idx, counts)
            discounted_probs = NgramLookup(
                ngrams, (counts - discount) / context_totals[context_idx], default=0
            )
            backoff_weights = NgramLookup(
                contexts, discount * num_successors / context_totals, default=1
            )
            self._levels.insert(
                0, (_suffix_mask(length, self._bits), discounted_probs, backoff_weights)
            )
            # Lower orders use continuation counts: the number of distinct characters that precede each n-gram.
            ngrams, counts = np.unique(
                ngrams & _suffix_mask(length - 1, self._bits), return_counts=True
            )

    def surprisal(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 2.0**-self._bits)
        for mask, discounted_probs, backoff_weights in self._levels:
            suffixes = ngrams & mask
            probability = (
                discounted_probs.get(suffixes)
                + backoff_weights.get(suffixes >> self._bits) * probability
            )
        return -np.log2(probability)


def _suffix_mask(count: int, bits_per_char: int) -> np.uint64:
    return np.uint64(2 ** (bits_per_char * count) - 1)
