"""An FM-index over a shard of passages, with vectorised search across many streamed query passages.

The index stores neither the text nor the suffix array, only the Burrows-Wheeler transform (BWT) in a bit-packed wavelet
tree and the longest common prefix (LCP) array used to shorten a failed match. See Ohlebusch, Gog and Kügel,
"Computing matching statistics and maximal exact matches on compressed full-text indexes" (2010).
"""

from __future__ import annotations

import numpy as np

from gridtally.llm.batches import sizes_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """Answers rank queries over a symbol sequence. Each level's nodes share one bit vector (wavelet matrix layout)."""

    def __init__(self, symbols: np.ndarray) -> None:
        alphabet = np.arange(int(symbols.max(initial=0)) + 1)
        self._levels = []
        for shift in reversed(range(int(alphabet[-1]).bit_length())):
            is_one = (symbols & (1 << shift)) != 0
            blocks = np.packbits(
                np.pad(is_one, (0, 64 - len(is_one) % 64)), bitorder="little"
            ).view("<u8")
            block_ranks = sizes_to_offsets(np.bitwise_count(blocks))
            self._levels.append(
                (1 << shift, blocks, block_ranks, len(symbols) - block_ranks[-1])
            )
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )
        self._leaf_starts = self._descend(alphabet, np.zeros_like(alphabet))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position in ``ends``."""
        return self._descend(symbols, ends) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, blocks, block_ranks, num_zeros in self._levels:
            block_idx = positions >> 6
            rank1 = block_ranks.take(block_idx) + np.bitwise_count(
                blocks.take(block_idx) & _LOW_BIT_MASKS.take(positions & 63)
            )
            rank0 = positions - rank1
            positions = rank0 + ((symbols & bit) != 0) * (num_zeros + rank1 - rank0)
        return positions


class FMIndex:
    """Indexes passages of non-negative integer symbols; passage ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        # End each passage with a unique sentinel that sorts before all symbols, so matches cannot span passages.
        num_sentinels = len(offsets) - 1
        text = np.insert(
            symbols.astype(np.int64) + num_sentinels,
            offsets[1:],
            np.arange(num_sentinels),
        )
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        bwt = np.maximum(text[suffix_array - 1] - num_sentinels + 1, 0).astype(np.int32)

        self._size = len(text)
        self._tree = WaveletTree(bwt)
        self._smaller = sizes_to_offsets(np.bincount(bwt))
        self._shared = np.pad(lcp, 1, constant_values=-1)
        self._parents = np.stack(
            [_previous_smaller(self._shared), _next_smaller(self._shared)]
        )
        self._parents[:, 0] = 0, self._size

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match in the index starting at each position of the query passages.

        A match for passage ``i`` must occur at least ``min_counts[i]`` times in the index. Passages are scanned right
        to left: backward search extends a match, and on failure it falls back to its parent in the suffix tree.
        """
        codes = np.where(symbols + 2 < len(self._smaller), symbols + 1, 0)
        lengths = np.zeros(len(symbols), np.int32)
        starts, positions = offsets[:-1], offsets[1:] - 1
        intervals = np.tile([[0], [self._size]], len(positions))
        match_len = np.zeros(len(positions), np.int32)
        while (active := positions >= starts).any():
            starts = starts[active]
            positions = positions[active]
            min_counts = min_counts[active]
            match_len = match_len[active]
            intervals = intervals[:, active]
            code = codes[positions]
            extended = self._smaller[code] + self._tree.rank(
                code, np.ascontiguousarray(intervals)
            )
            can_extend = (code > 0) & (extended[1] - extended[0] >= min_counts)
            should_advance = can_extend | (match_len == 0)

            lcp_idx = np.where(
                self._shared[intervals[0]] >= self._shared[intervals[1]],
                intervals[0],
                intervals[1],
            )
            intervals = np.where(can_extend, extended, self._parents[:, lcp_idx])
            match_len = np.where(
                can_extend, match_len + 1, np.maximum(self._shared[lcp_idx], 0)
            )
            lengths[positions] = match_len
            positions = positions - should_advance
        return lengths


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and the LCP length of each suffix with the next."""
    ranks = [text]
    while True:
        step, rank = 1 << (len(ranks) - 1), ranks[-1]
        rank_pairs = rank << 32
        rank_pairs[:-step] |= rank[step:]
        suffix_array = np.argsort(rank_pairs)
        sorted_ranks = sizes_to_offsets(np.diff(rank_pairs[suffix_array]) != 0)
        if sorted_ranks[-1] == len(text) - 1:
            break
        ranks.append(np.empty_like(text))
        ranks[-1][suffix_array] = sorted_ranks

    lcp = np.zeros(len(text) - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << level
        )
    return suffix_array, lcp.astype(np.int32)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Find the index of each previous smaller value by pointer jumping. Both ends must hold the minimum value."""
    pointers = np.arange(-1, len(values) - 1, dtype=np.int32)
    unresolved = np.arange(1, len(values) - 1)
    while len(
        unresolved := unresolved.compress(
            values[pointers[unresolved]] >= values[unresolved]
        )
    ):
        pointers[unresolved] = pointers[pointers[unresolved]]
    return pointers


def _next_smaller(values: np.ndarray) -> np.ndarray:
    return len(values) - 1 - _previous_smaller(values[::-1].copy())[::-1]
