"""A compressed FM-index over sequences of word ids, with search vectorised across many patterns.

The index stores neither the text nor its suffix array. The Burrows-Wheeler transform is held in a frequency-balanced
wavelet tree, so the bits per word are close to the entropy of the words. The longest common prefix (LCP) array lets a
failed search back off to a shorter match instead of restarting (Ohlebusch, Gog and Kügel, 2010).
"""

from typing import NamedTuple

import numpy as np

from monthcast.llm.ragged import lengths_to_offsets

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = positions >> 6
        return self._ones_before.take(word_index) + np.bitwise_count(
            self._words.take(word_index) & _LOW_BIT_MASKS.take(positions & 63)
        )


class _WaveletLevel(NamedTuple):
    """The internal nodes at one depth. Symbols at or above a node's split go right; a child of -1 marks a leaf."""

    goes_right: BitVector
    starts: np.ndarray
    ones_before: np.ndarray
    splits: np.ndarray
    children: np.ndarray


class WaveletTree:
    """A wavelet tree over symbols 0, 1, 2, ... Nodes split occurrences evenly, so frequent symbols have short paths."""

    def __init__(self, symbols: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(symbols, minlength=2))
        self._levels = []
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        while len(low):
            sizes = self.smaller[high] - self.smaller[low]
            splits = np.clip(
                np.searchsorted(self.smaller, self.smaller[low] + sizes // 2),
                low + 1,
                high - 1,
            )
            goes_right = symbols >= np.repeat(splits, sizes)
            low = np.concatenate([low, splits])
            high = np.concatenate([splits, high])
            is_internal = high - low > 1
            bits = BitVector(goes_right)
            starts = lengths_to_offsets(sizes)[:-1]
            children = np.where(is_internal, np.cumsum(is_internal) - 1, -1)
            self._levels.append(
                _WaveletLevel(bits, starts, bits.rank(starts), splits, children)
            )
            partitioned = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )
            symbols = partitioned[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low, high = low[is_internal], high[is_internal]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbols[i]`` before each position in ``positions[:, i]``."""
        ranks = np.empty_like(positions)
        query_ids = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        for level in self._levels:
            goes_right = symbols >= level.splits.take(node)
            ones = level.goes_right.rank(
                level.starts.take(node) + positions
            ) - level.ones_before.take(node)
            positions = np.where(goes_right, ones, positions - ones)
            node = level.children.take(node + goes_right * len(level.splits))
            finished = np.flatnonzero(node < 0)
            active = np.flatnonzero(node >= 0)
            ranks[:, query_ids[finished]] = positions[:, finished]
            if not len(active):
                break
            query_ids = query_ids[active]
            node = node[active]
            symbols = symbols[active]
            positions = positions.take(active, axis=1)
        return ranks


class FMIndex:
    """An FM-index over sequences of zero-based word ids. Matches never cross sequence boundaries."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray):
        text = np.insert(words.astype(np.int64) + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._rows = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        # Minimum LCP in each aligned block of 1, 2, 4, ... rows, with 0 as a sentinel at both ends.
        self._minima = [
            np.append(lcp, 0).astype(np.min_scalar_type(lcp.max(initial=0)))
        ]
        while len(self._minima[-1]) > 1:
            self._minima.append(
                np.minimum.reduceat(
                    self._minima[-1], np.arange(0, len(self._minima[-1]), 2)
                )
            )

    def matching_statistics(
        self, words: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each word of the patterns.

        A match must occur in the index at least ``min_counts[i]`` times for pattern ``i``. All words must occur in the
        index.
        """
        lengths = np.zeros(len(words), np.int64)
        pattern_ids = np.flatnonzero(np.diff(offsets))
        position = offsets[pattern_ids + 1] - 1
        match_length = np.zeros(len(pattern_ids), np.int64)
        intervals = np.repeat([[0], [self._rows]], len(pattern_ids), axis=1)
        while len(pattern_ids):
            symbol = words[position] + 1
            narrowed = self._transform.smaller[symbol] + self._transform.rank(
                symbol, intervals
            )
            can_extend = narrowed[1] - narrowed[0] >= min_counts[pattern_ids]
            needs_backoff = ~can_extend & (match_length > 0)
            intervals = np.where(can_extend, narrowed, intervals)
            match_length = match_length + can_extend
            lengths[position] = match_length
            intervals[:, needs_backoff], match_length[needs_backoff] = self._enclosing(
                intervals[:, needs_backoff]
            )
            position -= ~needs_backoff
            active = position >= offsets[pattern_ids]
            pattern_ids = pattern_ids[active]
            position = position[active]
            match_length = match_length[active]
            intervals = intervals[:, active]
        return lengths

    def _enclosing(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each suffix array interval, and the length of its common prefix."""
        length = self._minima[0][intervals].max(axis=0, initial=0)
        parents = np.repeat([[0], [self._rows]], len(length), axis=1)
        has_prefix = length > 0
        for bound in (0, 1):
            parents[bound, has_prefix] = self._first_below(
                intervals[bound, has_prefix], length[has_prefix], forward=bool(bound)
            )
        return parents, length

    def _first_below(
        self, rows: np.ndarray, length: np.ndarray, forward: bool
    ) -> np.ndarray:
        """Find the first row with an LCP below ``length`` by galloping search from each of ``rows``, inclusive."""
        level, ascending = 0, True
        while level >= 0:
            block = rows >> level
            can_skip = self._minima[level].take(block) >= length
            rows = np.where(
                can_skip,
                (block + 1) << level if forward else (block << level) - 1,
                rows,
            )
            ascending = ascending and can_skip.any()
            level += 1 if ascending else -1
        return rows


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and the LCP array by prefix doubling. Zeros are separators and never match."""
    is_separator = text == 0
    rank = np.where(
        is_separator, np.cumsum(is_separator), text + np.count_nonzero(is_separator)
    )
    ranks = []
    while True:
        keys = rank << 32 | np.roll(rank, -(1 << len(ranks)))
        ranks.append(rank.astype(np.int32))
        suffix_array = np.argsort(keys)
        is_new_key = np.diff(keys[suffix_array], prepend=-1) != 0
        if is_new_key.all():
            break
        rank[suffix_array] = np.cumsum(is_new_key)

    lcp = np.zeros(len(text), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp[1:] += (
            rank[suffix_array[:-1] + lcp[1:]] == rank[suffix_array[1:] + lcp[1:]]
        ) * (1 << level)
    return suffix_array, lcp
