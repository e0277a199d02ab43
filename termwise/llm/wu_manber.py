"""Wu-Manber multi-pattern matching over words instead of characters (Wu and Manber, 1994)."""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from termwise.llm.words import TokenizedTexts, mix64, expand_ranges

# Words per search lane. Each lane has its own cursor, and all cursors advance in one vectorized operation.
_LANE_WORDS = 128
_SLOTS_PER_PATTERN = 32


class WuManber:
    """Matcher for patterns of `length` words that begin at the word positions `starts` in `source`."""

    def __init__(self, source: TokenizedTexts, starts: np.ndarray, length: int) -> None:
        self.length = length
        self._source, self._starts = source, starts
        self._block = min(1 + length // 4, 3)
        # Shift table: a cursor can safely skip the minimum distance from a block to the end of a pattern containing it.
        max_shift = min(length - self._block + 1, 255)
        self._shifts = np.full(
            1 << (_SLOTS_PER_PATTERN * len(starts)).bit_length(), max_shift, np.uint8
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(source, starts + length - 1 - shift)] = shift
        keys = self._bucket_keys(source, starts)
        self._by_bucket = np.argsort(keys)
        self._buckets = keys[self._by_bucket]

    def search(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match. Matches never cross text boundaries."""
        starts = self._stops(words) - (self.length - 1)
        starts = starts[words.owners[starts] == words.owners[starts + self.length - 1]]
        keys = self._bucket_keys(words, starts)
        bucket_starts, bucket_ends = (
            np.searchsorted(self._buckets, keys, side) for side in ("left", "right")
        )
        candidate_idx, entry_idx = expand_ranges(
            bucket_starts, bucket_ends - bucket_starts
        )
        starts = starts[candidate_idx]
        pattern_idx = self._by_bucket[entry_idx]
        for offset in range(self.length):
            is_equal = pc.equal(
                words.take(starts + offset),
                self._source.take(self._starts[pattern_idx] + offset),
            )
            match_mask = is_equal.to_numpy(zero_copy_only=False)
            starts = starts[match_mask]
            pattern_idx = pattern_idx[match_mask]
        return starts, pattern_idx

    def _stops(self, words: TokenizedTexts) -> np.ndarray:
        """Return the end positions of candidate matches, where the shift is zero."""
        cursors = np.arange(self.length - 1, len(words), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, lane_ends = (
                cursors[cursors < lane_ends],
                lane_ends[cursors < lane_ends],
            )
        return np.concatenate(candidate_ends)

    def _bucket_keys(self, words: TokenizedTexts, starts: np.ndarray) -> np.ndarray:
        """Combine each window's suffix and prefix block hashes. The prefix keeps buckets small for common suffixes."""
        suffix, prefix = (
            self._block_hashes(words, starts + size - 1)
            for size in (self.length, self._block)
        )
        return (suffix << 32) | (prefix >> 32)

    def _slots(self, words: TokenizedTexts, ends: np.ndarray) -> np.ndarray:
        return self._block_hashes(words, ends) & np.uint64(len(self._shifts) - 1)

    def _block_hashes(self, words: TokenizedTexts, ends: np.ndarray) -> np.ndarray:
        hashes = words.hashes[ends]
        for offset in range(1, self._block):
            hashes = mix64(hashes) + words.hashes[ends - offset]
        return hashes
