"""Vectorized tokenization of text batches into flat arrays, for use inside Arrow tasks."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables of word bytes. All non-ASCII bytes count as word bytes, so UTF-8 needs no decoding.
NON_BLANK = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

SLICE_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of texts split into consecutively indexed words. Text `i` spans `[bounds[i], bounds[i + 1])`."""

    def __init__(
        self,
        texts: Sequence[bytes],
        word_byte_table: bytes = NON_BLANK,
        *,
        lower: bool = False,
    ) -> None:
        # Pad the buffer so that an 8-byte read from the start of any word stays in bounds.
        joined = b" ".join([b"", *texts, b" " * 8])
        self._data = joined.lower() if lower else joined
        is_word_byte = np.frombuffer(self._data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.bounds = np.searchsorted(
            self._edges[::2], offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._edges) // 2

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        starts = self._edges[::2]
        lengths = self._edges[1::2] - starts
        hashes = mix64(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        range_idx, chunk_idx = expand_ranges(
            np.ones(len(long_words), np.int64), (lengths[long_words] - 1) // 8
        )
        word_idx = long_words[range_idx]
        chunks = (
            uint64_view[starts[word_idx] + 8 * chunk_idx]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - 8 * chunk_idx, 8)]
        )
        np.add.at(hashes, word_idx, mix64(mix64(chunks) + chunk_idx.astype(np.uint64)))
        return hashes

    def take(self, positions: np.ndarray) -> pa.Array:
        """Return the words at `positions` as a binary array."""
        edges = np.append(self._edges, len(self._data))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self._data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(2 * positions)

    def between(self, start: int, end: int) -> bytes:
        """Return the text from word `start` (inclusive) to word `end` (exclusive)."""
        return self._data[self._edges[2 * start] : self._edges[2 * end - 1]]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start position of every window of `length` words that fits within a single text."""
        end_owners = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_owners)] == end_owners)

    def covered(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a boolean mask of the words covered by any of the given windows."""
        size = len(self) + 1
        return (
            np.cumsum(
                np.bincount(starts, minlength=size)
                - np.bincount(starts + lengths, minlength=size)
            )[:-1]
            > 0
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each run of words selected by `mask`. Runs never cross texts."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's runs of selected words as `start` and `end` structs, relative to its first word."""
        starts, ends = self.runs(mask)
        text_starts = self.bounds[self.owners[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(starts, self.bounds), spans)


def hash_windows(word_hashes: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of `length` words by repeated doubling. Windows may cross text boundaries."""
    hashes = word_hashes + np.uint64(length + (seed << 32))
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        width = width + step
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by their total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, returning the range index and the value of each element."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - offsets(counts)[:-1])[range_idx],
    )


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes. Nulls become empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about `target_bytes` of `text`, to bound task memory."""
    for batch in batches:
        start = slice_bytes = 0
        for end, length in enumerate(
            pc.binary_length(batch["text"]).fill_null(0).to_pylist(), 1
        ):
            slice_bytes += length
            if slice_bytes >= target_bytes or end == batch.num_rows:
                yield batch[start:end]
                start, slice_bytes = end, 0
