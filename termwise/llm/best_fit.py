"""Bounded-space best-fit bin packing (Csirik and Johnson, 2001) of splittable document chunks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

import numpy as np

_REMAINING_CAPACITY_KEY = attrgetter("room")


class DocumentChunk(NamedTuple):
    """A slice of a document's token `ids` at offset `start`. `doc_tokens` is the full document length."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray


@dataclass(eq=False)
class PackingBin:
    """A sequence being packed, with its chunks (`pieces`) and remaining capacity (`room`)."""

    room: int
    pieces: list[DocumentChunk] = field(default_factory=list)

    def fill(self, chunk: DocumentChunk) -> DocumentChunk | None:
        """Append as much of the chunk as fits and return the remainder, if any."""
        n_packed = min(self.room, len(chunk.ids))
        self.pieces.append(chunk._replace(ids=chunk.ids[:n_packed]))
        self.room -= n_packed
        return (
            chunk._replace(start=chunk.start + n_packed, ids=chunk.ids[n_packed:])
            if n_packed < len(chunk.ids)
            else None
        )


class BestFitPacker:
    """Packs chunks into bins of `capacity` tokens, keeping at most `open_windows` bins open.

    Emitted bins have at most `max_padding` unused tokens, except possibly the last one from `drain`.
    """

    def __init__(self, capacity: int, open_windows: int, max_padding: int) -> None:
        self._capacity = capacity
        self._open_windows = open_windows
        self._max_padding = max_padding
        self.windows: list[PackingBin] = []

    def place(self, chunk: DocumentChunk | None) -> Iterator[PackingBin]:
        """Add a chunk to the best-fitting bin and yield any bins completed or evicted as a result."""
        while chunk:
            size = len(chunk.ids)
            if size >= self._capacity:
                full_bin = PackingBin(self._capacity)
                chunk = full_bin.fill(chunk)
                yield full_bin
            elif candidate_bins := [
                open_bin for open_bin in self.windows if open_bin.room >= size
            ]:
                chunk = min(candidate_bins, key=_REMAINING_CAPACITY_KEY).fill(chunk)
            elif len(self.windows) < self._open_windows:
                self.windows.append(PackingBin(self._capacity))
            else:
                fullest_bin = min(self.windows, key=_REMAINING_CAPACITY_KEY)
                self.windows.remove(fullest_bin)
                if fullest_bin.room > self._max_padding:
                    chunk = fullest_bin.fill(chunk)
                yield fullest_bin

    def drain(self) -> Iterator[PackingBin]:
        """Flush the open bins, filling the fullest from the emptiest. Only the last may exceed `max_padding`."""
        bins, self.windows = sorted(self.windows, key=_REMAINING_CAPACITY_KEY), []
        while bins:
            fullest_bin = bins.pop(0)
            while bins and fullest_bin.room > self._max_padding:
                source_bin = bins[-1]
                previous_room = fullest_bin.room
                if remainder := fullest_bin.fill(source_bin.pieces.pop()):
                    source_bin.pieces.append(remainder)
                source_bin.room += previous_room - fullest_bin.room
                if not source_bin.pieces:
                    bins.pop()
            yield fullest_bin
