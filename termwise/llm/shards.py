"""Compute the corpus-wide frequency of each text's hashes.

A corpus has about as many hashes as words, so shuffling one row per hash would move many times the
corpus size. Instead, texts are partitioned into shards of bounded size. Each shard pre-aggregates its
hash counts and packs them into one binary value per hash range for the shuffle. The totals come back
in the same order, so document ids and positions are never shuffled.

No shard sends more than `FAN_OUT` values, and no group receives more. With more shards than that,
the counts are summed over several stages, as in a tree aggregation. This keeps the values densely
packed and limits skew: a hash that occurs in every text adds at most `FAN_OUT` entries to any group.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termwise.llm.corpus import store, select_texts
from termwise.llm.words import offsets

SHARD_BYTES = 4 << 20
# With the default shard size, one stage handles 32 GiB of text and two handle 256 TiB.
FAN_OUT = 8192

_COUNTS_SCHEMA = "shard int, range int, subranges binary, tags binary, counts binary"
_LEVELS_SCHEMA = "shard int, range int, levels binary"

# Returns the 64-bit hashes of a shard's texts and, for each hash, a tag that identifies it within its range.
# Equal hashes must have equal tags. Short tags are cheaper, but collisions can overestimate a hash's frequency.
FingerprintFn = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Shards:
    """Texts partitioned into `count` shards. `rows` has a `text` column and a `shard` id column."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> Shards:
        """Hash-partition documents into shards of about `shard_bytes`. Duplicate texts with different ids spread evenly."""
        total_bytes = (
            docs.selectExpr("sum(coalesce(octet_length(text), 0) + 64)").first()[0] or 0
        )
        n_shards = max(
            ceil(total_bytes / shard_bytes),
            2 * docs.sparkSession.sparkContext.defaultParallelism,
        )
        texts_df = select_texts(docs, spread=False)
        return cls(
            texts_df.selectExpr(
                f"int(pmod(xxhash64(doc_id, text), {n_shards})) AS shard", "*"
            ),
            n_shards,
        )

    def tally(self, fingerprint_fn: FingerprintFn) -> DataFrame:
        """Count hashes across all shards. Pass the result to `combine` and read it with `lookup_frequency_levels`."""
        stage = _ShuffleStage.first(self.count)
        counts_df = self.rows.groupBy("shard").applyInArrow(
            lambda texts: _count_shard_hashes(
                texts["shard"][0].as_py(), *fingerprint_fn(texts), stage
            ),
            _COUNTS_SCHEMA,
        )
        return _compute_frequency_levels(counts_df, stage)

    def combine(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the texts with `other_df` by shard and apply `func` to each pair of groups."""
        return (
            self.rows.groupBy("shard")
            .cogroup(other_df.groupBy("shard"))
            .applyInArrow(func, schema)
        )


def lookup_frequency_levels(hashes: np.ndarray, levels_table: pa.Table) -> np.ndarray:
    """Return each hash's frequency level: 0 if it is unique in the corpus, otherwise about log2 of its count.

    `hashes` must be the hashes that the shard sent, in any order. A hash has the same level in every shard.
    """
    levels = np.frombuffer(
        b"".join(levels_table.sort_by("range")["levels"].to_pylist()), np.uint8
    )
    return levels[np.unique(hashes, return_inverse=True)[1]]


@dataclass(frozen=True)
class _ShuffleStage:
    """One shuffle of the tree aggregation, which routes entries by one digit of their hash range id.

    Shard and range ids are both written in base `radix`, and this stage's digit has place value `stride`.
    """

    radix: int
    stride: int

    @classmethod
    def first(cls, n_shards: int) -> _ShuffleStage:
        n_stages = 1
        while FAN_OUT**n_stages < n_shards:
            n_stages += 1
        radix = next(
            radix for radix in range(1, FAN_OUT + 1) if radix**n_stages >= n_shards
        )
        return cls(radix, radix ** (n_stages - 1))

    @property
    def is_last(self) -> bool:
        return self.stride == 1

    def following(self) -> _ShuffleStage:
        return _ShuffleStage(self.radix, self.stride // self.radix)

    def send(
        self, sender: int, ranges: np.ndarray, tags: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        """Pack entries into one row per receiver. `ranges` must be sorted and hold only the digits not yet routed on."""
        digits, subranges = np.divmod(ranges.astype(np.uint32), self.stride)
        receiver_digits, sizes = np.unique(digits, return_counts=True)
        sender_digit = sender // self.stride % self.radix
        return pa.table(
            {
                "shard": np.full(len(receiver_digits), sender, np.int32),
                "range": sender
                + (receiver_digits.astype(np.int32) - sender_digit) * self.stride,
                "subranges": (
                    pa.nulls(len(receiver_digits), pa.binary())
                    if self.is_last
                    else _pack_binary_array(subranges, sizes)
                ),
                "tags": _pack_binary_array(tags, sizes),
                "counts": _pack_binary_array(
                    counts.clip(max=255).astype(np.uint8), sizes
                ),
            }
        )


def _count_shard_hashes(
    shard: int, hashes: np.ndarray, tags: np.ndarray, stage: _ShuffleStage
) -> pa.Table:
    unique_hashes, inverse, counts = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    sorted_tags = np.empty(len(unique_hashes), tags.dtype)
    sorted_tags[inverse] = tags
    return stage.send(
        shard,
        ((unique_hashes >> 32) * np.uint64(stage.radix * stage.stride)) >> 32,
        sorted_tags,
        counts,
    )


def _compute_frequency_levels(counts_df: DataFrame, stage: _ShuffleStage) -> DataFrame:
    """Return the frequency levels of the entries in each row sent in `stage`."""
    if stage.is_last:
        return counts_df.groupBy("range").applyInArrow(
            _aggregate_final_counts, _LEVELS_SCHEMA
        )
    counts_df = store(counts_df, "counts")
    next_stage = stage.following()
    forwarded_df = counts_df.groupBy("range").applyInArrow(
        lambda received: _combine_and_forward(received, next_stage), _COUNTS_SCHEMA
    )
    levels_df = _compute_frequency_levels(forwarded_df, next_stage)
    return (
        counts_df.groupBy("range")
        .cogroup(levels_df.groupBy("shard"))
        .applyInArrow(_propagate_levels_back, _LEVELS_SCHEMA)
    )


def _aggregate_final_counts(received: pa.Table) -> pa.Table:
    tags, counts = _unpack_entries(received)
    inverse = np.unique(tags, return_inverse=True)[1]
    return _build_levels_table(
        received,
        np.ceil(np.log2(np.bincount(inverse, counts))).astype(np.uint8)[inverse],
    )


def _combine_and_forward(received: pa.Table, stage: _ShuffleStage) -> pa.Table:
    """Sum the counts a group received and forward them to the next stage, with the group acting as a shard."""
    tags, counts = _unpack_entries(received)
    keys, first_idx, inverse = np.unique(
        _build_combine_keys(received, tags), return_index=True, return_inverse=True
    )
    return stage.send(
        received["range"][0].as_py(),
        keys >> 32,
        tags[first_idx],
        np.bincount(inverse, counts),
    )


def _propagate_levels_back(received: pa.Table, answers: pa.Table) -> pa.Table:
    tags, _ = _unpack_entries(received)
    return _build_levels_table(
        received, lookup_frequency_levels(_build_combine_keys(received, tags), answers)
    )


def _build_combine_keys(received: pa.Table, tags: np.ndarray) -> np.ndarray:
    """Build a composite key of subrange and tag rank for each entry. The keys do not depend on row order."""
    subranges = np.frombuffer(b"".join(received["subranges"].to_pylist()), np.uint32)
    return subranges.astype(np.int64) << 32 | np.unique(tags, return_inverse=True)[1]


def _unpack_entries(received: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the tags and counts of the received rows, preserving row order."""
    tags, counts = (b"".join(received[name].to_pylist()) for name in ("tags", "counts"))
    return np.frombuffer(tags, f"u{len(tags) // len(counts)}"), np.frombuffer(
        counts, np.uint8
    )


def _build_levels_table(received: pa.Table, levels: np.ndarray) -> pa.Table:
    sizes = pc.binary_length(received["counts"]).to_numpy()
    return received.select(["shard", "range"]).append_column(
        "levels", _pack_binary_array(levels, sizes)
    )


def _pack_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive slices of `values`, with lengths `sizes`, into an Arrow binary array."""
    byte_offsets = (offsets(sizes) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )
