"""Build per-document shingle profiles with only the data needed for an exact similarity join."""

from __future__ import annotations

from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termwise.llm.corpus import store
from termwise.llm.shards import Shards, lookup_frequency_levels
from termwise.llm.words import TokenizedTexts, to_utf8_bytes, offsets, hash_windows


def build_shingle_profiles(
    docs: DataFrame, shingle_words: int, threshold_percent: int, shard_bytes: int
) -> DataFrame:
    """Materialize each row's `doc_id` and `n_shingles`, plus join data for rows that may match at `threshold_percent`.

    Uses prefix filtering: with shingles ordered by ascending corpus frequency, two sets can only reach
    the threshold if their prefixes overlap (Chaudhuri, Ganti and Kaushik, 2006). Most documents have
    only unique shingles in their prefix and are pruned. The rest get a `digest` of their set.
    Within a shard, the lowest id for each digest also gets its `n_shared` non-unique shingles in
    `shared`, and their prefix in `rarest`. Two matching sets have a `rarest` shingle in common, and it
    is among the first `n_leading` of the smaller set (Xiao et al., 2008).
    """

    def compute_fingerprints(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        hashes = np.concatenate(_build_shingle_sets(texts, shingle_words))
        return hashes, hashes.astype(np.uint32)

    shards = Shards.of(docs, shard_bytes)
    profiles_df = shards.combine(
        shards.tally(compute_fingerprints),
        lambda texts, levels_table: _profile_shard(
            texts.sort_by("doc_id"), levels_table, shingle_words, threshold_percent
        ),
        "doc_id long, n_shingles long, n_shared long, n_leading long, digest binary, shared binary, rarest array<long>",
    )
    return store(profiles_df, "shingles")


def _build_shingle_sets(texts: pa.Table, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = TokenizedTexts(to_utf8_bytes(texts["text"]), lower=True)
    window_hashes = hash_windows(words.hashes, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_words:
            shingle_sets.append(hash_windows(words.hashes[start:end], end - start))
        else:
            sorted_hashes = np.sort(window_hashes[start : end - shingle_words + 1])
            shingle_sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
    return shingle_sets


def _profile_shard(
    texts: pa.Table, levels_table: pa.Table, shingle_words: int, threshold_percent: int
) -> pa.Table:
    shingle_sets = _build_shingle_sets(texts, shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    bounds = offsets(sizes)
    levels = lookup_frequency_levels(np.concatenate(shingle_sets), levels_table)
    n_shared = np.diff(np.searchsorted(np.flatnonzero(levels), bounds))
    # Maximum number of shared shingles that a matching set can be missing.
    max_missing = n_shared - (threshold_percent * sizes + 99) // 100
    is_candidate = (
        (sizes > 0) & (max_missing >= 0) & texts["doc_id"].is_valid().to_numpy()
    )

    digests, shared, rarest = ([None] * len(shingle_sets) for _ in range(3))
    seen_digests = set()
    for row in np.flatnonzero(is_candidate):
        digests[row] = blake2b(shingle_sets[row], digest_size=16).digest()
        if digests[row] not in seen_digests:
            seen_digests.add(digests[row])
            doc_levels = levels[bounds[row] : bounds[row + 1]]
            shared_shingles = shingle_sets[row][doc_levels > 0]
            shared[row] = shared_shingles.tobytes()
            frequency_order = np.argsort(doc_levels[doc_levels > 0], kind="stable")
            rarest[row] = shared_shingles[frequency_order[: max_missing[row] + 1]].view(
                np.int64
            )
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_shingles": sizes,
            "n_shared": n_shared,
            "n_leading": n_shared
            + 1
            - (2 * threshold_percent * sizes + 99 + threshold_percent)
            // (100 + threshold_percent),
            "digest": pa.array(digests, pa.binary()),
            "shared": pa.array(shared, pa.binary()),
            "rarest": pa.array(rarest, pa.list_(pa.int64())),
        }
    )
