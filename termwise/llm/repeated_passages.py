"""Remove repeated passages from a corpus using sharded Aho-Corasick automata.

A first pass counts short fingerprints to narrow the corpus to candidate passages, and a second pass
counts long fingerprints over only those candidates to confirm them. Each shard of documents then
compiles the confirmed passages that can occur in it into automata and streams all its documents
through them. No automaton holds the passages of the whole corpus, and each document is matched only
against the automata of its own shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termwise.llm.phrase_automaton import find_phrase_positions
from termwise.llm.shards import SHARD_BYTES, Shards, lookup_frequency_levels
from termwise.llm.words import (
    TokenizedTexts,
    to_utf8_bytes,
    offsets,
    expand_ranges,
    hash_windows,
)

WINDOW_WORDS = 35

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text binary"


def remove_repeated_passages(
    docs: DataFrame, *, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_removed`, `removed` word spans and remaining `text`.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    is part of a sequence of `window` words that also occurs at another position, in the same text or
    another. All occurrences are removed, including the first. The remaining words are joined by
    single spaces.

    Null and empty texts have no words, and long texts are never truncated. Duplicate rows count as
    repeats of each other. Duplicate rows and rows with a null id each produce an output row. Empty
    input produces empty output.
    """
    shards = Shards.of(docs, shard_bytes)
    candidates = _find_candidate_passages(shards, window, np.uint32)
    confirmed = _find_candidate_passages(candidates, window, np.uint64)
    cleaned_df = shards.combine(
        confirmed.rows,
        lambda texts, passages: _remove_passages(texts, passages, window),
        _RESULT_SCHEMA,
    )
    return cleaned_df.withColumn("text", cleaned_df["text"].cast("string"))


def _find_candidate_passages(
    shards: Shards, window: int, tag_dtype: type[np.unsignedinteger]
) -> Shards:
    """Return each shard's maximal passages in which every window's fingerprint occurs more than once.

    An independently hashed tag distinguishes a window from the million or so others in its hash
    range. With 64-bit tags, about one window in 10^13 collides with another.
    """

    def compute_fingerprints(texts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(to_utf8_bytes(texts["text"]))
        starts = words.window_starts(window)
        tags = hash_windows(words.hashes, window, seed=np.iinfo(tag_dtype).bits)[starts]
        return hash_windows(words.hashes, window)[starts], tags.astype(tag_dtype)

    def extract_passages(texts: pa.Table, levels_table: pa.Table) -> pa.Table:
        words = TokenizedTexts(to_utf8_bytes(texts["text"]))
        starts = words.window_starts(window)
        is_repeated = np.zeros(len(words), bool)
        is_repeated[starts] = (
            lookup_frequency_levels(
                hash_windows(words.hashes, window)[starts], levels_table
            )
            > 0
        )
        passages = [
            words.between(start, end + window - 1)
            for start, end in zip(*words.runs(is_repeated), strict=True)
        ]
        return pa.table(
            {
                "shard": pa.repeat(texts["shard"][0], len(passages)),
                "text": pa.array(passages, pa.binary()),
            }
        )

    return Shards(
        shards.combine(
            shards.tally(compute_fingerprints),
            extract_passages,
            "shard int, text binary",
        ),
        shards.count,
    )


def _remove_passages(texts: pa.Table, passages: pa.Table, window: int) -> pa.Table:
    words = TokenizedTexts(to_utf8_bytes(texts["text"]))
    passage_words = TokenizedTexts(list(set(to_utf8_bytes(passages["text"]))))
    # Cover each passage with fixed-size windows. All phrases have the same length, so at most one ends at any word.
    passage_idx, window_idx = expand_ranges(
        np.zeros_like(passage_words.counts), -(-passage_words.counts // window)
    )
    phrase_starts = np.minimum(
        passage_words.bounds[passage_idx] + window_idx * window,
        passage_words.bounds[passage_idx + 1] - window,
    )
    is_removed = words.covered(
        find_phrase_positions(words, passage_words, phrase_starts, window), window
    )

    n_removed = words.count(is_removed)
    remaining_words = pa.LargeListArray.from_arrays(
        offsets(words.counts - n_removed), words.take(np.flatnonzero(~is_removed))
    )
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed": words.spans(is_removed),
            "text": pc.binary_join(
                remaining_words, pa.scalar(b" ", pa.large_binary())
            ).cast(pa.binary()),
        }
    )
