"""Benchmark contamination detection using Wu-Manber multi-pattern search.

The benchmark is split into shards of bounded size. Each shard is broadcast and matched against the
documents map-side, so no text is shuffled. Spark then merges the per-shard matches by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.functions.columns import exprs
from termwise.llm.corpus import DOCUMENT_KEY, store, select_texts
from termwise.llm.expressions import let, running_max_end
from termwise.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    to_utf8_bytes,
    expand_ranges,
    slice_batches,
    hash_windows,
)
from termwise.llm.wu_manber import WuManber

WINDOW_WORDS = 10
SHARD_BYTES = 8 << 20

_HITS_SCHEMA = """document struct<doc_id: long, text_hash: long>, n_words long,
    item_ids array<{item_id}>, spans array<struct<start: long, end: long>>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, matched word count (`n_hit`) and matching `item_ids`.

    `benchmark` has `item_id` and `text` columns. Words are runs of ASCII alphanumeric and non-ASCII
    characters, compared ignoring ASCII case. Every n-gram of `window` words in an item is a search
    pattern; shorter items are matched in full. `spans` lists the matched word ranges by `start` and
    exclusive `end`; spans from different shards may overlap. The corpus is scanned once per
    `shard_bytes` of benchmark text, and each task needs about 25 times that much memory.

    Null or empty text has no words in either input, and long text is never truncated. Items with a
    null id count towards `n_hit` but are omitted from `item_ids`. Items that share an n-gram are all
    listed. Rows with the same id and text count as one document, and a null `doc_id` is treated like
    any other id. An empty benchmark produces no matches, and an empty corpus produces no rows.
    """
    new_hit_counts = "transform(spans, (span, i) -> greatest(span.end - greatest(span.start, done[i]), 0))"
    n_hit = let(
        f"aggregate({new_hit_counts}, 0L, (total, words) -> total + words)",
        done=running_max_end("spans"),
    )
    return (
        _find_shard_hits(docs, benchmark, window, shard_bytes)
        .groupBy("document", "n_words")
        .agg(
            *exprs(
                "sort_array(array_distinct(array_compact(flatten(collect_set(item_ids))))) AS item_ids",
                "sort_array(array_distinct(flatten(collect_set(spans)))) AS spans",
            )
        )
        .selectExpr(
            "document.doc_id", "n_words", f"{n_hit} AS n_hit", "item_ids", "spans"
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` would match. Preserves all columns and does not shuffle `docs`."""
    for shard_index, shard in enumerate(
        _broadcast_benchmark_shards(benchmark, shard_bytes)
    ):
        # Materialize between shards so that a task never holds several shards in memory at once.
        remaining_docs = store(docs, "decontaminated") if shard_index else docs
        docs = remaining_docs.where(_make_is_clean_udf(shard, window)(F.col("text")))
    return docs


def _find_shard_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return one row of search results per input row and benchmark shard."""
    texts = select_texts(docs).selectExpr(f"{DOCUMENT_KEY} AS document", "text")
    schema = _HITS_SCHEMA.format(item_id=dict(benchmark.dtypes)["item_id"])
    shard_hits = (
        texts.mapInArrow(partial(_search_shard, shard, window), schema)
        for shard in _broadcast_benchmark_shards(benchmark, shard_bytes)
    )
    return reduce(DataFrame.union, shard_hits)


def _broadcast_benchmark_shards(
    benchmark: DataFrame, shard_bytes: int
) -> Iterator[Broadcast]:
    """Yield the deduplicated benchmark items as broadcast Arrow tables of about `shard_bytes` each."""
    items = benchmark.select("item_id", "text").where("text != ''")
    n_shards = ceil(
        (items.selectExpr("sum(octet_length(text) + 16)").first()[0] or 1) / shard_bytes
    )
    for shard_index in range(n_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_shards) == shard_index
        ).distinct()
        yield benchmark.sparkSession.sparkContext.broadcast(shard_items.toArrow())


class _NgramIndex:
    """An inverted index from distinct n-grams of one length to the benchmark items that contain them."""

    def __init__(self, items: TokenizedTexts, starts: np.ndarray, length: int) -> None:
        hashes = hash_windows(items.hashes, length)[starts]
        _, first_indices, pattern_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        self.searcher = WuManber(items, starts[first_indices], length)
        pattern_ids, self._items = _distinct_pairs(pattern_ids, items.owners[starts])
        self._bounds = np.searchsorted(pattern_ids, np.arange(len(first_indices) + 1))

    def find(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the matched words, and parallel arrays of the matching text and item indices."""
        starts, pattern_ids = self.searcher.search(words)
        text_indices, pattern_ids = _distinct_pairs(words.owners[starts], pattern_ids)
        match_indices, posting_indices = expand_ranges(
            self._bounds[pattern_ids],
            self._bounds[pattern_ids + 1] - self._bounds[pattern_ids],
        )
        return (
            words.covered(starts, self.searcher.length),
            text_indices[match_indices],
            self._items[posting_indices],
        )


def _build_ngram_indexes(shard: pa.Table, window: int) -> list[_NgramIndex]:
    """Build one index per n-gram length, because the shortest pattern in an index limits the Wu-Manber shift."""
    items = TokenizedTexts(to_utf8_bytes(shard["text"]), ALPHANUMERIC, lower=True)
    return [_NgramIndex(items, items.window_starts(window), window)] + [
        _NgramIndex(items, items.bounds[:-1][items.counts == length], length)
        for length in range(1, window)
        if length in items.counts
    ]


def _make_is_clean_udf(shard: Broadcast, window: int) -> Callable[[Column], Column]:
    def flag_clean_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ngram_indexes = _build_ngram_indexes(shard.value, window)
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            words = TokenizedTexts(
                to_utf8_bytes(batch["text"]), ALPHANUMERIC, lower=True
            )
            is_clean = np.ones(batch.num_rows, bool)
            for ngram_index in ngram_indexes:
                starts, _ = ngram_index.searcher.search(words)
                is_clean[words.owners[starts]] = False
            yield pa.array(is_clean)

    return F.arrow_udf(flag_clean_texts, "boolean")


def _search_shard(
    shard: Broadcast, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngram_indexes = _build_ngram_indexes(shard.value, window)
    item_ids = shard.value["item_id"].combine_chunks()
    for batch in slice_batches(batches):
        words = TokenizedTexts(to_utf8_bytes(batch["text"]), ALPHANUMERIC, lower=True)
        hit_masks, text_indices, item_indices = zip(
            *(ngram_index.find(words) for ngram_index in ngram_indexes), strict=True
        )
        text_indices, item_indices = _distinct_pairs(
            np.concatenate(text_indices), np.concatenate(item_indices)
        )
        offsets = np.searchsorted(text_indices, np.arange(batch.num_rows + 1))
        yield pa.record_batch(
            {
                "document": batch["document"],
                "n_words": words.counts,
                "item_ids": pa.ListArray.from_arrays(
                    offsets, item_ids.take(item_indices)
                ),
                "spans": words.spans(np.any(hit_masks, axis=0)),
            }
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the pairs formed by two parallel arrays of row indices."""
    return np.divmod(np.unique((left << 32) | right), 1 << 32)
