"""Tests for counting hashes across corpus shards with single-hop and multi-hop shuffles."""

from collections import Counter
from math import ceil, log2
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from termwise.llm import shards
from termwise.llm.jaccard_join import JaccardJoin, JoinOptions
from termwise.llm.repeated_passages import remove_repeated_passages
from termwise.llm.shards import Shards, lookup_frequency_levels
from termwise.llm.words import TokenizedTexts, to_utf8_bytes
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, make_documents, mutate_text, prose

parametrize_fan_out = pytest.mark.parametrize(
    "fan_out", [64, 7, 4], ids=["one hop", "two hops", "three hops"]
)


@parametrize_fan_out
@pytest.mark.parametrize("tag_type", [np.uint32, np.uint64])
def test_each_shard_receives_global_word_frequency_levels(
    spark, monkeypatch, fan_out, tag_type
):
    monkeypatch.setattr(shards, "FAN_OUT", fan_out)
    rng = Random(0)
    texts = [
        f"everywhere only{n} " + " ".join(f"w{rng.randrange(300)}" for _ in range(9))
        for n in range(117)
    ]
    sharded_rows = [(index % 39, text) for index, text in enumerate(texts)] + [(39, "")]
    corpus = Shards(spark.createDataFrame(sharded_rows, "shard int, text string"), 40)

    def compute_fingerprints(shard):
        hashes = TokenizedTexts(to_utf8_bytes(shard["text"])).hashes
        return hashes, hashes.astype(tag_type)

    def lookup_word_levels(shard, frequencies):
        tokens = TokenizedTexts(to_utf8_bytes(shard["text"]))
        words = tokens.take(np.arange(len(tokens))).cast(pa.string())
        return pa.table(
            {
                "word": words,
                "level": lookup_frequency_levels(tokens.hashes, frequencies).astype(
                    np.int64
                ),
            }
        )

    frequencies_df = corpus.tally(compute_fingerprints)
    word_counts = Counter(" ".join(texts).split())
    expected = sorted(
        (word, ceil(log2(word_counts[word]))) for word in word_counts.elements()
    )
    assert (
        sorted(
            rows(
                corpus.combine(
                    frequencies_df, lookup_word_levels, "word string, level long"
                )
            )
        )
        == expected
    )
    for column_values in zip(*rows(frequencies_df, "shard", "range"), strict=True):
        assert max(Counter(column_values).values()) <= fan_out


def test_detects_repeated_passages_and_near_duplicates_with_multi_hop_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "FAN_OUT", 6)
    originals = {doc_id: prose(doc_id, 120) for doc_id in range(12)}
    texts = (
        originals
        | {100 + doc_id: mutate_text(originals[doc_id], 1, 0) for doc_id in range(6)}
        | {200: None}
    )
    docs_df = make_documents(spark, texts)
    cleaned_df = remove_repeated_passages(docs_df, shard_bytes=700)
    assert collect_by_id(
        cleaned_df, "n_words", "n_removed", "text"
    ) == brute_force.remove_repeats(texts, 35)
    groups_df = JaccardJoin(docs_df, JoinOptions(shard_bytes=700)).groups()
    assert dict(rows(groups_df, "doc_id", "component_id")) == {
        doc_id: doc_id % 100 for doc_id in texts
    } | {200: 200}
