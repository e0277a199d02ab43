"""Tests for benchmark contamination and repeated passage detection against brute-force references."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termwise.llm import phrase_automaton
from termwise.llm.decontamination import drop_contaminated, find_contamination
from termwise.llm.repeated_passages import remove_repeated_passages
from termwise.llm.words import ALPHANUMERIC, TokenizedTexts
from termwise.llm.wu_manber import WuManber
from tests.builders import make_df, rows
from tests.llm import brute_force
from tests.llm.corpora import TABLE_SCHEMAS, collect_by_id, make_documents, prose


def make_repetitive_texts(seed, count, word_limit, vocabulary="abc"):
    """Generate texts from a small vocabulary so that repeats and overlaps are frequent."""
    rng = Random(seed)
    return {
        doc_id: " ".join(rng.choices(vocabulary, k=rng.randrange(word_limit)))
        for doc_id in range(count)
    }


@given(st.lists(st.text()))
@settings(database=None, derandomize=True, deadline=None)
def test_tokenization_matches_regex_reference(texts):
    encoded = [text.encode() for text in texts]
    for tokens, tokenize in (
        (TokenizedTexts(encoded), brute_force.words),
        (TokenizedTexts(encoded, ALPHANUMERIC, lower=True), brute_force.plain_words),
    ):
        expected = [word.encode() for text in texts for word in tokenize(text)]
        assert tokens.take(np.arange(len(tokens))).to_pylist() == expected
        assert tokens.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert (
            len(set(tokens.hashes))
            == len(set(zip(tokens.hashes, expected, strict=True)))
            == len(set(expected))
        )


@pytest.mark.parametrize("length", [1, 2, 3, 4, 7, 8, 10])
def test_wu_manber_and_phrase_automaton_find_all_occurrences(monkeypatch, length):
    texts = make_repetitive_texts(length, 30, 400, "ab")
    pattern_text = " ".join("abaabbbaababbaaabbabaaab")
    tokens = TokenizedTexts([text.encode() for text in texts.values()])
    pattern_tokens = TokenizedTexts([pattern_text.encode()])
    pattern_windows = set(brute_force.windows(pattern_text.split(), length))
    expected = {
        tokens.bounds[doc_id] + start
        for doc_id, text in texts.items()
        for start, window in enumerate(brute_force.windows(text.split(), length))
        if window in pattern_windows
    }
    monkeypatch.setattr(phrase_automaton, "WORDS_PER_AUTOMATON", 20)
    assert (
        set(
            WuManber(
                pattern_tokens, pattern_tokens.window_starts(length), length
            ).search(tokens)[0]
        )
        == expected
    )
    assert (
        set(
            phrase_automaton.find_phrase_positions(
                tokens, pattern_tokens, pattern_tokens.window_starts(length), length
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "shard_bytes", [1 << 20, 150], ids=["one shard", "several shards"]
)
def test_contamination_matches_brute_force_for_long_and_short_items(spark, shard_bytes):
    texts = make_repetitive_texts(1, 60, 40, "abcdefg")
    items = make_repetitive_texts(2, 16, 14, "abcd")
    docs_df = make_documents(spark, texts)
    benchmark_df = make_df(spark, TABLE_SCHEMAS["benchmark"], items.items())
    expected = brute_force.expected_contamination(texts, items, 4)
    contamination_df = find_contamination(
        docs_df, benchmark_df, window=4, shard_bytes=shard_bytes
    )
    assert collect_by_id(contamination_df, "n_words", "n_hit", "item_ids") == expected
    cleaned_df = drop_contaminated(
        docs_df, benchmark_df, window=4, shard_bytes=shard_bytes
    )
    assert rows(cleaned_df) == [row for row in texts.items() if not expected[row[0]][1]]


def test_contamination_supports_string_ids_and_counts_null_id_hits_without_listing_them(
    spark,
):
    benchmark_df = make_df(
        spark, "item_id string, text string", [(None, "b c"), ("quiz/7", "e")]
    )
    contamination_df = find_contamination(
        make_documents(spark, {1: "a B-c d e"}), benchmark_df
    )
    assert collect_by_id(contamination_df, "n_hit", "item_ids", "spans") == {
        1: (3, ["quiz/7"], [(1, 3), (4, 5)])
    }


@pytest.mark.parametrize("window", [1, 6, 9])
def test_removes_repeated_passages_across_shards(spark, eight_tasks, window):
    texts = make_repetitive_texts(window, 80, 60)
    cleaned_df = remove_repeated_passages(
        make_documents(spark, texts), window=window, shard_bytes=300
    )
    assert collect_by_id(
        cleaned_df, "n_words", "n_removed", "text"
    ) == brute_force.remove_repeats(texts, window)


def test_removes_repeats_of_at_least_35_words_including_within_documents_and_duplicate_rows(
    spark,
):
    short_passage = prose(1, 34)
    long_passage = prose(2, 35)
    repeated_passage = prose(3, 35)
    duplicate_text = prose(4, 40)
    texts = [
        (1, f"a {short_passage} b {long_passage}"),
        (2, f"{long_passage}\tc {short_passage}"),
        (3, f"{repeated_passage} d {repeated_passage}"),
        (4, duplicate_text),
        (4, duplicate_text),
    ]
    assert rows(
        remove_repeated_passages(make_documents(spark, texts)),
        "doc_id",
        "removed.start",
        "removed.end",
    ) == [
        (1, [36], [71]),
        (2, [0], [35]),
        (3, [0, 36], [35, 71]),
        (4, [0], [40]),
        (4, [0], [40]),
    ]
