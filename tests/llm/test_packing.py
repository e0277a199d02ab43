"""Tests for sequence packing, using hand-computed placements and exact round trips."""

import os
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termwise.llm import jobs
from termwise.llm.best_fit import BestFitPacker, DocumentChunk
from termwise.llm.packing import PackingOptions, pack_documents, assemble_sequences
from termwise.llm.tokens import Encoder
from tests.builders import rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents, prose


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def piece_lengths(windows):
    return [[len(chunk.ids) for chunk in window.pieces] for window in windows]


def pack_lengths(packer, *lengths):
    return piece_lengths(
        window
        for length in lengths
        for window in packer.place(DocumentChunk(0, length, 0, np.zeros(length)))
    )


@given(texts=st.lists(st.text() | st.sampled_from(EDGE_CASE_TEXTS[1:]), min_size=1))
@settings(database=None, derandomize=True, deadline=None)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode([text.encode() for text in texts])
    assert [ids.tolist() for ids in encoded] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packer_picks_best_fit_window_and_evicts_fullest():
    packer = BestFitPacker(capacity=10, open_windows=2, max_padding=1)
    assert pack_lengths(packer, 5, 7, 2, 6) == [[7, 2]]
    assert pack_lengths(packer, 23) == [[10], [10]]
    assert piece_lengths(packer.windows) == [[5], [6, 3]]


def test_packer_splits_chunk_to_avoid_exceeding_max_padding():
    packer = BestFitPacker(capacity=10, open_windows=2, max_padding=1)
    assert pack_lengths(packer, 6, 7, 8) == [[7, 3]]
    assert piece_lengths(packer.drain()) == [[6, 4], [1]]


@pytest.mark.parametrize(("merged_partitions", "short"), [(64, 1), (2, 3)])
def test_partial_sequences_merge_across_partitions_and_contain_their_chunks(
    spark, merged_partitions, short
):
    texts = {doc_id: prose(doc_id, doc_id % 70) for doc_id in range(200)}
    options = PackingOptions(
        capacity=100, open_windows=4, max_padding=2, merged_partitions=merged_partitions
    )
    docs = spark.createDataFrame(
        list(texts.items()), "doc_id long, text string"
    ).repartition(6)
    chunks = pack_documents(docs, jobs.resolve_tokenizer_path(), options)
    report = jobs.build_chunk_report(chunks, "ids").toArrow().to_pylist()
    assert set(
        brute_force.validated_sequence_lengths(
            report, texts, jobs.resolve_tokenizer_path()
        )[short:]
    ) <= {98, 99, 100}

    sequences = collect_by_id(assemble_sequences(chunks, 100), "ids")
    assert all(
        sequences[chunk["sequence_id"]][0].startswith(chunk["ids"], 4 * chunk["offset"])
        for chunk in report
    )


@pytest.mark.parametrize(
    ("count", "expected"), [(3, [2, 2, 2, 9, 9, 9]), (4, [2, 2, 2, 2])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, count, expected):
    chunks = pack_documents(
        make_documents(spark, [(1, None)] * count),
        jobs.resolve_tokenizer_path(),
        PackingOptions(capacity=6),
    )
    assert rows(assemble_sequences(chunks, 6, pad_id=9), "ids") == [
        (np.array(expected, "<u4").tobytes(),)
    ]
