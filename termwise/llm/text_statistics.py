"""Compute the text statistics used by quality rules and quality scores."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.llm.corpus import store, select_texts
from termwise.llm.words import (
    TokenizedTexts,
    to_utf8_bytes,
    mix64,
    slice_batches,
    hash_windows,
)

# Byte values counted for each character class. Every UTF-8 character has exactly one byte outside 0x80 to 0xBF.
_CHARACTER_CLASSES = {
    "word_chars": [
        byte
        for byte in range(256)
        if byte >> 6 != 2 and chr(byte) not in string.whitespace
    ],
    "n_symbols": list(b"#*$%&|<>"),
    "n_punctuation": list(string.punctuation.encode()),
    "n_capitals": list(string.ascii_uppercase.encode()),
    "n_digits": list(string.digits.encode()),
}
COUNT_FIELDS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)
_REPEAT_WINDOW = 3


def text_statistics_column(text: Column) -> Column:
    """Return a struct column of `COUNT_FIELDS` for the full text, all 0 if the text is null or blank.

    Words are split on ASCII whitespace. `n_repeat_words` counts the words in any trigram that occurs
    more than once in the text. Blank lines are ignored, and `n_dup_lines` counts lines that duplicate
    an earlier line. Only ASCII capitals, digits and punctuation are counted.
    """
    return F.arrow_udf(
        _compute_batch_statistics, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )(text)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and `statistics`, materialized so that fitting and scoring scan the texts only once."""
    return store(
        select_texts(docs).select(
            "doc_id", text_statistics_column(F.col("text")).alias("statistics")
        ),
        "statistics",
    )


def compute_ratios(statistics: pa.StructArray) -> np.ndarray:
    """Return one row per text of ratios between 0 and 1 that are comparable across text lengths.

    High-quality texts occasionally repeat a line or phrase, so the repetition ratios are smoothed by
    adding a constant to the denominator and then squared.
    """
    counts = {name: statistics.field(name).to_numpy() for name in COUNT_FIELDS}
    n_chars = np.maximum(counts["word_chars"], 1)
    return np.column_stack(
        [
            *(
                counts[name] / n_chars
                for name in (
                    "n_symbols",
                    "n_punctuation",
                    "n_capitals",
                    "n_digits",
                    "n_words",
                )
            ),
            counts["n_symbols"]
            / np.maximum(counts["n_symbols"] + counts["n_words"], 1),
            (counts["n_repeat_words"] / (counts["n_words"] + 100)) ** 2,
            (counts["n_dup_lines"] / (counts["n_lines"] + 10)) ** 2,
        ]
    )


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _compute_slice_statistics(to_utf8_bytes(batch["text"]))
            for batch in slice_batches([pa.record_batch({"text": texts})])
        ]
    )


def _compute_slice_statistics(texts: Sequence[bytes]) -> pa.StructArray:
    words = TokenizedTexts(texts)
    # Salt the word hashes per text so that a single sort can count occurrences for all texts.
    salted_hashes = (
        words.hashes + mix64(np.arange(len(texts), dtype=np.uint64))[words.owners]
    )
    starts = words.window_starts(_REPEAT_WINDOW)
    repeated_starts = starts[
        _count_occurrences(hash_windows(salted_hashes, _REPEAT_WINDOW)[starts]) > 1
    ]
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    counts = {
        "n_words": words.counts,
        "n_distinct_words": np.bincount(
            words.owners, 1 / _count_occurrences(salted_hashes), len(texts)
        ).round(),
        "n_repeat_words": words.count(words.covered(repeated_starts, _REPEAT_WINDOW)),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        **{
            name: byte_counts[:, byte_values].sum(axis=1)
            for name, byte_values in _CHARACTER_CLASSES.items()
        },
    }
    return pa.StructArray.from_arrays(
        [np.asarray(counts[name], np.int64) for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
