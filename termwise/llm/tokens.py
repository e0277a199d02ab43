"""Tokenize texts word by word, caching the results so that repeated words are tokenized only once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from termwise.llm.words import TokenizedTexts, offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's  a\ttest,\r\nof 12 Wörter\x0b. \x0c! "


class Encoder:
    """A caching wrapper around a `tokenizers` tokenizer, loaded from its JSON definition.

    Per-word caching is only valid for tokenizers that split on whitespace and discard it. Others,
    such as byte-level tokenizers, are detected with a probe text and fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = self._tokenize(
            pa.array(sorted(set(_PROBE_TEXT.encode().split())), pa.large_binary())
        )
        self._is_wordwise = np.array_equal(
            self._by_words([_PROBE_TEXT.encode()])[0], self._whole(_PROBE_TEXT.encode())
        )

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        return (
            self._by_words(texts)
            if self._is_wordwise
            else [self._whole(text) for text in texts]
        )

    def _whole(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids,
            TOKEN_ID_DTYPE,
        )

    def _by_words(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        words = TokenizedTexts(texts)
        dict_encoded = words.take(np.arange(len(words))).dictionary_encode()
        distinct_words = dict_encoded.dictionary
        cache_hits = self._memo.filter(pc.is_in(self._memo["word"], distinct_words))
        new_entries = self._tokenize(
            distinct_words.filter(
                pc.invert(pc.is_in(distinct_words, cache_hits["word"]))
            )
        )
        # Frequent words appear early, so the hit rate stays high even after the cache is full.
        if self._memo.nbytes + new_entries.nbytes <= _CACHE_BYTES:
            self._memo = pa.concat_tables([self._memo, new_entries])
        lookup_table = pa.concat_tables([cache_hits, new_entries])
        ids = (
            lookup_table["ids"]
            .combine_chunks()
            .take(
                pc.index_in(distinct_words, lookup_table["word"]).take(
                    dict_encoded.indices
                )
            )
        )
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[words.bounds[1:-1]]
        )

    def _tokenize(self, words: pa.Array) -> pa.Table:
        """Return a table mapping each `word` to its token `ids`."""
        decoded_words = [word.decode(errors="replace") for word in words.to_pylist()]
        ids, counts = [], [np.zeros(0, np.int64)]
        for start in range(0, len(decoded_words), _WORDS_PER_CALL):
            batch = decoded_words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoded.ids)
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE)
        return pa.table(
            {
                "word": words,
                "ids": pa.ListArray.from_arrays(
                    offsets(np.concatenate(counts)), flat_ids
                ),
            }
        )
