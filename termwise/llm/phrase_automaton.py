"""Fixed-length phrase matching with word-level Aho-Corasick automata."""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termwise.llm.words import TokenizedTexts

# The automaton scans a node's children linearly, so each word ID is encoded as three base-64 digits
# instead of one symbol from a very large alphabet. This also caps each automaton at about 60 MB.
_SYMBOLS_PER_WORD = 3
WORDS_PER_AUTOMATON = 64**_SYMBOLS_PER_WORD - 1


def find_phrase_positions(
    words: TokenizedTexts, source: TokenizedTexts, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the start positions in `words` of the `source` phrases at `starts`. Matches never cross text boundaries."""
    encoded_words = words.take(np.arange(len(words))).dictionary_encode()
    phrases_per_automaton = WORDS_PER_AUTOMATON // length
    symbols_per_phrase = _SYMBOLS_PER_WORD * length
    match_batches = [starts[:0]]
    for batch_start in range(0, len(starts), phrases_per_automaton):
        positions = starts[
            batch_start : batch_start + phrases_per_automaton, None
        ] + np.arange(length)
        phrases = source.take(positions.ravel()).dictionary_encode()
        phrase_symbols = _encode_word_ids(phrases.indices)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for offset in range(0, len(phrase_symbols), symbols_per_phrase):
            automaton.add_word(phrase_symbols[offset : offset + symbols_per_phrase])
        automaton.make_automaton()

        word_ids = pc.index_in(encoded_words.dictionary, phrases.dictionary).fill_null(
            WORDS_PER_AUTOMATON
        )
        match_ends = np.fromiter(
            (
                end
                for end, _ in automaton.iter(
                    _encode_word_ids(word_ids.take(encoded_words.indices))
                )
            ),
            np.int64,
        )
        match_batches.append(match_ends // _SYMBOLS_PER_WORD - (length - 1))
    match_starts = np.concatenate(match_batches)
    return match_starts[
        words.owners[match_starts] == words.owners[match_starts + length - 1]
    ]


def _encode_word_ids(numbers: pa.Array) -> str:
    """Encode word IDs as base-64 digits. The first uses its own symbol range, so matches start on word boundaries."""
    values = numbers.to_numpy()
    symbols = np.column_stack(
        [128 + (values & 63), 64 + (values >> 6 & 63), 64 + (values >> 12)]
    )
    return symbols.astype(np.uint8).tobytes().decode("latin-1")
