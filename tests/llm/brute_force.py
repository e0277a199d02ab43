"""Brute-force reference implementations that compute the expected output of the corpus jobs."""

from __future__ import annotations

import re
import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from hashlib import sha256
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

Texts = Mapping[int, str | None]
Span = tuple[str, int, int]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def windows(sequence: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(sequence[start : start + length])
        for start in range(len(sequence) - length + 1)
    ]


def personal_spans(text: str | None) -> list[Span]:
    def extract_digits(match: re.Match) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_valid_card(match: re.Match) -> bool:
        luhn_terms = [
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(match)))
        ]
        return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0

    return _find_spans(
        text,
        email=(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ip=(
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        card=(r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        phone=(
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    )


def secret_spans(text: str | None) -> list[Span]:
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return _find_spans(
        text,
        assign=(assignment, lambda match: len(match[2]) >= 6),
        access=("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
        hex=("[0-9a-f]+", lambda match: len(match[0]) >= 24),
    )


def span_report(spans: list[Span], kinds: Iterable[str]) -> tuple:
    """Return the span count for each kind, followed by the SHA-256 digest of all spans."""
    counts = Counter(kind for kind, _, _ in spans)
    return (
        *(counts[kind] for kind in kinds),
        digest(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)),
    )


def core_licenses(text: str | None) -> tuple:
    """Return the word count, core license phrase match count, first and last match positions, and matched labels."""
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    doc_words = plain_words(text)
    matches = [
        (start, label)
        for phrase, label in phrases.items()
        for start, ngram in enumerate(windows(doc_words, len(phrase.split())))
        if " ".join(ngram) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(doc_words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def rule_statistics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words, and flag a fixed-rule failure."""
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeated = len(
        _repeated_word_positions(windows(doc_words, 3), Counter(windows(doc_words, 3)))
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(doc_words) < 50 or 100 * n_repeated > 50 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def expected_contamination(
    texts: Texts, items: Texts, length: int = 10
) -> dict[int, tuple]:
    """Return each document's word count, contaminated word count and sorted ids of matched benchmark items."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, item in items.items():
        if item_words := plain_words(item):
            for ngram in windows(item_words, min(length, len(item_words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    result = {}
    for doc_id, text in texts.items():
        doc_words = plain_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(windows(doc_words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = (
            len(doc_words),
            len(matched_positions),
            sorted(matched_item_ids),
        )
    return result


def shingles(text: str | None) -> frozenset:
    doc_words = words((text or "").translate(_LOWER))
    return frozenset(windows(doc_words, min(5, len(doc_words))) if doc_words else ())


def find_similar_pairs(texts: Texts, percent: int = 80) -> dict[tuple[int, int], float]:
    sets = {
        doc_id: doc_shingles
        for doc_id, text in sorted(texts.items())
        if (doc_shingles := shingles(text))
    }
    pairs = {}
    for a, b in combinations(sets, 2):
        if not sets[a].isdisjoint(sets[b]) and 100 * len(
            sets[a] & sets[b]
        ) >= percent * len(sets[a] | sets[b]):
            pairs[a, b] = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    return pairs


def find_duplicate_groups(texts: Texts, percent: int = 80) -> dict[int, tuple]:
    """Return each document's shingle count and the smallest id in its connected component."""
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in find_similar_pairs(texts, percent):
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles(text)), min(components[doc_id]))
        for doc_id, text in texts.items()
    }


def remove_repeats(texts: Texts, length: int = 35) -> dict[int, tuple]:
    """Remove repeated passages and return each document's word count, removed word count and remaining text."""
    counts = Counter(
        ngram for text in texts.values() for ngram in windows(words(text), length)
    )
    result = {}
    for doc_id, text in texts.items():
        tokens = words(text)
        removed = _repeated_word_positions(windows(tokens, length), counts)
        result[doc_id] = (
            len(tokens),
            len(removed),
            " ".join(w for i, w in enumerate(tokens) if i not in removed),
        )
    return result


def validated_sequence_lengths(
    chunks: list[dict], texts: Texts, tokenizer_path: str
) -> list[int]:
    """Assert that the chunks cover every token exactly once with no gaps, and return the sorted sequence lengths."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    tokens = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }
    packed_counts = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids, start = tokens[chunk["doc_id"]], packed_counts[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            start,
            len(token_ids),
        ) and chunk["length"] > 0
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids[start : start + chunk["length"]]
        )
        packed_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens.items()
    }
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    return sorted(sequence_lengths.values())


def _repeated_word_positions(
    ngrams: list[tuple[str, ...]], counts: Counter
) -> set[int]:
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(len(ngram))
    }


def _find_spans(text: str | None, **detectors: tuple) -> list[Span]:
    spans = (
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    return sorted(spans, key=lambda span: span[1])
