"""Detect short license notices, using fuzzy matching to tolerate misspellings.

A notice that allows k edits is split into k + 1 seeds, so every match contains at least one seed
exactly. A single Aho-Corasick pass finds all seeds, and only those few candidate positions are
verified with the ``regex`` library's fuzzy matching.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import pairwise

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from metatrail.llm.batches import add_text_metrics

# Maps license names and well-known license phrases to their labels.
NOTICES = {
    "affero general public license": "agpl",
    "all rights reserved": "proprietary",
    "apache license": "apache",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "creative commons": "cc",
    "eclipse public license": "epl",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}

# A notice allows one edit per CHARACTERS_PER_EDIT characters, capped at MAX_EDITS.
CHARACTERS_PER_EDIT = 10
MAX_EDITS = 3

# In names of up to MAX_NAME_WORDS words, words of up to MAX_SHORT_WORD_LENGTH letters must match
# exactly, because a single edit would turn them into a different word.
MAX_NAME_WORDS = 4
MAX_SHORT_WORD_LENGTH = 3

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_RESULT_SCHEMA = """n_words bigint, notices array<struct<
    first_word bigint, start bigint, end bigint, label string, phrase string, edits int>>"""


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICES, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Add each document's ``n_words`` and its matched ``notices``, ordered by position.

    Texts and phrases are normalized to single-spaced words with A-Z lowercased, and matches align
    to word boundaries. Each match has a zero-based ``first_word``, ``start`` and ``end`` code-point
    offsets into the original text, the ``label``, the ``phrase`` and the number of ``edits``. All
    exact matches are reported. A fuzzy match is dropped if it overlaps a match of the same phrase
    with fewer edits, or an earlier one with equal edits. Short words in a license name must match
    exactly, so "git license" does not match "mit license".

    Null and empty texts have no words or notices. Rows are scanned independently, without
    truncation or deduplication. Existing columns with the output names are overwritten, and empty
    input returns an empty result.
    """
    matcher = NoticeMatcher(notices, max_edits)
    return add_text_metrics(
        docs, lambda texts: map(matcher.scan, texts), _RESULT_SCHEMA
    )


class NoticeMatcher:
    """Fuzzy notice matcher with a seed index and one regex per notice and allowed edit distance."""

    def __init__(self, notices: Mapping[str, str], max_edits: int) -> None:
        self._labels = {
            _normalize(phrase.encode()): label for phrase, label in notices.items()
        }
        if not self._labels or "" in self._labels or max_edits < 0:
            raise ValueError(
                "give notices that each have a word, and max_edits of at least 0"
            )
        self._patterns = {}
        seeds = defaultdict(list)
        for phrase in self._labels:
            num_seeds = min(len(phrase) // CHARACTERS_PER_EDIT, max_edits) + 1
            self._patterns[phrase] = [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={edits}}}")
                for edits in range(num_seeds)
            ]
            for start, end in pairwise(
                len(phrase) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seeds[phrase[start:end]].append((phrase, end - 1))
        self._seeds = ahocorasick.Automaton()
        for seed, phrase_offsets in seeds.items():
            self._seeds.add_word(seed, phrase_offsets)
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of ``text`` and the notices matched in it."""
        normalized = _normalize(text)
        num_words = normalized.count(" ") + bool(normalized)
        if not (matches := list(self._find(f" {normalized} "))):
            return num_words, []
        spans = np.array(
            [
                word.span()
                for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
            ]
        )
        word_ends = np.cumsum(spans[:, 1] - spans[:, 0] + 1)
        notices = []
        for edits, start, end, phrase in matches:
            first_word, last_word = np.searchsorted(word_ends, [start, end])
            label = self._labels[phrase]
            notices.append(
                (
                    first_word,
                    spans[first_word, 0],
                    spans[last_word, 1],
                    label,
                    phrase,
                    edits,
                )
            )
        return num_words, sorted(notices)

    def _find(self, text: str) -> Iterator[tuple[int, int, int, str]]:
        candidates = {
            (phrase, seed_end - offset)
            for seed_end, phrase_offsets in self._seeds.iter(text)
            for phrase, offset in phrase_offsets
        }
        verified = {
            match
            for candidate in candidates
            for match in self._verify(text, *candidate)
        }
        covered_positions = defaultdict(set)
        for edits, start, end, phrase in sorted(verified):
            if edits == 0 or covered_positions[phrase].isdisjoint(range(start, end)):
                covered_positions[phrase].update(range(start, end))
                yield edits, start, end, phrase

    def _verify(
        self, text: str, phrase: str, position: int
    ) -> Iterator[tuple[int, int, int, str]]:
        """Yield the word-aligned matches of ``phrase`` that start near ``position``."""
        patterns = self._patterns[phrase]

        def find_nearby_spaces(center: int) -> list[int]:
            nearby = range(max(center - len(patterns) + 1, 0), center + len(patterns))
            return [i for i in nearby if text.startswith(" ", i)]

        for leading_space in find_nearby_spaces(position - 1):
            for end in find_nearby_spaces(position + len(phrase)):
                candidate = text[leading_space + 1 : end]
                edits = next(
                    (
                        n
                        for n, pattern in enumerate(patterns)
                        if pattern.fullmatch(candidate)
                    ),
                    None,
                )
                if edits is not None and _preserves_short_words(phrase, candidate):
                    yield edits, leading_space + 1, end, phrase


def _preserves_short_words(phrase: str, candidate: str) -> bool:
    """Check that a name's short words appear in ``candidate``, alone or joined to a neighbour."""
    words = phrase.split()
    return len(words) > MAX_NAME_WORDS or all(
        any(
            left + word + right in f" {candidate} "
            for left in (" ", prev_word)
            for right in (" ", next_word)
        )
        for prev_word, word, next_word in zip([" ", *words], words, [*words[1:], " "])
        if len(word) <= MAX_SHORT_WORD_LENGTH
    )


def _normalize(text: bytes) -> str:
    return b" ".join(text.translate(_NORMALIZATION_TABLE).split()).decode(
        errors="replace"
    )
