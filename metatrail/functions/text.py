"""Case-insensitive matching and word tokenization. Case folding uses full Unicode uppercasing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCH_MODES = ("contains", "equals", "wildcard")

# A word is a maximal run of letters, decimal digits and underscores.
WORD_CHARACTERS = r"\p{L}\p{Nd}_"

# Most values are a single name, so deduplicating words in short texts costs more than it saves.
_SHORT_TEXT_BYTES = 64


def words(text: Column | str) -> Column:
    """Split ``text`` into case-folded words, preserving order and duplicates."""
    return F.regexp_extract_all(F.upper(text), F.lit(f"[{WORD_CHARACTERS}]+"), 0)


def explode_words(text: Column | str) -> Column:
    """Explode ``text`` into at least one row per distinct case-folded word."""
    tokens = words(text)
    is_long = F.octet_length(text) > _SHORT_TEXT_BYTES
    return F.explode(F.when(is_long, F.array_distinct(tokens)).otherwise(tokens))


def is_word(text: Column) -> Column:
    return text.rlike(rf"\A[{WORD_CHARACTERS}]+\z")


def casefold_literal(text: str) -> Column:
    """Case-fold a literal in Spark so that it follows the same rules as the data."""
    return F.upper(F.lit(text))


def matches_term(text: Column | str, term: str, mode: str = "contains") -> Column:
    """Check whether ``text`` matches ``term`` case-insensitively. Returns null for null text.

    ``contains`` and ``equals`` treat every character literally. In ``wildcard`` mode the term must
    match the entire text, with ``%`` matching any sequence of characters and ``_`` exactly one.
    """
    if not term:
        raise ValueError("the search term must not be empty")
    if mode not in MATCH_MODES:
        raise ValueError(f"mode must be one of {', '.join(MATCH_MODES)}, not {mode!r}")
    upper_text = F.upper(text)
    if mode == "contains":
        return upper_text.contains(casefold_literal(term))
    if mode == "equals":
        return upper_text == casefold_literal(term)
    # A substring prefilter rejects most texts before the slower LIKE pattern is evaluated.
    longest_literal = max(re.split("[%_]", term), key=len)
    pattern = casefold_literal(term.replace("\\", "\\\\"))
    return upper_text.contains(casefold_literal(longest_literal)) & F.like(
        upper_text, pattern
    )


def count_occurrences(text: Column | str, term: str) -> Column:
    """Count the non-overlapping, case-insensitive occurrences of ``term`` in ``text``."""
    upper_text = F.upper(text)
    upper_term = casefold_literal(term)
    removed_chars = F.length(upper_text) - F.length(F.replace(upper_text, upper_term))
    return (removed_chars / F.length(upper_term)).cast("int")


def escape_regex(text: str) -> str:
    """Escape ``text`` for literal use in a Java regex, including inside a character class."""
    return "".join(
        c if c.isascii() and c.isalnum() else rf"\x{{{ord(c):x}}}" for c in text
    )
