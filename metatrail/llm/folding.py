"""Normalize obfuscated spellings, such as homoglyphs and leetspeak, for lexicon matching."""

from __future__ import annotations

import re
import unicodedata
from functools import partial

# Cyrillic, Greek and other letters that resemble a Latin letter in lowercase or uppercase.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "мμ",
    "n": "η",
    "o": "оοø",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝ",
    "x": "хχ",
    "y": "у",
}

# Leetspeak digits and symbols, mapped to the letters they replace. "1" can also stand for "l".
SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "@": "a",
}

# Unicode character name prefixes of the scripts that do not separate words with spaces.
UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "KHMER", "LAO", "MYANMAR", "THAI")

_HOMOGLYPH_TO_LATIN = {
    ord(glyph): letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_HOMOGLYPH_PATTERN = re.compile(f"[{''.join(HOMOGLYPHS.values())}]")
_LATIN_LETTER_PATTERN = re.compile("[a-z]")
_COMBINING_ACCENTS = range(0x300, 0x370)
_LEET_PATTERN = re.compile(r"[0-9!$@][0-9!$@]*")
_LITERAL_TRANSLATION = str.maketrans("!$@", "   ")
_LEET_TRANSLATIONS = (
    str.maketrans(SUBSTITUTIONS),
    str.maketrans(SUBSTITUTIONS | {"1": "l"}),
    _LITERAL_TRANSLATION,
)


def readings(text: str) -> list[str]:
    """Return the distinct normalized variants of ``text``, most likely first.

    Words in each variant are separated by single spaces. Case and width are always normalized, and
    invisible characters and leftover combining accents are removed. Accented letters are preserved
    because they distinguish words. Digits and symbols adjacent to a letter are interpreted both as
    leetspeak and literally. In scripts without spaces, each character becomes a token, so words are
    matched as phrases.
    """
    normalized = f" {unicodedata.normalize('NFKC', text).translate(_FOLDING_TABLE)} "
    variants = [normalized]
    if _LEET_PATTERN.search(normalized):
        variants = [
            _LEET_PATTERN.sub(partial(_decode_leetspeak, table), normalized)
            for table in _LEET_TRANSLATIONS
        ]
    return [
        expanded
        for variant in dict.fromkeys(variants)
        for expanded in _expand_homoglyph_variants(variant)
    ]


def replace_homoglyphs(text: str) -> str:
    """Replace every homoglyph in normalized text with the Latin letter it resembles."""
    return text.translate(_HOMOGLYPH_TO_LATIN)


def _expand_homoglyph_variants(text: str) -> list[str]:
    """Replace homoglyphs in words that contain Latin letters, leaving other words unchanged.

    If most words are Latin, also return a variant with homoglyphs replaced in every word.
    """
    words = text.split()
    if text.isascii() or not _HOMOGLYPH_PATTERN.search(text):
        return [" ".join(words)]
    latin_mask = [_LATIN_LETTER_PATTERN.search(word) is not None for word in words]
    primary = " ".join(
        replace_homoglyphs(word) if is_latin else word
        for word, is_latin in zip(words, latin_mask)
    )
    return (
        [primary, replace_homoglyphs(primary)]
        if 2 * sum(latin_mask) > len(words)
        else [primary]
    )


def _decode_leetspeak(table: dict, signs: re.Match) -> str:
    neighbor_is_alpha = (
        signs.string[signs.start() - 1].isalpha(),
        signs.string[signs.end()].isalpha(),
    )
    # Treat an exclamation mark as a letter only inside a word.
    symbols = signs[0] if all(neighbor_is_alpha) else signs[0].replace("!", " ")
    return symbols.translate(table if any(neighbor_is_alpha) else _LITERAL_TRANSLATION)


class _LazyFoldingTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(chr(code_point))
        if category == "Cf" or code_point in _COMBINING_ACCENTS:
            self[code_point] = ""
        elif category[0] in "LMN" or character in SUBSTITUTIONS:
            is_unspaced = unicodedata.name(character, "").startswith(UNSPACED_SCRIPTS)
            self[code_point] = f" {character} " if is_unspaced else character.lower()[0]
        else:
            self[code_point] = " "
        return self[code_point]


_FOLDING_TABLE = _LazyFoldingTable()
