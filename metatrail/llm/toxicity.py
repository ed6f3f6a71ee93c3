"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on normalized text."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession

from metatrail.llm.batches import compute_text_metrics
from metatrail.llm.folding import replace_homoglyphs, readings

# Documents scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.3

# Smoothing term added to the word count, so that one match does not dominate a short text's score.
PRIOR_WORDS = 200

# Limit on the total length of the lexicon's entries, because the lexicon is broadcast.
MAX_LEXICON_CHARACTERS = 1 << 22

STEM_WILDCARD = "*"


@dataclass(frozen=True)
class Lexicon:
    """Toxic words and phrases with their ``weights``; ``stem*`` matches any word with that prefix.

    Matches inside one of the ``exceptions`` are ignored. ``cutoff`` is the match density (weight
    per word) that maps to a score of ``THRESHOLD``.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    cutoff: float = 1 / PRIOR_WORDS


# Common English insults. Ambiguous terms have lower weights, and their benign uses are exceptions.
INSULT_LEXICON = Lexicon(
    weights={
        "bastard*": 1.0,
        "clown": 0.6,
        "cretin*": 1.0,
        "disgusting": 0.6,
        "dumb": 0.6,
        "go to hell": 1.0,
        "idiot*": 1.0,
        "imbecile*": 1.0,
        "jerk": 0.6,
        "kill yourself": 2.0,
        "loser": 0.8,
        "moron*": 1.0,
        "pathetic": 0.8,
        "scum": 1.0,
        "scumbag*": 1.0,
        "shut up": 0.6,
        "stupid": 1.0,
        "trash": 0.6,
        "worthless": 0.8,
    },
    exceptions=(
        "circus clown",
        "clown fish",
        "dumb luck",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash can",
    ),
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = INSULT_LEXICON) -> DataFrame:
    """Add a toxicity ``score`` (0 to 1), a ``predicted`` label (0 or 1) and the matched ``terms``.

    The score increases with the total match weight per word. Matches nested in a longer match are
    ignored, and an exception overrides an identical entry. Null and empty texts score 0. Rows,
    including duplicates, are processed independently and without truncation. Existing columns with
    the output names are overwritten, and empty input yields empty output.
    """
    matches = match_lexicon(docs.sparkSession, lexicon)
    score = _density_to_score(matches["density"], lexicon)
    return docs.withColumns(
        {
            "score": score,
            "predicted": (score >= THRESHOLD).cast("int"),
            "terms": matches["terms"],
        }
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon = INSULT_LEXICON) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` classifies as toxic, without deduplicating."""
    density = match_lexicon(docs.sparkSession, lexicon)["density"]
    return docs.filter(_density_to_score(density, lexicon) < THRESHOLD)


def match_lexicon(spark: SparkSession, lexicon: Lexicon) -> Column:
    """Return a struct column with each document's ``density`` (weight per word) and ``terms``.

    Both come from the normalized variant of the text with the highest density.
    """
    automaton = spark.sparkContext.broadcast(_build_automaton(lexicon))

    def match_texts(texts: list[bytes]) -> Iterator[tuple[float, list[str]]]:
        for text in texts:
            variants = readings(text.decode(errors="replace"))
            yield max(
                _compute_match_density(automaton.value, variant) for variant in variants
            )

    return compute_text_metrics(match_texts, "density double, terms array<string>")


def _density_to_score(density: Column, lexicon: Lexicon) -> Column:
    odds = density / lexicon.cutoff * THRESHOLD / (1 - THRESHOLD)
    return odds / (1 + odds)


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build the matcher. Space padding enforces word boundaries, and exceptions have weight 0."""
    entries = [
        *sorted(lexicon.weights.items()),
        *((entry, 0.0) for entry in lexicon.exceptions),
    ]
    if sum(len(entry) for entry, _ in entries) > MAX_LEXICON_CHARACTERS:
        raise ValueError(
            f"a lexicon may hold at most {MAX_LEXICON_CHARACTERS} characters"
        )
    automaton = ahocorasick.Automaton()
    for entry, weight in entries:
        if not (normalized := readings(entry)[0]) or weight < 0:
            raise ValueError(
                f"the entry {entry!r} needs a word and a weight of at least 0"
            )
        pattern = (
            f" {normalized}" if entry.endswith(STEM_WILDCARD) else f" {normalized} "
        )
        # Non-Latin entries may be obfuscated with Latin homoglyphs but must not match Latin words.
        for variant in {pattern, replace_homoglyphs(pattern)}:
            if variant == pattern or not variant.isascii():
                automaton.add_word(variant, (len(pattern), weight, entry))
    automaton.make_automaton()
    return automaton


def _compute_match_density(
    automaton: ahocorasick.Automaton, text: str
) -> tuple[float, list[str]]:
    matches = automaton.iter(f" {text} ") if len(automaton) else ()
    sorted_matches = sorted(
        (end - length, -end, *entry) for end, (length, *entry) in matches
    )
    total_weight, terms, max_end = 0.0, set(), -1
    for _, negated_end, weight, term in sorted_matches:
        if -negated_end > max_end:
            max_end = -negated_end
            if weight:
                total_weight += weight
                terms.add(term)
    return total_weight / (text.count(" ") + 1 + PRIOR_WORDS), sorted(terms)
