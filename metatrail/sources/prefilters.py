"""Predicates pushed down to the database to skip most of the rows that a job would discard.

A prefilter may allow false positives but never false negatives; Spark applies the exact filter
afterwards. Predicates use standard SQL and do not depend on the database's locale.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from metatrail.functions.text import casefold_literal

# Limits on the fragments searched per term, and on each fragment's length and case variants.
MAX_FRAGMENTS = 6
MAX_FRAGMENT_LENGTH = 16
MAX_FRAGMENT_VARIANTS = 32

# Databases reject longer IN lists, so above this limit the filter is applied only in Spark.
MAX_IN_LIST_VALUES = 1000


class Prefilter(Protocol):
    def sql(self, spark: SparkSession, column: str) -> list[str]:
        """Return SQL predicates on ``column`` that all hold for every row the job needs."""


@dataclass(frozen=True)
class InListPrefilter:
    """Select rows whose column value is in ``values``."""

    values: Collection[str | int]

    def sql(self, spark: SparkSession, column: str) -> list[str]:
        if len(self.values) > MAX_IN_LIST_VALUES:
            return []
        in_list = ", ".join(map(literal, sorted(set(self.values))))
        return [f"{column} IN ({in_list})" if in_list else "1 = 0"]


@dataclass(frozen=True)
class TextMatchPrefilter:
    """Select rows whose column may match ``term`` according to ``functions.text.matches_term``.

    The database's UPPER could miss matches: it may leave ß or all Cyrillic unchanged, or map i to
    İ. Instead, short fragments of the term are expanded to every variant Spark case-folds to them.
    """

    term: str
    mode: str = "contains"

    def sql(self, spark: SparkSession, column: str) -> list[str]:
        folded_term, foldings = _get_case_foldings(spark, self.term)
        segments = (
            re.split("[%_]", folded_term) if self.mode == "wildcard" else [folded_term]
        )
        fragments = dict.fromkeys(
            part
            for segment in segments
            for part in _split_into_fragments(segment, foldings)
        )
        predicates = [
            " OR ".join(
                _contains_sql(column, variant)
                for variant in sorted(case_variants(fragment, foldings))
            )
            for fragment in sorted(fragments, key=len, reverse=True)[:MAX_FRAGMENTS]
        ]
        if self.mode == "equals":
            # Case folding never shortens a string, and LENGTH counts at most 4 units per character.
            predicates.insert(0, f"LENGTH({column}) <= {4 * len(folded_term)}")
        return predicates


def literal(value: object) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )


def case_variants(fragment: str, foldings: Mapping[str, str]) -> set[str]:
    """Return the case variants of ``fragment``.

    Any string whose case-folded form contains ``fragment`` contains at least one variant. A
    character may fold to several characters, so the fragment may start or end inside an expansion.
    """

    def expand_variants(remaining: str, allow_partial_start: bool) -> set[str]:
        if not remaining:
            return {""}
        return {
            character + suffix
            for character, folded in foldings.items()
            for part in (
                folded[offset:]
                for offset in range(len(folded) if allow_partial_start else 1)
            )
            if remaining.startswith(part) or part.startswith(remaining)
            for suffix in expand_variants(
                remaining[len(part) :], allow_partial_start=False
            )
        }

    return expand_variants(fragment, allow_partial_start=True)


def _split_into_fragments(segment: str, foldings: Mapping[str, str]) -> Iterator[str]:
    while segment:
        fragment = segment[0]
        for character in segment[1:MAX_FRAGMENT_LENGTH]:
            if (
                len(case_variants(fragment + character, foldings))
                > MAX_FRAGMENT_VARIANTS
            ):
                break
            fragment += character
        yield fragment
        segment = segment.removeprefix(fragment)


def _contains_sql(column: str, text: str) -> str:
    pattern = re.sub("[!%_]", r"!\g<0>", text)
    return f"{column} LIKE {literal(f'%{pattern}%')} ESCAPE '!'"


def _get_case_foldings(spark: SparkSession, term: str) -> tuple[str, dict[str, str]]:
    """Return the case-folded term and the folding of each character that could match part of it.

    Both are computed in Spark, whose Unicode version may be newer than Python's.
    """
    folded_char = F.upper("character")
    folded_term = casefold_literal(term)
    rows = (
        spark.range(0x110000)
        .filter(~F.col("id").between(0xD800, 0xDFFF))
        .select(
            F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32").alias("character")
        )
        .filter(
            F.call_function("translate", folded_char, folded_term, F.lit(""))
            != folded_char
        )
        .select("character", folded_char)
        .collect()
    )
    return spark.range(1).select(folded_term).first()[0], dict(rows)
