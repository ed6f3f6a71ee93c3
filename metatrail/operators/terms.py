"""Search the step attributes for a whole table of terms at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import weighted_mode, row_count
from metatrail.operators.joins import skew_join
from metatrail.operators.search import HIT_KEY, with_directory_id
from metatrail.operators.substrings import SubstringFinder

TERM_MODES = ("contains", "equals")

_PATTERN_KEY = ["needle", "match_mode"]


def term_validation_error() -> Column:
    """Return the validation error for a row of the term table, or null if it is valid."""
    has_text = F.coalesce(F.col("term") != "", F.lit(False))
    has_valid_mode = F.coalesce(F.col("match_mode").isin(*TERM_MODES), F.lit(False))
    return F.when(~has_text, "empty_term").when(~has_valid_mode, "unknown_mode")


def invalid_terms(terms: DataFrame) -> DataFrame:
    return terms.withColumn("problem", term_validation_error()).filter(
        F.col("problem").isNotNull()
    )


class TermMatcher:
    """Matches ``value_str`` against the valid rows of a term table.

    Terms that differ only in case share one pattern, a ``needle`` with a ``match_mode``. Results
    are computed per pattern and only joined back to the term ids at the end.
    """

    def __init__(self, terms: DataFrame) -> None:
        self._terms = terms.filter(term_validation_error().isNull()).select(
            "term_id", F.upper("term").alias("needle"), "match_mode"
        )
        self._finder = SubstringFinder(self._terms)

    def match_patterns(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and matching pattern."""
        patterns = self._terms.select(_PATTERN_KEY).distinct()
        if self._finder.is_broadcast:
            patterns = F.broadcast(patterns)
        return (
            skew_join(self._finder.find(df, "value_str"), patterns, "needle")
            .filter((F.col("match_mode") == "contains") | F.col("is_whole"))
            .drop("is_whole")
        )

    def per_term(self, per_pattern: DataFrame) -> DataFrame:
        """Expand per-pattern rows to every term that shares the pattern."""
        value_columns = [
            name for name in per_pattern.columns if name not in _PATTERN_KEY
        ]
        return skew_join(per_pattern, self._terms, _PATTERN_KEY).select(
            "term_id", *value_columns
        )

    def hits_per_term(self, matches: DataFrame, *group_by: str) -> DataFrame:
        """Count the rows returned by ``match_patterns`` per term and ``group_by`` columns."""
        return self.per_term(
            matches.groupBy(*_PATTERN_KEY, *group_by).agg(row_count().alias("hits"))
        )


def find_term_hits(
    attributes: DataFrame, transformations: DataFrame, terms: DataFrame
) -> DataFrame:
    """Return the distinct attributes that match each valid term, with their directory ids."""
    matcher = TermMatcher(terms)
    hits = matcher.match_patterns(attributes.select(HIT_KEY)).distinct()
    return matcher.per_term(with_directory_id(hits, transformations))


def summarize_terms(
    attributes: DataFrame, transformations: DataFrame, terms: DataFrame
) -> DataFrame:
    """Count the hits, transformations and directories for every term.

    ``top_directory`` is the directory with the most matching transformations.
    """
    matcher = TermMatcher(terms)
    per_transformation = (
        matcher.match_patterns(attributes.select(HIT_KEY))
        .distinct()
        .groupBy(*_PATTERN_KEY, "id_transformation")
        .agg(row_count().alias("hits"))
    )
    per_pattern = (
        with_directory_id(per_transformation, transformations)
        .groupBy(*_PATTERN_KEY, "id_directory")
        .agg(F.sum("hits").alias("hits"), F.count("id_transformation").alias("filed"))
        .groupBy(_PATTERN_KEY)
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("filed").alias("transformations"),
            F.count("id_directory").alias("directories"),
            weighted_mode("id_directory", "filed").alias("top_directory"),
        )
    )
    return (
        terms.select("term_id", term_validation_error().isNull().alias("valid"))
        .join(matcher.per_term(per_pattern), "term_id", "left")
        .fillna(0, ["hits", "transformations", "directories"])
    )


def count_table_usage(attributes: DataFrame, tables: DataFrame) -> DataFrame:
    """Count the transformations with a value that contains or equals each ``table_name``."""
    names = (
        tables.select("table_name")
        .distinct()
        .withColumn("needle", F.upper("table_name"))
    )
    attribute_values = attributes.select("id_transformation", "value_str").dropna()
    usage = (
        SubstringFinder(tables.select(F.col("table_name").alias("needle")))
        .find(attribute_values, "value_str")
        .groupBy("needle", "id_transformation")
        .agg(F.bool_or("is_whole").alias("is_whole"))
        .groupBy("needle")
        .agg(
            row_count().alias("containing_count"),
            F.count_if("is_whole").alias("equal_count"),
        )
    )
    return names.join(usage, "needle", "left").drop("needle").fillna(0)
