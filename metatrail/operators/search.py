"""Search the step attributes for a single term."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.functions.text import (
    WORD_CHARACTERS,
    count_occurrences,
    explode_words,
    matches_term,
    escape_regex,
)
from metatrail.operators.joins import skew_join
from metatrail.operators.ordering import number_rows
from metatrail.sources.prefilters import TextMatchPrefilter
from metatrail.sources.schemas import ATTRIBUTES, Table

HIT_KEY = ["id_transformation", "code", "value_str"]


def attribute_scan_spec(term: str, mode: str, *columns: str) -> Table:
    """Build a scan spec that selects ``columns`` and ``value_str`` and prefilters on ``term``."""
    return ATTRIBUTES.narrowed(
        *columns, "value_str", value_str=TextMatchPrefilter(term, mode)
    )


def filter_matching_attributes(
    attributes: DataFrame, term: str, mode: str = "contains"
) -> DataFrame:
    return attributes.filter(matches_term("value_str", term, mode))


def matching_transformation_ids(
    attributes: DataFrame, term: str, mode: str = "contains"
) -> DataFrame:
    return (
        filter_matching_attributes(attributes, term, mode)
        .select("id_transformation")
        .distinct()
    )


def count_hits_per_transformation(
    attributes: DataFrame, term: str, mode: str = "contains"
) -> DataFrame:
    """Count the distinct matching attributes per transformation as ``hits``."""
    return (
        filter_matching_attributes(attributes, term, mode)
        .groupBy("id_transformation")
        .agg(F.count_distinct("id_step_attribute").alias("hits"))
    )


def with_directory_id(df: DataFrame, transformations: DataFrame) -> DataFrame:
    """Add ``id_directory``, which is null if the row's transformation is null or unknown."""
    directory_lookup = transformations.select("id_transformation", "id_directory")
    joined = skew_join(df, directory_lookup, "id_transformation", "left")
    return joined.select(*df.columns, "id_directory")


def search(
    attributes: DataFrame, transformations: DataFrame, term: str, mode: str = "contains"
) -> DataFrame:
    """Return the distinct matching attributes with their directory ids, sorted with nulls last."""
    hits = filter_matching_attributes(attributes, term, mode).select(HIT_KEY).distinct()
    return with_directory_id(hits, transformations).orderBy(_hit_sort_order())


def build_numbered_report(
    attributes: DataFrame, transformations: DataFrame
) -> DataFrame:
    """Return all distinct attributes with their directory ids, numbered in ``search`` order."""
    report = with_directory_id(attributes.select(HIT_KEY).distinct(), transformations)
    return number_rows(report, _hit_sort_order(), "row_no")


def fuzzy_search(
    attributes: DataFrame, transformations: DataFrame, term: str, max_distance: int
) -> DataFrame:
    """Find the words within ``max_distance`` edits of ``term``, per transformation and code."""
    if not term or max_distance < 0:
        raise ValueError("a fuzzy search needs a term and a distance of at least 0")
    term = term.upper()
    length_filter = F.length("word").between(
        len(term) - max_distance, len(term) + max_distance
    )
    matching_words = (
        attributes.filter(_contains_term_segment(term, max_distance + 1))
        .select("id_transformation", "code", explode_words("value_str").alias("word"))
        .withColumn(
            "distance", F.when(length_filter, F.levenshtein("word", F.lit(term)))
        )
        .filter(F.col("distance") <= max_distance)
        .distinct()
    )
    return with_directory_id(matching_words, transformations)


def find_matching_lines(attributes: DataFrame, term: str) -> DataFrame:
    """Return the lines that contain ``term``, with line numbers and occurrence counts."""
    context_columns = ["id_transformation", "code"]
    lines = filter_matching_attributes(attributes, term).select(
        "id_step_attribute",
        *context_columns,
        F.posexplode(F.split("value_str", "\n")).alias("index", "line"),
    )
    return (
        lines.filter(matches_term("line", term))
        .select(
            "id_step_attribute",
            (F.col("index") + 1).alias("line_no"),
            *context_columns,
            F.regexp_replace("line", r"\r\z", "").alias("line_text"),
        )
        .distinct()
        .withColumn("occurrences", count_occurrences("line_text", term))
    )


def rename_table(attributes: DataFrame, old_name: str, new_name: str) -> DataFrame:
    """Return all attributes with whole-word matches of ``old_name`` replaced by ``new_name``.

    Matching is case-insensitive for ASCII letters. Adds the match count as ``replacements``.
    """
    is_candidate = matches_term("value_str", old_name)
    # Capture the preceding character because a lookbehind would see only half of the surrogate
    # pair for a letter outside the Basic Multilingual Plane.
    pattern = rf"(\A|[^{WORD_CHARACTERS}])(?i:{escape_regex(old_name)})(?![{WORD_CHARACTERS}])"
    rewritten = F.regexp_replace(
        "value_str", pattern, "$1" + re.sub("(.)", r"\\\1", new_name)
    )
    match_count = F.regexp_count("value_str", F.lit(pattern))
    return attributes.withColumns(
        {
            "value_str": F.when(is_candidate, rewritten).otherwise(F.col("value_str")),
            "replacements": F.when(is_candidate, match_count).otherwise(0),
        }
    )


def _hit_sort_order() -> list[Column]:
    """Return a total order for hits: ``HIT_KEY`` is unique and determines the directory id."""
    return [F.asc_nulls_last(name) for name in HIT_KEY]


def _contains_term_segment(term: str, num_segments: int) -> Column:
    """Check whether ``value_str`` contains any segment of ``term``.

    This is a safe prefilter: fewer than ``num_segments`` edits leave at least one segment intact.
    """
    offsets = [len(term) * index // num_segments for index in range(num_segments + 1)]
    upper_text = F.upper("value_str")
    return reduce(
        or_,
        (
            upper_text.contains(term[start:end])
            for start, end in zip(offsets, offsets[1:])
        ),
    )
