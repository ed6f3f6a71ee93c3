"""Suggest corrections for misspelled table names."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.operators.ddl import filter_by_schema
from metatrail.operators.joins import (
    disable_broadcast,
    skew_join,
    repartition_for_expansion,
)

# Names are split into this many more segments than the maximum edit distance. With only one
# intact segment, all names with a common prefix or suffix would share a join key.
_INTACT_SEGMENTS = 3

_ALIGNMENTS_SCHEMA = "array<struct<growth int, intact array<int>, shifts array<int>>>"


def suggest_table_names(
    tables: DataFrame, catalog: DataFrame, schema: str, max_distance: int
) -> DataFrame:
    """Suggest the closest name within ``max_distance`` for each table missing from ``schema``.

    An edit affects at most one segment of a known name, so the other segments appear in the
    misspelled name at slightly shifted offsets. Names are joined on these intact segments and then
    compared by Levenshtein distance. The number of join keys per name is independent of its length.
    """
    if max_distance < 0:
        raise ValueError("the distance must be at least 0")
    known = filter_by_schema(catalog, schema).select("table_name").distinct()
    missing = (
        tables.select("table_name").distinct().join(known, "table_name", "left_anti")
    )
    candidates = known.withColumnRenamed("table_name", "suggestion")
    query_signatures = disable_broadcast(
        _build_signatures(missing, "table_name", max_distance, max_distance)
    )
    pairs = skew_join(
        _build_signatures(candidates, "suggestion", max_distance, 0),
        query_signatures,
        "signature",
    )
    distance = F.levenshtein(F.upper("table_name"), F.upper("suggestion"), max_distance)
    scored_match = F.when(F.col("distance") >= 0, F.struct("distance", "suggestion"))
    best_matches = (
        pairs.select("table_name", "suggestion")
        .distinct()
        .withColumn("distance", distance)
        .groupBy("table_name")
        .agg(F.min(scored_match).alias("best"))
    )
    return missing.join(best_matches, "table_name", "left").select(
        "table_name", "best.suggestion", "best.distance"
    )


def _build_signatures(
    names: DataFrame, name_column: str, max_edits: int, max_shift: int
) -> DataFrame:
    """Hash the known name's length and intact segments into one join signature per alignment."""
    length = F.length("text") - F.col("growth")
    num_segments = max_edits + _INTACT_SEGMENTS

    def extract_segment(index: Column, shift: Column) -> Column:
        start, end = (F.floor(length * n / num_segments) for n in (index, index + 1))
        return F.substr("text", start + shift + 1, end - start)

    alignments = F.from_json(
        F.lit(json.dumps(list(_generate_alignments(max_edits, max_shift)))),
        _ALIGNMENTS_SCHEMA,
    )
    signature = F.xxhash64(
        length, "intact", F.zip_with("intact", "shifts", extract_segment)
    )
    return (
        repartition_for_expansion(
            names.withColumn("text", F.upper(name_column)), "text"
        )
        .select(name_column, "text", F.inline(F.array_distinct(alignments)))
        .select(name_column, signature.alias("signature"))
    )


def _generate_alignments(max_edits: int, max_shift: int) -> Iterator[dict]:
    """Yield an alignment for each choice of ``max_edits`` edited segments and their length changes.

    The absolute length changes sum to at most ``max_shift``.
    """
    segments = range(max_edits + _INTACT_SEGMENTS)
    length_changes = product(range(-max_shift, max_shift + 1), repeat=max_edits)
    length_changes = [
        deltas for deltas in length_changes if sum(map(abs, deltas)) <= max_shift
    ]
    for edited, deltas in product(combinations(segments, max_edits), length_changes):
        intact = [index for index in segments if index not in edited]
        shifts = [
            sum(delta for i, delta in zip(edited, deltas) if i < index)
            for index in intact
        ]
        yield {"growth": sum(deltas), "intact": intact, "shifts": shifts}
