"""Remove repeated passages from a corpus using suffix arrays (exact substring deduplication).

A suffix array over the whole corpus is too large for one task, so suffixes are hash-partitioned
into blocks by anchor (see ``segments``). This sends all occurrences of a window to the same block.
Within a block, adjacent suffixes whose common prefix spans the window width are duplicate windows,
and only the first occurrence is retained. Equality is always checked on the bytes, not on hashes.

Two optimizations keep the blocks small: a segment whose anchor occurs only once cannot contain a
duplicate, and among identical segments only the earliest can contain a first occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import row_count
from metatrail.llm.batches import iter_slices
from metatrail.llm.corpus import document_key, build_document_key, let, text_bytes
from metatrail.llm.segments import split_into_segments
from metatrail.llm.suffix_array import build_lcp_array, build_suffix_array
from metatrail.operators.joins import skew_join
from metatrail.sources.scratch import ScratchTable, materialize

MIN_LENGTH = 100

# Target input size of one suffix array, and the maximum number of segments per anchor.
# Neither setting affects the result.
BLOCK_BYTES = 1 << 17
MAX_ANCHOR_SEGMENTS = 2000

# Minimizer widths as fractions of the window width. Hot anchors are re-split at the next width.
_ANCHOR_WIDTH_RATIOS = (0.32, 0.64, 0.88, 1.0)
_MAX_TEXT_OFFSET = 2**31 - 1


def remove_repeated_passages(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    block_bytes: int = BLOCK_BYTES,
    max_anchor_segments: int = MAX_ANCHOR_SEGMENTS,
) -> DataFrame:
    """Remove from each text every substring of ``min_length`` bytes that also occurs earlier.

    An occurrence is earlier if it is in a document with a smaller id, or starts at a lower offset
    in the same document. Substrings may overlap, are matched against the original input and never
    span documents. Returns ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as UTF-8 byte
    offsets, and the ``kept`` bytes. A removal may split a multi-byte character.

    Nothing is removed from null, empty or short texts. Duplicate rows are treated as one document,
    and each gets that document's result. Long texts are not truncated, other columns are ignored,
    and empty input yields empty output.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    texts = docs.select(
        document_key().alias("key"),
        text_bytes().alias("bytes"),
        F.lit(0).alias("start"),
    )
    unique_spans = materialize(
        _merge_spans_by_document(_find_unique_segments(texts, min_length))
    )
    candidates = materialize(
        _extract_covered_bytes(_with_covered_spans(texts, unique_spans, min_length))
    )
    segments, total_bytes = _deduplicate_segments(
        candidates, min_length, max_anchor_segments
    )

    def process_block(block: pa.Table) -> pa.Table:
        return _find_first_occurrences(block, min_length)

    block_id = F.pmod(
        F.xxhash64("anchor"), F.lit(max(math.ceil(total_bytes / block_bytes), 1))
    )
    first_occurrences = (
        segments.select(block_id.alias("block"), "key", "start", "bytes")
        .groupBy("block")
        .applyInArrow(process_block, segments.select("key", "start", "end").schema)
        .unionByName(unique_spans.select("key", F.inline("spans")))
    )
    return _remove_covered_bytes(
        _with_covered_spans(
            texts, materialize(_merge_spans_by_document(first_occurrences)), min_length
        )
    )


def _find_unique_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return the segments whose anchor occurs once in the corpus, without shuffling any text."""
    segments = split_into_segments(
        texts, width, _anchor_widths(width)[0], with_bytes=False
    )
    # Numeric columns allow hash aggregation. In a single-row group, min() returns that row's value.
    location_cols = ("doc_id", "text_hash", "start", "end")
    return (
        segments.select("anchor", "key.*", "start", "end")
        .groupBy("anchor")
        .agg(
            row_count().alias("uses"),
            *(F.min(name).alias(name) for name in location_cols),
        )
        .filter("uses = 1")
        .select(
            build_document_key(F.col("doc_id"), F.col("text_hash")).alias("key"),
            "start",
            "end",
        )
    )


def _deduplicate_segments(
    texts: DataFrame, width: int, max_per_anchor: int
) -> tuple[DataFrame, int]:
    """Return the first occurrence of each distinct segment and an upper bound on their total bytes.

    A common phrase that appears in many different contexts makes its anchor a hot key. Those
    segments are re-split with wider minimizers. At the full width a segment is a single window,
    so its context no longer produces distinct segments.
    """
    completed_dfs, total_bytes = [], 0
    for anchor_width in _anchor_widths(width):
        deduplicated = (
            split_into_segments(texts, width, anchor_width, with_bytes=True)
            .groupBy("anchor", "bytes")
            .agg(F.min(F.struct("key", "start", "end")).alias("place"))
            .select("anchor", "bytes", "place.*")
        )
        scratch_table = ScratchTable(deduplicated, F.sum(F.length("bytes")))
        segments = scratch_table.read()
        total_bytes = total_bytes + (scratch_table.metric or 0)
        hot_anchors = (
            segments.groupBy("anchor").count().filter(F.col("count") > max_per_anchor)
        )
        hot_anchors = materialize(hot_anchors.select("anchor"))
        if anchor_width == width or hot_anchors.isEmpty():
            break
        completed_dfs.append(skew_join(segments, hot_anchors, "anchor", "left_anti"))
        texts = skew_join(segments, hot_anchors, "anchor", "left_semi")
    return reduce(DataFrame.unionByName, completed_dfs, segments), total_bytes


def _find_first_occurrences(block: pa.Table, width: int) -> pa.Table:
    """Return the spans of windows that have no earlier duplicate among the block's segments."""
    block = block.sort_by([("key", "ascending"), ("start", "ascending")])
    segment_bytes = block["bytes"].to_pylist()
    bounds = np.cumsum([0, *map(len, segment_bytes)])
    data = np.frombuffer(b"".join(segment_bytes), np.uint8)

    suffix_array = build_suffix_array(data, width)
    group_ids = np.cumsum(build_lcp_array(data, suffix_array, width) < width)
    is_window = (
        np.arange(len(data)) + width <= np.repeat(bounds[1:], np.diff(bounds))
    )[suffix_array]
    group_starts = np.flatnonzero(np.diff(group_ids[is_window], prepend=0))
    # Segments are sorted in corpus order, so a window's first occurrence has the lowest offset.
    is_first = np.zeros(len(data), bool)
    is_first[np.minimum.reduceat(suffix_array[is_window], group_starts)] = True

    spans = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    rows = np.searchsorted(bounds, spans[0], side="right") - 1
    starts, ends = (spans - bounds[rows] + block["start"].to_numpy()[rows]).astype(
        np.int32
    )
    return pa.table({"key": block["key"].take(rows), "start": starts, "end": ends})


def _anchor_widths(width: int) -> list[int]:
    return sorted({max(round(width * ratio), 1) for ratio in _ANCHOR_WIDTH_RATIOS})


def _with_covered_spans(
    texts: DataFrame, excluded_spans: DataFrame, width: int
) -> DataFrame:
    """Add a ``covered`` column with the byte spans of the windows outside ``excluded_spans``."""
    windows = _complement_spans(
        F.coalesce("spans", F.array()), F.length("bytes") - width + 1
    )
    covered = F.transform(
        windows, lambda span: _span(span["start"], span["end"] + width - 1)
    )
    return skew_join(texts, excluded_spans, "key", "left").withColumn(
        "covered", covered
    )


def _extract_covered_bytes(texts: DataFrame) -> DataFrame:
    """Return one row per covered span, with its ``start`` offset and ``bytes``."""

    @F.arrow_udf("array<binary>")
    def slice_spans(data: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            _iter_span_bytes(data, spans), pa.list_(data.type), size=len(data)
        )

    starts = F.col("covered.start").alias("start")
    span_bytes = slice_spans("bytes", "covered").alias("bytes")
    return texts.filter(F.size("covered") > 0).select(
        "key", F.inline(F.arrays_zip(starts, span_bytes))
    )


def _remove_covered_bytes(texts: DataFrame) -> DataFrame:
    """Remove the covered bytes from each text."""

    @F.arrow_udf("binary")
    def concat_spans(data: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _iter_span_bytes(data, spans)), data.type, size=len(data)
        )

    n_bytes = F.length("bytes")
    return texts.withColumn(
        "spans", _complement_spans(F.col("covered"), n_bytes)
    ).select(
        "key.doc_id",
        n_bytes.cast("bigint").alias("n_bytes"),
        _complement_spans(F.col("spans"), n_bytes).alias("removed"),
        concat_spans("bytes", "spans").alias("kept"),
    )


def _iter_span_bytes(data: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for row_slice in iter_slices(data):
        for text, text_spans in zip(
            data[row_slice].to_pylist(), spans[row_slice].to_pylist()
        ):
            yield [text[span["start"] : span["end"]] for span in text_spans]


def _merge_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's ``spans`` into a sorted array, merging adjacent spans."""
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    end = F.lit(_MAX_TEXT_OFFSET)
    return spans.groupBy("key").agg(
        _complement_spans(_complement_spans(sorted_spans, end), end).alias("spans")
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _complement_spans(spans: Column, size: Column) -> Column:
    """Return the gaps between ``spans`` in ``[0, size)``. Starts and ends must be ascending."""

    def find_gaps(spans: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], size)
        return F.filter(
            F.zip_with(starts, ends, _span), lambda gap: gap["start"] < gap["end"]
        )

    return let(spans, find_gaps)
