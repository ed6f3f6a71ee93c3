"""Split texts into segments so that identical windows always fall in segments with the same anchor.

A window is a fixed-width substring starting at any byte offset. Its *anchor* is the hash of its
minimizer: its substring of a given length with the lowest hash (Roberts et al. 2004). A segment
is a run of consecutive windows that share a minimizer. Identical windows have the same anchor but
never fall in the same segment, because their minimizers are at different offsets.

When segment bytes are requested, duplicate segments within a chunk of text are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metatrail.llm.batches import SLICE_BYTES

# Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio, odd and with well-mixed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)
_LOW_BITS_MASK = np.uint64(0xFFFFFFFF)

# (row index, byte offset within the row, bytes from that offset holding at least one window)
_TextChunk = tuple[int, int, pa.Buffer]


def split_into_segments(
    texts: DataFrame, width: int, anchor_width: int, with_bytes: bool
) -> DataFrame:
    """Group the windows of each text into segments and return one row per segment.

    ``texts`` must have the columns ``key``, ``bytes`` and ``start`` (the offset of those bytes in
    the document). Each segment has the ``key``, its ``anchor``, the ``start`` and ``end`` offsets
    of its windows in the document and, if ``with_bytes`` is set, its ``bytes``. Segment boundaries
    depend only on the row itself, so the output is deterministic across task retries.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunks in _iter_text_chunks(batch, width):
                rows, offsets, buffers = zip(*chunks)
                data = b"".join(buffers)
                bounds = np.cumsum([0, *map(len, buffers)])
                anchors, starts, ends = find_segments(data, bounds, width, anchor_width)
                chunk_idx = np.searchsorted(bounds, starts, side="right") - 1
                row_idx = np.array(rows)[chunk_idx]
                shift = (
                    batch["start"].to_numpy()[row_idx]
                    + np.array(offsets)[chunk_idx]
                    - bounds[chunk_idx]
                )
                columns = {
                    "key": batch["key"].take(row_idx),
                    "anchor": anchors,
                    "start": (starts + shift).astype(np.int32),
                    "end": (ends + shift).astype(np.int32),
                }
                segments = pa.record_batch(columns)
                if with_bytes:
                    slices = map(slice, starts.tolist(), (ends + width - 1).tolist())
                    contents = pa.array(
                        [data[span] for span in slices], batch["bytes"].type
                    )
                    segments = segments.append_column("bytes", contents)
                    # Deduplicate per chunk: periodic text repeats the same segment every few bytes.
                    dedup_keys = (
                        contents.dictionary_encode().indices.to_numpy()
                        + chunk_idx * len(chunk_idx)
                    )
                    segments = segments.take(
                        np.unique(dedup_keys, return_index=True)[1]
                    )
                yield segments

    schema = f"key {texts.schema['key'].dataType.simpleString()}, anchor bigint, start int, end int"
    return texts.select("key", "bytes", "start").mapInArrow(
        segment_batches, f"{schema}, bytes binary" if with_bytes else schema
    )


def find_segments(
    data: bytes, bounds: np.ndarray, width: int, anchor_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment anchors, starts and ends for the texts delimited by ``bounds``.

    Every text must contain at least one window.
    """
    values = np.frombuffer(data, np.uint8).astype(np.uint64)
    hashes = _rolling_reduce(values, anchor_width, _hash_pair)
    # Pack the offset into the low 32 bits so that ties resolve to the leftmost minimizer.
    sort_keys = hashes * _HASH_MULTIPLIER & ~_LOW_BITS_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _rolling_reduce(sort_keys, width - anchor_width + 1, np.minimum)

    window_ends = bounds[1:] - width + 1
    is_split = np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
    is_split[bounds[:-1]] = is_split[window_ends] = True
    splits = np.flatnonzero(is_split)
    in_bounds = (
        splits[:-1]
        < window_ends[np.searchsorted(bounds, splits[:-1], side="right") - 1]
    )
    starts = splits[:-1][in_bounds]
    ends = splits[1:][in_bounds]
    return hashes[minimizers[starts] & _LOW_BITS_MASK].view(np.int64), starts, ends


def _iter_text_chunks(batch: pa.RecordBatch, width: int) -> Iterator[list[_TextChunk]]:
    """Yield the batch's texts as size-bounded lists of chunks. Chunks of a long text overlap."""
    chunks, total_bytes = [], 0
    for row, text in enumerate(batch["bytes"]):
        data = text.as_buffer()
        for start in range(0, len(data) - width + 1, SLICE_BYTES):
            chunk = data[start : start + SLICE_BYTES + width - 1]
            chunks.append((row, start, chunk))
            if (total_bytes := total_bytes + len(chunk)) >= SLICE_BYTES // 4:
                yield chunks
                chunks, total_bytes = [], 0
    if chunks:
        yield chunks


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> _HALF_WORD_BITS
    mixed += right
    return mixed
