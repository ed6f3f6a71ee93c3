"""Build the suffix array of a block of bytes using two-stage sorting (Itoh and Tanaka 1999).

Suffixes are compared on their first ``depth`` bytes, with the block treated as zero-padded.
"""

from __future__ import annotations

import numpy as np


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order.

    Only S-type suffixes (those smaller than the next suffix) are sorted by comparison. They fill
    the end of their first byte's bucket, and the order of the L-type suffixes is induced from them.
    """
    is_s_type = s_type_mask(data)
    return _induced_sort(
        data, is_s_type, _sort_directly(data, np.flatnonzero(is_s_type), depth)
    )


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with the previous entry, capped at ``depth``."""
    words = _sliding_view(data, "<u8", depth).copy()
    lcp = np.zeros(len(suffix_array), np.int32)
    ranks = np.arange(1, len(suffix_array))
    current = suffix_array[1:]
    previous = suffix_array[:-1]
    for offset in range(0, depth, 8):
        difference = words[offset:][current] ^ words[offset:][previous]
        trailing_zeros = np.bitwise_count(~difference & (difference - np.uint64(1)))
        lcp[ranks] = np.int32(offset) + (trailing_zeros >> 3)
        matching = np.flatnonzero(difference == 0)
        ranks = ranks[matching]
        current = current[matching]
        previous = previous[matching]
    return np.minimum(lcp, depth)


def s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, i.e. those smaller than the next suffix.

    All suffixes in a run of equal bytes have the same type, determined by the byte after the run.
    """
    run_starts = np.flatnonzero(np.diff(data.astype(np.int16), prepend=-1))
    is_s_type_run = np.diff(data[run_starts].astype(np.int16), append=-1) > 0
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(data)))


def _sort_directly(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their 8-byte prefix as an integer, comparing full strings only on ties."""
    prefixes = _sliding_view(data, ">u8", depth)[suffixes].astype(np.uint64)
    prefix_order = np.argsort(prefixes)
    suffixes = suffixes[prefix_order]
    tie_indices = np.flatnonzero(np.diff(prefixes[prefix_order]) == 0)
    is_tied = np.zeros(len(suffixes), bool)
    is_tied[tie_indices] = is_tied[tie_indices + 1] = True
    tied = suffixes[is_tied]
    strings = _sliding_view(data, f"S{depth}", depth)[tied]
    suffixes[is_tied] = tied[np.argsort(strings, kind="stable")]
    return suffixes


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, s_suffixes: np.ndarray
) -> np.ndarray:
    """Scan buckets in ascending order, inserting each suffix's L-type predecessor in its bucket."""
    bucket_sizes = np.bincount(data, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_heads = bucket_ends - bucket_sizes
    suffix_array = np.empty(len(data), np.int64)
    cumulative_l_counts = np.cumsum(np.bincount(data[~is_s_type], minlength=256))
    suffix_array[np.arange(len(s_suffixes)) + cumulative_l_counts[data[s_suffixes]]] = (
        s_suffixes
    )
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def insert_predecessors(suffixes: np.ndarray) -> None:
        l_suffixes = suffixes[follows_l_type[suffixes]] - 1
        buckets = data[l_suffixes]
        counts = np.bincount(buckets, minlength=256)
        bucket_heads[:] += counts
        positions = np.arange(len(l_suffixes)) + np.repeat(
            bucket_heads - np.cumsum(counts), counts
        )
        suffix_array[positions] = l_suffixes[np.argsort(buckets, kind="stable")]

    insert_predecessors(np.array([len(data)]))
    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[byte] - bucket_sizes[byte]
        # A run of this byte keeps appending to the bucket being scanned.
        while cursor < (head := bucket_heads[byte]):
            insert_predecessors(suffix_array[cursor:head])
            cursor = head
        insert_predecessors(suffix_array[cursor : bucket_ends[byte]])
    return suffix_array


def _sliding_view(data: np.ndarray, dtype: str, depth: int) -> np.ndarray:
    """Return a strided view whose item ``i`` is the ``dtype`` value starting at byte ``i``."""
    padded = np.concatenate(
        [data, np.zeros(depth + np.dtype(dtype).itemsize, np.uint8)]
    )
    return np.ndarray(len(data) + depth, dtype, padded, strides=1)
