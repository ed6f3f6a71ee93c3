"""Aggregate expressions. All except ``ordered_string_agg`` use a fixed-size aggregation buffer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_count() -> Column:
    return F.count(F.lit(1))


def weighted_mode(value: str, weight: str) -> Column:
    """Return the non-null ``value`` with the highest ``weight``, breaking ties by lowest value."""
    return F.min_by(value, F.when(F.isnotnull(value), F.struct(-F.col(weight), value)))


def set_fingerprint(*columns: str) -> Column:
    """Compute an order-independent 128-bit hash of a group's rows. The rows must be distinct.

    Spark's hash functions skip nulls, so each value is prefixed with an is-null flag.
    """
    fields = [part for name in columns for part in (F.isnull(name), F.col(name))]
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(half), *fields)).alias(half)
        for half in ("high", "low")
    ]
    return F.struct(*hashes)


def ordered_string_agg(text: Column, *order_by: str) -> Column:
    """Concatenate a group's non-null ``text`` values with commas, sorted by ``order_by``.

    Returns null if there are no values. The aggregation buffer grows with the output string.
    """
    entries = F.sort_array(F.collect_list(F.struct(*order_by, text.alias("text"))))
    return F.nullif(F.array_join(entries["text"], ", "), F.lit(""))
