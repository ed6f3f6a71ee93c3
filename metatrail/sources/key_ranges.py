"""Key ranges for partitioned reads and per-range validation of a database table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from metatrail.sources.prefilters import literal

# A changed row forces a refetch of its range, so each range is a small fraction of a partition.
RANGES_PER_PARTITION = 32


@dataclass(frozen=True)
class KeyRanges:
    """Ranges between ascending ``bounds``, numbered from 0 and read in up to ``parts`` partitions.

    The outer ranges are unbounded and the first includes nulls, so every key, even a new one, falls
    in exactly one range. Equal bounds produce an empty range. Keys are compared only in the
    database, since its string collation may differ from Spark's.
    """

    bounds: Sequence[str | int] = ()
    parts: int = 1

    @property
    def numbers(self) -> range:
        return range(len(self.bounds) + 1)

    def number_of(self, key: str | None) -> str:
        """Return SQL that finds the range id of the ``key`` column by binary search."""

        def build_case_sql(first: int, last: int) -> str:
            if first == last:
                return str(first)
            middle = (first + last) // 2
            return (
                f"CASE WHEN {key} >= {literal(self.bounds[middle])} "
                f"THEN {build_case_sql(middle + 1, last)} ELSE {build_case_sql(first, middle)} END"
            )

        return build_case_sql(0, len(self.bounds))

    def conditions(self, key: str, range_ids: Sequence[int]) -> list[str]:
        """Return one predicate per partition, splitting the ascending ``range_ids`` evenly."""
        predicates = []
        for chunk in np.array_split(range_ids, min(self.parts, len(range_ids))):
            runs = np.split(chunk, np.flatnonzero(np.diff(chunk) > 1) + 1)
            predicates.append(
                " OR ".join(f"({self._span(key, run[0], run[-1])})" for run in runs)
            )
        return predicates

    def _span(self, key: str, first: int, last: int) -> str:
        """Return a predicate for ranges ``first`` through ``last``.

        Plain comparisons let the database use an index.
        """
        if last == len(self.bounds):
            return f"{key} >= {literal(self.bounds[first - 1])}" if first else "1 = 1"
        upper_bound_sql = f"{key} < {literal(self.bounds[last])}"
        if first:
            return f"{key} >= {literal(self.bounds[first - 1])} AND {upper_bound_sql}"
        return f"{upper_bound_sql} OR {key} IS NULL"
