"""Read input tables from a relational database over a named connection.

A connection is a group of Spark settings under ``spark.metatrail.connection.<name>``, which keeps
URLs and credentials out of the code::

    url            JDBC URL (required)
    table.<table>  database relation to read an input table from
    partitions     maximum number of parallel reads per table
    part_rows      minimum number of rows per partition
    attempts       maximum validation attempts per table before the job fails; 0 disables validation
    text_digest    SQL that hashes the text in {} to an integer, overriding the built-in hash
    <option>       any JDBC option, such as user and password

Each partition is read by a separate statement and may see a different state of the database. Rows
are therefore materialized in the shared folder, and the row count and checksum of each small key
range are compared with those the database returns for all tables in one statement. Only mismatched
ranges are refetched, so retries are short and less exposed to concurrent writes. The checksum
covers keys, numbers, nulls and, on PostgreSQL, a hash of each string. Standard SQL has no hash
function, so other databases use the string length unless ``text_digest`` is set.

A job may request its tables sequentially. Each validation also covers previously fetched tables,
so all are consistent as of the last validation. If a previously fetched table has changed, the job
must restart, since it may already have used that table.

Spark's JDBC source opens one connection per task and closes it when the task ends, even on
failure. The job fails if the database is unreachable.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metatrail.sources.database_query import (
    Query,
    build_checksum_query,
    compute_fetched_checksums,
)
from metatrail.sources.key_ranges import RANGES_PER_PARTITION, KeyRanges
from metatrail.sources.schemas import Table
from metatrail.sources.scratch import materialize

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.metatrail.connection"
DEFAULT_OPTIONS = {"fetchsize": "10000"}

# Built-in database hash functions, keyed by JDBC URL prefix.
TEXT_HASHES = {"jdbc:postgresql": "hashtext(CAST({} AS TEXT))"}

_MIN_SETTING_VALUES = {"partitions": 1, "part_rows": 1, "attempts": 0}


class InconsistentReadError(RuntimeError):
    """Raised when concurrent database changes prevent a consistent read."""


class StaleReadError(InconsistentReadError):
    """Raised when a previously fetched table has changed and the job must restart."""


class RangeChecksum(NamedTuple):
    key_range: int
    rows: int
    checksum: Decimal


class FetchResult(NamedTuple):
    """A query's rows and, if validation is enabled, the checksum of each non-empty key range."""

    table: Table
    query: Query
    rows: DataFrame
    sums: frozenset[RangeChecksum] = frozenset()

    def mended(self, range_ids: Sequence[int], refetched: FetchResult) -> FetchResult:
        """Return a copy with the rows and checksums in ``range_ids`` replaced by ``refetched``."""
        merged_df = self.rows.filter(~F.col("key_range").isin(*range_ids)).union(
            refetched.rows
        )
        valid_checksums = {
            entry for entry in self.sums if entry.key_range not in range_ids
        }
        return self._replace(rows=merged_df, sums=refetched.sums | valid_checksums)


@dataclass(frozen=True)
class Connection:
    """Database connection settings. Fields that may hold secrets are excluded from ``repr``."""

    url: str = field(repr=False)
    options: dict[str, str] = field(repr=False)
    relations: dict[str, str]
    partitions: int = 8
    part_rows: int = 10_000
    attempts: int = 3
    text_digest: str = "LENGTH({})"

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> Connection:
        prefix = f"{SETTINGS_PREFIX}.{name}."
        settings = _settings_with_prefix(prefix, spark.conf.getAll)
        if "url" not in settings:
            raise ValueError(f"connection {name!r} is not configured: set {prefix}url")
        kwargs = {
            key: settings.pop(key) for key in ("url", "text_digest") if key in settings
        }
        if builtin_hash := TEXT_HASHES.get(":".join(kwargs["url"].split(":")[:2])):
            kwargs.setdefault("text_digest", builtin_hash)
        for key, min_value in _MIN_SETTING_VALUES.items():
            kwargs[key] = int(settings.pop(key, getattr(cls, key)))
            if kwargs[key] < min_value:
                raise ValueError(f"{prefix}{key} must be at least {min_value}")
        options = {
            key: value
            for key, value in settings.items()
            if not key.startswith("table.")
        }
        return cls(
            options=DEFAULT_OPTIONS | options,
            relations=_settings_with_prefix("table.", settings),
            **kwargs,
        )

    def relation(self, table: Table) -> str:
        return self.relations.get(table.name, table.relation)

    def read(
        self,
        spark: SparkSession,
        tables: Sequence[Table],
        prior_results: Sequence[FetchResult] = (),
    ) -> list[FetchResult]:
        """Read ``tables`` in even partitions, as a snapshot consistent with ``prior_results``."""
        queries = [self._query(spark, table) for table in tables]
        if not self.attempts:
            dfs = (self._parts(spark, query, query.ranges.numbers) for query in queries)
            return list(map(FetchResult, tables, queries, dfs))
        results = [
            self._copy(spark, table, query, query.ranges.numbers)
            for table, query in zip(tables, queries)
        ]
        attempt = 1
        while stale_ranges := self._stale_ranges(
            spark, all_results := [*results, *prior_results]
        ):
            changed_tables = ", ".join(
                self.relation(all_results[i].table) for i in stale_ranges
            )
            if max(stale_ranges) >= len(tables):
                raise StaleReadError(
                    f"{changed_tables} changed between the reads of one job"
                )
            if attempt == self.attempts:
                raise InconsistentReadError(
                    f"{changed_tables} still changed in the last of {attempt} attempts"
                )
            log.warning("changed while being read: %s", changed_tables)
            for i, range_ids in stale_ranges.items():
                refetched = self._copy(spark, tables[i], queries[i], range_ids)
                results[i] = results[i].mended(range_ids, refetched)
            attempt += 1
        return results

    def _stale_ranges(
        self, spark: SparkSession, results: Sequence[FetchResult]
    ) -> dict[int, list[int]]:
        """Map the index of each stale result to its key ranges that differ from the database."""
        mismatches = [set(result.sums) for result in results]
        for i, *values in self._select(
            spark, build_checksum_query([result.query for result in results])
        ).collect():
            mismatches[i] ^= {RangeChecksum(*values)}
        return {
            i: sorted({entry.key_range for entry in checksums})
            for i, checksums in enumerate(mismatches)
            if checksums
        }

    def _query(self, spark: SparkSession, table: Table) -> Query:
        relation = self.relation(table)
        schema = spark.read.jdbc(self.url, relation, properties=self.options).schema
        query = Query.of(spark, table, relation, schema, self.text_digest)
        return replace(query, ranges=self._ranges(spark, query))

    def _ranges(self, spark: SparkSession, query: Query) -> KeyRanges:
        """Compute the key ranges for a partitioned read.

        Rows with the same key share a range, so a table's columns always come from one snapshot.
        """
        if query.key and self.partitions > 1:
            (num_rows,) = self._select(spark, query.size()).first()
            if (num_partitions := min(self.partitions, num_rows // self.part_rows)) > 1:
                bounds_df = self._select(
                    spark, query.bounds(num_rows, num_partitions * RANGES_PER_PARTITION)
                )
                return KeyRanges(
                    [key for (key,) in bounds_df.collect()], num_partitions
                )
        return KeyRanges()

    def _copy(
        self, spark: SparkSession, table: Table, query: Query, range_ids: Sequence[int]
    ) -> FetchResult:
        df = materialize(self._parts(spark, query, range_ids))
        checksums = frozenset(
            RangeChecksum(*row) for row in compute_fetched_checksums(df).collect()
        )
        return FetchResult(table, query, df, checksums)

    def _parts(
        self, spark: SparkSession, query: Query, range_ids: Sequence[int]
    ) -> DataFrame:
        predicates = query.ranges.conditions("part_key", range_ids)
        return self._select(spark, query.rows(), predicates=predicates)

    def _select(self, spark: SparkSession, statement: str, **partitioning) -> DataFrame:
        return spark.read.jdbc(
            self.url, f"({statement}) q", properties=self.options, **partitioning
        )


def restart_on_stale_read(
    job: Callable[[], DataFrame], max_restarts: int = 2
) -> DataFrame:
    """Run ``job``, restarting it if a fetched table changes before all inputs have been read.

    Outputs published by an aborted run are overwritten by the next run.
    """
    for _ in range(max_restarts):
        try:
            return job()
        except StaleReadError as error:
            log.warning("starting again: %s", error)
    return job()


def _settings_with_prefix(prefix: str, settings: dict[str, str]) -> dict[str, str]:
    return {
        key.removeprefix(prefix): value
        for key, value in settings.items()
        if key.startswith(prefix)
    }
