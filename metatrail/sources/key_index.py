"""Sorted, indexed Parquet files for point lookups that read about one page per key.

Every row has a *position*, a 64-bit integer derived from its key, and the rows in a folder are
sorted by it. The index records the min and max position of each file, so a lookup opens only the
files that may contain its keys. The keys are pushed down to the Parquet reader, which skips row
groups and pages based on their statistics. Files, row groups and pages are all bounded in size, so
the lookup cost per key does not grow with the table.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from metatrail.functions.aggregates import row_count
from metatrail.sources import filesystem
from metatrail.sources.versions import version_writer

POSITION = "_position"
INDEX_FILE = "_index.json"

ROWS_PER_FILE = 1 << 18
ROWS_PER_PAGE = 128
ROW_GROUP_BYTES = 1 << 19

# Page skipping applies up to this many keys; larger lookups only prune files.
MAX_PAGED_KEYS = 4096
# A scan's predicate grows with the number of keys, so keys are batched across several scans.
_KEYS_PER_SCAN = 256


class PositionStats(NamedTuple):
    """The min position, max position and row count of a set of rows."""

    lowest: int
    highest: int
    rows: int


class IndexedFile(NamedTuple):
    path: str
    lowest: int
    highest: int
    rows: int

    def covered(self, positions: Sequence[int]) -> Sequence[int]:
        """Return the slice of the sorted ``positions`` within the file's min/max range."""
        start = bisect_left(positions, self.lowest)
        end = bisect_right(positions, self.highest)
        return positions[start:end]


def key_position(key: Sequence[StructField]) -> Column:
    """Return the position column, a hash of the key.

    A single integer key is used unhashed, so monotonically increasing ids never hit older files.
    """
    if len(key) == 1 and isinstance(key[0].dataType, IntegralType):
        return F.col(key[0].name).cast("bigint").alias(POSITION)
    return F.xxhash64(*(field.name for field in key)).alias(POSITION)


def position_stats(position: Column) -> Column:
    """Return an aggregate struct with the fields of ``PositionStats``."""
    return F.struct(F.min(position), F.max(position), row_count())


def write_indexed(
    rows: DataFrame,
    folder: str,
    secondary_sort_cols: Sequence[str],
    stats: PositionStats | None = None,
) -> None:
    """Write ``rows`` to a new folder, sorted by position, and index the resulting files.

    ``secondary_sort_cols`` spreads a skewed position across several tasks. If ``stats`` shows that
    already materialized rows fit in one file, both the shuffle and the statistics scan are skipped.
    """
    spark = rows.sparkSession
    sort_cols = [POSITION, *secondary_sort_cols]
    partition_args = [] if stats is None else [math.ceil(stats.rows / ROWS_PER_FILE)]
    write_options = {
        "maxRecordsPerFile": ROWS_PER_FILE,
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.row.count.limit": ROWS_PER_PAGE,
        # Dictionary encoding would require reading the whole dictionary to decode a single page.
        "parquet.enable.dictionary": False,
        # Statistics on unsorted columns do not help data skipping and would dominate each footer.
        "parquet.size.statistics.enabled": False,
        **{
            f"parquet.column.statistics.enabled#{name}": name == POSITION
            for name in rows.columns
        },
    }
    partitioned_df = (
        rows.coalesce(1)
        if partition_args == [1]
        else rows.repartitionByRange(*partition_args, *sort_cols)
    )
    version_writer(partitioned_df.sortWithinPartitions(*sort_cols)).options(
        **write_options
    ).parquet(folder)
    if partition_args == [1]:
        file_names = filesystem.list_names(spark, folder)
        index = {name: stats for name in file_names if name.endswith(".parquet")}
    else:
        index = _measure_files(spark, folder)
    filesystem.write_json(spark, filesystem.join_path(folder, INDEX_FILE), index)


def read_index(spark: SparkSession, folder: str) -> list[IndexedFile]:
    """Read a folder's file index, recomputing it if the writer stopped before saving it."""
    path = filesystem.join_path(folder, INDEX_FILE)
    index_exists = filesystem.is_file(spark, path)
    index = (
        filesystem.read_json(spark, path)
        if index_exists
        else _measure_files(spark, folder)
    )
    return [
        IndexedFile(filesystem.join_path(folder, name), *entry)
        for name, entry in index.items()
    ]


class IndexLookup:
    """Plans scans of indexed ``files`` for the positions in the single-column ``lookup_df``."""

    def __init__(self, lookup_df: DataFrame, files: Sequence[IndexedFile]) -> None:
        lookup_df = lookup_df.toDF(POSITION).dropna()
        self._positions = (
            _collect_sorted_positions(lookup_df.distinct().limit(MAX_PAGED_KEYS + 1))
            if files
            else []
        )
        self._is_paged = len(self._positions) <= MAX_PAGED_KEYS
        if not self._is_paged:
            self._positions = _collect_sorted_positions(
                _deduplicate_by_interval(lookup_df, files)
            )

    def scans(self, files: Sequence[IndexedFile]) -> Iterator[tuple[list[str], Column]]:
        """Yield ``(paths, predicate)`` pairs that together return each matching row once."""
        full_scan_files, page_scan_files = [], []
        for file in files:
            if num_keys := len(file.covered(self._positions)):
                skips_most_pages = (
                    self._is_paged and 2 * num_keys * ROWS_PER_PAGE < file.rows
                )
                (page_scan_files if skips_most_pages else full_scan_files).append(file)
        if full_scan_files or not page_scan_files:
            yield [file.path for file in full_scan_files], F.lit(True)
        positions = sorted(
            {
                position
                for file in page_scan_files
                for position in file.covered(self._positions)
            }
        )
        for start in range(0, len(positions), _KEYS_PER_SCAN):
            batch = positions[start : start + _KEYS_PER_SCAN]
            # Parquet tests a page against each equality, but only against the min/max of an IN.
            predicate = " OR ".join(f"{POSITION} = {position}L" for position in batch)
            yield [
                file.path for file in page_scan_files if file.covered(batch)
            ], F.expr(predicate)


def _measure_files(spark: SparkSession, folder: str) -> dict[str, PositionStats]:
    """Collect one row of statistics per file to the driver, which has to list the files anyway."""
    positions_df = spark.read.schema(f"{POSITION} bigint").parquet(folder)
    stats_df = positions_df.groupBy("_metadata.file_name").agg(
        position_stats(F.col(POSITION))
    )
    return {name: PositionStats(*stats) for name, stats in sorted(stats_df.collect())}


def _deduplicate_by_interval(
    lookup_df: DataFrame, files: Sequence[IndexedFile]
) -> DataFrame:
    """Keep one position per interval between file bounds, as the rest select the same files."""
    lower_bounds = np.sort([file.lowest for file in files])
    upper_bounds = np.sort([file.highest for file in files])

    @F.arrow_udf("bigint")
    def find_interval(positions: pa.Array) -> pa.Array:
        return pa.array(
            lower_bounds.searchsorted(positions, "right")
            + upper_bounds.searchsorted(positions)
        )

    intervals = lookup_df.groupBy(find_interval(POSITION).alias("interval"))
    return intervals.agg(F.min(POSITION).alias(POSITION))


def _collect_sorted_positions(positions_df: DataFrame) -> list[int]:
    return sorted(row[POSITION] for row in positions_df.collect())
