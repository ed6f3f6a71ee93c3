"""An incrementally updated Parquet table. Each update reads and writes only the affected data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metatrail.sources import filesystem, key_index
from metatrail.sources.scratch import ScratchTable
from metatrail.sources.versions import (
    Version,
    list_current_versions,
    next_version,
    version_writer,
)

# Number of deltas that triggers compaction of the latest ones, which bounds read amplification.
MAX_DELTAS = 32

LAYOUT_FILE = "_layout.json"

_VERSION_COLUMN = "_version"
_DELETED_COLUMN = "_deleted"


class StoredTable:
    """A merge-on-read table stored as a full snapshot plus deltas.

    If the table has a ``key`` (never null), reads return the latest row per key. Every version of
    a keyed table is sorted and indexed by ``group``, which is the key or a subset of its columns.
    Looking up a group reads about one Parquet page per version, regardless of the version's size.

    Writes with a ``batch_id`` are idempotent: an already committed micro-batch is skipped, so a
    stream that replays a batch after a failure applies it exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        layout = filesystem.read_json(spark, filesystem.join_path(folder, LAYOUT_FILE))
        if "buckets" in layout:
            raise ValueError(
                f"{folder} lies in hash buckets without an index; build it again"
            )
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromJson(layout["schema"])
        self._columns = self._schema.fieldNames()
        self._key = layout["key"]
        self._group = layout["group"]
        self._indexes: dict[Version, list[key_index.IndexedFile]] = {}

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        group: Sequence[str] = (),
    ) -> StoredTable:
        path = filesystem.join_path(folder, LAYOUT_FILE)
        if not filesystem.is_file(spark, path):
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            layout = {
                "schema": schema.jsonValue(),
                "key": list(key),
                "group": list(group or key),
            }
            filesystem.write_json(spark, path, layout)
        return cls(spark, folder)

    def read(self, groups_df: DataFrame | None = None) -> DataFrame:
        """Return the table's current rows. Later writes do not affect the returned DataFrame.

        If ``groups_df`` is given, return only those groups and skip pages that cannot contain them.
        """
        versions = list_current_versions(self._spark, self._folder)
        scan = (
            self._scan if groups_df is None else self._scanner_of(groups_df, versions)
        )
        deltas = [version for version in versions if version.is_delta]
        if not (deltas and self._key):
            return scan(versions).select(self._columns)
        changes_df = self._newest(scan(deltas)) if len(deltas) > 1 else scan(deltas)
        current_df = changes_df.filter(~F.col(_DELETED_COLUMN))
        if not versions[0].is_delta:
            current_df = current_df.unionByName(
                scan(versions[:1]).join(changes_df, self._key, "left_anti")
            )
        return current_df.select(self._columns)

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already has a committed version."""
        if not list_current_versions(self._spark, self._folder):
            self._write(
                self._conform(df, self._columns),
                next_version(self._spark, self._folder),
            )

    def is_first_copy(self) -> bool:
        """Return whether the table is known to contain only the snapshot from ``initialize``."""
        return list_current_versions(self._spark, self._folder) == [
            Version(self._folder, 1)
        ]

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        delete_where: Column | bool = False,
    ) -> None:
        """Upsert ``df`` by key, treating rows that match ``delete_where`` as deletes.

        If the table has no key, the rows are appended.
        """
        self._write_delta(df.withColumn(_DELETED_COLUMN, F.lit(delete_where)), batch_id)

    def replace_groups(
        self, groups_df: DataFrame, df: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace all rows of the groups in ``groups_df`` with ``df``.

        Only the diff is written: inserted and updated rows, and tombstones for removed keys.
        """
        value_columns = [name for name in self._columns if name not in self._key]
        before_df = self.read(groups_df).select(
            *self._key, F.struct(*value_columns).alias("before")
        )
        after_df = df.select(*self._key, F.struct(*value_columns).alias("after"))
        changes_df = (
            after_df.join(before_df, self._key, "full")
            .filter(~F.col("after").eqNullSafe(F.col("before")))
            .select(
                *self._key, "after.*", F.col("after").isNull().alias(_DELETED_COLUMN)
            )
        )
        self._write_delta(changes_df, batch_id)

    def _write_delta(self, changes_df: DataFrame, batch_id: int | None) -> None:
        versions = list_current_versions(self._spark, self._folder)
        if batch_id is not None and versions and versions[-1].batch_id is not None:
            if batch_id == versions[-1].batch_id:
                return
            if batch_id < versions[-1].batch_id:
                raise ValueError(f"{self._folder} is ahead of its stream's checkpoint")
        changes_df = self._conform(changes_df, self._columns, _DELETED_COLUMN)
        staged = ScratchTable(changes_df, key_index.position_stats(self._position))
        if (stats := key_index.PositionStats(*staged.metric)).rows:
            delta = next_version(
                self._spark, self._folder, is_delta=True, batch_id=batch_id
            )
            self._write(
                staged.read().withColumn(_VERSION_COLUMN, F.lit(delta.number)),
                delta,
                stats,
            )
            versions.append(delta)
        staged.discard()
        if sum(version.is_delta for version in versions) >= MAX_DELTAS:
            self._compact(versions)

    def _compact(self, versions: list[Version]) -> None:
        """Compact the latest versions, stopping at an older one over twice their combined size.

        A large old version is therefore rewritten only once later changes reach a comparable size.
        """
        sizes = [
            filesystem.total_bytes(self._spark, version.path) for version in versions
        ]
        start = max(len(versions) - 2, 0)
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        compacted_version = next_version(
            self._spark,
            self._folder,
            is_delta=start > 0,
            batch_id=versions[-1].batch_id,
            replaces_after=versions[start - 1].number if start else None,
        )
        self._write(
            self._newest(self._scan(versions[start:])) if start else self.read(),
            compacted_version,
        )

    def _conform(
        self, df: DataFrame, columns: Sequence[str], *extra_columns: str
    ) -> DataFrame:
        """Cast ``columns`` to the table's types, since hash values depend on the data type."""
        actual_types = {field.name: field.dataType for field in df.schema}
        typed_columns = (
            (
                field.name
                if actual_types.get(field.name) == field.dataType
                else F.col(field.name).cast(field.dataType)
            )
            for field in (self._schema[name] for name in columns)
        )
        return df.select(*typed_columns, *extra_columns)

    @cached_property
    def _position(self) -> Column:
        group_fields = [self._schema[name] for name in self._group]
        return key_index.key_position(group_fields) if group_fields else F.lit(0)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        if not self._key:
            return changes_df
        latest = F.max_by(F.struct("*"), _VERSION_COLUMN).alias("latest")
        return changes_df.groupBy(self._key).agg(latest).select("latest.*")

    def _scanner_of(
        self, groups_df: DataFrame, versions: list[Version]
    ) -> Callable[[list[Version]], DataFrame]:
        """Return a function that scans a subset of ``versions`` for the groups in ``groups_df``."""
        groups_df = self._conform(groups_df, self._group)
        # Versions are immutable, so each index is cached for as long as its version is current.
        self._indexes = {
            version: self._indexes.get(version)
            or key_index.read_index(self._spark, version.path)
            for version in versions
        }

        def list_files(selected_versions: list[Version]) -> list[key_index.IndexedFile]:
            return [
                file for version in selected_versions for file in self._indexes[version]
            ]

        def scan(selected_versions: list[Version]) -> DataFrame:
            dfs = (
                self._open(paths).filter(predicate)
                for paths, predicate in lookup.scans(list_files(selected_versions))
            )
            return reduce(DataFrame.union, dfs).join(
                groups_df, self._group, "left_semi"
            )

        lookup = key_index.IndexLookup(
            groups_df.select(self._position), list_files(versions)
        )
        return scan

    def _scan(self, versions: list[Version]) -> DataFrame:
        return self._open([version.path for version in versions])

    def _open(self, paths: list[str]) -> DataFrame:
        read_schema = (
            StructType(list(self._schema))
            .add(_VERSION_COLUMN, "integer")
            .add(_DELETED_COLUMN, "boolean")
        )
        read_schema.add(key_index.POSITION, "long")
        if not paths:
            return self._spark.createDataFrame([], read_schema).limit(0)
        return self._spark.read.schema(read_schema).parquet(*paths)

    def _write(
        self,
        df: DataFrame,
        version: Version,
        stats: key_index.PositionStats | None = None,
    ) -> None:
        df = df.drop(key_index.POSITION)
        if self._group:
            with_position_df = df.select("*", self._position)
            key_index.write_indexed(with_position_df, version.path, self._key, stats)
        else:
            version_writer(df).parquet(version.path)
