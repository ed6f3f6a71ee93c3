"""Read the input tables with their declared schemas, in batch or as a stream."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from metatrail.sources import filesystem, schemas
from metatrail.sources.jdbc import Connection, FetchResult
from metatrail.sources.schemas import Table

DATABASE_PREFIX = "db:"
NAMESPACE_PREFIX = "tables:"

# Fail on corrupt or missing files, regardless of the session defaults.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def table_path(folder: str, name: str) -> str:
    """Return a table's path in a source folder: a single Parquet file or a folder of them."""
    return filesystem.join_path(folder, f"{name}.parquet")


def create_table_list(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with the export list schema from the given table names."""
    return spark.createDataFrame(
        pa.table({"table_name": pa.array(list(names), pa.string())})
    )


class SourceTables:
    """Reader for the input tables of one source.

    A source is a folder of Parquet tables, ``db:<connection>`` for a database, or
    ``tables:<namespace>`` for tables in the Spark catalog. All tables that one instance reads from
    a database form a consistent snapshot; otherwise it raises ``InconsistentReadError``.
    """

    def __init__(self, spark: SparkSession, source: str) -> None:
        self._spark = spark
        self._source = str(source)
        self._fetched: dict[str, FetchResult] = {}

    def read(self, table: Table) -> DataFrame:
        """Read one table. Database reads are cached, so repeated calls do not fetch it again."""
        return self.together(table)[0]

    def together(self, *tables: Table) -> list[DataFrame]:
        """Read several tables, refetching any database table that changes while others are read."""
        if not self._source.startswith(DATABASE_PREFIX):
            return list(map(self._stored, tables))
        if uncached_tables := [
            table for table in tables if repr(table) not in self._fetched
        ]:
            connection = Connection.named(
                self._spark, self._source.removeprefix(DATABASE_PREFIX)
            )
            for result in connection.read(
                self._spark, uncached_tables, list(self._fetched.values())
            ):
                self._fetched[repr(result.table)] = result
        return [table.conform(self._fetched[repr(table)].rows) for table in tables]

    def _stored(self, table: Table) -> DataFrame:
        if self._source.startswith(NAMESPACE_PREFIX):
            namespace = self._source.removeprefix(NAMESPACE_PREFIX)
            return table.conform(self._spark.table(f"{namespace}.{table.name}"))
        reader = self._spark.read.schema(table.schema).options(**_STRICT_READ_OPTIONS)
        return reader.parquet(table_path(self._source, table.name))

    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        if self._source.startswith((DATABASE_PREFIX, NAMESPACE_PREFIX)):
            raise ValueError(f"a stream needs a folder of files, not {self._source}")
        path = table_path(self._source, table.name)
        if filesystem.is_file(self._spark, path):
            # The file source requires a folder or a glob, so match a single file with a glob.
            path = table_path(self._source, f"{{{table.name}}}")
        reader = self._spark.readStream.schema(table.schema).options(
            **_STRICT_READ_OPTIONS
        )
        # By default, Spark skips files more than a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    @property
    def attributes(self) -> DataFrame:
        return self.read(schemas.ATTRIBUTES)

    @property
    def pooled_attributes(self) -> DataFrame:
        """The union of the step attributes and the flow attributes."""
        return self.attributes.unionByName(self.read(schemas.FLOW_ATTRIBUTES))

    @property
    def step_links(self) -> DataFrame:
        return self.read(schemas.STEP_LINKS)

    @property
    def transformations(self) -> DataFrame:
        return self.read(schemas.TRANSFORMATIONS)

    @property
    def directories(self) -> DataFrame:
        return self.read(schemas.DIRECTORIES)

    @property
    def catalog(self) -> DataFrame:
        return self.read(schemas.CATALOG)

    @property
    def export_list(self) -> DataFrame:
        return self.read(schemas.EXPORT_LIST)

    @property
    def search_terms(self) -> DataFrame:
        return self.read(schemas.SEARCH_TERMS)

    @property
    def path_requests(self) -> DataFrame:
        return self.read(schemas.PATH_REQUESTS)

    @property
    def column_changes(self) -> DataFrame:
        return self.read(schemas.COLUMN_CHANGES)

    @property
    def directory_changes(self) -> DataFrame:
        return self.read(schemas.DIRECTORY_CHANGES)
