"""Publish a job's output tables and text files, and read them back."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metatrail.sources import filesystem, scratch
from metatrail.sources.stored_table import LAYOUT_FILE, StoredTable
from metatrail.sources.tables import table_path
from metatrail.sources.versions import (
    list_current_versions,
    mark_complete,
    next_version,
    version_writer,
)

log = logging.getLogger(__name__)


class Output:
    """A job's output folder. Republishing under the same name supersedes the previous version."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self._spark = spark
        self.folder = (
            scratch.new_scratch_path(spark, "output") if folder is None else str(folder)
        )

    def path(self, name: str) -> str:
        return filesystem.join_path(self.folder, name)

    def table(
        self,
        name: str,
        df: DataFrame,
        metrics: Mapping[str, Column] | None = None,
        folder_by: Sequence[str] = (),
    ) -> DataFrame:
        """Publish ``df`` as Parquet, partitioned by ``folder_by``, and return the written table.

        ``metrics`` maps names to aggregates that are observed during the write, logged, and saved
        alongside the data in ``_report.json``.
        """
        path = next_version(self._spark, self.path(name)).path
        observation = Observation()
        if metrics:
            df = df.observe(
                observation, *(value.alias(key) for key, value in metrics.items())
            )
        version_writer(df).partitionBy(*folder_by).parquet(path)
        log.info("wrote %s", path)
        if metrics:
            metric_values = observation.get
            filesystem.write_json(
                self._spark, filesystem.join_path(path, "_report.json"), metric_values
            )
            log.info("%s: %s", name, metric_values)
        return self._spark.read.schema(df.schema).parquet(path)

    def statements(
        self, df: DataFrame, folder_by: Sequence[str] = (), batch_id: int | None = None
    ) -> None:
        """Publish each non-null ``ddl`` value as text, partitioned by ``folder_by``.

        The write is skipped if the current version was published with the same ``batch_id``.
        """
        folder = self.path("statements")
        published_batch_ids = [
            version.batch_id for version in list_current_versions(self._spark, folder)
        ]
        if batch_id is not None and batch_id in published_batch_ids:
            return
        path = next_version(self._spark, folder, batch_id=batch_id).path
        ddl_df = df.filter(F.col("ddl").isNotNull()).select(*folder_by, "ddl")
        version_writer(ddl_df).partitionBy(*folder_by).text(
            path, compression="none", lineSep="\n"
        )
        log.info("wrote %s", path)

    def script(
        self, df: DataFrame, metrics: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Publish ``df`` as the table ``tables`` and its ``ddl`` column as ``statements``."""
        published_df = self.table("tables", df, metrics)
        self.statements(published_df)
        return published_df

    def source(self, name: str, tables: Mapping[str, DataFrame]) -> str:
        """Atomically publish ``tables`` as a source for other jobs and return its path."""
        path = next_version(self._spark, self.path(name)).path
        for table_name, df in tables.items():
            df.write.parquet(table_path(path, table_name))
        mark_complete(self._spark, path)
        log.info("wrote %s", path)
        return path

    def stored(
        self,
        name: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        group: Sequence[str] = (),
    ) -> StoredTable:
        """Open or create a table that persists across runs and is updated incrementally."""
        return StoredTable.open_or_create(
            self._spark, self.path(name), schema, key, group
        )

    def stored_from(
        self,
        name: str,
        initial_df: DataFrame,
        key: Sequence[str],
        group: Sequence[str] = (),
    ) -> StoredTable:
        """Open a stored table, initializing it from ``initial_df`` if it does not exist yet."""
        table = self.stored(name, initial_df.schema, key, group)
        table.initialize(initial_df)
        return table

    def current_folders(self) -> dict[str, str]:
        """Map each published table and script to the path of its current version."""
        folders = {}
        for name in sorted(filesystem.list_names(self._spark, self.folder)):
            versions = list_current_versions(self._spark, self.path(name))
            if versions and not _is_stored_table(self._spark, self.path(name)):
                folders[name] = versions[-1].path
        return folders


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current contents of a published or incrementally updated table."""
    if _is_stored_table(spark, folder):
        return StoredTable(spark, str(folder)).read()
    return spark.read.parquet(current_folder(spark, folder))


def current_folder(spark: SparkSession, folder: str) -> str:
    """Return the path of the current version of a published table or script."""
    versions = list_current_versions(spark, str(folder))
    if not versions:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    if versions[-1].is_delta:
        raise ValueError(f"{folder} spans several versions; read it with read_table")
    return versions[-1].path


def _is_stored_table(spark: SparkSession, folder: str) -> bool:
    return filesystem.is_file(spark, filesystem.join_path(folder, LAYOUT_FILE))
