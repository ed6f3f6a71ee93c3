"""Materialize intermediate results in the cluster's shared folder, ``spark.checkpoint.dir``.

Each result is written as Parquet and read back. This truncates its lineage, survives executor
loss and gives Spark accurate size statistics, so the result is broadcast only if it is small.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from metatrail.session import default_settings
from metatrail.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Clean up shuffle files as soon as a table is written instead of waiting for garbage collection.
_WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_active_scope: ContextVar[list[ScratchTable] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="metatrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return filesystem.join_path(
        get_shared_folder(spark), f"metatrail/{prefix}-{uuid.uuid4().hex}"
    )


class ScratchTable:
    """A DataFrame written to a unique folder, with an optional metric observed during the write."""

    def __init__(self, rows: DataFrame, metric: Column | None = None) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._path = new_scratch_path(self._spark, "scratch")
        if (scope := _active_scope.get()) is not None:
            scope.append(self)
        observation = Observation()
        if metric is not None:
            rows = rows.observe(observation, metric.alias("metric"))
        # Dictionary encoding would make long, repeated values look small enough to broadcast.
        writer = rows.write.option("parquet.enable.dictionary", "false")
        with default_settings(self._spark, _WRITE_SETTINGS):
            writer.parquet(self._path)
        self.metric = None if metric is None else observation.get["metric"]

    def read(self, spark: SparkSession | None = None) -> DataFrame:
        return (spark or self._spark).read.schema(self._schema).parquet(self._path)

    @staticmethod
    def read_all(tables: Sequence[ScratchTable]) -> DataFrame:
        """Read tables that share a schema in a single scan."""
        reader = tables[0]._spark.read.schema(tables[0]._schema)
        return reader.parquet(*(table._path for table in tables))

    def discard(self) -> None:
        """Delete this table's folder."""
        fs, path = filesystem.resolve_path(self._spark, self._path)
        fs.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so later steps do not recompute it."""
    return ScratchTable(rows).read()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving the partitioning and order that a scratch table would lose."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


class IterationState:
    """The state of an iterative algorithm. Only the latest iteration is kept in storage."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows
        self._table: ScratchTable | None = None

    def advance(self, rows: DataFrame, metric: Column | None = None) -> Any:
        """Materialize ``rows`` as the new state and return ``metric`` without an extra Spark job."""
        previous, self._table = self._table, ScratchTable(rows, metric)
        self.rows = self._table.read()
        if previous is not None:
            previous.discard()
        return self._table.metric


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created inside the block.

    A job's result may still read from them, so it must be written or collected inside the block.
    """
    tables: list[ScratchTable] = []
    token = _active_scope.set(tables)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for table in tables:
            table.discard()
