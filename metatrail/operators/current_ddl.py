"""Maintain each table's DDL incrementally, so cost scales with the changes, not the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.operators import ddl
from metatrail.operators.changes import CATALOG_LOG, touched_tables
from metatrail.sources.output import Output
from metatrail.sources.schemas import TABLE_KEY
from metatrail.sources.stored_table import StoredTable

DDL_TABLE = "ddl"


class CatalogStateStore:
    """Maintains a job output's ``catalog_state`` table, initialized from ``catalog``."""

    def __init__(self, out: Output, catalog: DataFrame) -> None:
        initial_state = CATALOG_LOG.initial_state(catalog)
        self._state = out.stored_from(
            "catalog_state", initial_state, CATALOG_LOG.key, TABLE_KEY
        )

    def apply(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert any subset of the change log, reading state only for the affected tables.

        The initial snapshot cannot supersede any change, so the first batch skips the read.
        """
        if self._state.is_first_copy():
            updates = CATALOG_LOG.latest(changes)
        else:
            updates = CATALOG_LOG.updates(
                self._state.read(touched_tables(changes)), changes
            )
        self._state.upsert(updates, batch_id)

    def read(self, tables: DataFrame | None = None) -> DataFrame:
        """Return the columns that currently exist, optionally restricted to ``tables``."""
        return CATALOG_LOG.live(self._state.read(tables))


class DdlStore:
    """Maintains a job output's ``catalog_state`` and ``ddl`` tables, initialized from ``catalog``.

    Both are indexed by table. If they already exist, the catalog is not read.
    """

    def __init__(self, out: Output, catalog: DataFrame) -> None:
        self.columns = CatalogStateStore(out, catalog)
        initial_ddl = ddl.build_plain_ddl(self.columns.read())
        self.statements = out.stored_from(DDL_TABLE, initial_ddl, TABLE_KEY)

    def apply(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert any subset of the change log and regenerate the DDL of the affected tables.

        Changes that were already applied or have been superseded have no effect.
        """
        self.columns.apply(changes, batch_id)
        affected_tables = touched_tables(changes)
        updated_ddl = ddl.build_plain_ddl(self.columns.read(affected_tables))
        self.statements.replace_groups(affected_tables, updated_ddl, batch_id)


def lookup_ddl(statements: StoredTable, tables: DataFrame, schema: str) -> DataFrame:
    """Look up the stored ``ddl`` and status of each requested table using the index."""
    table_names = tables.select("table_name").distinct()
    stored_ddl = statements.read(table_names.withColumn("table_schema", F.lit(schema)))
    return ddl.with_ddl_status(table_names, stored_ddl)
