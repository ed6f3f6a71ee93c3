"""Snapshot-based change data capture for a catalog whose database keeps no change log.

An information schema exposes only the current state. Diffing it against the stored state yields
the minimal set of changes, which is then used to keep the stored DDL up to date.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.operators.changes import CATALOG_LOG
from metatrail.operators.current_ddl import DdlStore
from metatrail.operators.ordering import number_rows
from metatrail.sources.output import Output
from metatrail.sources.schemas import CATALOG, COLUMN_CHANGES, COLUMN_KEY
from metatrail.sources.scratch import materialize


def join_catalog_versions(
    before: DataFrame, after: DataFrame, values: Column
) -> DataFrame:
    """Full outer join two catalogs, with ``values`` as ``old`` and ``new`` (null if absent)."""
    old = before.select(*COLUMN_KEY, values.alias("old"))
    return old.join(after.select(*COLUMN_KEY, values.alias("new")), COLUMN_KEY, "full")


def diff_catalogs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the ``op`` and new values of each changed column.

    Dropped columns carry only their key and ordinal position.
    """
    value_cols = [name for name in CATALOG.columns if name not in COLUMN_KEY]
    old, new = F.col("old"), F.col("new")
    op = (
        F.when(old.isNull(), "add")
        .when(new.isNull(), CATALOG_LOG.remove_op)
        .otherwise("alter")
    )
    return (
        join_catalog_versions(before, after, F.struct(*value_cols))
        .filter(~old.eqNullSafe(new))
        .select(op.alias("op"), *COLUMN_KEY, "new.*", "old")
        .withColumn(
            "ordinal_position", F.coalesce("ordinal_position", "old.ordinal_position")
        )
        .drop("old")
    )


class ChangeCapture:
    """Maintains ``column_changes``, ``catalog_state`` and ``ddl``, initialized from ``catalog``.

    Changes are written ahead to the log before being applied, so an interrupted capture is
    completed by the next one, even if the catalog has been reverted in the meantime.
    """

    def __init__(self, out: Output, catalog: DataFrame) -> None:
        self._current = DdlStore(out, catalog)
        self._log = out.stored(COLUMN_CHANGES.name, COLUMN_CHANGES.schema)

    def capture(self, catalog: DataFrame, captured_at: datetime) -> DataFrame:
        """Log, apply and return the changes from the stored state to ``catalog``.

        Changes are numbered in key order and timestamped with ``captured_at``, or with the
        previous capture's timestamp if the clock has moved backwards.
        """
        last_id, last_micros = self._finish_last_capture()
        changes = materialize(diff_catalogs(self._current.columns.read(), catalog))
        changed_at = F.greatest(
            F.lit(captured_at), F.timestamp_micros(F.lit(last_micros))
        )
        metadata_cols = {
            "change_id": F.col("change_id") + last_id,
            "changed_at": changed_at,
        }
        self._log.upsert(
            number_rows(changes, COLUMN_KEY, "change_id").withColumns(metadata_cols)
        )
        captured = self._log.read().filter(F.col("change_id") > last_id)
        self._current.apply(captured)
        return captured

    def _finish_last_capture(self) -> tuple[int, int | None]:
        """Replay the latest logged changes (idempotent) and return the last id and timestamp."""
        change_log = self._log.read()
        micros = F.unix_micros("changed_at")
        last_id, last_micros = change_log.agg(F.max("change_id"), F.max(micros)).first()
        if last_id is not None:
            self._current.apply(change_log.filter(micros == last_micros))
        return last_id or 0, last_micros
