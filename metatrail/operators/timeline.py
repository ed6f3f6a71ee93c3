"""Derive validity periods and bursts of changes from the catalog's change log.

Both pre-aggregate the changes into time buckets. Later window partitions therefore grow with the
log's time span, not with the number of changes to a frequently updated table or column.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metatrail.functions.aggregates import row_count
from metatrail.functions.time import time_bucket
from metatrail.operators.changes import CATALOG_LOG
from metatrail.sources.schemas import COLUMN_KEY, TABLE_KEY

DEFINITION_COLUMNS = ["data_type", "character_maximum_length", "is_nullable"]

_HISTORY_BUCKET_DURATION = timedelta(minutes=10)


def build_definition_history(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of definitions, with one row per column and validity period.

    ``valid_from`` is null for the initial definition in ``catalog``, and ``valid_to`` is null for
    the current definition.
    """
    initial = catalog.select(
        *COLUMN_KEY,
        F.struct(*DEFINITION_COLUMNS).alias("state"),
        F.lit(True).alias("opens_slot"),
    )
    periods = _periods_within_buckets(changes).unionByName(
        initial, allowMissingColumns=True
    )

    # Only periods at a bucket boundary can merge across buckets; the rest are windowed per bucket.
    is_interior = ~F.col("opens_slot") & F.isnotnull("valid_to")
    window = Window.partitionBy(*COLUMN_KEY, "lane").orderBy(
        F.asc_nulls_first("valid_from")
    )
    is_continuation = F.col("opens_slot") & F.col("state").eqNullSafe(
        F.lag("state").over(window)
    )
    return (
        periods.withColumn("lane", F.when(is_interior, F.col("slot")))
        .withColumns(
            {
                "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
                "is_new": ~is_continuation,
                "turn": F.row_number().over(window),
            }
        )
        .withColumn("period", F.count_if("is_new").over(window))
        .filter(F.isnotnull("state"))
        .select(
            *COLUMN_KEY, "lane", "period", "turn", "valid_from", "valid_to", "state.*"
        )
        .groupBy(*COLUMN_KEY, "lane", "period", *DEFINITION_COLUMNS)
        .agg(
            F.min_by("valid_from", "turn").alias("valid_from"),
            F.max_by("valid_to", "turn").alias("valid_to"),
        )
        .select(*COLUMN_KEY, "valid_from", "valid_to", *DEFINITION_COLUMNS)
    )


def bursts(
    changes: DataFrame, gap: timedelta, existing_bursts: DataFrame | None = None
) -> DataFrame:
    """Sessionize each table's changes, starting a new burst after inactivity longer than ``gap``.

    ``changes`` must be deduplicated. ``existing_bursts`` may hold bursts computed from other
    changes, which the new changes can extend or merge.
    """
    if gap < timedelta(seconds=1) or gap.microseconds:
        raise ValueError("the gap must be a positive number of whole seconds")
    intervals = (
        changes.groupBy(*TABLE_KEY, time_bucket("changed_at", gap).alias("slot"))
        .agg(
            F.min("changed_at").alias("started_at"),
            F.max("changed_at").alias("ended_at"),
            row_count().alias("change_count"),
            F.count_if(F.col("op") == CATALOG_LOG.remove_op).alias("drop_count"),
        )
        .drop("slot")
    )
    if existing_bursts is not None:
        intervals = intervals.unionByName(existing_bursts)
    window = Window.partitionBy(TABLE_KEY).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("started_at") - F.unix_micros(previous_end)
    return (
        intervals.withColumn("is_new", idle_micros > gap // timedelta(microseconds=1))
        .withColumn("burst", F.count_if("is_new").over(window))
        .groupBy(*TABLE_KEY, "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("change_count").alias("change_count"),
            F.sum("drop_count").alias("drop_count"),
        )
        .drop("burst")
    )


def _periods_within_buckets(changes: DataFrame) -> DataFrame:
    """Compute validity periods per time bucket. A null ``state`` means the column is absent."""
    state = F.when(F.col("op") != CATALOG_LOG.remove_op, F.struct(*DEFINITION_COLUMNS))
    bucket_window = Window.partitionBy(*COLUMN_KEY, "slot").orderBy("valid_from")
    return (
        changes.groupBy(*COLUMN_KEY, F.col("changed_at").alias("valid_from"))
        .agg(F.max_by(state, "change_id").alias("state"))
        .withColumn("slot", time_bucket("valid_from", _HISTORY_BUCKET_DURATION))
        .withColumns(
            {
                "opens_slot": F.row_number().over(bucket_window) == 1,
                "previous": F.lag("state").over(bucket_window),
            }
        )
        .filter(F.col("opens_slot") | ~F.col("state").eqNullSafe(F.col("previous")))
        .withColumn("valid_to", F.lead("valid_from").over(bucket_window))
        .drop("previous")
    )
