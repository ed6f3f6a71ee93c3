"""Group exact duplicates by content fingerprint, avoiding pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import row_count, set_fingerprint
from metatrail.operators.joins import with_group_aggregates
from metatrail.operators.ordering import running_counts
from metatrail.sources.schemas import TABLE_KEY
from metatrail.sources.scratch import materialize

SETTING_DEDUP_KEY = ["nr", "code", "value_num", "value_str"]
COLUMN_DEDUP_KEY = [
    "column_name",
    "data_type",
    "character_maximum_length",
    "is_nullable",
]


def find_duplicate_transformations(
    attributes: DataFrame, transformations: DataFrame
) -> DataFrame:
    """Find groups of ``transformations`` that have identical sets of settings."""
    fingerprints = (
        attributes.select("id_transformation", *SETTING_DEDUP_KEY)
        .distinct()
        .groupBy("id_transformation")
        .agg(set_fingerprint(*SETTING_DEDUP_KEY).alias("content"))
        .join(
            transformations.select("id_transformation", "id_directory"),
            "id_transformation",
        )
    )
    grouped = with_group_aggregates(
        materialize(fingerprints),
        ["content"],
        group_id=F.min("id_transformation"),
        group_size=row_count(),
    )
    return grouped.filter("group_size > 1").select(
        "id_transformation", "group_id", "group_size", "id_directory"
    )


def find_duplicate_tables(catalog: DataFrame) -> DataFrame:
    """Find groups of tables that have identical column definitions in the same order."""
    columns = catalog.select(*TABLE_KEY, "ordinal_position", *COLUMN_DEDUP_KEY)
    fingerprints = (
        running_counts(
            columns, TABLE_KEY, ["ordinal_position", "column_name"], place=F.lit(True)
        )
        .groupBy(TABLE_KEY)
        .agg(
            set_fingerprint("place", *COLUMN_DEDUP_KEY).alias("content"),
            row_count().alias("column_count"),
        )
    )
    grouped = with_group_aggregates(
        materialize(fingerprints),
        ["content"],
        first=F.min(F.struct(*TABLE_KEY)),
        group_size=row_count(),
    )
    return grouped.filter("group_size > 1").select(
        *TABLE_KEY,
        F.col("first.table_schema").alias("first_schema"),
        F.col("first.table_name").alias("first_table"),
        "group_size",
        "column_count",
    )
