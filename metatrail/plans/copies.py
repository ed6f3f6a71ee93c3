"""Jobs that find duplicate and near-duplicate transformations and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metatrail.operators import duplicates, similarity
from metatrail.plans import defaults
from metatrail.sources.tables import SourceTables


def duplicate_transformations(spark: SparkSession, source: str) -> DataFrame:
    """Group transformations with identical settings, regardless of their names."""
    tables = SourceTables(spark, source)
    return duplicates.find_duplicate_transformations(
        tables.attributes, tables.transformations
    )


def identical_table_structures(spark: SparkSession, source: str) -> DataFrame:
    """Group tables with identical column definitions, such as backups and staging copies."""
    return duplicates.find_duplicate_tables(SourceTables(spark, source).catalog)


def similar_transformations(
    spark: SparkSession, source: str, *, threshold: float = defaults.MIN_SIMILARITY
) -> DataFrame:
    """Find pairs of transformations with identical or nearly identical settings."""
    return similarity.find_similar_transformations(
        SourceTables(spark, source).attributes, threshold
    )


def similar_tables(
    spark: SparkSession, source: str, *, threshold: float = defaults.MIN_SIMILARITY
) -> DataFrame:
    """Find pairs of tables with nearly the same column names, across all schemas."""
    return similarity.find_similar_tables(
        SourceTables(spark, source).catalog, threshold
    )
