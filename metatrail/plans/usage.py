"""Jobs that report table and column usage by transformation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metatrail.operators import (
    blind_spots,
    changes,
    join_keys,
    mentions,
    steps,
    templates,
)
from metatrail.sources.output import Output
from metatrail.sources.tables import SourceTables


def output_step_settings(spark: SparkSession, source: str) -> DataFrame:
    """Pivot the key-value attributes of each output step into one typed row of settings."""
    return steps.output_settings(SourceTables(spark, source).attributes)


def output_table_writers(spark: SparkSession, source: str) -> DataFrame:
    """List the transformations that write to each output table, with their directory paths."""
    tables = SourceTables(spark, source)
    return steps.table_writers(
        tables.attributes, tables.transformations, tables.directories
    )


def table_reference_index(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Publish the transformations that write, read or mention each table as ``mentions``."""
    tables = SourceTables(spark, source)
    index = mentions.build_cross_reference(
        tables.attributes, tables.catalog, tables.transformations
    )
    return Output(spark, output).table("mentions", index)


def unreferenced_tables(spark: SparkSession, source: str) -> DataFrame:
    """Find catalog tables that no attribute references, which a migration could skip."""
    tables = SourceTables(spark, source)
    return mentions.find_unreferenced_tables(tables.attributes, tables.catalog)


def dropped_column_impact(spark: SparkSession, source: str) -> DataFrame:
    """Find transformations with a step that still references a dropped column and its table."""
    tables = SourceTables(spark, source)
    dropped_df = changes.dropped_columns(tables.column_changes)
    return mentions.find_column_references(
        tables.attributes, dropped_df, tables.transformations
    )


def variable_usage(spark: SparkSession, source: str) -> DataFrame:
    """List the variables a new environment must define, flagging those used in table names."""
    return blind_spots.summarize_variable_usage(SourceTables(spark, source).attributes)


def script_table_effects(spark: SparkSession, source: str) -> DataFrame:
    """Find tables that SQL scripts load, truncate or alter, which output steps do not reveal.

    ``INSERT OVERWRITE`` also counts as a truncation. Statements inside string literals are ignored.
    """
    tables = SourceTables(spark, source)
    return blind_spots.find_script_effects(
        tables.attributes, tables.catalog, tables.transformations
    )


def implied_join_keys(spark: SparkSession, source: str) -> DataFrame:
    """Infer table relationships, which the DDL lacks, from the join keys in stored SQL."""
    tables = SourceTables(spark, source)
    return join_keys.infer_join_keys(tables.pooled_attributes, tables.catalog)


def sql_query_templates(spark: SparkSession, source: str) -> DataFrame:
    """Normalize all stored queries into templates, so each is reviewed or ported only once."""
    return templates.summarize_query_templates(
        SourceTables(spark, source).pooled_attributes
    )
