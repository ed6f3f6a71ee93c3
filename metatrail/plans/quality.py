"""Jobs that run data quality checks on the repository and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metatrail.operators import comparison, search, spelling, steps, validation, wiring
from metatrail.plans import defaults
from metatrail.sources.output import Output
from metatrail.sources.schemas import COLUMN_KEY
from metatrail.sources.tables import SourceTables


def repository_integrity_check(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Find broken references and name collisions that cause null or ambiguous hits and paths.

    Writes ``findings`` and reports the violation count per rule.
    """
    tables = SourceTables(spark, source)
    findings = validation.check_repository(
        tables.attributes, tables.transformations, tables.directories
    )
    rules = validation.repository_rule_names()
    violation_counts = {rule: F.count_if(F.col("rule") == rule) for rule in rules}
    return Output(spark, output).table("findings", findings, violation_counts)


def catalog_validation(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine catalog rows that would produce incomplete or invalid DDL.

    Writes valid rows to ``clean`` and invalid rows, with their violated rules, to ``quarantine``.
    Reports the violation count per rule and returns one row per column and violated rule.
    """
    out = Output(spark, output)
    checked_df = validation.check_catalog(SourceTables(spark, source).catalog)
    is_valid = F.size("rules") == 0
    rules = validation.catalog_rule_names()
    violation_counts = {
        rule: F.count_if(F.array_contains("rules", rule)) for rule in rules
    }
    quarantine_df = out.table(
        "quarantine", checked_df.filter(~is_valid), violation_counts
    )
    out.table("clean", checked_df.filter(is_valid).drop("rules"))
    return quarantine_df.select(*COLUMN_KEY, F.explode("rules").alias("rule"))


def broken_output_targets(spark: SparkSession, source: str) -> DataFrame:
    """Return output steps whose target table cannot be resolved in the catalog, with the reason."""
    tables = SourceTables(spark, source)
    return steps.broken_targets(tables.attributes, tables.catalog)


def column_mapping_check(spark: SparkSession, source: str) -> DataFrame:
    """Find output steps that write unknown columns or omit required columns."""
    tables = SourceTables(spark, source)
    return steps.mapping_problems(tables.attributes, tables.catalog)


def step_flow_check(spark: SparkSession, source: str) -> DataFrame:
    """Find output steps with no upstream input, unused input steps, cycles and broken links."""
    tables = SourceTables(spark, source)
    return wiring.find_wiring_problems(tables.pooled_attributes, tables.step_links)


def shared_table_truncations(spark: SparkSession, source: str) -> DataFrame:
    """Find transformations that truncate a shared table, deleting rows from its other writers."""
    tables = SourceTables(spark, source)
    truncations = steps.shared_truncations(tables.attributes)
    return search.with_directory_id(truncations, tables.transformations)


def schema_drift(
    spark: SparkSession,
    source: str,
    *,
    core: str = defaults.CORE_SCHEMA,
    stage: str = defaults.STAGE_SCHEMA,
) -> DataFrame:
    """Detect column-level drift between tables that exist in both schemas."""
    return comparison.find_drifted_columns(
        SourceTables(spark, source).catalog, core, stage
    )


def column_type_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find columns whose data type differs from the most common type for that column name."""
    return comparison.find_type_conflicts(SourceTables(spark, source).catalog)


def missing_table_suggestions(
    spark: SparkSession,
    source: str,
    *,
    schema: str = defaults.CORE_SCHEMA,
    max_distance: int = defaults.MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Suggest the closest name by edit distance for each export list table not in the schema."""
    tables = SourceTables(spark, source)
    return spelling.suggest_table_names(
        tables.export_list, tables.catalog, schema, max_distance
    )
