"""Compare column definitions between two schemas and across the catalog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import weighted_mode, ordered_string_agg, row_count
from metatrail.functions.definitions import (
    is_required,
    plain_column_definition,
    type_with_length,
    concat_parts,
)
from metatrail.operators.ddl import filter_by_schema
from metatrail.operators.joins import skew_join
from metatrail.sources.schemas import COLUMN_KEY


def find_drifted_columns(
    catalog: DataFrame, core_schema: str, stage_schema: str
) -> DataFrame:
    """Find the columns that differ between tables present in both schemas."""
    definition = F.struct(
        F.col("data_type").alias("type"),
        F.col("character_maximum_length").alias("length"),
        F.col("is_nullable").alias("nullable"),
    )
    drift_kind = (
        F.when(F.col("stage").isNull(), "only_core")
        .when(F.col("core").isNull(), "only_stage")
        .otherwise("changed")
    )
    value_cols = [
        F.col(side)[field].alias(f"{side}_{field}")
        for side in ("core", "stage")
        for field in ("type", "length", "nullable")
    ]
    differences = _diff_columns(catalog, core_schema, stage_schema, definition)
    return differences.select(
        "table_name", "column_name", drift_kind.alias("kind"), *value_cols
    )


def build_alter_statements(
    catalog: DataFrame, core_schema: str, stage_schema: str
) -> DataFrame:
    """Build one ALTER TABLE per shared table to align the stage table with the core table.

    Columns with a null type on either side are skipped.
    """
    definition = F.struct(
        type_with_length().alias("type"),
        is_required().alias("required"),
        plain_column_definition().alias("text"),
    )
    expected = F.col("core")
    actual = F.col("stage")
    name = F.col("column_name")
    alter_prefix = concat_parts("ALTER COLUMN ", name)
    column_action = (
        F.when(actual.isNull(), concat_parts("ADD COLUMN ", expected["text"]))
        .when(expected.isNull(), concat_parts("DROP COLUMN ", name))
        .when(
            expected["type"] != actual["type"],
            concat_parts(alter_prefix, " TYPE ", expected["type"]),
        )
    )
    nullability_action = F.when(
        expected["required"] != actual["required"],
        concat_parts(
            alter_prefix,
            F.when(expected["required"], " SET").otherwise(" DROP"),
            " NOT NULL",
        ),
    )
    actions = ordered_string_agg(F.col("action"), "column_name", "turn")
    return (
        _diff_columns(catalog, core_schema, stage_schema, definition)
        .filter(_absent_or_typed(expected) & _absent_or_typed(actual))
        .select(
            "table_name",
            "column_name",
            F.posexplode(F.array(column_action, nullability_action)).alias(
                "turn", "action"
            ),
        )
        .filter(F.col("action").isNotNull())
        .groupBy("table_name")
        .agg(
            row_count().alias("action_count"),
            concat_parts("ALTER TABLE ", F.col("table_name"), " ", actions, ";").alias(
                "ddl"
            ),
        )
    )


def find_type_conflicts(catalog: DataFrame) -> DataFrame:
    """Find columns whose type differs from the most common type for that column name."""
    typed_columns = catalog.filter(F.col("data_type").isNotNull()).select(
        *COLUMN_KEY, "data_type", F.upper("column_name").alias("folded_name")
    )
    conflicting_names = (
        typed_columns.groupBy("folded_name", "data_type")
        .agg(row_count().alias("uses"))
        .groupBy("folded_name")
        .agg(
            weighted_mode("data_type", "uses").alias("usual_type"),
            (F.max("uses") / F.sum("uses")).alias("usual_share"),
        )
        .filter(F.col("usual_share") < 1)
    )
    return (
        skew_join(typed_columns, conflicting_names, "folded_name")
        .filter(F.col("data_type") != F.col("usual_type"))
        .drop("folded_name")
    )


def _diff_columns(
    catalog: DataFrame, core_schema: str, stage_schema: str, definition: Column
) -> DataFrame:
    """Return shared tables' columns whose ``definition`` differs, as ``core`` and ``stage``."""
    join_key = ["table_name", "column_name"]
    schema = F.col("table_schema")
    shared_tables = (
        catalog.filter(schema.isin(core_schema, stage_schema))
        .groupBy("table_name")
        .agg(
            (
                F.bool_or(schema == core_schema) & F.bool_or(schema == stage_schema)
            ).alias("shared")
        )
        .filter("shared")
    )
    differences = (
        filter_by_schema(catalog, core_schema)
        .select(*join_key, definition.alias("core"))
        .join(
            filter_by_schema(catalog, stage_schema).select(
                *join_key, definition.alias("stage")
            ),
            join_key,
            "full",
        )
        .filter(~F.col("core").eqNullSafe(F.col("stage")))
    )
    return skew_join(differences, shared_tables, "table_name", "left_semi")


def _absent_or_typed(definition: Column) -> Column:
    return definition.isNull() | definition["type"].isNotNull()
