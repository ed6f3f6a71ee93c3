"""Generate the DDL that migrates a database from one catalog version to another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import ordered_string_agg
from metatrail.functions.definitions import (
    full_column_definition,
    full_type,
    is_required,
    concat_parts,
)
from metatrail.functions.identifiers import quote_identifier
from metatrail.operators.capture import join_catalog_versions
from metatrail.operators.ddl import qualified_name
from metatrail.sources.schemas import TABLE_KEY


def build_upgrade_statements(
    old_catalog: DataFrame, new_catalog: DataFrame
) -> DataFrame:
    """Return the ``status`` and ``ddl`` of each created, changed or dropped table.

    Identifiers are quoted. Types, defaults and nullability are compared; column order is ignored.
    A column whose new type is unknown cannot be added or have its type changed. It is counted in
    ``untyped_columns``, and ``ddl`` is null if the table has no other changes.
    """
    definition = F.struct(
        F.col("ordinal_position").alias("position"),
        full_type().alias("type"),
        F.col("column_default").alias("default"),
        is_required().alias("required"),
        full_column_definition().alias("text"),
    )
    old, new = F.col("old"), F.col("new")
    is_untyped = (
        new.isNotNull()
        & new["type"].isNull()
        & (old.isNull() | old["type"].isNotNull())
    )
    tables = (
        join_catalog_versions(old_catalog, new_catalog, definition)
        .withColumn("position", F.coalesce(new["position"], old["position"]))
        .groupBy(TABLE_KEY)
        .agg(
            F.bool_and(old.isNull()).alias("is_created"),
            F.bool_and(new.isNull()).alias("is_dropped"),
            _join_in_column_order(F.when(old.isNull(), new["text"])).alias(
                "definitions"
            ),
            _join_in_column_order(_alter_column_actions(old, new)).alias("actions"),
            F.count_if(is_untyped).alias("untyped_columns"),
        )
    )
    name = qualified_name('"')
    is_created = F.col("is_created")
    is_dropped = F.col("is_dropped")
    status = (
        F.when(is_created, "created").when(is_dropped, "dropped").otherwise("changed")
    )
    ddl = (
        F.when(
            is_created,
            concat_parts("CREATE TABLE ", name, " (", F.col("definitions"), ");"),
        )
        .when(is_dropped, concat_parts("DROP TABLE ", name, ";"))
        .otherwise(concat_parts("ALTER TABLE ", name, " ", F.col("actions"), ";"))
    )
    return tables.filter("actions IS NOT NULL OR untyped_columns > 0").select(
        *TABLE_KEY, status.alias("status"), "untyped_columns", ddl.alias("ddl")
    )


def _join_in_column_order(text: Column) -> Column:
    return ordered_string_agg(text, "position", "column_name")


def _alter_column_actions(old: Column, new: Column) -> Column:
    """Build the ALTER TABLE actions for one column, or null if there are none.

    A default might not cast to the new type, so it is dropped first and set again afterwards.
    """
    name = quote_identifier("column_name", '"')
    alter_prefix = concat_parts("ALTER COLUMN ", name)
    type_changed = new["type"].isNotNull() & ~new["type"].eqNullSafe(old["type"])
    drops_default = old["default"].isNotNull() & (
        type_changed | new["default"].isNull()
    )
    sets_default = type_changed | ~new["default"].eqNullSafe(old["default"])
    nullability_clause = F.when(new["required"], " SET NOT NULL").otherwise(
        " DROP NOT NULL"
    )
    actions = F.concat_ws(
        ", ",
        F.when(drops_default, concat_parts(alter_prefix, " DROP DEFAULT")),
        F.when(type_changed, concat_parts(alter_prefix, " TYPE ", new["type"])),
        F.when(
            sets_default, concat_parts(alter_prefix, " SET DEFAULT ", new["default"])
        ),
        F.when(
            new["required"] != old["required"],
            concat_parts(alter_prefix, nullability_clause),
        ),
    )
    return (
        F.when(old.isNull(), concat_parts("ADD COLUMN ", new["text"]))
        .when(new.isNull(), concat_parts("DROP COLUMN ", name))
        .otherwise(F.nullif(actions, F.lit("")))
    )
