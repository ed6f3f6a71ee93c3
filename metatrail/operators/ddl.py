"""Generate CREATE TABLE statements for all catalog tables in a single aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import ordered_string_agg, row_count
from metatrail.functions.definitions import (
    full_column_definition,
    plain_column_definition,
    spark_column_definition,
    spark_type,
    concat_parts,
)
from metatrail.functions.identifiers import quote_identifier
from metatrail.operators.joins import skew_join
from metatrail.operators.ordering import running_counts
from metatrail.sources.schemas import TABLE_KEY


def filter_by_schema(catalog: DataFrame, schema: str) -> DataFrame:
    return catalog.filter(F.col("table_schema") == schema)


def build_plain_ddl(catalog: DataFrame) -> DataFrame:
    """Return each table's ``column_count`` and ``ddl``, with unquoted, unqualified names.

    Untyped columns are counted but not rendered; ``ddl`` is null if all columns are untyped.
    """
    return catalog.groupBy(TABLE_KEY).agg(
        row_count().alias("column_count"),
        _create_table_statement(F.col("table_name"), plain_column_definition()),
    )


def build_full_ddl(catalog: DataFrame) -> DataFrame:
    """Build each table's ``ddl`` with its schema, quoted names, numeric precision and defaults."""
    return catalog.groupBy(TABLE_KEY).agg(
        _create_table_statement(qualified_name('"'), full_column_definition())
    )


def build_spark_ddl(catalog: DataFrame) -> DataFrame:
    """Build each table's Spark SQL ``ddl`` and count the columns that fall back to string."""
    return catalog.groupBy(TABLE_KEY).agg(
        _create_table_statement(qualified_name("`"), spark_column_definition()),
        F.count_if(spark_type().isNull()).alias("fallback_columns"),
    )


def build_ddl_for_tables(
    catalog: DataFrame, tables: DataFrame, schema: str
) -> DataFrame:
    """Return the ``ddl`` and status (ok, untyped or missing) of ``tables`` in ``schema``."""
    table_names = tables.select("table_name").distinct()
    columns = skew_join(
        filter_by_schema(catalog, schema), table_names, "table_name", "left_semi"
    )
    return with_ddl_status(table_names, build_plain_ddl(columns))


def with_ddl_status(table_names: DataFrame, statements: DataFrame) -> DataFrame:
    """Add ``ddl`` and ``status`` to the distinct ``table_names``.

    ``statements`` is the output of ``build_plain_ddl`` for a single schema.
    """
    status = (
        F.when(F.col("column_count").isNull(), "missing")
        .when(F.col("ddl").isNull(), "untyped")
        .otherwise("ok")
    )
    return table_names.join(statements, "table_name", "left").select(
        "table_name", "ddl", status.alias("status")
    )


def build_ddl_by_folded_name(
    catalog: DataFrame, tables: DataFrame, schema: str
) -> DataFrame:
    """Build the ``ddl`` of each table in ``schema`` whose upper-cased name is in ``tables``.

    ``tables`` has one row per ``folded_name``; its other columns are passed through.
    """
    extra_cols = [name for name in tables.columns if name != "folded_name"]
    columns = filter_by_schema(catalog, schema).withColumn(
        "folded_name", F.upper("table_name")
    )
    return (
        skew_join(columns, tables, "folded_name")
        .groupBy("table_name", *extra_cols)
        .agg(_create_table_statement(F.col("table_name"), plain_column_definition()))
    )


def build_numbered_ddl(catalog: DataFrame) -> DataFrame:
    """Build each table's ``ddl`` and number the statements by table name within each schema."""
    has_ddl = F.col("ddl").isNotNull()
    statements = build_plain_ddl(catalog).drop("column_count")
    numbered = running_counts(
        statements, ["table_schema"], ["table_name"], so_far=has_ddl
    )
    return numbered.select(
        *TABLE_KEY, F.when(has_ddl, F.col("so_far")).alias("statement_no"), "ddl"
    )


def diff_ddl(tables: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the new ``ddl`` and status (created, changed, dropped or unchanged) of ``tables``."""
    old, new = F.col("old_ddl"), F.col("ddl")
    status = (
        F.when(new.eqNullSafe(old), "unchanged")
        .when(old.isNull(), "created")
        .when(new.isNull(), "dropped")
        .otherwise("changed")
    )
    return (
        tables.join(before.select(*TABLE_KEY, new.alias("old_ddl")), TABLE_KEY, "left")
        .join(after.select(*TABLE_KEY, "ddl"), TABLE_KEY, "left")
        .select(*TABLE_KEY, "ddl", status.alias("status"))
    )


def _create_table_statement(table_name: Column, definition: Column) -> Column:
    definitions = ordered_string_agg(definition, "ordinal_position", "column_name")
    return concat_parts("CREATE TABLE ", table_name, " (", definitions, ");").alias(
        "ddl"
    )


def qualified_name(quote: str) -> Column:
    return concat_parts(
        quote_identifier("table_schema", quote),
        ".",
        quote_identifier("table_name", quote),
    )
