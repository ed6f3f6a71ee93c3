"""Find table references that name search and the lineage graph cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.functions import sql_text
from metatrail.functions.identifiers import extract_variable_names
from metatrail.operators.joins import skew_join
from metatrail.operators.mentions import distinct_table_names
from metatrail.operators.search import with_directory_id

# Attribute codes whose value is a table or schema name.
TABLE_REFERENCE_CODES = ("schema", "table", "lookup_schema", "lookup_table")


def summarize_variable_usage(attributes: DataFrame) -> DataFrame:
    """Count the attributes and transformations using each variable, and flag table references."""
    is_table_reference = F.coalesce(
        F.col("code").isin(*TABLE_REFERENCE_CODES), F.lit(False)
    )
    return (
        attributes.select(
            "id_step_attribute",
            "id_transformation",
            is_table_reference.alias("names_table"),
            F.explode(extract_variable_names(F.col("value_str"))).alias("variable"),
        )
        .groupBy("variable", "id_transformation")
        .agg(
            F.count_distinct("id_step_attribute").alias("attributes"),
            F.bool_or("names_table").alias("names_table"),
        )
        .groupBy("variable")
        .agg(
            F.sum("attributes").alias("attributes"),
            F.count("id_transformation").alias("transformations"),
            F.min("id_transformation").alias("first_transformation"),
            F.bool_or("names_table").alias("names_table"),
        )
    )


def find_script_effects(
    attributes: DataFrame, catalog: DataFrame, transformations: DataFrame
) -> DataFrame:
    """Find tables modified by SQL scripts, one row per table, transformation and ``effect``."""
    effects = (
        attributes.filter(
            (F.col("code") == "script") & F.isnotnull("id_transformation")
        )
        .withColumn("script", sql_text.cleaned("value_str"))
        .select(F.inline(sql_text.tables_changed(F.col("script"))), "id_transformation")
        .distinct()
    )
    catalog_tables = distinct_table_names(catalog).withColumn("in_catalog", F.lit(True))
    flagged = skew_join(effects, catalog_tables, "table_name", "left").fillna(
        False, ["in_catalog"]
    )
    return with_directory_id(flagged, transformations)
