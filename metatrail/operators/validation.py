"""Data quality rules for the catalog and the repository."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import row_count
from metatrail.functions.identifiers import needs_quotes
from metatrail.operators.joins import skew_join
from metatrail.sources.schemas import ROOT_DIRECTORY, TABLE_KEY
from metatrail.sources.scratch import materialize

# Placeholders that the information schema reports instead of a concrete data type.
PLACEHOLDER_TYPES = ("ARRAY", "USER-DEFINED")


def catalog_rule_names() -> list[str]:
    return list(_catalog_rules())


def check_catalog(catalog: DataFrame) -> DataFrame:
    """Add a ``rules`` column listing the rules that each catalog row violates, if any."""
    # Materialize the small set of collisions so that the join can avoid shuffling the catalog.
    collisions = materialize(_find_name_collisions(catalog, TABLE_KEY, "column_name"))
    return _with_collision_flag(catalog, "column_name", collisions).select(
        *catalog.columns, _violated_rules(_catalog_rules()).alias("rules")
    )


def repository_rule_names() -> list[str]:
    return [*_attribute_rules(), *_transformation_rules(), *_directory_rules()]


def check_repository(
    attributes: DataFrame, transformations: DataFrame, directories: DataFrame
) -> DataFrame:
    """Find broken references, duplicates and name collisions, one row per ``rule`` and ``object_id``."""
    transformation_ids = transformations.select("id_transformation")
    directory_ids = directories.select("id_directory")

    attribute_counts = attributes.groupBy("id_step_attribute", "id_transformation").agg(
        row_count().alias("copies")
    )
    attribute_counts = _with_link_flag(
        attribute_counts, "id_transformation", transformation_ids
    )

    collisions = _find_name_collisions(transformations, ["id_directory"], "name")
    flagged_transformations = _with_link_flag(
        _with_collision_flag(transformations, "name", collisions),
        "id_directory",
        directory_ids,
    )

    collisions = _find_name_collisions(
        directories, ["id_directory_parent"], "directory_name"
    )
    flagged_directories = _with_collision_flag(
        directories, "directory_name", collisions
    )
    flagged_directories = _with_link_flag(
        flagged_directories, "id_directory_parent", directory_ids
    )

    return (
        _explode_violations(attribute_counts, "id_step_attribute", _attribute_rules())
        .unionByName(
            _explode_violations(
                flagged_transformations, "id_transformation", _transformation_rules()
            )
        )
        .unionByName(
            _explode_violations(flagged_directories, "id_directory", _directory_rules())
        )
    )


def _catalog_rules() -> dict[str, Column]:
    data_type = F.col("data_type")
    is_nullable = F.col("is_nullable")
    return {
        "no_type": data_type.isNull() | (data_type == ""),
        "placeholder_type": data_type.isin(*PLACEHOLDER_TYPES),
        "bad_flag": is_nullable.isNull() | ~is_nullable.isin("YES", "NO"),
        "column_needs_quotes": needs_quotes(F.col("column_name")),
        "table_needs_quotes": needs_quotes(F.col("table_name")),
        "case_clash": F.col("clashes"),
    }


def _attribute_rules() -> dict[str, Column]:
    transformation_id = F.col("id_transformation")
    return {
        "attribute_repeated": F.col("copies") > 1,
        "attribute_no_owner": transformation_id.isNull(),
        "attribute_unknown_owner": transformation_id.isNotNull() & F.isnull("linked"),
    }


def _transformation_rules() -> dict[str, Column]:
    directory_id = F.col("id_directory")
    return {
        "transformation_no_directory": directory_id.isNull(),
        "transformation_unknown_directory": (directory_id != ROOT_DIRECTORY)
        & F.isnull("linked"),
        "transformation_name_clash": F.col("clashes"),
    }


def _directory_rules() -> dict[str, Column]:
    parent_id = F.col("id_directory_parent")
    return {
        "directory_unknown_parent": (parent_id != ROOT_DIRECTORY) & F.isnull("linked"),
        "directory_own_parent": parent_id == F.col("id_directory"),
        "directory_name_clash": F.col("clashes"),
    }


def _violated_rules(rules: dict[str, Column]) -> Column:
    """Return an array of the names of the rules whose violation condition is true."""
    names = [
        F.when(is_violated, name).otherwise("") for name, is_violated in rules.items()
    ]
    return F.array_remove(F.array(*names), "")


def _explode_violations(
    df: DataFrame, id_col: str, rules: dict[str, Column]
) -> DataFrame:
    return df.select(
        F.explode(_violated_rules(rules)).alias("rule"),
        F.col(id_col).alias("object_id"),
    )


def _with_link_flag(df: DataFrame, foreign_key: str, ids: DataFrame) -> DataFrame:
    """Add ``linked``: true if ``foreign_key`` is in ``ids``, else null. ``ids`` must be unique."""
    return skew_join(
        df, ids.toDF(foreign_key).withColumn("linked", F.lit(True)), foreign_key, "left"
    )


def _find_name_collisions(
    df: DataFrame, scope_cols: list[str], name_col: str
) -> DataFrame:
    """Return the upper-cased names that occur more than once within a ``scope_cols`` group."""
    grouped = df.groupBy(*scope_cols, F.upper(name_col).alias("folded_name"))
    return grouped.agg((row_count() > 1).alias("clashes")).filter("clashes")


def _with_collision_flag(
    df: DataFrame, name_col: str, collisions: DataFrame
) -> DataFrame:
    """Add ``clashes``: true for a name collision, else null. Null names and scopes never collide."""
    join_keys = collisions.drop("clashes").columns
    return skew_join(
        df.withColumn("folded_name", F.upper(name_col)), collisions, join_keys, "left"
    )
