"""Split the repository into one package per top-level folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.operators import ddl, tree
from metatrail.operators.joins import skew_join, with_group_aggregates
from metatrail.sources.schemas import ROOT_DIRECTORY, TABLE_KEY
from metatrail.sources.scratch import materialize


def assign_directory_packages(directories: DataFrame) -> DataFrame:
    """Add each folder's ``package_id``: its top-level folder, or the root if its path is broken."""
    top_folders = tree.find_top_folders(directories).withColumnRenamed(
        "top_directory", "package_id"
    )
    return directories.join(top_folders, "id_directory", "left").fillna(
        ROOT_DIRECTORY, ["package_id"]
    )


def assign_transformation_packages(
    transformations: DataFrame, directory_packages: DataFrame
) -> DataFrame:
    """Add the ``package_id`` of each transformation's folder, defaulting to the root."""
    assigned = inherit_package(transformations, directory_packages, "id_directory")
    return assigned.fillna(ROOT_DIRECTORY, ["package_id"])


def inherit_package(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Add the ``package_id`` of each row's parent, or null if the parent is unknown.

    The rows are shuffled once and never sorted, and the output partitions are sized for writing.
    """
    joined = skew_join(
        df, parents.select(key, "package_id").hint("shuffle_hash"), key, "left"
    )
    return joined.select(*df.columns, "package_id")


def find_orphan_rows(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the rows whose parent key is null or unmatched, with a null ``package_id``.

    The unmatched keys are found first. As long as there are few, ``df`` itself needs no shuffle.
    """
    referenced_keys = inherit_package(df.select(key).dropna().distinct(), parents, key)
    unmatched_keys = materialize(referenced_keys.filter("package_id IS NULL"))
    orphans = skew_join(df, unmatched_keys, key).select(*df.columns, "package_id")
    return orphans.unionByName(df.filter(F.isnull(key)), allowMissingColumns=True)


def manifests(accesses: DataFrame, transformation_packages: DataFrame) -> DataFrame:
    """Count each table's reading and writing transformations inside and outside each package."""
    package_counts = (
        skew_join(
            accesses,
            transformation_packages.select("id_transformation", "package_id"),
            "id_transformation",
        )
        .groupBy("package_id", "table_name")
        .agg(
            F.count_if(~F.col("writes")).alias("readers"),
            F.count_if("writes").alias("writers"),
        )
    )
    totals = {"all_readers": F.sum("readers"), "all_writers": F.sum("writers")}
    return with_group_aggregates(package_counts, ["table_name"], **totals).selectExpr(
        *package_counts.columns,
        "all_readers - readers AS outside_readers",
        "all_writers - writers AS outside_writers",
    )


def build_package_ddl(manifest_entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the ``ddl`` for every table in a package's manifest, in each schema containing it."""
    package_tables = manifest_entries.select(
        "package_id", F.col("table_name").alias("folded_name")
    )
    statements = ddl.build_plain_ddl(catalog).withColumn(
        "folded_name", F.upper("table_name")
    )
    return skew_join(package_tables, statements, "folded_name").select(
        "package_id", *TABLE_KEY, "ddl"
    )
