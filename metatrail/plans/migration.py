"""Jobs that export the repository as a full snapshot or as independent migration packages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metatrail.functions.aggregates import row_count
from metatrail.operators import mentions, packages
from metatrail.sources import schemas
from metatrail.sources.output import Output
from metatrail.sources.tables import SourceTables

_REPOSITORY = (
    schemas.ATTRIBUTES,
    schemas.FLOW_ATTRIBUTES,
    schemas.STEP_LINKS,
    schemas.TRANSFORMATIONS,
    schemas.DIRECTORIES,
    schemas.CATALOG,
)


def repository_snapshot(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Take a point-in-time snapshot of the repository and catalog, usually from ``db:<connection>``.

    Writes ``snapshot``. Other jobs can use its current directory as their source to get consistent
    results without querying the database. Returns the row count and key range of each
    non-empty table.
    """
    source_dfs = SourceTables(spark, source).together(*_REPOSITORY)
    dfs_by_name = {table.name: df for table, df in zip(_REPOSITORY, source_dfs)}
    snapshot = SourceTables(
        spark, Output(spark, output).source("snapshot", dfs_by_name)
    )
    summaries = (
        snapshot.read(table)
        .groupBy(F.lit(table.name).alias("relation"))
        .agg(
            row_count().alias("row_count"),
            F.min(table.split_column).cast("string").alias("first_key"),
            F.max(table.split_column).cast("string").alias("last_key"),
        )
        for table in _REPOSITORY
    )
    return reduce(DataFrame.union, summaries)


def folder_migration_packages(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write one migration package per top-level directory and return cross-package table usage.

    ``directories``, ``transformations``, ``attributes``, ``links``, ``manifests`` and the
    ``statements`` text files are partitioned by ``package_id``, and statements also by schema.
    Package 0 holds objects with no top-level directory. Rows without a known transformation go to
    ``quarantined_attributes`` and ``quarantined_links``. The manifests are written last, after
    verifying that every repository row is either in exactly one package or quarantined.
    """
    tables = SourceTables(spark, source)
    out = Output(spark, output)

    def write_partitioned(name: str, df: DataFrame) -> DataFrame:
        rebalanced_df = df.hint("rebalance", "package_id")
        return out.table(name, rebalanced_df, folder_by=["package_id"]).select(
            df.columns
        )

    directories = write_partitioned(
        "directories", packages.assign_directory_packages(tables.directories)
    )
    _verify_row_count_and_checksum("directories", tables.directories, directories)
    transformations = packages.assign_transformation_packages(
        tables.transformations, directories
    )
    transformations = write_partitioned("transformations", transformations)
    _verify_row_count_and_checksum(
        "transformations", tables.transformations, transformations
    )
    for name, df in (
        ("attributes", tables.pooled_attributes),
        ("links", tables.step_links),
    ):
        assigned_df = packages.inherit_package(df, transformations, "id_transformation")
        packaged_df = out.table(
            name, assigned_df.filter("package_id IS NOT NULL"), folder_by=["package_id"]
        )
        orphan_df = packages.find_orphan_rows(df, transformations, "id_transformation")
        orphan_df = out.table(f"quarantined_{name}", orphan_df)
        _verify_row_count_and_checksum(name, df, packaged_df.unionByName(orphan_df))

    table_accesses = mentions.find_table_accesses(
        tables.pooled_attributes, tables.catalog
    )
    manifests = packages.manifests(table_accesses, transformations)
    partition_cols = ["package_id", "table_schema"]
    statements = packages.build_package_ddl(manifests, tables.catalog)
    out.statements(
        statements.hint("rebalance", *partition_cols), folder_by=partition_cols
    )
    return write_partitioned("manifests", manifests)


def _verify_row_count_and_checksum(
    name: str, source_df: DataFrame, written_df: DataFrame
) -> None:
    """Raise ``ValueError`` if the row counts or the checksums of the id (first) column differ."""
    checksum = F.sum(F.xxhash64(source_df.columns[0]).cast("decimal(38)"))
    expected, actual = (
        df.agg(row_count(), checksum).first() for df in (source_df, written_df)
    )
    if actual != expected:
        raise ValueError(
            f"the {actual[0]} {name} written are not the {expected[0]} that were read"
        )
