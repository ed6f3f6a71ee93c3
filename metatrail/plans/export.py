"""Jobs that generate DDL from the column catalog.

Unless noted otherwise, jobs with an output write their result to the ``tables`` table and the
newline-terminated statements to text files in ``statements``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metatrail.operators import comparison, ddl, search, steps
from metatrail.operators.ordering import sort_into_files
from metatrail.plans import defaults
from metatrail.sources import file_schemas
from metatrail.sources.output import Output
from metatrail.sources.prefilters import InListPrefilter
from metatrail.sources.schemas import CATALOG, EXPORT_LIST, TABLE_KEY
from metatrail.sources.scratch import ScratchTable
from metatrail.sources.tables import SourceTables, create_table_list

_EXPORT_STATUSES = ("ok", "untyped", "missing")


def ddl_export(
    spark: SparkSession,
    source: str,
    *,
    schema: str = defaults.CORE_SCHEMA,
    tables: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export one CREATE TABLE statement for each listed table of a schema.

    ``tables`` defaults to the source's export list. A table that is missing or has no typed
    column is reported by its ``status`` and does not stop the export.
    """
    job_output = Output(spark, output)
    catalog, export_list = _load_catalog_and_export_list(spark, source, schema, tables)
    counts = {
        status: F.count_if(F.col("status") == status) for status in _EXPORT_STATUSES
    }
    return job_output.script(
        ddl.build_ddl_for_tables(catalog, export_list, schema), counts
    )


def ddl_export_in_batches(
    spark: SparkSession,
    source: str,
    *,
    output: str,
    schema: str = defaults.CORE_SCHEMA,
    tables: Sequence[str] | None = None,
    batches: int = 16,
    stop_after: int | None = None,
) -> DataFrame:
    """Export the listed tables in resumable batches, skipping those saved by earlier runs.

    Pending tables are written to the ``finished`` table in up to ``batches`` atomic appends; each
    row holds a statement and doubles as its checkpoint. ``stop_after`` limits the batches per run.
    ``statements`` is published once no tables are pending; later runs write nothing.
    """
    if batches < 1:
        raise ValueError("there must be at least one batch")
    job_output = Output(spark, output)
    catalog, export_list = _load_catalog_and_export_list(spark, source, schema, tables)
    checkpoint_table = job_output.stored(
        "finished", "table_name string, ddl string, run_no int"
    )
    exported = checkpoint_table.read()
    last_run = exported.agg(F.max("run_no")).first()[0] or 0

    pending_tables = export_list.distinct().join(exported, "table_name", "left_anti")
    pending_batches = list(
        _split_by_hash_range(
            ddl.build_ddl_for_tables(catalog, pending_tables, schema), batches
        )
    )
    for batch in islice(pending_batches, stop_after):
        checkpoint_table.upsert(batch.withColumn("run_no", F.lit(last_run + 1)))
    exported = checkpoint_table.read()
    if stop_after is None or stop_after >= len(pending_batches):
        job_output.statements(
            exported, batch_id=last_run + 1 if pending_batches else last_run
        )
    return exported


def ddl_export_resume(
    spark: SparkSession,
    source: str,
    *,
    schema: str = defaults.CORE_SCHEMA,
    output: str | None = None,
) -> DataFrame:
    """Simulate a recovery: stop an export halfway, then resume it using only its checkpoint."""
    folder = Output(spark, output).folder
    ddl_export_in_batches(
        spark, source, output=folder, schema=schema, batches=2, stop_after=1
    )
    return ddl_export_in_batches(spark, source, output=folder, schema=schema, batches=1)


def ddl_export_all_schemas(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Dump the whole catalog as one script per schema, ordered by table name.

    Writes ``statements`` with one subfolder per schema, to be read in file-name order, and
    ``tables``, in which a table without a statement has a null ``ddl``.
    """
    job_output = Output(spark, output)
    counts = {"exported": F.count("ddl"), "without_ddl": F.count_if(F.isnull("ddl"))}
    exported = job_output.table(
        "tables", ddl.build_numbered_ddl(SourceTables(spark, source).catalog), counts
    )
    job_output.statements(
        sort_into_files(exported, TABLE_KEY), folder_by=["table_schema"]
    )
    return exported


def ddl_quoted_full(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Export every table with its schema, quoted identifiers, numeric precision and defaults."""
    return Output(spark, output).script(
        ddl.build_full_ddl(SourceTables(spark, source).catalog)
    )


def ddl_spark_types(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Export every table as Spark SQL DDL, counting the columns that fall back to STRING."""
    return Output(spark, output).script(
        ddl.build_spark_ddl(SourceTables(spark, source).catalog)
    )


def schema_alter_script(
    spark: SparkSession,
    source: str,
    *,
    core: str = defaults.CORE_SCHEMA,
    stage: str = defaults.STAGE_SCHEMA,
    output: str | None = None,
) -> DataFrame:
    """Write the ALTER TABLE statements that align staging with core, without executing them."""
    statements = comparison.build_alter_statements(
        SourceTables(spark, source).catalog, core, stage
    )
    return Output(spark, output).script(statements)


def search_then_ddl(
    spark: SparkSession,
    source: str,
    *,
    term: str = defaults.TABLE_NAME,
    mode: str = "contains",
    schema: str = defaults.CORE_SCHEMA,
    output: str | None = None,
) -> DataFrame:
    """Export DDL for the target tables of the transformations that match a search."""
    tables = SourceTables(spark, source)
    matching_ids = search.matching_transformation_ids(tables.attributes, term, mode)
    target_tables = steps.tables_written_by(tables.attributes, matching_ids)
    statements = ddl.build_ddl_by_folded_name(tables.catalog, target_tables, schema)
    return Output(spark, output).script(statements)


def file_catalog(
    spark: SparkSession,
    source: str,
    *,
    tables: Sequence[str] = defaults.FILE_TABLES,
    schema: str = "files",
) -> DataFrame:
    """Build a column catalog for Parquet tables, reading only their footers."""
    schemas = file_schemas.read_parquet_schemas(spark, source, tables)
    return file_schemas.schemas_to_catalog(spark, schemas, schema)


def ddl_from_file_schemas(
    spark: SparkSession, source: str, *, tables: Sequence[str] = defaults.FILE_TABLES
) -> DataFrame:
    """Render CREATE TABLE statements for Parquet tables, which have no information schema."""
    statements = ddl.build_plain_ddl(file_catalog(spark, source, tables=tables))
    return statements.select("table_name", F.col("column_count").cast("int"), "ddl")


def _load_catalog_and_export_list(
    spark: SparkSession, source: str, schema: str, names: Sequence[str] | None
) -> list[DataFrame]:
    """Load the catalog and export list, pushing explicit ``names`` down as a catalog filter."""
    source_tables = SourceTables(spark, source)
    catalog_spec = CATALOG.narrowed(table_schema=InListPrefilter([schema]))
    if names is None:
        return source_tables.together(catalog_spec, EXPORT_LIST)
    catalog = source_tables.read(
        catalog_spec.narrowed(table_name=InListPrefilter(names))
    )
    return [
        catalog.filter(F.col("table_name").isin(*names)),
        create_table_list(spark, names),
    ]


def _split_by_hash_range(statements: DataFrame, parts: int) -> Iterator[DataFrame]:
    """Split the rows into equal-width ranges of the table name hash, in ascending order."""
    hashed = statements.withColumn("place", F.xxhash64("table_name"))
    table = ScratchTable(
        hashed.sortWithinPartitions("place"), F.array(F.min("place"), F.max("place"))
    )
    min_hash, max_hash = table.metric
    if min_hash is None:
        return
    width = (max_hash - min_hash) // parts + 1
    for start in range(min_hash, max_hash + 1, width):
        yield table.read().filter(
            F.col("place").between(start, min(start + width - 1, max_hash))
        )
