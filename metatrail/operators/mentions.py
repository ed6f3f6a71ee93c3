"""Match catalog tables to the transformations whose attributes mention them as whole words.

Names are compared in upper case and without their schema.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import row_count
from metatrail.functions.text import explode_words, is_word
from metatrail.operators.graph import Graph, link_groups
from metatrail.operators.joins import disable_broadcast, skew_join, tiled_join
from metatrail.operators.search import with_directory_id
from metatrail.operators.steps import step_attributes
from metatrail.sources.schemas import COLUMN_KEY, STEP_KEY, TABLE_KEY
from metatrail.sources.scratch import ScratchTable, materialize

# Attribute codes that identify the tables a step reads and writes.
READ_CODES = ("sql", "lookup_table")
WRITE_CODE = "table"

# Target number of step words that one task sorts and matches.
WORDS_PER_TASK = 250_000


def distinct_table_names(catalog: DataFrame) -> DataFrame:
    """Return the distinct upper-cased table names across all schemas."""
    return catalog.select(F.upper("table_name").alias("table_name")).distinct()


def build_cross_reference(
    attributes: DataFrame, catalog: DataFrame, transformations: DataFrame
) -> DataFrame:
    """Count the mentioning attributes per table and transformation, and flag reads and writes."""
    code = F.col("code")
    references = (
        _find_table_mentions(attributes, catalog)
        .groupBy("table_name", "id_transformation")
        .agg(
            F.count_distinct("id_step_attribute").alias("attributes"),
            (F.count_if(code == WRITE_CODE) > 0).alias("is_writer"),
            (F.count_if(code.isin(*READ_CODES)) > 0).alias("is_reader"),
        )
    )
    return with_directory_id(references, transformations)


def find_unreferenced_tables(attributes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the tables that no attribute mentions.

    ``searchable`` is false if the table name is not a single word and so could never match.
    """
    vocabulary = attributes.select(explode_words("value_str").alias("word")).distinct()
    tables = (
        catalog.groupBy(TABLE_KEY)
        .agg(row_count().alias("column_count"))
        .withColumn("word", F.upper("table_name"))
    )
    return skew_join(tables, vocabulary, "word", "left_anti").select(
        *TABLE_KEY, "column_count", is_word(F.col("word")).alias("searchable")
    )


def find_table_accesses(attributes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Materialize each transformation's distinct table accesses, with a ``writes`` flag."""
    code = F.col("code")
    return materialize(
        _find_table_mentions(
            attributes.filter(code.isin(*READ_CODES, WRITE_CODE)), catalog
        )
        .select("id_transformation", "table_name", (code == WRITE_CODE).alias("writes"))
        .distinct()
    )


def find_nearest_reads(accesses: DataFrame, reachable_tables: DataFrame) -> DataFrame:
    """For each transformation reading a reachable table, return the table with fewest ``hops``."""
    return (
        skew_join(accesses.filter("NOT writes"), reachable_tables, "table_name")
        .groupBy("id_transformation")
        .agg(
            F.min(F.struct("hops", F.col("table_name").alias("read_table"))).alias(
                "nearest"
            )
        )
        .select("id_transformation", "nearest.*")
    )


def build_lineage_graph(accesses: DataFrame, catalog: DataFrame) -> Graph:
    """Build a ``Graph`` over all tables with the same links as ``build_lineage_edges``."""
    return link_groups(
        distinct_table_names(catalog).toDF("node"),
        accesses.toDF("group", "node", "is_target"),
    )


def build_lineage_edges(accesses: DataFrame) -> DataFrame:
    """Build an edge from each table a transformation reads to each other table it writes."""
    table = F.col("table_name")
    reads = accesses.filter("NOT writes").select(
        "id_transformation", table.alias("source_table")
    )
    writes = accesses.filter("writes").select(
        "id_transformation", table.alias("target_table")
    )
    return (
        tiled_join(reads, writes, ["id_transformation"])
        .filter(F.col("source_table") != F.col("target_table"))
        .groupBy("source_table", "target_table")
        .agg(
            row_count().alias("transformations"),
            F.min("id_transformation").alias("first_transformation"),
        )
    )


def find_column_references(
    attributes: DataFrame, columns: DataFrame, transformations: DataFrame
) -> DataFrame:
    """For each of ``columns``, find transformations with steps mentioning both it and its table."""
    join_cols = ["table_word", "column_word"]
    columns = materialize(
        columns.withColumns(
            {"table_word": F.upper("table_name"), "column_word": F.upper("column_name")}
        )
    )
    step_counts = (
        _match_table_column_pairs(
            step_attributes(attributes), columns.select(join_cols).distinct()
        )
        .groupBy(*join_cols, "id_transformation")
        .agg(row_count().alias("step_count"))
    )
    references = skew_join(step_counts, columns, join_cols).select(
        *COLUMN_KEY, "id_transformation", "step_count"
    )
    return with_directory_id(references, transformations)


def _find_table_mentions(attributes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per mention of a catalog table in an attribute with a transformation ID."""
    words = attributes.filter(F.isnotnull("id_transformation")).select(
        "id_step_attribute",
        "id_transformation",
        "code",
        explode_words("value_str").alias("table_name"),
    )
    return skew_join(words, distinct_table_names(catalog), "table_name", "left_semi")


def _match_table_column_pairs(attributes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Match each step to the ``table_word``/``column_word`` pairs found among its words.

    For each step and table that it mentions, the lookup starts from the shorter list: either the
    table's requested columns or the step's words. This keeps wide tables and steps with many
    words from inflating the row count.

    Words compress so well that partitions sized by bytes would hold millions of them, so they are
    counted first and repartitioned by row count.
    """
    word_roles = (
        pairs.unpivot([], ["table_word", "column_word"], "role", "word")
        .groupBy("word")
        .agg(
            F.count_if(F.col("role") == "table_word").alias("table_columns"),
            F.bool_or(F.col("role") == "column_word").alias("is_column"),
        )
    )
    step_words = attributes.select(*STEP_KEY, explode_words("value_str").alias("word"))
    matched_words = ScratchTable(skew_join(step_words, word_roles, "word"), row_count())
    parallelism = attributes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(matched_words.metric / WORDS_PER_TASK), parallelism)

    def repartition_by_step(df: DataFrame, *extra_cols: str) -> DataFrame:
        return disable_broadcast(df.repartition(num_partitions, *STEP_KEY, *extra_cols))

    columns = (
        matched_words.read()
        .filter("is_column")
        .selectExpr(*STEP_KEY, "word AS column_word")
    )
    tables = matched_words.read().filter("table_columns > 0")
    tables = tables.selectExpr(*STEP_KEY, "word AS table_word", "table_columns")
    step_columns = repartition_by_step(columns).distinct()
    column_counts = step_columns.groupBy(STEP_KEY).agg(
        row_count().alias("step_columns")
    )
    step_tables = repartition_by_step(tables).distinct().join(column_counts, STEP_KEY)
    table_has_fewer_columns = F.col("table_columns") <= F.col("step_columns")
    matches_from_table = skew_join(
        step_tables.filter(table_has_fewer_columns), pairs, "table_word"
    )
    matches_from_table = repartition_by_step(matches_from_table, "column_word").join(
        repartition_by_step(columns, "column_word"),
        [*STEP_KEY, "column_word"],
        "left_semi",
    )
    matches_from_step = step_tables.filter(~table_has_fewer_columns).join(
        step_columns, STEP_KEY
    )
    matches_from_step = skew_join(
        matches_from_step, pairs, ["table_word", "column_word"], "left_semi"
    )
    return matches_from_table.unionByName(matches_from_step).select(
        *STEP_KEY, "table_word", "column_word"
    )
