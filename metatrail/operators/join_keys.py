"""Infer relationships between tables from the join conditions in stored SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.functions import sql_text
from metatrail.operators.joins import disable_broadcast, skew_join
from metatrail.sources.scratch import materialize


def infer_join_keys(attributes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each pair of catalog columns equated in SQL, with its count of ``transformations``.

    Both columns must be qualified by a table alias, and their tables must differ. An alias is
    scoped to its whole SQL text, and is ignored if it refers to several tables there. Names are
    upper-cased and have no schema; side ``a`` is the table whose name sorts first.
    """
    sql = F.col("sql")
    queries = materialize(
        attributes.filter("code = 'sql' AND id_transformation IS NOT NULL")
        .filter(F.col("value_str").contains("="))
        .select("id_transformation", sql_text.bare_words("value_str").alias("sql"))
        .select(
            "id_transformation",
            F.monotonically_increasing_id().alias("query"),
            sql_text.alias_bindings(sql).alias("bindings"),
            sql_text.column_equalities(sql).alias("equalities"),
        )
    )
    aliases = (
        queries.select("query", F.inline("bindings"))
        .groupBy("query", "alias")
        .agg(F.when(F.min("table") == F.max("table"), F.min("table")).alias("table"))
    )
    pairs = queries.select("id_transformation", "query", F.inline("equalities"))
    for side in ("a", "b"):
        alias, column = (F.substring_index(side, ".", part) for part in (1, -1))
        resolved = disable_broadcast(pairs.withColumn("alias", alias)).join(
            aliases, ["query", "alias"]
        )
        pairs = resolved.withColumn(
            side, F.struct("table", column.alias("column"))
        ).drop("table")

    candidate_keys = (
        pairs.filter("a.table != b.table")
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.count_distinct("id_transformation").alias("transformations"))
        .select("a.*", "b.*", "transformations")
        .toDF("table_a", "column_a", "table_b", "column_b", "transformations")
    )
    catalog_columns = catalog.select(
        F.upper("table_name"), F.upper("column_name")
    ).distinct()
    valid_keys = candidate_keys
    for join_cols in (["table_a", "column_a"], ["table_b", "column_b"]):
        valid_keys = skew_join(
            valid_keys, catalog_columns.toDF(*join_cols), join_cols, "left_semi"
        )
    return valid_keys.select(candidate_keys.columns)
