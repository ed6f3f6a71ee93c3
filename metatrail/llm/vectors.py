"""Vector tables and a distributed block nested-loop search over them.

Rows are hash-partitioned by id into *shards* and queries into *blocks*, both of bounded size, so
duplicate vectors or labels cause no skew. Each task searches one shard for one block and emits only
the top rows per query. When rows and queries have a *region*, each region gets its own shards and
blocks in proportion to its size.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metatrail.operators.joins import skew_join, repartition_for_expansion
from metatrail.sources.schemas import Table
from metatrail.sources.scratch import ScratchTable, materialize
from metatrail.sources.tables import SourceTables

EMBEDDINGS = Table(
    "embeddings",
    relation="public.embeddings",
    split_column="vec_id",
    columns={"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
)

ShardSearch = Callable[[pa.Table, pa.Table], list]


def read_embeddings(spark: SparkSession, source: str) -> DataFrame:
    return SourceTables(spark, source).read(EMBEDDINGS)


def select_valid_vectors(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``vec_id``, ``extra_cols`` and ``embedding``, dropping null or non-finite rows.

    Rows are deduplicated by id, keeping the smallest.
    """
    value_cols = [*extra_cols, "embedding"]
    return (
        rows.select("vec_id", *value_cols)
        .dropna()
        .where(F.forall("embedding", lambda component: F.abs(component) < math.inf))
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.struct(*value_cols)).alias("smallest"))
        .select("vec_id", "smallest.*")
    )


def store_vectors(rows: DataFrame) -> ScratchTable:
    """Write a scratch table whose metric is the total component count, plus one per row id."""
    return ScratchTable(rows, F.coalesce(F.sum(F.size("embedding") + 1), F.lit(1)))


def to_matrix(rows: pa.Table) -> np.ndarray:
    components = pc.list_flatten(rows["embedding"]).to_numpy()
    return components.reshape(len(rows), len(components) // len(rows))


@dataclass(frozen=True)
class GridConfig:
    """Target number of vector components per shard and per block, which bounds task memory."""

    shard_components: int = 1 << 22
    block_components: int = 1 << 20

    def search(
        self,
        queries: ScratchTable,
        rows: ScratchTable,
        search_shard: ShardSearch,
        schema_ddl: str,
    ) -> DataFrame:
        """Apply ``search_shard`` to every block and shard pair, with output schema ``schema_ddl``.

        Both inputs to ``search_shard`` are non-empty, sorted by id and of the same dimension.
        """
        parallelism = rows.read().sparkSession.sparkContext.defaultParallelism
        num_blocks = math.ceil(queries.metric / self.block_components)
        num_shards = math.ceil(
            max(rows.metric / self.shard_components, parallelism / num_blocks)
        )
        counts = {"shards": F.lit(num_shards), "blocks": F.lit(num_blocks)}
        inputs = (table.read().withColumns(counts) for table in (queries, rows))
        return _search_cells(*inputs, search_shard, schema_ddl)

    def search_regions(
        self,
        queries: DataFrame,
        rows: DataFrame,
        search_shard: ShardSearch,
        schema_ddl: str,
    ) -> DataFrame:
        """Like ``search``, but compare each query only with rows in the same ``region``."""

        def count_partitions(
            df: DataFrame, target_size: int, output_col: str
        ) -> DataFrame:
            num_partitions = F.ceil(F.sum(F.size("embedding") + 1) / target_size)
            return df.groupBy("region").agg(
                num_partitions.cast("int").alias(output_col)
            )

        blocks = count_partitions(queries, self.block_components, "blocks")
        counts = materialize(
            count_partitions(rows, self.shard_components, "shards").join(
                blocks, "region"
            )
        )
        inputs = (skew_join(df, counts, "region") for df in (queries, rows))
        return _search_cells(*inputs, search_shard, schema_ddl, "region")


def _search_cells(
    queries: DataFrame,
    rows: DataFrame,
    search_shard: ShardSearch,
    schema_ddl: str,
    *group_cols: str,
) -> DataFrame:
    """Search each grid cell. Both inputs must have ``shards`` and ``blocks`` count columns."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    cell_key = [*group_cols, "dimension", "shard", "block"]

    def group_by_cell(df: DataFrame, hash_col: str, replica_col: str) -> GroupedData:
        replicated = df.select(
            "*",
            F.size("embedding").alias("dimension"),
            F.pmod(F.xxhash64("vec_id"), f"{hash_col}s").cast("int").alias(hash_col),
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)).alias(
                replica_col
            ),
        )
        return repartition_for_expansion(
            replicated.drop("shards", "blocks"), *cell_key
        ).groupBy(cell_key)

    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(block) and len(shard)):
            return schema.empty_table()
        results = search_shard(block.sort_by("vec_id"), shard.sort_by("vec_id"))
        return pa.table(results, schema=schema)

    query_groups = group_by_cell(queries, "block", "shard")
    row_groups = group_by_cell(rows, "shard", "block")
    return query_groups.cogroup(row_groups).applyInArrow(search_cell, schema_ddl)
