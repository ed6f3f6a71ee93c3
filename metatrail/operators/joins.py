"""Skew-tolerant joins for data in which one key holds a large share of the rows.

None of them forces a broadcast: Spark broadcasts a side if it is under the session's size
threshold and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.sources.scratch import materialize

# A key that would produce more than TILE_SIZE ** 2 rows is split into tiles of that size.
TILE_SIZE = 1000


def skew_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution can split the hot keys of ``rows`` across tasks.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and no later
    step relies on the join's partitioning. That fails when ``other`` was just aggregated by the
    key, or the result is grouped by it next. Joining on the key and its hash avoids both cases.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    joined = rows.select("*", key_hash).join(
        other.select("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def with_group_aggregates(
    rows: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row, dropping rows with a null in ``group_cols``.

    A window function would move each group into a single task, so ``rows`` is read twice instead.
    """
    aggregated = rows.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return skew_join(rows, aggregated, group_cols)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side of the join with ``df`` is broadcast.

    Use this where Spark underestimates the size: it assumes that exploding rows does not increase
    their count, and that repetitive text is as small as its compressed files.
    """
    return df.hint("merge")


def repartition_for_expansion(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition ``rows`` before a step that multiplies the row count.

    The partition count is explicit, or Spark would coalesce the partitions while they are still
    small. Spark skips the shuffle if ``rows`` was just grouped by the same columns.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_side: int = TILE_SIZE
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to spread their output across tasks.

    Such a key has a small input and a large output, which adaptive query execution does not
    detect. Rows are therefore counted per key first, and each hot key is split into tiles that
    are joined in different tasks. Both sides are read twice.
    """
    tagged_keys = left.select(*on, F.lit(True).alias("_left")).union(
        right.select(*on, F.lit(False))
    )
    hot_keys = (
        tagged_keys.groupBy(*on)
        .agg(
            (F.count_if("_left") / tile_side).alias("_height"),
            (F.count_if(~F.col("_left")) / tile_side).alias("_width"),
        )
        .filter(F.col("_height") * F.col("_width") > 1)
    )
    if hot_keys.isEmpty():
        return skew_join(left, right, on)
    hot_keys = materialize(hot_keys)
    tile_key = [*on, "_height", "_width"]

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        num_salts, num_replicas = (
            F.coalesce(F.ceil(name), F.lit(1)) for name in (salt_col, replica_col)
        )
        salted = skew_join(df, hot_keys, on, "left").select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), num_salts).alias(salt_col),
            F.explode(F.sequence(F.lit(0), num_replicas - 1)).alias(replica_col),
        )
        return repartition_for_expansion(salted, *tile_key)

    joined = assign_tiles(left, "_height", "_width").join(
        assign_tiles(right, "_width", "_height"), tile_key
    )
    return joined.drop("_height", "_width")
