"""Test that rows with a heavily skewed join key are distributed across tasks."""

import pytest
from pyspark.sql import functions as F

from metatrail.operators.joins import skew_join, tiled_join, with_group_aggregates
from tests.support import LARGE_DATA_CONF, get_executed_plan, count_rows, settings

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def small_thresholds(spark):
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, LARGE_DATA_CONF | thresholds):
        yield


@pytest.fixture
def skewed(spark):
    return spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        "if(id % 4 > 0, 0, id % 1000) AS key", "id"
    )


def _largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_group_aggregates_split_skewed_partitions_unlike_plain_join(skewed):
    assert _largest_task_share(skewed.join(skewed.groupBy("key").count(), "key")) > 0.7
    totals_df = with_group_aggregates(skewed, ["key"], size=F.count("id"))
    assert "skew=true" in get_executed_plan(totals_df)
    assert count_rows(totals_df) == count_rows(
        skewed.join(skewed.groupBy("key").count(), "key")
    )


def test_skew_join_splits_partitions_even_when_grouped_by_join_key(spark, skewed):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id % 7 AS value")
    grouped_df = skew_join(skewed, lookup_df, "key").groupBy("key").sum("id", "value")
    assert "skew=true" in get_executed_plan(grouped_df)


def test_tiled_join_emits_each_pair_once_and_balances_partitions(spark):
    left_df = spark.range(400).selectExpr(
        "if(id < 300, 0, nullif(id, 333)) AS k", "id AS a"
    )
    right_df = spark.range(350).selectExpr("if(id < 130, 0, id) AS k", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["k"], tile_side=20)
    assert count_rows(joined_df) == count_rows(left_df.join(right_df, "k"))
    assert _largest_task_share(joined_df) < 0.25
