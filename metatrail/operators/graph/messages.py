"""Pregel-style iterative message passing along graph edges.

Only the *frontier*, the nodes with pending updates, sends messages. It is materialized, so Spark
knows its size and broadcasts it when it is small. The edges are then neither shuffled nor sorted,
and because they are stored sorted by source, pages outside the frontier's key range are skipped.
A node's neighbours are never collected in one task: a shuffle join splits the edges of a
high-degree node across tasks, and messages are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.operators.joins import skew_join
from metatrail.sources.scratch import ScratchTable

# Running several steps before materializing saves jobs, but may shuffle all edges and nodes once.
# This is done while the edge count is small, either in absolute terms or relative to the frontier.
# Otherwise the frontier is *thin* (sparse), and every step is materialized.
STEPS_PER_PASS = 4
FEW_EDGES = 1_000_000
EDGES_PER_SENDER = 100


def send_messages(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one message per edge, carrying the state of the edge's source."""
    return skew_join(edges, state.withColumnRenamed("node", "source"), "source")


def aggregate_messages(
    messages: DataFrame, *aggregates: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Compute ``aggregates`` over the messages that each ``node`` receives."""
    return messages.groupBy(F.col("target").alias("node"), *per).agg(*aggregates)


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with ``forward`` marking the original one."""
    directions = "(source, target, true), (target AS source, source AS target, false)"
    return edges.selectExpr(f"inline(array({directions})) AS (source, target, forward)")


def propagate_values(
    initial_state: DataFrame,
    edges: DataFrame,
    values: Mapping[str, Column],
    merge: Callable[[Column], Column],
    convergence_metric: Callable[[Column], Column] = lambda value: value,
    per: Sequence[str] = (),
) -> DataFrame:
    """Propagate node values along edges until no value's ``convergence_metric`` changes.

    ``values`` maps the columns of ``initial_state`` to the expressions sent along each edge.
    ``merge`` is the aggregate that combines them, and must be idempotent. A node has separate
    values for each key in the ``per`` columns, which pass along edges unchanged. Each pass
    materializes only the nodes that it changed.
    """
    message_aggs = [merge(value).alias(name) for name, value in values.items()]
    state_aggs = [merge(F.col(name)).alias(name) for name in values]

    def changed_since(step: int) -> Column:
        def aggregate_metrics(rows: Column) -> Column:
            return F.struct(
                *(
                    convergence_metric(merge(F.when(rows, F.col(v)))).alias(v)
                    for v in values
                )
            )

        return aggregate_metrics(F.lit(True)) != aggregate_metrics(F.col("step") < step)

    edges = SortedTable(edges.filter("source != target"), "source")
    frontier = SortedTable(
        initial_state.withColumn("active", F.lit(True)), "node", F.col("active")
    )
    state_tables = [frontier.table]
    while frontier.count:
        steps = _expand_frontier(
            frontier,
            edges,
            lambda messages: aggregate_messages(messages, *message_aggs, per=per),
        )
        updates = reduce(DataFrame.unionByName, steps[1:])
        previous_state = ScratchTable.read_all(state_tables)
        if is_thin(frontier, edges):
            sorted_updates = SortedTable(updates, "node")
            updates = sorted_updates.rows
            previous_state = skew_join(
                sorted_updates.narrow(previous_state, "node"),
                updates.select("node"),
                "node",
                "left_semi",
            )
        # Updates received before the last step have already been propagated.
        is_unsent = changed_since(len(steps) - 1)
        changed_nodes = (
            updates.unionByName(
                previous_state.drop("active").withColumn("step", F.lit(0))
            )
            .groupBy("node", *per)
            .agg(*state_aggs, changed_since(1).alias("new"), is_unsent.alias("active"))
            .filter("new")
        )
        frontier = SortedTable(changed_nodes.drop("new"), "node", F.col("active"))
        state_tables.append(frontier.table)
    return ScratchTable.read_all(state_tables).groupBy("node", *per).agg(*state_aggs)


class SortedTable:
    """A materialized table, sorted by ``key`` within partitions.

    ``rows`` and ``count`` cover only the rows that match ``predicate``.
    """

    def __init__(
        self, rows: DataFrame, key: str, predicate: Column | bool = True
    ) -> None:
        matching_key = F.when(F.lit(predicate), F.col(key))
        key_stats = F.struct(
            F.count(matching_key), F.min(matching_key), F.max(matching_key)
        )
        self.table = ScratchTable(rows.sortWithinPartitions(key), key_stats)
        self.count, self._lowest, self._highest = self.table.metric
        self.rows = self.table.read().filter(F.lit(predicate))

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Filter ``df`` to rows whose ``key`` is within the key range of ``self.rows``."""
        return df.filter(F.col(key).between(self._lowest, self._highest))


def is_thin(frontier: SortedTable, edges: SortedTable) -> bool:
    return edges.count > max(FEW_EDGES, EDGES_PER_SENDER * frontier.count)


def _expand_frontier(
    frontier: SortedTable,
    edges: SortedTable,
    aggregate: Callable[[DataFrame], DataFrame],
) -> list[DataFrame]:
    """Return the frontier as ``step`` 0, followed by the nodes reached in each step of one pass."""
    steps = [frontier.rows.drop("active")]
    if is_thin(frontier, edges):
        steps.append(
            aggregate(send_messages(steps[0], frontier.narrow(edges.rows, "source")))
        )
    else:
        for _ in range(STEPS_PER_PASS):
            steps.append(aggregate(send_messages(steps[-1], edges.rows)))
    return [nodes.withColumn("step", F.lit(step)) for step, nodes in enumerate(steps)]
