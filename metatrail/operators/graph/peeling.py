"""Peel a graph by repeatedly removing nodes with zero in- or out-degree (Kahn 1962).

Each node tracks its remaining incoming (``before``) and outgoing (``after``) edges, and is removed
when either count reaches 0. It sends messages only on removal, so an edge carries at most one
message per direction, regardless of graph depth or how many nodes remain on cycles. Each pass
materializes only the nodes that it changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.operators.graph.messages import (
    STEPS_PER_PASS,
    SortedTable,
    to_bidirectional_edges,
    aggregate_messages,
    is_thin,
    send_messages,
)
from metatrail.operators.joins import skew_join
from metatrail.sources.scratch import ScratchTable, materialize

_IS_FREE = "least(before, after) = 0"
_ACTIVE = f"{_IS_FREE} AND NOT has_sent AS active"


def compute_longest_paths(edges: DataFrame, length: Column) -> DataFrame:
    """Return each ``node`` with its ``depth``, the length of the longest path to it.

    The depth is null for nodes on or downstream of a cycle. Every node must have a self-loop,
    which does not count as a cycle. ``length`` gives the length of each edge.
    """
    nodes = _peel(edges.select("source", "target", F.lit(True), length))
    return nodes.selectExpr("node", f"if({_IS_FREE}, depth, NULL) AS depth")


def between_cycles(edges: DataFrame) -> DataFrame:
    """Return each ``node`` left after repeatedly removing nodes with zero in- or out-degree."""
    bidirectional_edges = to_bidirectional_edges(
        edges.filter("source != target")
    ).withColumn("length", F.lit(0))
    return (
        _peel(bidirectional_edges, from_both_ends=True)
        .filter(f"NOT ({_IS_FREE})")
        .select("node")
    )


def _peel(edges: DataFrame, from_both_ends: bool = False) -> DataFrame:
    """Peel the graph and return the final state of every target node in ``edges``."""
    edges = edges.toDF("source", "target", "forward", "length")
    is_non_loop = F.expr("source != target")
    degrees = aggregate_messages(
        edges,
        F.count_if(is_non_loop & F.col("forward")).alias("before"),
        F.when(F.lit(from_both_ends), F.count_if(~F.col("forward"))).alias("after"),
    )
    sorted_edges = SortedTable(edges.filter(is_non_loop), "source")
    changed_nodes = degrees.selectExpr("*", "0 AS depth", "false AS has_sent", _ACTIVE)
    state_tables = []
    while True:
        frontier = SortedTable(changed_nodes, "node", F.col("active"))
        state_tables.append(frontier.table)
        states = ScratchTable.read_all(state_tables)
        if not frontier.count:
            return _get_latest_states(states)
        if is_thin(frontier, sorted_edges):
            nodes = _run_single_step(frontier, sorted_edges.rows, states)
        else:
            nodes = _run_multiple_steps(
                state_tables[0].read(), sorted_edges.rows, states
            )
        changed_nodes = nodes.filter("is_changed").drop("is_changed")


def _run_single_step(
    frontier: SortedTable, edges: DataFrame, states: DataFrame
) -> DataFrame:
    """Run one step, looking up state only for the frontier and its message recipients."""
    senders = frontier.rows.withColumn("is_changed", F.lit(True))
    messages = materialize(send_messages(senders, frontier.narrow(edges, "source")))
    affected_nodes = SortedTable(
        senders.select("node").union(messages.select("target")).distinct(), "node"
    )
    current_states = _get_latest_states(
        skew_join(
            affected_nodes.narrow(states, "node"),
            affected_nodes.rows,
            "node",
            "left_semi",
        )
    )
    return _receive(
        messages.unionByName(current_states.withColumnRenamed("node", "target"), True)
    )


def _run_multiple_steps(
    all_nodes: DataFrame, edges: DataFrame, states: DataFrame
) -> DataFrame:
    """Run several steps; nodes keep state via self-loops, and only active ones send along edges."""
    self_loops = all_nodes.selectExpr(
        "node AS source", "node AS target", "explode(array(true, false)) AS active"
    )
    routes = edges.withColumn("active", F.lit(True)).unionByName(self_loops, True)
    nodes = _get_latest_states(states).filter("NOT has_sent")
    for _ in range(STEPS_PER_PASS):
        senders = nodes.withColumnRenamed("node", "source")
        nodes = _receive(skew_join(routes, senders, ["source", "active"]))
    return nodes


def _receive(messages: DataFrame) -> DataFrame:
    """Apply incoming messages to each node's state.

    A message with a null ``forward`` is the node's own state. Nodes without one were already
    removed and are dropped.
    """
    aggregates = [
        "sum(if(forward IS NULL, before, -int(forward))) AS before",
        "sum(CASE WHEN forward IS NULL THEN after WHEN NOT forward THEN -1 END) AS after",
        "max(depth + nvl(length, 0)) AS depth",
        "max(has_sent OR active) FILTER (WHERE forward IS NULL) AS has_sent",
        "max(is_changed OR active) AS is_changed",
    ]
    nodes = aggregate_messages(messages, *map(F.expr, aggregates))
    return nodes.filter("has_sent IS NOT NULL").selectExpr("*", _ACTIVE)


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state of each node.

    Counts only decrease and the other fields only increase, so row order does not matter.
    """
    min_aggs = (F.min(name).alias(name) for name in ("before", "after"))
    max_aggs = (F.max(name).alias(name) for name in ("depth", "has_sent"))
    nodes = states.groupBy("node").agg(*min_aggs, *max_aggs)
    return nodes.selectExpr("*", "false AS is_changed", _ACTIVE)
