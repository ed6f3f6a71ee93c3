"""Graph reachability: shortest paths, longest paths and reachable node counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.operators.graph.junctions import Graph, is_junction
from metatrail.operators.graph.messages import aggregate_messages, propagate_values
from metatrail.operators.graph.peeling import compute_longest_paths

# 2 ** 11 HyperLogLog registers give a standard error of about 2%. Small sets are counted exactly.
_REGISTERS_LOG2 = 11


def shortest_hops(graph: Graph, start_node: Column) -> DataFrame:
    """Return the nodes reachable from ``start_node`` with their minimum number of ``hops``.

    ``via`` is the predecessor on a shortest path, with ties going to the smallest node.
    """
    extended_path = F.struct(
        (F.col("way.hops") + 1).alias("hops"), F.col("source").alias("via")
    )
    path = F.when(_is_hop(), extended_path).otherwise(F.col("way"))
    initial_state = graph.nodes.filter(F.col("node") == start_node).selectExpr(
        "node", "(0 AS hops, string(NULL) AS via) AS way"
    )
    reachable = propagate_values(initial_state, graph.edges, {"way": path}, F.min)
    return reachable.filter(~is_junction("node")).select("node", "way.*")


def load_waves(graph: Graph) -> DataFrame:
    """Return each node's ``wave``: its longest-path depth, or null on or downstream of a cycle."""
    depths = compute_longest_paths(graph.edges, _is_hop().cast("int"))
    return depths.filter(~is_junction("node")).withColumnRenamed("depth", "wave")


def approximate_reach(graph: Graph) -> DataFrame:
    """Return each node's exact ``direct_targets`` count and estimated transitive ``reach``.

    Every node keeps a fixed-size HyperLogLog sketch of itself and its descendants, and sends it to
    its predecessors whenever it grows. The transitive closure is never built.
    """
    reversed_edges = graph.reversed().edges
    node_hash = F.when(~is_junction("source"), F.xxhash64("source"))
    initial_state = aggregate_messages(
        reversed_edges, F.hll_sketch_agg(node_hash, _REGISTERS_LOG2).alias("sketch")
    )
    sketches = propagate_values(
        initial_state,
        reversed_edges,
        {"sketch": F.col("sketch")},
        F.hll_union_agg,
        F.hll_sketch_estimate,
    )
    reach = F.greatest("degree", F.hll_sketch_estimate("sketch") - 1)
    return (
        graph.out_degrees()
        .join(sketches, "node")
        .select("node", F.col("degree").alias("direct_targets"), reach.alias("reach"))
    )


def _is_hop() -> Column:
    """Return whether an edge counts as a hop. A path through a junction counts once, on entry."""
    return ~is_junction("source")
