"""Weakly and strongly connected components, each named after its smallest node."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import row_count
from metatrail.operators.graph.junctions import Graph, is_junction
from metatrail.operators.graph.messages import (
    to_bidirectional_edges,
    aggregate_messages,
    send_messages,
    propagate_values,
)
from metatrail.operators.graph.parts import label_small_subgraphs
from metatrail.operators.graph.peeling import between_cycles
from metatrail.operators.joins import skew_join, with_group_aggregates
from metatrail.sources.scratch import IterationState, materialize

# Maximum number of hops between a node and the node it merges into in one iteration.
_MERGE_RADIUS = 5


def connected_groups(graph: Graph) -> DataFrame:
    """Return each node with its weakly connected component's ``group_name`` and ``group_size``."""
    return _assign_group_names(label_connected_components(graph.edges))


def label_connected_components(
    input_edges: DataFrame, radius: int = _MERGE_RADIUS
) -> DataFrame:
    """Assign each ``node`` a ``label`` that identifies its connected component.

    ``input_edges`` is a materialized table of ``source`` and ``target``. Each iteration contracts
    the graph by merging every node into the one with the lowest pseudo-random rank within
    ``radius`` hops, so even a long chain takes a logarithmic number of iterations.
    """
    merges = []
    remaining = IterationState(input_edges)
    for seed in count():
        edges = to_bidirectional_edges(remaining.rows)
        min_rank = F.min(F.least("lowest", _with_random_rank("target", seed))).alias(
            "lowest"
        )
        local_minima = aggregate_messages(
            edges.withColumn("lowest", _with_random_rank("source", seed)), min_rank
        )
        for _ in range(radius - 1):
            local_minima = aggregate_messages(
                send_messages(local_minima, edges), min_rank
            )
        merges.append(
            materialize(local_minima.selectExpr("node", "lowest.node AS label"))
        )
        contracted = _with_endpoint_labels(remaining.rows, merges[-1]).selectExpr(
            "least(source_label, target_label) AS source",
            "greatest(source_label, target_label) AS target",
        )
        if not remaining.advance(
            contracted.filter("source != target").distinct(), row_count()
        ):
            break
    return reduce(lambda acc, labels: _relabel(labels, acc), reversed(merges))


def cyclic_groups(graph: Graph) -> DataFrame:
    """Return nodes on cycles with their strong component's ``group_name`` and ``group_size``."""
    return _assign_group_names(label_strongly_connected_components(graph.edges)).filter(
        F.col("group_size") > 1
    )


def label_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` on a cycle a member of its strongly connected component as ``label``.

    Some nodes that are not on a cycle may be labelled too.

    Label propagation finds each node's lowest-ranked ancestor and descendant. If they are equal,
    the node's component is resolved. Other nodes can share a component only if they match on both,
    which partitions the graph into independent subgraphs. Small subgraphs are solved locally within
    tasks (Slota et al. 2014), and only large ones need another iteration.
    """
    is_resolved = F.col("upstream") == F.col("downstream")
    labels = edges.selectExpr("source AS node", "source AS label").limit(0)
    remaining = IterationState(edges)
    for seed in count():
        candidates = between_cycles(remaining.rows)
        trimmed = _filter_intra_label_edges(
            remaining.rows, candidates.withColumn("label", F.lit(0))
        )
        if not remaining.advance(trimmed, row_count()):
            break
        min_ranks = materialize(_propagate_min_ranks(candidates, remaining.rows, seed))
        unresolved_nodes = min_ranks.filter(~is_resolved).select(
            "node", F.xxhash64("upstream", "downstream")
        )
        local_labels, pending_edges = label_small_subgraphs(
            _filter_intra_label_edges(remaining.rows, unresolved_nodes)
        )
        labels = labels.union(
            min_ranks.filter(is_resolved).select("node", "upstream.node")
        ).union(local_labels)
        if pending_edges is None:
            break
        remaining.advance(pending_edges)
    return labels


def _with_random_rank(node: str, seed: int) -> Column:
    """Build a (rank, node) struct whose pseudo-random rank is deterministic across task retries."""
    return F.struct(
        F.xxhash64(F.lit(seed), node).alias("rank"), F.col(node).alias("node")
    )


def _with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``source_label`` and ``target_label``, dropping edges with an unlabelled endpoint."""
    for endpoint in ("source", "target"):
        edges = skew_join(edges, labels.toDF(endpoint, f"{endpoint}_label"), endpoint)
    return edges


def _relabel(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Replace each label with its entry in ``label_mapping``, if it has one."""
    joined = skew_join(
        labels, label_mapping.toDF("label", "next_label"), "label", "left"
    )
    return joined.select("node", F.coalesce("next_label", "label").alias("label"))


def _assign_group_names(labels: DataFrame) -> DataFrame:
    members = labels.filter(~is_junction("node"))
    named = with_group_aggregates(
        members, ["label"], group_name=F.min("node"), group_size=row_count()
    )
    return named.drop("label")


def _filter_intra_label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep edges between distinct nodes with the same label, and return that label as ``part``."""
    labelled = _with_endpoint_labels(edges.filter("source != target"), labels)
    internal_edges = labelled.filter("source_label = target_label")
    return internal_edges.selectExpr("source", "target", "source_label AS part")


def _propagate_min_ranks(nodes: DataFrame, edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's lowest-ranked ``upstream`` and ``downstream`` node, including itself."""
    is_forward = F.col("forward")
    messages = {
        "upstream": F.when(is_forward, F.col("upstream")),
        "downstream": F.when(~is_forward, F.col("downstream")),
    }
    initial_ranks = nodes.withColumns(
        dict.fromkeys(messages, _with_random_rank("node", seed))
    )
    return propagate_values(
        initial_ranks, to_bidirectional_edges(edges), messages, F.min
    )
