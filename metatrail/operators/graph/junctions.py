"""Build a graph from groups in which every source feeds every target, without listing all pairs.

A transformation that reads and writes ten thousand tables each implies a hundred million edges.
Such a wide group is routed through a *junction*, a virtual node between its sources and its
targets. The graph size then stays roughly linear in the number of members, unless wide groups
share their sources in very many different combinations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import set_fingerprint
from metatrail.operators.joins import skew_join
from metatrail.sources.scratch import materialize

# A group is wide if it would have more than this many edges per member.
MAX_EDGES_PER_MEMBER = 16

# Node names are upper case, so this prefix cannot collide with them.
_JUNCTION_PREFIX = "junction"


@dataclass(frozen=True)
class Graph:
    """A graph of materialized ``edges``: distinct ``source``/``target`` pairs with a ``weight``.

    Two linked nodes are connected exactly once, directly or through a junction, by edges of
    weight 1. Every node also has a self-loop, which carries its state between iterations. The
    self-loop has weight 0, or -1 if a junction leads back to the node, so that weighted sums do
    not count a node as linked to itself.
    """

    edges: DataFrame
    has_junctions: bool

    @property
    def nodes(self) -> DataFrame:
        """All nodes, including junctions."""
        return self.edges.filter("source = target").select(
            F.col("source").alias("node")
        )

    def reversed(self) -> Graph:
        edges = self.edges.selectExpr("target AS source", "source AS target", "weight")
        return Graph(edges, self.has_junctions)

    def out_degrees(self) -> DataFrame:
        """Return each non-junction node's ``degree``: the number of other nodes it links to."""
        edges = self.edges.filter(~is_junction("source"))
        fan_out = F.lit(1)
        if self.has_junctions:
            junction_degrees = (
                self.edges.filter(is_junction("source"))
                .groupBy(F.col("source").alias("target"))
                .agg(F.sum("weight").alias("outlets"))
            )
            edges = skew_join(edges, junction_degrees, "target", "left")
            fan_out = F.coalesce("outlets", fan_out)
        degree = F.sum(F.col("weight") * fan_out)
        return edges.groupBy(F.col("source").alias("node")).agg(degree.alias("degree"))


def is_junction(node: str) -> Column:
    return F.col(node).startswith(_JUNCTION_PREFIX)


def link_groups(nodes: DataFrame, members: DataFrame) -> Graph:
    """Build a graph on ``nodes`` linking each group's sources to its targets, except themselves.

    ``members`` must be materialized, with distinct rows of ``group``, ``node`` and ``is_target``.
    """
    target_count = F.count_if("is_target")
    member_count = F.count("node")
    wide_groups = (
        members.groupBy("group")
        .agg(
            (target_count / member_count * (member_count - target_count)).alias(
                "edges_per_member"
            )
        )
        .filter(F.col("edges_per_member") > MAX_EDGES_PER_MEMBER)
    )
    has_junctions = not wide_groups.isEmpty()
    if has_junctions:
        narrow_pairs = _pairs(skew_join(members, wide_groups, "group", "left_anti"))
        wide_members = materialize(
            skew_join(members, wide_groups, "group", "left_semi")
        )
        edges = _with_junctions(narrow_pairs, wide_members)
    else:
        edges = _to_weighted_edges(_pairs(members), "source", "target", 1)
    edges = edges.unionByName(_to_weighted_edges(nodes, "node", "node", 0))
    distinct_edges = edges.groupBy("source", "target").agg(
        F.min("weight").alias("weight")
    )
    return Graph(materialize(distinct_edges), has_junctions)


def _split_sources_and_targets(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        members.filter("NOT is_target").selectExpr("group", "node AS source"),
        members.filter("is_target").selectExpr("group", "node AS target"),
    )


def _pairs(members: DataFrame) -> DataFrame:
    return (
        skew_join(*_split_sources_and_targets(members), "group")
        .filter("source != target")
        .drop("group")
    )


def _to_weighted_edges(
    rows: DataFrame, source: str, target: str, weight: int
) -> DataFrame:
    return rows.selectExpr(
        f"{source} AS source", f"{target} AS target", f"{weight} AS weight"
    )


def _with_junctions(pairs: DataFrame, wide_members: DataFrame) -> DataFrame:
    """Combine the direct edges in ``pairs`` with junction edges for the wide groups.

    Sources that belong to the same wide groups share one junction, which leads to the targets of
    all those groups. Each source thus has a single junction and reaches no target twice.
    """
    sources, targets = _split_sources_and_targets(wide_members)
    junction_name = F.concat(
        F.lit(_JUNCTION_PREFIX), F.to_json(set_fingerprint("group"))
    )
    in_edges = materialize(
        sources.groupBy("source").agg(junction_name.alias("junction"))
    )
    junction_groups = (
        skew_join(sources, in_edges, "source").select("junction", "group").distinct()
    )
    out_edges = materialize(
        skew_join(targets, junction_groups, "group").drop("group").distinct()
    )

    # If only one of a junction's sources is also its target, that source would form a false cycle,
    # so the first such source bypasses the junction. Any others form a real cycle with it.
    loopback_sources = in_edges.join(
        out_edges.withColumnRenamed("target", "source"), ["junction", "source"]
    )
    bypass_sources = loopback_sources.groupBy("junction").agg(
        F.min("source").alias("source")
    )
    in_edges = in_edges.join(bypass_sources, "source", "left_anti")
    loopback_sources = loopback_sources.join(bypass_sources, "source", "left_anti")
    bypass_pairs = skew_join(out_edges, bypass_sources, "junction").filter(
        "source != target"
    )

    direct_edges = skew_join(
        pairs.unionByName(bypass_pairs.drop("junction")), in_edges, "source", "left"
    )
    direct_edges = skew_join(
        direct_edges, out_edges, ["junction", "target"], "left_anti"
    )
    return (
        _to_weighted_edges(direct_edges, "source", "target", 1)
        .union(_to_weighted_edges(in_edges, "source", "junction", 1))
        .union(_to_weighted_edges(out_edges, "junction", "target", 1))
        .union(_to_weighted_edges(out_edges, "junction", "junction", 0))
        .union(_to_weighted_edges(loopback_sources, "source", "source", -1))
    )
