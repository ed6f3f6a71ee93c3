"""Graph algorithms on DataFrames."""

from metatrail.operators.graph.groups import connected_groups, cyclic_groups
from metatrail.operators.graph.junctions import Graph, link_groups
from metatrail.operators.graph.rank import page_rank
from metatrail.operators.graph.reach import approximate_reach, load_waves, shortest_hops

__all__ = [
    "Graph",
    "approximate_reach",
    "connected_groups",
    "cyclic_groups",
    "link_groups",
    "load_waves",
    "page_rank",
    "shortest_hops",
]
