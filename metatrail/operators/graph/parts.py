"""Work out independent parts of a graph inside tasks, where a step along an edge costs no pass."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import row_count
from metatrail.operators.joins import skew_join, repartition_for_expansion
from metatrail.sources.scratch import ScratchTable, materialize

# The most edges of one part that a task takes, and the usual size of a bundle of parts.
MAX_EDGES = 200_000

AdjacencyMap = defaultdict[int, set[int]]


def label_small_subgraphs(edges: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Label the strong components of the small parts, and give back the edges of any others.

    Each of ``edges`` has its ``part``, and parts share no node. A ``label`` is one of the nodes of
    its component. A ``node`` that is a component by itself is left out.
    """
    stored = ScratchTable(edges, row_count())
    small, unsettled = stored.read(), None
    if stored.metric > MAX_EDGES:
        sizes = small.groupBy("part").count()
        large = ScratchTable(
            sizes.filter(F.col("count") > MAX_EDGES).select("part"), row_count()
        )
        if large.metric:
            unsettled = skew_join(small, large.read(), "part", "left_semi")
            small = skew_join(small, large.read(), "part", "left_anti")
    labels = small.selectExpr("source AS node", "source AS label").limit(0)
    if stored.metric:
        cores = edges.sparkSession.sparkContext.defaultParallelism
        bundles = max(math.ceil(stored.metric / MAX_EDGES), cores)
        dealt = small.withColumn("bundle", F.pmod(F.xxhash64("part"), F.lit(bundles)))
        bundled = repartition_for_expansion(dealt, "bundle").groupBy("bundle")
        labels = materialize(bundled.applyInArrow(_label_components, labels.schema))
    return labels, unsettled


def find_reachable(
    starts: Iterable[int], neighbours: AdjacencyMap, barred: set[int]
) -> set[int]:
    """The ``starts`` and all that they lead to without entering ``barred``."""
    reached = set(waiting := list(starts))
    while waiting:
        new = neighbours[waiting.pop()] - reached - barred
        reached |= new
        waiting += new
    return reached


def find_strongly_connected_components(
    onward: AdjacencyMap, back: AdjacencyMap
) -> Iterator[set[int]]:
    """Kosaraju's algorithm: search backwards from the nodes in the reverse order of finishing."""
    finished = []
    entered = set()
    waiting = [(node, False) for node in onward]
    while waiting:
        node, is_finished = waiting.pop()
        if is_finished:
            finished.append(node)
        elif node not in entered:
            entered.add(node)
            waiting += [(node, True), *((target, False) for target in onward[node])]
    grouped = set()
    for node in reversed(finished):
        if node not in grouped:
            group = find_reachable([node], back, grouped)
            grouped |= group
            yield group


def _label_components(edges: pa.Table) -> pa.Table:
    """A node of any type goes by the first place that it has among the ends of the edges."""
    ends = pa.chunked_array(edges["source"].chunks + edges["target"].chunks)
    places = {}
    numbers = [
        places.setdefault(repr(end), place)
        for place, end in enumerate(ends.to_pylist())
    ]
    onward, back = defaultdict(set), defaultdict(set)
    for source, target in zip(numbers, numbers[len(edges) :]):
        onward[source].add(target)
        back[target].add(source)
    nodes, labels = [], []
    for group in find_strongly_connected_components(onward, back):
        if len(group) > 1:
            nodes += group
            labels += [min(group)] * len(group)
    columns = [ends.take(pa.array(chosen, pa.int64())) for chosen in (nodes, labels)]
    return pa.table(columns, names=["node", "label"])
