"""PageRank."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.operators.graph.junctions import Graph, is_junction
from metatrail.operators.graph.messages import aggregate_messages, send_messages
from metatrail.operators.joins import skew_join
from metatrail.sources.scratch import IterationState, materialize

# Number of iterations between checkpoints of the scores.
_ITERATIONS_PER_PASS = 5

# Virtual node that holds the base score shared by all nodes.
_BASE_NODE = "base"


def page_rank(graph: Graph, iterations: int, damping: float) -> DataFrame:
    """Compute each node's PageRank ``score``. Dangling nodes distribute theirs to all nodes.

    A score is a shared base plus the contributions from incoming edges. The base is held in a
    virtual node, which makes each iteration a single sparse matrix-vector product.
    """
    if iterations < 0 or not 0 <= damping <= 1:
        raise ValueError("iterations must be at least 0 and damping between 0 and 1")
    nodes = graph.nodes.filter(~is_junction("node"))
    num_nodes = max(nodes.count(), 1)
    matrix = materialize(_build_transition_matrix(graph, damping, num_nodes))
    edges_to_junctions = matrix.filter(is_junction("target"))
    edges_to_nodes = matrix.filter(~is_junction("target"))
    weighted_sum = F.sum(F.col("weight") * F.col("value"))
    next_value = (
        weighted_sum + F.when(F.col("target") == _BASE_NODE, 1 / num_nodes).otherwise(0)
    ).alias("value")

    values = nodes.sparkSession.createDataFrame(
        pa.table({"node": [_BASE_NODE], "value": [1 / num_nodes]})
    )
    state = IterationState(values)
    # With junctions each iteration reads the values twice, so chaining them would double the plan.
    checkpoint_interval = 1 if graph.has_junctions else _ITERATIONS_PER_PASS
    for iteration in range(1, iterations + 1):
        if graph.has_junctions:
            values = values.union(
                aggregate_messages(
                    send_messages(values, edges_to_junctions), next_value
                )
            )
        values = aggregate_messages(send_messages(values, edges_to_nodes), next_value)
        if iteration % checkpoint_interval == 0 or iteration == iterations:
            state.advance(values)
            values = state.rows
    base_score = values.filter(F.col("node") == _BASE_NODE).select("value").scalar()
    return nodes.join(values, "node", "left").select(
        "node", (base_score + F.coalesce("value", F.lit(0.0))).alias("score")
    )


def _build_transition_matrix(graph: Graph, damping: float, num_nodes: int) -> DataFrame:
    """Return the ``weight`` of each source's value in each target's next value.

    A node's outgoing contribution includes its base score. Since scores sum to 1, the total
    contribution is subtracted from the next base, divided evenly across nodes.
    """
    degrees = graph.out_degrees().withColumnRenamed("node", "source")
    degree = F.nullif("degree", F.lit(0))
    is_junction_source = is_junction("source")
    share = F.when(is_junction_source, 1).otherwise(damping / degree)
    contributions = skew_join(
        graph.edges.filter("weight != 0"), degrees, "source", "left"
    ).select("source", "target", (F.col("weight") * share).alias("weight"))
    base_deductions = degrees.select(
        "source",
        F.lit(_BASE_NODE),
        F.when(degree > 0, -damping / num_nodes).otherwise(0),
    )
    score_sources = F.when(is_junction_source, F.array("source")).otherwise(
        F.array("source", F.lit(_BASE_NODE))
    )
    return (
        contributions.union(base_deductions)
        .withColumn("source", F.explode(score_sources))
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
