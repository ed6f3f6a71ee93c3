"""Validate the data flow between the steps of each transformation."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.operators.flows import solve_flows
from metatrail.operators.graph.chains import contract_chains
from metatrail.operators.graph.groups import label_strongly_connected_components
from metatrail.operators.graph.messages import (
    to_bidirectional_edges,
    aggregate_messages,
    send_messages,
    propagate_values,
)
from metatrail.operators.graph.parts import (
    AdjacencyMap,
    find_reachable,
    find_strongly_connected_components,
)
from metatrail.operators.joins import skew_join
from metatrail.operators.steps import link_edges, step_attributes, step_node
from metatrail.session import without_broadcasts
from metatrail.sources.schemas import STEP_KEY
from metatrail.sources.scratch import materialize

INPUT_CODES = ("sql", "file_path")
OUTPUT_CODE = "table"

_PROBLEM_CONDITIONS = {
    "no_input": "is_output AND is_fed IS NULL AND nvl(first_input > position, true)",
    "unused_input": "is_input AND is_used IS NULL AND nvl(last_output < position, true)",
    "in_loop": "is_circling",
    "broken_link": "is_broken",
}


def find_wiring_problems(attributes: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per step and ``problem``, traversing only enabled links between existing steps.

    ``no_input`` marks an output that no input reaches, and ``unused_input`` an input that reaches
    no output. ``in_loop`` marks a step in a cycle, and ``broken_link`` a step with an enabled link
    whose other endpoint is not a step of the same transformation.
    """
    code = F.col("code")
    steps = (
        step_attributes(attributes)
        .groupBy(STEP_KEY)
        .agg(
            F.bool_or(code.isin(*INPUT_CODES)).alias("is_input"),
            F.bool_or(code == OUTPUT_CODE).alias("is_output"),
        )
    )
    result_schema = "id_step bigint, problem string"
    return solve_flows(
        steps, links, result_schema, _find_problems_in_memory, _find_problems_with_joins
    )


def _find_problems_in_memory(
    steps: list[tuple], links: list[tuple]
) -> Iterator[tuple[int, str]]:
    step_ids = {step for step, _, _ in steps}
    broken_endpoints = set()
    successors = defaultdict(set)
    predecessors = defaultdict(set)
    for source, target in links:
        if source in step_ids and target in step_ids:
            successors[source].add(target)
            predecessors[target].add(source)
        else:
            broken_endpoints |= {source, target}
    inputs = {step for step, is_input, _ in steps if is_input}
    outputs = {step for step, _, is_output in steps if is_output}
    problems = {
        "no_input": outputs - find_reachable(inputs, successors, set()),
        "unused_input": inputs - find_reachable(outputs, predecessors, set()),
        "in_loop": _find_cycle_steps(successors, predecessors),
        "broken_link": broken_endpoints & step_ids,
    }
    return (
        (step, problem)
        for problem, affected_steps in problems.items()
        for step in affected_steps
    )


def _find_cycle_steps(
    successors: AdjacencyMap, predecessors: AdjacencyMap
) -> Iterator[int]:
    for component in find_strongly_connected_components(successors, predecessors):
        yield from (
            step for step in component if len(component) > 1 or step in successors[step]
        )


def _find_problems_with_joins(steps: DataFrame, links: DataFrame) -> DataFrame:
    """Find problems without broadcasts, as every pass joins tables as large as the transformation."""
    with without_broadcasts(steps.sparkSession):
        return materialize(_find_problems_with_chains(steps, links))


def _find_problems_with_chains(steps: DataFrame, links: DataFrame) -> DataFrame:
    """Find problems by contracting unbranched chains of steps.

    Positions determine reachability within a chain, so only the contracted graph is traversed.
    """
    steps = steps.withColumn("node", step_node())
    edges = link_edges(links)
    for endpoint in ("source", "target"):
        known_nodes = steps.select(
            F.col("node").alias(endpoint), F.lit(True).alias(f"has_{endpoint}")
        )
        edges = skew_join(edges, known_nodes, endpoint, "left")
    edges = materialize(edges)
    is_valid = F.isnotnull("has_source") & F.isnotnull("has_target")
    broken_endpoints = (
        edges.filter(~is_valid)
        .selectExpr("explode(array(source, target)) AS node")
        .distinct()
    )

    chains = contract_chains(edges.filter(is_valid).select("source", "target"))
    steps = steps.join(
        broken_endpoints.withColumn("is_broken", F.lit(True)), "node", "left"
    )
    steps = materialize(chains.locate(steps))
    problems = F.array(
        *(
            F.when(F.expr(condition), name)
            for name, condition in _PROBLEM_CONDITIONS.items()
        )
    )
    enriched_steps = skew_join(steps, _summarize_chains(steps, chains.edges), "chain")
    return enriched_steps.select(
        *STEP_KEY, F.explode(F.array_compact(problems)).alias("problem")
    )


def _summarize_chains(steps: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``chain`` with the positions of its ``first_input`` and ``last_output``.

    Three flags, each true or null, are derived from ``edges``: ``is_fed`` (reachable from an
    input), ``is_used`` (reaches an output) and ``is_circling`` (part of a cycle).
    """
    io_positions = steps.groupBy(F.col("chain").alias("node")).agg(
        F.expr("min(position) FILTER (WHERE is_input) AS first_input"),
        F.expr("max(position) FILTER (WHERE is_output) AS last_output"),
    )
    neighbor_flags = aggregate_messages(
        send_messages(io_positions, to_bidirectional_edges(edges)),
        F.expr(
            "max(true) FILTER (WHERE forward AND first_input IS NOT NULL) AS is_fed"
        ),
        F.expr(
            "max(true) FILTER (WHERE NOT forward AND last_output IS NOT NULL) AS is_used"
        ),
    )
    message_exprs = {
        "is_fed": F.expr("if(forward, is_fed, NULL)"),
        "is_used": F.expr("if(forward, NULL, is_used)"),
    }
    reachable = propagate_values(
        neighbor_flags.filter("is_fed OR is_used"),
        to_bidirectional_edges(edges),
        message_exprs,
        F.max,
    )
    scc_nodes = (
        label_strongly_connected_components(edges)
        .filter("node != label")
        .selectExpr("explode(array(node, label))")
    )
    cycle_nodes = scc_nodes.union(
        edges.filter("source = target").select("source")
    ).distinct()
    cycle_nodes = cycle_nodes.toDF("node").withColumn("is_circling", F.lit(True))
    summary = io_positions.join(reachable, "node", "left").join(
        cycle_nodes, "node", "left"
    )
    return summary.withColumnRenamed("node", "chain")
