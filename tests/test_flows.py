"""Check in-task and join-based flow results against brute force, and pass counts on chains."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from metatrail.operators import wiring
from metatrail.operators.wiring import find_wiring_problems
from metatrail.sources.schemas import ATTRIBUTES, CATALOG, STEP_LINKS
from tests.support import (
    assert_rows,
    build_attribute_rows,
    get_executed_plan,
    create_df,
    settings,
    stored_plans,
)

FIELDS = ["A", "B", "C", "D"]
LOOKUP_COLUMNS = [("s", "known", field, 1) for field in FIELDS[:2]]
STEP_TYPES = ["input", "output", "output", "lookup", "rename", "rename", "note"]


def generate_random_flow(seed, size):
    """Generate chains of (type, field, field) steps with branches, cycles and dangling links."""
    rng = random.Random(seed)
    steps = [(rng.choice(STEP_TYPES), *rng.sample(FIELDS, 2)) for _ in range(size)]
    links = {pair for pair in pairwise(range(size)) if rng.random() < 0.8}
    for step_id in rng.sample(range(size), size // 4):
        links.add((step_id, step_id + rng.randrange(-3, 5)))
    cycle_steps = [("output", "A", "B"), ("rename", "B", "A"), ("input", "B", "C")]
    return [*steps, *cycle_steps], links | set(
        pairwise([size, size + 1, size + 2, size])
    ) | {(-1, 0)}


FLOWS = {
    flow_id: generate_random_flow(flow_id, size)
    for flow_id, size in enumerate([4, 8, 8, 16, 16, 30, 30])
}


def create_flow_dfs(spark, flows_by_id):
    def get_step_attributes(step_id, step_type, first_field, second_field):
        return {
            "input": [
                ("sql", f"select t.{first_field}, t.{second_field} from t{step_id} t")
            ],
            "output": [("table", "target"), ("column_name", first_field)],
            "lookup": [("lookup_table", "known")],
            "rename": [("field_name", first_field), ("field_rename", second_field)],
            "note": [("note", "")],
        }[step_type]

    attributes = [
        (flow_id, *attribute, step_id)
        for flow_id, (steps, _) in flows_by_id.items()
        for step_id, step in enumerate(steps)
        for attribute in get_step_attributes(step_id, *step)
    ]
    links = [
        (0, flow_id, *link, True)
        for flow_id, (_, flow_links) in flows_by_id.items()
        for link in flow_links
    ]
    attributes = create_df(spark, ATTRIBUTES, build_attribute_rows(*attributes))
    return attributes, create_df(spark, STEP_LINKS, 2 * links)


def reference_flow_problems(steps, links):
    valid_links = {link for link in links if set(link) <= set(range(len(steps)))}
    reachable_pairs = set(valid_links)
    while (
        new_pairs := {
            (a, d) for a, b in reachable_pairs for c, d in valid_links if b == c
        }
        - reachable_pairs
    ):
        reachable_pairs |= new_pairs
    for step_id, (step_type, _, _) in enumerate(steps):
        upstream_types = {steps[a][0] for a, b in reachable_pairs if b == step_id}
        downstream_types = {steps[b][0] for a, b in reachable_pairs if a == step_id}
        problems = {
            "no_input": step_type == "output" and "input" not in upstream_types,
            "unused_input": step_type == "input" and "output" not in downstream_types,
            "in_loop": (step_id, step_id) in reachable_pairs,
            "broken_link": any(step_id in link for link in links - valid_links),
        }
        yield from (
            (step_id, problem) for problem, applies in problems.items() if applies
        )


def reference_source_fields(steps, links, output_step_id):
    """Trace an output field along every upstream path that repeats no (step, field) pair."""
    candidates = defaultdict(list)

    def trace_upstream(step_id, field, rename_count, visited):
        for upstream_id in (
            a for a, b in links if b == step_id and (a, field) not in visited
        ):
            step_type, first_field, second_field = dict(enumerate(steps)).get(
                upstream_id, ("missing", None, None)
            )
            next_visited = visited | {(upstream_id, field)}
            if step_type == "lookup" and field in FIELDS[:2]:
                candidates[1, "lookup", "KNOWN", field, upstream_id].append(
                    rename_count
                )
            if step_type == "input" and field in (first_field, second_field):
                candidates[0, "column", f"T{upstream_id}", field, upstream_id].append(
                    rename_count
                )
            elif step_type == "rename" and field == first_field:
                candidates[2, "renamed_away", None, None, None].append(rename_count)
            elif step_type == "rename" and field == second_field:
                trace_upstream(upstream_id, first_field, rename_count + 1, next_visited)
            else:
                trace_upstream(upstream_id, field, rename_count, next_visited)

    trace_upstream(output_step_id, steps[output_step_id][1], 0, set())
    best_rank = min((source[0] for source in candidates), default=None)
    sources = {
        (*source[1:4], min(candidates[source]))
        for source in candidates
        if source[0] == best_rank
    }
    return sources or {("unresolved", None, None, 0)}


def test_join_based_wiring_check_does_not_broadcast(spark):
    steps_df = create_df(
        spark,
        "id_transformation bigint, id_step bigint, is_input boolean, is_output boolean",
        [(7, 0, True, False), (7, 1, False, True), (7, 2, False, True)],
    )
    links_df = create_df(spark, STEP_LINKS, [(0, 7, 0, 1, True)])
    original_conf = spark.conf.getAll
    with stored_plans() as plans:
        problems_df = wiring._find_problems_with_joins(steps_df, links_df)
    assert_rows(problems_df, [(7, 2, "no_input")])
    assert "BroadcastExchange" not in "".join([*plans, get_executed_plan(problems_df)])
    assert spark.conf.getAll == original_conf
