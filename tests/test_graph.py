"""Compare the graph algorithms with brute-force results, using direct edges and junction nodes."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from metatrail.operators import graph
from metatrail.operators.graph import junctions, messages, parts, peeling
from metatrail.operators.graph.parts import MAX_EDGES
from tests.support import assert_rows, create_df, count_rows, stored_plans


def _generate_random_groups():
    """Generate overlapping groups with mostly forward edges, some cycles and a long chain."""
    rng = random.Random(3)
    groups = []
    for _ in range(25):
        midpoint = rng.randrange(4, 46)
        sources = rng.sample(range(midpoint - 4, midpoint + 1), rng.randrange(1, 4))
        groups.append(
            (sources, rng.sample(range(midpoint, midpoint + 5), rng.randrange(1, 4)))
        )
    groups += [
        ([0, 1, 2], [2, 3, 4]),
        ([0, 1], [3, 5]),
        ([0], [3]),
        ([7], [7]),
        ([5], [60]),
    ]
    groups += [
        ([40, 41, 42], [40, 41, 42, 43]),
        ([38], [34]),
        ([34], [38]),
        ([43], [80]),
    ]
    groups += [([n], [n + 1]) for n in [*range(60, 72), *range(80, 87)]] + [
        ([87], [80])
    ]
    return [
        ([f"N{n}" for n in reads], [f"N{n}" for n in writes])
        for reads, writes in groups
    ]


NODES = [f"N{number}" for number in range(90)]
GROUPS = _generate_random_groups()
EDGES = {
    (a, b) for sources, targets in GROUPS for a in sources for b in targets if a != b
}


def _build_graph(spark, nodes, groups):
    members = [
        (group_id, node, is_target)
        for group_id, sides in enumerate(groups)
        for is_target, side in zip([False, True], sides)
        for node in side
    ]
    return junctions.link_groups(
        create_df(spark, "node string", [(node,) for node in nodes]),
        create_df(spark, "group bigint, node string, is_target boolean", members),
    )


def _build_adjacency_list(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def _compute_hop_distances(start, adjacency):
    hops, frontier = {start: 0}, {start}
    while frontier := {b for a in frontier for b in adjacency[a]} - hops.keys():
        hops |= dict.fromkeys(frontier, max(hops.values()) + 1)
    return hops


REACHABLE_NODES = {
    node: set(_compute_hop_distances(node, _build_adjacency_list(EDGES)))
    for node in NODES
}
STRONG_COMPONENTS = {
    node: {other for other in REACHABLE_NODES[node] if node in REACHABLE_NODES[other]}
    for node in NODES
}


@pytest.fixture(scope="module", params=["single steps", "junctions", "direct"])
def tangle(spark, request):
    with pytest.MonkeyPatch.context() as patch:
        if request.param == "junctions":
            patch.setattr(junctions, "MAX_EDGES_PER_MEMBER", 0.7)
        input_graph = _build_graph(spark, NODES, GROUPS)
        assert input_graph.has_junctions == (request.param == "junctions")
        if request.param == "single steps":
            _force_single_hop_iterations(patch)
        if request.param == "direct":
            # Every cycle exceeds this edge limit, which forces join-based detection.
            patch.setattr(parts, "MAX_EDGES", 1)
        yield input_graph


def _force_single_hop_iterations(patch):
    patch.setattr(messages, "FEW_EDGES", 0)
    patch.setattr(messages, "EDGES_PER_SENDER", 0)


def test_shortest_hops_returns_smallest_predecessor(tangle):
    hops = _compute_hop_distances("N0", _build_adjacency_list(EDGES))
    expected = [
        (
            node,
            n,
            min(
                (a for a, b in EDGES if b == node and hops.get(a) == n - 1),
                default=None,
            ),
        )
        for node, n in hops.items()
    ]
    assert max(hops.values()) > 10
    assert_rows(graph.shortest_hops(tangle, F.lit("N0")), expected)


def test_shortest_hops_is_empty_for_unknown_start_node(tangle):
    assert_rows(graph.shortest_hops(tangle, F.lit("ELSEWHERE")), [])


def test_load_waves_follow_longest_path_and_stop_at_cycles(tangle):
    blocked = {
        downstream
        for node in NODES
        if len(STRONG_COMPONENTS[node]) > 1
        for downstream in REACHABLE_NODES[node]
    }
    waves = {node: 0 for node in NODES if node not in blocked}
    for _ in NODES:
        waves = {
            n: max((waves[a] + 1 for a, b in EDGES if b == n), default=0) for n in waves
        }
    assert blocked and "N2" in waves
    assert_rows(graph.load_waves(tangle), [(node, waves.get(node)) for node in NODES])


def test_connected_components_ignore_edge_direction(tangle):
    adjacency = _build_adjacency_list(EDGES | {(b, a) for a, b in EDGES})
    components = {node: _compute_hop_distances(node, adjacency) for node in NODES}
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert_rows(graph.connected_groups(tangle), expected)


def test_cyclic_groups_exclude_nodes_between_cycles(tangle):
    expected = [
        (node, min(scc), len(scc))
        for node, scc in STRONG_COMPONENTS.items()
        if len(scc) > 1
    ]
    assert len({label for _, label, _ in expected}) >= 3
    assert_rows(graph.cyclic_groups(tangle), expected)


def test_labels_small_subgraphs_and_returns_large_ones_unprocessed(spark, monkeypatch):
    monkeypatch.setattr(parts, "MAX_EDGES", len(EDGES))
    large_cycle_edges = [(f"R{n}", f"R{(n + 1) % 500}", 0) for n in range(500)]
    small_subgraph_edges = [
        (f"{a}/{part}", f"{b}/{part}", part) for a, b in EDGES for part in range(1, 20)
    ]
    edges_df = create_df(
        spark,
        "source string, target string, part int",
        large_cycle_edges + small_subgraph_edges,
    )
    labels_df, remaining_edges_df = parts.label_small_subgraphs(edges_df)
    nodes_by_label = _build_adjacency_list(
        (label, node) for node, label in labels_df.collect()
    )
    cyclic_components = [scc for scc in STRONG_COMPONENTS.values() if len(scc) > 1]
    expected = {
        frozenset(f"{n}/{part}" for n in scc)
        for scc in cyclic_components
        for part in range(1, 20)
    }
    assert set(map(frozenset, nodes_by_label.values())) == expected
    assert all(label in members for label, members in nodes_by_label.items())
    assert_rows(remaining_edges_df.select(edges_df.columns), large_cycle_edges)


def test_chained_cycles_are_resolved_in_one_iteration(spark, monkeypatch):
    # Restore the default: the tangle fixture keeps MAX_EDGES lowered until module teardown.
    monkeypatch.setattr(parts, "MAX_EDGES", MAX_EDGES)
    cycle_links = [
        ([f"{a}{n}"], [f"{b}{n}"]) for n in range(40) for a, b in ("AB", "BA")
    ]
    cross_links = [
        ([f"A{n}"], [f"A{downstream}" for downstream in range(n + 1, 40)])
        for n in range(39)
    ]
    input_graph = _build_graph(
        spark, [node for (node,), _ in cycle_links], cycle_links + cross_links
    )
    trim_calls = []

    def spy_trim(edges_df):
        trim_calls.append(edges_df)
        return peeling.between_cycles(edges_df)

    monkeypatch.setattr(graph.groups, "between_cycles", spy_trim)
    assert_rows(
        graph.cyclic_groups(input_graph),
        [(node, f"A{node[1:]}", 2) for (node,), _ in cycle_links],
    )
    assert len(trim_calls) == 1


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank(tangle, iterations):
    adjacency = _build_adjacency_list((b, a) for a, b in EDGES)
    scores = dict.fromkeys(NODES, 1 / len(NODES))
    for _ in range(iterations):
        previous_scores = scores
        scores = dict.fromkeys(NODES, 0.15 / len(NODES))
        for node, score in previous_scores.items():
            for target in (targets := adjacency[node] or NODES):
                scores[target] += 0.85 * score / len(targets)
    ranks_df = graph.page_rank(tangle.reversed(), iterations, 0.85)
    assert dict(ranks_df.collect()) == pytest.approx(scores, rel=1e-10)


def test_approximate_reach_is_exact_within_sketch_capacity(tangle):
    adjacency = _build_adjacency_list(EDGES)
    expected = [
        (node, len(adjacency[node]), len(REACHABLE_NODES[node]) - 1) for node in NODES
    ]
    assert_rows(graph.approximate_reach(tangle), expected)


def test_high_fanout_group_has_linear_edge_count_and_approximate_reach(spark):
    reads, writes = ([f"{side}{number}" for number in range(5000)] for side in "RW")
    reads = reads[:300]
    input_graph = _build_graph(
        spark, [*reads, *writes, "TOP"], [(reads, writes), (["TOP"], ["R1"])]
    )
    assert input_graph.edges.count() < 3 * (len(reads) + len(writes))
    reach = {
        node: counts for node, *counts in graph.approximate_reach(input_graph).collect()
    }
    assert reach["R7"] == [5000, pytest.approx(5000, rel=0.1)]
    assert reach["TOP"] == [1, pytest.approx(5001, rel=0.1)]
    assert reach["W7"] == [0, 0]


def test_long_chain_is_one_connected_component(spark):
    nodes = [f"N{number:04d}" for number in range(2000)]
    chain = _build_graph(spark, nodes, [([a], [b]) for a, b in zip(nodes, nodes[1:])])
    assert_rows(
        graph.connected_groups(chain), [(node, "N0000", 2000) for node in nodes]
    )


def test_small_frontier_avoids_shuffle_and_full_edge_scan(spark, monkeypatch):
    _force_single_hop_iterations(monkeypatch)
    input_graph = _build_graph(spark, NODES, GROUPS)
    with stored_plans() as plans:
        assert graph.shortest_hops(input_graph, F.lit("N70")).count() == 3
    hop_plans = [
        plan for plan in plans if "Join" in plan and "FileScan parquet [source" in plan
    ]
    assert len(hop_plans) == 3
    for node, plan in zip(["N70", "N71", "N72"], hop_plans):
        above_join, below_join = plan.split("BroadcastHashJoin")
        assert (
            "active" not in above_join
            and "Filter (" in below_join
            and "EqualTo(active,true)" in below_join
        )
        assert (
            f"GreaterThanOrEqual(source,{node})" in below_join
            and "Exchange hash" not in below_join
        )


@pytest.mark.parametrize("is_thin", [False, True])
def test_peeling_sends_one_message_per_edge_and_none_from_cycles(
    spark, monkeypatch, is_thin
):
    acyclic_edges = [(f"N{n}", f"N{n + 1}") for n in range(5)] + [
        ("N0", "N5"),
        ("N1", "N6"),
    ]
    edges_from_cycle = [("N6", "N7"), ("N7", "N6"), ("N7", "N8")]
    input_graph = _build_graph(
        spark, NODES[:9], [([a], [b]) for a, b in acyclic_edges + edges_from_cycle]
    )
    message_counts = Counter()
    original_receive = peeling._receive

    def spy_receive(messages_df):
        message_counts.update(
            count_rows(messages_df.filter("forward").select("source", "target"))
        )
        return original_receive(messages_df)

    monkeypatch.setattr(peeling, "_receive", spy_receive)
    if is_thin:
        _force_single_hop_iterations(monkeypatch)
    assert_rows(
        graph.load_waves(input_graph),
        [(f"N{n}", n if n < 6 else None) for n in range(9)],
    )
    assert message_counts == Counter(acyclic_edges)
