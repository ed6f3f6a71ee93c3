import numpy as np
import pytest

from metatrail.llm import jobs, jobs_sql, neighbours, regions, vantage_tree
from metatrail.llm.neighbours import RELAXATION, find_neighbours
from metatrail.llm.vantage_tree import VantagePointTree
from metatrail.llm.vectors import GridConfig, read_embeddings
from tests.llm.support import INVALID_VECTORS, embeddings, with_colliding_columns
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    run_sql,
    settings,
)

RNG = np.random.default_rng(5)
VECTORS = {
    "on a sphere": (lambda x: x / np.linalg.norm(x, axis=1)[:, None])(
        RNG.normal(size=(4000, 4))
    ),
    "of many lengths": RNG.normal(size=(900, 12)) * RNG.lognormal(0, 2, size=(900, 1)),
    "with ties and copies": np.insert(RNG.integers(-1, 2, size=(900, 4)), 0, 1, axis=1)
    * 1.0,
}


def brute_force_top_k(vectors, query, k):
    return np.argsort(-(vectors * query).sum(axis=1), kind="stable")[:k].tolist()


def recall(actual, expected):
    return len(set(actual) & set(expected)) / len(expected)


@pytest.mark.parametrize("kind", VECTORS)
def test_exact_search_matches_brute_force(kind, monkeypatch):
    monkeypatch.setattr(vantage_tree, "_MAX_CONTENDERS", 500)
    vectors = VECTORS[kind]
    result = VantagePointTree(vectors, leaf_size=5).search(vectors[::9], 25)
    expected = [brute_force_top_k(vectors, query, 25) for query in vectors[::9]]
    assert result.vectors.reshape(-1, 25).tolist() == expected


def test_higher_relaxation_reduces_comparisons_within_error_bound():
    vectors = VECTORS["on a sphere"]
    tree = VantagePointTree(vectors, leaf_size=32)
    factors = (1, RELAXATION, 8)
    exact, default, relaxed = (
        tree.search(vectors[::20], 10, factor) for factor in factors
    )
    assert (
        relaxed.compared < default.compared < exact.compared < 0.1 * 200 * len(vectors)
    )
    pairs = [
        list(zip(result.queries, result.vectors))
        for result in (exact, default, relaxed)
    ]
    assert recall(pairs[2], pairs[0]) < 0.9 < recall(pairs[1], pairs[0])
    assert np.all(
        2 - 2 * default.scores <= RELAXATION**2 * (2 - 2 * exact.scores) + 1e-12
    )


def test_exact_job_matches_reference_sql(spark, sample_source):
    result_df = jobs.nearest_neighbours(spark, sample_source, relaxation=1.0)
    assert_matches_sql(result_df, sample_source, jobs_sql.TRUE_NEIGHBOURS)


def test_deep_trees_maintain_recall_on_sample_vectors(spark, large_source):
    df = read_embeddings(spark, large_source)
    actual = find_neighbours(df.filter("vec_id % 20 = 0"), df, leaf_size=4).collect()
    _, expected = run_sql(large_source, jobs_sql.TRUE_NEIGHBOURS)
    assert recall([row[::2] for row in actual], [row[::2] for row in expected]) >= 0.99


@pytest.fixture(params=[1000, 0], ids=["all shards", "by regions"])
def either_plan(monkeypatch, request):
    monkeypatch.setattr(neighbours, "MIN_ROUTED_SHARDS", request.param)


def test_handles_skewed_vectors_across_many_shards_and_blocks(spark, either_plan):
    vectors = VECTORS["with ties and copies"][:300].copy()
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    expected = [
        (query_id, rank, vec_id, float(vectors[query_id] @ vectors[vec_id]))
        for query_id in range(300)
        for top_k in [brute_force_top_k(vectors, vectors[query_id], 8)]
        for rank, vec_id in zip(
            range(1, 8), (vec_id for vec_id in top_k if vec_id != query_id)
        )
    ]
    with settings(spark, LARGE_DATA_CONF):
        result_df = find_neighbours(
            df, df, 7, 1.0, leaf_size=3, grid=GridConfig(400, 500)
        )
        assert_rows(result_df, expected)
        assert not {"CartesianProduct", "BroadcastExchange"} & set(
            get_executed_plan(result_df).split()
        )


@pytest.mark.parametrize(
    ("kind", "fewest", "most"), [("on a sphere", 1, 8), ("of many lengths", 0, 1)]
)
def test_routing_prunes_regions_without_losing_recall(
    spark, monkeypatch, kind, fewest, most
):
    vectors = VECTORS[kind].astype(np.float32).astype(float)
    df = embeddings(spark, enumerate(vectors.tolist()))
    query_ids = range(0, len(vectors), 10)
    grid = GridConfig((vectors.size + len(vectors)) // 12)
    visit_dfs = []
    original_visits = regions.VectorRegions.visits

    def record_visits(*args):
        visit_dfs.append(original_visits(*args))
        return visit_dfs[0]

    monkeypatch.setattr(regions.VectorRegions, "visits", record_visits)
    monkeypatch.setattr(neighbours, "MIN_ROUTED_SHARDS", 12)
    result_df = find_neighbours(df.filter("vec_id % 10 = 0"), df, 5, 1.0, grid=grid)
    expected = [
        (query_id, rank, vec_id)
        for query_id in query_ids
        for top_k in [brute_force_top_k(vectors, vectors[query_id], 6)]
        for rank, vec_id in zip(
            range(1, 6), (vec_id for vec_id in top_k if vec_id != query_id)
        )
    ]
    assert_rows(result_df.drop("score"), expected)
    # Twelve shards produce 48 regions.
    assert fewest <= visit_dfs[0].count() / len(query_ids) < most


def test_regions_cap_vantage_points_and_preserve_mixed_dimension_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(regions, "MAX_COMPONENTS", 12)
    vectors = [(vec_id, [0.0] * (vec_id % 6) + [1.0]) for vec_id in range(60)]
    assigned_rows = regions.VectorRegions(
        embeddings(spark, vectors), 1000
    ).rows.collect()
    assert sorted((row.vec_id, row.embedding) for row in assigned_rows) == vectors
    assert {-1} < {row.region for row in assigned_rows} <= {-1, 0, 1}


def test_ignores_invalid_vectors_and_deduplicates_ids(spark, either_plan):
    valid = [
        (1, [1, 0]),
        (1, [1, 0]),
        (2, [-2, 1]),
        (2, [5, 5]),
        (3, [0, 3]),
        (4, [1, 1, 1]),
    ]
    zero_norm = [(5, [0, -0.0]), (6, [])]
    df = with_colliding_columns(embeddings(spark, valid + zero_norm + INVALID_VECTORS))
    expected = [(1, 3, 0), (1, 2, -2), (2, 3, 3), (2, 1, -2), (3, 2, 3), (3, 1, 0)]
    assert_rows(find_neighbours(df, df).drop("rank"), expected)
    assert_rows(find_neighbours(df, df, grid=GridConfig(5, 5)).drop("rank"), expected)
    assert_rows(find_neighbours(df, df.limit(0)), [])


def test_relaxed_search_returns_same_rows_with_and_without_routing(spark, monkeypatch):
    df = embeddings(spark, enumerate(VECTORS["on a sphere"][:1500].tolist()))
    results = []
    for min_shards in (1000, 0):
        monkeypatch.setattr(neighbours, "MIN_ROUTED_SHARDS", min_shards)
        relaxed_df = find_neighbours(
            df.filter("vec_id % 10 = 0"), df, 5, 8.0, 8, GridConfig(2500)
        )
        results.append(sorted(relaxed_df.collect()))
    assert len(results[0]) == 150 * 5 and results[0] == results[1]
