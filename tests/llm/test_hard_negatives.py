import math

import numpy as np
import pytest

from metatrail.llm import jobs, jobs_sql
from metatrail.llm.anchor_tree import rescore_candidates, build_spanning_tree
from metatrail.llm.hard_negatives import MiningConfig, mine_hard_negatives
from metatrail.llm.vectors import GridConfig
from tests.llm.support import INVALID_VECTORS, embeddings, with_colliding_columns
from tests.support import LARGE_DATA_CONF, assert_matches_sql, assert_rows, settings


def reference_triples(anchors, candidates, config):
    def quantise(vector):
        return [math.floor(config.scale * float(np.float32(x))) for x in vector]

    for anchor_id, anchor_vector, anchor_label in anchors:
        scores = {
            vec_id: sum(
                a * b for a, b in zip(quantise(anchor_vector), quantise(vector))
            )
            for vec_id, vector, _ in candidates
        }
        ranked = sorted(candidates, key=lambda row: (-scores[row[0]], row[0]))
        positive_ids = [
            vec_id
            for vec_id, _, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        for positive_id in positive_ids[: config.positives]:
            low = config.lowest_percent * scores[positive_id]
            high = config.highest_percent * scores[positive_id]
            negative_ids = [
                vec_id for vec_id, _, label in ranked if label != anchor_label
            ]
            hard_negative_ids = [
                vec_id for vec_id in negative_ids if low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative_id in enumerate(
                hard_negative_ids[: config.negatives], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, scores[
                    positive_id
                ], scores[negative_id]


def test_spanning_tree_connects_nearby_anchors():
    children, edge_lengths = build_spanning_tree(
        np.array([[10.0], [9], [31], [12], [30], [12]])
    )
    assert children == [[3, 1], [], [], [4, 5], [2], []]
    assert edge_lengths.tolist() == [0, 1, 1, 2, 18, 0]


@pytest.mark.parametrize("scale", [1, 1000, 3_000_000])
def test_bounds_prune_most_candidates_for_nearby_anchors_without_losing_matches(scale):
    rng = np.random.default_rng(scale)
    candidates = rng.integers(-100 * scale, 100 * scale, size=(2000, 8))
    anchors = candidates[rng.integers(4, size=200)] + rng.integers(
        -scale, scale + 1, size=(200, 8)
    )
    scores = anchors @ candidates.T
    top_scores = scores.max(axis=1).tolist()
    windows = [[(top // 2, top // 2 + top // 50), (top, top)] for top in top_scores]
    is_even = np.arange(2000) % 2 == 0
    rescored_counts = {}
    for anchor, indices, actual in rescore_candidates(
        anchors, candidates, windows, lambda _: is_even
    ):
        expected, rescored_counts[anchor] = scores[anchor], len(indices)
        assert actual.tolist() == expected[indices].tolist() and is_even[indices].all()
        for low, high in windows[anchor]:
            assert set(
                np.flatnonzero(is_even & (expected >= low) & (expected <= high))
            ) <= set(indices)
    assert (
        len(rescored_counts) == 200 and sum(rescored_counts.values()) < 0.1 * 200 * 1000
    )


def test_rejects_scores_that_overflow_64_bits():
    huge_vectors = np.array([[2**40]])
    with pytest.raises(ValueError, match="64 bits"):
        next(rescore_candidates(huge_vectors, huge_vectors, [[]], lambda _: True))


def test_job_matches_reference_sql(spark, large_source):
    triples_df = jobs.hard_negatives(spark, large_source)
    assert_matches_sql(triples_df, large_source, jobs_sql.HARD_NEGATIVES)


@pytest.mark.parametrize(
    "grid", [GridConfig(200, 90), GridConfig(50, 90)], ids=["one pass", "with a pilot"]
)
def test_matches_reference_across_shards_and_blocks_with_ties_and_label_skew(
    spark, grid
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(240, 3))
    labels = np.maximum(rng.integers(-3, 4, size=240), 0)
    vectors[::3] = vectors[0]
    rows = list(zip(range(240), vectors.tolist(), labels.tolist()))
    config = MiningConfig(
        positives=3, negatives=4, lowest_percent=20, highest_percent=100, scale=2
    )
    embeddings_df = embeddings(spark, rows)
    with settings(spark, LARGE_DATA_CONF):
        triples_df = mine_hard_negatives(
            embeddings_df.filter("vec_id % 4 = 0"), embeddings_df, config, grid
        )
        assert_rows(triples_df, reference_triples(rows[::4], rows, config))


def test_handles_rare_labels_mixed_label_types_and_underfilled_pilot_windows(spark):
    rng = np.random.default_rng(5)
    rows = list(
        zip(range(200), rng.normal(size=(200, 3)).tolist(), 2 * list(range(-50, 50)))
    )
    config = MiningConfig(negatives=6, lowest_percent=70, scale=8)
    embeddings_df = embeddings(spark, rows)
    anchors_df = embeddings_df.filter("vec_id % 2 = 0").withColumn(
        "label", embeddings_df["label"].cast("bigint")
    )
    triples_df = mine_hard_negatives(
        anchors_df, embeddings_df, config, GridConfig(50, 400)
    )
    assert_rows(triples_df, reference_triples(rows[::2], rows, config))


def test_invalid_rows_are_ignored_and_window_bounds_are_inclusive(spark):
    same_label = [
        (0, [1, 0], 0),
        (0, [1, 0], 0),
        (1, [10, 0], 0),
        (2, [0, 0], 0),
        (3, [-10, 0], 0),
    ]
    other_labels = [(10 + x, [x, 7], 1) for x in (-5, 0, 2, 3, 9, 10)] + [
        (13, [4, 4], 2)
    ]
    invalid = [(30, [5, 0], None), (31, [5, 0, 0], 1), (32, [], 0)]
    df = with_colliding_columns(
        embeddings(spark, same_label + other_labels + invalid + INVALID_VECTORS)
    )
    triples_df = mine_hard_negatives(
        df.filter("vec_id = 0 OR vec_id > 29"), df, MiningConfig(scale=1)
    )
    assert_rows(
        triples_df, [(0, 1, 1, 19, 10, 9), (0, 1, 2, 13, 10, 3), (0, 2, 1, 10, 0, 0)]
    )
    assert_rows(mine_hard_negatives(df.limit(0), df), [])
