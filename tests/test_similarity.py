import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from metatrail.operators import duplicates, similarity
from metatrail.sources.schemas import ATTRIBUTES, CATALOG, TRANSFORMATIONS
from tests.support import assert_rows, create_df


def _generate_near_duplicate_sets(rng):
    """Generate groups of near-duplicate sets of varied sizes, close to the similarity threshold."""
    sets = []
    for size in [1, 1, 2, 3, 4, 5, 8, 10, 15, 16, 17, 30, 60, 64, 66, 130, 400]:
        original = set(rng.sample(range(3 * size), size))
        for _ in range(7):
            sampled_tokens = rng.sample(
                sorted(original), size - rng.randrange(size // 5 + 1)
            )
            sets.append(
                {
                    *sampled_tokens,
                    *rng.sample(range(2000), rng.randrange(size // 6 + 2)),
                }
            )
    return sets


@pytest.mark.parametrize(
    ("threshold", "chunk_size"), [(0.8, 64), (0.8, 2), (0.3, 8), (1.0, 64)]
)
def test_finds_all_similar_pairs_regardless_of_chunk_size(spark, threshold, chunk_size):
    sets = _generate_near_duplicate_sets(random.Random(4))
    rows = [(set_id, token) for set_id, tokens in enumerate(sets) for token in tokens]
    tokens_df = create_df(spark, "id bigint, token bigint", rows + rows[::5])
    sets_df, pairs_df = similarity.find_similar_sets(
        tokens_df.withColumn("token", F.xxhash64("token")), threshold, chunk_size
    )
    assert_rows(
        sets_df.select("id", "representative"),
        [(n, sets.index(s)) for n, s in enumerate(sets)],
    )
    representatives = sorted({sets.index(tokens) for tokens in sets})
    jaccard_scores = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(representatives, 2)
    ]
    assert_rows(pairs_df, [pair for pair in jaccard_scores if pair[2] >= threshold])


def test_duplicate_detection_distinguishes_null_position_and_empty_strings(spark):
    code_value_pairs = [(None, "x"), ("x", None), ("", "x"), ("x", None)]
    rows = [
        (n, n, 1, 0, code, None, value)
        for n, (code, value) in enumerate(code_value_pairs)
    ]
    duplicates_df = duplicates.find_duplicate_transformations(
        create_df(spark, ATTRIBUTES, rows * 2),
        create_df(spark, TRANSFORMATIONS, zip(range(4))),
    )
    assert_rows(duplicates_df, [(1, 1, 2, None), (3, 1, 2, None)])


def test_duplicate_tables_respect_column_order_and_ignore_position_gaps(spark):
    positions = {"plain": (1, 2), "gaps": (4, 9), "tied": (3, 3), "swapped": (2, 1)}
    columns = [
        ("s", t, name, p)
        for t, pair in positions.items()
        for name, p in zip("ab", pair)
    ]
    duplicates_df = duplicates.find_duplicate_tables(create_df(spark, CATALOG, columns))
    assert_rows(
        duplicates_df,
        [("s", name, "s", "gaps", 3, 2) for name in ("plain", "gaps", "tied")],
    )
