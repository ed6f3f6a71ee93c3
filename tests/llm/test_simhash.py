import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from xxhash import xxh64

from metatrail.llm import jobs
from metatrail.llm.corpus import DOCUMENTS
from metatrail.llm.simhash import (
    assign_buckets,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicates,
    simhash,
)
from tests.llm.support import (
    LONG_TEXT,
    read_column_by_id,
    edge_case_documents,
    random_text,
    write_corpus,
)
from tests.support import LARGE_DATA_CONF, assert_rows, create_df, settings


def reference_simhash(text, shingle_size=3):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64(" ".join(words[i : i + shingle_size]).encode(), 42).intdigest()
        for i in starts
    ]
    votes = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "É  two",
        "a b c d",
        "x x x x x y",
        "a\xa0b\x1cc d\x0be",
        LONG_TEXT,
    ],
    ids=lambda text: text[:12],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    "radius, shard_size, tile_size", [(0, 50, 8), (2, 50, 8), (3, 1000, 2)]
)
def test_tiled_search_matches_brute_force_components(
    spark, radius, shard_size, tile_size
):
    rng, fingerprints = random.Random(radius), {0, 2**64 - 1}
    for _ in range(20):
        value = rng.getrandbits(64)
        for _ in range(30):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value)
    fingerprints |= {
        2**63 | 1 << i | 1 << j for i, j in combinations(range(0, 60, 4), 2)
    }
    fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]
    with settings(spark, LARGE_DATA_CONF):
        df = create_df(
            spark, "fingerprint bigint", [(value,) for value in fingerprints]
        )
        edges = find_near_duplicate_edges(df, radius, shard_size, tile_size).collect()
    pairs = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, pairs)


def test_splitting_skewed_bucket_preserves_near_duplicate_pairs(spark):
    rng = random.Random(1)
    varying_bits = [bit for bit in range(64) if bit % 3]

    def sample_bitmask(num_bits):
        return sum(1 << bit for bit in rng.sample(varying_bits, num_bits))

    fingerprints = {sample_bitmask(rng.randint(15, 25)) - 2**63 for _ in range(500)}
    fingerprints |= {value ^ sample_bitmask(2) for value in sorted(fingerprints)}
    df = create_df(spark, "fingerprint bigint", [(value,) for value in fingerprints])
    with settings(spark, LARGE_DATA_CONF):
        members, member_count = assign_buckets(df, radius=2, crowd=20)
        members = members.collect()
    buckets = defaultdict(list)
    for member in members:
        buckets[member.mask, member.bits].append(member.fingerprint)
    assert len(members) == member_count == 5 * len(fingerprints)
    assert max(map(len, buckets.values())) <= 20
    candidate_pairs = {
        pair for bucket in buckets.values() for pair in combinations(sorted(bucket), 2)
    }
    assert candidate_pairs >= {
        pair for pair in combinations(sorted(fingerprints), 2) if distance(*pair) <= 2
    }


def test_job_matches_brute_force(spark, sample_source, tmp_path):
    texts = read_column_by_id(sample_source, DOCUMENTS, "text")
    # Add a chain of near-duplicates in which adjacent texts differ in length by one word.
    texts |= {-size: random_text("chain", size) for size in range(300, 500)}
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    canonical_ids = reference_connected_components(fingerprints, edges)
    assert any(
        distance(fingerprints[doc_id], fingerprints[canonical_id]) > 4
        for doc_id, canonical_id in canonical_ids.items()
    )
    assert_rows(
        jobs.simhash_dedup(spark, write_corpus(tmp_path, list(texts.items()))),
        [
            (
                doc_id,
                f"{fingerprints[doc_id]:016x}",
                canonical_id,
                doc_id == canonical_id,
            )
            for doc_id, canonical_id in canonical_ids.items()
        ],
    )


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    docs_df = edge_case_documents(spark)
    blank_cluster = [(1, 1, True), (2, 1, False), (3, 1, False), (None, 1, False)]
    singletons = [(doc_id, doc_id, True) for doc_id in (4, 5, 6, 6, None)]
    assert_rows(
        find_near_duplicates(docs_df).drop("fingerprint"), blank_cluster + singletons
    )
    rows = docs_df.collect()
    assert_rows(drop_near_duplicates(docs_df), [rows[i] for i in (0, 3, 4, 6, 7, 8)])
