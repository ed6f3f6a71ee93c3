"""Near-duplicate detection using SimHash (Charikar 2002) and exact, tiled Hamming comparison.

A tile holds distinct fingerprints with the same popcount. Two tiles are compared exhaustively,
using XOR and popcount, unless their popcounts differ by more than the radius.

To keep the work linear, tiles are built within fixed-size shards. The 64 bits are split into
radius + 1 blocks, and fingerprints that match on a block form a bucket, which is assigned to one
shard. By the pigeonhole principle, fingerprints within the radius match on at least one block, so
they share a bucket and no edge is missed. The same holds for a bucket's remaining bits, so hot
buckets are split again on those bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from metatrail.functions.aggregates import row_count
from metatrail.llm.batches import compute_text_metrics
from metatrail.llm.corpus import document_key, select_documents_by_key
from metatrail.operators.graph.groups import label_connected_components
from metatrail.operators.joins import skew_join, tiled_join, with_group_aggregates
from metatrail.sources.scratch import ScratchTable, materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
HASH_SEED = 42

# Target number of fingerprints per shard and per tile. Neither setting affects the result.
SHARD_SIZE = 1 << 14
TILE_SIZE = 1 << 9

# A bucket is hot if it is larger than this many shards.
_HOT_BUCKET_SHARDS = 2
# In a skewed shard, each task compares about this many tiles from each side of the join.
_TILES_PER_TASK = 16
# Per-bit counts for this many shingles fit in 16-bit counters without overflow.
_SHINGLES_PER_BATCH = (1 << 16) - 1

_BUCKET_KEY = ["mask", "bits"]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, the signed 64-bit ``fingerprint``, ``component_id`` (the smallest id in the
    component) and ``kept``, which is true for exactly one document per component. Two documents
    are linked if their fingerprints differ in at most ``radius`` bits. Null texts and texts with
    no words have fingerprint 0 and are linked like any other. Duplicate rows are reported once.
    Long texts are not truncated, other columns are ignored, and empty input yields empty output.
    """
    return _group_near_duplicates(docs, shingle_words, radius).select(
        "key.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (F.col("key") == F.col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return one row per component: the one that ``find_near_duplicates`` marks as ``kept``."""
    groups = _group_near_duplicates(docs, shingle_words, radius)
    return select_documents_by_key(docs, groups.filter("key = first").select("key"))


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is one shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = SHARD_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``source``/``target`` edges with the same components as all pairs within ``radius``.

    ``fingerprints`` must be materialized and have one row per distinct ``fingerprint``.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be between 0 and 63")
    tiles = materialize(_build_tiles(fingerprints, radius, shard_size, tile_size))
    probe_tiles = tiles.select(
        "shard",
        F.posexplode(F.sequence("ones", F.col("ones") + radius)).alias("gap", "ones"),
        F.col("part").alias("other_part"),
        F.col("tile").alias("other_tile"),
    )
    pairs = tiled_join(probe_tiles, tiles, ["shard", "ones"], _TILES_PER_TASK)
    pairs = pairs.filter("gap > 0 OR other_part <= part").select("tile", "other_tile")

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                _compare_tiles(
                    tile.values.to_numpy(), other_tile.values.to_numpy(), radius
                )
                for tile, other_tile in zip(*batch.columns)
            ]
            yield pa.record_batch(list(np.hstack(edges)), ["source", "target"])

    return pairs.mapInArrow(
        compare_tile_pairs, "source bigint, target bigint"
    ).distinct()


def assign_buckets(
    fingerprints: DataFrame, radius: int, crowd: int
) -> tuple[DataFrame, int]:
    """Assign fingerprints to buckets so that any two within ``radius`` share at least one.

    Returns the assignments and their row count. A bucket is keyed by a ``mask`` and the masked
    ``bits`` of its members. Buckets with more than ``crowd`` members are split again, unless the
    resulting blocks would be too narrow to reduce the number of comparisons.
    """
    is_splittable = (
        64 - F.bit_count("mask") >= (radius + 1) * (2 * radius + 2).bit_length()
    )
    members = fingerprints.select("fingerprint", F.lit(0).alias("mask"))
    completed_dfs = []
    masks = [0]
    n_rows = (radius + 1) * fingerprints.count()
    while True:
        members = _split_buckets(members, masks, radius)
        bucket_sizes = members.filter(is_splittable).groupBy(_BUCKET_KEY).count()
        # The possible masks depend only on the radius, so the collected set is bounded.
        summary = F.struct(F.collect_set("mask"), F.sum("count"))
        scratch_table = ScratchTable(
            bucket_sizes.filter(F.col("count") > crowd), summary
        )
        hot_buckets, (masks, n_hot_rows) = (
            scratch_table.read().select(_BUCKET_KEY),
            scratch_table.metric,
        )
        if not masks:
            return reduce(DataFrame.unionByName, completed_dfs, members), n_rows
        completed_dfs.append(skew_join(members, hot_buckets, _BUCKET_KEY, "left_anti"))
        members = materialize(skew_join(members, hot_buckets, _BUCKET_KEY, "left_semi"))
        n_rows += radius * n_hot_rows


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and component's smallest key (``first``)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    metrics = compute_text_metrics(
        lambda texts: ((simhash(text, shingle_words),) for text in texts),
        "fingerprint bigint",
    )
    doc_fingerprints = docs.select(
        document_key().alias("key"), metrics["fingerprint"].alias("fingerprint")
    )
    doc_fingerprints = materialize(doc_fingerprints.distinct())
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("smallest"))
    )

    labels = label_connected_components(
        materialize(find_near_duplicate_edges(fingerprints, radius)), radius=2
    )
    labeled = materialize(
        labels.toDF("fingerprint", "label").join(fingerprints, "fingerprint")
    )
    first_keys = with_group_aggregates(labeled, ["label"], first=F.min("smallest"))
    groups = fingerprints.join(
        first_keys.select("fingerprint", "first"), "fingerprint", "left"
    )
    groups = groups.select(
        "fingerprint", F.coalesce("first", "smallest").alias("first")
    )
    return skew_join(doc_fingerprints, groups, "fingerprint")


def _build_tiles(
    fingerprints: DataFrame, radius: int, shard_size: int, tile_size: int
) -> DataFrame:
    """Return one sorted ``tile`` of fingerprints per ``shard``, popcount (``ones``) and ``part``."""
    members, n_rows = assign_buckets(
        fingerprints, radius, _HOT_BUCKET_SHARDS * shard_size
    )
    n_shards = max(math.ceil(n_rows / shard_size), 1)
    sharded = members.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.pmod(F.xxhash64(*_BUCKET_KEY), n_shards).alias("shard"),
    )
    group_cols = ["shard", "ones"]
    return (
        with_group_aggregates(
            sharded, group_cols, parts=F.ceil(row_count() / tile_size)
        )
        .groupBy(
            *group_cols, F.pmod(F.hash("fingerprint"), F.col("parts")).alias("part")
        )
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("tile"))
    )


def _split_buckets(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Explode each row into one per block of its unmasked bits. Its mask must be in ``masks``."""
    single_bits = np.left_shift(1, np.arange(64, dtype=np.int64))
    child_masks = {}
    for mask in masks:
        free_bits = single_bits[single_bits & mask == 0]
        child_masks[mask] = [
            mask | free_bits[block :: radius + 1].sum().item()
            for block in range(radius + 1)
        ]
    mask_lookup = F.map_from_arrays(
        F.lit(list(child_masks)), F.lit(list(child_masks.values()))
    )
    exploded = members.withColumn(
        "mask", F.explode(mask_lookup[F.col("mask")].cast("array<bigint>"))
    )
    return exploded.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _compare_tiles(tile: np.ndarray, other_tile: np.ndarray, radius: int) -> np.ndarray:
    """Return the sources and targets of a spanning forest of cross-tile pairs within ``radius``."""
    distances = np.bitwise_count((tile[:, None] ^ other_tile).view(np.uint64))
    rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(other_tile))
    nodes, endpoints = np.unique(
        np.concatenate([tile[rows], other_tile[columns]]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while True:
        low, high = np.sort(roots[endpoints].reshape(2, -1), axis=0)
        if np.array_equal(low, high):
            break
        np.minimum.at(roots, high, low)
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
