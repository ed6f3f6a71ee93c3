"""Mine hard negatives: rows with a different label that score close to an anchor's positives.

A negative that scores about as high as the positive is likely mislabelled, and one that scores far
lower provides no training signal. Each positive therefore defines a score window below its own
score. Vectors are quantised first, so all scores are integers and results are exact.

Positives are searched only among rows with the anchor's label. When the table has many shards, the
negative search runs on a pilot sample first. The pilot results raise each window's lower bound,
which prunes more of the remaining rows and reduces the number of matches shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.llm.anchor_tree import rescore_candidates
from metatrail.llm.ranking import top_n_per_group
from metatrail.llm.vectors import (
    GridConfig,
    ShardSearch,
    to_matrix,
    store_vectors,
    select_valid_vectors,
)
from metatrail.sources.scratch import ScratchTable, materialize

# Below this shard count, the pilot prunes too few matches to justify the extra pass.
MIN_SHARDS_FOR_PILOT = 16

_MAX_SCORE = 2**63 - 1
_REGIONS_PER_SHARD = 16
_WINDOW_KEY = ["anchor_id", "window"]
_MATCH_SCHEMA = "anchor_id bigint, window bigint, vec_id bigint, score bigint"


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings: the number of ``positives`` per anchor and ``negatives`` per positive.

    A negative must score between ``lowest_percent`` and ``highest_percent`` of its positive's
    score. Vector components are quantised by multiplying by ``scale`` and rounding down.
    """

    positives: int = 5
    negatives: int = 10
    lowest_percent: int = 30
    highest_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale) < 1:
            raise ValueError("positives, negatives and scale must be at least 1")


def mine_hard_negatives(
    anchors: DataFrame,
    corpus: DataFrame,
    config: MiningConfig = MiningConfig(),
    grid: GridConfig = GridConfig(),
) -> DataFrame:
    """Return (anchor, positive, negative) training triplets, mined from ``corpus``.

    Both inputs need ``vec_id``, ``embedding`` and an integer ``label``. An anchor's positives are
    the top-scoring rows with the same label, excluding itself. Its negatives are the top-scoring
    rows with a different label within a positive's score window. Returns ``anchor_id``,
    ``positive_id``, the negative's ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Ties go to the smaller id. A positive scoring below 0 has an empty window.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Only
    vectors of equal dimension are compared. Duplicate ids are deduplicated to the smallest row.
    Scores that overflow 64 bits raise an error. Other columns are ignored, and empty input returns
    an empty result.
    """
    quantised = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * config.scale)
    )
    anchors, corpus = (
        select_valid_vectors(df, "label").withColumn("embedding", quantised)
        for df in (anchors, corpus)
    )
    anchors, candidates = materialize(anchors), store_vectors(corpus)
    positives = materialize(
        _find_positives(anchors, candidates, config.positives, grid)
    )
    bound_template = "positive_score::decimal(19) * {} / 100"
    windows = positives.selectExpr(
        *_WINDOW_KEY,
        f"bigint(ceil({bound_template.format(config.lowest_percent)})) AS low",
        f"bigint(floor({bound_template.format(config.highest_percent)})) AS high",
    )
    negatives = _find_negatives(anchors, windows, candidates, config.negatives, grid)
    return negatives.join(positives, _WINDOW_KEY).selectExpr(
        "anchor_id",
        "window AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _find_positives(
    anchors: DataFrame, candidates: ScratchTable, k: int, grid: GridConfig
) -> DataFrame:
    """Return the top ``k`` same-label candidates for each anchor.

    Labels are hashed into regions. Rare labels share a region, and a frequent label's region is
    split into shards.
    """
    num_regions = (
        math.ceil(candidates.metric / grid.shard_components) * _REGIONS_PER_SHARD
    )
    region = F.pmod(F.xxhash64(F.col("label").cast("bigint")), F.lit(num_regions))
    unbounded_window = (
        f"array((0L AS window, {-_MAX_SCORE}L AS low, {_MAX_SCORE}L AS high))"
    )
    queries = anchors.withColumns(
        {"region": region, "windows": F.expr(unbounded_window)}
    )
    corpus = candidates.read().withColumn("region", region)
    matches = grid.search_regions(
        queries, corpus, _make_window_search(np.equal, k), _MATCH_SCHEMA
    )
    return _top_k_per_window(matches, k).selectExpr(
        "anchor_id", "vec_id window", "score positive_score"
    )


def _find_negatives(
    anchors: DataFrame,
    windows: DataFrame,
    candidates: ScratchTable,
    k: int,
    grid: GridConfig,
) -> DataFrame:
    """Return the top ``k`` candidates with a different label in each score window.

    With n shards, the pilot samples about sqrt(n) shards' worth of rows, which minimises the total
    number of matches across both passes.
    """

    def search(score_windows: DataFrame, corpus: ScratchTable) -> DataFrame:
        windows_by_anchor = score_windows.groupBy(
            F.col("anchor_id").alias("vec_id")
        ).agg(F.collect_list(F.struct("window", "low", "high")).alias("windows"))
        queries = store_vectors(anchors.join(windows_by_anchor, "vec_id"))
        return grid.search(
            queries, corpus, _make_window_search(np.not_equal, k), _MATCH_SCHEMA
        )

    num_shards = candidates.metric // grid.shard_components
    if num_shards < MIN_SHARDS_FOR_PILOT:
        return _top_k_per_window(search(windows, candidates), k)
    in_pilot = F.pmod(F.hash("vec_id"), F.lit(math.isqrt(num_shards))) == 0
    pilot, remaining = (
        store_vectors(candidates.read().filter(cond)) for cond in (in_pilot, ~in_pilot)
    )
    pilot_matches = materialize(_top_k_per_window(search(windows, pilot), k))
    kth_scores = pilot_matches.filter(F.col("rank") == k).select(*_WINDOW_KEY, "score")
    narrowed = windows.join(kth_scores, _WINDOW_KEY, "left").withColumn(
        "low", F.coalesce("score", "low")
    )
    return _top_k_per_window(
        pilot_matches.drop("rank").unionByName(search(narrowed, remaining)), k
    )


def _top_k_per_window(matches: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(matches, _WINDOW_KEY, [F.desc("score"), "vec_id"], k)


def _make_window_search(
    label_predicate: Callable[[np.ndarray, int], np.ndarray], k: int
) -> ShardSearch:
    """Build a shard search that returns the top ``k`` candidates in each anchor's ``windows``."""

    def search_shard(block: pa.Table, shard: pa.Table) -> list:
        anchor_ids = block["vec_id"].to_numpy()
        anchor_labels = block["label"].to_numpy()
        ids = shard["vec_id"].to_numpy()
        labels = shard["label"].to_numpy()
        windows = block["windows"].to_pylist()
        matches = []
        for anchor_idx, row_indices, scores in rescore_candidates(
            to_matrix(block),
            to_matrix(shard),
            [
                [(window["low"], window["high"]) for window in anchor_windows]
                for anchor_windows in windows
            ],
            lambda i: label_predicate(labels, anchor_labels[i])
            & (ids != anchor_ids[i]),
        ):
            for window in windows[anchor_idx]:
                top_k = _highest(scores, window["low"], window["high"], k)
                columns = (
                    anchor_ids[anchor_idx],
                    window["window"],
                    ids[row_indices[top_k]],
                    scores[top_k],
                )
                matches.append(np.stack(np.broadcast_arrays(*columns)))
        return list(np.hstack(matches))

    return search_shard


def _highest(scores: np.ndarray, low: int, high: int, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores in ``[low, high]``, breaking ties by index."""
    indices = np.flatnonzero((scores >= low) & (scores <= high))
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]
