"""Pack document pieces into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of its pieces'
squared lengths). Pieces are placed longest first. Each goes into the tightest-fitting sequence
that satisfies all three limits, scored with the heuristics of Panigrahy et al. (2011),
"Heuristics for Vector Bin Packing".
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.llm.corpus import unique_column_name
from metatrail.operators.joins import repartition_for_expansion
from metatrail.sources.scratch import ScratchTable

# Pieces are hash-partitioned into pools of about this size, and each pool is packed by one task.
POOL_SIZE = 1 << 13


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence. With the defaults, only the token limit is binding."""

    tokens: int = 1024
    documents: int = 1024
    attention: int = 1024**2

    def __post_init__(self) -> None:
        if min(self.tokens, self.documents, self.attention) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.attention))


@dataclass(frozen=True)
class FitHeuristic:
    """Scoring rule for the residual capacity after placing a piece, normalized per dimension.

    ``norm`` uses the weighted norm of the residual, and ``dot`` uses its weighted dot product with
    the piece's demand. ``weights`` apply to tokens, documents and attention, in that order.
    """

    rule: str = "norm"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self) -> None:
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"unknown rule {self.rule!r}; use 'norm' or 'dot'")


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    heuristic: FitHeuristic = FitHeuristic(),
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Pack rows by ``length``, adding each row's ``sequence_id`` and ``offset`` in that sequence.

    Offsets are contiguous from 0, and sequence ids are arbitrary. Every row is placed, including
    duplicates; a null length counts as 0. Ties are broken by the sequence opened first. Raises
    ``ValueError`` if a piece exceeds the sequence capacity. Existing columns with the output names
    are overwritten. Empty input produces empty output.
    """
    row_id_col = unique_column_name(pieces, "row")
    length = F.coalesce("length", F.lit(0)).cast("bigint")
    is_full = length == capacity.tokens
    with_row_id = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    scratch_table = ScratchTable(
        with_row_id, F.struct(F.count_if(~is_full), F.max(length))
    )
    pieces, (partial_count, max_length) = scratch_table.read(), scratch_table.metric
    if (max_length or 0) > capacity.longest_piece:
        raise ValueError(f"a piece of {max_length} tokens does not fit into {capacity}")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("row", "ascending")])
        bin_indices, offsets = pack_best_fit(
            pool["length"].to_numpy(), capacity, heuristic
        )
        row_ids = pool["row"]
        return pa.table(
            {
                row_id_col: row_ids,
                "sequence_id": row_ids.take(bin_indices),
                "offset": offsets,
            }
        )

    partial_pieces = pieces.filter(~is_full)
    pool_id = F.pmod(
        F.xxhash64(row_id_col), F.lit(max(math.ceil(partial_count / pool_size), 1))
    )
    pools = partial_pieces.select(
        pool_id.alias("pool"), F.col(row_id_col).alias("row"), length.alias("length")
    )
    assignments = (
        repartition_for_expansion(pools, "pool")
        .groupBy("pool")
        .applyInArrow(
            pack_pool, f"{row_id_col} bigint, sequence_id bigint, offset bigint"
        )
    )
    full_pieces = pieces.filter(is_full).withColumns(
        {"sequence_id": F.col(row_id_col), "offset": F.lit(0)}
    )
    return full_pieces.unionByName(partial_pieces.join(assignments, row_id_col)).drop(
        row_id_col
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity, heuristic: FitHeuristic
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in order, returning each one's bin (the index of its first piece) and offset."""
    limits = np.array(
        [[capacity.tokens], [capacity.documents], [capacity.attention]], float
    )
    weights = np.array(heuristic.weights)[:, None] / limits**2
    demands = np.stack([lengths, np.ones(len(lengths)), lengths**2])
    # Column i is the free capacity of the bin opened by piece i, or negative if it opened none.
    free_capacity = np.full(demands.shape, -1.0)
    bin_indices = np.arange(len(lengths))
    offsets = np.zeros(len(lengths), np.int64)
    for piece, length in enumerate(demands[0]):
        demand = demands[:, piece, None]
        candidates = np.flatnonzero(free_capacity[0, :piece] >= length)
        residual = free_capacity.take(candidates, axis=1) - demand
        fits = residual.min(axis=0) >= 0
        if not fits.any():
            free_capacity[:, piece, None] = limits - demand
            continue
        scores = (
            weights * residual * (residual if heuristic.rule == "norm" else demand)
        ).sum(axis=0)
        best_bin = candidates[np.where(fits, scores, np.inf).argmin()]
        bin_indices[piece], offsets[piece] = (
            best_bin,
            capacity.tokens - free_capacity[0, best_bin],
        )
        free_capacity[:, best_bin, None] -= demand
    return bin_indices, offsets


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``lengths``.

    Other columns are ignored. Empty input produces empty output.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
