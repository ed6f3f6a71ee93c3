"""Partition vectors into regions by direction, so that a query need not scan every shard.

A sample of rows is normalized to give *vantage points*, and each row is assigned to the region of
the nearest one. By the triangle inequality, the distance from a normalized query to any normalized
row in a region has a lower bound, the *gap*. This is the larger of the query's distance to the
region's vantage point minus the region's radius, and half the difference between that distance and
the distance to the query's nearest vantage point. Together with the region's maximum norm, the gap
gives an upper bound on every inner product in the region. The sample only determines the
partitioning; the bounds are computed over all rows.

A single high-norm vector would loosen its region's bound, and is a likely match for any query. The
highest-norm rows therefore form a separate region, which every query searches first (Teflioudi et
al. 2015).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metatrail.functions.aggregates import row_count
from metatrail.llm.vantage_tree import DISTANCE_MARGIN, unit_distance
from metatrail.llm.vectors import to_matrix
from metatrail.sources.scratch import materialize

# Maximum total components across all vantage points, which the driver and every task hold in memory.
MAX_COMPONENTS = 1 << 22

# Maximum number of distances a task computes at once.
_MAX_DISTANCES = 1 << 21
# Fallback region for vectors whose dimension matches no vantage point.
_ELSEWHERE = -1
# Region for rows whose norm exceeds _LONG_FACTOR times all but the top _LONG_SAMPLES sampled norms.
_LONG, _LONG_FACTOR, _LONG_SAMPLES = -2, 1.01, 4

# Takes a batch, its norms, the region ids for its dimension and the distances to their vantage points.
_MeasureFn = Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], list]


class VectorRegions:
    """Partition non-zero ``vectors`` into up to ``count`` regions. ``rows`` holds each with its ``region``."""

    def __init__(self, vectors: DataFrame, count: int) -> None:
        sample = _sample_vectors(vectors, count)
        norms = list(map(np.linalg.norm, sample))
        points = list(map(np.divide, sample, norms))
        dimensions = np.array(list(map(len, points)))
        self._vantages = {}
        for dimension in set(dimensions.tolist()):
            regions = np.flatnonzero(dimensions == dimension)
            self._vantages[dimension] = regions, np.stack(
                [points[region] for region in regions]
            )

        baseline_norm = min(sorted(norms)[-_LONG_SAMPLES - 1 :], default=np.inf)
        is_high_norm = F.col("length") > _LONG_FACTOR * float(baseline_norm)
        assigned_region = F.when(is_high_norm, _LONG).otherwise(F.col("region"))
        assigned = materialize(
            self._placed(vectors).withColumn("region", assigned_region)
        )
        self.rows = assigned.drop("distance", "length")
        self._radii, self._longest = np.zeros((2, len(points) + 2))
        for region, *bounds in (
            assigned.groupBy("region").max("distance", "length").collect()
        ):
            self._radii[region], self._longest[region] = bounds

    def homes(self, queries: DataFrame) -> DataFrame:
        """Assign each query to the ``region`` of its nearest vantage point."""
        return self._placed(queries).drop("distance", "length")

    @staticmethod
    def first_visits(assigned_queries: DataFrame) -> DataFrame:
        """Route each query to its assigned ``region`` and to the high-norm region."""
        return assigned_queries.withColumn(
            "region", F.explode(F.array("region", F.lit(_LONG)))
        )

    def visits(self, assigned_queries: DataFrame, relaxation: float = 1.0) -> DataFrame:
        """Route each query to every other ``region`` where a score could reach its threshold, ``bar``.

        Gaps are multiplied by ``relaxation``. At 1, no qualifying region is pruned.
        """
        radii, max_norms = self._radii, self._longest

        def find_candidate_regions(batch, norms, regions, distances) -> list:
            hyperplane_bounds = (distances - distances.min(axis=1, keepdims=True)) / 2
            gaps = (
                np.maximum(distances - radii[regions], hyperplane_bounds)
                - DISTANCE_MARGIN
            )
            max_cosines = np.maximum(1 - (relaxation * np.maximum(gaps, 0)) ** 2 / 2, 0)
            max_scores = (
                (max_cosines + DISTANCE_MARGIN) * max_norms[regions] * norms[:, None]
            )
            thresholds, assigned_regions = (
                batch[name].to_numpy()[:, None] for name in ("bar", "region")
            )
            return [
                [
                    regions[mask]
                    for mask in (max_scores >= thresholds)
                    & (regions != assigned_regions)
                ]
            ]

        routed = materialize(
            self._measured(
                assigned_queries, find_candidate_regions, "regions array<int>"
            )
        )
        return routed.withColumn("region", F.explode("regions")).drop("regions")

    def _placed(self, vectors: DataFrame) -> DataFrame:
        def find_nearest_region(batch, norms, regions, distances) -> list:
            return [regions[distances.argmin(axis=1)], distances.min(axis=1), norms]

        return self._measured(
            vectors, find_nearest_region, "region int, distance double, length double"
        )

    def _measured(
        self, vectors: DataFrame, measure_fn: _MeasureFn, fields_ddl: str
    ) -> DataFrame:
        """Append the columns in ``fields_ddl``, computed by ``measure_fn`` on same-dimension batches."""
        schema = StructType([*vectors.schema, *StructType.fromDDL(fields_ddl)])
        arrow_schema = to_arrow_schema(schema)
        vantage_points = self._vantages

        def add_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for dimension, batch in _group_by_dimension(batches):
                fallback = np.array([_ELSEWHERE]), np.zeros((1, dimension))
                regions, points = vantage_points.get(dimension, fallback)
                chunk_size = max(_MAX_DISTANCES // max(points.shape), 1)
                for chunk in (
                    batch.slice(start, chunk_size)
                    for start in range(0, len(batch), chunk_size)
                ):
                    matrix = to_matrix(chunk).astype(float)
                    norms = np.linalg.norm(matrix, axis=1)
                    distances = unit_distance(matrix / norms[:, None] @ points.T)
                    new_columns = measure_fn(chunk, norms, regions, distances)
                    yield pa.record_batch(chunk.columns + new_columns, arrow_schema)

        return vectors.mapInArrow(add_fields, schema)


def _sample_vectors(vectors: DataFrame, count: int) -> list[np.ndarray]:
    """Sample the vectors with the lowest id hashes, sorting only a small multiple of ``count`` rows."""
    num_rows, max_dimension = vectors.agg(
        row_count(), F.max(F.size("embedding"))
    ).first()
    if not num_rows:
        return []
    count = min(count, MAX_COMPONENTS // max_dimension)
    sampling_key = F.pmod(F.xxhash64(F.lit("vantage"), "vec_id"), F.lit(num_rows))
    sample = (
        vectors.where(sampling_key < 4 * count)
        .orderBy(sampling_key, "vec_id")
        .limit(count)
    )
    return [np.array(vector) for (vector,) in sample.select("embedding").collect()]


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"])
        for dimension in dimensions.unique():
            yield dimension.as_py(), batch.filter(pc.equal(dimensions, dimension))
