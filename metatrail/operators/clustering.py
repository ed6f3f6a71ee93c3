"""Cluster transformations by profile, the relative frequency of each attribute code."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metatrail.functions.aggregates import row_count
from metatrail.operators.joins import skew_join, with_group_aggregates
from metatrail.operators.ordering import number_rows
from metatrail.sources.scratch import ScratchTable, materialize

_MAX_ITERATIONS = 50
_TOLERANCE = 1e-3
# If a cluster ends up empty, training is retried with a new seed, up to this many attempts.
_MAX_ATTEMPTS = 10


def compute_code_shares(attributes: DataFrame) -> DataFrame:
    """Return one row per transformation and code, with the code's ``share`` of its attributes."""
    counts = (
        attributes.filter(F.isnotnull("id_transformation") & F.isnotnull("code"))
        .groupBy("id_transformation", "code")
        .agg(F.count_distinct("id_step_attribute").alias("uses"))
    )
    totals = with_group_aggregates(
        counts, ["id_transformation"], attributes=F.sum("uses")
    )
    return materialize(totals.withColumn("share", F.col("uses") / F.col("attributes")))


def assign_clusters(shares: DataFrame, num_clusters: int, seed: int = 0) -> DataFrame:
    """Assign each transformation a ``cluster_id`` using k-means over the distinct profiles."""
    if num_clusters < 2:
        raise ValueError("there must be at least two clusters")
    codes = number_rows(shares.select("code").distinct(), ["code"], "axis")
    feature_index = ScratchTable(codes, row_count())
    points = materialize(_points(shares, feature_index.read()))
    distinct_points = ScratchTable(
        points.groupBy("point").agg(row_count().alias("weight")), row_count()
    )
    output_cols = ["id_transformation", "attributes", "cluster_id"]
    if not distinct_points.metric:
        return points.withColumn("cluster_id", F.lit(0)).select(output_cols)
    features = _to_sparse_vector(F.col("point"), feature_index.metric)
    training_df = distinct_points.read().withColumn("features", features)
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            weightCol="weight",
            predictionCol="cluster_id",
        ).fit(training_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == min(
            num_clusters, distinct_points.metric
        ):
            break
    return materialize(
        model.transform(points.withColumn("features", features)).select(output_cols)
    )


def compute_centroids(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each cluster's mean profile, as one row per cluster and code."""
    sizes = assignments.groupBy("cluster_id").agg(row_count().alias("transformations"))
    sums = (
        _with_cluster(shares, assignments)
        .groupBy("cluster_id", "code")
        .agg(F.sum("share").alias("total"))
    )
    return skew_join(sums, sizes, "cluster_id").select(
        "cluster_id",
        "transformations",
        "code",
        (F.col("total") / F.col("transformations")).alias("mean_share"),
    )


def with_centroid_distance(
    shares: DataFrame, assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Add each profile's Euclidean ``distance`` from its cluster centroid to ``assignments``.

    The centroid's squared norm accounts for the codes that a transformation does not have.
    """
    share, mean = F.col("share"), F.col("mean_share")
    squared_norms = centroids.groupBy("cluster_id").agg(
        F.sum(mean * mean).alias("centre_part")
    )
    profile_terms = (
        skew_join(_with_cluster(shares, assignments), centroids, ["cluster_id", "code"])
        .groupBy(assignments.columns)
        .agg(F.sum(share * (share - 2 * mean)).alias("own_part"))
    )
    squared_distance = F.greatest(F.col("centre_part") + F.col("own_part"), F.lit(0.0))
    return skew_join(profile_terms, squared_norms, "cluster_id").select(
        *assignments.columns, F.sqrt(squared_distance).alias("distance")
    )


def _with_cluster(shares: DataFrame, assignments: DataFrame) -> DataFrame:
    return skew_join(shares, assignments.drop("attributes"), "id_transformation")


def _points(shares: DataFrame, feature_index: DataFrame) -> DataFrame:
    """Collect each transformation's profile into a sorted array of (``axis``, ``share``)."""
    entry = F.struct((F.col("axis") - 1).alias("axis"), "share")
    return (
        skew_join(shares, feature_index, "code")
        .groupBy("id_transformation", "attributes")
        .agg(F.sort_array(F.collect_list(entry)).alias("point"))
    )


def _to_sparse_vector(point: Column, size: int) -> Column:
    """Build a sparse vector via JSON, since Spark has no built-in function to construct one."""
    fields = {
        "type": 0,
        "size": size,
        "indices": point["axis"],
        "values": point["share"],
    }
    vector = F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
