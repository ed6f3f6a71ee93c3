"""Jobs that profile the attribute table and train models on the metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metatrail.operators import clustering, prediction, profiling
from metatrail.sources.output import Output
from metatrail.sources.tables import SourceTables


def approx_attribute_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count rows per attribute code and estimate its distinct value and transformation counts."""
    return profiling.profile_codes(SourceTables(spark, source).attributes)


def approx_value_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Estimate value lengths per attribute code, to size columns and detect oversized SQL."""
    return profiling.profile_value_lengths(SourceTables(spark, source).attributes)


def approx_frequent_settings(
    spark: SparkSession, source: str, *, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequent settings in the repository, such as the most used connections."""
    return profiling.find_frequent_settings(
        SourceTables(spark, source).attributes, min_share
    )


def column_type_prediction(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Predict data types for untyped columns from their names.

    Writes ``predictions``, which includes held-out tables, and reports holdout accuracy.
    """
    predictions = prediction.predict_column_types(SourceTables(spark, source).catalog)
    metrics = prediction.accuracy("data_type", "predicted_type")
    return Output(spark, output).table("predictions", predictions, metrics)


def top_folder_suggestion(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Predict a top-level directory for transformations with no directory or a broken path.

    Writes ``predictions``, which includes held-out transformations, and reports holdout accuracy.
    """
    tables = SourceTables(spark, source)
    predictions = prediction.predict_top_folders(
        tables.transformations, tables.directories, tables.attributes
    )
    metrics = prediction.accuracy("top_directory", "predicted_directory")
    return Output(spark, output).table("predictions", predictions, metrics)


def transformation_clusters(
    spark: SparkSession, source: str, *, clusters: int = 8, output: str | None = None
) -> DataFrame:
    """Cluster transformations by attribute code share, to plan one migration template per cluster.

    Writes the centroids (the mean share of each code per cluster) to ``centres``.
    """
    code_shares = clustering.compute_code_shares(SourceTables(spark, source).attributes)
    assignments = clustering.assign_clusters(code_shares, clusters)
    centroids = Output(spark, output).table(
        "centres", clustering.compute_centroids(code_shares, assignments)
    )
    return clustering.with_centroid_distance(code_shares, assignments, centroids)
