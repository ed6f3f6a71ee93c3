"""Predict column types and top-level folders with decision lists learnt from frequency counts.

Each feature (the ``clue`` column), such as a name suffix or a connection, yields one rule: its most
frequent label and a confidence score. An item gets the label of its most confident rule. The model
is a table, so it scales with the data and each prediction can be traced to one rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import weighted_mode, row_count
from metatrail.functions.definitions import concat_parts
from metatrail.operators.joins import skew_join
from metatrail.operators.tree import find_top_folders
from metatrail.sources.schemas import COLUMN_KEY
from metatrail.sources.scratch import materialize

# About one in this many labelled items is held out of training to measure accuracy.
HOLDOUT_MODULUS = 5

# Pseudo-counts added to the confidence denominator to down-weight rare features. Full column names
# repeat across copied tables, which makes them weaker evidence than their counts suggest.
_COLUMN_FEATURE_SMOOTHING = 10
_FOLDER_FEATURE_SMOOTHING = 2


def accuracy(actual: str, predicted: str) -> dict[str, Column]:
    """Return aggregates that score predictions on the rows whose true label is known."""
    correct_count = F.count_if(F.col(actual) == F.col(predicted))
    return {
        "labelled_rows": F.count(actual),
        "accuracy": F.try_divide(correct_count, F.count(actual)),
    }


def predict_column_types(catalog: DataFrame) -> DataFrame:
    """Predict a type from the name alone, for untyped columns and those of held-out tables."""
    needs_prediction = F.isnull("data_type") | (
        F.length("table_name") % HOLDOUT_MODULUS == 0
    )
    name = F.upper("column_name")
    feature = F.explode(
        F.array(
            concat_parts("name:", name),
            concat_parts("ending:", F.substring_index(name, "_", -1)),
        )
    ).alias("clue")

    training_set = catalog.filter(~needs_prediction).select(
        "column_name", F.col("data_type").alias("label")
    )
    rules = _learn_rules(
        training_set.select(feature, "label"), _COLUMN_FEATURE_SMOOTHING
    )
    prediction_set = catalog.filter(needs_prediction).select(*COLUMN_KEY, "data_type")
    features = (
        prediction_set.select("column_name").distinct().select("column_name", feature)
    )
    predictions = skew_join(
        prediction_set,
        _predict_labels(features, rules, "column_name"),
        "column_name",
        "left",
    )
    return predictions.select(
        *prediction_set.columns,
        F.coalesce("label", _most_frequent_label(training_set)).alias("predicted_type"),
    )


def predict_top_folders(
    transformations: DataFrame, directories: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Predict a top-level folder for transformations that have none or are held out.

    The features are the words in a transformation's name and the connections that it uses.
    """
    key = "id_transformation"
    labelled = materialize(
        skew_join(
            transformations, find_top_folders(directories), "id_directory", "left"
        ).select(key, "name", "top_directory")
    )
    needs_prediction = F.isnull("top_directory") | (F.col(key) % HOLDOUT_MODULUS == 0)
    name_words = F.regexp_extract_all(F.upper("name"), F.lit(r"\p{L}+"), 0)
    connections = attributes.filter(F.col("code") == "connection").select(
        key, concat_parts("connection:", F.col("value_str")).alias("clue")
    )
    features = (
        labelled.select(key, F.explode(name_words).alias("clue"))
        .unionByName(connections.dropna())
        .distinct()
    )

    training_set = labelled.filter(~needs_prediction).select(
        key, F.col("top_directory").alias("label")
    )
    rules = _learn_rules(
        skew_join(features, training_set, key), _FOLDER_FEATURE_SMOOTHING
    )
    prediction_set = labelled.filter(needs_prediction).select(key, "top_directory")
    predictions = _predict_labels(
        skew_join(features, prediction_set, key, "left_semi"), rules, key
    )
    return prediction_set.join(predictions, key, "left").select(
        *prediction_set.columns,
        F.coalesce("label", _most_frequent_label(training_set)).alias(
            "predicted_directory"
        ),
    )


def _learn_rules(examples: DataFrame, smoothing: int) -> DataFrame:
    return (
        examples.groupBy("clue", "label")
        .agg(row_count().alias("seen"))
        .groupBy("clue")
        .agg(
            weighted_mode("label", "seen").alias("label"),
            (F.max("seen") / (F.sum("seen") + smoothing)).alias("confidence"),
        )
    )


def _predict_labels(features: DataFrame, rules: DataFrame, key: str) -> DataFrame:
    matched_rules = skew_join(features, rules, "clue")
    return matched_rules.groupBy(key).agg(
        weighted_mode("label", "confidence").alias("label")
    )


def _most_frequent_label(training_set: DataFrame) -> Column:
    """Return the fallback label for items that match no rule; null if the training set is empty."""
    label_counts = training_set.groupBy("label").agg(row_count().alias("seen"))
    return label_counts.agg(weighted_mode("label", "seen")).scalar()
