"""An inverted index from words to the transformations that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.functions.text import casefold_literal, words
from metatrail.operators.ordering import sort_into_files


def build_index(attributes: DataFrame) -> DataFrame:
    """Count the attributes and occurrences of each word per transformation; numbers are skipped.

    The index is sorted by word, so lookups can prune row groups using min/max statistics. A very
    common word can span multiple files.
    """
    texts = attributes.select(
        "id_step_attribute", "id_transformation", "value_str"
    ).dropna()
    # Explode each text's distinct words followed by all its words, so one aggregation counts both.
    tokens = (
        texts.distinct()
        .select("id_transformation", words("value_str").alias("all_words"))
        .withColumn("distinct_words", F.array_distinct("all_words"))
        .withColumn("distinct_count", F.size("distinct_words"))
        .select(
            "id_transformation",
            "distinct_count",
            F.posexplode(F.concat("distinct_words", "all_words")).alias(
                "position", "word"
            ),
        )
    )
    is_distinct_entry = F.col("position") < F.col("distinct_count")
    index = (
        tokens.filter(F.col("word").rlike("[^0-9]"))
        .groupBy("word", "id_transformation")
        .agg(
            F.count_if(is_distinct_entry).alias("attributes"),
            F.count_if(~is_distinct_entry).alias("occurrences"),
        )
    )
    return sort_into_files(index, ["word", "id_transformation"])


def lookup_word(index: DataFrame, word: str) -> DataFrame:
    return index.filter(F.col("word") == casefold_literal(word))
