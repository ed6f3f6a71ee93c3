"""Profile the attribute table, shuffling sketches and hashes instead of raw strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import row_count
from metatrail.operators.joins import skew_join

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTERS_LOG2 = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# At most 1 / min_share settings can be frequent. Broadcast them if that is within this limit.
_MAX_BROADCAST_SETTINGS = 100_000


def profile_codes(attributes: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct value and transformation counts per code."""
    return attributes.groupBy("code").agg(
        row_count().alias("row_count"),
        F.count_if(F.isnull("value_str")).alias("null_values"),
        _estimate_distinct("value_str").alias("distinct_values"),
        _estimate_distinct("id_transformation").alias("distinct_transformations"),
    )


def profile_value_lengths(attributes: DataFrame) -> DataFrame:
    """Return the value count, approximate length quantiles and maximum length per code."""
    quantiles = F.percentile_approx(
        "length", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        attributes.filter(F.isnotnull("value_str"))
        .select("code", F.length("value_str").alias("length"))
        .groupBy("code")
        .agg(
            row_count().alias("value_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("length").alias("max_length"),
        )
    )


def find_frequent_settings(attributes: DataFrame, min_share: float) -> DataFrame:
    """Return the settings (code-value pairs) with a relative frequency of at least ``min_share``.

    Settings are counted by their 64-bit hash. A second scan fetches the values of the few
    frequent ones, so the long tail of unique SQL strings is never shuffled.
    """
    if not 0 < min_share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    settings = attributes.filter(F.isnotnull("code") & F.isnotnull("value_str")).select(
        "code", "value_str", F.xxhash64("code", "value_str").alias("setting")
    )
    counts = settings.groupBy("setting").agg(row_count().alias("estimated_rows"))
    total = counts.agg(F.sum("estimated_rows")).scalar()
    frequent = counts.filter(F.col("estimated_rows") / total >= min_share)
    if 1 / min_share <= _MAX_BROADCAST_SETTINGS:
        frequent = F.broadcast(frequent)
    return skew_join(settings, frequent, "setting").drop("setting").distinct()


def _estimate_distinct(column: str) -> Column:
    """Estimate the distinct non-null count, hashing first as HLL sketches skip empty strings."""
    hashed = F.when(F.isnotnull(column), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _REGISTERS_LOG2))
