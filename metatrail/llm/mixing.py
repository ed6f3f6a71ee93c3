"""Mix sources to target weights by weighted sampling without replacement.

Each source contributes as many full epochs as fit within its target. The remainder is sampled
following Efraimidis and Spirakis (2006): each document gets an exponential key divided by its
quality, and documents are selected in key order until their cumulative size covers the remainder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metatrail.llm.corpus import (
    WHITESPACE,
    document_key,
    select_documents_by_key,
    text_or_empty,
)
from metatrail.operators.joins import skew_join
from metatrail.sources.scratch import materialize


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE}]+"))


def prose_share() -> Column:
    """Return a simple quality score: the fraction of characters that are letters or whitespace."""
    non_prose_count = F.regexp_count(text_or_empty(), F.lit(rf"[^\p{{L}}{WHITESPACE}]"))
    return 1 - non_prose_count / (F.length(text_or_empty()) + 1)


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` has ``source`` and ``weight`` columns; unlisted sources are excluded. The total
    target is ``budget`` times the corpus size, and each source is capped at ``max_epochs`` epochs.
    ``size`` and ``quality`` are expressions over the documents, such as a stored token count.
    """

    weights: DataFrame
    budget: float = 1.0
    max_epochs: int = 1
    size: Column = field(default_factory=word_count)
    quality: Column = field(default_factory=prose_share)
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 1:
            raise ValueError("budget must be at least 0 and max_epochs at least 1")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, in code-point order with null last."""
    sources = materialize(docs.select(F.col("source").cast("string")).distinct())
    sources = sources.withColumn("group", F.lit(0))
    numbered = _with_running_sum(sources, [F.asc_nulls_last("source")], F.lit(1))
    weight_index = ((F.col("running") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", F.lit(list(map(float, weights)))[weight_index].alias("weight")
    )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how much each row contributes to the mix.

    Returns ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken``, ``copies``
    and ``source``. Documents are never split, so a source deviates from its target by at most half
    a document. Sampling depends only on the seed, the ids and the texts.

    A null source is treated as a regular source. A null or empty text, or a null size, counts as
    size 0, and a source of size 0 contributes nothing. Documents without a positive quality are
    sampled last, and ties are broken by the smaller id. Each occurrence of a duplicate row is
    sampled separately. Long texts are not truncated and other columns are ignored. Empty input
    produces empty output.
    """
    return _sample_documents(docs, config).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        "group.source",
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the documents selected by ``plan_mix``, each repeated ``copies`` times."""
    copies = F.array_repeat(F.struct("key", "group"), F.col("copies"))
    sampled_keys = _sample_documents(docs, config).select(F.explode(copies))
    return select_documents_by_key(
        docs, sampled_keys, F.struct(document_key().alias("key"), _source_group())
    )


def _source_group() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("group")


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    doc_stats = materialize(
        docs.select(
            document_key().alias("key"),
            _source_group(),
            F.greatest(config.size.cast("bigint"), F.lit(0)).alias("size"),
            config.quality.cast("double").alias("quality"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "key"), 11) + 1
    ) / 2.0**53
    quality = F.nanvl("quality", F.lit(0.0))
    sampling_key = F.when(quality > 0, -F.log(uniform) / quality)
    cumulative = _with_running_sum(
        doc_stats, [sampling_key.asc_nulls_last(), "key", "row"], F.col("size")
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remainder = F.col("target") - epochs * F.col("source_size")
    is_sampled = F.col("running") - F.col("size") / 2 < remainder
    return skew_join(
        cumulative, _compute_source_targets(doc_stats, config), "group"
    ).withColumn("copies", (epochs + is_sampled.cast("int")).cast("int"))


def _compute_source_targets(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, redistributing the excess of capped sources by weight."""
    weights = config.weights.groupBy(_source_group()).agg(
        F.sum("weight").alias("weight")
    )
    sizes = doc_stats.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = materialize(sizes.join(weights, "group", "left"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(config.max_epochs)

    size_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = weight * size_per_weight >= cap
        capped_count, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * config.budget
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * size_per_weight, cap))
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        prev_capped_count = capped_count


def _with_running_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column
) -> DataFrame:
    """Add the ``running`` sum of ``value`` within each ``group``, including the current row.

    Rows are range-partitioned evenly, so a large group is spread across many tasks. Each partition
    computes a local running sum, offset by the group's total over the preceding partitions.
    """
    partitioned = df.repartitionByRange("group", *order_by).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    group_window = Window.partitionBy("group").orderBy("range")
    offsets = (
        partitioned.groupBy("group", "range")
        .agg(F.sum(value).alias("total"))
        .select(
            "group",
            "range",
            (F.sum("total").over(group_window) - F.col("total")).alias("running"),
        )
    )
    local_window = Window.partitionBy("group", "range").orderBy(*order_by)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned.join(offsets, ["group", "range"]).withColumn(
        "running", F.col("running") + F.sum(value).over(local_window)
    )
