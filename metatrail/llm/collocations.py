"""Extract collocations from exact n-gram counts.

A phrase that occurs ``a`` times is split into a prefix that occurs ``l`` times and a suffix that
occurs ``r`` times. ``a * a / (l * r)`` is then P(phrase | prefix) * P(phrase | suffix), the
symmetric conditional probability. A phrase's score is the minimum over all its splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.llm.prefix_free import ParsingConfig, count_ngrams
from metatrail.llm.ranking import top_n_per_group
from metatrail.operators.joins import skew_join

MIN_COUNT = 10
NESTED_PERCENT = 50

# Scores are fixed-point integers in millionths, rounded down.
SCORE_SCALE = 1_000_000

# Phrases are first ranked within this many hash buckets, so no task receives an entire language.
_SHARES = 256

_PHRASE = ["lang", "phrase"]


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    nested_percent: int = NESTED_PERCENT,
    parsing: ParsingConfig = ParsingConfig(),
) -> DataFrame:
    """Report each language's multi-word phrases that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase``, the counts ``a``, ``l`` and ``r`` of the lowest-scoring split, the
    language's total word count ``n``, and the ``score``. Ties go to the earliest split. A phrase is
    excluded if a single longer phrase containing it accounts for at least ``nested_percent``
    percent of its occurrences.

    A null language is treated as ``und``, null and empty texts contribute nothing, and duplicate
    rows are each counted. Texts are never truncated, other columns are ignored, and empty input
    produces empty output.
    """
    counts = count_ngrams(docs, min_count, parsing)
    candidates = counts.filter("words > 1").withColumnRenamed("count", "a")
    totals = counts.filter("words = 1").groupBy("lang").agg(F.sum("count").alias("n"))
    scored = _find_weakest_splits(
        _drop_nested_phrases(candidates, nested_percent), counts
    )
    return skew_join(scored, totals, "lang").select(
        *_PHRASE, "a", "l", "r", "n", "score"
    )


def select_top_collocations(collocations: DataFrame, count: int) -> DataFrame:
    """Return each language's top ``count`` phrases with a ``rank`` by score, frequency and text."""
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(_SHARES))
    top_per_bucket = top_n_per_group(collocations, ["lang", bucket], order_by, count)
    ranked = top_n_per_group(top_per_bucket, ["lang"], order_by, count)
    return ranked.select(
        "lang", F.col("rank").cast("bigint"), *collocations.drop("lang").columns
    )


def _subphrase(first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """Drop phrases that occur within one longer phrase at least ``nested_percent``% of the time.

    Only one-word extensions need to be checked, since longer ones cannot be more frequent.
    """
    subphrase_size = F.col("words") - 1
    subphrases = F.explode(
        F.array(_subphrase(1, subphrase_size), _subphrase(2, subphrase_size))
    )
    extension_counts = (
        candidates.filter("words > 2")
        .select("lang", subphrases.alias("phrase"), "a")
        .groupBy(_PHRASE)
        .agg(F.max("a").alias("longer"))
    )
    is_nested = 100 * F.col("longer") >= nested_percent * F.col("a")
    return candidates.join(extension_counts, _PHRASE, "left").filter(
        F.isnull("longer") | ~is_nested
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Find the lowest-scoring split of each phrase.

    A subphrase occurs at least as often as its phrase, so it is always present in ``counts``.
    """
    split_pos = F.col("cut")
    num_words = F.col("words")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), num_words - 1))
    )
    for name, part in {
        "l": _subphrase(1, split_pos),
        "r": _subphrase(split_pos + 1, num_words - split_pos),
    }.items():
        part_counts = counts.select(*_PHRASE, "count").toDF("lang", "part", name)
        splits = skew_join(
            splits.withColumn("part", part), part_counts, ["lang", "part"]
        )
    score = f"{SCORE_SCALE} * a::decimal(19) * a::decimal(19) div (l::decimal(19) * r::decimal(19))"
    weakest = F.min(F.struct(F.expr(score).alias("score"), "cut", "l", "r")).alias(
        "weakest"
    )
    return splits.groupBy(*_PHRASE, "a").agg(weakest).select(*_PHRASE, "a", "weakest.*")
