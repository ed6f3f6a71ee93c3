"""Extend a toxicity lexicon from labelled documents.

Each word is counted once per distinct context (previous and next word), so duplicate documents and
shared boilerplate do not inflate the counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from statistics import median_low

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from metatrail.llm.batches import compute_text_metrics
from metatrail.llm.folding import readings
from metatrail.llm.toxicity import (
    INSULT_LEXICON,
    MAX_LEXICON_CHARACTERS,
    STEM_WILDCARD,
    Lexicon,
    match_lexicon,
)
from metatrail.operators.joins import repartition_for_expansion
from metatrail.sources.scratch import ScratchTable, materialize, scratch_scope

MAX_EXAMPLES = 20_000

# An entry must be at least MIN_LIFT times as frequent in toxic text as in clean text. The gap must
# also be significant at roughly SIGNIFICANCE_LEVEL, Bonferroni-corrected for the vocabulary size.
MIN_LIFT = 15
SIGNIFICANCE_LEVEL = 0.05

# A word becomes an exception if it occurs at least this many times in clean text, and at no less
# than half its rate in toxic text.
MIN_BENIGN_OCCURRENCES = 3

_STEM_LENGTHS = range(3, 13)

# Log-spaced grid of candidate cutoffs: eight per doubling, for match densities from 1/2048 to 1.
_STEPS_PER_DOUBLING = 8
_CUTOFF_STEPS = range(-11 * _STEPS_PER_DOUBLING, 1)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = INSULT_LEXICON,
    max_examples: int = MAX_EXAMPLES,
) -> Lexicon:
    """Extend ``base_lexicon`` with words, stems, exceptions and a cutoff learned from ``labels``.

    ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1). Up to ``max_examples`` labels are sampled by
    hash, and every entry and exception they support is added, regardless of length. Null ids and
    labels are ignored, and a document with conflicting labels is treated as toxic. Returns
    ``base_lexicon`` unchanged if either class has no words.
    """
    sample = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    with scratch_scope():
        examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        examples = materialize(repartition_for_expansion(examples, "doc_id"))
        counts_table = ScratchTable(
            _count_word_occurrences(examples), F.struct(F.sum("toxic"), F.sum("clean"))
        )
        word_counts, (toxic_total, clean_total) = (
            counts_table.read(),
            counts_table.metric,
        )
        if not toxic_total or not clean_total:
            return base_lexicon
        weights = {
            **base_lexicon.weights,
            **_select_toxic_entries(word_counts, toxic_total / clean_total),
        }
        benign_words = _find_benign_words(
            word_counts, list(weights), toxic_total / clean_total
        )
        lexicon = Lexicon(weights, (*base_lexicon.exceptions, *benign_words))
        return replace(
            lexicon, cutoff=_find_best_cutoff(examples, lexicon) or base_lexicon.cutoff
        )


def _count_word_occurrences(examples: DataFrame) -> DataFrame:
    """Return each ``word``'s ``toxic`` and ``clean`` counts, and its first and last toxic id."""
    normalized = compute_text_metrics(
        lambda texts: (
            (f" {readings(text.decode(errors='replace'))[0]} ",) for text in texts
        ),
        "words string",
    )
    num_words = F.size("words") - 2
    offsets = {"before": 1, "word": 2, "after": 3}
    trigrams = F.arrays_zip(
        *(
            F.slice("words", start, num_words).alias(name)
            for name, start in offsets.items()
        )
    )
    toxic_id = F.when(F.col("toxic"), F.col("doc_id"))
    return (
        examples.withColumn("words", F.split(normalized["words"], " "))
        .select("doc_id", "toxic", F.inline(trigrams))
        .filter("word != ''")
        .groupBy("word", "toxic", F.hash("before", "after"))
        .agg(F.min(toxic_id).alias("doc_id"))
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
        )
    )


def _matching_entries() -> Column:
    """Return an array of the entries that would match ``word``: the word itself and its stems."""
    word = F.col("word")
    length = F.length(F.left("word", F.lit(_STEM_LENGTHS[-1])))
    stems = (
        F.when(length >= size, F.concat(word.substr(1, size), F.lit(STEM_WILDCARD)))
        for size in _STEM_LENGTHS
    )
    return F.array(word, *stems)


def _select_toxic_entries(
    word_counts: DataFrame, prior_odds: float
) -> dict[str, float]:
    """Select the entries that indicate toxicity and occur in more than one toxic document.

    Each entry is weighted by the smoothed fraction of its occurrences that are toxic.
    ``prior_odds`` is the ratio of toxic to clean occurrences across all words.
    """
    toxic, clean = F.col("toxic"), F.col("clean")

    def llr_term(observed: Column, prior: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (toxic + clean) / prior)
        ).otherwise(0)

    log_likelihood_ratio = llr_term(toxic, prior_odds / (1 + prior_odds)) + llr_term(
        clean, 1 / (1 + prior_odds)
    )
    candidates = (
        word_counts.withColumn("entry", F.explode(_matching_entries()))
        .filter("entry IS NOT NULL")
        .groupBy("entry")
        .agg(
            F.sum(toxic).alias("toxic"),
            F.sum(clean).alias("clean"),
            (F.min("first_id") < F.max("last_id")).alias("in_several"),
        )
        .filter(F.col("in_several") & (toxic >= MIN_LIFT * prior_odds * clean))
        .filter(
            log_likelihood_ratio >= math.log(word_counts.count() / SIGNIFICANCE_LEVEL)
        )
        .select(
            "entry",
            (toxic / (toxic + clean + 1)).alias("weight"),
            log_likelihood_ratio.alias("evidence"),
            # Group key: two entries can match the same word only if they share the shortest stem.
            F.left("entry", F.lit(_STEM_LENGTHS[0])).alias("family"),
        )
    )

    def prune_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_drop_overlapping_entries(group.to_pylist()))
        ).select(["entry", "weight"])

    selected = candidates.groupBy("family").applyInArrow(
        prune_group, "entry string, weight double"
    )
    return dict(_collect_entries(selected))


def _drop_overlapping_entries(candidates: list[dict]) -> Iterator[dict]:
    """Greedily select candidates by descending evidence, skipping any that overlap a selected one.

    Two entries overlap if they can match the same word. Ties go to the most specific entry.
    """

    def sort_key(row: dict) -> tuple:
        return (
            -row["evidence"],
            row["entry"].endswith(STEM_WILDCARD),
            -len(row["entry"]),
            row["entry"],
        )

    selected, selected_prefixes = set(), set()
    for row in sorted(candidates, key=sort_key):
        prefixes = {
            row["entry"].removesuffix(STEM_WILDCARD)[:size] + STEM_WILDCARD
            for size in _STEM_LENGTHS
        }
        if row["entry"] not in selected_prefixes and selected.isdisjoint(prefixes):
            yield row
            selected.add(row["entry"])
            selected_prefixes |= prefixes


def _find_benign_words(
    word_counts: DataFrame, entries: list[str], prior_odds: float
) -> list[str]:
    """Return false positives: words that match an entry but are comparably common in clean text."""
    benign = word_counts.filter(
        (F.col("clean") >= MIN_BENIGN_OCCURRENCES)
        & (F.col("toxic") <= 2 * prior_odds * F.col("clean"))
    )
    entries_df = word_counts.sparkSession.createDataFrame(
        pa.table({"entry": pa.array(entries, pa.string())})
    )
    matched = benign.withColumn("entry", F.explode(_matching_entries())).join(
        entries_df, "entry"
    )
    return [word for (word,) in _collect_entries(matched.select("word").distinct())]


def _collect_entries(entries: DataFrame) -> list[Row]:
    """Collect and sort ``entries``, raising ``ValueError`` if there are too many for a lexicon."""
    rows = entries.limit(MAX_LEXICON_CHARACTERS + 1).collect()
    if len(rows) > MAX_LEXICON_CHARACTERS:
        raise ValueError(
            "the lexicon is too large to broadcast; learn from fewer examples"
        )
    return sorted(rows)


def _find_best_cutoff(examples: DataFrame, lexicon: Lexicon) -> float | None:
    """Return the median of the cutoffs with the fewest errors; None if no toxic example matches."""
    density = match_lexicon(examples.sparkSession, lexicon)["density"]
    step = F.floor(F.log2(density) * _STEPS_PER_DOUBLING)
    histogram = (
        examples.select(step.alias("step"), "toxic").groupBy("step", "toxic").count()
    )
    bins = [row for row in histogram.collect() if row.step is not None]
    if not any(row.toxic for row in bins):
        return None
    errors = {
        cutoff: sum(count for step, toxic, count in bins if (step >= cutoff) != toxic)
        for cutoff in _CUTOFF_STEPS
    }
    min_errors = min(errors.values())
    return 2 ** (
        median_low(cutoff for cutoff in errors if errors[cutoff] == min_errors)
        / _STEPS_PER_DOUBLING
    )
