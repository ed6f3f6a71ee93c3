"""Identify languages by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.llm.batches import SLICE_BYTES, compute_text_metrics, iter_slices
from metatrail.llm.corpus import text_bytes, unique_column_name
from metatrail.sources.scratch import IterationState, materialize

UNDETERMINED = "und"

# Maximum block size (languages x buckets). Models are trained and broadcast one block at a time.
MAX_BLOCK_CELLS = 1 << 24

# Sentinel bucket that holds a language's document count.
_DOC_COUNT_BUCKET = -1

# The most likely language, its unnormalized log posterior (top), and the sum of
# exp(log posterior - top) over all languages (mass).
_PREDICTION_SCHEMA = "lang string, top double, mass double"

# Fibonacci hashing multiplier: an odd constant close to 2 ** 32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-grams of length 1 to ``max_order``, hashed into ``2 ** bits`` buckets.

    Letters are lowercased, and each run of non-letters is collapsed to a single space.
    """

    max_order: int = 3
    bits: int = 16

    @property
    def languages_per_block(self) -> int:
        return max(MAX_BLOCK_CELLS >> self.bits, 1)

    def count(
        self, texts: list[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield sparse (rows, buckets, counts) matrices that sum to the texts' n-gram counts."""
        code_points, rows = _to_code_points(texts)
        key_dtype = np.promote_types(
            np.min_scalar_type(len(texts) << self.bits), np.uint32
        )
        rows = rows.astype(key_dtype) << self.bits
        for start in range(0, len(code_points), SLICE_BYTES):
            hashes = np.zeros(SLICE_BYTES, np.uint32)
            keys = []
            for offset in range(start, start + self.max_order):
                next_chars = code_points[offset : offset + SLICE_BYTES]
                size = len(next_chars)
                hashes = (hashes[:size] + next_chars) * _HASH_MULTIPLIER
                ngram_rows = rows[start : start + size]
                is_valid = (
                    next_chars != _SPACE
                    if offset == start
                    else ngram_rows == rows[offset:][:size]
                )
                keys.append((ngram_rows | hashes >> 32 - self.bits)[is_valid])
            keys, counts = np.unique(np.concatenate(keys), return_counts=True)
            yield *np.divmod(keys.astype(np.int64), 1 << self.bits), counts


@dataclass(frozen=True, eq=False)
class LanguageBlock:
    """Model parameters for a subset of languages. ``log_probabilities`` is languages x buckets."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    is_last: bool


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained naive Bayes language classifier.

    ``counts`` is a materialized table of the non-zero ``count`` for each ``lang`` and ``bucket``.
    """

    features: NgramFeatures
    smoothing: float
    counts: DataFrame

    def blocks(self) -> Iterator[LanguageBlock]:
        """Yield the model as dense blocks of bounded size, with languages in code-point order."""
        size = self.features.languages_per_block
        remaining = self.counts
        while (
            rows := remaining.filter(F.col("bucket") == _DOC_COUNT_BUCKET)
            .orderBy("lang")
            .take(size + 1)
        ):
            languages = [row.lang for row in rows[:size]]
            in_block = F.col("lang") <= languages[-1]
            yield self._block(
                languages, remaining.filter(in_block).toArrow(), len(rows) <= size
            )
            remaining = remaining.filter(~in_block)

    def _block(
        self, languages: list[str], counts: pa.Table, is_last: bool
    ) -> LanguageBlock:
        totals = np.zeros((len(languages), (1 << self.features.bits) + 1))
        lang_indices = pc.index_in(counts["lang"], pa.array(languages)).to_numpy()
        totals[lang_indices, counts["bucket"].to_numpy()] = counts["count"].to_numpy()
        log_priors = np.log(totals[:, _DOC_COUNT_BUCKET])
        probs = totals[:, :_DOC_COUNT_BUCKET]
        probs += self.smoothing
        probs /= probs.sum(axis=1, keepdims=True)
        return LanguageBlock(
            languages, log_priors, np.log(probs, out=probs).astype(np.float32), is_last
        )


def train_language_model(
    docs: DataFrame, features: NgramFeatures = NgramFeatures(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model from the n-gram counts of all rows with a non-null ``lang``.

    Any number of languages is supported. Texts are not truncated and rows are not deduplicated.
    Other columns are ignored, and empty input returns a model with no languages.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros((1 << features.bits) + 1, np.int64))
        for batch in batches:
            for language, texts in _group_by_language(batch):
                totals[language][_DOC_COUNT_BUCKET] += len(texts)
                for chunk in iter_slices(texts):
                    for _, buckets, counts in features.count(texts[chunk].to_pylist()):
                        np.add.at(totals[language], buckets, counts)
                if len(totals) >= features.languages_per_block:
                    yield from _flush_counts(totals)
        yield from _flush_counts(totals)

    examples = docs.filter("lang IS NOT NULL").select(
        "lang", text_bytes().alias("text")
    )
    partial_counts = examples.mapInArrow(
        count_ngrams, "lang string, bucket bigint, count bigint"
    )
    total_counts = partial_counts.groupBy("lang", "bucket").agg(
        F.sum("count").alias("count")
    )
    return LanguageModel(features, smoothing, materialize(total_counts))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each document's most likely language as ``lang_pred``, along with its ``score``.

    The score is the posterior probability, and ties go to the first language in code-point order.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had
    no training examples. Rows are scored independently, without truncation or deduplication.
    Existing columns with the output names are overwritten, and empty input returns an empty result.

    The documents are scanned once per language block and materialized between blocks.
    """
    temp_col = unique_column_name(docs, "verdict")
    state = IterationState(docs)
    prediction = F.lit(None).cast(f"struct<{_PREDICTION_SCHEMA}>")
    for block in model.blocks():
        broadcast_block = docs.sparkSession.sparkContext.broadcast(block)
        prediction = _merge_predictions(
            prediction, _predict_block(model.features, broadcast_block)
        )
        if block.is_last:
            break
        state.advance(state.rows.withColumn(temp_col, prediction))
        prediction = F.col(temp_col)
        broadcast_block.destroy()
    language = F.coalesce(prediction["lang"], F.lit(UNDETERMINED))
    score = F.coalesce(1 / prediction["mass"], F.lit(0.0))
    return state.rows.withColumns({"lang_pred": language, "score": score}).drop(
        temp_col
    )


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    indices_by_lang = defaultdict(list)
    for i, language in enumerate(batch["lang"].to_pylist()):
        indices_by_lang[language].append(i)
    return (
        (language, batch["text"].take(indices))
        for language, indices in indices_by_lang.items()
    )


def _flush_counts(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while totals:
        language, counts = totals.popitem()
        buckets = np.append(
            np.flatnonzero(counts[:_DOC_COUNT_BUCKET]), _DOC_COUNT_BUCKET
        )
        languages = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"lang": languages, "bucket": buckets, "count": counts[buckets]}
        )


def _predict_block(features: NgramFeatures, broadcast_block: Broadcast) -> Column:
    """Return a column with each document's prediction among the languages of one block."""

    def predict(texts: list[bytes]) -> Iterator[tuple]:
        block = broadcast_block.value
        scores = np.repeat(block.log_priors[:, None], len(texts), axis=1)
        has_letters = np.zeros(len(texts), bool)
        for rows, buckets, counts in features.count(texts):
            row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
            unique_rows = rows[row_starts]
            has_letters[unique_rows] = True
            for lang_scores, log_probabilities in zip(scores, block.log_probabilities):
                lang_scores[unique_rows] += np.add.reduceat(
                    log_probabilities[buckets] * counts, row_starts
                )
        for logits, has_features in zip(scores.T, has_letters):
            if has_features:
                yield block.languages[logits.argmax()], logits.max(), np.exp(
                    logits - logits.max()
                ).sum()
            else:
                yield None, None, None

    return compute_text_metrics(predict, _PREDICTION_SCHEMA)


def _merge_predictions(previous: Column, current: Column) -> Column:
    max_logit = F.greatest(previous["top"], current["top"])
    masses = [
        pred["mass"] * F.exp(pred["top"] - max_logit) for pred in (previous, current)
    ]
    return F.struct(
        F.when(previous["top"] == max_logit, previous["lang"])
        .otherwise(current["lang"])
        .alias("lang"),
        max_logit.alias("top"),
        (F.coalesce(masses[0], F.lit(0.0)) + masses[1]).alias("mass"),
    )


def _to_code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points of all space-padded texts, and the row index of each."""
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    alphabet = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(alphabet[-1] + 1, np.uint32)
    lookup_table[alphabet] = [
        ord(c.lower()[0]) if c.isalpha() else _SPACE for c in map(chr, alphabet)
    ]
    code_points = lookup_table[code_points]
    is_letter = code_points != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[np.cumsum(lengths) - lengths] = True
    return (
        code_points[keep_mask],
        np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)[keep_mask],
    )
