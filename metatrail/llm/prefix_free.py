"""Count word n-grams using prefix-free parsing (Boucher et al. 2019).

A text is a sequence of *symbols*: its words, plus a separator for each piece delimiter. A window
slides over the symbols, and wherever its hash is a multiple of a modulus, one chunk ends with that
window and the next begins with it. Chunk boundaries are therefore content-defined, and a passage
produces the same chunks regardless of its position.

The *dictionary* stores each distinct chunk once, with its frequency in the parse. N-grams are
counted over the dictionary, weighted by that frequency, so duplicates and shared passages are
processed only once. The overlap is one symbol shorter than the longest n-gram. Each n-gram is
assigned to the single chunk in which it starts before the trailing overlap, and is fully contained
in that chunk.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from metatrail.llm.batches import compute_text_metrics, iter_slices
from metatrail.llm.language import UNDETERMINED
from metatrail.sources.scratch import ScratchTable

# Characters that end a piece. N-grams never span a delimiter.
PIECE_DELIMITERS = b".,;:!?\n\v\f\r"

# Approximate amount of dictionary text per aggregation bucket. Does not affect the result.
BUCKET_BYTES = 1 << 23

_SEPARATOR = b"."
_FOLDING_TABLE = bytes.maketrans(
    PIECE_DELIMITERS, _SEPARATOR * len(PIECE_DELIMITERS)
).lower()
# Fibonacci hashing constant (odd, with well-mixed bits): 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_BYTES = 1 << 22
_BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class ParsingConfig:
    """Parser settings: chunks average ``modulus`` symbols, and n-grams have up to ``max_words`` words."""

    max_words: int = 3
    modulus: int = 48

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.modulus < 1:
            raise ValueError("max_words must be at least 2 and modulus at least 1")

    @property
    def overlap(self) -> int:
        return self.max_words - 1

    def chunks(self, text: bytes) -> Iterator[bytes]:
        """Yield the chunks of a text in order, with symbols separated by single spaces."""
        symbols = (
            text.translate(_FOLDING_TABLE)
            .replace(_SEPARATOR, b" %b " % _SEPARATOR)
            .split()
        )
        num_symbols = len(symbols)
        symbols += [_SEPARATOR] * self.overlap
        symbol_hashes = _hash_values(symbols)
        window_hashes = np.zeros(num_symbols, np.uint64)
        for shift in range(self.overlap):
            window_hashes += symbol_hashes[shift : shift + num_symbols]
            window_hashes *= _HASH_MULTIPLIER
        is_trigger = (window_hashes >> 32) % self.modulus == 0
        is_trigger[:1] = True
        for start, end in pairwise(np.append(np.flatnonzero(is_trigger), num_symbols)):
            yield b" ".join(symbols[start : end + self.overlap])


def build_chunk_dictionary(
    docs: DataFrame, config: ParsingConfig = ParsingConfig()
) -> DataFrame:
    """Return each distinct ``chunk`` per ``lang`` with its ``frequency`` in the parse."""
    parsed = compute_text_metrics(
        lambda texts: ((list(Counter(config.chunks(text)).items()),) for text in texts),
        "chunks array<struct<chunk binary, frequency bigint>>",
    )
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED))
    return (
        docs.select(lang.alias("lang"), F.inline(parsed["chunks"]))
        .groupBy("lang", "chunk")
        .agg(F.sum("frequency").alias("frequency"))
    )


def count_ngrams(
    docs: DataFrame, min_count: int = 1, config: ParsingConfig = ParsingConfig()
) -> DataFrame:
    """Count all unigrams, and all longer n-grams that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase``, its number of ``words`` and ``count``. Text is split on spaces,
    tabs and ``PIECE_DELIMITERS``, and A-Z is lowercased. Overlapping occurrences and duplicate rows
    are all counted. A null language becomes ``und``, and null or empty texts contribute nothing.
    Long texts are not truncated and other columns are ignored. Empty input produces empty output.
    """
    dictionary = ScratchTable(
        build_chunk_dictionary(docs, config), F.sum(F.length("chunk"))
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = math.ceil((dictionary.metric or 0) / BUCKET_BYTES)
    num_buckets = max(num_buckets, _BUCKETS_PER_PARTITION * num_partitions)
    # Process one n-gram size at a time, so only one n-gram shuffle is on disk at once.
    tables = []
    for ngram_size in range(1, config.max_words + 1):
        partial_counts = _build_partial_counts(
            dictionary.read(), ngram_size, config.overlap, num_buckets
        )
        counts = _merge_partial_counts(
            partial_counts, min_count if ngram_size > 1 else 1
        )
        tables.append(ScratchTable(counts.withColumn("words", F.lit(ngram_size))))
    return ScratchTable.read_all(tables).select("lang", "phrase", "words", "count")


def _build_partial_counts(
    dictionary: DataFrame, ngram_size: int, overlap: int, num_buckets: int
) -> DataFrame:
    """Pre-aggregate the weighted n-grams of each dictionary slice into one row per ``bucket``.

    Most n-grams are short and occur once, so per-row overhead would exceed their payload. The
    bucket is a hash of the whole n-gram, so a frequent one takes no more space than a rare one.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["chunk"], _BATCH_BYTES):
                yield _pack_by_bucket(
                    _sum_by_ngram(
                        _extract_weighted_ngrams(batch[row_slice], ngram_size, overlap)
                    ),
                    num_buckets,
                )

    entries = dictionary.select(
        F.hex("lang").cast("binary").alias("lang"), "chunk", "frequency"
    )
    return entries.mapInArrow(
        pre_aggregate, "bucket bigint, ngrams binary, counts array<bigint>"
    )


def _extract_weighted_ngrams(
    entries: pa.RecordBatch, ngram_size: int, overlap: int
) -> pa.Table:
    """Return each ``ngram`` assigned to a chunk, prefixed by language, with the chunk's frequency."""
    chunks = pc.split_pattern(entries["chunk"], b" ")
    symbols = chunks.flatten()
    chunk_indices = pc.list_parent_indices(chunks).to_numpy()
    is_word = pc.not_equal(symbols, _SEPARATOR).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(chunk_indices[:-overlap] == chunk_indices[overlap:])
    for shift in range(ngram_size):
        starts = starts[is_word[starts + shift]]
    word_arrays = (symbols.take(starts + shift) for shift in range(ngram_size))
    ngrams = pc.binary_join_element_wise(
        entries["lang"].take(chunk_indices[starts]), *word_arrays, b" "
    )
    return pa.table(
        {"ngram": ngrams, "count": entries["frequency"].take(chunk_indices[starts])}
    )


def _pack_by_bucket(ngram_counts: pa.Table, num_buckets: int) -> pa.RecordBatch:
    bucket_ids = (_hash_values(ngram_counts["ngram"].to_numpy()) % num_buckets).astype(
        np.int64
    )
    order = np.argsort(bucket_ids)
    distinct_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    ngrams, counts = (
        pa.ListArray.from_arrays(
            np.append(starts, len(order)), column.take(order).combine_chunks()
        )
        for column in ngram_counts.columns
    )
    return pa.record_batch(
        {
            "bucket": distinct_buckets,
            "ngrams": pc.binary_join(ngrams, b"\n"),
            "counts": counts,
        }
    )


def _merge_partial_counts(partial_counts: DataFrame, min_count: int) -> DataFrame:
    """Merge each bucket's counts incrementally, so memory scales with its distinct n-grams."""

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            ngrams = pc.split_pattern(batch["ngrams"], b"\n").flatten()
            buffered.append(
                pa.table({"ngram": ngrams, "count": batch["counts"].flatten()})
            )
            if sum(map(len, buffered)) > 2 * len(buffered[0]):
                buffered = [_sum_by_ngram(pa.concat_tables(buffered))]
        totals = _sum_by_ngram(pa.concat_tables(buffered))
        yield from totals.filter(
            pc.greater_equal(totals["count"], min_count)
        ).to_batches()

    lang, phrase = (
        F.split(F.col("ngram").cast("string"), " ", 2)[index] for index in (0, 1)
    )
    return (
        partial_counts.groupBy("bucket")
        .applyInArrow(merge_bucket, "ngram binary, count bigint")
        .select(
            F.unhex(lang).cast("string").alias("lang"), phrase.alias("phrase"), "count"
        )
    )


def _sum_by_ngram(counts: pa.Table) -> pa.Table:
    totals = counts.group_by("ngram", use_threads=False).aggregate([("count", "sum")])
    return pa.table({"ngram": totals["ngram"], "count": totals["count_sum"]})


def _hash_values(values: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, values), np.uint64)
