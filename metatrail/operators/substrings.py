"""Multi-pattern substring search that avoids a cross join of search strings (needles) and texts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.operators.joins import (
    disable_broadcast,
    skew_join,
    with_group_aggregates,
)
from metatrail.sources.scratch import ScratchTable, materialize

# Maximum total needle length to broadcast. The automaton uses about 40 bytes per character.
MAX_BROADCAST_CHARACTERS = 2_000_000

# Each needle is indexed by one byte n-gram, its anchor, of the largest width here that fits.
_ANCHOR_WIDTHS = (1, 2, 4, 8, 16)

# Before the shuffle, n-grams are checked against a Bloom filter of the anchors with 2 ** 26 bits.
_FILTER_BITS = 26

_BYTES_PER_PORTION = 1 << 16
# Fibonacci hashing multiplier: 2 ** 64 divided by the golden ratio, odd and with well-mixed bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SubstringFinder:
    """Matches texts case-insensitively against the ``needle`` column of a table.

    If the needles fit within ``MAX_BROADCAST_CHARACTERS``, they are broadcast and each text is
    scanned once by an Aho-Corasick automaton, with no shuffle. Otherwise they stay distributed and
    are joined to the texts on n-gram hashes. Null and empty needles match nothing.
    """

    def __init__(self, needles: DataFrame) -> None:
        normalized = needles.select(F.upper("needle").alias("needle")).filter(
            "needle != ''"
        )
        total_length = normalized.agg(F.sum(F.length("needle"))).first()[0] or 0
        self._needles = normalized
        self.is_broadcast = total_length <= MAX_BROADCAST_CHARACTERS

    def find(self, rows: DataFrame, text: str) -> DataFrame:
        """Return one row per input row and distinct needle found in its ``text`` column.

        Adds the uppercased ``needle`` and ``is_whole``, which is true if it equals the entire text.
        """
        find_matches = self._scan if self.is_broadcast else self._join
        matches = find_matches(rows.filter(F.col(text) != ""), F.upper(text))
        # Uppercasing never shortens a text, so a length check avoids redoing it for every hit
        # in a long text.
        may_be_exact = F.octet_length(text) <= 4 * F.length("needle")
        return matches.withColumn(
            "is_whole", may_be_exact & (F.upper(text) == F.col("needle"))
        )

    def _scan(self, rows: DataFrame, upper_text: Column) -> DataFrame:
        needles = {row["needle"] for row in self._needles.collect()}
        if not needles:
            return rows.filter(upper_text.isNull()).withColumn("needle", upper_text)
        broadcast_needles = rows.sparkSession.sparkContext.broadcast(needles)

        @F.arrow_udf("array<string>")
        def find_needles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            import ahocorasick

            automaton = ahocorasick.Automaton()
            for needle in broadcast_needles.value:
                automaton.add_word(needle, needle)
            automaton.make_automaton()
            for batch in batches:
                texts = batch.dictionary_encode()
                matches = [
                    list({needle for _, needle in automaton.iter(text)})
                    for text in texts.dictionary.to_pylist()
                ]
                yield pa.array(matches, pa.list_(pa.string())).take(texts.indices)

        return rows.withColumn("needle", F.explode(find_needles(upper_text)))

    def _join(self, rows: DataFrame, upper_text: Column) -> DataFrame:
        """Join Bloom-filtered n-grams to the needles' anchors, then verify each candidate match."""
        anchors = ScratchTable(self._anchors(), F.collect_set("width"))
        widths = anchors.metric
        bloom_filter = rows.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(anchors.read())
        )

        @F.arrow_udf("array<bigint>")
        def find_candidate_ngrams(batch: pa.Array) -> pa.Array:
            texts = batch.dictionary_encode()
            return _pieces(texts.dictionary, widths, bloom_filter.value).take(
                texts.indices
            )

        # Mark the UDF nondeterministic, or Spark evaluates it again for the filter on its result.
        with_ngrams = rows.withColumn(
            "_pieces", find_candidate_ngrams.asNondeterministic()(upper_text)
        )
        prefiltered = with_ngrams.filter(F.size("_pieces") > 0).withColumn(
            "_text", F.xxhash64(upper_text)
        )
        prefiltered = materialize(prefiltered)
        ngrams = prefiltered.select(
            "_text", F.explode(F.array_distinct("_pieces")).alias("piece")
        )
        candidates = skew_join(
            disable_broadcast(ngrams.distinct()), anchors.read(), "piece"
        )
        return (
            skew_join(
                prefiltered.drop("_pieces"),
                candidates.select("_text", "needle"),
                "_text",
            )
            .filter(upper_text.contains(F.col("needle")))
            .drop("_text")
        )

    def _anchors(self) -> DataFrame:
        """Return each needle's rarest n-gram across all needles as ``piece`` with its ``width``."""

        @F.arrow_udf("array<bigint>")
        def hash_needle_ngrams(needles: pa.Array, widths: pa.Array) -> pa.Array:
            all_ngrams = pa.concat_arrays(
                [_pieces(needles, [width]) for width in _ANCHOR_WIDTHS]
            )
            width_indices = np.searchsorted(_ANCHOR_WIDTHS, widths.to_numpy())
            return all_ngrams.take(
                width_indices * len(needles) + np.arange(len(needles))
            )

        num_bytes = F.octet_length("needle")
        width = F.greatest(
            *(F.when(num_bytes >= width, width) for width in _ANCHOR_WIDTHS)
        )
        needles = self._needles.distinct().withColumn("width", width)
        ngrams = materialize(
            needles.withColumn(
                "piece", F.explode(hash_needle_ngrams("needle", "width"))
            )
        )
        return (
            with_group_aggregates(ngrams, ["piece"], sharers=F.count("needle"))
            .groupBy("needle", "width")
            .agg(F.min_by("piece", F.struct("sharers", "piece")).alias("piece"))
        )


def _build_bloom_filter(anchors: DataFrame) -> np.ndarray:
    """Build a Bloom filter of 64-bit words, setting the bit indexed by each anchor's high bits."""
    bit = F.shiftrightunsigned("piece", 64 - _FILTER_BITS)
    words = (
        anchors.groupBy(F.shiftright(bit, 6).alias("word"))
        .agg(
            F.bit_or(
                F.call_function(
                    "shiftleft", F.lit(1).cast("bigint"), bit.cast("int") % 64
                )
            )
        )
        .toArrow()
    )
    bloom_filter = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bloom_filter[words[0].to_numpy()] = words[1].to_numpy()
    return bloom_filter


def _pieces(
    texts: pa.Array, widths: Sequence[int], bloom_filter: np.ndarray | None = None
) -> pa.Array:
    """Return each text's byte n-gram hashes for the given widths, optionally Bloom-filtered."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = np.cumsum([0, *map(len, encoded)])
    row_indices = [np.empty(0, np.int64)]
    ngrams = [np.empty(0, np.uint64)]
    for start in range(0, len(data), _BYTES_PER_PORTION):
        for width, hashes in _window_hashes(data[start:], widths):
            positions = (
                np.arange(len(hashes))
                if bloom_filter is None
                else _probe_bloom_filter(hashes, bloom_filter)
            )
            text_indices = (
                np.searchsorted(text_offsets, start + positions, side="right") - 1
            )
            in_bounds = start + positions + width <= text_offsets[text_indices + 1]
            row_indices.append(text_indices[in_bounds])
            ngrams.append(hashes[positions[in_bounds]])
    row_indices = np.concatenate(row_indices)
    ngrams = np.concatenate(ngrams).view(np.int64)
    offsets = np.cumsum(
        np.bincount(row_indices + 1, minlength=len(text_offsets)), dtype=np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, ngrams[np.argsort(row_indices, kind="stable")]
    )


def _window_hashes(
    data: np.ndarray, widths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield, per width, the hashes of n-grams starting in the first ``_BYTES_PER_PORTION`` bytes.

    Each n-gram's hash is computed from the hashes of its two halves.
    """
    hashes = (data[: _BYTES_PER_PORTION + max(widths)] + np.uint64(1)) * _MULTIPLIER
    for width in _ANCHOR_WIDTHS:
        if half := width // 2:
            hashes = ((hashes ^ hashes >> 29)[:-half] + 2 * hashes[half:]) * _MULTIPLIER
        if width in widths:
            yield width, hashes[:_BYTES_PER_PORTION]


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    bits = (hashes >> 64 - _FILTER_BITS).view(np.int64)
    return np.flatnonzero(bloom_filter[bits >> 6] >> (bits & 63) & 1)
