"""Find pairs of sets that meet a Jaccard similarity threshold, without comparing all pairs.

Nothing is sampled or capped, so no pair is missed:

1. Identical sets are deduplicated to one representative.
2. Sets are hash-partitioned into chunks of a few dozen tokens, so no row holds a large set. If
   two sets meet the threshold, then so does at least one pair of their corresponding chunks.
3. Prefix filtering: two similar chunks share two of their rarest tokens. These token pairs are
   the join keys, which keeps frequent tokens from making unrelated sets candidates.
4. The overlap of each candidate pair is summed over its chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import row_count, set_fingerprint
from metatrail.operators.joins import skew_join, tiled_join, with_group_aggregates
from metatrail.sources.schemas import TABLE_KEY
from metatrail.sources.scratch import materialize

# Maximum average number of tokens per chunk. A set's chunk count is always a power of two.
CHUNK_SIZE = 64

# Filter tolerance, so that rounding errors cannot drop a pair exactly at the threshold.
_EPSILON = 1e-9


def find_similar_transformations(attributes: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of transformations with similar sets of settings, including exact duplicates."""
    members = attributes.dropna(
        subset=["id_transformation", "code", "value_str"]
    ).select(
        F.col("id_transformation").alias("id"),
        F.xxhash64("code", "value_str").alias("token"),
    )
    sets, pairs = find_similar_sets(members, threshold)
    return _expand_to_duplicates(pairs, sets)


def find_similar_tables(catalog: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of tables with similar column names.

    Tables with identical column names are represented by the one with the smallest key.
    """
    members = catalog.select(
        F.struct(*TABLE_KEY).alias("id"),
        F.xxhash64(F.upper("column_name")).alias("token"),
    )
    _, pairs = find_similar_sets(members, threshold)
    return pairs.select("id_a.*", "id_b.*", "similarity").toDF(
        "schema_a", "table_a", "schema_b", "table_b", "similarity"
    )


def find_similar_sets(
    members: DataFrame, threshold: float, chunk_size: int = CHUNK_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Run a similarity self-join on sets given as rows of ``id`` and 64-bit ``token``.

    Returns every set with its ``representative`` (the smallest id among identical sets), and the
    similar pairs of representatives as ``id_a < id_b`` with their ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    members = materialize(members.distinct())
    fingerprints = members.groupBy("id").agg(
        row_count().alias("size"), set_fingerprint("token").alias("content")
    )
    sets = with_group_aggregates(
        fingerprints, ["content", "size"], representative=F.min("id")
    )
    sets = materialize(sets.drop("content"))
    representatives = sets.filter(F.col("id") == F.col("representative")).select(
        "id", "size"
    )

    min_similarity = threshold * (1 - _EPSILON)
    chunks = materialize(
        _build_chunks(members, representatives, min_similarity, chunk_size)
    )
    pairs = _compute_similarity(_find_candidate_pairs(chunks, min_similarity), chunks)
    return sets, pairs.filter(F.col("similarity") >= threshold)


def _build_chunks(
    members: DataFrame, sets: DataFrame, min_similarity: float, chunk_size: int
) -> DataFrame:
    """Hash-partition each set into ``2 ** cut`` chunks of tokens sorted by ascending frequency.

    A pair is compared at the split level (``cut``) of its smaller set. Each set is therefore
    split at its own level (``own_cut``) and at every coarser level a smaller similar set may use.
    """

    def split_level(size: Column) -> Column:
        return F.greatest(F.ceil(F.log2(size / chunk_size)), F.lit(0)).cast("int")

    shared_tokens = (
        members.groupBy("token").agg(row_count().alias("holders")).filter("holders > 1")
    )
    size = F.col("size")
    entries = F.sort_array(F.collect_list(F.struct("holders", "token")))
    return (
        skew_join(skew_join(members, sets, "id"), shared_tokens, "token", "left")
        .withColumn(
            "cut",
            F.explode(
                F.sequence(split_level(size * min_similarity), split_level(size))
            ),
        )
        .withColumn("chunk", F.pmod("token", F.pow(2, "cut").cast("bigint")))
        .groupBy("id", "size", "cut", "chunk")
        .agg(
            entries["token"].alias("tokens"),
            F.count_if(F.isnull("holders")).alias("unshared"),
        )
        .withColumn("own_cut", F.col("cut") == split_level(size))
    )


def _build_signatures(
    chunks: DataFrame, min_overlap_ratio: Column, side: str
) -> DataFrame:
    """Hash every token pair in each chunk's prefix into a join signature.

    If a similar chunk shares at least ``k = ceil(length * min_overlap_ratio)`` tokens, the first
    two of them fall within a prefix of ``length - k + 2`` tokens. A sentinel token is appended to
    cover the case where a single shared token is enough. ``room`` is an upper bound on the
    overlap, assuming the pair is the first two shared tokens.
    """
    length = F.size("tokens")
    unshared_count = F.col("unshared")
    prefix_length = length - F.ceil(length * min_overlap_ratio) + 2
    padded = F.array_append("tokens", F.lit(0).cast("bigint"))
    prefix = F.slice(
        padded, unshared_count + 1, F.greatest(prefix_length - unshared_count, F.lit(0))
    )
    remaining_tokens = F.slice("rarest", F.col("before") + 2, F.size("rarest"))
    return (
        chunks.withColumns({"length": length, "rarest": prefix})
        .select("*", F.posexplode("rarest").alias("before", "first"))
        .select("*", F.posexplode(remaining_tokens).alias("gap", "second"))
        .selectExpr(
            "cut",
            "xxhash64(first, second) AS signature",
            f"length - unshared - before - gap AS room_{side}",
            *(f"{name} AS {name}_{side}" for name in ("id", "size", "length")),
        )
    )


def _find_candidate_pairs(chunks: DataFrame, min_similarity: float) -> DataFrame:
    """Find candidate pairs of a smaller set ``a`` and a larger set ``b`` that share a signature."""
    # The overlap of similar chunks is at least this fraction of their combined length.
    overlap_factor = min_similarity / (1 + min_similarity)
    # The smaller of two similar sets has a higher overlap ratio, but its chunks may not.
    smaller_overlap_ratio = F.when(F.col("cut") == 0, 2 * overlap_factor).otherwise(
        min_similarity
    )
    signatures_a = _build_signatures(
        chunks.filter("own_cut"), smaller_overlap_ratio, "a"
    )
    signatures_b = _build_signatures(chunks, F.lit(min_similarity), "b")
    size_a, size_b = F.col("size_a"), F.col("size_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (F.col("id_a") < F.col("id_b"))
    )
    positional_filter = (
        F.least("room_a", "room_b")
        >= (F.col("length_a") + F.col("length_b")) * overlap_factor
    )
    return (
        tiled_join(signatures_a, signatures_b, ["cut", "signature"])
        .filter(positional_filter & is_ordered & (size_a >= size_b * min_similarity))
        .select("id_a", "size_a", "id_b", "size_b", "cut")
        .distinct()
    )


def _compute_similarity(candidates: DataFrame, chunks: DataFrame) -> DataFrame:
    def alias_chunks(side: str) -> DataFrame:
        return chunks.select("id", "cut", "chunk", "tokens").toDF(
            f"id_{side}", "cut", "chunk", f"tokens_{side}"
        )

    chunk_pairs = skew_join(candidates, alias_chunks("a"), ["id_a", "cut"])
    chunk_pairs = skew_join(chunk_pairs, alias_chunks("b"), ["id_b", "cut", "chunk"])
    overlap = F.col("overlap")
    return (
        chunk_pairs.groupBy(
            "id_a", "id_b", (F.col("size_a") + F.col("size_b")).alias("sizes")
        )
        .agg(F.sum(F.size(F.array_intersect("tokens_a", "tokens_b"))).alias("overlap"))
        .select(
            F.least("id_a", "id_b").alias("id_a"),
            F.greatest("id_a", "id_b").alias("id_b"),
            (overlap / (F.col("sizes") - overlap)).alias("similarity"),
        )
    )


def _expand_to_duplicates(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand pairs of representatives into pairs of all the sets they represent."""
    duplicated = (
        sets.filter(F.col("id") != F.col("representative"))
        .select("representative")
        .distinct()
    )
    pairs = materialize(
        pairs.union(duplicated.select("representative", "representative", F.lit(1.0)))
    )
    id_mapping = sets.select("representative", "id")
    expanded = tiled_join(pairs, id_mapping.toDF("id_a", "copy_a"), ["id_a"])
    expanded = tiled_join(expanded, id_mapping.toDF("id_b", "copy_b"), ["id_b"])
    return expanded.filter(
        (F.col("id_a") != F.col("id_b")) | (F.col("copy_a") < F.col("copy_b"))
    ).select(
        F.least("copy_a", "copy_b").alias("id_a"),
        F.greatest("copy_a", "copy_b").alias("id_b"),
        "similarity",
    )
