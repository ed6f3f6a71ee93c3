"""Exact deduplication with a three-stage salted aggregation, using only built-in functions.

Each task first reduces its local duplicates to one candidate. Candidates are then aggregated by
digest and salt, and finally merged across salts. This prevents skew: no task receives more than a
few rows per text, however many duplicates it has. The full content is part of the grouping key at
every stage, so a digest collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import row_count
from metatrail.llm.corpus import (
    WHITESPACE,
    document_key,
    select_documents_by_key,
    text_or_empty,
)
from metatrail.operators.joins import skew_join
from metatrail.sources.scratch import materialize

# A text present in all N input partitions sends at most N / NUM_SALTS rows to each salted group.
NUM_SALTS = 256


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring ASCII whitespace.

    Returns ``doc_id``, the canonical document's ``keep_id``, ``group_size``, ``kept`` and the
    ``digest`` of the text with whitespace removed. The canonical document has the longest original
    text, with ties broken by smallest id. Null, empty and blank texts form one group. Repeated rows
    count toward ``group_size`` but are reported once, so each group has exactly one ``kept`` row.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    normalized = _with_normalized_content(docs, digest)
    # Emit each row twice: with its content to build the group, and without it to record membership.
    # This way the texts are read, normalized and hashed only once.
    exploded = normalized.withColumn("member", F.explode(F.array(F.lit(None), "key")))
    exploded = exploded.withColumn(
        "content", F.when(F.isnull("member"), F.col("content"))
    )
    aggregated = materialize(
        _select_canonical_documents(exploded, salts, "member").drop("content")
    )
    groups = aggregated.filter("member IS NULL").drop("member")
    # The aggregation has already compared the full contents. If there are no digest collisions,
    # the digest alone is a safe join key, which avoids shuffling the texts again.
    if groups.groupBy("digest").count().filter("count > 1").isEmpty():
        member_keys = aggregated.filter("member IS NOT NULL").selectExpr(
            "member AS key", "digest"
        )
        members = skew_join(member_keys, groups, "digest")
    else:
        members = skew_join(
            normalized.distinct(),
            _select_canonical_documents(normalized, salts),
            ["digest", "content"],
        )
    return members.select(
        "key.doc_id",
        F.col("winner.key.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("winner.key")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = NUM_SALTS) -> DataFrame:
    """Select the canonical row of each group, as defined by ``find_exact_duplicates``."""
    canonical_docs = _select_canonical_documents(
        _with_normalized_content(docs, sha256), salts
    )
    return select_documents_by_key(
        docs, materialize(canonical_docs.select("winner.key"))
    )


def _with_normalized_content(
    docs: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    return docs.select(
        document_key().alias("key"),
        F.length(text_or_empty()).alias("length"),
        F.regexp_replace(text_or_empty(), f"[{WHITESPACE}]", "").alias("content"),
    ).withColumn("digest", digest(F.col("content")))


def _select_canonical_documents(
    df: DataFrame, salts: int, *extra_keys: str
) -> DataFrame:
    """Compute ``winner`` and ``group_size`` per ``digest``, ``content`` and ``extra_keys``.

    All rows in a partition share a salt, so the first map-side partial aggregation fully
    deduplicates each partition.
    """
    if salts < 1:
        raise ValueError("salts must be at least 1")
    sort_key = F.struct((-F.col("length")).alias("shortness"), "key")
    salted = (
        df.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "content", *extra_keys, "salt")
        .agg(F.min(sort_key).alias("winner"), row_count().alias("group_size"))
    )
    return salted.groupBy("digest", "content", *extra_keys).agg(
        F.min("winner").alias("winner"), F.sum("group_size").alias("group_size")
    )
