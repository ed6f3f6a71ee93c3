"""Corpus table definitions and document key helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metatrail.sources.schemas import Table
from metatrail.sources.tables import SourceTables

DOCUMENTS = Table(
    "documents",
    relation="public.documents",
    split_column="doc_id",
    columns={
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table(
    "labels",
    relation="public.labels",
    split_column="doc_id",
    columns={"doc_id": "bigint", "quality": "int", "toxic": "int"},
)

# Word delimiters (ASCII whitespace), for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    return SourceTables(spark, source).read(DOCUMENTS)


def read_labels(spark: SparkSession, source: str) -> DataFrame:
    return SourceTables(spark, source).read(LABELS)


def text_or_empty() -> Column:
    """Return the document text, with null replaced by an empty string."""
    return F.coalesce("text", F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the id hashes deterministically to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_key() -> Column:
    """Return a sortable key that identifies documents even when ids are null or duplicated."""
    return build_document_key(
        F.col("doc_id").cast("bigint"), F.xxhash64(text_or_empty())
    )


def build_document_key(doc_id: Column, text_hash: Column) -> Column:
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def select_documents_by_key(
    docs: DataFrame, keys_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Return one document row per occurrence of its ``key`` in the single-column ``keys_df``.

    If rows share a key but differ in other columns, an arbitrary one is kept.
    """
    key_name = unique_column_name(docs, "key")
    # Cast up front: an implicit cast in the join would change the partitioning and reshuffle texts.
    key = (document_key() if key is None else key).cast(keys_df.schema[0].dataType)
    keyed_docs = docs.withColumn(key_name, key)
    return (
        keyed_docs.dropDuplicates([key_name])
        .join(keys_df.toDF(key_name), key_name)
        .drop(key_name)
    )
