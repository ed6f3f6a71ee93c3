"""Helpers for building small test corpora. All texts, insults and misspellings are synthetic."""

import math
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from metatrail.llm.corpus import DOCUMENTS, LABELS
from tests.support import append_source_file, get_executed_plan, create_df

# Column names the operators use themselves, which input columns could collide with.
COLLIDING_COLUMN_NAMES = """
    key KEY_ group size row row_ range running target copies weight content digest salt length
    winner fingerprint tree bytes start spans windows score predicted terms words toxic n_words
    notices lang_pred ids piece offset sequence_id kept chunk frequency phrase rank shard block
    dimension window verdict smallest query_id anchor_id
""".split()

LONG_TEXT = " ".join(f"w{i * i % 99991}" for i in range(200_000))

# Null, empty, blank and very long texts, a duplicate row, a duplicate ID, and nulls in every column.
EDGE_CASE_ROWS = [
    (1, None, "en", "web", None),
    (2, "", None, "web", 0),
    (3, " \t\r\n", "en", None, 4),
    (4, LONG_TEXT, "en", "books", len(LONG_TEXT)),
    (5, "the same row twice", "en", "web", 18),
    (5, "the same row twice", "en", "web", 18),
    (6, "one id, first text", "en", "web", 18),
    (6, "eine Nummer, zweiter Text 🙂", "de", "web", 27),
    (None, "a text without an id", "en", "web", 20),
    (None, None, None, None, None),
]

# (vec_id, embedding, label) rows whose null or non-finite values make them invalid for vector search.
INVALID_VECTORS = [
    (900, None, 0),
    (901, [1.0, None], 0),
    (902, [math.nan, 1.0], 1),
    (903, [1.0, -math.inf], 0),
    (None, [9.0, 9.0], 0),
]


def documents(spark, rows):
    """Create a documents DataFrame from tuples of the table's leading columns."""
    return create_df(spark, DOCUMENTS, rows)


def documents_from_texts(spark, texts):
    return documents(spark, list(enumerate(texts)))


def edge_case_documents(spark):
    return with_colliding_columns(documents(spark, EDGE_CASE_ROWS))


def with_colliding_columns(df):
    extra_columns = [
        f"'extra' AS `{name}`" for name in [*COLLIDING_COLUMN_NAMES, "dotted.name"]
    ]
    return df.selectExpr("*", *extra_columns)


def embeddings(spark, rows):
    """Create an embeddings DataFrame from tuples of an ID, a vector and an optional label."""
    return spark.createDataFrame(_vector_table(rows))


def _vector_table(rows):
    types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def write_corpus(output_dir, rows, labels=()):
    append_source_file(output_dir, DOCUMENTS, rows)
    append_source_file(output_dir, LABELS, labels)
    pq.write_table(_vector_table([]), Path(output_dir) / "embeddings.parquet")
    return str(output_dir)


def read_column_by_id(source_dir, table, column):
    rows = pq.read_table(Path(source_dir) / f"{table.name}.parquet").to_pylist()
    return {row["doc_id"]: row[column] for row in rows}


def collect_by_id(df):
    rows = df.collect()
    assert len(rows) == len({row.doc_id for row in rows})
    return {row.doc_id: row for row in rows}


def random_text(seed, num_words):
    """Generate random text in which repeated word n-grams are very unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bcfghjkmnpqruvwxyzé", k=6)) for _ in range(num_words)
    )


def uses_python(df):
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))


def has_shuffle(df):
    return "Exchange" in get_executed_plan(df)
