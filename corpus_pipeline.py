"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the source directory. Every stage
except the last returns documents with all input columns unchanged, including extra ones. All
columns are nullable, null text is treated as empty, texts are never truncated, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metatrail.functions.aggregates import row_count
from metatrail.llm import defaults
from metatrail.llm.corpus import in_fold, read_documents, read_labels
from metatrail.llm.exact_dedup import drop_exact_duplicates
from metatrail.llm.lexicon_training import learn_lexicon
from metatrail.llm.mixing import MixConfig, assign_cyclic_weights, mix_documents
from metatrail.llm.packing import SequenceCapacity, pack_pieces
from metatrail.llm.pieces import tokenize_into_pieces
from metatrail.llm.simhash import drop_near_duplicates
from metatrail.llm.toxicity import drop_toxic
from metatrail.llm.vocabulary import resolve_tokenizer_path
from metatrail.sources.output import Output
from metatrail.sources.scratch import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows, classifying each independently with a lexicon trained on source labels."""
    labels = read_labels(spark, sf_dir).filter(~in_fold(*defaults.TOXICITY_HOLDOUT))
    return drop_toxic(docs, learn_lexicon(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest text, then the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents repeat with the same id."""
    weights = assign_cyclic_weights(docs, defaults.SOURCE_WEIGHTS)
    return mix_documents(
        docs, MixConfig(weights, defaults.MIX_BUDGET, defaults.MAX_EPOCHS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token ids into training sequences."""
    capacity = SequenceCapacity()
    tokenizer = resolve_tokenizer_path(defaults.TOKENIZER)
    pieces = tokenize_into_pieces(
        docs, tokenizer, capacity.longest_piece, defaults.EOS_TOKEN_ID
    )
    return pack_pieces(pieces, capacity)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the source documents and return the final stage's output.

    Each stage's result is published under the stage name in ``output`` (by default a new directory
    in the shared directory), along with a row count report. Its scratch tables are then removed.
    """
    docs = read_documents(spark, sf_dir)
    job_output = Output(spark, output)
    for name, stage in STAGES:
        with scratch_scope():
            docs = job_output.table(
                name, stage(spark, docs, sf_dir), {"rows": row_count()}
            )
    return docs
