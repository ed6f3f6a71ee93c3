"""Jobs that apply the corpus operators to the ``documents`` or ``embeddings`` of a source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metatrail.llm import collocations, defaults, neighbours, repeated_passages, simhash
from metatrail.llm.corpus import in_fold, read_documents, read_labels
from metatrail.llm.exact_dedup import find_exact_duplicates
from metatrail.llm.hard_negatives import MiningConfig, mine_hard_negatives
from metatrail.llm.language import identify_languages, train_language_model
from metatrail.llm.lexicon_training import MAX_EXAMPLES, learn_lexicon
from metatrail.llm.licenses import scan_licenses
from metatrail.llm.merkle import fingerprint_documents, locate_edits
from metatrail.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix
from metatrail.llm.packing import SequenceCapacity, pack_pieces
from metatrail.llm.pieces import tokenize_into_pieces
from metatrail.llm.prefix_free import ParsingConfig
from metatrail.llm.token_counts import count_tokens
from metatrail.llm.toxicity import score_toxicity
from metatrail.llm.vectors import read_embeddings
from metatrail.llm.vocabulary import Vocabulary, resolve_tokenizer_path


def source_mix(
    spark: SparkSession,
    source: str,
    *,
    weights: Sequence[float] = defaults.SOURCE_WEIGHTS,
    budget: float = defaults.MIX_BUDGET,
    max_epochs: int = defaults.MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of sources."""
    docs = read_documents(spark, source)
    return plan_mix(
        docs,
        MixConfig(assign_cyclic_weights(docs, weights), budget, max_epochs, seed=seed),
    )


def toxicity_scores(
    spark: SparkSession, source: str, *, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Score every document for toxicity, using a lexicon learned from the training split."""
    docs = read_documents(spark, source)
    held_out = in_fold(*defaults.TOXICITY_HOLDOUT)
    labels = read_labels(spark, source).filter(~held_out)
    scored = score_toxicity(
        docs, learn_lexicon(docs, labels, max_examples=max_examples)
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    return find_exact_duplicates(read_documents(spark, source)).withColumnRenamed(
        "digest", "text_sha256"
    )


def token_counts(
    spark: SparkSession, source: str, *, tokenizer: str = defaults.TOKENIZER
) -> DataFrame:
    """Count each document's words and greedy WordPiece tokens, using a tokenizer's vocabulary."""
    vocabulary = Vocabulary.from_file(resolve_tokenizer_path(tokenizer))
    counts = count_tokens(read_documents(spark, source), vocabulary)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def simhash_dedup(
    spark: SparkSession,
    source: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    radius: int = simhash.HAMMING_RADIUS,
) -> DataFrame:
    """Group near-duplicates by SimHash fingerprint and flag the document to keep in each group."""
    groups = simhash.find_near_duplicates(
        read_documents(spark, source), shingle_words, radius
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def suffix_array_dedup(
    spark: SparkSession, source: str, *, min_length: int = repeated_passages.MIN_LENGTH
) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a hash of the remainder."""
    cleaned = repeated_passages.remove_repeated_passages(
        read_documents(spark, source), min_length
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's Merkle tree, using the root hash as its fingerprint."""
    trees = fingerprint_documents(read_documents(spark, source))
    return trees.select("doc_id", "fingerprint", "tree")


def document_edits(spark: SparkSession, source: str, *, earlier: str) -> DataFrame:
    """List the paragraphs added or removed since an earlier snapshot of the source."""
    return locate_edits(
        document_fingerprints(spark, earlier), document_fingerprints(spark, source)
    )


def sequence_packing(
    spark: SparkSession,
    source: str,
    *,
    tokenizer: str = defaults.TOKENIZER,
    end_id: int = defaults.EOS_TOKEN_ID,
    max_tokens: int = SequenceCapacity.tokens,
    max_documents: int | None = None,
    max_attention: int | None = None,
) -> DataFrame:
    """Pack all documents into as few training sequences as possible, with a checksum per piece.

    The per-sequence limits on document count and attention cost apply only when specified.
    """
    capacity = SequenceCapacity(
        max_tokens, max_documents or max_tokens, max_attention or max_tokens**2
    )
    docs = read_documents(spark, source)
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(tokenizer), capacity.longest_piece, end_id
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licenses it mentions, using exact and fuzzy matching.

    The ``base`` columns, ``first_word`` and ``last_word`` cover only exact matches of the three
    most common license names. ``score`` is the best match's similarity, 1 - edits / phrase length.
    """

    def format_labels(notices_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{notices_col}.label")), ",")

    def is_exact_base_match(notice: Column) -> Column:
        return (notice["edits"] == 0) & notice["phrase"].isin(
            *defaults.BASE_LICENSE_NAMES
        )

    similarities = F.transform(
        "notices", lambda notice: 1 - notice["edits"] / F.length(notice["phrase"])
    )
    scanned = scan_licenses(read_documents(spark, source))
    return scanned.withColumn("base", F.filter("notices", is_exact_base_match)).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, using a model fitted on the training split."""
    docs = read_documents(spark, source)
    held_out = in_fold(*defaults.LANGUAGE_HOLDOUT)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def phrase_collocations(
    spark: SparkSession,
    source: str,
    *,
    max_words: int = ParsingConfig.max_words,
    min_count: int = collocations.MIN_COUNT,
    nested_percent: int = collocations.NESTED_PERCENT,
    per_language: int = defaults.PHRASES_PER_LANGUAGE,
) -> DataFrame:
    """Return the top collocations for each language, ranked by association score."""
    docs = read_documents(spark, source)
    phrases = collocations.mine_collocations(
        docs, min_count, nested_percent, ParsingConfig(max_words)
    )
    return collocations.select_top_collocations(phrases, per_language)


def nearest_neighbours(
    spark: SparkSession,
    source: str,
    *,
    query_every: int = defaults.QUERY_ID_MODULUS,
    count: int = neighbours.NEIGHBOURS,
    relaxation: float = neighbours.RELAXATION,
) -> DataFrame:
    """Run a maximum inner product search over all embeddings for each query.

    The queries are the rows whose id is a multiple of ``query_every``. A relaxation of 1 is exact.
    """
    embeddings = read_embeddings(spark, source)
    queries = embeddings.filter(F.col("vec_id") % query_every == 0)
    return neighbours.find_neighbours(queries, embeddings, count, relaxation)


def hard_negatives(
    spark: SparkSession,
    source: str,
    *,
    anchor_every: int = defaults.ANCHOR_ID_MODULUS,
    positives: int = MiningConfig.positives,
    negatives: int = MiningConfig.negatives,
    lowest_percent: int = MiningConfig.lowest_percent,
    highest_percent: int = MiningConfig.highest_percent,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets from all labelled embeddings.

    The anchors are the rows whose id is a multiple of ``anchor_every``.
    """
    embeddings = read_embeddings(spark, source)
    config = MiningConfig(positives, negatives, lowest_percent, highest_percent)
    return mine_hard_negatives(
        embeddings.filter(F.col("vec_id") % anchor_every == 0), embeddings, config
    )
