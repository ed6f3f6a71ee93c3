import math
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from tokenizers import Tokenizer

from metatrail.llm import defaults, jobs
from metatrail.llm.corpus import DOCUMENTS
from metatrail.llm.packing import (
    SequenceCapacity,
    FitHeuristic,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from metatrail.llm.pieces import (
    TOKEN_ID_DTYPE,
    CachingWordEncoder,
    tokenize_into_pieces,
    get_token_byte_lengths,
)
from metatrail.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    read_column_by_id,
    documents_from_texts,
    edge_case_documents,
    write_corpus,
)
from tests.support import LARGE_DATA_CONF, assert_rows, create_df, settings

FRAGMENTS = [
    *"  \n\t\x1c\x85\xa0\u2003\u3000..,!'7aséя中🙂",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(defaults.TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return CachingWordEncoder(tokenizer, get_token_byte_lengths(tokenizer))


def reference_pieces(tokenizer, doc_id, text, max_tokens):
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for piece, end in enumerate(reversed(range(len(ids), 0, -max_tokens))):
        start = max(end - max_tokens, 0)
        yield doc_id, piece, start, end - start, np.array(
            ids[start:end], TOKEN_ID_DTYPE
        ).tobytes()


def validated_sequence_lengths(packed_df, capacity):
    """Assert that each sequence is contiguous and within capacity, and return its piece lengths."""
    sequences = defaultdict(list)
    for row in packed_df.orderBy("offset", "length").collect():
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length or 0)
    for lengths in sequences.values():
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        assert sum(length**2 for length in lengths) <= capacity.attention
    return list(sequences.values())


@search(max_examples=500, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_word_encoder_matches_full_text_tokenization(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_job_packs_all_tokens_with_near_optimal_sequence_count(
    spark, sample_source, tokenizer
):
    pieces = [
        (*piece[:-1], crc32(piece[-1]))
        for doc_id, text in read_column_by_id(sample_source, DOCUMENTS, "text").items()
        for piece in reference_pieces(tokenizer, doc_id, text, 1024)
    ]
    packed_df = jobs.sequence_packing(spark, sample_source)
    assert_rows(packed_df.drop("sequence_id", "offset"), pieces)
    min_sequences = math.ceil(sum(piece[3] for piece in pieces) / 1024)
    assert (
        len(validated_sequence_lengths(packed_df, SequenceCapacity()))
        <= 1.005 * min_sequences
    )


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_respects_all_capacity_limits_across_many_pools(spark, rule):
    capacity = SequenceCapacity(tokens=100, documents=4, attention=4000)
    lengths = [(i * 7 % 63 + 1,) for i in range(600)] + [(None,), (0,)]
    with settings(spark, LARGE_DATA_CONF):
        packed_df = pack_pieces(
            create_df(spark, "length int", lengths), capacity, FitHeuristic(rule), 100
        )
        sequences = validated_sequence_lengths(packed_df, capacity)
    assert sum(map(len, sequences)) == len(lengths) and len(sequences) < 260


@pytest.mark.parametrize(
    "fit, opener",
    [
        (FitHeuristic("norm", (1, 0, 0)), 1),
        (FitHeuristic("norm", (0, 0, 1)), 0),
        (FitHeuristic("norm", (1, 0, 1)), 0),
        (FitHeuristic("dot", (1, 0, 1)), 1),
    ],
)
def test_rule_and_weights_determine_sequence_assignment(fit, opener):
    # The first sequence has more token capacity left; the second has more attention capacity.
    sequence_ids, _ = pack_best_fit(
        np.array([80, 45, 45, 5]), SequenceCapacity(100, 10, 10_000), fit
    )
    assert sequence_ids.tolist() == [0, 1, 1, opener]


@search(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 32), max_size=40), st.sampled_from(["norm", "dot"]))
def test_best_fit_matches_brute_force(lengths, rule):
    limits = (64, 4, 1024)
    weights = (1, 0.5, 0.25)
    sequences = {}
    expected = []
    for piece, length in enumerate(lengths):
        scores = []
        for sequence_id, packed_lengths in sequences.items():
            usage = [
                sum(n**power for n in [*packed_lengths, length]) for power in (1, 0, 2)
            ]
            remaining = [1 - used / limit for used, limit in zip(usage, limits)]
            demand = [length**power / limit for power, limit in zip((1, 0, 2), limits)]
            if min(remaining) >= 0:
                terms = zip(weights, remaining, remaining if rule == "norm" else demand)
                scores.append((sum(map(math.prod, terms)), sequence_id))
        sequence_id = min(scores)[1] if scores else piece
        expected.append((sequence_id, sum(sequences.setdefault(sequence_id, []))))
        sequences[sequence_id].append(length)
    actual = pack_best_fit(
        np.array(lengths), SequenceCapacity(*limits), FitHeuristic(rule, weights)
    )
    assert list(zip(*actual)) == expected


def test_empty_documents_fill_sequence_to_token_capacity(spark, tmp_path):
    packed_df = jobs.sequence_packing(
        spark, write_corpus(tmp_path, [(n, "") for n in range(1024)])
    )
    assert validated_sequence_lengths(packed_df, SequenceCapacity()) == [1024 * [1]]


def test_breaks_ties_by_earliest_sequence():
    sequence_ids, offsets = pack_best_fit(
        np.array([6, 6, 3, 3, 1]), SequenceCapacity(10), FitHeuristic()
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == (
        [0, 1, 0, 1, 0],
        [0, 0, 6, 6, 9],
    )


def test_rejects_piece_exceeding_attention_capacity(spark):
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(
            create_df(spark, "length int", [(11,)]),
            SequenceCapacity(tokens=20, attention=100),
        )


def test_assembled_sequences_decode_to_original_texts(spark, tokenizer):
    texts = [f"text number {number}." * (number % 4) for number in range(30)]
    pieces_df = tokenize_into_pieces(
        documents_from_texts(spark, texts),
        resolve_tokenizer_path(defaults.TOKENIZER),
        32,
        2,
    )
    decoded = {}
    for row in assemble_sequences(
        pack_pieces(pieces_df, SequenceCapacity(32))
    ).collect():
        parts = np.split(
            np.frombuffer(row.ids, TOKEN_ID_DTYPE), np.cumsum(row.lengths)[:-1]
        )
        decoded |= {
            doc_id: tokenizer.decode(ids[:-1])
            for doc_id, ids in zip(row.doc_ids, parts)
        }
    assert decoded == dict(enumerate(texts))


@pytest.mark.parametrize("name", [defaults.TOKENIZER, "word_bpe_49k.json"])
def test_splits_and_packs_every_edge_case_row(spark, name):
    path = resolve_tokenizer_path(name)
    pieces_df = tokenize_into_pieces(edge_case_documents(spark), path, 1024, 2)
    packed_df = pack_pieces(pieces_df.selectExpr("*", "0 AS row"))
    reference_tokenizer = Tokenizer.from_file(path)
    expected = [
        (*piece, 0)
        for row in EDGE_CASE_ROWS
        for piece in reference_pieces(reference_tokenizer, *row[:2], 1024)
    ]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    validated_sequence_lengths(packed_df, SequenceCapacity())
