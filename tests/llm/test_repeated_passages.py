import random
import re
from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from metatrail.llm import jobs
from metatrail.llm.corpus import DOCUMENTS
from metatrail.llm.repeated_passages import remove_repeated_passages
from metatrail.llm.suffix_array import build_lcp_array, s_type_mask, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_ROWS,
    read_column_by_id,
    documents_from_texts,
    edge_case_documents,
    random_text,
)
from tests.support import LARGE_DATA_CONF, assert_rows, settings

blocks = st.lists(st.sampled_from([0, 1, 97, 98, 255]), min_size=1, max_size=80).map(
    bytes
)


def reference_passage_removal(texts, min_length):
    """Yield the byte length, removed spans and retained bytes of each text, given in corpus order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        yield len(data), spans, bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )


def assert_matches_reference(spark, texts, min_length, **options):
    rows = (
        remove_repeated_passages(
            documents_from_texts(spark, texts), min_length, **options
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in rows] == list(
        reference_passage_removal(texts, min_length)
    )


@search(max_examples=300, deadline=None, database=None)
@given(blocks, st.integers(1, 20) | st.just(300))
def test_two_stage_suffix_sort_matches_naive_sort(block, depth):
    data = np.frombuffer(block, np.uint8)
    prefixes = [
        block[start : start + depth].ljust(depth, b"\0") for start in range(len(block))
    ]
    expected_s_types = [
        block[start:] < block[start + 1 :] for start in range(len(block))
    ]
    assert s_type_mask(data).tolist() == expected_s_types
    suffix_array = build_suffix_array(data, depth)
    assert sorted(suffix_array) == list(range(len(block)))
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)
    lcp_lengths = [len(commonprefix(pair)) for pair in pairwise(sorted(prefixes))]
    assert build_lcp_array(data, suffix_array, depth).tolist() == [0, *lcp_lengths]


def test_keeps_first_occurrence_and_respects_document_boundaries(spark):
    texts = ["abcdef", "ghij", "efghi-bcde-abc", "aaaaaaa", "xyzwxyzw"]
    deduped_df = remove_repeated_passages(
        documents_from_texts(spark, texts), min_length=4
    )
    expected = ["abcdef", "ghij", "efghi--abc", "a", "xyzw"]
    assert_rows(deduped_df.selectExpr("doc_id", "string(kept)"), enumerate(expected))


@pytest.mark.parametrize("width", [2, 13])
def test_handles_dense_repeats_with_skewed_anchors_and_small_blocks(spark, width):
    rng = random.Random(width)
    texts = ["".join(rng.choices("aab\0é", k=rng.randint(0, 300))) for _ in range(60)]
    with settings(spark, LARGE_DATA_CONF):
        assert_matches_reference(
            spark, texts, width, block_bytes=2000, max_anchor_segments=3
        )


def test_handles_shared_passages_duplicates_and_periodic_text(spark):
    passage = random_text("shared", 40)
    texts = [
        f"{random_text(n, 20)}{passage[: 60 + n]}{random_text(-n, n % 30)}"
        for n in range(200)
    ]
    texts += [*texts[:20], "ab" * 100_000, "ba" * 70, "!" * 99, "!" * 100, "!" * 101]
    assert_matches_reference(spark, texts, 100, max_anchor_segments=20)


def test_job_matches_brute_force(spark, sample_source):
    texts = dict(sorted(read_column_by_id(sample_source, DOCUMENTS, "text").items()))
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in zip(
            texts, reference_passage_removal(texts.values(), 100)
        )
    ]
    assert_rows(jobs.suffix_array_dedup(spark, sample_source), expected)


def test_edge_case_rows_match_per_document_reference(spark):
    unique_docs = list(dict.fromkeys(row[:2] for row in EDGE_CASE_ROWS))
    results = dict(
        zip(
            unique_docs,
            reference_passage_removal((text for _, text in unique_docs), 12),
        )
    )
    expected = [
        (row[0], results[row[:2]][0], results[row[:2]][2]) for row in EDGE_CASE_ROWS
    ]
    assert_rows(
        remove_repeated_passages(edge_case_documents(spark), 12).drop("removed"),
        expected,
    )
