import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from metatrail.llm import collocations, jobs, jobs_sql
from metatrail.llm.collocations import mine_collocations, select_top_collocations
from metatrail.llm.prefix_free import (
    ParsingConfig,
    build_chunk_dictionary,
    count_ngrams,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    documents_from_texts,
    edge_case_documents,
    random_text,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows,
    create_df,
    settings,
)

FRAGMENTS = [
    *"   \t.,;:!?\n\x0b\r\x1c\xa0-",
    "a",
    "b",
    "A",
    "É",
    "é",
    "🙂",
    " a b",
    " c a b ",
]


def reference_counts(rows, max_words):
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for n in range(1, max_words + 1):
                for ngram in zip(*(words[offset:] for offset in range(n))):
                    counts["und" if lang is None else lang, ngram] += 1
    return counts


def reference_collocations(rows, max_words, min_count):
    counts = reference_counts(rows, max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    for (lang, words), count in candidates.items():
        if not any(
            other_lang == lang
            and other_words != words
            and f" {' '.join(words)} " in f" {' '.join(other_words)} "
            for (other_lang, other_words), other_count in candidates.items()
            if 2 * other_count >= count
        ):
            split_points = range(1, len(words))
            split_counts = [
                (counts[lang, words[:k]], counts[lang, words[k:]]) for k in split_points
            ]
            n_prefix, n_suffix = min(
                split_counts,
                key=lambda pair: 10**6 * count * count // (pair[0] * pair[1]),
            )
            total = sum(
                n
                for (other_lang, ngram), n in counts.items()
                if other_lang == lang and len(ngram) == 1
            )
            yield lang, " ".join(
                words
            ), count, n_prefix, n_suffix, total, 10**6 * count * count // (
                n_prefix * n_suffix
            )


def generate_random_rows(seed):
    rng = random.Random(seed)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(150))) for _ in range(60)]
    languages = ["en", "a b\n", "", "und", None]
    return [(1, rng.choice(texts), rng.choice(languages)) for _ in range(150)]


@search(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from("abc."), max_size=40), st.integers(2, 4), st.integers(1, 5)
)
def test_chunks_overlap_by_one_window_and_reconstruct_text(tokens, max_words, modulus):
    parsing = ParsingConfig(max_words, modulus)
    chunks = [
        chunk.decode().split() for chunk in parsing.chunks(" ".join(tokens).encode())
    ]
    assert [token for chunk in chunks for token in chunk[: -parsing.overlap]] == tokens
    for chunk, next_chunk in zip(chunks, chunks[1:]):
        assert chunk[-parsing.overlap :] == next_chunk[: parsing.overlap]


def test_chunk_dictionary_deduplicates_shared_passage(spark):
    passage = random_text("shared", 5000)
    texts = [
        f"{random_text(i, i % 7)} {passage} {random_text(-i, 3)}" for i in range(40)
    ]
    dictionary = build_chunk_dictionary(
        documents_from_texts(spark, texts), ParsingConfig(modulus=16)
    ).collect()
    assert sum(len(row.chunk) for row in dictionary) < 2 * len(passage.encode())
    assert Counter(row.frequency for row in dictionary).most_common(1)[0][0] == 40


@pytest.mark.parametrize(
    "parsing",
    [ParsingConfig(2, 1), ParsingConfig(4, 3), ParsingConfig(3, 10_000)],
    ids=str,
)
def test_scores_match_reference_regardless_of_chunk_boundaries(spark, parsing):
    rows = generate_random_rows(parsing.modulus)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    with settings(spark, LARGE_DATA_CONF | small_batch_conf):
        collocations_df = mine_collocations(documents(spark, rows), 3, parsing=parsing)
        assert_rows(collocations_df, reference_collocations(rows, parsing.max_words, 3))


def test_job_matches_reference_sql(spark, sample_source):
    ranked_df = jobs.phrase_collocations(spark, sample_source)
    assert_matches_sql(ranked_df, sample_source, jobs_sql.PHRASE_COLLOCATIONS)


def test_drops_nested_phrases_and_breaks_ties_by_count_and_text(spark):
    texts = 2 * ["New York City", "z z2", "é é2"] + 2 * ["new york"] + 3 * ["x, y y2"]
    assert_rows(
        select_top_collocations(
            mine_collocations(documents_from_texts(spark, texts), min_count=2), 4
        ),
        [
            ("und", 1, "y y2", 3, 3, 3, 27, 1_000_000),
            ("und", 2, "z z2", 2, 2, 2, 27, 1_000_000),
            ("und", 3, "é é2", 2, 2, 2, 27, 1_000_000),
            ("und", 4, "new york city", 2, 4, 2, 27, 500_000),
        ],
    )


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    count = 10**15
    rows = [
        ("en", "x y", 2, count),
        ("en", "x", 1, 2 * count + 1),
        ("en", "y", 1, 2 * count),
    ]
    counts_df = create_df(
        spark, "lang string, phrase string, words int, count bigint", rows
    )
    monkeypatch.setattr(collocations, "count_ngrams", lambda *_: counts_df)
    assert mine_collocations(counts_df).first().score == 249_999


def test_counts_all_ngrams_in_edge_case_rows(spark):
    expected = reference_counts(EDGE_CASE_ROWS, 3).items()
    assert_rows(
        count_ngrams(edge_case_documents(spark)),
        [
            (lang, " ".join(words), len(words), count)
            for (lang, words), count in expected
        ],
    )
