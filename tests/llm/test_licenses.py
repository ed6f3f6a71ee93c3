"""Tests for license notice detection. The misspelt notices are synthetic."""

import random
import re

import duckdb
import pytest

from metatrail.llm import jobs, jobs_sql
from metatrail.llm.licenses import NOTICES, NoticeMatcher, scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    documents_from_texts,
    edge_case_documents,
    has_shuffle,
    write_corpus,
)
from tests.support import assert_matches_sql, assert_rows


def test_exact_names_match_reference_sql_without_shuffle(spark, sample_source):
    result_df = jobs.license_scan(spark, sample_source)
    assert_matches_sql(
        result_df.drop("labels", "score"), sample_source, jobs_sql.EXACT_LICENSE_NAMES
    )
    assert not has_shuffle(result_df)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Ünder the MIT-License!", [(2, "MIT-License", "mit", 0)]),
        ("an Apache\n  Licence, 2.0", [(1, "Apache\n  Licence", "apache", 1)]),
        ("GNU Generl Pubilc License", []),
        ("GNU Generl Publik License", [(1, "Generl Publik License", "gpl", 2)]),
        ("mitlicense", [(0, "mitlicense", "mit", 1)]),
        ("permit license, admit licensed", []),
        ("we omit license terms, the git license, its mitt license", []),
        ("lsd license, it license", []),
        (
            "a mit license mit license",
            [(1, "mit license", "mit", 0), (3, "mit license", "mit", 0)],
        ),
        ("x general public license y", [(1, "general public license", "gpl", 0)]),
        ("🙂 CC BY-NC 4.0", [(1, "CC BY-NC", "cc-by-nc", 0)]),
    ],
)
def test_spans_locate_notices_in_original_text(text, expected):
    _, notices = NoticeMatcher(NOTICES, 3).scan(text.encode())
    actual = [
        (word_index, text[start:end], label, distance)
        for word_index, start, end, label, _, distance in notices
    ]
    assert actual == expected


def test_seed_filtering_matches_brute_force_search():
    phrase = "permission is hereby granted free"
    rng = random.Random(1)
    matcher = NoticeMatcher({phrase: "mit"}, 3)
    conn = duckdb.connect()
    for _ in range(300):
        chars = list(f"so {phrase} of it")
        for _ in range(rng.randint(0, 6)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", " ", "e", "x"])
        words = "".join(chars).split()
        ngrams = [
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        query = "SELECT min(levenshtein(run, ?)) FROM unnest(?) AS runs(run)"
        (min_distance,) = conn.execute(query, [phrase, ngrams]).fetchone()
        distances = [notice[-1] for notice in matcher.scan("".join(chars).encode())[1]]
        assert distances == ([min_distance] if min_distance <= 3 else [])


def test_base_columns_match_brute_force_scan(spark, tmp_path):
    label_by_name = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    fragments = [
        *"  -.\n_é",
        *label_by_name,
        "MIT ",
        "General Public ",
        "LICENSE",
        "licence",
        "x",
    ]
    rng, expected = random.Random(4), []
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    for doc_id, text in enumerate(texts):
        words = re.findall("[a-zé]+", text.lower())
        matches = {
            pos: label
            for pos in range(len(words))
            for name, label in label_by_name.items()
            if words[pos:][: len(name.split())] == name.split()
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *match_bounds, labels))
    result_df = jobs.license_scan(spark, write_corpus(tmp_path, list(enumerate(texts))))
    assert_rows(result_df.drop("labels", "score"), expected)


def test_fuzzy_matches_add_labels_without_changing_base_columns(spark, tmp_path):
    texts = [
        "MIT licence",
        "Apache License or MIT licence. All rights reserved",
        "none",
        None,
    ]
    assert_rows(
        jobs.license_scan(spark, write_corpus(tmp_path, list(enumerate(texts)))),
        [
            (0, 2, 0, None, None, "", "mit", 1 - 1 / 11),
            (1, 8, 1, 0, 0, "apache", "apache,mit,proprietary", 1.0),
            (2, 1, 0, None, None, "", "", 0.0),
            (3, 0, 0, None, None, "", "", 0.0),
        ],
    )


def test_scans_edge_case_rows_without_truncation(spark):
    result_df = scan_licenses(edge_case_documents(spark)).selectExpr(
        "doc_id", "n_words", "size(notices)"
    )
    word_counts = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 200_000),
        (5, 4),
        (5, 4),
        (6, 4),
        (6, 5),
        (None, 5),
    ]
    assert_rows(result_df, [(*row, 0) for row in [*word_counts, (None, 0)]])
    long_text_row = scan_licenses(
        documents_from_texts(spark, [f"{LONG_TEXT} MIT License"])
    ).first()
    assert [notice.first_word for notice in long_text_row.notices] == [200_000]
