import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from metatrail.llm import jobs, jobs_sql
from metatrail.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import documents_from_texts, edge_case_documents, uses_python
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows,
    settings,
    stored_plans,
)


def test_job_matches_reference_sql_without_python_udfs(spark, sample_source):
    result_df = jobs.exact_dedup(spark, sample_source)
    assert_matches_sql(result_df, sample_source, jobs_sql.EXACT_DEDUP)
    assert not uses_python(result_df)


def test_texts_are_read_and_normalised_once(spark, sample_source):
    with stored_plans() as plans:
        result_df = jobs.exact_dedup(spark, sample_source)
    assert "".join(plans).count("regexp_replace") == 1
    assert not any(sample_source in path for path in result_df.inputFiles())


@pytest.mark.parametrize(
    "options", [{}, {"digest": F.length}], ids=["sha256", "colliding"]
)
def test_groups_by_content_and_keeps_longest_original(spark, options):
    texts = ["a b", "ab", "a\x0b\x0cb", "a\r\nb", "A b", "a\xa0b", "ba", "b a"]
    expected = [
        (0, 2, 4),
        (1, 2, 4),
        (2, 2, 4),
        (3, 2, 4),
        (4, 4, 1),
        (5, 5, 1),
        (6, 7, 2),
    ]
    assert_rows(
        find_exact_duplicates(documents_from_texts(spark, texts), **options).drop(
            "digest"
        ),
        [(*row, row[0] == row[1]) for row in [*expected, (7, 7, 2)]],
    )


def test_duplicate_groups_match_pairwise_comparison(spark):
    rng, expected = random.Random(8), []
    texts = ["".join(rng.choices("aé \n\xa0", k=rng.randrange(6))) for _ in range(300)]
    contents = [b"".join(text.encode().split()) for text in texts]
    for doc_id, content in enumerate(contents):
        group = [other_id for other_id in range(300) if contents[other_id] == content]
        canonical_id = max(group, key=lambda other_id: len(texts[other_id]))
        expected.append(
            (
                doc_id,
                canonical_id,
                len(group),
                canonical_id == doc_id,
                sha256(content).hexdigest(),
            )
        )
    assert_rows(
        find_exact_duplicates(
            documents_from_texts(spark, texts).repartition(7), salts=3
        ),
        expected,
    )


@pytest.mark.parametrize("salts", [1, 3])
def test_skewed_group_spanning_all_partitions_keeps_one_document(spark, salts):
    texts = [f"text {i if i % 3 else 0}" for i in range(3000)]
    with settings(spark, LARGE_DATA_CONF):
        groups_df = find_exact_duplicates(
            documents_from_texts(spark, texts).repartition(12), salts
        )
        assert_rows(
            groups_df.drop("digest"),
            [(n, n, 1, True) if n % 3 else (n, 0, 1000, n == 0) for n in range(3000)],
        )


def test_deduplicates_edge_case_rows_by_text(spark):
    docs_df = edge_case_documents(spark)
    expected_blank = [
        (1, 3, 4, False),
        (2, 3, 4, False),
        (3, 3, 4, True),
        (None, 3, 4, False),
    ]
    group_sizes = [(4, 1), (5, 2), (6, 1), (6, 1), (None, 1)]
    assert_rows(
        find_exact_duplicates(docs_df).drop("digest"),
        expected_blank + [(n, n, size, True) for n, size in group_sizes],
    )
    rows = docs_df.collect()
    assert_rows(drop_exact_duplicates(docs_df), [rows[i] for i in (2, 3, 4, 6, 7, 8)])
