"""Check that every text job and the pipeline process two 11 MB texts without truncation."""

import pytest

import corpus_pipeline
from metatrail.llm import jobs
from tests.llm.support import write_corpus

TEXT_SUFFIX = "\nMIT license, idiot." * 10
LONG_TEXTS = [
    "\n".join(map(str, range(1_500_000))) + TEXT_SUFFIX,
    "abcdefghijk" * 1_000_000 + TEXT_SUFFIX,
]
TOTAL_WORD_COUNT = 1_500_030 + 31

# Maps each job to a SQL predicate that its result must satisfy.
EXPECTED_CONDITIONS = {
    jobs.source_mix: f"sum(size) = {TOTAL_WORD_COUNT}",
    jobs.toxicity_scores: "min(score) > 0",
    jobs.exact_dedup: "count_if(kept) = 2",
    jobs.token_counts: f"sum(n_tokens) > {TOTAL_WORD_COUNT}",
    jobs.simhash_dedup: "count_if(kept) = 2",
    jobs.suffix_array_dedup: f"sum(n_removed) = {len(TEXT_SUFFIX) - 20 + len(LONG_TEXTS[1]) - 11}",
    jobs.document_fingerprints: "sum(size(flatten(tree.children.children))) = 1500021",
    jobs.sequence_packing: f"sum(length) > {TOTAL_WORD_COUNT} AND max(offset + length) = 1024",
    jobs.license_scan: "sum(n_base) = 20 AND max(last_word) = 1500027",
    jobs.language_id: "count_if(lang_pred = 'en') = 2",
    jobs.phrase_collocations: f"max((phrase, a, n)) = ('mit license', 20L, {TOTAL_WORD_COUNT}L)",
    corpus_pipeline.run: "count(DISTINCT doc_id) = 1 AND sum(length) > 1500000",
}


@pytest.fixture(scope="module")
def long_source(tmp_path_factory):
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(LONG_TEXTS)]
    return write_corpus(tmp_path_factory.mktemp("long"), rows, [(0, 1, 0), (1, 1, 1)])


@pytest.mark.parametrize("job", EXPECTED_CONDITIONS, ids=lambda job: job.__name__)
def test_handles_many_short_lines_and_one_long_word(spark, long_source, job):
    assert job(spark, long_source).selectExpr(EXPECTED_CONDITIONS[job]).first() == (
        True,
    )
