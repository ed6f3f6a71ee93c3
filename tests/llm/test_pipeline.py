import os
import subprocess
import sys
from collections import Counter

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from metatrail.cli import discover_jobs, main
from metatrail.llm import jobs
from metatrail.llm.corpus import DOCUMENTS, LABELS, read_documents
from metatrail.llm.folding import readings
from metatrail.llm.simhash import simhash
from metatrail.sources.scratch import materialize
from tests.llm.support import edge_case_documents, random_text, write_corpus
from tests.support import read_published_report, count_rows, read_source_rows


def collect_stage_results(spark, docs_df, source):
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize(stage(spark, stage_dfs[-1] if stage_dfs else docs_df, source))
        )
    for df in stage_dfs[:-1]:
        assert (
            df.columns == docs_df.columns
            and count_rows(df).keys() <= count_rows(docs_df).keys()
        )
    return [df.collect() for df in stage_dfs]


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_each_stage_processes_previous_stage_output(spark, sample_source, tmp_path):
    # Add near-duplicates because the sample has none within the distance threshold.
    near_duplicates = [
        (-size, random_text("near", size), "en", "src1") for size in range(2000, 2004)
    ]
    rows, labels = (
        read_source_rows(sample_source, table) for table in (DOCUMENTS, LABELS)
    )
    source = write_corpus(tmp_path / "in", rows + near_duplicates, labels)
    docs_df = read_documents(spark, source)
    non_toxic, exact_deduped, near_deduped, mixed, packed = collect_stage_results(
        spark, docs_df, source
    )

    scores = jobs.toxicity_scores(spark, source).collect()
    assert (
        ids(non_toxic) == ids(row for row in scores if not row.predicted) < ids(scores)
    )
    assert {label["doc_id"] for label in labels if not label["toxic"]} <= ids(
        non_toxic
    ).keys()

    normalized_texts = [b"".join(row.text.encode().split()) for row in exact_deduped]
    assert sorted(normalized_texts) == sorted(
        {b"".join(row.text.encode().split()) for row in non_toxic}
    )

    fingerprints = [simhash(row.text.encode()) % 2**64 for row in near_deduped]
    assert ids(near_deduped) < ids(exact_deduped) < ids(non_toxic)
    assert all(
        (a ^ b).bit_count() > 2
        for i, a in enumerate(fingerprints)
        for b in fingerprints[:i]
    )

    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (near_deduped, mixed)
    )
    assert words_after / words_before == pytest.approx(1.5, abs=0.03)
    assert ids(mixed).keys() <= ids(near_deduped).keys() and set(
        ids(mixed).values()
    ) == {1, 2}

    assert ids(row for row in packed if row.piece == 0) == ids(mixed)
    pipeline_df = corpus_pipeline.run(spark, source, tmp_path).select(
        "doc_id", "piece", "ids"
    )
    assert count_rows(pipeline_df) == Counter(
        (row.doc_id, row.piece, row.ids) for row in packed
    )
    assert read_published_report(spark, tmp_path / "exact_dedup") == {
        "rows": len(exact_deduped)
    }


def test_all_stages_handle_edge_case_rows_and_extra_columns(spark, tmp_path):
    source = write_corpus(tmp_path, [], [(5, 1, 0), (6, None, None)])
    non_toxic, exact_deduped, near_deduped, mixed, packed = collect_stage_results(
        spark, edge_case_documents(spark), source
    )
    assert len(non_toxic) == 10
    assert ids(exact_deduped) == ids(near_deduped) == Counter([3, 4, 5, 6, 6, None])
    assert ids(mixed) == {4: 1, 5: 2, 6: 4, None: 2}
    assert ids(row for row in packed if row.piece == 0) == ids(mixed)


def test_empty_corpus_returns_no_rows(spark, tmp_path, subtests):
    source = write_corpus(tmp_path, [])
    for name, job in {**discover_jobs([jobs]), "pipeline": corpus_pipeline.run}.items():
        with subtests.test(name):
            options = {"earlier": source} if job is jobs.document_edits else {}
            assert job(spark, source, **options).collect() == []


def test_jobs_run_from_the_command_line(spark, tmp_path):
    source = write_corpus(tmp_path, [(1, "ab ab"), (2, "ab")])
    output_path = str(tmp_path / "saved")
    main(
        ["suffix_array_dedup", source, "--min-length", "2", "--save", output_path],
        discover_jobs([jobs]),
    )
    assert [row.n_removed for row in spark.read.parquet(output_path).collect()] == [
        2,
        2,
    ]


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)('L0UD')[0])"
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    output = subprocess.check_output(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(readings),
        cwd=tmp_path,
        env=environment,
    )
    assert output.strip() == b"loud"
