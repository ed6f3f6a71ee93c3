"""Test that streams match batch results regardless of arrival order, batching and failures."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from metatrail.operators import substrings
from metatrail.sources.output import read_table
from metatrail.sources.schemas import ATTRIBUTES, COLUMN_CHANGES, PATH_REQUESTS
from metatrail.sources.stored_table import StoredTable
from metatrail.streaming import jobs, jobs_sql
from metatrail.streaming.runner import STATE_SETTINGS
from tests.support import (
    INPUT_TABLES,
    append_source_file,
    assert_matches_sql,
    assert_rows,
    at,
    build_attribute_rows,
    read_source_rows,
    write_source,
)

STREAMED_TABLES = {
    "stream_attribute_search": ATTRIBUTES,
    "stream_term_hits_daily": ATTRIBUTES,
    "stream_path_requests": PATH_REQUESTS,
    "stream_ddl_maintenance": COLUMN_CHANGES,
    "stream_change_bursts": COLUMN_CHANGES,
}


def _inject_failure_after_write(patch):
    original_write = StoredTable._write

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("lost the connection")

    patch.setattr(StoredTable, "_write", write_and_fail)


def _check_stream(spark, job_name, awkward_source, tmp_path):
    job = getattr(jobs, job_name)
    streamed_table = STREAMED_TABLES[job_name]
    tables = {
        table.name: read_source_rows(awkward_source, table)
        for table in INPUT_TABLES.values()
    }
    rows = tables.pop(streamed_table.name)
    source = write_source(
        tmp_path / "in", **tables, **{streamed_table.name: rows[0::3]}
    )

    def run_job():
        return job(spark, source, output=tmp_path / "out", files_per_batch=1)

    run_job()
    append_source_file(source, streamed_table, rows[1::3])
    expected_failure = pytest.raises(
        StreamingQueryException, match="lost the connection"
    )
    with pytest.MonkeyPatch.context() as patch, expected_failure:
        _inject_failure_after_write(patch)
        run_job()
    append_source_file(source, streamed_table, rows[2::3] + rows[::7])
    assert_matches_sql(run_job(), awkward_source, getattr(jobs_sql, job_name.upper()))
    assert not spark.streams.active


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_handles_late_rows_duplicates_and_batch_failure(
    spark, name, awkward_source, tmp_path
):
    _check_stream(spark, name, awkward_source, tmp_path)


def test_daily_hits_when_terms_exceed_broadcast_limit(
    spark, awkward_source, tmp_path, monkeypatch
):
    monkeypatch.setattr(substrings, "MAX_BROADCAST_CHARACTERS", 0)
    _check_stream(spark, "stream_term_hits_daily", awkward_source, tmp_path)


def test_daily_hits_resume_after_the_matching_strategy_changes(
    spark, tmp_path, monkeypatch
):
    source = write_source(tmp_path / "in", search_terms=[(7, "ab", "contains")])
    rows = [
        row | {"saved_at": at()}
        for row in build_attribute_rows(*4 * [(1, "sql", "xAB")])
    ]
    for row_count, broadcast_limit in enumerate([100, 0, 100], start=2):
        monkeypatch.setattr(substrings, "MAX_BROADCAST_CHARACTERS", broadcast_limit)
        append_source_file(source, ATTRIBUTES, rows[:row_count])
        hits_df = jobs.stream_term_hits_daily(spark, source, output=tmp_path)
        assert_rows(hits_df, [(7, at().date(), row_count)])


def test_late_change_in_backdated_file_merges_two_bursts(spark, tmp_path):
    after_session_gap = at(90, microseconds=1)
    changes = [
        (1, at(), "add"),
        (2, at(60), "drop"),
        (3, after_session_gap, "add"),
        (4, at(30), "add"),
    ]
    changes = [(*change, "s", "t", "c", 1) for change in changes]
    source = write_source(tmp_path / "in", column_changes=changes[:3])
    assert jobs.stream_change_bursts(spark, source, output=tmp_path).count() == 3
    os.utime(append_source_file(source, COLUMN_CHANGES, changes[1:]), times=(1, 1))
    assert_rows(
        jobs.stream_change_bursts(spark, source, output=tmp_path),
        [
            ("s", "t", at(0), at(60), 3, 1),
            ("s", "t", after_session_gap, after_session_gap, 1, 0),
        ],
    )


def test_bad_requests_are_quarantined_once_and_state_store_uses_rocksdb(
    spark, tmp_path
):
    requests = [(1, at(), "7"), (2, at(), "8"), (3, at(), "x")]
    source = write_source(
        tmp_path / "in", path_requests=requests, r_transformation=[(7,)]
    )
    append_source_file(source, PATH_REQUESTS, requests)
    jobs.stream_path_requests(spark, source, output=tmp_path, files_per_batch=1)
    assert_rows(
        read_table(spark, tmp_path / "quarantine"),
        [(2, at(), "8", "unknown"), (3, at(), "x", "invalid")],
    )
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    source = write_source(tmp_path / "in")
    options = {"term": "orders", "output": tmp_path, "poll_seconds": 1}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(jobs.stream_attribute_search, spark, source, **options)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for trans_id in (1, 2):
                append_source_file(
                    source,
                    ATTRIBUTES,
                    build_attribute_rows((trans_id, "table", "Orders")),
                )
                query.processAllAvailable()
        finally:
            query.stop()
        assert_rows(
            future.result(),
            [(trans_id, "table", "Orders", None) for trans_id in (1, 2)],
        )
