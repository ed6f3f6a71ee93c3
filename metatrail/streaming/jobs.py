"""Streaming jobs.

Each job streams one table's files, at most ``files_per_batch`` per micro-batch, and returns its
output table once all available files are processed. With ``poll_seconds``, it keeps running
instead. Rerunning with the same ``output`` resumes from the checkpoint with exactly-once semantics.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metatrail.functions.identifiers import try_parse_id
from metatrail.functions.time import utc_date
from metatrail.operators import changes, paths, search, timeline
from metatrail.operators.current_ddl import DdlStore
from metatrail.operators.terms import TermMatcher
from metatrail.plans import defaults
from metatrail.sources.output import Output
from metatrail.sources.schemas import (
    ATTRIBUTES,
    COLUMN_CHANGES,
    PATH_REQUESTS,
    TABLE_KEY,
)
from metatrail.sources.scratch import materialize
from metatrail.sources.tables import SourceTables
from metatrail.streaming.runner import FILES_PER_BATCH, deduplicate_stream, run_stream

_HIT_SCHEMA = (
    "id_transformation bigint, code string, value_str string, id_directory bigint"
)
_DAILY_SCHEMA = "term_id bigint, saved_day date, hits bigint"
_ANSWER_SCHEMA = (
    f"id_transformation bigint, {', '.join(f'{name} string' for name in paths.level_columns())}, "
    "names string, loc bigint, requests bigint, last_requested_at timestamp_ltz"
)
_BURST_SCHEMA = (
    "table_schema string, table_name string, started_at timestamp_ltz, ended_at timestamp_ltz, "
    "change_count bigint, drop_count bigint"
)


def stream_attribute_search(
    spark: SparkSession,
    source: str,
    *,
    term: str = defaults.TABLE_NAME,
    mode: str = "contains",
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Search incoming attributes for a table name and append deduplicated matches to ``hits``."""
    tables = SourceTables(spark, source)
    job_output = Output(spark, output)
    hits_table = job_output.stored("hits", _HIT_SCHEMA)
    matched_df = search.filter_matching_attributes(
        tables.stream(ATTRIBUTES, files_per_batch), term, mode
    )

    def append_hits(batch_df: DataFrame, batch_id: int) -> None:
        transformations_df = tables.transformations.join(
            batch_df, "id_transformation", "left_semi"
        )
        hits_table.upsert(
            search.with_directory_id(batch_df, transformations_df), batch_id
        )

    run_stream(
        deduplicate_stream(matched_df.select(search.HIT_KEY)),
        append_hits,
        job_output,
        poll_seconds,
    )
    return hits_table.read()


def stream_term_hits_daily(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``daily_hits``: the count of matching attributes per search term and UTC save date.

    Matched attribute IDs are tracked in ``counted``, so duplicate rows are counted once. Terms may
    change between runs; a new term applies only to attributes that arrive later.
    """
    tables = SourceTables(spark, source)
    job_output = Output(spark, output)
    key = ["term_id", "saved_day"]
    id_column = "id_step_attribute"
    daily_table = job_output.stored("daily_hits", _DAILY_SCHEMA, key)
    counted_table = job_output.stored("counted", f"{id_column} bigint", [id_column])
    matcher = TermMatcher(tables.search_terms)
    attributes_df = (
        tables.stream(ATTRIBUTES, files_per_batch)
        .filter(F.isnotnull("saved_at"))
        .select(id_column, utc_date("saved_at").alias("saved_day"), "value_str")
    )

    def update_daily_hits(batch_df: DataFrame, batch_id: int) -> None:
        matched_df = materialize(
            matcher.match_patterns(batch_df).drop("value_str").distinct()
        )
        new_matches_df = matched_df.join(
            counted_table.read(matched_df), id_column, "left_anti"
        )
        counts_df = materialize(matcher.hits_per_term(new_matches_df, "saved_day"))
        totals_df = (
            counts_df.unionByName(daily_table.read(counts_df))
            .groupBy(key)
            .agg(F.sum("hits").alias("hits"))
        )
        # Write order matters: a batch replayed after a failure sees the same new matches or none.
        daily_table.upsert(totals_df, batch_id)
        counted_table.upsert(new_matches_df.select(id_column).distinct(), batch_id)

    run_stream(attributes_df, update_daily_hits, job_output, poll_seconds)
    return daily_table.read()


def stream_path_requests(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``answers``: the path and request count of each requested transformation.

    Requests with invalid or unknown IDs are appended to ``quarantine``.
    """
    tables = SourceTables(spark, source)
    job_output = Output(spark, output)
    key = "id_transformation"
    answers_table = job_output.stored("answers", _ANSWER_SCHEMA, [key])
    quarantine_table = job_output.stored(
        "quarantine", f"{PATH_REQUESTS.schema}, status string"
    )

    def process_requests(batch_df: DataFrame, batch_id: int) -> None:
        requested_ids_df = batch_df.select(try_parse_id(F.col("id_text")).alias(key))
        paths_df = paths.paths_by_ids(
            tables.transformations, tables.directories, requested_ids_df.distinct()
        )
        paths_df = materialize(paths_df)
        status_df = paths.answer_requests(batch_df, paths_df.select(key))
        is_found = F.col("status") == "found"
        quarantine_table.upsert(status_df.filter(~is_found), batch_id)
        totals_df = paths.request_totals(
            status_df.filter(is_found), answers_table.read(paths_df.select(key))
        )
        answers_table.upsert(paths_df.join(totals_df, key), batch_id)

    deduplicated_df = deduplicate_stream(tables.stream(PATH_REQUESTS, files_per_batch))
    run_stream(deduplicated_df, process_requests, job_output, poll_seconds)
    return answers_table.read()


def stream_ddl_maintenance(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``ddl``: each table's CREATE TABLE statement, updated as column changes arrive.

    Column definitions are stored in ``catalog_state``. Applying a change is idempotent, so the
    stream itself is stateless.
    """
    tables = SourceTables(spark, source)
    job_output = Output(spark, output)
    ddl_store = DdlStore(job_output, tables.catalog)
    run_stream(
        tables.stream(COLUMN_CHANGES, files_per_batch),
        ddl_store.apply,
        job_output,
        poll_seconds,
    )
    return ddl_store.statements.read()


def stream_change_bursts(
    spark: SparkSession,
    source: str,
    *,
    gap_minutes: int = 30,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain ``bursts``: each table's column changes sessionized into migrations by inactivity gap.

    A late-arriving change can extend an existing burst or merge two bursts.
    """
    tables = SourceTables(spark, source)
    job_output = Output(spark, output)
    bursts_table = job_output.stored(
        "bursts", _BURST_SCHEMA, [*TABLE_KEY, "started_at"], TABLE_KEY
    )

    def update_bursts(batch_df: DataFrame, batch_id: int) -> None:
        changed_tables_df = changes.touched_tables(batch_df)
        merged_df = timeline.bursts(
            batch_df,
            timedelta(minutes=gap_minutes),
            bursts_table.read(changed_tables_df),
        )
        bursts_table.replace_groups(changed_tables_df, merged_df, batch_id)

    stream_df = tables.stream(COLUMN_CHANGES, files_per_batch)
    deduplicated_df = deduplicate_stream(
        stream_df.select("change_id", "changed_at", "op", *TABLE_KEY)
    )
    run_stream(deduplicated_df, update_bursts, job_output, poll_seconds)
    return bursts_table.read()
