"""Shared streaming helpers for deduplication and checkpointed micro-batch execution."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.session import default_settings
from metatrail.sources.output import Output
from metatrail.sources.scratch import ScratchTable, scratch_scope

FILES_PER_BATCH = 1000

# Arbitrarily late rows are accepted, so no watermark can evict state. RocksDB keeps it on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if its first and last batch timestamps are equal.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def run_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    job_output: Output,
    poll_seconds: int | None = None,
) -> None:
    """Call ``apply_batch`` with each micro-batch and its ID, resuming from the last checkpoint.

    Returns once all available files are processed, or keeps polling if ``poll_seconds`` is set.
    After a failure, the last batch is replayed with the same ID and rows.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so it can be reread and joined with adaptive query execution enabled.
        with scratch_scope():
            apply_batch(ScratchTable(batch_df).read(spark), batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", job_output.path("checkpoint"))
        .foreachBatch(process_batch)
    )
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    with default_settings(spark, STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
