"""Check that the cost of a key lookup in a stored table is roughly independent of table size."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from metatrail.sources import key_index
from metatrail.sources.output import Output
from metatrail.sources.schemas import CATALOG, COLUMN_CHANGES, EXPORT_LIST
from metatrail.sources.stored_table import StoredTable
from tests.support import (
    assert_rows,
    at,
    create_df,
    settings,
)

# Hadoop's bytesRead metric omits vectored reads and would otherwise include read-ahead.
EXACT_READ_METRICS_CONF = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "fs.file.impl.disable.cache": "true",
    "io.file.buffer.size": "512",
}


def statements(spark, id_range):
    return spark.range(id_range.start, id_range.stop, id_range.step).selectExpr(
        "concat('table_', id) AS name", "sha2(string(id), 256) AS ddl"
    )


def get_bytes_read(spark):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")


@pytest.fixture
def small_files(monkeypatch):
    monkeypatch.setattr(key_index, "ROWS_PER_FILE", 500)
    monkeypatch.setattr(key_index, "ROWS_PER_PAGE", 10)
    monkeypatch.setattr(key_index, "_KEYS_PER_SCAN", 16)


def test_lookup_bytes_read_stay_similar_when_table_grows_tenfold(spark, tmp_path):
    bytes_read = []
    for size in (200_000, 2_000_000):
        output = Output(spark, tmp_path / str(size))
        table = output.stored_from("t", statements(spark, range(size)), ["name"])
        lookup_df = statements(spark, range(0, size, size // 200))
        bytes_before = get_bytes_read(spark)
        with settings(spark, EXACT_READ_METRICS_CONF):
            assert_rows(table.read(lookup_df), lookup_df.collect())
        bytes_read.append(get_bytes_read(spark) - bytes_before)
    table_bytes = sum(
        path.stat().st_size for path in Path(output.folder).rglob("part-*")
    )
    # In the smaller table, several keys share the page index of a row group.
    assert bytes_read[1] < 1.7 * bytes_read[0] and bytes_read[1] < 0.05 * table_bytes


@pytest.mark.parametrize("max_paged_keys", [0, 10_000], ids=["by file", "by page"])
def test_lookup_returns_latest_rows_for_sparse_and_dense_keys(
    spark, tmp_path, monkeypatch, small_files, max_paged_keys
):
    monkeypatch.setattr(key_index, "MAX_PAGED_KEYS", max_paged_keys)
    base_df = spark.range(-5000, 5000).selectExpr("3 * id AS key", "'old' AS value")
    table = Output(spark, tmp_path).stored_from("t", base_df, ["key"])
    changes_df = base_df.filter("key % 5 = 0").withColumn("value", F.lit("new"))
    table.upsert(changes_df, delete_where=F.col("key") % 2 == 0)
    keys = [None, -(2**63), 2**63 - 1, *range(-15_000, 0, 125), *range(12_000, 15_000)]
    result_df = table.read(create_df(spark, "key bigint", zip(2 * keys)))
    expected_keys = [key for key in keys[3:] if key % 3 == 0 and key % 10]
    assert_rows(
        result_df, [(key, "old" if key % 5 else "new") for key in expected_keys]
    )
    assert len(result_df.inputFiles()) < 0.75 * len(table.read().inputFiles())


def test_out_of_range_keys_prune_all_files(spark, tmp_path):
    table = Output(spark, tmp_path).stored_from("t", spark.range(1000), ["id"])
    table.upsert(spark.range(1000, 2000))
    assert table.read(spark.range(2000, 20_000)).inputFiles() == []


def test_skewed_group_is_split_across_files_and_read_in_full(
    spark, tmp_path, small_files
):
    skewed_df = spark.range(6000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS owner", "id"
    )
    table = Output(spark, tmp_path).stored_from(
        "t", skewed_df, ["owner", "id"], group=["owner"]
    )
    result_df = table.read(create_df(spark, "owner string", [("hot",)]))
    assert_rows(result_df, [("hot", row_id) for row_id in range(0, 6000, 3)])
    assert len(result_df.inputFiles()) in (4, 5)


def test_lookup_succeeds_when_write_failed_before_indexing(
    spark, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(key_index, "_measure_files", lambda *_: 1 / 0)
        Output(spark, tmp_path).stored_from("t", spark.range(1000), ["id"])
    assert_rows(
        StoredTable(spark, str(tmp_path / "t")).read(spark.range(999, 1002)), [(999,)]
    )


@pytest.mark.parametrize(("size", "files"), [(1, 1), (500, 1), (501, 2)])
def test_delta_index_matches_file_statistics(spark, tmp_path, small_files, size, files):
    df = statements(spark, range(size))
    Output(spark, tmp_path).stored("t", df.schema, ["name"]).upsert(df)
    delta_dir = str(tmp_path / "t/v000001-delta")
    indexed_stats = {
        Path(entry.path).name: entry[1:]
        for entry in key_index.read_index(spark, delta_dir)
    }
    assert (
        indexed_stats == key_index._measure_files(spark, delta_dir)
        and len(indexed_stats) == files
    )
