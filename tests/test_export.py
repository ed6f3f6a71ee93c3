from pathlib import Path
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from metatrail.plans import export, export_sql
from metatrail.sources.output import Output
from metatrail.sources.schemas import CATALOG
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    list_published_files,
    read_published_report,
    read_published_text,
    count_rows,
    settings,
    write_source,
)

COLUMNS = [
    ("M", "a", "nm", 2, "character varying", 50, "YES"),
    ("M", "a", "id", 1, "bigint", None, "NO"),
    ("M", "a", "bad", 3, None, None, "YES"),
    ("X", "a", "zz", 1, "text", None, "YES"),
    ("M", "b", "q", 1, "text", None, None),
    ("M", "c", "q", 1, None),
]
DDL_A = "CREATE TABLE a (id bigint NOT NULL, nm character varying(50));"
DDL_B = "CREATE TABLE b (q text);"


@pytest.fixture
def source(tmp_path):
    export_rows = [(name,) for name in "abbcd"]
    return write_source(
        tmp_path / "in", catalog_columns=COLUMNS, export_list=export_rows
    )


def test_export_writes_ddl_and_reports_skipped_tables(spark, source, tmp_path):
    exported_df = export.ddl_export(spark, source, schema="M", output=tmp_path)
    assert_rows(
        exported_df,
        [
            ("a", DDL_A, "ok"),
            ("b", DDL_B, "ok"),
            ("c", None, "untyped"),
            ("d", None, "missing"),
        ],
    )
    text = read_published_text(spark, tmp_path / "statements")
    assert sorted(text.splitlines(keepends=True)) == [f"{DDL_A}\n", f"{DDL_B}\n"]
    assert read_published_report(spark, tmp_path / "tables") == {
        "ok": 2,
        "untyped": 1,
        "missing": 1,
    }


def test_rerun_with_inline_table_list_overwrites_output(spark, source, tmp_path):
    export.ddl_export(spark, source, schema="M", output=tmp_path)
    export.ddl_export(
        spark, source, schema="M", tables=["b", "b", "a' --"], output=tmp_path
    )
    assert read_published_text(spark, tmp_path / "statements") == f"{DDL_B}\n"


def test_unreadable_source_fails_and_preserves_previous_output(spark, source, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        export.ddl_export(spark, tmp_path / "nowhere")
    export.ddl_export(spark, source, schema="M", tables=["b"], output=tmp_path)
    # Add a deliberately corrupt Parquet file.
    Path(source, "catalog_columns.parquet", "broken.parquet").write_text(
        "not a Parquet file"
    )
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="broken.parquet"):
            export.ddl_export(spark, source, schema="M", output=tmp_path)
    assert read_published_text(spark, tmp_path / "statements") == f"{DDL_B}\n"


def test_interrupted_export_resumes_from_checkpoint(spark, sample_source, tmp_path):
    def run_export(**options):
        return export.ddl_export_in_batches(
            spark, sample_source, output=tmp_path, **options
        )

    first_run_rows = count_rows(run_export(batches=4, stop_after=2))
    assert not (tmp_path / "statements").exists()
    checkpoint_mtimes = get_file_mtimes(tmp_path)
    # Simulate the partial output of a run that crashed mid-write.
    (tmp_path / "finished" / "v000003-delta").mkdir()
    (tmp_path / "finished" / "v000003-delta" / "part-00000.parquet").write_text(
        "half a file"
    )

    resumed_df = run_export(batches=2)
    assert (
        count_rows(resumed_df.filter("run_no = 1"))
        == first_run_rows
        < count_rows(resumed_df)
    )
    assert checkpoint_mtimes.items() <= get_file_mtimes(tmp_path).items()
    expected_sql = f"SELECT table_name, ddl FROM ({export_sql.DDL_EXPORT})"
    assert_matches_sql(resumed_df.drop("run_no"), sample_source, expected_sql)
    statements = sorted(row.ddl for row in resumed_df.collect() if row.ddl)
    assert (
        sorted(read_published_text(spark, tmp_path / "statements").splitlines())
        == statements
    )

    final_mtimes = get_file_mtimes(tmp_path)
    assert count_rows(run_export()) == count_rows(resumed_df)
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_retry_after_failed_ddl_write_only_writes_statements(
    spark, source, tmp_path, monkeypatch
):
    def raise_disk_full(*args, **kwargs):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Output, "statements", raise_disk_full)
        export.ddl_export_in_batches(
            spark, source, schema="M", batches=1, output=tmp_path
        )
    checkpoint_mtimes = get_file_mtimes(tmp_path / "finished")
    export.ddl_export_in_batches(spark, source, schema="M", output=tmp_path)
    assert get_file_mtimes(tmp_path / "finished") == checkpoint_mtimes
    assert sorted(read_published_text(spark, tmp_path / "statements").splitlines()) == [
        DDL_A,
        DDL_B,
    ]


@pytest.mark.parametrize(("names", "runs"), [("", []), ("a", [1]), ("aab", [1, 2])])
def test_simulated_resume_splits_short_lists_across_runs(spark, tmp_path, names, runs):
    source = write_source(tmp_path, export_list=zip(names))
    assert (
        sorted(row.run_no for row in export.ddl_export_resume(spark, source).collect())
        == runs
    )


@pytest.mark.parametrize("which", ["sample_source", "awkward_source"])
def test_writes_one_ordered_script_per_schema(spark, request, tmp_path, which):
    with settings(spark, LARGE_DATA_CONF):
        source = request.getfixturevalue(which)
        exported_df = export.ddl_export_all_schemas(spark, source, output=tmp_path)
    expected, scripts = {}, {}
    for row in exported_df.dropna().orderBy("statement_no").collect():
        partition = f"table_schema={row.table_schema or '__HIVE_DEFAULT_PARTITION__'}"
        expected[partition] = expected.get(partition, "") + row.ddl + "\n"
    files = list_published_files(spark, tmp_path / "statements")
    for path in files:
        partition = unquote(path.parent.name)
        scripts[partition] = scripts.get(partition, "") + path.read_bytes().decode()
    assert scripts == expected
    assert len(files) > len(scripts)


def test_quoted_and_spark_statements_are_valid_sql(spark, tmp_path):
    columns = [
        ('s"1', "t`1", "order", 1, "numeric", None, "NO", 12, 2, "0"),
        (
            's"1',
            "t`1",
            'a "b" `c`',
            2,
            "character varying",
            9,
            "YES",
            None,
            None,
            "'x'",
        ),
        ('s"1', "t`1", "key", 3, "uuid"),
    ]
    source = write_source(tmp_path / "in", catalog_columns=columns)
    export.ddl_quoted_full(spark, source, output=tmp_path)
    connection = duckdb.connect()
    connection.execute('CREATE SCHEMA "s""1"')
    connection.execute(read_published_text(spark, tmp_path / "statements"))
    column_info = connection.sql('DESCRIBE "s""1"."t`1"').fetchall()
    assert [row[:3] for row in column_info] == [
        ("order", "DECIMAL(12,2)", "NO"),
        ('a "b" `c`', "VARCHAR", "YES"),
        ("key", "UUID", "YES"),
    ]

    translated_row = export.ddl_spark_types(spark, source).first()
    schema = StructType.fromDDL(
        translated_row.ddl.removeprefix('CREATE TABLE `s"1`.`t``1` (')[:-2]
    )
    assert (
        schema.simpleString()
        == 'struct<order:decimal(12,2),a "b" `c`:string,key:string>'
    )
    assert translated_row.fallback_columns == 1


def test_file_schemas_are_converted_to_catalog_format(spark, tmp_path):
    fields = dict(
        n=pa.int32(), at=pa.timestamp("us"), xs=pa.list_(pa.int8()), ok=pa.bool_()
    )
    pq.write_table(pa.schema(fields).empty_table(), tmp_path / "odd.parquet")
    assert export.file_catalog(spark, tmp_path, tables=["odd"]).dtypes == [
        *CATALOG.columns.items()
    ]
    assert_rows(
        export.ddl_from_file_schemas(spark, tmp_path, tables=["odd"]),
        [
            (
                "odd",
                4,
                "CREATE TABLE odd (n integer, at timestamp, xs ARRAY, ok USER-DEFINED);",
            )
        ],
    )
