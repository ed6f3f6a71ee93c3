"""Helpers for building small test inputs and comparing results."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from metatrail.sources import schemas
from metatrail.sources.output import current_folder
from metatrail.sources.scratch import ScratchTable

INPUT_TABLES = {
    t.name: t for t in vars(schemas).values() if isinstance(t, schemas.Table)
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def at(minutes=0, **kwargs):
    """Return midnight UTC on 2024-03-01 plus the given ``timedelta`` offset."""
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(
        minutes=minutes, **kwargs
    )


def create_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples of leading columns; omitted columns are null."""
    if isinstance(schema, schemas.Table):
        schema = schema.schema
    types = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    records = [row if isinstance(row, dict) else dict(zip(types, row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def build_attribute_rows(*attributes):
    """Build attribute rows from ``(id_transformation, code, value[, id_step[, nr]])`` tuples."""
    fields = ("id_transformation", "code", "value_str", "id_step", "nr")
    return [
        {"id_step_attribute": attribute_id, "id_step": 1, "nr": 0}
        | dict(zip(fields, attribute))
        for attribute_id, attribute in zip(count(1), attributes)
    ]


def append_source_file(source, table, rows):
    """Write ``rows`` to a new Parquet file in the table's directory and return its path."""
    table_dir = Path(source) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    # Stage under a hidden name, which Spark ignores, so a running stream never sees a partial file.
    pq.write_table(create_arrow_table(table, rows), table_dir / ".arriving")
    return (table_dir / ".arriving").rename(path)


def write_source(source_dir, **rows_by_table):
    """Write all input tables to ``source_dir``; unspecified tables are written empty."""
    for name, table in INPUT_TABLES.items():
        append_source_file(source_dir, table, rows_by_table.get(name, []))
    return str(source_dir)


def read_source_rows(source, table):
    return pq.read_table(Path(source) / f"{table.name}.parquet").to_pylist()


def run_sql(source, sql):
    """Run DuckDB SQL over the tables in a source directory and return ``(columns, rows)``."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def assert_matches_sql(df, source, sql):
    columns, expected = run_sql(source, sql)
    assert df.columns == columns
    assert expected, "the input gives the comparison nothing to work on"
    actual = sorted(map(_normalize_row, df.collect()), key=_non_float_sort_key)
    expected = sorted(map(_normalize_row, expected), key=_non_float_sort_key)
    assert list(map(_non_float_sort_key, actual)) == list(
        map(_non_float_sort_key, expected)
    )
    assert _extract_floats(actual) == pytest.approx(_extract_floats(expected), rel=1e-9)


def count_rows(df):
    """Collect the DataFrame into a ``Counter`` of row tuples."""
    return Counter(map(_normalize_row, df.collect()))


def assert_rows(df, expected):
    assert count_rows(df) == Counter(map(_normalize_row, expected))


def list_published_files(spark, output_dir):
    """Return the data files of the current output version, sorted by path."""
    return sorted(Path(current_folder(spark, output_dir)).rglob("part-*"))


def read_published_text(spark, output_dir):
    return "".join(
        path.read_bytes().decode() for path in list_published_files(spark, output_dir)
    )


def read_published_report(spark, output_dir):
    return json.loads(
        (Path(current_folder(spark, output_dir)) / "_report.json").read_text()
    )


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stored_plans():
    """Capture the executed plans of all scratch tables written inside the block."""
    plans, original_init = [], ScratchTable.__init__

    def record_plan_and_init(table, df, *args):
        plans.append(get_executed_plan(df))
        original_init(table, df, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ScratchTable, "__init__", record_plan_and_init)
        yield plans


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Disable auto-broadcast and partition coalescing so small inputs get the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _normalize_row(row):
    return tuple(
        v.astimezone(timezone.utc) if isinstance(v, datetime) else v for v in row
    )


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def _extract_floats(rows):
    return [value for row in rows for value in row if isinstance(value, float)]
