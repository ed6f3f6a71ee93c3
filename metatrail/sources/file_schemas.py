"""Build a column catalog for file-based tables that have no information schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from metatrail.sources.schemas import CATALOG
from metatrail.sources.tables import table_path

# Maps Spark types to information schema type names.
CATALOG_TYPES = {
    LongType: "bigint",
    IntegerType: "integer",
    DoubleType: "double precision",
    StringType: "text",
    TimestampType: "timestamp",
    TimestampNTZType: "timestamp",
    ArrayType: "ARRAY",
}
FALLBACK_TYPE = "USER-DEFINED"

_PARALLEL_FOOTER_READS = 16
_ARROW_TYPES = {"string": pa.string(), "int": pa.int32()}


def read_parquet_schemas(
    spark: SparkSession, folder: str, table_names: Iterable[str]
) -> dict[str, StructType]:
    """Return the schema of each named Parquet table, reading only the footers, in parallel."""

    def read_schema(name: str) -> tuple[str, StructType]:
        return name, spark.read.parquet(table_path(folder, name)).schema

    with ThreadPoolExecutor(_PARALLEL_FOOTER_READS) as pool:
        return dict(pool.map(read_schema, table_names))


def schemas_to_catalog(
    spark: SparkSession, schemas: Mapping[str, StructType], table_schema: str
) -> DataFrame:
    """Return one column catalog row for each top-level field of each schema."""
    rows = [
        {
            "table_schema": table_schema,
            "table_name": table_name,
            "column_name": column.name,
            "ordinal_position": position,
            "data_type": CATALOG_TYPES.get(type(column.dataType), FALLBACK_TYPE),
            "is_nullable": "YES" if column.nullable else "NO",
        }
        for table_name, schema in schemas.items()
        for position, column in enumerate(schema.fields, start=1)
    ]
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in CATALOG.columns.items()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema))
