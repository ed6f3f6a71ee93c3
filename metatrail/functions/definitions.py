"""Expressions that build a DDL column definition from a row of the column catalog."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metatrail.functions.identifiers import quote_identifier

# Lossless mapping from database types to Spark types.
SPARK_TYPES = {
    "smallint": "SMALLINT",
    "integer": "INT",
    "bigint": "BIGINT",
    "real": "FLOAT",
    "double precision": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp without time zone": "TIMESTAMP_NTZ",
    "timestamp with time zone": "TIMESTAMP",
    "bytea": "BINARY",
    "text": "STRING",
    "character": "STRING",
    "character varying": "STRING",
}
FALLBACK_SPARK_TYPE = "STRING"
MAX_DECIMAL_PRECISION = 38


def concat_parts(*parts: Column | str) -> Column:
    """Concatenate string literals and columns, returning null if any column is null."""
    return F.concat(
        *(F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts)
    )


def coalesce_or_empty(*columns: Column) -> Column:
    """Return the first non-null value, or an empty string if all are null."""
    return F.coalesce(*columns, F.lit(""))


def is_required() -> Column:
    return F.col("is_nullable").eqNullSafe("NO")


def type_with_length() -> Column:
    """Return the data type with its character length, or null if the type is missing."""
    return concat_parts(F.col("data_type"), coalesce_or_empty(_length_suffix()))


def plain_column_definition() -> Column:
    """Build an unquoted ``name type(length) NOT NULL`` definition; null if the type is missing."""
    return concat_parts(
        F.col("column_name"), " ", type_with_length(), _not_null_clause()
    )


def full_type() -> Column:
    """Return the data type with its length or numeric precision; null if the type is missing."""
    scale = F.coalesce("numeric_scale", F.lit(0))
    precision = F.when(
        _is_numeric(), concat_parts("(", F.col("numeric_precision"), ",", scale, ")")
    )
    return concat_parts(
        F.col("data_type"), coalesce_or_empty(_length_suffix(), precision)
    )


def full_column_definition() -> Column:
    """Build a definition with quoted name, precision and default; null if the type is missing."""
    return concat_parts(
        quote_identifier("column_name", '"'),
        " ",
        full_type(),
        coalesce_or_empty(concat_parts(" DEFAULT ", F.col("column_default"))),
        _not_null_clause(),
    )


def spark_type() -> Column:
    """Map the column's data type to a Spark type, or null if there is no equivalent."""
    precision = F.col("numeric_precision")
    scale = F.col("numeric_scale")
    fits_decimal = (
        _is_numeric()
        & precision.between(1, MAX_DECIMAL_PRECISION)
        & scale.between(0, precision)
    )
    type_map = F.create_map(
        *(F.lit(name) for pair in SPARK_TYPES.items() for name in pair)
    )
    return F.when(
        fits_decimal, concat_parts("DECIMAL(", precision, ",", scale, ")")
    ).otherwise(F.try_element_at(type_map, F.col("data_type")))


def spark_column_definition() -> Column:
    """Build a Spark SQL column definition. Unsupported types fall back to ``STRING``."""
    data_type = F.coalesce(spark_type(), F.lit(FALLBACK_SPARK_TYPE))
    return concat_parts(
        quote_identifier("column_name", "`"), " ", data_type, _not_null_clause()
    )


def _is_numeric() -> Column:
    return F.col("data_type") == "numeric"


def _length_suffix() -> Column:
    return concat_parts("(", F.col("character_maximum_length"), ")")


def _not_null_clause() -> Column:
    return F.when(is_required(), " NOT NULL").otherwise("")
