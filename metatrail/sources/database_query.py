"""Standard SQL for reading, partitioning and validating a database table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from metatrail.functions.aggregates import row_count
from metatrail.sources.key_ranges import KeyRanges
from metatrail.sources.schemas import Table

# A prime whose square fits into 64 bits, and one of its primitive roots.
_MODULUS = 2**31 - 1
_GENERATOR = 48271

# Squaring prevents changes to two rows from cancelling out, e.g. when their values are swapped.
_CHECKSUM = f"SUM(CAST(MOD(row_digest * row_digest, {_MODULUS}) AS DECIMAL(28, 0)))"


@dataclass(frozen=True)
class Query:
    """A query that selects ``columns`` from ``source``, a relation with its WHERE clause.

    ``digest`` is a SQL expression that hashes each row's values in the database. Rows are read
    and validated in ``ranges`` of the ``key`` column.
    """

    columns: list[str]
    source: str
    key: str | None
    digest: str
    ranges: KeyRanges = KeyRanges()

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        table: Table,
        relation: str,
        schema: StructType,
        text_digest: str,
    ) -> Query:
        """Build the query for ``table``, resolving its columns in ``schema`` case-insensitively."""
        fields = {field.name.lower(): field for field in schema}
        if missing := {*table.columns, *table.prefilters, table.split_column} - {
            *fields,
            None,
        }:
            raise ValueError(
                f"{relation} lacks the columns {', '.join(sorted(missing))}"
            )
        conditions = " AND ".join(
            f"({condition})"
            for name, prefilter in table.prefilters.items()
            for condition in prefilter.sql(spark, _quote_identifier(fields[name]))
        )
        digest_columns = dict.fromkeys(
            filter(None, [table.split_column, *table.columns])
        )
        return cls(
            [_quote_identifier(fields[name]) for name in table.columns],
            f"{relation} WHERE {conditions or '1 = 1'}",
            table.split_column and _quote_identifier(fields[table.split_column]),
            _row_digest_sql([fields[name] for name in digest_columns], text_digest),
        )

    def rows(self) -> str:
        metadata_columns = [
            f"{self.key or 0} AS part_key",
            f"{self.ranges.number_of(self.key)} AS key_range",
            f"{self.digest} AS row_digest",
        ]
        return f"SELECT {', '.join(self.columns + metadata_columns)} FROM {self.source}"

    def size(self) -> str:
        return f"SELECT COUNT(*) AS row_total FROM {self.source}"

    def bounds(self, num_rows: int, num_ranges: int) -> str:
        """Return SQL for the lower bound of every range but the first, in database sort order.

        Bounds are picked by row number over the sorted keys, so gaps and outliers cause no skew.
        """
        keys_sql = f"SELECT {self.key} AS part_key FROM {self.source} ORDER BY part_key"
        numbered_sql = f"SELECT part_key, ROW_NUMBER() OVER () - 1 AS place FROM ({keys_sql}) in_order"
        return f"""
            SELECT part_key FROM ({numbered_sql}) numbered
            WHERE MOD(place, {math.ceil(num_rows / num_ranges)}) = 0 AND place > 0 AND part_key IS NOT NULL
            ORDER BY part_key"""


def build_checksum_query(queries: Sequence[Query]) -> str:
    """Build one statement for all per-range row counts and checksums, so they share a snapshot."""
    return " UNION ALL ".join(
        f"SELECT {index} AS query_number, key_range, COUNT(*) AS row_total, "
        f"{_CHECKSUM} AS row_checksum FROM ({query.rows()}) selected GROUP BY key_range"
        for index, query in enumerate(queries)
    )


def compute_fetched_checksums(df: DataFrame) -> DataFrame:
    """Compute the per-range row counts and checksums of the rows fetched into Spark."""
    return df.groupBy("key_range").agg(row_count(), F.expr(_CHECKSUM))


def _quote_identifier(field: StructField) -> str:
    return '"' + field.name.replace('"', '""') + '"'


def _row_digest_sql(fields: Sequence[StructField], text_digest: str) -> str:
    digest = "0"
    for field in fields:
        value = _quote_identifier(field)
        if not isinstance(field.dataType, IntegralType):
            is_text = isinstance(field.dataType, StringType)
            value = text_digest.format(
                value if is_text else f"TRIM(CAST({value} AS CHAR(64)))"
            )
        field_digest = f"MOD(CAST(COALESCE({value}, -1) AS BIGINT), {_MODULUS})"
        digest = f"MOD({digest} * {_GENERATOR} + {field_digest}, {_MODULUS})"
    return digest
