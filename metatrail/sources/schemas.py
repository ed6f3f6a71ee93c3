"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from metatrail.sources.prefilters import Prefilter


@dataclass(frozen=True)
class Table:
    """An input table definition.

    ``relation`` is the default table name in a database, and ``split_column`` is the partition
    column for parallel JDBC reads. ``prefilters`` maps columns to predicates that are pushed down
    to the database.
    """

    name: str
    relation: str
    split_column: str | None
    columns: dict[str, str]
    prefilters: Mapping[str, Prefilter] = field(default_factory=dict)

    def narrowed(self, *columns: str, **prefilters: Prefilter) -> Table:
        """Return a copy pruned to ``columns`` (all by default) with ``prefilters`` added.

        The caller must still apply its exact filters.
        """
        selected_columns = {
            name: self.columns[name] for name in columns or self.columns
        }
        return replace(
            self, columns=selected_columns, prefilters={**self.prefilters, **prefilters}
        )

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Return ``rows`` with the declared column names, order and types.

        Columns that already have the right type are not cast, as that would block predicate pushdown.
        """
        actual_types = {name.lower(): data_type for name, data_type in rows.dtypes}
        return rows.select(
            [
                (
                    rows[name]
                    if actual_types.get(name) == expected_type
                    else rows[name].cast(expected_type)
                ).alias(name)
                for name, expected_type in self.columns.items()
            ]
        )


TABLE_KEY = ["table_schema", "table_name"]
COLUMN_KEY = [*TABLE_KEY, "column_name"]
STEP_KEY = ["id_transformation", "id_step"]

# ID of the root directory, which has no row of its own.
ROOT_DIRECTORY = 0

_CHANGE_HEADER = {"change_id": "bigint", "changed_at": "timestamp_ltz", "op": "string"}

ATTRIBUTES = Table(
    "r_step_attribute",
    relation="public.r_step_attribute",
    split_column="id_step_attribute",
    columns={
        "id_step_attribute": "bigint",
        "id_transformation": "bigint",
        "id_step": "bigint",
        "nr": "int",
        "code": "string",
        "value_num": "bigint",
        "value_str": "string",
        "saved_at": "timestamp_ltz",
    },
)
FLOW_ATTRIBUTES = Table(
    "r_flow_attribute",
    relation="public.r_flow_attribute",
    split_column="id_step_attribute",
    columns=ATTRIBUTES.columns,
)
STEP_LINKS = Table(
    "r_step_link",
    relation="public.r_step_link",
    split_column="id_step_link",
    columns={
        "id_step_link": "bigint",
        "id_transformation": "bigint",
        "id_step_from": "bigint",
        "id_step_to": "bigint",
        "enabled": "boolean",
    },
)
TRANSFORMATIONS = Table(
    "r_transformation",
    relation="public.r_transformation",
    split_column="id_transformation",
    columns={
        "id_transformation": "bigint",
        "id_directory": "bigint",
        "name": "string",
        "modified_date": "timestamp_ltz",
    },
)
DIRECTORIES = Table(
    "r_directory",
    relation="public.r_directory",
    split_column="id_directory",
    columns={
        "id_directory": "bigint",
        "id_directory_parent": "bigint",
        "directory_name": "string",
    },
)
CATALOG = Table(
    "catalog_columns",
    relation="information_schema.columns",
    split_column="table_name",
    columns={
        "table_schema": "string",
        "table_name": "string",
        "column_name": "string",
        "ordinal_position": "int",
        "data_type": "string",
        "character_maximum_length": "int",
        "is_nullable": "string",
        "numeric_precision": "int",
        "numeric_scale": "int",
        "column_default": "string",
    },
)
EXPORT_LIST = Table(
    "export_list",
    relation="public.export_list",
    split_column=None,
    columns={"table_name": "string"},
)
SEARCH_TERMS = Table(
    "search_terms",
    relation="public.search_terms",
    split_column=None,
    columns={"term_id": "bigint", "term": "string", "match_mode": "string"},
)
PATH_REQUESTS = Table(
    "path_requests",
    relation="public.path_requests",
    split_column="request_id",
    columns={
        "request_id": "bigint",
        "requested_at": "timestamp_ltz",
        "id_text": "string",
    },
)
COLUMN_CHANGES = Table(
    "column_changes",
    relation="public.column_changes",
    split_column="change_id",
    columns=_CHANGE_HEADER | CATALOG.columns,
)
DIRECTORY_CHANGES = Table(
    "directory_changes",
    relation="public.directory_changes",
    split_column="change_id",
    columns=_CHANGE_HEADER | DIRECTORIES.columns,
)
