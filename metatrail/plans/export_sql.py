"""DuckDB reference queries for the export jobs with their default parameters."""

from metatrail.plans.defaults import CORE_SCHEMA, FILE_TABLES, STAGE_SCHEMA
from metatrail.plans.shared_sql import (
    UNQUALIFIED_TABLE_NAME,
    CONTAINS_TABLE,
    CORE_STATEMENTS,
    LENGTH_SUFFIX,
    NOT_NULL,
    PLAIN_DDL,
    create_table_sql,
    quote_identifier_sql,
)


def _quoted_ddl_sql(quote: str, data_type: str) -> str:
    table = f"{quote_identifier_sql('table_schema', quote)} || '.' || {quote_identifier_sql('table_name', quote)}"
    column = quote_identifier_sql("column_name", quote)
    return create_table_sql(table, f"{column} || ' ' || {data_type} || {NOT_NULL}")


DDL_EXPORT = f"""
SELECT DISTINCT l.table_name, ddl,
       CASE WHEN s.table_name IS NULL THEN 'missing'
            WHEN ddl IS NULL THEN 'untyped'
            ELSE 'ok' END AS status
FROM export_list l LEFT JOIN {CORE_STATEMENTS} s ON s.table_name = l.table_name
"""

DDL_EXPORT_ALL_SCHEMAS = f"""
SELECT table_schema, table_name,
       CASE WHEN ddl IS NOT NULL
            THEN count(ddl) OVER (PARTITION BY table_schema ORDER BY table_name)
            END AS statement_no,
       ddl
FROM (
    SELECT table_schema, table_name, {PLAIN_DDL} AS ddl
    FROM catalog_columns GROUP BY table_schema, table_name
)
"""

DDL_QUOTED_FULL = f"""
SELECT table_schema, table_name, {_quoted_ddl_sql('"', "full_type")} AS ddl
FROM (
    SELECT *,
           CASE WHEN data_type = 'numeric'
                THEN '(' || numeric_precision || ',' || coalesce(numeric_scale, 0) || ')'
                END AS digits,
           data_type || coalesce({LENGTH_SUFFIX}, digits, '')
                     || coalesce(' DEFAULT ' || column_default, '') AS full_type
    FROM catalog_columns
)
GROUP BY table_schema, table_name
"""

DDL_SPARK_TYPES = f"""
SELECT table_schema, table_name,
       {_quoted_ddl_sql("`", "coalesce(spark_type, 'STRING')")} AS ddl,
       count(*) - count(spark_type) AS fallback_columns
FROM (
    SELECT *, CASE
        WHEN data_type IN ('smallint', 'bigint', 'boolean', 'date') THEN upper(data_type)
        WHEN data_type IN ('text', 'character', 'character varying') THEN 'STRING'
        WHEN data_type = 'integer' THEN 'INT'
        WHEN data_type = 'real' THEN 'FLOAT'
        WHEN data_type = 'double precision' THEN 'DOUBLE'
        WHEN data_type = 'bytea' THEN 'BINARY'
        WHEN data_type = 'timestamp without time zone' THEN 'TIMESTAMP_NTZ'
        WHEN data_type = 'timestamp with time zone' THEN 'TIMESTAMP'
        WHEN data_type = 'numeric' AND numeric_precision BETWEEN 1 AND 38
             AND numeric_scale BETWEEN 0 AND numeric_precision
        THEN 'DECIMAL(' || numeric_precision || ',' || numeric_scale || ')'
        END AS spark_type
    FROM catalog_columns
)
GROUP BY table_schema, table_name
"""

SCHEMA_ALTER_SCRIPT = f"""
WITH sides AS (
    SELECT table_schema, table_name, column_name, {NOT_NULL} AS required,
           data_type || coalesce({LENGTH_SUFFIX}, '') AS sized
    FROM catalog_columns
),
core AS (FROM sides WHERE table_schema = '{CORE_SCHEMA}'),
stage AS (FROM sides WHERE table_schema = '{STAGE_SCHEMA}'),
actions AS (
    SELECT table_name, column_name, unnest([1, 2]) AS turn, unnest([
        CASE WHEN s.table_schema IS NULL
             THEN 'ADD COLUMN ' || column_name || ' ' || c.sized || c.required
             WHEN c.table_schema IS NULL THEN 'DROP COLUMN ' || column_name
             WHEN c.sized <> s.sized THEN 'ALTER COLUMN ' || column_name || ' TYPE ' || c.sized END,
        CASE WHEN c.required > s.required THEN 'ALTER COLUMN ' || column_name || ' SET NOT NULL'
             WHEN c.required < s.required THEN 'ALTER COLUMN ' || column_name || ' DROP NOT NULL'
             END
    ]) AS step
    FROM core c FULL JOIN stage s USING (table_name, column_name)
    WHERE (c.table_schema IS NULL OR c.sized IS NOT NULL)
      AND (s.table_schema IS NULL OR s.sized IS NOT NULL)
)
SELECT table_name, count(*) AS action_count,
       'ALTER TABLE ' || table_name || ' '
           || string_agg(step, ', ' ORDER BY column_name, turn) || ';' AS ddl
FROM actions
WHERE step IS NOT NULL
  AND table_name IN (SELECT table_name FROM core INTERSECT SELECT table_name FROM stage)
GROUP BY table_name
"""

SEARCH_THEN_DDL = f"""
SELECT table_name, count(DISTINCT id_transformation) AS writers, ddl
FROM r_step_attribute JOIN {CORE_STATEMENTS} ON upper(table_name) = {UNQUALIFIED_TABLE_NAME}
WHERE code = 'table'
  AND id_transformation IN (SELECT id_transformation FROM r_step_attribute WHERE {CONTAINS_TABLE})
GROUP BY table_name, ddl
"""

DDL_FROM_FILE_SCHEMAS = f"""
SELECT table_name, count(*)::INT AS column_count,
       {create_table_sql("table_name", "column_name || ' ' || catalog_type")} AS ddl
FROM (
    SELECT *, CASE
        WHEN data_type LIKE '%]' THEN 'ARRAY'
        WHEN data_type IN ('BIGINT', 'INTEGER') THEN lower(data_type)
        WHEN data_type = 'DOUBLE' THEN 'double precision'
        WHEN data_type = 'VARCHAR' THEN 'text'
        WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
        ELSE 'USER-DEFINED' END AS catalog_type
    FROM information_schema.columns
)
WHERE table_name IN {FILE_TABLES}
GROUP BY table_name
"""
