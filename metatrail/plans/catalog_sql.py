"""DuckDB reference queries for the first run of each catalog job."""

from metatrail.plans.defaults import CORE_SCHEMA, AS_OF_TIMESTAMP
from metatrail.plans.shared_sql import (
    LENGTH_SUFFIX,
    MERGED_CATALOG,
    NOT_NULL,
    PLAIN_DDL,
    quote_identifier_sql,
)

CATALOG_MERGE_CHANGES = f"SELECT * FROM {MERGED_CATALOG}"

DDL_INCREMENTAL_REFRESH = f"""
SELECT table_schema, table_name, ddl,
       CASE WHEN ddl IS NOT DISTINCT FROM old_ddl THEN 'unchanged'
            WHEN old_ddl IS NULL THEN 'created'
            WHEN ddl IS NULL THEN 'dropped'
            ELSE 'changed' END AS status
FROM (SELECT DISTINCT table_schema, table_name FROM column_changes)
LEFT JOIN (
    SELECT table_schema, table_name, {PLAIN_DDL} AS old_ddl
    FROM catalog_columns GROUP BY table_schema, table_name
) USING (table_schema, table_name)
LEFT JOIN (
    SELECT table_schema, table_name, {PLAIN_DDL} AS ddl
    FROM {MERGED_CATALOG} GROUP BY table_schema, table_name
) USING (table_schema, table_name)
"""

DDL_EXPORT_CURRENT = f"""
SELECT DISTINCT l.table_name, ddl,
       CASE WHEN s.table_name IS NULL THEN 'missing'
            WHEN ddl IS NULL THEN 'untyped'
            ELSE 'ok' END AS status
FROM export_list l LEFT JOIN (
    SELECT table_name, {PLAIN_DDL} AS ddl
    FROM {MERGED_CATALOG} WHERE table_schema = '{CORE_SCHEMA}' GROUP BY table_name
) s ON s.table_name = l.table_name
"""

COLUMN_HISTORY = """
WITH states AS (
    SELECT *, true AS present FROM catalog_columns
    UNION ALL BY NAME
    SELECT *, op <> 'drop' AS present FROM column_changes
    QUALIFY row_number() OVER (
        PARTITION BY table_schema, table_name, column_name, changed_at ORDER BY change_id DESC) = 1
),
effective AS (
    SELECT *, CASE WHEN present THEN (data_type, character_maximum_length, is_nullable) END AS state
    FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY table_schema, table_name, column_name ORDER BY changed_at NULLS FIRST)
)
SELECT table_schema, table_name, column_name, changed_at AS valid_from,
       lead(changed_at) OVER (
           PARTITION BY table_schema, table_name, column_name ORDER BY changed_at NULLS FIRST
       ) AS valid_to,
       data_type, character_maximum_length, is_nullable
FROM effective
QUALIFY present
"""

DDL_AS_OF = f"""
SELECT table_schema, table_name, count(*) AS column_count, {PLAIN_DDL} AS ddl
FROM (
    FROM (
        FROM catalog_columns
        UNION ALL BY NAME FROM column_changes WHERE changed_at <= '{AS_OF_TIMESTAMP}'
    )
    QUALIFY row_number() OVER (
        PARTITION BY table_schema, table_name, column_name
        ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
WHERE op IS DISTINCT FROM 'drop'
GROUP BY table_schema, table_name
"""

_COLUMN_DEFINITIONS = f"""
    table_schema, table_name, column_name, ordinal_position AS place, column_default AS preset,
    {NOT_NULL} AS required,
    data_type || coalesce({LENGTH_SUFFIX}, CASE WHEN data_type = 'numeric'
        THEN '(' || numeric_precision || ',' || coalesce(numeric_scale, 0) || ')' END, '') AS kind
"""

CATALOG_UPGRADE_SCRIPT = f"""
WITH paired AS (
    SELECT table_schema, table_name, column_name, coalesce(n.place, o.place) AS turn,
           o.place IS NULL AS added, n.place IS NULL AS dropped,
           NOT dropped AND n.kind IS NULL AND (added OR o.kind IS NOT NULL) AS untyped,
           n.kind IS NOT NULL AND n.kind IS DISTINCT FROM o.kind AS retyped,
           {quote_identifier_sql("column_name")} AS name,
           name || ' ' || n.kind || coalesce(' DEFAULT ' || n.preset, '') || n.required AS spelt,
           'ALTER COLUMN ' || name AS head,
           CASE WHEN added THEN 'ADD COLUMN ' || spelt
                WHEN dropped THEN 'DROP COLUMN ' || name
                ELSE nullif(concat_ws(', ',
                    CASE WHEN o.preset IS NOT NULL AND (retyped OR n.preset IS NULL)
                         THEN head || ' DROP DEFAULT' END,
                    CASE WHEN retyped THEN head || ' TYPE ' || n.kind END,
                    CASE WHEN retyped OR n.preset IS DISTINCT FROM o.preset
                         THEN head || ' SET DEFAULT ' || n.preset END,
                    CASE WHEN n.required > o.required THEN head || ' SET NOT NULL'
                         WHEN n.required < o.required THEN head || ' DROP NOT NULL' END), '')
                END AS step
    FROM (SELECT {_COLUMN_DEFINITIONS} FROM catalog_columns) o
    FULL JOIN (SELECT {_COLUMN_DEFINITIONS} FROM {MERGED_CATALOG}) n
        USING (table_schema, table_name, column_name)
)
SELECT table_schema, table_name,
       CASE WHEN bool_and(added) THEN 'created' WHEN bool_and(dropped) THEN 'dropped'
            ELSE 'changed' END AS status,
       count(*) FILTER (untyped) AS untyped_columns,
       CASE WHEN bool_and(added) THEN 'CREATE TABLE ' || target
                 || ' (' || string_agg(spelt, ', ' ORDER BY turn, column_name) || ');'
            WHEN bool_and(dropped) THEN 'DROP TABLE ' || target || ';'
            ELSE 'ALTER TABLE ' || target
                 || ' ' || string_agg(step, ', ' ORDER BY turn, column_name) || ';' END AS ddl
FROM (SELECT *, {quote_identifier_sql("table_schema")} || '.' || {quote_identifier_sql("table_name")} AS target FROM paired)
GROUP BY table_schema, table_name, target
HAVING count(step) > 0 OR bool_or(untyped)
"""
