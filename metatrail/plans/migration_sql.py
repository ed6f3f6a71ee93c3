"""DuckDB reference queries for the migration jobs."""

from metatrail.plans.shared_sql import ALL_ATTRIBUTES, WORD_PATTERN

_KEY_COLUMNS = {
    "r_step_attribute": "id_step_attribute",
    "r_flow_attribute": "id_step_attribute",
    "r_step_link": "id_step_link",
    "r_transformation": "id_transformation",
    "r_directory": "id_directory",
    "catalog_columns": "table_name",
}

REPOSITORY_SNAPSHOT = " UNION ALL ".join(f"""
    SELECT '{table}' AS relation, count(*) AS row_count,
           min({key})::VARCHAR AS first_key, max({key})::VARCHAR AS last_key
    FROM {table} HAVING row_count > 0""" for table, key in _KEY_COLUMNS.items())

FOLDER_MIGRATION_PACKAGES = f"""
WITH RECURSIVE below AS (
    SELECT id_directory, id_directory AS package_id FROM r_directory WHERE id_directory_parent = 0
    UNION
    SELECT d.id_directory, package_id
    FROM r_directory d JOIN below ON d.id_directory_parent = below.id_directory
    WHERE d.id_directory_parent <> 0
),
words AS (
    SELECT id_transformation, code = 'table' AS writes,
           unnest(regexp_extract_all(upper(value_str), '{WORD_PATTERN}')) AS table_name
    FROM {ALL_ATTRIBUTES} WHERE code IN ('sql', 'lookup_table', 'table')
),
inside AS (
    SELECT coalesce(below.package_id, 0) AS package_id, table_name,
           count(DISTINCT id_transformation) FILTER (NOT writes) AS readers,
           count(DISTINCT id_transformation) FILTER (writes) AS writers
    FROM words JOIN r_transformation USING (id_transformation) LEFT JOIN below USING (id_directory)
    WHERE table_name IN (SELECT upper(c.table_name) FROM catalog_columns c)
    GROUP BY ALL
)
SELECT *, sum(readers) OVER (PARTITION BY table_name) - readers AS outside_readers,
       sum(writers) OVER (PARTITION BY table_name) - writers AS outside_writers
FROM inside
"""
