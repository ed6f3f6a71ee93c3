"""DuckDB reference queries for the duplicate detection jobs with their default parameters."""

from metatrail.plans.defaults import MIN_SIMILARITY

_SIMILAR_PAIRS = f"""(
    SELECT a.id AS id_a, b.id AS id_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM members a JOIN members b ON a.token = b.token AND a.id < b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING similarity >= {MIN_SIMILARITY}
)"""

DUPLICATE_TRANSFORMATIONS = """
SELECT id_transformation,
       min(id_transformation) OVER (PARTITION BY settings) AS group_id,
       count(*) OVER (PARTITION BY settings) AS group_size,
       id_directory
FROM (
    SELECT id_transformation, list_sort(list(DISTINCT (nr, code, value_num, value_str))) AS settings
    FROM r_step_attribute GROUP BY id_transformation
) JOIN r_transformation USING (id_transformation)
QUALIFY group_size > 1
"""

IDENTICAL_TABLE_STRUCTURES = """
SELECT table_schema, table_name,
       first(table_schema) OVER alike AS first_schema,
       first(table_name) OVER alike AS first_table,
       count(*) OVER (PARTITION BY structure) AS group_size,
       len(structure) AS column_count
FROM (
    SELECT table_schema, table_name,
           list((column_name, data_type, character_maximum_length, is_nullable)
                ORDER BY ordinal_position, column_name) AS structure
    FROM catalog_columns GROUP BY table_schema, table_name
)
WINDOW alike AS (PARTITION BY structure ORDER BY table_schema, table_name)
QUALIFY group_size > 1
"""

SIMILAR_TRANSFORMATIONS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM (
        SELECT DISTINCT id_transformation AS id, [code, value_str] AS token
        FROM r_step_attribute WHERE code IS NOT NULL AND value_str IS NOT NULL
    )
)
SELECT * FROM {_SIMILAR_PAIRS}
"""

SIMILAR_TABLES = f"""
WITH members AS (
    SELECT min(id) AS id, unnest(tokens) AS token, len(tokens) AS size FROM (
        SELECT [table_schema, table_name] AS id, list_sort(list(DISTINCT upper(column_name))) tokens
        FROM catalog_columns GROUP BY id
    ) GROUP BY tokens
)
SELECT id_a[1] AS schema_a, id_a[2] AS table_a, id_b[1] AS schema_b, id_b[2] AS table_b, similarity
FROM {_SIMILAR_PAIRS}
"""
