"""DuckDB reference queries for the data quality jobs with default parameters."""

from metatrail.plans.defaults import CORE_SCHEMA, MAX_EDIT_DISTANCE, STAGE_SCHEMA
from metatrail.plans.shared_sql import (
    UNQUALIFIED_TABLE_NAME,
    FIRST_SETTINGS,
    ALL_ATTRIBUTES,
)

_OUTPUT_TARGETS = f"""(
    SELECT * FROM (
        SELECT id_transformation, id_step, upper(value_str) AS whole_table,
               {UNQUALIFIED_TABLE_NAME} AS output_table
        FROM {FIRST_SETTINGS} WHERE code = 'table'
    ) LEFT JOIN (
        SELECT id_transformation, id_step, upper(value_str) AS output_schema
        FROM {FIRST_SETTINGS} WHERE code = 'schema'
    ) USING (id_transformation, id_step)
)"""

REPOSITORY_INTEGRITY_CHECK = """
WITH folders AS (SELECT id_directory FROM r_directory UNION SELECT 0)
SELECT 'attribute_repeated' AS rule, id_step_attribute AS object_id FROM r_step_attribute
GROUP BY id_step_attribute HAVING count(*) > 1
UNION SELECT 'attribute_no_owner', id_step_attribute FROM r_step_attribute
WHERE id_transformation IS NULL
UNION SELECT 'attribute_unknown_owner', id_step_attribute
FROM r_step_attribute ANTI JOIN r_transformation USING (id_transformation)
WHERE id_transformation IS NOT NULL
UNION SELECT 'transformation_no_directory', id_transformation FROM r_transformation
WHERE id_directory IS NULL
UNION SELECT 'transformation_unknown_directory', id_transformation FROM r_transformation
WHERE id_directory NOT IN (FROM folders)
UNION SELECT 'transformation_name_clash', id_transformation FROM r_transformation
WHERE id_directory IS NOT NULL
QUALIFY count(name) OVER (PARTITION BY id_directory, upper(name)) > 1
UNION SELECT 'directory_unknown_parent', id_directory FROM r_directory
WHERE id_directory_parent NOT IN (FROM folders)
UNION SELECT 'directory_own_parent', id_directory FROM r_directory
WHERE id_directory_parent = id_directory
UNION SELECT 'directory_name_clash', id_directory FROM r_directory
WHERE id_directory_parent IS NOT NULL
QUALIFY count(directory_name) OVER (PARTITION BY id_directory_parent, upper(directory_name)) > 1
"""

CATALOG_VALIDATION = """
SELECT * FROM (
    SELECT table_schema, table_name, column_name, unnest([
        if(coalesce(data_type, '') = '', 'no_type', NULL),
        if(data_type IN ('ARRAY', 'USER-DEFINED'), 'placeholder_type', NULL),
        if(is_nullable IN ('YES', 'NO'), NULL, 'bad_flag'),
        if(regexp_full_match(column_name, '[a-z_][a-z0-9_]*'), NULL, 'column_needs_quotes'),
        if(regexp_full_match(table_name, '[a-z_][a-z0-9_]*'), NULL, 'table_needs_quotes'),
        if(spellings > 1, 'case_clash', NULL)
    ]) AS rule
    FROM (
        SELECT *,
               count(*) OVER (PARTITION BY table_schema, table_name, upper(column_name)) spellings
        FROM catalog_columns
    )
)
WHERE rule IS NOT NULL
"""

BROKEN_OUTPUT_TARGETS = f"""
SELECT * FROM (
    SELECT id_transformation, id_step, output_schema, output_table, CASE
        WHEN coalesce(output_table, '') = '' THEN 'blank'
        WHEN contains(output_table, '${{') OR contains(output_schema, '${{') THEN 'variable'
        WHEN homes IS NULL THEN 'unknown_table'
        WHEN output_schema <> '' AND NOT list_contains(homes, output_schema) THEN 'wrong_schema'
        END AS problem
    FROM {_OUTPUT_TARGETS} LEFT JOIN (
        SELECT upper(table_name) AS output_table, list(DISTINCT upper(table_schema)) AS homes
        FROM catalog_columns GROUP BY ALL
    ) USING (output_table)
)
WHERE problem IS NOT NULL
"""

COLUMN_MAPPING_CHECK = f"""
WITH mapped AS (
    SELECT id_transformation, id_step, upper(value_str) AS column_name
    FROM r_step_attribute WHERE code = 'column_name' AND value_str IS NOT NULL
),
offered AS (
    SELECT id_transformation, id_step, upper(column_name) AS column_name,
           is_nullable = 'NO' AND column_default IS NULL AS required
    FROM {_OUTPUT_TARGETS} JOIN catalog_columns
        ON upper(table_schema) = output_schema AND upper(table_name) = whole_table
)
SELECT *, 'unknown_column' AS problem FROM mapped
SEMI JOIN offered USING (id_transformation, id_step)
ANTI JOIN offered named USING (id_transformation, id_step, column_name)
UNION
SELECT * EXCLUDE (required), 'required_unmapped' FROM offered
SEMI JOIN mapped USING (id_transformation, id_step)
ANTI JOIN mapped named USING (id_transformation, id_step, column_name)
WHERE required
"""

SHARED_TABLE_TRUNCATIONS = f"""
WITH qualified AS (
    SELECT id_transformation, id_step, output_table,
           upper(trim(replace(string_split(value_str, '.')[-2], '"', ''), ' ')) AS qualifier,
           coalesce(nullif(qualifier, ''), t.output_schema, '') AS output_schema
    FROM {_OUTPUT_TARGETS} t
    JOIN (FROM {FIRST_SETTINGS} WHERE code = 'table') USING (id_transformation, id_step)
)
SELECT DISTINCT output_schema, output_table, id_transformation,
       count(DISTINCT id_transformation) OVER (
           PARTITION BY output_schema, output_table) - 1 AS other_writers,
       id_directory
FROM qualified
LEFT JOIN (FROM {FIRST_SETTINGS} WHERE code = 'truncate') USING (id_transformation, id_step)
LEFT JOIN r_transformation USING (id_transformation)
WHERE output_table <> '' AND NOT contains(concat(output_schema, ' ', output_table), '${{')
QUALIFY value_str = 'Y' AND other_writers > 0
"""

SCHEMA_DRIFT = f"""
WITH core AS (FROM catalog_columns WHERE table_schema = '{CORE_SCHEMA}'),
stage AS (FROM catalog_columns WHERE table_schema = '{STAGE_SCHEMA}')
SELECT table_name, column_name,
       CASE WHEN s.table_schema IS NULL THEN 'only_core'
            WHEN c.table_schema IS NULL THEN 'only_stage'
            ELSE 'changed' END AS kind,
       c.data_type AS core_type, c.character_maximum_length AS core_length,
       c.is_nullable AS core_nullable,
       s.data_type AS stage_type, s.character_maximum_length AS stage_length,
       s.is_nullable AS stage_nullable
FROM core c FULL JOIN stage s USING (table_name, column_name)
WHERE table_name IN (SELECT table_name FROM core INTERSECT SELECT table_name FROM stage)
  AND (kind <> 'changed'
       OR core_type IS DISTINCT FROM stage_type
       OR core_length IS DISTINCT FROM stage_length
       OR core_nullable IS DISTINCT FROM stage_nullable)
"""

COLUMN_TYPE_CONFLICTS = """
WITH usual AS (
    SELECT upper(column_name) AS folded, data_type AS usual_type,
           count(*) / sum(count(*)) OVER (PARTITION BY folded) AS usual_share
    FROM catalog_columns WHERE data_type IS NOT NULL
    GROUP BY folded, data_type
    QUALIFY row_number() OVER (PARTITION BY folded ORDER BY count(*) DESC, data_type) = 1
)
SELECT table_schema, table_name, column_name, data_type, usual_type, usual_share
FROM catalog_columns JOIN usual ON folded = upper(column_name)
WHERE data_type <> usual_type
"""

MISSING_TABLE_SUGGESTIONS = f"""
WITH known AS (
    SELECT DISTINCT table_name AS suggestion FROM catalog_columns
    WHERE table_schema = '{CORE_SCHEMA}'
),
missing AS (SELECT table_name FROM export_list EXCEPT FROM known),
pairs AS (
    -- levenshtein() counts bytes, so the characters of each pair are first mapped to ASCII.
    SELECT table_name, suggestion,
           array_to_string(list_distinct(split(upper(table_name || suggestion), '')), '') AS used,
           array_to_string([chr(n::INT) FOR n IN range(1, 128)], '') AS narrow,
           levenshtein(translate(upper(table_name), used, narrow),
                       translate(upper(suggestion), used, narrow))::INT AS distance
    FROM missing JOIN known ON abs(len(table_name) - len(suggestion)) <= {MAX_EDIT_DISTANCE}
)
SELECT table_name, suggestion, distance
FROM missing LEFT JOIN (FROM pairs WHERE distance <= {MAX_EDIT_DISTANCE}) USING (table_name)
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY distance, suggestion) = 1
"""

STEP_FLOW_CHECK = f"""
WITH RECURSIVE steps AS (
    SELECT id_transformation AS owner, id_step AS step,
           bool_or(code IN ('sql', 'file_path')) AS is_input, bool_or(code = 'table') AS is_output
    FROM {ALL_ATTRIBUTES} WHERE owner IS NOT NULL AND step IS NOT NULL GROUP BY ALL
),
links AS (
    SELECT DISTINCT id_transformation AS owner, id_step_from AS tail, id_step_to AS head,
           a.step IS NOT NULL AND b.step IS NOT NULL AS is_sound
    FROM r_step_link
    LEFT JOIN steps a ON a.owner = id_transformation AND a.step = id_step_from
    LEFT JOIN steps b ON b.owner = id_transformation AND b.step = id_step_to
    WHERE enabled
),
paths AS (
    SELECT owner, tail, head FROM links WHERE is_sound
    UNION
    SELECT p.owner, p.tail, l.head
    FROM paths p JOIN links l ON l.owner = p.owner AND l.tail = p.head AND is_sound
),
served AS (
    SELECT p.* FROM (FROM paths UNION SELECT owner, step, step FROM steps) p
    JOIN steps a ON a.owner = p.owner AND a.step = tail AND a.is_input
    JOIN steps b ON b.owner = p.owner AND b.step = head AND b.is_output
)
SELECT owner AS id_transformation, step AS id_step, 'no_input' AS problem
FROM steps s ANTI JOIN served p ON p.owner = s.owner AND head = step WHERE is_output
UNION
SELECT owner, step, 'unused_input'
FROM steps s ANTI JOIN served p ON p.owner = s.owner AND tail = step WHERE is_input
UNION
SELECT owner, tail, 'in_loop' FROM paths WHERE tail = head
UNION
SELECT owner, step, 'broken_link'
FROM steps JOIN links USING (owner) WHERE NOT is_sound AND step IN (tail, head)
"""
