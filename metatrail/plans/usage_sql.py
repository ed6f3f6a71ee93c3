"""DuckDB reference queries for the usage jobs."""

from metatrail.plans.shared_sql import (
    ATTRIBUTE_WORDS,
    UNQUALIFIED_TABLE_NAME,
    LATEST_CHANGES,
    FIRST_SETTINGS,
    TRANSFORMATION_PATHS,
    ALL_ATTRIBUTES,
    WORD_PATTERN,
)

OUTPUT_STEP_SETTINGS = f"""
SELECT id_transformation, id_step,
       max(value_str) FILTER (code = 'connection') AS connection_name,
       max(value_str) FILTER (code = 'schema') AS schema_name,
       max(value_str) FILTER (code = 'table') AS table_name,
       max(value_num) FILTER (code = 'commit_size') AS commit_size,
       max(value_str = 'Y') FILTER (code = 'truncate' AND value_str IN ('Y', 'N')) AS truncates,
       coalesce(max(mapped), 0) AS mapped_columns
FROM {FIRST_SETTINGS} LEFT JOIN (
    SELECT id_transformation, id_step, count(DISTINCT value_str) AS mapped
    FROM r_step_attribute WHERE code = 'column_name' GROUP BY ALL
) USING (id_transformation, id_step)
GROUP BY id_transformation, id_step
HAVING bool_or(code = 'table')
"""

OUTPUT_TABLE_WRITERS = f"""
SELECT output_table, count(*) OVER (PARTITION BY output_table) AS writers, p.*
FROM (
    SELECT DISTINCT id_transformation, {UNQUALIFIED_TABLE_NAME} AS output_table
    FROM r_step_attribute WHERE code = 'table'
) JOIN {TRANSFORMATION_PATHS} p USING (id_transformation)
WHERE output_table <> '' AND NOT contains(output_table, '${{')
"""

TABLE_REFERENCE_INDEX = f"""
SELECT word AS table_name, id_transformation,
       count(DISTINCT id_step_attribute) AS attributes,
       coalesce(bool_or(code = 'table'), false) AS is_writer,
       coalesce(bool_or(code IN ('sql', 'lookup_table')), false) AS is_reader,
       id_directory
FROM {ATTRIBUTE_WORDS} LEFT JOIN r_transformation USING (id_transformation)
WHERE id_transformation IS NOT NULL AND word IN (SELECT upper(table_name) FROM catalog_columns)
GROUP BY ALL
"""

UNREFERENCED_TABLES = f"""
SELECT table_schema, table_name, count(*) AS column_count,
       regexp_full_match(upper(table_name), '{WORD_PATTERN}') AS searchable
FROM catalog_columns
WHERE upper(table_name) NOT IN (SELECT word FROM {ATTRIBUTE_WORDS})
GROUP BY table_schema, table_name
"""

DROPPED_COLUMN_IMPACT = f"""
WITH words AS (SELECT DISTINCT id_transformation, id_step, word FROM {ATTRIBUTE_WORDS})
SELECT table_schema, table_name, column_name, t.id_transformation,
       count(*) AS step_count, id_directory
FROM {LATEST_CHANGES}
JOIN words t ON t.word = upper(table_name)
JOIN words c ON c.word = upper(column_name)
    AND c.id_transformation = t.id_transformation AND c.id_step = t.id_step
LEFT JOIN r_transformation r ON r.id_transformation = t.id_transformation
WHERE op = 'drop'
GROUP BY ALL
"""

VARIABLE_USAGE = r"""
SELECT variable, count(DISTINCT id_step_attribute) AS attributes,
       count(DISTINCT id_transformation) AS transformations,
       min(id_transformation) AS first_transformation,
       count(*) FILTER (regexp_full_match(code, '(lookup_)?(schema|table)')) > 0 AS names_table
FROM (
    SELECT *, unnest(regexp_extract_all(value_str, '\$\{([^{}]+)\}', 1)) AS variable
    FROM r_step_attribute
)
GROUP BY variable
"""

IMPLIED_JOIN_KEYS = rf"""
WITH texts AS (
    SELECT DISTINCT id_transformation, replace(regexp_replace(upper(value_str),
        '(?s)''[^'']*''?|--[^\n]*|/\*.*?(\*/|$)', ' ', 'g'), '"', '') AS sql
    FROM {ALL_ATTRIBUTES} WHERE code = 'sql' AND id_transformation IS NOT NULL
),
queries AS (
    SELECT id_transformation, hash(sql) AS query,
           regexp_extract_all(sql, '(?s){WORD_PATTERN}|\s+|.') AS tokens
    FROM texts
),
phrases AS (
    SELECT id_transformation, query, string_agg(token, '') OVER (
        PARTITION BY id_transformation, query ORDER BY place
        ROWS BETWEEN CURRENT ROW AND 8 FOLLOWING) AS phrase
    FROM (SELECT id_transformation, query, unnest(tokens) AS token,
                 generate_subscripts(tokens, 1) AS place FROM queries)
),
aliases AS (
    SELECT query, bound.short, min(bound.name) AS name
    FROM (SELECT query, regexp_extract(phrase,
        '^(?:FROM|JOIN)\s+(?:{WORD_PATTERN}\.)?({WORD_PATTERN})\s+(?:AS\s+)?({WORD_PATTERN})', ['name', 'short']) AS bound
        FROM phrases)
    WHERE bound.short <> '' GROUP BY ALL HAVING count(DISTINCT bound.name) = 1
),
known(name, col) AS (SELECT DISTINCT upper(table_name), upper(column_name) FROM catalog_columns),
pairs AS (
    SELECT id_transformation, list_sort([[a.name, e.x], [b.name, e.y]]) AS sides
    FROM (SELECT id_transformation, query, unnest(regexp_extract(phrase,
        '^({WORD_PATTERN})\.({WORD_PATTERN})\s*=\s*({WORD_PATTERN})\.({WORD_PATTERN})', ['one', 'x', 'two', 'y'])) FROM phrases) e
    JOIN aliases a ON a.query = e.query AND a.short = e.one
    JOIN aliases b ON b.query = e.query AND b.short = e.two AND b.name <> a.name
    JOIN known ka ON ka.name = a.name AND ka.col = e.x
    JOIN known kb ON kb.name = b.name AND kb.col = e.y
)
SELECT sides[1][1] AS table_a, sides[1][2] AS column_a, sides[2][1] AS table_b,
       sides[2][2] AS column_b, count(DISTINCT id_transformation) AS transformations
FROM pairs GROUP BY ALL
"""

_SQL_TOKEN = (
    rf"(?s)--[^\n]*|/\*.*?(?:\*/|\z)|''(?:[^'']|'''')*''?|{WORD_PATTERN}"
    r'|"(?:[^"]|"")*"?|[^ \t-\r]'
)

SQL_QUERY_TEMPLATES = f"""
WITH tokenised AS (
    SELECT *, [
        if(starts_with(token, '''') OR regexp_full_match(token, '[0-9]+'), '?', token)
        FOR token IN regexp_extract_all(upper(value_str), '{_SQL_TOKEN}')
        IF NOT (starts_with(token, '--') OR starts_with(token, '/*'))
    ] AS tokens
    FROM {ALL_ATTRIBUTES} WHERE code = 'sql'
)
SELECT array_to_string(list_filter(tokens, lambda token, place:
           ['?', ',', '?'] NOT IN (tokens[greatest(place - 2, 1):place],
                                   tokens[greatest(place - 1, 1):place + 1])), ' ') AS template,
       count(DISTINCT id_step_attribute) AS statements, min(id_step_attribute) AS first_attribute,
       count(DISTINCT value_str) AS texts, count(DISTINCT id_transformation) AS transformations
FROM tokenised WHERE len(tokens) > 0 GROUP BY 1
"""
