"""DuckDB reference queries for the search jobs with their default parameters."""

from metatrail.plans.defaults import (
    MAX_EDIT_DISTANCE,
    NEW_TABLE_NAME,
    TABLE_NAME,
    TABLE_PATTERN,
)
from metatrail.plans.shared_sql import (
    ATTRIBUTE_WORDS,
    CONTAINS_TABLE,
    TERM_MATCHES,
    WORD_PATTERN,
)


def _attributes_with_directory_sql(condition: str) -> str:
    return f"""
    SELECT DISTINCT id_transformation, code, value_str, id_directory
    FROM r_step_attribute LEFT JOIN r_transformation USING (id_transformation)
    WHERE {condition}
    ORDER BY ALL NULLS LAST
    """


ATTRIBUTE_SEARCH = _attributes_with_directory_sql(CONTAINS_TABLE)

ATTRIBUTE_SEARCH_EQUALS = _attributes_with_directory_sql(
    f"upper(value_str) = '{TABLE_NAME}'"
)

ATTRIBUTE_SEARCH_WILDCARD = _attributes_with_directory_sql(
    f"upper(value_str) LIKE '{TABLE_PATTERN}'"
)

ATTRIBUTE_SEARCH_FUZZY = f"""
-- levenshtein() counts bytes, so each character outside ASCII is first made one byte long.
SELECT DISTINCT id_transformation, code, word,
       levenshtein(regexp_replace(word, '[^ -~]', '?', 'g'), '{TABLE_NAME}')::INT AS distance,
       id_directory
FROM {ATTRIBUTE_WORDS} LEFT JOIN r_transformation USING (id_transformation)
WHERE distance <= {MAX_EDIT_DISTANCE}
"""

SEARCH_MATCH_LINES = rf"""
SELECT DISTINCT id_step_attribute, line_no::INT AS line_no, id_transformation, code,
       regexp_replace(line, '\r$', '') AS line_text,
       (len(string_split(upper(line), '{TABLE_NAME}')) - 1)::INT AS occurrences
FROM (
    SELECT id_step_attribute, id_transformation, code,
           unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(value_str, chr(10)) AS lines FROM r_step_attribute)
)
WHERE contains(upper(line), '{TABLE_NAME}')
"""

ATTRIBUTE_SEARCH_BATCH = f"""
SELECT DISTINCT term_id, id_transformation, code, value_str, id_directory
FROM {TERM_MATCHES} LEFT JOIN r_transformation USING (id_transformation)
"""

SEARCH_TERM_SUMMARY = f"""
WITH found AS ({ATTRIBUTE_SEARCH_BATCH}),
fullest AS (
    SELECT term_id, id_directory AS top_directory
    FROM found WHERE id_directory IS NOT NULL
    GROUP BY term_id, id_directory
    QUALIFY row_number() OVER (
        PARTITION BY term_id ORDER BY count(DISTINCT id_transformation) DESC, id_directory) = 1
)
SELECT term_id,
       coalesce(term <> '' AND match_mode IN ('contains', 'equals'), false) AS valid,
       count(value_str) AS hits,
       count(DISTINCT id_transformation) AS transformations,
       count(DISTINCT id_directory) AS directories,
       top_directory
FROM search_terms LEFT JOIN found USING (term_id) LEFT JOIN fullest USING (term_id)
GROUP BY ALL
"""

LISTED_TABLE_USAGE = """
SELECT table_name,
       count(DISTINCT id_transformation) AS containing_count,
       count(DISTINCT id_transformation) FILTER (text = needle) AS equal_count
FROM (SELECT DISTINCT table_name, upper(nullif(table_name, '')) AS needle FROM export_list)
LEFT JOIN (SELECT DISTINCT id_transformation, upper(value_str) AS text FROM r_step_attribute)
    ON contains(text, needle)
GROUP BY table_name
"""

ATTRIBUTE_REPORT_SORTED = f"""
SELECT row_number() OVER (ORDER BY id_transformation, code, value_str, id_directory) AS row_no, *
FROM ({_attributes_with_directory_sql("true")})
"""

ATTRIBUTE_WORD_INDEX = f"""
SELECT word, id_transformation,
       count(DISTINCT id_step_attribute) AS attributes, count(*) AS occurrences
FROM {ATTRIBUTE_WORDS}
WHERE id_transformation IS NOT NULL AND NOT regexp_full_match(word, '[0-9]+')
GROUP BY ALL
"""

TABLE_RENAME_REWRITE = f"""
WITH pieces AS (
    SELECT id_step_attribute, id_transformation, code,
           unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT DISTINCT *, regexp_extract_all(value_str, '(?s){WORD_PATTERN}|.') AS parts
        FROM r_step_attribute WHERE {CONTAINS_TABLE}
    )
)
SELECT id_step_attribute, id_transformation, code,
       string_agg(if(is_mention, '{NEW_TABLE_NAME}', piece), '' ORDER BY place) AS new_value,
       count_if(is_mention)::INT AS replacements
FROM (SELECT *, upper(piece) = '{TABLE_NAME}' AND strlen(piece) = len(piece) AS is_mention FROM pieces)
GROUP BY id_step_attribute, id_transformation, code
HAVING replacements > 0
"""
