"""DuckDB SQL fragments shared by the reference queries of several jobs."""

from metatrail.plans.defaults import CORE_SCHEMA, TABLE_NAME

WORD_PATTERN = r"[\p{L}\p{Nd}_]+"

CONTAINS_TABLE = f"contains(upper(value_str), '{TABLE_NAME}')"

UNQUALIFIED_TABLE_NAME = (
    """upper(trim(replace(string_split(value_str, '.')[-1], '"', ''), ' '))"""
)

ALL_ATTRIBUTES = "(FROM r_step_attribute UNION ALL FROM r_flow_attribute)"

ATTRIBUTE_WORDS = f"""(
    SELECT id_step_attribute, id_transformation, id_step, code,
           unnest(regexp_extract_all(upper(value_str), '{WORD_PATTERN}')) AS word
    FROM (SELECT DISTINCT * FROM r_step_attribute)
)"""

FIRST_SETTINGS = """(
    SELECT * FROM r_step_attribute
    WHERE id_transformation IS NOT NULL AND id_step IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id_transformation, id_step, code ORDER BY id_step_attribute) = 1
)"""

TERM_MATCHES = """(
    SELECT term_id, a.*
    FROM search_terms JOIN r_step_attribute a ON contains(upper(value_str), upper(term))
    WHERE term <> ''
      AND (match_mode = 'contains' OR match_mode = 'equals' AND upper(value_str) = upper(term))
)"""

PARSED_REQUESTS = """(
    SELECT DISTINCT request_id, requested_at,
           CASE WHEN regexp_full_match(id_text, ' *[+-]?[0-9]+ *')
                THEN try_cast(id_text AS BIGINT) END AS id_transformation
    FROM path_requests
)"""

LEVELS = "directory_5, directory_4, directory_3, directory_2, directory_1, directory_0"

LENGTH_SUFFIX = "'(' || character_maximum_length || ')'"

NOT_NULL = "if(is_nullable = 'NO', ' NOT NULL', '')"


def quote_identifier_sql(name: str, quote: str = '"') -> str:
    return f"'{quote}' || replace({name}, '{quote}', '{quote * 2}') || '{quote}'"


def create_table_sql(name: str, column_definition: str) -> str:
    """Return SQL that aggregates each ``column_definition`` into a CREATE TABLE statement."""
    columns = (
        f"string_agg({column_definition}, ', ' ORDER BY ordinal_position, column_name)"
    )
    return f"format('CREATE TABLE {{}} ({{}});', {name}, {columns})"


PLAIN_DDL = create_table_sql(
    "table_name",
    f"column_name || ' ' || data_type || coalesce({LENGTH_SUFFIX}, '') || {NOT_NULL}",
)

CORE_STATEMENTS = f"""(
    SELECT table_name, {PLAIN_DDL} AS ddl
    FROM catalog_columns WHERE table_schema = '{CORE_SCHEMA}' GROUP BY table_name
)"""


def transformation_paths_sql(directory_table: str) -> str:
    """Return a recursive query that resolves each transformation's path in ``directory_table``."""
    levels = ", ".join(
        f"max(directory_name) FILTER (height = {level}) AS directory_{level}"
        for level in reversed(range(6))
    )
    return f"""(
        WITH RECURSIVE climb AS (
            SELECT id_directory AS start, 0 AS height, directory_name, id_directory_parent
            FROM {directory_table}
            UNION ALL
            SELECT start, height + 1, d.directory_name, d.id_directory_parent
            FROM climb JOIN {directory_table} d ON d.id_directory = climb.id_directory_parent
            WHERE height < 5
        )
        SELECT id_transformation, {levels}, name AS names, id_directory AS loc
        FROM r_transformation LEFT JOIN climb ON start = id_directory
        GROUP BY id_transformation, name, id_directory
    )"""


TRANSFORMATION_PATHS = transformation_paths_sql("r_directory")

LATEST_CHANGES = """(
    SELECT * FROM column_changes
    QUALIFY row_number() OVER (
        PARTITION BY table_schema, table_name, column_name
        ORDER BY changed_at DESC, change_id DESC) = 1
)"""

MERGED_CATALOG = f"""(
    SELECT *, NULL::BIGINT AS last_change_id
    FROM catalog_columns ANTI JOIN column_changes USING (table_schema, table_name, column_name)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, changed_at, op), change_id AS last_change_id
    FROM {LATEST_CHANGES} WHERE op <> 'drop'
)"""
