"""DuckDB reference queries for the streaming jobs' output once all input is processed."""

from metatrail.plans.search_sql import ATTRIBUTE_SEARCH
from metatrail.plans.shared_sql import (
    MERGED_CATALOG,
    PARSED_REQUESTS,
    TRANSFORMATION_PATHS,
    PLAIN_DDL,
    TERM_MATCHES,
)

STREAM_ATTRIBUTE_SEARCH = ATTRIBUTE_SEARCH

STREAM_TERM_HITS_DAILY = f"""
SELECT term_id, make_timestamp(epoch_us(saved_at))::DATE AS saved_day,
       count(DISTINCT id_step_attribute) AS hits
FROM {TERM_MATCHES} WHERE saved_at IS NOT NULL
GROUP BY ALL
"""

STREAM_PATH_REQUESTS = f"""
SELECT * FROM {TRANSFORMATION_PATHS} JOIN (
    SELECT id_transformation, count(*) AS requests, max(requested_at) AS last_requested_at
    FROM {PARSED_REQUESTS} GROUP BY id_transformation
) USING (id_transformation)
"""

STREAM_DDL_MAINTENANCE = f"""
SELECT table_schema, table_name, count(*) AS column_count, {PLAIN_DDL} AS ddl
FROM {MERGED_CATALOG} GROUP BY table_schema, table_name
"""

STREAM_CHANGE_BURSTS = """
WITH paused AS (
    SELECT *, epoch_us(changed_at) - epoch_us(lag(changed_at) OVER in_order) > 1800e6 AS is_new
    FROM (SELECT DISTINCT * FROM column_changes)
    WINDOW in_order AS (PARTITION BY table_schema, table_name ORDER BY changed_at)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER in_order AS burst FROM paused
    WINDOW in_order AS (PARTITION BY table_schema, table_name ORDER BY changed_at)
)
SELECT table_schema, table_name, min(changed_at) AS started_at, max(changed_at) AS ended_at,
       count(*) AS change_count, count(*) FILTER (op = 'drop') AS drop_count
FROM numbered GROUP BY table_schema, table_name, burst
"""
