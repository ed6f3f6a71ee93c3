"""DuckDB reference queries for the exact lineage jobs with default parameters."""

from metatrail.plans.defaults import TABLE_NAME
from metatrail.plans.shared_sql import (
    ATTRIBUTE_WORDS,
    CORE_STATEMENTS,
    LEVELS,
    TRANSFORMATION_PATHS,
)

_GRAPH_CTES = f"""
nodes AS (SELECT DISTINCT upper(table_name) AS table_name FROM catalog_columns),
mentions AS (
    SELECT DISTINCT id_transformation, code, word FROM {ATTRIBUTE_WORDS} WHERE word IN (FROM nodes)
),
edges AS (
    SELECT r.word AS source_table, w.word AS target_table,
           count(DISTINCT id_transformation) AS transformations,
           min(id_transformation) AS first_transformation
    FROM mentions r JOIN mentions w USING (id_transformation)
    WHERE r.code IN ('sql', 'lookup_table') AND w.code = 'table' AND r.word <> w.word
    GROUP BY ALL
)"""

_REACHABILITY_CTE = """
reach AS (
    SELECT source_table AS origin, target_table AS goal FROM edges
    UNION
    SELECT origin, target_table FROM reach JOIN edges ON source_table = goal
)"""


def _bfs_cte(from_col: str, to_col: str) -> str:
    return f"""
    reached (table_name, hops, via_table) USING KEY (table_name) AS (
        SELECT table_name, 0, NULL::VARCHAR FROM nodes WHERE table_name = '{TABLE_NAME}'
        UNION ALL
        SELECT {to_col}, min(hops) + 1, min({from_col})
        FROM reached JOIN edges ON {from_col} = table_name
        WHERE {to_col} NOT IN (SELECT table_name FROM recurring.reached)
        GROUP BY {to_col}
    )"""


TABLE_LINEAGE_EDGES = f"WITH {_GRAPH_CTES} SELECT * FROM edges"

DOWNSTREAM_IMPACT = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_bfs_cte("source_table", "target_table")}
SELECT * FROM reached
"""

DOWNSTREAM_TRANSFORMATIONS = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_bfs_cte("source_table", "target_table")}
SELECT id_transformation, hops, table_name AS read_table, {LEVELS}, names, loc
FROM mentions JOIN reached ON table_name = word JOIN {TRANSFORMATION_PATHS} USING (id_transformation)
WHERE code IN ('sql', 'lookup_table')
QUALIFY row_number() OVER (PARTITION BY id_transformation ORDER BY hops, table_name) = 1
"""

UPSTREAM_DDL_BUNDLE = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_bfs_cte("target_table", "source_table")}
SELECT s.table_name, hops, ddl
FROM reached JOIN {CORE_STATEMENTS} s ON upper(s.table_name) = reached.table_name
"""

LINEAGE_COMPONENTS = f"""
WITH RECURSIVE {_GRAPH_CTES},
links AS (
    SELECT source_table AS near, target_table AS far FROM edges
    UNION SELECT target_table, source_table FROM edges
),
lowest (table_name, group_name) USING KEY (table_name) AS (
    SELECT table_name, table_name FROM nodes
    UNION ALL
    SELECT far, min(l.group_name)
    FROM lowest l
    JOIN links ON near = l.table_name
    JOIN recurring.lowest held ON held.table_name = far
    WHERE l.group_name < held.group_name
    GROUP BY far
)
SELECT *, count(*) OVER (PARTITION BY group_name) AS group_size FROM lowest
"""

LINEAGE_CYCLES = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_REACHABILITY_CTE}
SELECT a.origin AS table_name, min(a.goal) AS group_name, count(*) AS group_size
FROM reach a JOIN reach b ON b.origin = a.goal AND b.goal = a.origin
GROUP BY a.origin
"""

TABLE_LOAD_ORDER = f"""
WITH RECURSIVE {_GRAPH_CTES}, {_REACHABILITY_CTE},
stuck AS (SELECT goal FROM reach WHERE origin IN (SELECT origin FROM reach WHERE origin = goal)),
walks AS (
    SELECT table_name, 0 AS steps FROM nodes WHERE table_name NOT IN (FROM stuck)
    UNION
    SELECT target_table, steps + 1 FROM walks JOIN edges ON source_table = table_name
    WHERE target_table NOT IN (FROM stuck)
)
SELECT table_name, max(steps) AS wave, max(steps) IS NULL AS blocked
FROM nodes LEFT JOIN walks USING (table_name)
GROUP BY table_name
"""

TABLE_CRITICALITY_RANK = f"""
WITH RECURSIVE {_GRAPH_CTES},
shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY target_table) AS part FROM edges),
scores AS (
    SELECT table_name, 1 / count(*) OVER () AS score, 0 AS iteration FROM nodes
    UNION ALL
    SELECT s.table_name,
           (0.15 + 0.85 * sum(if(s.table_name IN (SELECT target_table FROM edges), 0, score))
                              OVER ()) / count(*) OVER ()
               + 0.85 * coalesce(received, 0),
           iteration + 1
    FROM scores s LEFT JOIN (
        SELECT source_table, sum(score * part) AS received
        FROM scores JOIN shares ON target_table = table_name GROUP BY source_table
    ) ON source_table = s.table_name
    WHERE iteration < 20
)
SELECT table_name, score FROM scores WHERE iteration = 20
"""
