"""DuckDB reference queries for the directory jobs with default parameters."""

from metatrail.plans.defaults import TOP_FOLDER, TRANSFORMATION_IDS
from metatrail.plans.shared_sql import (
    CONTAINS_TABLE,
    LEVELS,
    PARSED_REQUESTS,
    TRANSFORMATION_PATHS,
    transformation_paths_sql,
)

_DIRECTORY_HIERARCHY = """(
    WITH RECURSIVE descent AS (
        SELECT id_directory, 1 AS depth, id_directory AS top_directory,
               '/' || coalesce(directory_name, '') AS path,
               directory_name AS top_name, id_directory_parent AS top_parent
        FROM r_directory d
        WHERE NOT EXISTS (FROM r_directory p WHERE p.id_directory = d.id_directory_parent)
        UNION ALL
        SELECT d.id_directory, depth + 1, top_directory,
               path || '/' || coalesce(d.directory_name, ''), top_name, top_parent
        FROM descent JOIN r_directory d ON d.id_directory_parent = descent.id_directory
    )
    FROM descent
)"""

TRANSFORMATION_PATH_ALL = f"SELECT * FROM {TRANSFORMATION_PATHS}"

TRANSFORMATION_PATH_BY_IDS = f"""
SELECT * FROM {TRANSFORMATION_PATHS} WHERE id_transformation IN ({", ".join(TRANSFORMATION_IDS)})
"""

SEARCH_THEN_PATH = f"""
SELECT * FROM {TRANSFORMATION_PATHS}
WHERE id_transformation IN (SELECT id_transformation FROM r_step_attribute WHERE {CONTAINS_TABLE})
"""

TRANSFORMATION_PATH_REQUESTS = f"""
SELECT request_id,
       CASE WHEN r.id_transformation IS NULL THEN 'invalid'
            WHEN p.id_transformation IS NULL THEN 'unknown'
            ELSE 'found' END AS status,
       r.id_transformation, {LEVELS}, names, loc
FROM {PARSED_REQUESTS} r LEFT JOIN {TRANSFORMATION_PATHS} p ON p.id_transformation = r.id_transformation
"""

PATH_REFRESH_AFTER_MOVES = f"""
WITH moved AS (
    SELECT * FROM r_directory ANTI JOIN directory_changes USING (id_directory)
    UNION ALL
    SELECT id_directory, id_directory_parent, directory_name FROM directory_changes
    QUALIFY op <> 'delete' AND row_number() OVER (
        PARTITION BY id_directory ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM {transformation_paths_sql("moved")} EXCEPT SELECT * FROM {TRANSFORMATION_PATHS}
"""

DIRECTORY_CLOSURE = """
WITH RECURSIVE climb AS (
    SELECT id_directory, id_directory AS id_ancestor, id_directory_parent, [id_directory] AS seen
    FROM r_directory
    UNION ALL
    SELECT climb.id_directory, d.id_directory, d.id_directory_parent,
           list_append(seen, d.id_directory)
    FROM climb JOIN r_directory d ON d.id_directory = climb.id_directory_parent
    WHERE NOT list_contains(seen, d.id_directory)
)
SELECT id_directory, id_ancestor, (len(seen) - 1)::INT AS distance FROM climb
"""

DIRECTORY_FULL_PATH = f"""
WITH circling AS (
    SELECT c.id_directory
    FROM ({DIRECTORY_CLOSURE}) c JOIN r_directory a ON a.id_directory = c.id_ancestor
    WHERE a.id_directory_parent = c.id_directory
)
SELECT id_directory,
       CASE WHEN id_directory IN (FROM circling) THEN 'in_cycle'
            WHEN depth IS NULL THEN 'below_cycle'
            WHEN coalesce(top_parent, 0) = 0 THEN 'rooted'
            ELSE 'dangling' END AS status,
       depth, top_directory, path
FROM r_directory LEFT JOIN {_DIRECTORY_HIERARCHY} USING (id_directory)
"""

DIRECTORY_SUBTREE_TOTALS = f"""
SELECT id_ancestor AS id_directory,
       count(DISTINCT c.id_directory) AS directories,
       count(DISTINCT id_transformation) AS transformations,
       count(DISTINCT id_step_attribute) AS attributes,
       max(modified_date) AS last_modified
FROM ({DIRECTORY_CLOSURE}) c
LEFT JOIN r_transformation USING (id_directory)
LEFT JOIN r_step_attribute USING (id_transformation)
GROUP BY id_ancestor
"""

SEARCH_WITHIN_SUBTREE = f"""
SELECT id_transformation, name AS names, path, count(DISTINCT id_step_attribute) AS hits
FROM r_step_attribute
JOIN r_transformation USING (id_transformation)
JOIN {_DIRECTORY_HIERARCHY} USING (id_directory)
WHERE top_name = '{TOP_FOLDER}' AND {CONTAINS_TABLE}
GROUP BY ALL
"""

FOLDER_TREE_REPAIR = """
WITH RECURSIVE folders AS (FROM r_directory WHERE id_directory <> 0),
above AS (
    SELECT id_directory, id_directory_parent AS id_ancestor FROM folders
    UNION
    SELECT above.id_directory, id_directory_parent
    FROM above JOIN folders ON folders.id_directory = id_ancestor
),
cuts AS (
    SELECT id_directory FROM above GROUP BY id_directory HAVING min(id_ancestor) = id_directory
),
placed AS (
    SELECT kind, object_id,
           CASE WHEN old_parent IS NULL
                  OR old_parent <> 0 AND old_parent NOT IN (SELECT id_directory FROM folders)
                THEN 'orphan'
                WHEN kind = 'directory' AND object_id IN (FROM cuts) THEN 'cycle' END AS moved,
           old_parent,
           coalesce(nullif(translate(trim(old_name, ' '), '/#', '__'), ''), 'unnamed') AS fit_name
    FROM (
        SELECT 'directory', id_directory, id_directory_parent, directory_name FROM folders
        UNION ALL
        SELECT 'transformation', id_transformation, id_directory, name FROM r_transformation
    ) objects(kind, object_id, old_parent, old_name)
),
repaired AS (
    SELECT kind, object_id, if(moved IS NULL, old_parent, 0) AS parent_id, moved,
           if(object_id = min(object_id) OVER (PARTITION BY kind, parent_id, upper(fit_name)),
              fit_name, fit_name || '#' || object_id) AS name
    FROM placed
),
descent AS (
    SELECT *, '/' || name AS path FROM repaired WHERE parent_id = 0
    UNION ALL
    SELECT r.*, d.path || '/' || r.name
    FROM descent d JOIN repaired r ON d.kind = 'directory' AND r.parent_id = d.object_id
)
FROM descent
"""
