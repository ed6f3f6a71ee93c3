"""Repair the directory tree so that every directory and transformation has a unique path.

The functions operate on *objects*: rows of one ``kind`` with an ``object_id``, a ``parent_id`` and
a ``name``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.operators.graph.chains import follow
from metatrail.operators.joins import skew_join, with_group_aggregates
from metatrail.operators.tree import resolve_ancestry
from metatrail.sources.schemas import ROOT_DIRECTORY

UNNAMED = "unnamed"

_OBJECT_COLUMNS = ("object_id", "parent_id", "name")


@dataclass(frozen=True)
class ObjectKind:
    """An object kind and the id, parent id and name columns of its source table."""

    name: str
    columns: tuple[str, str, str]

    def objects(self, df: DataFrame) -> DataFrame:
        renamed = df.withColumnsRenamed(dict(zip(self.columns, _OBJECT_COLUMNS)))
        return renamed.withColumn("kind", F.lit(self.name))

    def table(self, objects: DataFrame, like: DataFrame) -> DataFrame:
        return objects.withColumnsRenamed(
            dict(zip(_OBJECT_COLUMNS, self.columns))
        ).select(like.columns)


DIRECTORY = ObjectKind(
    "directory", ("id_directory", "id_directory_parent", "directory_name")
)
TRANSFORMATION = ObjectKind(
    "transformation", ("id_transformation", "id_directory", "name")
)


def repair_directories(directories: DataFrame) -> DataFrame:
    """Return repaired directory objects, breaking each cycle by moving its smallest id to the root."""
    objects = DIRECTORY.objects(directories).filter(
        F.col("object_id") != ROOT_DIRECTORY
    )
    pointers = objects.selectExpr(
        "object_id AS node", "parent_id AS last", "0 AS distance"
    )
    cycle_breaks = follow(pointers.dropna()).filter("node = last")
    cycle_breaks = cycle_breaks.selectExpr("node AS object_id", "'cycle' AS moved")
    return _repair_objects(objects.join(cycle_breaks, "object_id", "left"), directories)


def repair_transformations(
    transformations: DataFrame, directories: DataFrame
) -> DataFrame:
    """Return repaired transformation objects."""
    objects = TRANSFORMATION.objects(transformations)
    return _repair_objects(
        objects.withColumn("moved", F.lit(None).cast("string")), directories
    )


def build_repair_log(repaired: DataFrame) -> DataFrame:
    """Return one row per ``repair`` with its ``old_value`` and ``new_value``.

    A repair is either a move (``orphan``, ``cycle``) or a rename (``unfit_name``, ``name_clash``).
    """
    unpivot_expr = """stack(3,
        moved, string(old_parent_id), string(parent_id),
        'unfit_name', old_name, fit_name,
        'name_clash', fit_name, name) AS (repair, old_value, new_value)"""
    return repaired.selectExpr("kind", "object_id", unpivot_expr).filter(
        "NOT old_value <=> new_value"
    )


def build_object_paths(directories: DataFrame, transformations: DataFrame) -> DataFrame:
    """Return each object's ``kind``, ``object_id`` and ``path`` (null if the root is unreachable)."""
    ancestry = resolve_ancestry(directories)
    is_rooted = F.col("ends") & (F.col("next_id") == ROOT_DIRECTORY)
    directory_paths = ancestry.select(
        "id_directory", F.when(is_rooted, F.col("path")).alias("path")
    )
    parent_path = F.when(F.col("id_directory") == ROOT_DIRECTORY, "").otherwise(
        F.col("path")
    )
    transformation_paths = skew_join(
        transformations, directory_paths, "id_directory", "left"
    )
    transformation_paths = transformation_paths.withColumn(
        "path", F.concat(parent_path, F.lit("/"), "name")
    )
    paths = DIRECTORY.objects(directory_paths).unionByName(
        TRANSFORMATION.objects(transformation_paths), True
    )
    return paths.select("kind", "object_id", "path")


def validate_paths(paths: DataFrame) -> None:
    """Raise ``ValueError`` unless every path reaches the root and is unique within its kind."""
    invalid_paths = (
        paths.groupBy("kind", "path").count().filter("path IS NULL OR count > 1")
    )
    if violation := invalid_paths.first():
        kind, path, count = violation
        problem = "no path to the root" if path is None else f"the path {path!r}"
        raise ValueError(f"{count} objects of kind {kind} have {problem}")


def _repair_objects(objects: DataFrame, directories: DataFrame) -> DataFrame:
    """Move orphans to the root, sanitize names for use in paths and make them unique among siblings.

    Sanitized names never contain ``#``, so appending ``#<id>`` cannot cause a new collision.
    """
    parents = directories.selectExpr("id_directory AS parent_id", "true AS has_parent")
    is_orphan = F.isnull("has_parent") & ~F.col("parent_id").eqNullSafe(ROOT_DIRECTORY)
    move_reason = F.coalesce("moved", F.when(is_orphan, "orphan"))
    sanitized_name = F.nullif(F.translate(F.trim("name"), "/#", "__"), F.lit(""))
    reparented = skew_join(objects, parents, "parent_id", "left").withColumns(
        {
            "old_parent_id": F.col("parent_id"),
            "old_name": F.col("name"),
            "moved": move_reason,
            "parent_id": F.when(move_reason.isNull(), F.col("parent_id")).otherwise(
                ROOT_DIRECTORY
            ),
            "fit_name": F.coalesce(sanitized_name, F.lit(UNNAMED)),
        }
    )
    reparented = reparented.withColumn("folded_name", F.upper("fit_name"))
    with_first_id = with_group_aggregates(
        reparented, ["parent_id", "folded_name"], first_id=F.min("object_id")
    )
    unique_name_expr = (
        "if(object_id = first_id, fit_name, concat(fit_name, '#', object_id))"
    )
    renamed = with_first_id.withColumn("name", F.expr(unique_name_expr))
    return renamed.drop("has_parent", "folded_name", "first_id")
