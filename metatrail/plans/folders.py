"""Jobs that resolve transformation paths and analyse the directory hierarchy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metatrail.functions.aggregates import row_count
from metatrail.operators import paths, search, tree, tree_repair
from metatrail.operators.changes import DIRECTORY_LOG
from metatrail.operators.tree_repair import DIRECTORY, TRANSFORMATION
from metatrail.plans import defaults
from metatrail.sources.output import Output
from metatrail.sources.prefilters import InListPrefilter
from metatrail.sources.schemas import DIRECTORIES, TRANSFORMATIONS
from metatrail.sources.scratch import materialize
from metatrail.sources.tables import SourceTables

_REPAIRS = ("orphan", "cycle", "unfit_name", "name_clash")
_FILED = TRANSFORMATIONS.narrowed("id_transformation", "id_directory", "name")


def transformation_path_by_ids(
    spark: SparkSession,
    source: str,
    *,
    ids: Sequence[str] = defaults.TRANSFORMATION_IDS,
    levels: int = paths.LEVELS,
) -> DataFrame:
    """Return the directory and its nearest ancestors for each given transformation id.

    Unknown ids are omitted; non-numeric ids raise an error.
    """
    scan_spec = _FILED.narrowed(id_transformation=InListPrefilter(paths.parse_ids(ids)))
    return paths.paths_by_ids(
        *SourceTables(spark, source).together(scan_spec, DIRECTORIES), ids, levels
    )


def search_then_path(
    spark: SparkSession,
    source: str,
    *,
    term: str = defaults.TABLE_NAME,
    mode: str = "contains",
    levels: int = paths.LEVELS,
) -> DataFrame:
    """Find all transformations that reference a table name and return their directory paths."""
    attributes, transformations, directories = SourceTables(spark, source).together(
        search.attribute_scan_spec(term, mode, "id_transformation"), _FILED, DIRECTORIES
    )
    matching_ids = search.matching_transformation_ids(attributes, term, mode)
    return paths.paths_by_ids(transformations, directories, matching_ids, levels)


def transformation_path_all(
    spark: SparkSession,
    source: str,
    *,
    levels: int = paths.LEVELS,
    output: str | None = None,
) -> DataFrame:
    """Write the directory path of every transformation to the ``paths`` table."""
    resolved_paths = paths.all_paths(
        *SourceTables(spark, source).together(_FILED, DIRECTORIES), levels
    )
    return Output(spark, output).table("paths", resolved_paths)


def transformation_path_requests(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Resolve a log of user-entered ids, marking each request as found, unknown or invalid.

    Writes the results to ``answers`` and the raw text of invalid requests to ``quarantine``.
    """
    tables = SourceTables(spark, source)
    out = Output(spark, output)
    requests = tables.path_requests
    out.table("quarantine", paths.invalid_requests(requests), {"requests": row_count()})
    answers = paths.answer_requests(
        requests.select("request_id", "id_text").distinct(),
        paths.all_paths(tables.transformations, tables.directories),
    )
    return out.table(
        "answers", answers.select("request_id", "status", *paths.path_columns())
    )


def path_refresh_after_moves(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Apply the directory change log to the stored paths and return the changed paths.

    Upserts into ``directories`` and ``paths``, creating them on the first run. Writes the paths
    that differ from the baseline (before any logged change) to ``changed_paths``. Idempotent: a
    rerun on the same log returns the same rows and does not modify the stored tables.
    """
    tables = SourceTables(spark, source)
    out = Output(spark, output)
    baseline_paths = paths.all_paths(tables.transformations, tables.directories)
    stored_paths = out.stored_from("paths", baseline_paths, ["id_transformation"])
    stored_directories = out.stored_from(
        "directories",
        DIRECTORY_LOG.initial_state(tables.directories),
        DIRECTORY_LOG.key,
    )
    stored_directories.upsert(
        DIRECTORY_LOG.updates(stored_directories.read(), tables.directory_changes)
    )
    current_directories = DIRECTORY_LOG.live(stored_directories.read())
    stored_paths.upsert(
        paths.changed_paths(stored_paths.read(), materialize(current_directories))
    )
    changed_paths = stored_paths.read().subtract(baseline_paths)
    return out.table("changed_paths", changed_paths, {"transformations": row_count()})


def directory_full_path(spark: SparkSession, source: str) -> DataFrame:
    """Resolve every directory's full path, flagging dangling parent references and cycles."""
    return tree.build_full_paths(SourceTables(spark, source).directories)


def directory_closure(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write all (directory, ancestor) pairs to the ``closure`` table for subtree queries."""
    return Output(spark, output).table(
        "closure", tree.closure(SourceTables(spark, source).directories)
    )


def directory_subtree_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count directories, transformations and attributes per subtree, with its last modified date."""
    tables = SourceTables(spark, source)
    return tree.compute_subtree_totals(
        tables.directories, tables.transformations, tables.attributes
    )


def search_within_subtree(
    spark: SparkSession,
    source: str,
    *,
    top_folder: str = defaults.TOP_FOLDER,
    term: str = defaults.TABLE_NAME,
    mode: str = "contains",
) -> DataFrame:
    """Search one top-level directory recursively and return each match with its full path."""
    tables = SourceTables(spark, source)
    hit_counts = search.count_hits_per_transformation(tables.attributes, term, mode)
    return (
        tables.transformations.join(hit_counts, "id_transformation")
        .join(tree.build_subtree_paths(tables.directories, top_folder), "id_directory")
        .withColumnRenamed("name", "names")
        .select("id_transformation", "names", "path", "hits")
    )


def folder_tree_repair(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write a repaired copy in which every directory and transformation has a unique full path.

    Orphans and the lowest id in each cycle are reparented to the root. Names are trimmed, ``/`` and
    ``#`` are replaced, and duplicate sibling names after the first get their id as a suffix. Writes
    both tables to the ``repaired`` source and the repair log to ``repairs``. Returns every object
    with its path, after validating that the paths in the written tables are rooted and unique.
    """
    out = Output(spark, output)
    directories, transformations = SourceTables(spark, source).together(
        DIRECTORIES, TRANSFORMATIONS
    )
    repaired_directories = materialize(tree_repair.repair_directories(directories))
    repaired_transformations = materialize(
        tree_repair.repair_transformations(transformations, directories)
    )
    tables = {
        DIRECTORIES.name: DIRECTORY.table(repaired_directories, like=directories),
        TRANSFORMATIONS.name: TRANSFORMATION.table(
            repaired_transformations, like=transformations
        ),
    }
    written = SourceTables(spark, out.source("repaired", tables))
    objects = repaired_directories.unionByName(
        repaired_transformations, allowMissingColumns=True
    )
    repair_counts = {
        repair: F.count_if(F.col("repair") == repair) for repair in _REPAIRS
    }
    out.table("repairs", tree_repair.build_repair_log(objects), repair_counts)

    object_paths = materialize(
        tree_repair.build_object_paths(written.directories, written.transformations)
    )
    tree_repair.validate_paths(object_paths)
    join_keys = ["kind", "object_id"]
    return objects.select(*join_keys, "parent_id", "moved", "name").join(
        object_paths, join_keys
    )
