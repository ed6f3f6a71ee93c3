"""Traverse a directory tree of any depth, handling dangling parent references and cycles.

All traversals use pointer jumping: each pass joins a directory's state to the state of the
ancestor it has reached, so the number of passes is logarithmic in the depth.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.functions.aggregates import row_count
from metatrail.operators.joins import skew_join
from metatrail.sources.schemas import ROOT_DIRECTORY
from metatrail.sources.scratch import IterationState

# Pointer jumps between materializations. Each pass multiplies the depth covered by this plus one.
_JUMPS_PER_PASS = 3


def resolve_ancestry(directories: DataFrame) -> DataFrame:
    """Follow parent links from every directory until the parent id is null or has no row.

    ``ends`` indicates whether the traversal terminates. If so, ``depth``, ``top_directory`` and
    ``path`` describe the ancestor chain and ``next_id`` is the parent id at which it stopped.
    Otherwise ``next_id`` is an ancestor at the same distance for all such directories, and
    ``path`` becomes null once the cycle is detected.
    """
    state = IterationState(
        directories.select(
            "id_directory",
            F.lit(1).cast("bigint").alias("depth"),
            F.col("id_directory").alias("top_directory"),
            F.concat(F.lit("/"), F.coalesce("directory_name", F.lit(""))).alias("path"),
            F.col("id_directory_parent").alias("next_id"),
            F.col("id_directory").alias("lowest_id"),
        )
    )
    max_depth = 1
    while True:
        active = state.rows.filter(F.col("depth") == max_depth)
        finished = state.rows.filter(F.col("depth") < max_depth)
        for _ in range(_JUMPS_PER_PASS):
            active = _jump_pointers(active, state.rows)
        max_depth *= _JUMPS_PER_PASS + 1
        # Depths are contiguous: if no chain ended at max_depth - 1, no longer chain will end.
        boundary_count = F.count_if(F.col("depth") == max_depth - 1)
        if not state.advance(finished.unionByName(active), boundary_count):
            return state.rows.withColumn("ends", F.col("depth") < max_depth).drop(
                "lowest_id"
            )


def build_full_paths(directories: DataFrame) -> DataFrame:
    """Return the status, depth, top-level directory and full path of every directory.

    Depth, top-level directory and path are null for directories in or below a cycle.
    """
    ancestry = resolve_ancestry(directories)
    terminates = F.col("ends")
    cycle_members = _find_cycle_members(
        ancestry.filter(~terminates).select("id_directory", "next_id")
    )
    status = (
        F.when(F.col("on_cycle"), "in_cycle")
        .when(~terminates, "below_cycle")
        .when(F.col("next_id") != ROOT_DIRECTORY, "dangling")
        .otherwise("rooted")
    )
    return ancestry.join(
        cycle_members.withColumn("on_cycle", F.lit(True)), "id_directory", "left"
    ).select(
        "id_directory",
        status.alias("status"),
        F.when(terminates, F.col("depth")).cast("int").alias("depth"),
        F.when(terminates, F.col("top_directory")).alias("top_directory"),
        F.when(terminates, F.col("path")).alias("path"),
    )


def build_subtree_paths(directories: DataFrame, top_name: str) -> DataFrame:
    """Return the full paths of top-level directories named ``top_name`` and their descendants."""
    top_dirs = directories.filter(F.col("directory_name") == top_name)
    return _filter_by_top_directory(resolve_ancestry(directories), top_dirs).select(
        "id_directory", "path"
    )


def find_top_folders(directories: DataFrame) -> DataFrame:
    """Map each directory to its nearest ancestor-or-self that is a child of the root, if any."""
    is_root_child = F.col("id_directory_parent") == ROOT_DIRECTORY
    parent_links = directories.select(
        "id_directory",
        F.when(~is_root_child, F.col("id_directory_parent")).alias(
            "id_directory_parent"
        ),
        F.lit("").alias("directory_name"),
    )
    rooted = _filter_by_top_directory(
        resolve_ancestry(parent_links), directories.filter(is_root_child)
    )
    return rooted.select("id_directory", "top_directory")


def closure(directories: DataFrame) -> DataFrame:
    """Build the closure table: each directory with itself and its ancestors at minimum distance."""
    self_pairs = directories.selectExpr(
        "id_directory", "id_directory AS id_ancestor", "0 AS distance"
    )
    parent_pairs = directories.selectExpr(
        "id_directory", "id_directory_parent AS id_ancestor", "1 AS distance"
    )
    pairs = IterationState(
        self_pairs.unionByName(
            parent_pairs.join(self_pairs, "id_ancestor", "left_semi")
        )
    )
    max_distance = 1
    while True:
        extended = (
            pairs.rows.unionByName(_extend_closure(pairs.rows, max_distance))
            .groupBy("id_directory", "id_ancestor")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= _JUMPS_PER_PASS + 1
        if not pairs.advance(extended, F.count_if(F.col("distance") == max_distance)):
            return pairs.rows


def compute_subtree_totals(
    directories: DataFrame, transformations: DataFrame, attributes: DataFrame
) -> DataFrame:
    """Count the directories, transformations and attributes at or below each directory."""
    attribute_counts = attributes.groupBy("id_transformation").agg(
        F.count_distinct("id_step_attribute").alias("attributes")
    )
    directory_totals = (
        transformations.join(attribute_counts, "id_transformation", "left")
        .groupBy("id_directory")
        .agg(
            row_count().alias("transformations"),
            F.sum("attributes").alias("attributes"),
            F.max("modified_date").alias("last_modified"),
        )
    )
    return (
        closure(directories)
        .join(directory_totals, "id_directory", "left")
        .groupBy(F.col("id_ancestor").alias("id_directory"))
        .agg(
            row_count().alias("directories"),
            F.sum("transformations").alias("transformations"),
            F.sum("attributes").alias("attributes"),
            F.max("last_modified").alias("last_modified"),
        )
        .fillna(0, ["transformations", "attributes"])
    )


def _jump_pointers(active: DataFrame, ancestry: DataFrame) -> DataFrame:
    """Extend each active ancestor chain with the known chain of its ``next_id``.

    If both have the same ``lowest_id``, there is a cycle, so the path is nulled to stop it growing.
    """
    next_chains = ancestry.selectExpr(
        "id_directory AS next_id",
        "struct(depth, top_directory, path, next_id, lowest_id) AS above",
    )
    return active.join(next_chains, "next_id", "left").selectExpr(
        "id_directory",
        "depth + coalesce(above.depth, 0) AS depth",
        "coalesce(above.top_directory, top_directory) AS top_directory",
        """CASE WHEN above IS NULL THEN path
            WHEN above.lowest_id != lowest_id THEN concat(above.path, path) END AS path""",
        "if(above IS NULL, next_id, above.next_id) AS next_id",
        "least(lowest_id, above.lowest_id) AS lowest_id",
    )


def _find_cycle_members(pointers: DataFrame) -> DataFrame:
    """Find the directories in a cycle by doubling pointers until the set of targets converges."""
    state = IterationState(pointers)
    size = None
    while True:
        targets = state.rows.select(F.col("next_id").alias("id_directory")).distinct()
        first_jump = targets.join(
            state.rows.toDF("id_directory", "via"), "id_directory"
        )
        doubled = first_jump.join(state.rows.toDF("via", "next_id"), "via").drop("via")
        previous_size = size
        size = state.advance(doubled, row_count())
        if size in (0, previous_size):
            return state.rows.select("id_directory")


def _filter_by_top_directory(ancestry: DataFrame, top_dirs: DataFrame) -> DataFrame:
    top_ids = top_dirs.select(F.col("id_directory").alias("top_directory"))
    return skew_join(ancestry.filter("ends"), top_ids, "top_directory", "left_semi")


def _extend_closure(pairs: DataFrame, max_distance: int) -> DataFrame:
    """Extend all pairs up to ``max_distance`` via the ancestors at multiples of that distance."""
    jumps = pairs.filter(F.col("distance") == max_distance).select(
        "id_directory", "id_ancestor"
    )
    hop_columns = [f"stop_{index}" for index in range(_JUMPS_PER_PASS)]
    chains = jumps.toDF("id_directory", hop_columns[0])
    for hop, next_hop in pairwise(hop_columns):
        chains = chains.join(jumps.toDF(hop, next_hop), hop, "left")
    targets = chains.select(
        "id_directory", F.posexplode(F.array(*hop_columns)).alias("jump", "via")
    )
    ancestors = pairs.filter(F.col("distance") > 0).withColumnRenamed(
        "id_directory", "via"
    )
    distance = (F.col("jump") + 1) * max_distance + F.col("distance")
    return skew_join(targets, ancestors, "via").select(
        "id_directory", "id_ancestor", distance.alias("distance")
    )
