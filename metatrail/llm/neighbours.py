"""Approximate nearest neighbours by inner product, with a vantage-point tree in each shard.

The rows are first divided into regions. A query searches its own region and the longest rows, and
then only the regions in which something could beat what it found there.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metatrail.llm.ranking import top_n_per_group
from metatrail.llm.regions import VectorRegions
from metatrail.llm.vantage_tree import LEAF_SIZE, VantagePointTree
from metatrail.llm.vectors import (
    GridConfig,
    to_matrix,
    store_vectors,
    select_valid_vectors,
)
from metatrail.sources.scratch import materialize

NEIGHBOURS = 20
RELAXATION = 2.0

# With fewer shards than this, visiting all of them costs less than a second pass. Only an exact
# search takes that shortcut: a relaxed one would miss other rows there than it does by regions.
MIN_ROUTED_SHARDS = 16

_REGIONS_PER_SHARD, _FEWEST_REGIONS = 4, 16
_FOUND = "query_id bigint, vec_id bigint, score double"


def find_neighbours(
    queries: DataFrame,
    rows: DataFrame,
    count: int = NEIGHBOURS,
    relaxation: float = RELAXATION,
    leaf_size: int = LEAF_SIZE,
    grid: GridConfig = GridConfig(),
) -> DataFrame:
    """Report the ``count`` rows found to have the largest inner product with each query.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``, the product of the original vectors in double precision. Ties go to the smaller id,
    and the row with the query's own id is left out. A ``relaxation`` of 1 gives the true
    neighbours; a higher one skips more regions and more of each tree, and may miss some. It does
    so by the same method for any number of rows.

    Rows with a null id, or a vector that is null, empty, zero or has a null or non-finite
    component, take no part. Only vectors of equal length are compared. Of rows that share an id the
    smallest vector counts, once. Other columns are ignored, and no rows give no rows.
    """
    if min(count, relaxation, leaf_size) < 1:
        raise ValueError("count, relaxation and leaf_size must be at least 1")

    def search_shard(block: pa.Table, shard: pa.Table) -> list:
        tree = VantagePointTree(to_matrix(shard), leaf_size)
        # One more than asked for, since one may be the query's own row.
        found = tree.search(to_matrix(block), count + 1, relaxation)
        clears = found.scores >= block["bar"].to_numpy()[found.queries]
        asking, asked, scores = (column[clears] for column in found[:3])
        return [block["vec_id"].take(asking), shard["vec_id"].take(asked), scores]

    def nearest(found: DataFrame) -> DataFrame:
        others = found.filter("vec_id != query_id")
        ranked = top_n_per_group(
            others, ["query_id"], [F.desc("score"), "vec_id"], count
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    has_direction = F.exists("embedding", lambda component: component != 0)
    queries, rows = (
        select_valid_vectors(side.filter(has_direction)) for side in (queries, rows)
    )
    # A query's bar is the score that a row must reach to be of any use to it.
    asking = store_vectors(queries.withColumn("bar", F.lit(-math.inf)))
    asked = store_vectors(rows)
    shards = asked.metric // grid.shard_components
    if relaxation == 1 and shards < MIN_ROUTED_SHARDS:
        return nearest(grid.search(asking, asked, search_shard, _FOUND))

    regions = VectorRegions(
        asked.read(), max(_REGIONS_PER_SHARD * shards, _FEWEST_REGIONS)
    )
    homes = materialize(regions.homes(asking.read()))
    first = grid.search_regions(
        regions.first_visits(homes), regions.rows, search_shard, _FOUND
    )
    at_home = materialize(nearest(first))
    last = at_home.filter(F.col("rank") == count).selectExpr(
        "query_id AS vec_id", "score"
    )
    raised = homes.join(last, "vec_id", "left").withColumn(
        "bar", F.coalesce("score", "bar")
    )
    visits = regions.visits(raised.drop("score"), relaxation)
    abroad = grid.search_regions(visits, regions.rows, search_shard, _FOUND)
    return nearest(at_home.drop("rank").unionByName(abroad))
