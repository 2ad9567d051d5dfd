"""Expand parent-child edges, such as a bill of materials, to any depth."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakewright.functions.columns import fill_null
from lakewright.operators.reshape import union_all
from lakewright.operators.salting import salted_join
from lakewright.storage.scratch import stage


class HierarchyExpansion(NamedTuple):
    """``paths`` has one row per path. ``cycle_edges`` has one row per path and edge that would form a cycle."""

    paths: DataFrame
    cycle_edges: DataFrame


def expand_hierarchy(
    roots_df: DataFrame, edges_df: DataFrame, root: str, parent: str, child: str
) -> HierarchyExpansion:
    """Traverse the edges breadth-first from every root.

    Each path has its root's columns, its last edge's columns and its ``level``. Shared children
    and parallel edges produce separate paths. A path never revisits a node, so cycles terminate.

    Each level is one join, staged to shared storage. This truncates the lineage, tolerates
    executor loss and rebalances partitions after uneven fan-out. Children shared by many
    paths are salted to avoid skewed tasks.
    """
    frontier_df = roots_df.withColumns({parent: F.col(root), "_visited": F.array(root)})
    levels, edge_count = [], edges_df.count()
    while True:
        paths_df = salted_join(
            frontier_df,
            edges_df,
            [parent],
            nulls_match=False,
            scatter_by=["_visited"],
            right_rows=edge_count,
        )
        paths_df = paths_df.withColumns(
            {
                "level": F.lit(len(levels) + 1),
                "_cycle": F.array_contains("_visited", F.col(child)),
            }
        )
        observation = Observation()
        levels.append(
            stage(
                paths_df.observe(
                    observation, F.count_if(~F.col("_cycle")).alias("paths")
                ),
                "level",
            )
        )
        if not observation.get.get("paths"):
            break
        frontier_df = (
            levels[-1]
            .filter(~F.col("_cycle"))
            .select(
                *roots_df.columns,
                F.col(child).alias(parent),
                F.array_append("_visited", F.col(child)).alias("_visited")
            )
        )
    paths_df = union_all(levels).drop("_visited")
    return HierarchyExpansion(
        paths_df.filter(~F.col("_cycle")).drop("_cycle"),
        paths_df.filter("_cycle").drop("_cycle"),
    )


def hierarchy_rollup(
    paths_df: DataFrame, keys: Sequence[str], totals: Mapping[str, str]
) -> DataFrame:
    """Return the number of ``paths``, the edge column sums named in ``totals``, and ``max_depth`` for each key."""
    sums = [fill_null(F.sum(column), 0).alias(name) for name, column in totals.items()]
    return paths_df.groupBy(*keys).agg(
        F.count("*").alias("paths"), *sums, F.max("level").alias("max_depth")
    )
