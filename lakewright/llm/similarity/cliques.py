"""Count the links within large groups of near duplicates without pairwise comparison.

Jaccard and angular distances satisfy the triangle inequality, so all items within half the distance
threshold of a *pivot* are linked to each other. One exact comparison per item therefore verifies every
pair in such a *clique*, and its members only need to be compared with items outside it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import fill_null
from lakewright.functions.hashing import bucket as draw_block
from lakewright.functions.hashing import seeded_hash
from lakewright.llm.similarity.batches import group_bounds, rebatch_by_group
from lakewright.llm.similarity.buckets import Comparer, Tiling, filter_shared_buckets
from lakewright.llm.similarity.joins import salted_join
from lakewright.operators.reshape import union_all
from lakewright.session import get_parallelism
from lakewright.storage.scratch import Stager

# Extra similarity required between a member and its pivot, to allow for floating-point error.
ROUNDING_MARGIN = 1e-9

_BLOCK_KEYS = ["bucket", "block"]


def _sample_pivot_id(id_column: str) -> Column:
    """Sample one id per group by minimum hash, so heavily overlapping groups usually pick the same id."""
    return F.min_by(id_column, seeded_hash("pivot", id_column))


def _filter_near_pivots(candidates: DataFrame, comparer: Comparer) -> DataFrame:
    """Keep the ``(id, weight, payload, bucket, blocks)`` candidates that match their pivot, whose id is ``bucket``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, _BLOCK_KEYS):
            for start, stop in pairwise(group_bounds(rows, _BLOCK_KEYS).tolist()):
                block = rows[start:stop]
                matches_pivot = comparer(block["payload"])(
                    slice(0, 1), slice(1, len(block))
                )
                yield block.select(["id", "weight", "bucket"]).filter(
                    np.append(True, matches_pivot)
                )

    is_pivot = F.col("id") == F.col("bucket")
    blocks = F.col("blocks")
    block_ids = F.when(is_pivot, F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(draw_block(blocks, "block", "id"))
    )
    partitioned = candidates.withColumn("block", F.explode(block_ids)).repartition(
        get_parallelism(candidates.sparkSession), *_BLOCK_KEYS
    )
    return partitioned.sortWithinPartitions(*_BLOCK_KEYS, ~is_pivot).mapInArrow(
        compare, "id long, weight long, bucket long"
    )


def _assign_blocks(
    memberships: DataFrame,
    blocks: Column,
    partners: Column,
    first_block: Column | int = 0,
) -> DataFrame:
    block = draw_block(blocks, "block", "id") + first_block
    return memberships.select(
        "id", "bucket", block.cast("int").alias("block"), partners.alias("partners")
    )


@dataclass(frozen=True)
class Cliques:
    """Disjoint cliques. ``members`` holds ``(id, weight, clique)`` rows, or is None if no bucket is hot."""

    members: DataFrame | None
    tiling: Tiling
    stage: Stager

    @classmethod
    def find(
        cls,
        memberships: DataFrame,
        get_items: Callable[[DataFrame], DataFrame],
        comparer: Comparer,
        tiling: Tiling,
        stage: Stager,
    ) -> "Cliques":
        """Sample a pivot from each hot bucket, and assign each item there to one pivot it matches under ``comparer``.

        ``get_items`` returns ``(id, weight, size, payload)`` for the ids in a DataFrame.
        """
        hot_rows = memberships.filter(tiling.is_hot()).select("id", "bucket")
        if hot_rows.isEmpty():
            return cls(None, tiling, stage)
        items = stage(get_items(hot_rows))
        pivots = stage(
            hot_rows.groupBy("bucket").agg(
                F.count("*").alias("rows"), _sample_pivot_id("id").alias("pivot")
            )
        )
        candidates = (
            salted_join(hot_rows, pivots, "bucket", "rows")
            .select("id", F.col("pivot").alias("bucket"))
            .distinct()
        )
        candidates = filter_shared_buckets(
            stage(candidates.join(items.select("id", "size"), "id")), tiling, stage
        )
        matches = _filter_near_pivots(
            candidates.join(items.select("id", "weight", "payload"), "id"), comparer
        )
        return cls(
            stage(
                matches.groupBy("id", "weight").agg(
                    _sample_pivot_id("bucket").alias("clique")
                )
            ),
            tiling,
            stage,
        )

    def _cores(self, hot_rows: DataFrame) -> DataFrame:
        """Return each bucket's largest clique as ``core``, with block counts for the core and the remaining items."""
        clique_stats = hot_rows.groupBy("bucket", "clique").agg(
            F.count("*").alias("rows"), F.sum("size").alias("size")
        )
        largest = F.max(
            F.when(F.col("clique").isNotNull(), F.struct("rows", "size", "clique"))
        ).alias("largest")
        totals = clique_stats.groupBy("bucket").agg(
            F.sum("rows").alias("rows"), F.sum("size").alias("size"), largest
        )
        core_rows = fill_null(F.col("largest.rows"), 0)
        core_size = fill_null(F.col("largest.size"), 0)
        return totals.select(
            "bucket",
            "rows",
            F.col("largest.clique").alias("core"),
            self.tiling.blocks(core_rows, core_size).alias("core_blocks"),
            self.tiling.blocks(
                F.col("rows") - core_rows, F.col("size") - core_size
            ).alias("other_blocks"),
        )

    def places(self, memberships: DataFrame) -> DataFrame:
        """Convert ``(id, bucket, size, blocks)`` rows to block assignments for ``compare_in_buckets``.

        A hot bucket's largest clique occupies its last blocks, which are not compared with each other.
        Each clique also becomes a bucket with zero partners, so that its pairs are not double-counted.
        """
        blocks = F.col("blocks")
        is_hot = self.tiling.is_hot()
        if self.members is None:
            return _assign_blocks(memberships, blocks, partners=blocks)
        hot_rows = self.stage(
            memberships.filter(is_hot).join(
                self.members.select("id", "clique"), "id", "left"
            )
        )
        hot_rows = salted_join(
            hot_rows, self.stage(self._cores(hot_rows)), "bucket", "rows"
        )
        in_core = F.col("clique") == F.col("core")
        core_blocks = F.col("core_blocks")
        other_blocks = F.col("other_blocks")
        hot_assignments = _assign_blocks(
            hot_rows,
            blocks=F.when(in_core, core_blocks).otherwise(other_blocks),
            partners=F.when(in_core, other_blocks).otherwise(
                other_blocks + core_blocks
            ),
            first_block=F.when(in_core, other_blocks).otherwise(0),
        )
        cold_assignments = _assign_blocks(
            memberships.filter(~is_hot), blocks, partners=blocks
        )
        cliques = self.members.withColumn("bucket", seeded_hash("clique", "clique"))
        return union_all(
            [
                hot_assignments,
                cold_assignments,
                _assign_blocks(cliques, F.lit(1), partners=F.lit(0)),
            ]
        )

    def add_links(self, matches: DataFrame) -> DataFrame:
        """Return ``(id, links, parent)`` for the ``matches`` found in tiles plus the links within cliques."""
        matches = matches.select("id", "links", "parent")
        if self.members is None:
            return matches
        totals = self.members.groupBy("clique").agg(
            F.count("*").alias("rows"),
            F.sum("weight").alias("total"),
            F.min("id").alias("parent"),
        )
        members = salted_join(self.members, self.stage(totals), "clique", "rows")
        return matches.unionByName(
            members.select(
                "id", (F.col("total") - F.col("weight")).alias("links"), "parent"
            )
        )
