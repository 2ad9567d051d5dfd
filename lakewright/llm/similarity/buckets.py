"""Compare each pair of items that share a bucket once, without materializing a row per pair.

Buckets of any size are split into blocks bounded by row count and bytes. Each pair of blocks forms
a *tile*, which is processed in a single task. An item pair is counted only in the first bucket the
two items share. For each item, a tile returns its link count and one edge of a spanning forest.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.llm.ragged import lengths_to_bounds, list_view, portions
from lakewright.llm.similarity.batches import group_bounds, rebatch_by_group
from lakewright.llm.similarity.components import min_reachable_nodes
from lakewright.llm.similarity.joins import salted_join
from lakewright.llm.similarity.sets import RaggedSets
from lakewright.session import get_parallelism
from lakewright.storage.scratch import Stager

# Takes a payload column and returns a function that computes the boolean similarity matrix of two row ranges.
Comparer = Callable[[pa.Array], Callable[[slice, slice], np.ndarray]]

_TILE_KEYS = ["bucket", "low_block", "high_block"]
_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class Tiling:
    """Target row count and payload bytes per block. These bound task memory without dropping pairs.

    Buckets with more than ``hot_blocks`` blocks are searched for cliques first, which costs about as
    much as replicating their items to that many tiles.
    """

    rows: int = 1024
    size: int = 2 << 20
    hot_blocks: int = 4

    def is_hot(self) -> Column:
        return F.col("blocks") > self.hot_blocks

    def blocks(self, rows: Column, size: Column) -> Column:
        """Return the number of blocks for a bucket with the given row count and size in bytes."""
        return F.least(
            rows, F.ceil(F.greatest(rows / self.rows, size / self.size))
        ).cast("int")


def filter_shared_buckets(
    memberships: DataFrame, tiling: Tiling, stage: Stager
) -> DataFrame:
    """Keep the ``(id, bucket, size)`` rows of buckets with multiple members, and add the ``blocks`` count."""
    bucket_totals = memberships.groupBy("bucket").agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    num_blocks = tiling.blocks(F.col("rows"), F.col("size")).alias("blocks")
    shared_buckets = stage(
        bucket_totals.filter(F.col("rows") > 1).select("bucket", "rows", num_blocks)
    )
    return salted_join(memberships, shared_buckets, "bucket", "rows")


def _drop_redundant_tiles(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Drop tiles whose items all have the same first earlier bucket, which already covers their pairs."""
    tile_bounds = group_bounds(rows, _TILE_KEYS)
    earlier_buckets, offsets = list_view(rows["earlier"])
    first_bucket = rows["bucket"].to_numpy().copy()
    first_bucket[np.diff(offsets) > 0] = earlier_buckets[
        offsets[:-1][np.diff(offsets) > 0]
    ]
    mins = np.minimum.reduceat(first_bucket, tile_bounds[:-1])
    maxs = np.maximum.reduceat(first_bucket, tile_bounds[:-1])
    is_redundant = (mins == maxs) & (
        maxs != rows["bucket"].to_numpy()[tile_bounds[:-1]]
    )
    return rows.filter(np.repeat(~is_redundant, np.diff(tile_bounds)))


def _link_tiles(rows: pa.RecordBatch, comparer: Comparer) -> pa.RecordBatch:
    compare_ranges = comparer(rows["payload"])
    earlier_buckets = RaggedSets(*list_view(rows["earlier"]))
    ids, weights, block, low_block, high_block = (
        rows[name].to_numpy()
        for name in ("id", "weight", "block", "low_block", "high_block")
    )
    links = np.zeros(len(rows), np.int64)
    parents = ids.copy()
    tile_bounds = group_bounds(rows, _TILE_KEYS).tolist()
    for start, stop in zip(tile_bounds, tile_bounds[1:]):
        is_diagonal = low_block[start] == high_block[start]
        split = start + int(np.count_nonzero(block[start:stop] == low_block[start]))
        left = slice(start, split)
        right = left if is_diagonal else slice(split, stop)
        if not is_diagonal and split in (start, stop):
            continue
        adjacency = compare_ranges(left, right)
        adjacency = np.triu(adjacency, 1) if is_diagonal else adjacency
        if not adjacency.any():
            continue
        adjacency &= earlier_buckets.overlaps(left, right) == 0
        links[left] += adjacency @ weights[right]
        links[right] += weights[left] @ adjacency
        src, dst = np.nonzero(adjacency)
        parents[start:stop] = ids[
            start + min_reachable_nodes(src, dst + right.start - start, stop - start)
        ]
    return pa.record_batch(
        {"id": ids, "bucket": rows["bucket"], "links": links, "parent": parents}
    ).filter(links > 0)


def compare_in_buckets(
    assignments: DataFrame, items: DataFrame, comparer: Comparer
) -> DataFrame:
    """Find similar pairs among ``items`` that are assigned to the same bucket.

    Items are ``(id, weight, size, payload)``. Each ``(id, bucket, block, partners)`` row of
    ``assignments`` pairs an item with the first ``partners`` blocks of its bucket. A bucket with no
    partners holds pairs that have already been counted. Returns ``(id, bucket, links, parent)`` for
    each item and tile with a link, where ``links`` is the total weight of the item's neighbors in
    that tile and ``parent`` is an item in the same connected component.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(_drop_redundant_tiles, rebatch_by_group(batches, _TILE_KEYS)):
            tile_bounds = group_bounds(batch, _TILE_KEYS)
            for chunk in portions(
                lengths_to_bounds(batch["size"].to_numpy())[tile_bounds],
                _BYTES_PER_BATCH,
            ):
                yield _link_tiles(
                    batch[tile_bounds[chunk.start] : tile_bounds[chunk.stop]], comparer
                )

    assignment = F.struct(
        (F.col("partners") > 0).alias("compared"), "bucket", "block", "partners"
    )
    by_item = (
        assignments.repartition("id")
        .groupBy("id")
        .agg(F.sort_array(F.collect_set(assignment)).alias("buckets"))
    )
    members = by_item.join(items, "id").select(
        "*", F.posexplode("buckets").alias("place", "own")
    )
    members = members.filter("own.compared").select(
        "id",
        "weight",
        "size",
        "payload",
        "own.bucket",
        F.slice("buckets.bucket", 1, F.col("place")).alias("earlier"),
        "own.block",
        F.explode(F.sequence(F.lit(0), F.col("own.partners") - 1)).alias("partner"),
    )
    tile_cols = {
        "low_block": F.least("block", "partner"),
        "high_block": F.greatest("block", "partner"),
    }
    tiled = (
        members.withColumns(tile_cols)
        .drop("partner")
        .repartition(get_parallelism(items.sparkSession), *_TILE_KEYS)
    )
    return tiled.sortWithinPartitions(*_TILE_KEYS, "block", "id").mapInArrow(
        compare_partition, "id long, bucket long, links long, parent long"
    )
