"""Two-level vector index: coarse regions around shared centres, each clustered into small leaves."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.hashing import bucket
from lakewright.models.arrays import to_lists, to_matrix
from lakewright.models.centres import batch_points
from lakewright.session import get_parallelism

# Approximate limit on the vectors a task clusters at once. Larger regions are randomly split first.
_VECTORS_PER_PART = 65_536
_LEAF_BITS, _PART_BITS = 18, 20


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = (centres**2).sum(axis=1) / 2
    return np.concatenate(
        [
            (batch @ centres.T - half_sq_norms).argmax(axis=1)
            for batch in batch_points(points, centres)
        ]
    )


def home_region(vector_col: str, centres: Broadcast) -> Column:
    """Return the region whose centre is nearest to the vector."""

    @F.arrow_udf("int")
    def find_nearest_region(vectors: pa.Array) -> pa.Array:
        return pa.array(_nearest_centre(to_matrix(vectors), centres.value), pa.int32())

    return find_nearest_region(vector_col)


def top_regions(vector_col: str, centres: Broadcast, count: int) -> Column:
    """Return the ``count`` regions whose centres have the largest inner product with the query vector."""

    @F.arrow_udf("array<int>")
    def find_top_regions(vectors: pa.Array) -> pa.Array:
        batches = batch_points(to_matrix(vectors), centres.value)
        top_indices = [
            np.argpartition(-batch @ centres.value.T, count - 1, axis=1)[:, :count]
            for batch in batches
        ]
        return to_lists(np.concatenate(top_indices).astype(np.int32))

    return find_top_regions(vector_col) if count else F.array().cast("array<int>")


def leaf_region(leaf_id: Column) -> Column:
    """Extract the region ID from the high bits of a leaf ID."""
    return F.shiftright(leaf_id, _LEAF_BITS + _PART_BITS).cast("int")


def with_leaves(
    vectors: DataFrame, leaf_size: int, seed: int, iterations: int = 8
) -> DataFrame:
    """Cluster each ``region`` of distinct vectors into leaves of about ``leaf_size`` using k-means.

    Replaces ``region`` with ``leaf`` and adds the leaf's ``centre``, which is set on only one row per leaf.
    """
    base_schema = vectors.drop("region").schema

    def cluster_part(part: pa.Table) -> pa.Table:
        part = part.take(np.lexsort(to_matrix(part["vector"]).T))
        points = to_matrix(part["vector"])
        centres = np.random.default_rng(seed).choice(
            points, math.ceil(len(points) / leaf_size), replace=False
        )
        for _ in range(iterations):
            _, first_indices, labels, sizes = np.unique_all(
                _nearest_centre(points, centres)
            )
            centres = np.transpose(
                [np.bincount(labels, coords) / sizes for coords in points.T]
            )
        prefix = (
            part["region"][0].as_py() << _PART_BITS | part["part"][0].as_py()
        ) << _LEAF_BITS
        centre = to_lists(centres).take(
            pa.array(labels, mask=first_indices[labels] != np.arange(len(labels)))
        )
        return pa.table(
            {name: part[name] for name in base_schema.names}
            | {"leaf": prefix + labels, "centre": centre}
        )

    # Safe to broadcast: one row per region, so the size is bounded by the number of shared centres.
    part_counts = F.broadcast(
        vectors.groupBy("region").agg(
            F.ceil(F.count("*") / _VECTORS_PER_PART).alias("parts")
        )
    )
    bucketed = vectors.join(part_counts, "region").withColumn(
        "part", bucket(F.col("parts"), seed, "vector")
    )
    schema = f"{base_schema.toNullable().toDDL()}, leaf long, centre array<double>"
    repartitioned = bucketed.repartition(
        get_parallelism(vectors.sparkSession), "region", "part"
    )
    return repartitioned.groupBy("region", "part").applyInArrow(cluster_part, schema)


def rank_among_centres(
    centres: DataFrame, queries: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """For each query, count the centres whose ``vector`` has an inner product of at least the given score."""

    def count_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(len(queries), np.int64)
        for batch in batches:
            for chunk in batch_points(to_matrix(batch["vector"]), queries):
                partial_counts += (
                    chunk @ queries.T >= scores - 1e-9 * np.abs(scores)
                ).sum(axis=0)
        yield pa.record_batch(
            {"query": np.arange(len(queries)), "reached": partial_counts}
        )

    counts = (
        centres.select("vector")
        .mapInArrow(count_centres, "query long, reached long")
        .groupBy("query")
        .sum("reached")
    )
    return counts.toArrow().sort_by("query")[1].to_numpy()
