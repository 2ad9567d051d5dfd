"""Near-duplicate detection for embeddings using lattice-based locality-sensitive hashing (LSH).

Each hash table applies a random projection to the unit vectors and decodes blocks of eight
coordinates to E8 lattice points. A vector is assigned to its own cell and probes the neighbouring
cells across its nearest faces. Colliding vectors are verified by exact cosine similarity, against
each other or against their clique's pivot, so there are no false positives.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import as_column, is_finite
from lakewright.llm.ragged import list_view, mix64, parent_indices, concat_ranges
from lakewright.llm.similarity import e8
from lakewright.llm.similarity.buckets import (
    Comparer,
    Tiling,
    compare_in_buckets,
    filter_shared_buckets,
)
from lakewright.llm.similarity.classes import (
    Copies,
    deduplicate_by_class,
    with_payloads,
)
from lakewright.llm.similarity.cliques import ROUNDING_MARGIN, Cliques
from lakewright.models.arrays import to_lists
from lakewright.operators.partitioning import repartition_by_hash
from lakewright.storage.scratch import stage, workspace

# Lattice scale, as a multiple of the distance between two unit vectors at the similarity threshold.
_CELL_WIDTH = 6.0
# Cells are sized so that a vector is expected to collide with at most this many unrelated vectors per cell.
_RANDOM_COLLISIONS = 0.25
_TRIAL_PAIRS = 4000
_VECTORS_PER_BATCH = 256


def _simulate_pair_cells(
    cosine: float, width: float, num_blocks: int, probes: int, num_pairs: int
) -> list[np.ndarray]:
    """Return the cell hashes for both sides of synthetic pairs with the given cosine similarity.

    The distribution of the random projections does not depend on the embedding dimension.
    """
    rng = np.random.default_rng(0)
    shape = (num_pairs, num_blocks, e8.DIMENSION)
    left = rng.normal(size=shape)
    noise = rng.normal(size=shape)
    shift = rng.uniform(0, 2, shape)
    right = cosine * left + math.sqrt(1 - cosine**2) * noise
    multipliers = mix64(np.arange(num_blocks * e8.DIMENSION)).reshape(shape[1:])
    sides = (
        np.array_split(side / width + shift, num_pairs // _VECTORS_PER_BATCH)
        for side in (left, right)
    )
    return [
        np.vstack([e8.probe_cells(batch, probes, multipliers) for batch in batches])
        for batches in sides
    ]


def _unit_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalize finite, non-zero vectors in double precision and return their flat values and offsets."""
    values, bounds = list_view(vectors)
    vector_indices = parent_indices(bounds)
    values = (
        values
        / np.maximum.reduceat(np.abs(values), bounds[:-1]).astype(np.float64)[
            vector_indices
        ]
    )
    return (
        values / np.sqrt(np.add.reduceat(values**2, bounds[:-1]))[vector_indices],
        bounds,
    )


@dataclass(frozen=True)
class LatticeTables:
    """LSH tables where each cell is ``blocks`` E8 points, decoded from projections divided by ``width``."""

    tables: int
    blocks: int
    probes: int
    width: float
    seed: int

    @classmethod
    def sized_for(
        cls, num_rows: int, threshold: float, recall: float, probes: int, seed: int
    ) -> "LatticeTables":
        """Choose enough blocks to limit random collisions and enough tables to reach ``recall`` at ``threshold``."""
        width = _CELL_WIDTH * math.sqrt(2 - 2 * threshold)
        left, right = _simulate_pair_cells(0.0, width, 1, 0, 10 * _TRIAL_PAIRS)
        collision_rate = (np.count_nonzero(left == right) + 1) / (len(left) + 2)
        num_blocks = max(
            1,
            math.ceil(
                math.log(
                    _RANDOM_COLLISIONS / (max(num_rows, 1) * (probes + 1)),
                    collision_rate,
                )
            ),
        )

        left, right = _simulate_pair_cells(
            threshold, width, num_blocks, probes, _TRIAL_PAIRS
        )
        table_recall = (
            np.count_nonzero((left[:, None] == right[..., None]).any(axis=(1, 2))) + 1
        ) / (len(left) + 2)
        return cls(
            math.ceil(math.log(1 - recall, 1 - table_recall)),
            num_blocks,
            probes,
            width,
            seed,
        )

    def _cells_of(self, matrix: np.ndarray, table_index: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table_index, matrix.shape[1]])
        shape = (self.blocks, e8.DIMENSION)
        projection = rng.normal(0, 1 / self.width, (matrix.shape[1], math.prod(shape)))
        points = (matrix @ projection).reshape(-1, *shape) + rng.uniform(0, 2, shape)
        multipliers = rng.integers(2**64, size=shape, dtype=np.uint64)
        batches = np.array_split(points, math.ceil(len(points) / _VECTORS_PER_BATCH))
        cells = np.vstack(
            [e8.probe_cells(batch, self.probes, multipliers) for batch in batches]
        )
        return mix64(cells + rng.integers(2**64, dtype=np.uint64)).view(np.int64)

    def cells(self, vectors: pa.Array) -> pa.Array:
        """Return the hashes of each vector's own and probed cells across all tables.

        Vectors of different lengths use separate tables.
        """
        values, bounds = _unit_vectors(vectors)
        lengths = np.diff(bounds)
        cells = np.empty((len(vectors), self.tables * (self.probes + 1)), np.int64)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            matrix = values[concat_ranges(bounds[rows], lengths[rows])].reshape(
                -1, length
            )
            cells[rows] = np.hstack(
                [
                    self._cells_of(matrix, table_index)
                    for table_index in range(self.tables)
                ]
            )
        return to_lists(cells)


def _cosine_comparer(threshold: float) -> Comparer:
    def prepare(vectors: pa.Array) -> Callable[[slice, slice], np.ndarray]:
        values, bounds = _unit_vectors(vectors)
        lengths = np.diff(bounds)
        matrix = np.zeros((len(vectors), lengths.max()))
        matrix[np.arange(lengths.max()) < lengths[:, None]] = values

        def is_similar(left: slice, right: slice) -> np.ndarray:
            return (matrix[left] @ matrix[right].T >= threshold) & (
                lengths[left, None] == lengths[right]
            )

        return is_similar

    return prepare


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other input."""
    is_valid = F.forall(vector, is_finite) & F.exists(vector, lambda value: value != 0)
    return F.when(
        is_valid,
        F.concat_ws(
            ":",
            F.hex(F.xxhash64(F.lit(0), vector)),
            F.hex(F.xxhash64(F.lit(1), vector)),
        ),
    )


def cosine_classes(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.95,
    recall: float = 0.99,
    probes: int = 3,
    seed: int = 0,
    tiling: Tiling = Tiling(),
) -> DataFrame:
    """Cluster vectors by linking pairs with a cosine similarity of at least ``threshold``.

    Returns one row per id, with the id column, ``n_links`` (number of directly linked vectors),
    ``component_id`` (minimum id in the connected component) and ``kept`` (whether the id equals
    ``component_id``). A pair exactly at the threshold is found with probability ``recall``
    regardless of table size. More similar pairs have higher recall, and exact duplicates are
    always found.

    Vectors that are null, empty, zero or contain a null or non-finite value are never linked, nor
    are vectors of different lengths. Rows with the same id count as one, and rows with a null id
    are excluded. Other columns are ignored, and empty input produces an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie strictly between 0 and 1")
    vector = as_column(vector_column)
    records_df = vectors.select(
        as_column(id_column).cast("long"), _vector_digest(vector), vector
    ).toDF("id", "digest", "payload")
    records_df = records_df.filter(F.col("id").isNotNull())

    with workspace(vectors.sparkSession, "lattice") as stage_temp:
        duplicates = Copies.of(records_df, stage_temp)
        tables = LatticeTables.sized_for(
            duplicates.members.count(), threshold, recall, probes, seed
        )
        items_df = repartition_by_hash(
            with_payloads(duplicates.representatives(), records_df).drop("digest"),
            ["id"],
        )
        cells = F.arrow_udf(tables.cells, "array<long>")("payload")
        items_df = stage_temp(
            items_df.withColumns({"size": 8 * F.size("payload"), "cells": cells})
        )

        memberships_df = filter_shared_buckets(
            items_df.select("id", F.explode("cells").alias("bucket"), "size"),
            tiling,
            stage_temp,
        )
        memberships_df, items_df = stage_temp(memberships_df), items_df.drop("cells")
        half_angle_comparer = _cosine_comparer(
            math.cos(math.acos(threshold) / 2) + ROUNDING_MARGIN
        )
        cliques = Cliques.find(
            memberships_df,
            lambda ids_df: items_df.join(ids_df, "id", "semi"),
            half_angle_comparer,
            tiling,
            stage_temp,
        )
        links_df = compare_in_buckets(
            cliques.places(memberships_df), items_df, _cosine_comparer(threshold)
        )
        classes_df = duplicates.classes(
            stage_temp(cliques.add_links(links_df)), stage_temp
        )
        return stage(classes_df.withColumnRenamed("id", id_column), "cosine-classes")


def drop_near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    **options
) -> DataFrame:
    """Keep one row per :func:`cosine_classes` component, with all its columns. Rows with a null id are retained."""
    classes_df = cosine_classes(vectors, id_column, vector_column, **options)
    return deduplicate_by_class(
        vectors, classes_df, id_column, _vector_digest(as_column(vector_column))
    )
