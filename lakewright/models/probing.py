"""Route queries to the vector index partitions they probe.

Neighbouring regions are grouped into cells of bounded size, and each query is shuffled once per cell
it probes. Its leaf selection is encoded as a single threshold, ``floor``: the minimum score for a leaf's
centre. This avoids materializing a row per query-region or query-leaf pair.

Queries probe more cells as the index grows. Large query sets are therefore processed in sequential
batches, which keeps peak shuffle storage proportional to the input size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lakewright.functions.hashing import bucket
from lakewright.models import search
from lakewright.models.arrays import to_lists, to_matrix
from lakewright.sources.scans import create_local_dataframe

# A cell's capacity is the element count of one block of vectors of this dimension, and at least one block of rows.
_CELL_WIDTH = 512
_QUERIES_PER_BATCH = 16_384
# Number of scores each tile emits per query, taken at evenly spaced ranks among the query's top leaves.
_MARKS = 8
# Each query batch is budgeted one cell probe per this many input rows.
_ROWS_PER_VISIT = 4


def _cells(
    centres: np.ndarray, sizes: np.ndarray, regions: np.ndarray, max_rows: int
) -> Iterator[np.ndarray]:
    """Split regions along their principal axis until each cell has a single region or at most ``max_rows`` rows."""
    stack = [regions]
    while stack:
        cell = stack.pop()
        if len(cell) < 2 or sizes[cell].sum() <= max_rows:
            yield cell
            continue
        offsets = centres[cell] - centres[cell].mean(axis=0)
        projections = offsets @ np.linalg.svd(offsets, full_matrices=False).Vh[0]
        left_counts = np.arange(1, len(cell))
        separation = np.cumsum(np.sort(projections))[:-1] ** 2 / (
            left_counts * left_counts[::-1]
        )
        stack += np.split(cell[np.argsort(projections)], [separation.argmax() + 1])


@dataclass(frozen=True)
class IndexLevel:
    """Index ``rows`` for the probed ``regions``, plus the centre and row count of every region."""

    rows: DataFrame
    regions: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    @property
    def _cell_rows(self) -> int:
        return search.BLOCK_ROWS * max(_CELL_WIDTH // max(self.centres.shape[1], 32), 1)

    def _layout(self) -> tuple[list[np.ndarray], Callable[[Column], Column]]:
        """Return the regions in each cell and a function that maps a region to its cell ID."""
        cells = list(_cells(self.centres, self.sizes, self.regions, self._cell_rows))
        cell_ids = np.zeros(len(self.centres), np.int32)
        for cell_id, regions in enumerate(cells):
            cell_ids[regions] = cell_id
        cell_by_region = F.lit(cell_ids)
        return cells, lambda region: F.get(cell_by_region, region)

    def portions(self, queries: DataFrame) -> list[DataFrame]:
        """Split queries into batches by ``id``. More cell probes produce more batches rather than larger ones."""
        _, get_cell = self._layout()
        cells_per_query = F.size(F.array_distinct(F.transform("regions", get_cell)))
        num_queries, num_probes = queries.agg(
            F.count("*"), F.sum(cells_per_query)
        ).first()
        max_probes = max(
            (num_queries + self.sizes[self.regions].sum()) / _ROWS_PER_VISIT,
            2 * self._cell_rows,
        )
        num_batches = math.ceil((num_probes or 1) / max_probes)
        return [
            queries.filter(bucket(num_batches, "portion", "id") == batch_id)
            for batch_id in range(num_batches)
        ]

    def meet(
        self,
        queries: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup queries and index rows by tile, and apply ``func`` to each tile.

        A tile pairs one block of a cell's queries with one block of its leaves' rows, and runs as one task.
        Skewed cells produce more tiles rather than larger ones.
        """
        spark = queries.sparkSession
        max_rows = self._cell_rows
        cells, get_cell = self._layout()
        probes = queries.withColumn(
            "cell", F.explode(F.array_distinct(F.transform("regions", get_cell)))
        )
        probes = probes.withColumn(
            "regions",
            F.filter("regions", lambda region: get_cell(region) == F.col("cell")),
        )
        probe_counts = dict(probes.groupBy("cell").count().collect())
        probes_per_core = (
            sum(probe_counts.values()) / spark.sparkContext.defaultParallelism
        )
        queries_per_block, grid, num_tiles = (
            min(max(probes_per_core, search.BLOCK_ROWS / 4), max_rows),
            [],
            0,
        )
        for cell, count in sorted(probe_counts.items(), key=lambda item: -item[1]):
            shape = math.ceil(count / queries_per_block), math.ceil(
                max(self.sizes[cells[cell]].sum(), 1) / max_rows
            )
            grid.append((cell, num_tiles, *shape))
            num_tiles += math.prod(shape)
        blocks = F.broadcast(
            create_local_dataframe(
                spark,
                grid,
                "cell int, first_tile int, query_blocks int, leaf_blocks int",
            )
        )

        def group_by_tile(
            df: DataFrame, key: str, bucket_col: str, replica_col: str
        ) -> GroupedData:
            bucketed = df.join(blocks, "cell").withColumn(
                bucket_col, bucket(F.col(f"{bucket_col}s"), bucket_col, key)
            )
            bucketed = bucketed.withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
            tile = (
                F.col("first_tile")
                + F.col("query_block") * F.col("leaf_blocks")
                + F.col("leaf_block")
            )
            tiled = bucketed.select(
                *df.drop("cell").columns, tile.cast("int").alias("tile")
            )
            return tiled.repartitionById(max(num_tiles, 1), "tile").groupBy("tile")

        index_tiles = group_by_tile(
            self.rows.withColumn("cell", get_cell(F.col("region"))),
            "leaf",
            "leaf_block",
            "query_block",
        )
        return (
            group_by_tile(probes, "id", "query_block", "leaf_block")
            .cogroup(index_tiles)
            .applyInArrow(func, schema)
        )


def _equal_ranges(sorted_keys: np.ndarray, values: np.ndarray) -> list[slice]:
    return list(
        map(
            slice,
            np.searchsorted(sorted_keys, values),
            np.searchsorted(sorted_keys, values, "right"),
        )
    )


def _batch_queries(queries: pa.Table, batch_size: int) -> list[pa.Table]:
    return [
        queries.slice(start, batch_size)
        for start in range(0, queries.num_rows, batch_size)
    ]


def _explode_query_regions(queries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ``regions`` into parallel arrays of region IDs and query row indices."""
    lengths = pc.list_value_length(queries["regions"]).to_numpy()
    return pc.list_flatten(queries["regions"]).to_numpy(), np.repeat(
        np.arange(len(lengths)), lengths
    )


class _Leaves(NamedTuple):
    """A tile's leaves sorted by leaf ID, which also sorts them by region."""

    numbers: np.ndarray
    regions: np.ndarray
    centres: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Leaves":
        leaves = rows.select(["leaf", "region", "centre"]).drop_null().sort_by("leaf")
        return cls(
            leaves["leaf"].to_numpy(),
            leaves["region"].to_numpy(),
            to_matrix(leaves["centre"]),
        )

    def scores(self, queries: pa.Table) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """For each probed region, yield its query row indices, first leaf index and query-leaf score matrix."""
        query_vectors, (region_ids, query_rows) = to_matrix(
            queries["vector"]
        ), _explode_query_regions(queries)
        order = np.argsort(region_ids, kind="stable")
        regions = np.unique(region_ids)
        for query_slice, leaf_slice in zip(
            _equal_ranges(region_ids[order], regions),
            _equal_ranges(self.regions, regions),
        ):
            if leaf_slice.start < leaf_slice.stop:
                rows = query_rows[order[query_slice]]
                yield rows, leaf_slice.start, query_vectors[rows] @ self.centres[
                    leaf_slice
                ].T

    def probed(self, queries: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probed leaf's index and the row indices of the queries whose ``floor`` threshold it meets."""
        thresholds = queries["floor"].to_numpy()
        for rows, leaf_offset, scores in self.scores(queries):
            is_probed = np.ascontiguousarray((scores >= thresholds[rows, None]).T)
            for leaf in np.flatnonzero(is_probed.any(axis=1)):
                yield leaf_offset + leaf, rows.compress(is_probed[leaf])


def with_score_thresholds(
    queries: DataFrame, level: IndexLevel, num_leaves: int
) -> DataFrame:
    """Add ``floor``, the score threshold that selects the top ``num_leaves`` leaves in each query's ``regions``.

    If the regions span several tiles, the threshold may be slightly low. This can select extra leaves but never fewer.
    """
    ranks = -(-num_leaves * np.arange(1, _MARKS + 1) // _MARKS)

    def sample_top_scores(tile_queries: pa.Table, index_rows: pa.Table) -> pa.Table:
        leaves, (region_ids, query_rows) = _Leaves.of(
            index_rows
        ), _explode_query_regions(tile_queries)
        leaf_counts = np.bincount(
            leaves.regions, minlength=region_ids.max(initial=0) + 1
        )
        width = int(np.bincount(query_rows, leaf_counts[region_ids]).max(initial=0)) + 1
        top_n = min(num_leaves, width)
        max_norm = np.linalg.norm(leaves.centres, axis=1).max(initial=0)
        samples = [np.empty((0, _MARKS))]
        for batch in _batch_queries(tile_queries, search.SCORES_PER_STEP // width + 1):
            score_buffer = np.full(batch.num_rows * width, -np.inf)
            write_offsets = np.arange(batch.num_rows) * width
            for rows, _, scores in leaves.scores(batch):
                sliding_window_view(score_buffer, scores.shape[1], writeable=True)[
                    write_offsets[rows]
                ] = scores
                write_offsets[rows] += scores.shape[1]
            top_scores = np.sort(
                np.partition(score_buffer.reshape(-1, width), -top_n)[:, -top_n:]
            )
            # Allow for rounding differences when the leaves are rescored in the tiles that hold their entries.
            tolerance = (
                1e-12
                * max_norm
                * np.linalg.norm(to_matrix(batch["vector"]), axis=1, keepdims=True)
            )
            samples.append(top_scores[:, -np.minimum(ranks, top_n)] - tolerance)
        return pa.table(
            {"id": tile_queries["id"], "marks": to_lists(np.concatenate(samples))}
        )

    score_samples = level.meet(
        queries, sample_top_scores, "id long, marks array<double>"
    )
    threshold = F.sort_array(F.flatten(F.collect_list("marks")), asc=False)[_MARKS - 1]
    return queries.join(score_samples.groupBy("id").agg(threshold.alias("floor")), "id")


def with_probed_leaves(queries: DataFrame, level: IndexLevel) -> DataFrame:
    """Replace each query's ``regions`` and ``floor`` with the list of ``leaves`` they select."""

    def find_pairs(tile_queries: pa.Table, index_rows: pa.Table) -> pa.Table:
        leaves = _Leaves.of(index_rows)
        ids = tile_queries["id"].to_numpy()
        pairs = [
            np.broadcast_arrays(ids[rows], leaves.numbers[leaf])
            for leaf, rows in leaves.probed(tile_queries)
        ]
        return pa.table(
            list(np.hstack([np.empty((2, 0), np.int64), *pairs])), names=["id", "leaf"]
        )

    probed = (
        level.meet(queries, find_pairs, "id long, leaf long")
        .groupBy("id")
        .agg(F.collect_list("leaf").alias("leaves"))
    )
    return queries.drop("regions", "floor").join(probed, "id")


def search_leaves(
    queries: DataFrame,
    level: IndexLevel,
    get_vectors: Callable[[pa.Table], np.ndarray],
    k: int,
    skip_self: bool,
) -> DataFrame:
    """Return each query's top ``k`` entries from the leaves that meet its ``floor`` threshold.

    ``level`` must have one row per leaf with ``centre`` set, and one row per entry with a null ``centre``.
    """

    def search_tile(tile_queries: pa.Table, index_rows: pa.Table) -> pa.Table:
        leaves = _Leaves.of(index_rows)
        entries = index_rows.filter(pc.is_null(index_rows["centre"])).sort_by("leaf")
        candidates = entries["id"].to_numpy(), get_vectors(entries)
        entry_slices = _equal_ranges(entries["leaf"].to_numpy(), leaves.numbers)
        matches = []
        for batch in _batch_queries(tile_queries, _QUERIES_PER_BATCH):
            parts = ((rows, entry_slices[leaf]) for leaf, rows in leaves.probed(batch))
            matches.append(
                search.match_parts(
                    search.as_arrays(batch), candidates, parts, k, skip_self
                )
            )
        return search.matches_to_table(*matches)

    return search.rank_matches(level.meet(queries, search_tile, search.MATCH_SCHEMA), k)
