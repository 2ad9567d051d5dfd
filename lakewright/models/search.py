"""Exact top-k search by inner product or cosine similarity.

Input DataFrames have ``id`` and ``vector`` columns. Each task scores a block of queries against a
block of candidates with a matrix multiplication and emits only the top k matches per query.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.hashing import bucket
from lakewright.functions.vectors import l2_normalise
from lakewright.models.arrays import to_matrix
from lakewright.operators.aggregates import top_n_per_key
from lakewright.session import get_parallelism
from lakewright.storage.scratch import materialize

# Query sets of up to this many vector elements (32 MB) are broadcast; larger ones are shuffled in blocks.
MAX_BROADCAST_NUMBERS = 4_000_000
BLOCK_ROWS = 8_192

SCORES_PER_STEP = 2_000_000
MATCH_SCHEMA = "id long, neighbour_id long, score double"

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]
# An array of IDs and a matrix with the corresponding vector in each row.
Vectors = tuple[np.ndarray, np.ndarray]
# Pairs of query row indices and the slice of candidates to score them against.
Parts = Iterable[tuple[np.ndarray, slice]]
_NO_MATCHES: Matches = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def _topk_per_query(matches: list[Matches], k: int) -> Matches:
    query_ids, neighbour_ids, scores = map(np.concatenate, zip(_NO_MATCHES, *matches))
    order = np.lexsort((neighbour_ids, -scores, query_ids))
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return query_ids[top_indices], neighbour_ids[top_indices], scores[top_indices]


def as_arrays(rows: pa.Table | pa.RecordBatch) -> Vectors:
    return rows["id"].to_numpy(), to_matrix(rows["vector"])


def _batch_parts(parts: Parts) -> Parts:
    for rows, candidate_slice in parts:
        if candidate_slice.start < candidate_slice.stop:
            step = SCORES_PER_STEP // (candidate_slice.stop - candidate_slice.start) + 1
            yield from (
                (rows[start : start + step], candidate_slice)
                for start in range(0, len(rows), step)
            )


def match_parts(
    queries: Vectors, candidates: Vectors, parts: Parts, k: int, skip_self: bool
) -> Matches:
    """Return each query's top ``k`` candidates across ``parts``. Memory stays bounded even if all scores tie."""
    (query_ids, query_vecs), (candidate_ids, candidate_vecs), top_n = (
        queries,
        candidates,
        k + skip_self,
    )
    # Blocked matrix multiplication can round identical pairs differently, so it is only used to build a
    # shortlist, which is then rescored in a deterministic order. Ties resolve to the lower ID.
    tolerance = (
        1e-12
        * np.linalg.norm(candidate_vecs, axis=1).max(initial=0)
        * np.linalg.norm(query_vecs, axis=1)
    )
    top_scores = np.full((len(query_vecs), top_n), -np.inf)
    thresholds = np.full(len(query_vecs), -np.inf)

    def rescore(shortlist: list[Matches]) -> Matches:
        row, column, approx_scores = map(np.concatenate, zip(_NO_MATCHES, *shortlist))
        selected = np.flatnonzero(approx_scores >= thresholds[row])
        selected = selected[
            (query_ids[row[selected]] != candidate_ids[column[selected]])
            | (not skip_self)
        ]
        if not selected.size:
            return _NO_MATCHES
        batches = np.array_split(
            selected, selected.size * query_vecs.shape[1] // SCORES_PER_STEP + 1
        )
        exact = np.concatenate(
            [
                (query_vecs[row[idx]] * candidate_vecs[column[idx]]).sum(axis=1)
                for idx in batches
            ]
        )
        return query_ids[row[selected]], candidate_ids[column[selected]], exact

    matches, shortlist, shortlist_size = _NO_MATCHES, [], 0
    for rows, candidate_slice in _batch_parts(parts):
        scores = candidate_vecs[candidate_slice] @ query_vecs.take(rows, axis=0).T
        improved = np.flatnonzero(scores.max(axis=0) >= thresholds[rows])
        if not improved.size:
            continue
        rows, scores = rows[improved], scores.T[improved]
        top_scores[rows] = np.partition(
            np.hstack([top_scores[rows], scores]), -top_n, axis=1
        )[:, -top_n:]
        thresholds[rows] = top_scores[rows, 0] - tolerance[rows]
        row, column = np.nonzero(scores >= thresholds[rows, None])
        shortlist.append(
            (rows[row], candidate_slice.start + column, scores[row, column])
        )
        shortlist_size += len(row)
        if shortlist_size > SCORES_PER_STEP:
            matches, shortlist, shortlist_size = (
                _topk_per_query([matches, rescore(shortlist)], k),
                [],
                0,
            )
    return _topk_per_query([matches, rescore(shortlist)], k)


def _match_block(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, k: int, skip_self: bool
) -> Matches:
    """Score every query against every candidate and return the top ``k`` per query."""
    all_pairs = (np.arange(queries.num_rows), slice(0, candidates.num_rows))
    return match_parts(
        as_arrays(queries), as_arrays(candidates), [all_pairs], k, skip_self
    )


def matches_to_table(*matches: Matches) -> pa.Table:
    return pa.table(
        list(map(np.concatenate, zip(_NO_MATCHES, *matches))),
        names=["id", "neighbour_id", "score"],
    )


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per ``id``, with their ``neighbour_rank``."""
    top_matches = top_n_per_key(
        matches, ["id"], [F.desc("score"), "neighbour_id"], k, "neighbour_rank"
    )
    return top_matches.select("id", "neighbour_rank", "neighbour_id", "score")


def search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, skip_self: bool
) -> DataFrame:
    """Return each query's top ``k`` candidates from the cells it probes.

    Both inputs need a ``cell`` column and that cell's block counts, ``query_blocks`` and ``candidate_blocks``.
    Each cogroup pairs one block from each side, so skewed cells produce more groups rather than larger ones.
    """

    def group_by_block(df: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        df = df.withColumn(
            bucket_col, bucket(F.col(f"{bucket_col}s"), bucket_col, "id").cast("int")
        )
        df = df.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s").cast("int") - 1)),
        )
        keys = ["cell", "query_block", "candidate_block"]
        return (
            df.drop(f"{bucket_col}s", f"{replica_col}s")
            .repartition(get_parallelism(df.sparkSession), *keys)
            .groupBy(*keys)
        )

    def search_block(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return matches_to_table(
            _match_block(query_block, candidate_block, k, skip_self)
        )

    groups = group_by_block(queries, "query_block", "candidate_block").cogroup(
        group_by_block(candidates, "candidate_block", "query_block")
    )
    return rank_matches(groups.applyInArrow(search_block, MATCH_SCHEMA), k)


def topk_exact(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "cosine",
    skip_self: bool = False,
) -> DataFrame:
    """Return ``neighbour_rank``, ``neighbour_id`` and ``score`` for the top ``k`` candidates per query ``id``.

    ``metric`` is ``cosine`` or ``inner_product``. If the query set is small enough to broadcast,
    the candidates are scanned once without a shuffle.
    """
    if metric not in ("cosine", "inner_product"):
        raise ValueError(f"unknown metric {metric!r}; use cosine or inner_product")
    columns = [
        F.col("id").cast("long"),
        (l2_normalise("vector") if metric == "cosine" else F.col("vector")).alias(
            "vector"
        ),
    ]
    queries = materialize(queries.select(*columns))
    candidates = candidates.select(*columns)
    num_queries, num_elements = queries.agg(
        F.count("*"), F.sum(F.size("vector"))
    ).first()
    if (num_elements or 0) > MAX_BROADCAST_NUMBERS:
        counts = {
            "query_blocks": num_queries,
            "candidate_blocks": max(candidates.count(), 1),
        }
        cell_cols = {"cell": F.lit(0)} | {
            name: F.lit(math.ceil(count / BLOCK_ROWS)) for name, count in counts.items()
        }
        return search_cells(
            queries.withColumns(cell_cols),
            candidates.withColumns(cell_cols),
            k,
            skip_self,
        )

    queries_bc = queries.sparkSession.sparkContext.broadcast(queries.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_matches = _NO_MATCHES
        for batch in batches:
            top_matches = _topk_per_query(
                [top_matches, _match_block(queries_bc.value, batch, k, skip_self)], k
            )
        yield from matches_to_table(top_matches).to_batches()

    return rank_matches(candidates.mapInArrow(search_partition, MATCH_SCHEMA), k)
