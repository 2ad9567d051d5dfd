import numpy as np

from lakewright.models import search
from lakewright.models.vector_index import IndexSettings, VectorIndex
from tests.support import collect_sorted_rows


def test_top_leaves_are_probed_with_single_and_multiple_blocks(
    spark, frame, monkeypatch, tmp_path
):
    points = np.random.default_rng(9).normal(size=(400, 6))
    vectors_df = frame(
        list(enumerate(points.tolist())), "id long, vector array<double>"
    )
    VectorIndex.build(vectors_df, str(tmp_path), IndexSettings(leaf_size=8))
    index = VectorIndex.load(spark, str(tmp_path))
    queries_df = vectors_df.filter("id < 20")
    leaf_ids, region_ids, centroids = map(
        np.array, zip(*collect_sorted_rows(index.leaves, "id", "region", "vector"))
    )

    def get_top_leaves(query: np.ndarray) -> set[int]:
        region_mask = np.isin(
            region_ids, np.argsort(-index.centres @ query)[: index.probes[0]]
        )
        return set(
            leaf_ids[region_mask][
                np.argsort(-centroids[region_mask] @ query)[: index.probes[1]]
            ]
        )

    def collect_probed_leaves() -> list[set[int]]:
        return [
            set(leaves)
            for _, leaves in collect_sorted_rows(
                index.probed_leaves(queries_df), "id", "leaves"
            )
        ]

    top_leaves = list(map(get_top_leaves, points[:20]))
    assert collect_probed_leaves() == top_leaves
    monkeypatch.setattr(search, "BLOCK_ROWS", 1)
    assert all(
        expected <= actual
        for expected, actual in zip(top_leaves, collect_probed_leaves(), strict=True)
    )


def test_ties_across_scoring_batches_resolve_to_lowest_ids(monkeypatch):
    monkeypatch.setattr(search, "SCORES_PER_STEP", 10)
    queries = (np.arange(2), np.ones((2, 3)))
    candidates = (np.arange(60)[::-1], np.ones((60, 3)))
    parts = [(np.arange(2), slice(start, start + 20)) for start in (0, 20, 40)]
    query_ids, neighbour_ids, _ = search.match_parts(
        queries, candidates, parts, k=2, skip_self=True
    )
    assert list(zip(query_ids, neighbour_ids)) == [(0, 1), (0, 2), (1, 0), (1, 2)]
