import re

import numpy as np
import pytest

from lakewright.models import search
from lakewright.models.clustering import Clusters
from lakewright.models.vector_index import IndexSettings, VectorIndex
from tests.support import get_query_plan, collect_sorted_rows, measure_shuffle_bytes

SCHEMA = "id long, vector array<float>"


@pytest.fixture(scope="module")
def points():
    """Return unclustered vectors with widely varying norms, a third of which are identical."""
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(450, 12)) * rng.lognormal(size=(450, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    return vectors


def brute_force_neighbours(queries, candidates, k, skip_self=False):
    scores = (queries[:, None].astype(float) * candidates).sum(axis=2)
    if skip_self:
        np.fill_diagonal(scores, -np.inf)
    top_k_ids = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return [
        (query_id, rank, int(neighbour_id))
        for query_id, row in enumerate(top_k_ids)
        for rank, neighbour_id in enumerate(row, 1)
    ]


@pytest.mark.parametrize("broadcast_limit", [search.MAX_BROADCAST_NUMBERS, 0])
def test_broadcast_and_blockwise_exact_search_match_brute_force(
    frame, points, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(search, "MAX_BROADCAST_NUMBERS", broadcast_limit)
    monkeypatch.setattr(search, "BLOCK_ROWS", 100)
    vectors_df = frame(list(enumerate(points)), SCHEMA)
    neighbours_df = search.topk_exact(
        vectors_df, vectors_df, 4, "inner_product", skip_self=True
    )
    assert collect_sorted_rows(neighbours_df.drop("score")) == brute_force_neighbours(
        points, points, 4, skip_self=True
    )


def test_index_recall_on_unseen_queries(spark, frame, points, monkeypatch, tmp_path):
    monkeypatch.setattr(search, "BLOCK_ROWS", 20)
    VectorIndex.build(
        frame(list(enumerate(points)), SCHEMA),
        str(tmp_path),
        IndexSettings(k=5, leaf_size=8),
    )
    index = VectorIndex.load(spark, str(tmp_path))
    queries = np.random.default_rng(5).normal(size=(80, 12)).astype(np.float32)
    queries_df = frame(list(enumerate(queries)), SCHEMA)
    expected = brute_force_neighbours(queries, points, 5)
    retrieved_pairs = set(
        collect_sorted_rows(index.search(queries_df, 5), "id", "neighbour_id")
    )
    assert (
        np.mean(
            [
                (query_id, neighbour_id) in retrieved_pairs
                for query_id, _, neighbour_id in expected
            ]
        )
        >= 0.9
    )
    assert (
        collect_sorted_rows(
            index.search(
                queries_df, 5, probes=(len(index.centres), index.leaves.count())
            ).drop("score")
        )
        == expected
    )


@pytest.mark.parametrize("code_bytes", [None, 2])
def test_shuffle_size_stays_bounded_when_probing_more_leaves(
    spark, frame, tmp_path, code_bytes
):
    vectors_df = frame(
        list(enumerate(np.random.default_rng(8).normal(size=(1_500, 12)).tolist())),
        SCHEMA,
    )
    VectorIndex.build(
        vectors_df, str(tmp_path), IndexSettings(leaf_size=4, code_bytes=code_bytes)
    )
    index = VectorIndex.load(spark, str(tmp_path))
    low_probe_bytes = measure_shuffle_bytes(
        spark, lambda: index.search(vectors_df, probes=(2, 8)).toArrow()
    )
    high_probe_bytes = measure_shuffle_bytes(
        spark, lambda: index.search(vectors_df, probes=(20, 300)).toArrow()
    )
    assert 0 < high_probe_bytes < 1.5 * low_probe_bytes


def test_single_query_prunes_unprobed_region_partitions(spark, frame, tmp_path):
    vectors = np.repeat(np.eye(12), 40, axis=0) + np.random.default_rng(7).normal(
        0, 0.01, (480, 12)
    )
    VectorIndex.build(
        frame(list(enumerate(vectors.tolist())), SCHEMA),
        str(tmp_path),
        IndexSettings(leaf_size=16),
    )
    neighbours_df = VectorIndex.load(spark, str(tmp_path)).search(
        frame([(0, vectors[0].tolist())], SCHEMA), probes=(1, 3)
    )
    assert re.search(
        r"PartitionFilters: \[.*\(region#\d+ = \d+\)", get_query_plan(neighbours_df)
    )
    assert (
        neighbours_df.count() == neighbours_df.filter("neighbour_id < 40").count() == 10
    )


@pytest.mark.parametrize(
    "size, code_bytes", [(0, None), (1, None), (3, None), (0, 4), (3, 4)]
)
def test_tiny_index_returns_all_other_vectors(
    spark, frame, points, tmp_path, size, code_bytes
):
    vectors_df = frame(list(enumerate(points[:size])), SCHEMA)
    VectorIndex.build(vectors_df, str(tmp_path), IndexSettings(code_bytes=code_bytes))
    assert VectorIndex.load(spark, str(tmp_path)).search(
        vectors_df, skip_self=True
    ).count() == size * max(size - 1, 0)


def test_clusters_label_unseen_vectors_and_noise(frame):
    vectors = np.repeat(np.eye(3), 20, axis=0) + np.random.default_rng(6).normal(
        0, 0.03, (60, 3)
    )
    clusters = Clusters.fit(
        frame(list(enumerate(vectors.tolist())), SCHEMA), "vector", counts=[2, 3, 8]
    )
    unseen_df = frame(
        list(enumerate([[5, 0, 0], [0, 1, 0], [0, 0, 1], [1, 1, 1], [0, 0, 0], None])),
        SCHEMA,
    )
    labels = [
        label
        for _, label in collect_sorted_rows(
            clusters.assign(unseen_df, "vector"), "id", "cluster_label"
        )
    ]
    assert sorted(labels[:3]) == [0, 1, 2] and labels[3:] == [3, 3, 3]


def test_all_vectors_are_noise_when_too_few_to_cluster(frame):
    vectors_df = frame([(0, [1, 0]), (1, [1, 0])], SCHEMA)
    actual = collect_sorted_rows(
        Clusters.fit(vectors_df, "vector").assign(vectors_df, "vector"),
        "cluster_label",
        "is_noise",
    )
    assert actual == [(0, True)] * 2
