import numpy as np
import pytest

from lakewright.models import search
from lakewright.models.vector_index import IndexSettings, VectorIndex
from lakewright.operators import salting
from lakewright.session import session_settings
from lakewright.storage.filesystem import count_files_and_bytes
from lakewright.storage.scratch import shared_folder
from tests.support import (
    measure_peak_disk_bytes,
    collect_sorted_rows,
    measure_shuffle_bytes,
)

SCHEMA = "id long, vector array<float>"


@pytest.fixture(scope="module")
def points():
    """Return unclustered random vectors with duplicates: one vector occurs 30 times and another twice."""
    vectors = np.random.default_rng(3).normal(size=(3_000, 32)).astype(np.float32)
    vectors[::100], vectors[2] = vectors[0], vectors[1]
    return vectors


def test_build_shuffles_unique_vectors_without_join_and_leaves_no_scratch_copy(
    spark, frame, points, monkeypatch, tmp_path
):
    monkeypatch.setattr(salting, "MAX_BROADCAST_ROWS", 100)
    vectors = frame(list(enumerate(points)), SCHEMA)
    settings = IndexSettings(trial_queries=20)
    _, scratch_bytes_before = count_files_and_bytes(spark, shared_folder(spark))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: VectorIndex.build(vectors, str(tmp_path), settings)
        )
    assert shuffle_bytes < 5 * points.nbytes
    assert (
        count_files_and_bytes(spark, shared_folder(spark))[1] - scratch_bytes_before
        < points.nbytes / 4
    )
    entries = VectorIndex.load(spark, str(tmp_path)).entries
    assert collect_sorted_rows(entries, "id", "vector") == list(
        enumerate(points.tolist())
    )


def test_exhaustive_search_limits_peak_disk_usage_and_matches_brute_force(
    spark, frame, points, monkeypatch, tmp_path
):
    vectors = frame(list(enumerate(points)), SCHEMA)
    actual = []
    peak_disk_bytes = []
    VectorIndex.build(vectors, str(tmp_path), IndexSettings(trial_queries=20))
    index = VectorIndex.load(spark, str(tmp_path))
    monkeypatch.setattr(search, "BLOCK_ROWS", 80)

    def search_all_cells() -> None:
        neighbours = index.search(
            vectors, 3, skip_self=True, probes=(len(index.centres), len(points))
        )
        actual.extend(collect_sorted_rows(neighbours.drop("score")))

    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: peak_disk_bytes.append(
            measure_peak_disk_bytes(spark, search_all_cells)
        ),
    )
    assert 0 < peak_disk_bytes[0] < 0.6 * shuffle_bytes

    scores = np.array([(points.astype(float) * point).sum(axis=1) for point in points])
    np.fill_diagonal(scores, -np.inf)
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :3]
    assert actual == [
        (query, rank, neighbour)
        for query, row in enumerate(top_k)
        for rank, neighbour in enumerate(row, 1)
    ]
