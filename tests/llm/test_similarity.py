import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakewright.llm import jobs
from lakewright.llm.ragged import lengths_to_bounds
from lakewright.llm.similarity import e8, sets
from lakewright.llm.similarity.buckets import Tiling, filter_shared_buckets
from lakewright.llm.similarity.chosen_path import (
    ChosenPaths,
    drop_near_duplicates,
    jaccard_classes,
)
from lakewright.llm.similarity.cliques import Cliques
from lakewright.llm.similarity.components import connected_components
from lakewright.llm.similarity.joins import salted_join
from lakewright.llm.similarity.lattice import (
    LatticeTables,
    cosine_classes,
    drop_near_duplicate_vectors,
)
from lakewright.llm.similarity.shingles import jaccard_comparer, embed
from lakewright.session import session_settings
from lakewright.storage.scratch import stage
from tests.llm.support import (
    expected_components,
    jaccard_edges,
    random_text,
    random_words,
)
from tests.support import query, collect_sorted_rows

TEXT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def cosine_edges(vectors: np.ndarray) -> list[tuple[int, int]]:
    return list(zip(*np.nonzero(np.triu(unit(vectors) @ unit(vectors).T >= 0.95, 1))))


def test_overlaps_match_set_intersection_sizes(monkeypatch):
    monkeypatch.setattr(sets, "_CELLS_AT_ONCE", 100)
    rng = np.random.default_rng(0)
    input_sets = [
        rng.choice(60, size, replace=False) for size in [0, 1, 30, 5, 59, 0, 20]
    ]
    packed = sets.RaggedSets(
        np.concatenate(input_sets),
        lengths_to_bounds([len(values) for values in input_sets]),
    )
    expected = np.array(
        [[len(set(left) & set(right)) for right in input_sets] for left in input_sets]
    )
    np.testing.assert_array_equal(
        np.triu(packed.overlaps(slice(0, 7), slice(0, 7)), 1), np.triu(expected, 1)
    )
    np.testing.assert_array_equal(
        packed.overlaps(slice(1, 3), slice(3, 7)), expected[1:3, 3:]
    )


def test_connected_components_handles_chains_and_stars_across_partitions(spark, frame):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (300, 301),
        (300, 301),
    ]
    edges_df = frame([(max(edge), min(edge)) for edge in edges], "id long, parent long")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted_rows(connected_components(edges_df, stage))
    assert actual == [
        (node, root)
        for node, _, root, is_root in expected_components(set(sum(edges, ())), edges)
        if not is_root
    ]


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    )
    key_counts = skewed_df.groupBy("key").count().withColumn("total", F.col("count"))
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined = (
            salted_join(skewed_df, key_counts, "key", "count")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert (
        joined["total"].sum() == 10_000**2 + 20_000
        and joined["task"].value_counts().max() < 6_000
    )


def test_decoding_finds_the_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = e8.decode(points)
    assert e8.ROOTS.shape == (240, 8) and (np.square(e8.ROOTS).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        np.ptp(nearest % 1, axis=1) == 0
    ).all()
    # The E8 roots define the Voronoi cell, so decoding is correct if no neighbouring lattice point is closer.
    assert ((points - nearest) @ e8.ROOTS.T).max() <= 1


def test_probe_cells_returns_nearest_adjacent_cells():
    rng = np.random.default_rng(1)
    point = rng.normal(size=(2, 8))
    multipliers = rng.integers(2**64, size=(2, 8), dtype=np.uint64)
    neighbours = [
        e8.decode(point) + np.outer(block, root)
        for block, root in product(np.eye(2), e8.ROOTS)
    ]
    nearest = sorted(
        neighbours, key=lambda neighbour: np.square(neighbour - point).sum()
    )[:3]
    expected = e8.probe_cells(np.array([point, *nearest]), 0, multipliers)
    np.testing.assert_array_equal(
        e8.probe_cells(point[None], 3, multipliers), expected.T
    )


@pytest.mark.parametrize("rows", [1000, 10**10])
def test_lsh_tables_maintain_recall_across_dataset_sizes(rows):
    rng = np.random.default_rng(2)
    vectors = unit(rng.normal(size=(600, 24)))
    tables = LatticeTables.sized_for(
        rows, threshold=0.95, recall=0.99, probes=3, seed=0
    )
    batches = vectors, rotate_vectors(vectors, 0.95, rng)
    left_cells, right_cells = (
        tables.cells(pa.array(batch.tolist())).to_pylist() for batch in batches
    )
    assert (
        np.mean(
            [
                bool(set(cells) & set(similar))
                for cells, similar in zip(left_cells, right_cells)
            ]
        )
        >= 0.96
    )
    assert (
        np.mean(
            [
                bool(set(cells) & set(unrelated))
                for cells, unrelated in zip(left_cells, right_cells[1:])
            ]
        )
        <= 0.05
    )


def test_cosine_classes_have_high_recall_and_no_false_positives(frame):
    rng = np.random.default_rng(3)
    bases = unit(rng.normal(size=(400, 32)))
    vectors = np.vstack(
        [
            bases,
            rotate_vectors(bases[:300], 0.9501, rng),
            rotate_vectors(bases[300:], 0.9499, rng),
        ]
    )
    actual = collect_sorted_rows(
        cosine_classes(
            frame(
                list(enumerate(vectors * rng.lognormal(size=(800, 1)))), VECTOR_SCHEMA
            )
        )
    )
    expected = expected_components(range(800), cosine_edges(vectors))
    assert all(
        row in (expected_row, (row[0], 0, row[0], True))
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.95 * 600


def test_cosine_classes_handle_skewed_cells_duplicates_and_edge_cases(frame):
    rng = np.random.default_rng(4)
    centre = np.repeat(unit(rng.normal(size=(1, 16))), 40, axis=0)
    chain = np.zeros((8, 16))
    chain[:, 0], chain[:, 1] = np.cos(np.arange(8) / 6), np.sin(np.arange(8) / 6)
    vectors = np.vstack(
        [rotate_vectors(centre, 0.995, rng), centre, chain, rng.normal(size=(20, 16))]
    )
    edge_cases = [
        None,
        None,
        [],
        [0.0] * 16,
        [0.0] * 16,
        [1.0, None],
        [1.0, None],
        [math.nan],
        [math.inf],
        [math.inf],
        [1.0],
    ]
    rows = [*enumerate([*vectors, *edge_cases]), (0, vectors[0]), (None, vectors[0])]
    rows += [(500, [1e300, 1e300]), (501, [1e-300] * 2)]
    expected = expected_components(
        [*range(len(vectors) + len(edge_cases)), 500, 501],
        [*cosine_edges(vectors), (500, 501)],
    )
    assert (
        collect_sorted_rows(
            cosine_classes(frame(rows, VECTOR_SCHEMA), tiling=Tiling(rows=12))
        )
        == expected
    )


def test_cosine_classes_match_brute_force_for_dense_cluster_with_outliers(frame):
    rng = np.random.default_rng(5)
    centre = np.repeat(unit(rng.normal(size=(1, 8))), 40, axis=0)
    rotated_batches = [
        rotate_vectors(centre, cosine, rng)
        for cosine in (0.9999, 0.999, 0.998, 0.985, 0.96)
    ]
    vectors = np.vstack([*rotated_batches, centre[:5], rng.normal(size=(20, 8))])
    actual = cosine_classes(
        frame(list(enumerate(vectors)), VECTOR_SCHEMA),
        recall=1 - 1e-7,
        tiling=Tiling(rows=16),
    )
    assert collect_sorted_rows(actual) == expected_components(
        range(len(vectors)), cosine_edges(vectors)
    )


def test_vector_deduplication_preserves_all_columns(frame):
    rows = [
        (2, [1.0, 0.0], "a"),
        (1, [2.0, 0.0], "b"),
        (1, [2.0, 0.0], "b"),
        (3, None, "c"),
        (None, [1.0, 0.0], "d"),
    ]
    vectors = frame(rows, "id int, digest array<float>, kept string")
    assert collect_sorted_rows(
        drop_near_duplicate_vectors(vectors, "id", "digest")
    ) == [rows[4], rows[1], rows[3]]
    assert cosine_classes(frame([], VECTOR_SCHEMA)).count() == 0


def test_embedding_near_duplicates_match_brute_force(spark, data_dir):
    embeddings = dict(
        collect_sorted_rows(query(data_dir, "SELECT vec_id, embedding FROM embeddings"))
    )
    ids = [vec_id for vec_id, vector in embeddings.items() if vector]
    edges = cosine_edges(np.array([embeddings[vec_id] for vec_id in ids]))
    expected = expected_components(
        embeddings, [(ids[left], ids[right]) for left, right in edges]
    )
    assert (
        collect_sorted_rows(jobs.embedding_near_duplicates(spark, data_dir)) == expected
    )


def test_token_match_rate_estimates_jaccard_similarity():
    word_lists = [random_words(104, seed) for seed in range(100)]
    texts = [" ".join(words[:size]) for words in word_lists for size in (104, 84)]
    tokens = np.array(
        embed(pa.array(texts), words=5, seed=0).field("tokens").to_pylist()
    )
    match_rates = (tokens[::2] == tokens[1::2]).mean(axis=1)
    assert (
        match_rates.mean() == pytest.approx(0.8, abs=0.015)
        and match_rates.std() < 0.045
    )


def test_run_count_increases_with_path_depth_and_target_recall():
    assert (
        ChosenPaths(recall=0.9).runs_for(3)
        < ChosenPaths().runs_for(3)
        < ChosenPaths().runs_for(12)
    )
    assert ChosenPaths(threshold=1.0).runs_for(12) == 1
    with pytest.raises(ValueError):
        ChosenPaths(threshold=0.01)


def test_jaccard_classes_match_brute_force_with_skewed_buckets_and_edge_cases(frame):
    base_words = random_words(120, 0)
    long_doc_words = random_words(30_000, 1)
    passage = random_text(25, 2)
    texts = [
        *(
            " ".join([*base_words[:i], "changed", *base_words[i + 1 + i % 3 :]])
            for i in range(60)
        ),
        *[" ".join(base_words)] * 50,
        *(f"{passage} {random_text(25, seed)}" for seed in range(100, 200)),
        # Pairs exactly at the similarity threshold and just below it.
        *(
            " ".join(random_words(104, seed)[:size])
            for seed in range(300, 360)
            for size in (104, 84 - seed % 2)
        ),
        *(
            " ".join(long_doc_words),
            " ".join(long_doc_words[2000:]),
            " ".join(long_doc_words[:9000]),
        ),
        *(None, None, "", "", " \n", "Two words", "two\tWORDS ", "two"),
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[5])]
    actual = jaccard_classes(
        frame(rows, TEXT_SCHEMA),
        paths=ChosenPaths(tiling=Tiling(rows=24, size=100_000)),
    )
    assert collect_sorted_rows(actual) == expected_components(
        range(len(texts)), jaccard_edges(dict(enumerate(texts)))
    )


def test_jaccard_classes_match_brute_force_for_dense_clusters_with_outliers(frame):
    suffix_lengths = [1] * 90 + [8] * 10 + [15] * 10 + [40] * 5
    bases = [random_text(104, seed) for seed in (0, 1)]
    texts = [
        f"{base} {random_text(length, seed)}"
        for base in bases
        for seed, length in enumerate(suffix_lengths, 10)
    ]
    texts += [texts[0]] * 5
    actual = jaccard_classes(
        frame(list(enumerate(texts)), TEXT_SCHEMA),
        paths=ChosenPaths(tiling=Tiling(rows=16)),
    )
    assert collect_sorted_rows(actual) == expected_components(
        range(len(texts)), jaccard_edges(dict(enumerate(texts)))
    )


def test_clique_members_are_assigned_only_to_tiles_with_non_members(frame):
    base = random_text(100, 0)
    tiling = Tiling(rows=10)
    texts = [random_text(100, 1), *(f"{base} {i}" for i in range(1000))]
    items = frame(
        [(i, 1, 1, text) for i, text in enumerate(texts)],
        "id long, weight long, size int, payload string",
    )
    single_bucket_df = items.select("id", F.lit(7).cast("long").alias("bucket"), "size")
    memberships = stage(filter_shared_buckets(single_bucket_df, tiling, stage))
    assignments = Cliques.find(
        memberships, lambda _: items, jaccard_comparer(0.9, 5), tiling, stage
    ).places(memberships)
    assert collect_sorted_rows(
        assignments.where("bucket = 7").groupBy("partners").count()
    ) == [(1, 1000), (101, 1)]


def test_text_deduplication_preserves_all_columns(frame):
    text = random_text(50, 0)
    rows = [
        (2, text, 1, 1),
        *[(1, f"{text} more", 2, 2)] * 2,
        (3, None, 3, 3),
        (None, text, 4, 4),
    ]
    docs = frame(
        [*rows, (1, None, 5, 5)], "id long, payload string, kept int, _rank int"
    )
    assert collect_sorted_rows(drop_near_duplicates(docs, "id", "payload")) == [
        rows[4],
        rows[1],
        rows[3],
    ]
    assert jaccard_classes(frame([], TEXT_SCHEMA)).count() == 0


def test_document_near_duplicates_match_brute_force(spark, data_dir, texts):
    assert collect_sorted_rows(
        jobs.document_near_duplicates(spark, data_dir)
    ) == expected_components(texts, jaccard_edges(texts))
