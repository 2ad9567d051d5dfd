import numpy as np
from pyspark.sql import functions as F

from lakewright.functions.vectors import is_nonzero
from lakewright.models.quantiser import ProductQuantiser
from lakewright.models.vector_index import VectorIndex
from lakewright.plans.vectors import search
from lakewright.storage.tables import latest_folder, read_folder
from tests.support import query, collect_sorted_rows


def load_stored_vectors(
    data_dir: str, condition: str = "true"
) -> tuple[np.ndarray, np.ndarray]:
    is_valid_vector = (
        "len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32"
    )
    table = query(
        data_dir,
        f"FROM spell_vectors WHERE {is_valid_vector} AND {condition} ORDER BY vector_id",
    )
    return table["vector_id"].to_numpy(), np.array(table["embedding"].to_pylist())


def test_index_recall_at_10_is_at_least_90_percent(spark, data_dir):
    ids, vectors = load_stored_vectors(
        data_dir, "(list_min(embedding) <> 0 OR list_max(embedding) <> 0)"
    )
    results = search.vector_index_search(spark, data_dir).toArrow().to_pandas()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    query_idx = np.searchsorted(ids, results["vector_id"])
    neighbour_idx = np.searchsorted(ids, results["neighbour_id"])
    np.testing.assert_allclose(results["score"], scores[query_idx, neighbour_idx])
    assert (
        not results.duplicated(["vector_id", "neighbour_id"]).any()
        and results["neighbour_rank"].max() == 10
    )

    ranked = results.sort_values(["score", "neighbour_id"], ascending=[False, True])
    assert (
        ranked["neighbour_rank"] == ranked.groupby("vector_id").cumcount() + 1
    ).all()
    tenth_best_scores = np.sort(scores, axis=1)[:, -10]
    assert (
        results["score"] >= tenth_best_scores[query_idx] - 1e-12
    ).sum() >= 0.9 * 10 * len(ids)


def test_larger_index_scans_smaller_fraction_of_vectors(
    spark, small_data, large_data, tmp_path
):
    scan_fractions = []
    for data_dir, folder in [
        (small_data, str(tmp_path / "small")),
        (large_data, str(tmp_path / "large")),
    ]:
        vectors = (
            search.load_vectors(spark, data_dir)
            .select("vector_id", "embedding")
            .toDF("id", "vector")
        )
        VectorIndex.build(vectors.where(is_nonzero("vector")), folder)
        index = VectorIndex.load(spark, folder)
        probed_df = index.probed_leaves(vectors.orderBy("id").limit(100)).select(
            F.explode("leaves").alias("leaf")
        )
        scan_fractions.append(
            probed_df.join(index.entries, "leaf").count() / 100 / index.entries.count()
        )
    assert scan_fractions[1] < 0.8 * scan_fractions[0]


def test_compressed_index_omits_raw_vectors_and_approximates_exact_search(
    spark, data_dir, tmp_path
):
    ids, vectors = load_stored_vectors(
        data_dir, "(list_min(embedding) <> 0 OR list_max(embedding) <> 0)"
    )
    results = (
        search.compressed_vector_search(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    exact_scores = scores[
        np.searchsorted(ids, results["vector_id"]),
        np.searchsorted(ids, results["neighbour_id"]),
    ]
    top_k_sum = np.sort(scores, axis=1)[:, -10:].sum()
    assert (
        exact_scores.sum() >= 0.93 * top_k_sum
        and np.abs(exact_scores - results["estimated_score"]).sum() <= 0.1 * top_k_sum
    )
    ranked = results.sort_values(
        ["estimated_score", "neighbour_id"], ascending=[False, True]
    )
    assert (
        ranked["neighbour_rank"] == ranked.groupby("vector_id").cumcount() + 1
    ).all()
    assert (
        not results.duplicated(["vector_id", "neighbour_id"]).any()
        and results["neighbour_rank"].max() == 10
    )

    entries = VectorIndex.load(spark, latest_folder(spark, str(tmp_path))).entries
    assert dict(entries.dtypes) == {
        "id": "bigint",
        "leaf": "bigint",
        "region": "int",
        "codes": "array<tinyint>",
    }
    assert collect_sorted_rows(entries.select("id", F.size("codes"))) == [
        (vector_id, 8) for vector_id in ids
    ]


def test_quantised_vectors_have_low_reconstruction_error_and_are_searchable(
    spark, frame, data_dir, tmp_path
):
    ids, vectors = load_stored_vectors(data_dir)
    rows = (
        search.vector_quantisation(spark, data_dir, str(tmp_path))
        .toArrow()
        .sort_by("vector_id")
    )
    codes, decoded = (np.array(rows[name].to_pylist()) for name in ("codes", "decoded"))
    assert (
        rows["vector_id"].to_pylist() == list(ids)
        and codes.shape[1] == 8
        and 0 <= codes.min() <= codes.max() < 256
    )
    assert ((vectors - decoded) ** 2).sum() <= 0.12 * (vectors**2).sum()

    folder = latest_folder(spark, str(tmp_path))
    quantiser = ProductQuantiser.load(spark, f"{folder}/codebooks.npz")
    for codebook, subcodes, subvectors, reconstructed in zip(
        quantiser.codebooks, codes.T, np.hsplit(vectors, 8), np.hsplit(decoded, 8)
    ):
        np.testing.assert_array_equal(codebook[subcodes], reconstructed)
        min_distances = np.linalg.norm(subvectors[:, None] - codebook, axis=2).min(
            axis=1
        )
        np.testing.assert_allclose(
            np.linalg.norm(subvectors - reconstructed, axis=1), min_distances, atol=1e-9
        )

    codes_df = read_folder(spark, f"{folder}/codes").withColumn(
        "id", F.col("vector_id")
    )
    top_k_df = quantiser.search(
        frame([(0, vectors[0])], "id long, vector array<double>"), codes_df, k=3
    )
    np.testing.assert_allclose(
        [score for (score,) in collect_sorted_rows(top_k_df, "score")],
        np.sort(decoded @ vectors[0])[-3:],
    )
