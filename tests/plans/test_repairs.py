import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lakewright.models.clustering import Clusters
from lakewright.plans.repairs import (
    actions,
    faults,
    hardware,
    history,
    outcomes,
    technicians,
    tickets,
    training_sets,
)
from lakewright.plans.repairs.expected_sql import (
    BOM_SKU_ROLLUP_SQL,
    REPAIR_CHAIN_MERGE_SQL,
)
from lakewright.sources.scans import load_table
from lakewright.storage.tables import latest_folder
from tests.support import (
    assert_same_rows,
    assert_proportions,
    query,
    collect_sorted_rows,
)


def assert_machine_split(pdf: pd.DataFrame) -> pd.Series:
    """Validate the node-disjoint split and return a mask of rows whose (fault_code, sku_id) pair occurs only once."""
    is_singleton = (
        pdf.groupby(["fault_code", "sku_id"], dropna=False)["split"].transform("size")
        == 1
    )
    nodes = (
        pdf.assign(pinned=is_singleton)
        .groupby("node_id")
        .agg({"split": "unique", "pinned": "any"})
    )
    assert (nodes["split"].map(len) == 1).all()
    node_splits = nodes["split"].str[0]
    assert (node_splits[nodes["pinned"]] == "train").all()
    assert_proportions(node_splits[~nodes["pinned"]], tickets.SPLIT_SHARES)
    return is_singleton


def test_split_is_node_disjoint(spark, data_dir):
    source_pdf = query(
        data_dir, "SELECT ticket_id, fault_code, sku_id FROM repair_tickets"
    ).to_pandas()
    pdf = (
        tickets.node_disjoint_split(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(source_pdf, validate="1:1")
    )
    assert len(pdf) == len(source_pdf)
    assert (pdf["singleton"] == assert_machine_split(pdf)).all()


def test_blade_count_excludes_servers_without_bom(frame):
    attribute_ddl = ", ".join(f"{name} string" for name in hardware.SERVER_ATTRIBUTES)
    schema = f"component_id long, component_name string, item_class string, is_current int, sku_alias string, {attribute_ddl}"
    servers_df = frame(
        [(component_id, "SKU-000001", "Server", 1) for component_id in (1, 2, 3)],
        schema,
    )
    parent_edges = [(9, 1, 18, None), (9, 2, 26, None), (9, 3, 40, None)]
    child_edges = [(1, 5, 2, None), (3, 3, 1, None)]
    edges_df = frame(
        parent_edges + child_edges,
        "source_id long, related_id long, quantity int, substitutes int",
    )
    assert collect_sorted_rows(hardware.sku_bills(servers_df, edges_df)) == [
        ("SKU-000001", 1, 2, 0, 1, 18)
    ]


def test_feature_transforms_are_fitted_on_train_split_only(spark, data_dir):
    sql = f"""
        SELECT c.ticket_id, chain_number, minutes, device_age_hours, fault_code::VARCHAR AS fault_code, sku_id, bom_rows
        FROM ({REPAIR_CHAIN_MERGE_SQL}) c JOIN repair_tickets USING (ticket_id)
        LEFT JOIN ({BOM_SKU_ROLLUP_SQL}) USING (sku_id)
    """
    source_pdf = query(data_dir, sql).to_pandas()
    pdf = (
        training_sets.repair_training_sets(spark, data_dir)
        .toArrow()
        .to_pandas()
        .merge(source_pdf, validate="1:1")
    )
    assert len(pdf) == len(source_pdf)
    assert_machine_split(pdf)
    is_train = pdf["split"] == "train"

    assert (pdf["repair_number"] == pdf.groupby("node_id")["chain_number"].rank()).all()
    np.testing.assert_allclose(pdf["label"], np.log1p(pdf["minutes"]))
    for column, index_column in {
        "fault_code": "fault_index",
        "sku_id": "sku_index",
    }.items():
        values = pdf[column].fillna("NAN_NULL")
        codes = {
            value: code for code, value in enumerate(sorted(set(values[is_train])), 1)
        }
        assert (pdf[index_column] == values.map(codes).fillna(len(codes) + 1)).all()
    for column, scaled_column, fill_strategy in [
        ("device_age_hours", "age_z", "max"),
        ("bom_rows", "bom_rows_z", "median"),
    ]:
        values = pdf[column].fillna(pdf[column][is_train].agg(fill_strategy))
        expected = (values - values[is_train].mean()) / values[is_train].std(ddof=0)
        np.testing.assert_allclose(pdf[scaled_column], expected, atol=1e-9)
    fault_probabilities = (
        pdf[is_train].groupby("sku_id")["fault_code"].value_counts(normalize=True)
    )
    entropy = (
        (-fault_probabilities * np.log(fault_probabilities)).groupby("sku_id").sum()
    )
    np.testing.assert_allclose(
        pdf["sku_entropy"], pdf["sku_id"].map(entropy), atol=1e-9
    )


def test_saved_state_reproduces_training_features(spark, tiny_data, tmp_path):
    tables = [
        load_table(spark, tiny_data, name)
        for name in ("repair_tickets", "components", "bom_edges")
    ]
    features_df = training_sets.build_training_sets(
        *tables, str(tmp_path), augment=True
    )
    transformed_df = training_sets.transform_new_tickets(
        tables[0], str(tmp_path), continue_history=False
    )
    assert_same_rows(transformed_df, features_df.drop("split", "singleton"))

    pdf = pd.concat(
        pd.read_parquet(tmp_path / split) for split in ("train", "valid", "test")
    )
    train = pdf[pdf["split"] == "train"].sort_values(["created_at", "ticket_id"])
    assert (
        len(pdf) == features_df.count()
        and "actions" not in pdf
        and pdf["action_cluster"].nunique() > 2
    )
    for row in pdf.itertuples():
        prior_rows = train[
            [
                key < (row.created_at, row.ticket_id)
                for key in zip(train.created_at, train.ticket_id)
            ]
        ]
        matching_rows = prior_rows[
            (prior_rows["sku_id"] == row.sku_id)
            & (prior_rows["fault_code"] == row.fault_code)
        ]
        top_actions = Counter(matching_rows["repair_actions"][::-1]).most_common(1)
        assert [(row.usual_actions, row.times_used)] == (top_actions or [(None, 0)])
        mean_agility = prior_rows["ticket_agility"][
            prior_rows["technician"] == row.technician
        ].mean()
        assert row.technician_mean_before == pytest.approx(mean_agility, nan_ok=True)
        repair_count = (
            (train["technician"] == row.technician) & (train["node_id"] == row.node_id)
        ).sum()
        assert row.repairs_on_node == (
            repair_count or train.groupby(["technician", "node_id"]).size().median()
        )

    augmented = spark.read.parquet(str(tmp_path / "augmented")).toArrow()
    assert set(augmented["split"].to_pylist()) == {"train"}
    assert set(augmented["sequence_type"].to_pylist()) == {
        "_full",
        "_inverted",
        "_window_slice",
    }


@pytest.mark.parametrize(
    "job",
    [
        history.continue_device_history,
        history.continue_agility,
        history.continue_usual_repairs,
    ],
)
def test_incremental_runs_from_saved_state_match_full_run(
    spark, small_data, tmp_path, job
):
    tickets_df = tickets.parse_ticket_dates(
        tickets.load_tickets(spark, small_data)
    ).drop("action_embedding")
    half_year = (
        F.year("created_at") * 2 + (F.month("created_at") > 6).cast("int") - 2022 * 2
    )
    period_filters = [half_year < 1, half_year == 1, half_year > 1]
    batch_dfs = [
        job(tickets_df.where(condition), str(tmp_path / "parts"), resume=i > 0)
        for i, condition in enumerate(period_filters)
    ]
    full_df = job(tickets_df, str(tmp_path / "whole"))
    assert_same_rows(
        batch_dfs[0].unionByName(batch_dfs[1]).unionByName(batch_dfs[2]), full_df
    )


def cosine_silhouette(vectors: np.ndarray, labels: np.ndarray) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_member = labels[:, None] == np.unique(labels)
    mean_distances = (
        (1 - unit_vectors @ unit_vectors.T)
        @ is_member
        / (is_member.sum(axis=0) - is_member)
    )
    intra_distances = mean_distances[is_member]
    nearest_distances = np.where(is_member, np.inf, mean_distances).min(axis=1)
    return (
        (nearest_distances - intra_distances)
        / np.maximum(intra_distances, nearest_distances)
    ).mean()


def test_action_clusters_meet_quality_thresholds_and_can_be_reloaded(
    spark, data_dir, tmp_path
):
    result_df = actions.action_clusters(spark, data_dir, str(tmp_path))
    actions_df = actions.deduplicate_actions(tickets.load_tickets(spark, data_dir))
    sql = "SELECT repair_actions, count(*) AS tickets FROM repair_tickets WHERE repair_actions IS NOT NULL GROUP BY 1"
    assert_same_rows(
        result_df.select("repair_actions", "tickets"), query(data_dir, sql)
    )

    pdf = (
        result_df.join(actions_df.drop("tickets"), "repair_actions")
        .toArrow()
        .to_pandas()
    )
    clustered_pdf = pdf[~pdf["is_noise"]]
    sizes = clustered_pdf["cluster_label"].value_counts()
    assert (
        sorted(sizes.index) == list(range(len(sizes)))
        and 2 <= len(sizes) <= 150
        and sizes.min() >= 5
    )
    assert (pdf["cluster_label"][pdf["is_noise"]] == len(sizes)).all()
    assert len(clustered_pdf) >= 0.7 * pdf["action_vector"].count()

    model = Clusters.load(spark, f"{latest_folder(spark, str(tmp_path))}/model.npz")
    silhouette = cosine_silhouette(
        np.stack(clustered_pdf["action_vector"]),
        clustered_pdf["cluster_label"].to_numpy(),
    )
    assert silhouette >= 0.25 and model.silhouette == pytest.approx(
        silhouette, abs=1e-4
    )
    assert_same_rows(
        model.assign(actions_df, "action_vector").drop("action_vector"), result_df
    )


def test_outcome_model_beats_mean_baseline_on_held_out_nodes(
    spark, large_data, tmp_path
):
    pdf = (
        outcomes.repair_outcome_regression(spark, large_data, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    assert (
        len(pdf)
        == query(
            large_data, "SELECT 1 FROM repair_tickets WHERE minutes_in_production >= 0"
        ).num_rows
    )
    assert pdf.groupby("node_id")["split"].nunique().max() == 1
    assert_proportions(
        pdf.groupby("node_id")["split"].first(), {"train": 0.85, "test": 0.15}
    )
    np.testing.assert_allclose(pdf["predicted_minutes"], np.expm1(pdf["prediction"]))

    train, test = (pdf[pdf["split"] == split] for split in ("train", "test"))
    mae = (test["label"] - test["prediction"]).abs().mean()
    assert mae <= 0.95 * (test["label"] - train["label"].mean()).abs().mean()
    report = json.loads(next(tmp_path.glob("*/report.json")).read_text())
    assert (
        report["mean_absolute_error"] == pytest.approx(mae)
        and report["kendall_tau_b"] > 0.2
    )
    assert (
        len(PipelineModel.load(f"{latest_folder(spark, str(tmp_path))}/model").stages)
        == 2
    )


def test_text_classifier_beats_majority_class_baseline_on_held_out_nodes(
    spark, large_data, tmp_path
):
    feature_columns = [
        "fault_component",
        "technician_focus",
        "sku_id",
        "ticket_agility",
    ]
    source_pdf = query(
        large_data,
        f"SELECT ticket_id, {', '.join(feature_columns)} FROM repair_tickets",
    ).to_pandas()
    pdf = (
        faults.ticket_text_classifier(spark, large_data, str(tmp_path))
        .toArrow()
        .to_pandas()
        .merge(source_pdf)
    )
    assert (
        len(pdf) == len(source_pdf)
        and pdf.groupby("node_id")["split"].nunique().max() == 1
    )
    assert_proportions(
        pdf.groupby("node_id")["split"].first(), {"train": 0.8, "test": 0.2}
    )
    assert (
        pdf.groupby(feature_columns, dropna=False)["predicted_code"].nunique().max()
        == 1
    )

    train, test = (
        pdf[pdf["split"] == split].dropna(subset="fault_code")
        for split in ("train", "test")
    )
    accuracy = (test["predicted_code"] == test["fault_code"]).mean()
    assert pdf["predicted_code"].isin(train["fault_code"]).all()
    assert (
        accuracy >= (test["fault_code"] == train["fault_code"].mode()[0]).mean() + 0.25
    )
    assert json.loads((tmp_path / "_report.json").read_text())[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_text_similarity_reflects_word_overlap(spark, data_dir):
    pdf = technicians.text_pair_similarity(spark, data_dir).toArrow().to_pandas()
    text_pairs = pdf[["fault_component", "technician_focus"]]
    has_words = text_pairs.map(lambda text: any(map(str.isalnum, text or ""))).all(
        axis=1
    )
    assert (pdf["similarity"].notna() == has_words).all()

    scores = pdf["similarity"][has_words]
    text_pairs = text_pairs[has_words]
    has_overlap = text_pairs.map(lambda text: set(text.lower().split())).apply(
        lambda pair: any(set.intersection(*pair)), axis=1
    )
    assert (
        scores.between(-1, 1).all()
        and (scores[text_pairs.nunique(axis=1) == 1] == 1).all()
    )
    assert (
        scores.groupby(text_pairs.apply(lambda pair: tuple(sorted(pair)), axis=1))
        .nunique()
        .max()
        == 1
    )
    assert scores[has_overlap].mean() >= scores[~has_overlap].mean() + 0.1
