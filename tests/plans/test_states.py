import json

import numpy as np
import pandas as pd

from lakewright.models import sequence_encoder as network
from lakewright.models.training import mean_loss
from lakewright.plans.states import encoders, records, sequences, spells
from lakewright.plans.states.expected_sql import REPEAT_OFFENDER_PREFIXES_SQL
from lakewright.sources.scans import load_table
from tests.support import (
    assert_same_rows,
    assert_proportions,
    query,
    collect_sorted_rows,
)


def test_cardinality_estimates_are_within_five_percent(spark, data_dir):
    estimates = collect_sorted_rows(records.approx_column_cardinality(spark, data_dir))
    assert len(estimates) == 12
    for name, non_null_count, estimate in estimates:
        [(count, distinct)] = collect_sorted_rows(
            query(
                data_dir,
                f"SELECT count({name}), count(DISTINCT {name}) FROM node_states",
            )
        )
        assert non_null_count == count and abs(estimate - distinct) <= max(
            1, 0.05 * distinct
        )


def reference_log_text(entries: list[str | None] | None) -> str | None:
    def flatten_entry(entry: str) -> str:
        try:
            fields = json.loads(entry)
        except ValueError:
            return entry
        if not isinstance(fields, dict):
            return entry
        return " ".join(
            f"{key}: {item if isinstance(item, str) else json.dumps(item)}"
            for key, item in fields.items()
        )

    if entries is None:
        return None
    texts = [
        flatten_entry(entry)
        for entry in entries
        if entry not in (None, "Sentinel Value")
    ]
    return " ".join(texts).strip() if texts else "Sentinel Value"


def test_log_entries_are_concatenated_and_embedded_per_record(spark, data_dir):
    entries_by_id = dict(
        collect_sorted_rows(
            query(data_dir, "SELECT record_id, log_entries FROM node_states")
        )
    )
    rows = records.event_log_embedding(spark, data_dir).toArrow().to_pylist()
    assert sorted(row["record_id"] for row in rows) == sorted(entries_by_id)
    embeddings_by_text = {None: None}
    for row in rows:
        assert row["log_text"] == reference_log_text(entries_by_id[row["record_id"]])
        assert (
            embeddings_by_text.setdefault(row["log_text"], row["embedding"])
            == row["embedding"]
        )
    matrix = np.array(
        [
            embedding
            for text, embedding in embeddings_by_text.items()
            if text is not None
        ]
    )
    assert matrix.shape[1] == 64 and np.isfinite(matrix).all()


def test_padded_sequences_match_pandas_reference(spark, data_dir):
    padded = sequences.padded_state_sequences(spark, data_dir).toArrow().to_pandas()
    assert padded.groupby("node_id")["split"].nunique().max() == 1
    split_by_node = padded.groupby("node_id")["split"].first()
    assert_proportions(split_by_node, {"train": 0.9, "test": 0.1})

    sql = "SELECT DISTINCT * FROM node_states WHERE node_id IS NOT NULL ORDER BY from_ts, record_id"
    steps = query(data_dir, sql).to_pandas()
    is_train = steps["node_id"].map(split_by_node) == "train"
    sequence_length = int(steps[is_train].groupby("node_id").size().quantile(0.95))
    for column, code_column in sequences.STATE_CODE_COLUMNS.items():
        values = steps[column].fillna("NAN_NULL")
        codes = {
            value: code for code, value in enumerate(sorted(set(values[is_train])), 1)
        }
        steps[code_column] = values.map(codes).fillna(len(codes) + 1)
    columns = ["record_id", "mask", *sequences.STATE_CODE_COLUMNS.values()]
    steps = steps.assign(
        step=steps.groupby("node_id").cumcount() + 1, mask=1
    ).set_index(["node_id", "step"])
    padded_index = pd.MultiIndex.from_product(
        [steps.index.levels[0], range(1, sequence_length + 1)]
    )
    actual = padded.sort_values(["node_id", "step"])[columns].astype(float)
    np.testing.assert_array_equal(
        actual.fillna(0), steps[columns].reindex(padded_index, fill_value=0)
    )
    assert (padded["record_id"].notna() == padded["mask"]).all()


def test_curriculum_samples_training_pairs_from_matching_level(spark, data_dir):
    samples = spells.curriculum_sample(spark, data_dir).toArrow().to_pandas()
    train = query(
        data_dir,
        "SELECT pair_id, curriculum FROM contrastive_pairs WHERE test_split = 'train'",
    )
    assert (
        samples["pair_id"].map(dict(collect_sorted_rows(train)))
        == samples["curriculum"]
    ).all()
    assert (
        samples["draw_number"]
        == samples.groupby(["epoch", "curriculum"])["draw_number"].rank()
    ).all()
    assert (
        samples["pair_id"].nunique() > 0.85 * train.num_rows
        and samples.duplicated(["epoch", "pair_id"]).any()
    )


def load_report(folder) -> dict:
    return json.loads(next(folder.glob("*/report.json")).read_text())


def test_autoencoder_reconstructs_held_out_sequences(spark, data_dir, tmp_path):
    embeddings = encoders.state_sequence_autoencoder(
        spark, data_dir, str(tmp_path)
    ).toArrow()
    node_ids = query(
        data_dir, "SELECT DISTINCT node_id FROM node_states WHERE node_id IS NOT NULL"
    )
    assert_same_rows(embeddings.select(["node_id"]), node_ids)
    matrix = np.array(embeddings["embedding"].to_pylist())
    assert np.isfinite(matrix).all() and len(np.unique(matrix, axis=0)) > 0.9 * len(
        matrix
    )
    report = load_report(tmp_path)
    assert report["train_losses"] == sorted(report["train_losses"], reverse=True)
    # The entropy of the values is a lower bound on the loss of a decoder that ignores the embedding.
    steps = query(data_dir, "FROM node_states WHERE node_id IS NOT NULL").to_pandas()
    distributions = [
        steps[name].value_counts(normalize=True, dropna=False)
        for name in sequences.STATE_CODE_COLUMNS
    ]
    assert report["held_out_loss"] < 0.9 * np.mean(
        [-(probs * np.log(probs)).sum() for probs in distributions]
    )


def test_node_embedding_is_sensitive_to_categories_faults_and_sequence_tail(
    frame, tmp_path
):
    def make_history(
        node: str,
        sku: int = 0,
        length: int = 2,
        last_state: str = "Ready",
        faults: list | None = None,
    ):
        states = ["Ready"] * (length - 1) + [last_state]
        return [
            (node, step, step, "Ready", state, f"SKU-{sku}", "web", faults)
            for step, state in enumerate(states)
        ]

    histories = [
        make_history(f"model {sku} {replica}", sku)
        for sku in range(70)
        for replica in range(4)
    ]
    histories += [
        make_history("faulty", faults=[7]),
        make_history("long", length=200),
        make_history("longer", 0, 200, "Broken"),
    ]
    histories += [
        make_history(f"broken {replica}", last_state="Broken") for replica in range(4)
    ]
    columns = "from_state string, to_state string, sku_id string, cluster_type string, repeated_fault_codes array<int>"
    states = frame(
        sum(histories, []), f"node_id string, record_id int, from_ts int, {columns}"
    )
    embeddings = np.array(
        collect_sorted_rows(
            encoders.embed_machines(states, str(tmp_path), epochs=1, batches=1),
            "embedding",
        )
    )[:, 0]
    is_close = np.linalg.norm(embeddings[:, None] - embeddings, axis=2) < 1e-4
    assert len(np.unique(is_close, axis=0)) == 70 + 4


def test_spell_encoder_beats_baseline_loss_on_held_out_pairs(spark, data_dir, tmp_path):
    embeddings = encoders.contrastive_spell_encoder(
        spark, data_dir, str(tmp_path)
    ).toArrow()
    assert_same_rows(
        embeddings.drop(["embedding"]),
        query(data_dir, REPEAT_OFFENDER_PREFIXES_SQL).drop(["record_ids"]),
    )
    np.testing.assert_allclose(
        np.linalg.norm(embeddings["embedding"].to_pylist(), axis=1), 1, rtol=1e-5
    )
    pairs = load_table(spark, data_dir, "contrastive_pairs").where(
        "test_split != 'train'"
    )
    encoded, codes = encoders.encode_records(records.load_states(spark, data_dir))
    held_out = encoders.tokenise_pairs(pairs, encoded)
    untrained_loss = mean_loss(
        held_out, encoders.init_weights(codes, 42), network.contrastive_loss
    )
    assert load_report(tmp_path)["held_out_loss"] < min(untrained_loss / 2, np.log(2))
