import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lakewright.models import sequence_encoder as network
from lakewright.models.text_encoder import embed_text, hashed_word_encoder
from lakewright.models.training import Trainer, split_into_hash_batches, mean_loss
from tests.support import collect_sorted_rows

SEQUENCES = [[[1, 65], [2, 66], [1, 67]], [[3, 65]], [[2, 68], [2, 68]], [[4, 66]]]


@pytest.mark.parametrize(
    "objective, fields, batch",
    [
        (network.reconstruction_loss, 2, {"steps": SEQUENCES}),
        (network.contrastive_loss, 0, {"members": [SEQUENCES, SEQUENCES[:0:-1]]}),
    ],
)
def test_gradients_match_finite_differences(objective, fields, batch):
    batch, rng = pa.record_batch(batch), np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in network.initial_weights([5, 70], 0, fields).items()
    }
    gradients = objective(weights, batch)[1]
    for name, values in weights.items():
        step = rng.normal(0, 1e-6, values.shape)
        loss_plus, loss_minus = (
            objective(weights | {name: values + sign * step}, batch)[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-4
        )


def test_batch_memory_stays_low_with_high_cardinality():
    weights = network.initial_weights([5, 200_000], 0, decoded_fields=2)
    batch = pa.record_batch({"steps": SEQUENCES * 10})
    tracemalloc.start()
    network.reconstruction_loss(weights, batch)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < weights["table_1"].nbytes / 4


def test_high_cardinality_probabilities_and_gradients_are_exact():
    cardinality = network.MAX_FLAT_CODES + 77
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in network.initial_weights([cardinality], 0, 1).items()
    }
    ablated_weights = weights | {"table_0": np.zeros_like(weights["table_0"])}
    losses = [
        network.reconstruction_loss(
            ablated_weights, pa.record_batch({"steps": [[[code]]]})
        )[0]
        for code in range(cardinality)
    ]
    assert (
        np.exp(np.negative(losses)).sum() == pytest.approx(1)
        and len(set(losses)) == cardinality
    )

    batch = pa.record_batch(
        {"steps": rng.integers(cardinality, size=(300, 4, 1)).tolist()}
    )
    gradients = network.reconstruction_loss(weights, batch)[1]
    for name in ("table_0", "decoder_0"):
        step, (indices, values) = (
            rng.normal(0, 1e-6, weights[name].shape),
            gradients[name],
        )
        perturbed_weights = (
            weights | {name: weights[name] + sign * step} for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            network.reconstruction_loss(params, batch)[0]
            for params in perturbed_weights
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            values @ step.ravel()[indices], rel=1e-4
        )


def test_trainer_learns_high_cardinality_field(frame):
    train_df = frame(
        [([[code]] * 3,) for code in range(1_000)], "steps array<array<int>>"
    ).coalesce(2)
    trainer = Trainer(
        network.initial_weights([1_000], 0, decoded_fields=1),
        network.reconstruction_loss,
    )
    trainer.epoch([train_df] * 10)
    assert (
        mean_loss(train_df, trainer.weights, network.reconstruction_loss)
        < np.log(1_000) / 4
    )


def test_aggregated_gradients_converge_to_global_optimum(spark):
    def mse_loss(weights, batch):
        residuals = weights["centre"] - batch["id"].to_numpy() // 1600
        return float((residuals**2).mean()), {
            "centre": 2 * residuals.mean(keepdims=True)
        }

    train_df = spark.range(8_000, numPartitions=4)
    trainer = Trainer({"centre": np.zeros(1, np.float32)}, mse_loss, learning_rate=0.3)
    trainer.epoch([train_df] * 20)
    assert trainer.epoch([train_df.limit(0)]) is None
    assert trainer.weights["centre"] == pytest.approx([2], abs=0.05)
    assert mean_loss(train_df, trainer.weights, mse_loss) == pytest.approx(2, abs=0.01)


def test_partitioning_does_not_change_the_model(frame):
    rng = np.random.default_rng(1)
    rows = [
        (row_id, rng.integers(9, size=(rng.integers(1, 7), 2)).tolist())
        for row_id in range(300)
    ]
    examples_df = frame(rows, "id int, steps array<array<int>>")
    losses = []
    for num_partitions in (4, 32):
        trainer = Trainer(
            network.initial_weights([9, 9], 0, decoded_fields=2),
            network.reconstruction_loss,
        )
        trainer.epoch(
            split_into_hash_batches(
                examples_df.filter("id >= 50").repartition(num_partitions),
                ["id"],
                3,
                seed=0,
            )
        )
        losses.append(
            mean_loss(
                examples_df.filter("id < 50"),
                trainer.weights,
                network.reconstruction_loss,
            )
        )
    assert losses[0] == pytest.approx(losses[1], rel=1e-4)


def test_word_encoder_mean_pools_tokens_ignoring_case_and_context():
    encode = hashed_word_encoder()
    fan_vector, disk_vector, pooled_vector, no_token_vector = encode(
        ["fan", "Disk", " FAN, disk!", "?"]
    )
    np.testing.assert_allclose(pooled_vector, (fan_vector + disk_vector) / 2)
    np.testing.assert_array_equal(
        hashed_word_encoder(max_tokens=1)(["fan disk"]), [fan_vector]
    )
    assert np.isfinite(no_token_vector).all()


def test_custom_encoder_never_receives_nulls(frame):
    texts_df = frame([("ab",), (None,), ("ab",), ("",)], "text string")
    for num_partitions in (1, 4):
        embedding = embed_text(
            "text",
            lambda: lambda batch: np.array([[len(text), 1] for text in batch]),
            batch_size=1,
        )
        assert collect_sorted_rows(
            texts_df.repartition(num_partitions).select(embedding)
        ) == [(None,), ([0, 1],), ([2, 1],), ([2, 1],)]
