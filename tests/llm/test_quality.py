import zlib

import numpy as np
import pyarrow as pa
import pytest

from lakewright.llm import jobs
from lakewright.llm.quality.classifier import QualityClassifier
from lakewright.llm.quality.network import CHUNK_SYMBOLS, ByteNetwork
from lakewright.llm.quality.training import Training, sample_chunks
from lakewright.llm.ragged import byte_view
from tests.llm.support import random_text
from tests.support import query, collect_sorted_rows

FAST_TRAINING = Training(steps=40, max_documents=60)


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(0)
    shapes = {
        name: array.shape for name, array in ByteNetwork.untrained(rng).arrays().items()
    }
    return ByteNetwork(
        **{name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    )


@pytest.fixture(scope="module")
def examples(frame):
    # Inject symbols into every other text to create low-quality examples.
    texts = [
        random_text(30, seed).replace(" ", " " if seed % 2 else "#$ ")
        for seed in range(80)
    ]
    labels = [
        *((seed, seed % 2) for seed in range(80)),
        (1, 1),
        (None, 0),
        (2, None),
        (3, 7),
        (500, 0),
    ]
    docs = frame(
        [*enumerate(texts), (0, texts[0]), (None, "x")], "doc_id long, text string"
    )
    return docs, frame(labels, "doc_id long, quality int")


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(1)
    batch = rng.integers(257, size=(3, 2, CHUNK_SYMBOLS)), np.array([0, 1, 1])
    weights = network.arrays()
    gradients = network.gradients(*batch)[1].arrays()
    for name, values in weights.items():
        step = rng.normal(0, 1e-7, values.shape)
        loss_plus, loss_minus = (
            ByteNetwork(**weights | {name: values + sign * step}).gradients(*batch)[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-4
        )


def test_inference_matches_training_forward_pass_over_all_chunks(network):
    texts = ["", "a", "b" * 64, "c" * 65, random_text(50, 0), random_text(6000, 1)]
    batch_probabilities = network.probabilities(*byte_view(pa.array(texts)))
    for text, probability in zip(texts, batch_probabilities):
        chunks, _ = sample_chunks(*byte_view(pa.array([text])), max_chunks=10**6)
        assert -np.log(probability) == pytest.approx(
            network.gradients(chunks[None], np.array([1]))[0]
        )


def test_edits_throughout_long_text_change_score(network):
    text = "a" * 100_001
    edited = [
        f"{text[:offset]}#{text[offset + 1 :]}"
        for offset in (0, 16_383, 16_384, 50_000, 100_000)
    ]
    original_score, *edited_scores = network.probabilities(
        *byte_view(pa.array([text, *edited]))
    )
    assert original_score not in edited_scores


def test_fit_ignores_invalid_labels_duplicates_and_row_order(
    spark, frame, examples, tmp_path
):
    docs, labels = examples
    classifier = QualityClassifier.fit(docs, labels, training=FAST_TRAINING)
    classifier.save(spark, str(tmp_path / "model.npz"))
    refitted = QualityClassifier.fit(
        docs.distinct().repartition(5), labels.distinct(), training=FAST_TRAINING
    )
    reloaded = QualityClassifier.load(spark, str(tmp_path / "model.npz"))
    np.testing.assert_equal(reloaded.network.arrays(), refitted.network.arrays())

    clean_text = random_text(60, 1000)
    test_df = frame(
        [(clean_text, "a"), (clean_text, "a"), (clean_text.replace(" ", "#$ "), "b")],
        "text string, score string",
    )
    assert collect_sorted_rows(classifier.keep_good(test_df)) == [(clean_text, "a")] * 2
    [(null_score,), (empty_score,)] = collect_sorted_rows(
        frame([(None,), ("",)], "text string").select(classifier.score("text"))
    )
    assert (
        0 <= null_score == pytest.approx(empty_score)
        and classifier.keep_good(test_df.limit(0)).count() == 0
    )


def test_scores_are_constant_when_a_class_is_missing(examples):
    docs, labels = examples
    for label_subset, expected in [
        (labels.limit(0), 0.5),
        (labels.where("doc_id = 1"), 2 / 3),
    ]:
        scores = docs.select(
            QualityClassifier.fit(docs, label_subset, training=FAST_TRAINING).score(
                "text"
            )
        ).distinct()
        assert collect_sorted_rows(scores) == [(pytest.approx(expected),)]


def test_classifies_held_out_documents_accurately(spark, data_dir, texts):
    scores = (
        jobs.quality_scores(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert scores["held_out"].to_dict() == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in texts
    }
    assert (
        scores["score"].between(0, 1).all()
        and (scores["predicted"] == (scores["score"] >= 0.5)).all()
    )
    assert scores["score"].groupby(texts).nunique().max() == 1
    labels = (
        query(data_dir, "FROM labels WHERE quality IS NOT NULL")
        .to_pandas()
        .join(scores, "doc_id")
    )
    held_out = labels[labels["held_out"]]
    assert (held_out["predicted"] == held_out["quality"]).groupby(
        held_out["quality"]
    ).mean().min() >= 0.85
    assert (held_out["predicted"] == held_out["quality"]).mean() >= 0.97
