import math

import numpy as np
import pytest

from lakewright.models import naive_bayes
from lakewright.models.naive_bayes import NaiveBayes
from tests.support import collect_sorted_rows, measure_shuffle_bytes

SCHEMA = "id int, note string, model string, hours double, fault string"
# Synthetic support tickets.
TRAIN = (
    [("Loud fan", "A", 1.0, "air")] * 12
    + [("slow disk", "B", 9.0, "io")] * 9
    + [("disk", "B", 9.0, None)] * 50
)
UNSEEN_ROWS = [
    ("the DISK, again", "C", None),
    (None, "B", math.nan),
    ("", None, 7.0),
    (None, None, None),
]


def predictions(frame, train_rows, **feature_cols) -> list[str | None]:
    train_rows, test_df = (
        frame([(i, *row) for i, row in enumerate(rows)], SCHEMA)
        for rows in (train_rows, UNSEEN_ROWS)
    )
    model = NaiveBayes.fit(train_rows, "fault", ["note"], **feature_cols)
    return [
        prediction
        for _, prediction in collect_sorted_rows(
            model.predict(test_df, ["id"], "guess"), "id", "guess"
        )
    ]


def test_predicts_from_text_categorical_and_numeric_features(frame):
    assert predictions(frame, TRAIN, categories=["model"], numbers=["hours"]) == [
        "io",
        "io",
        "io",
        "air",
    ]


def test_predicts_from_text_features_only(frame):
    assert predictions(frame, TRAIN) == ["io", "air", "air", "air"]


def test_predicts_null_without_training_labels(frame):
    assert predictions(frame, TRAIN[-3:], numbers=["hours"]) == [None] * 4


@pytest.fixture(scope="module")
def many_classes(frame):
    """Return synthetic notes (Zipf-distributed words, 200 classes), the fitted model and the expected predictions."""
    note_terms = [
        np.unique(row) for row in np.random.default_rng(0).zipf(1.3, (4_000, 5)) % 500
    ]
    counts = np.zeros((500, 200))
    for i, terms in enumerate(note_terms):
        counts[terms, i % 200] += 1
    weights = np.round(10**6 * np.log1p(counts / (5 / 200)))
    rows = [
        (i, " ".join(map(str, terms)), i % 200) for i, terms in enumerate(note_terms)
    ]
    notes = frame(rows, "id int, note string, fault int")
    expected = [
        (i, weights[terms].sum(axis=0).argmax()) for i, terms in enumerate(note_terms)
    ]
    return notes, NaiveBayes.fit(notes, "fault", ["note"]), expected


def test_predict_does_not_shuffle_per_class_scores(spark, many_classes):
    notes, model, expected = many_classes
    assert measure_shuffle_bytes(
        spark, lambda: model.predict(notes, ["id"], "guess").toArrow()
    ) < 20 * len(expected)


@pytest.mark.parametrize("limit", [0, 2_000, 10**6])
def test_predictions_are_independent_of_broadcast_limit(
    many_classes, monkeypatch, limit
):
    notes, model, expected = many_classes
    monkeypatch.setattr(naive_bayes, "MAX_BROADCAST_WEIGHTS", limit)
    assert (
        collect_sorted_rows(
            model.predict(notes.coalesce(1), ["id"], "guess"), "id", "guess"
        )
        == expected
    )
