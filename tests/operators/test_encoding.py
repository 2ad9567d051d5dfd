import math

import pytest
from pyspark.sql import functions as F

from lakewright.operators import encoding, salting
from lakewright.operators.checks import DataCheckError
from lakewright.operators.encoding import CategoryCodes
from lakewright.operators.scaling import Imputer, Standardiser
from tests.support import collect_sorted_rows


@pytest.fixture
def values(frame):
    return lambda *texts: frame([(text,) for text in texts], "x string")


def test_codes_use_code_point_order_after_reload(spark, values, tmp_path, tiny_slices):
    categories = ["B", None, "a", "\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"]
    CategoryCodes.fit(values(*reversed(categories), "a"), ["x"], str(tmp_path))
    encoder = CategoryCodes.load(spark, str(tmp_path))
    actual = collect_sorted_rows(
        encoder.transform(values(*categories, "new"), {"x": "code"}), "code", "x"
    )
    assert actual == list(enumerate([*categories, "new"], 1))
    assert encoder.embedding_shapes() == {"x": (7, 4)}


def test_codes_match_with_and_without_broadcast(values, tiny_slices, monkeypatch):
    df = values(*["hot"] * 30, "a", None, "unseen")
    encoder = CategoryCodes.fit(values("hot", "a", None), ["x"])
    broadcast_result = collect_sorted_rows(encoder.transform(df, {"x": "code"}))
    monkeypatch.setattr(salting, "MAX_BROADCAST_ROWS", 0)
    assert collect_sorted_rows(encoder.transform(df, {"x": "code"})) == broadcast_result


def test_padding_code_is_rejected(frame):
    with pytest.raises(DataCheckError):
        encoding.assert_no_padding_code(frame([(1, 0)], "a int, b int"), ["a", "b"])


def test_one_hot_drops_least_frequent_category(values):
    encoded_df = encoding.one_hot_columns(
        values("a", "b", "c", "new", None),
        values("c", "c", "b", "a", None, None),
        ["x"],
        spread=True,
    )
    assert collect_sorted_rows(encoded_df, "x", "x_hot", "x_arr_1") == [
        (None, [0, 0], 0),
        ("a", [0, 1], 1),
        ("b", [0, 0], 0),
        ("c", [1, 0], 0),
        ("new", [0, 0], 0),
    ]
    assert collect_sorted_rows(
        encoding.one_hot_columns(values("a"), values(None), ["x"])
    ) == [("a", [])]


def test_target_encoding_avoids_composite_key_collisions(frame):
    df = frame(
        [
            ("a", "bc", 1),
            ("a", "bc", 1),
            ("ab", "c", 0),
            ("a", None, 0),
            ("z", "z", None),
        ],
        "p string, q string, y int",
    )
    encoded_df = encoding.count_target_encode(
        df, df, {"pq": ["p", "q"]}, "y", smoothing=2, min_rows=2
    ).distinct()
    assert collect_sorted_rows(encoded_df.drop("y")) == [
        ("a", None, 0, 0),
        ("a", "bc", 2, 0.75),
        ("ab", "c", 1, 0),
        ("z", "z", 0, 0),
    ]


def test_other_class_without_train_rows_has_null_weight(frame):
    df = frame(
        [("b", True)] * 4 + [("a", True)] * 2 + [("c", False)],
        "label string, is_train boolean",
    )
    labels_df = (
        encoding.prepare_label(df, F.col("is_train"), "label", minimum=2)
        .drop("is_train")
        .distinct()
    )
    assert collect_sorted_rows(labels_df) == [
        ("a", 1, 1.5),
        ("b", 0, 0.75),
        ("other", 2, None),
    ]


def test_imputer_fits_on_non_missing_values(frame):
    df = frame(
        [(1.0, 2**62, None), (4.0, 1, None), (math.nan, None, None)],
        "a double, b long, c double",
    )
    assert Imputer.fit(df, median=["a", "c"], max_times={"b": 10}).fills == {
        "a": 2.5,
        "b": 10.0 * 2**62,
        "c": None,
    }


def test_constant_and_all_null_columns_standardise_to_zero(frame):
    train_df = frame([(0.1, None)] * 30, "constant double, empty double").repartition(7)
    scaler = Standardiser.fit(train_df, train_df.columns, sample_deviation=True)
    actual = collect_sorted_rows(
        scaler.transform(
            frame([(5.0, 5.0), (math.nan, None)], "constant double, empty double")
        )
    )
    assert actual == [(None, None), (0, 0)]
