import math

import pytest
from pyspark.sql import functions as F

from lakewright.operators import aggregates, sampling, vectors
from lakewright.operators.checks import DataCheckError, assert_disjoint
from tests.support import collect_sorted_rows


@pytest.fixture
def rows(frame):
    return frame(
        list(enumerate(["b", "b", None, "a", "b", "a", "c"])), "id int, key string"
    )


def test_selects_latest_top_n_and_singleton_rows(rows):
    assert collect_sorted_rows(aggregates.latest_per_key(rows, ["key"], ["id"])) == [
        (2, None),
        (4, "b"),
        (5, "a"),
        (6, "c"),
    ]
    assert collect_sorted_rows(
        aggregates.top_n_per_key(rows, [], [F.desc("id")], 2, "rank")
    ) == [(5, "a", 2), (6, "c", 1)]
    assert collect_sorted_rows(
        aggregates.flag_singletons(rows, ["key"], "id").filter("singleton"), "key"
    ) == [(None,), ("c",)]


def test_values_are_indexed_by_first_occurrence(rows):
    indexed_df = aggregates.index_by_first_occurrence(rows, "key", "id", "place")
    assert [index for _, index in collect_sorted_rows(indexed_df, "id", "place")] == [
        0,
        0,
        1,
        2,
        0,
        2,
        3,
    ]


@pytest.mark.parametrize("minimum, kept", [(0.5, {"b"}), (2, {"a", "b"})])
def test_rare_values_are_collapsed_by_fraction_or_count(rows, minimum, kept):
    assert {
        key
        for _, key in collect_sorted_rows(
            aggregates.collapse_rare(rows, "key", minimum)
        )
    } == kept | {"Other", None}


def test_entropy_of_constant_and_uniform_distributions(frame):
    values = (
        [("same", 1)] * 7
        + [("even", value) for value in (1, 2, 3)] * 7
        + [("even", None), (None, 1)]
    )
    actual = collect_sorted_rows(
        aggregates.entropy_by(frame(values, "key string, value int"), ["key"], "value")
    )
    assert actual == [("even", 21, 3, pytest.approx(math.log(3))), ("same", 7, 1, 0)]


def test_samples_do_not_depend_on_partitioning(spark):
    sample = collect_sorted_rows(
        sampling.sample_rows(spark.range(4_000), 0.25, ["id"], seed=1)
    )
    assert len(sample) == pytest.approx(1_000, abs=110)
    assert (
        collect_sorted_rows(
            sampling.sample_rows(
                spark.range(4_000).repartition(3), 0.25, ["id"], seed=1
            )
        )
        == sample
    )


@pytest.mark.parametrize("rate", [0.3, 900])
def test_sampling_with_replacement_yields_poisson_counts(spark, rate):
    counts_df = (
        sampling.sample_rows(
            spark.range(3_000), rate, ["id"], seed=1, with_replacement=True
        )
        .groupBy("id")
        .count()
    )
    mean, second_moment = counts_df.agg(
        F.sum("count") / 3_000, F.sum(F.col("count") ** 2) / 3_000
    ).first()
    assert (mean, second_moment - mean**2) == pytest.approx((rate, rate), rel=0.12)


def test_split_validation_rejects_leakage_and_missing_rows(frame):
    df = frame([(1, "train"), (1, "test"), (2, "test")], "machine int, split string")
    with pytest.raises(DataCheckError, match="more than one split"):
        assert_disjoint(df, "machine", "split")
    with pytest.raises(DataCheckError, match="instead of 3"):
        assert_disjoint(
            df.filter("split = 'test'"), "machine", "split", expected_rows=3
        )


def test_imputation_leaves_null_when_all_vectors_are_null(frame):
    df = frame([(None,)], "v array<float>")
    assert collect_sorted_rows(
        vectors.impute_vectors(df, "v", vectors.fill_vector(df, "v"))
    ) == [(None, True)]
