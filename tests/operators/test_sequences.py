import pytest

from lakewright.operators import sequences
from lakewright.operators.checks import DataCheckError
from tests.support import get_query_plan, collect_sorted_rows


@pytest.fixture
def steps(frame):
    def build_steps(**flags_by_key):
        rows = [
            (key, step, flag, len(flags))
            for key, flags in flags_by_key.items()
            for step, flag in enumerate(flags, 1)
        ]
        return frame(rows, "key string, step int, flag int, sequence_length int")

    return build_steps


def test_collect_sequences_splits_long_sequences_into_parts(steps):
    parts_df = sequences.collect_sequences(
        steps(a=[5, None, 3], b=[1]),
        ["key"],
        ["step"],
        {"flags": "flag"},
        rows_per_part=2,
    )
    assert collect_sorted_rows(parts_df) == [
        ("a", 0, 2, [5, None]),
        ("a", 1, 1, [3]),
        ("b", 0, 1, [1]),
    ]


def test_augmentation_requires_outcome_to_reverse_and_longer_sequence_to_slice(steps):
    df = steps(
        a=[1, 2, 3, 4], b=[1, -1, None], c=[7], d=[None, None]
    ).withColumnRenamed("step", "at")
    augmentations = [sequences.INVERTED, sequences.WINDOW_SLICE]
    augmented_df = sequences.augment_sequences(
        df, "key", ["at"], "flag", slice_length=3, kinds=augmentations
    )
    sequences_df = sequences.collect_sequences(
        augmented_df, ["sequence_id", "slice_number"], ["step"], {"flags": "flag"}
    )
    assert collect_sorted_rows(sequences_df.drop("sequence_length")) == [
        ("a_inverted", 0, [4, 3, 2, 1]),
        ("a_window_slice", 1, [1, 2, 3]),
        ("a_window_slice", 2, [2, 3, 4]),
    ]


def test_sequences_are_truncated_or_padded_to_fixed_length(steps):
    padded_df = sequences.pad_sequences(
        steps(a=[7, 8, 9], b=[None]), 2, carried=["key"], fills={"flag": 0}
    )
    assert collect_sorted_rows(padded_df) == [
        ("a", 1, True, 7),
        ("a", 2, True, 8),
        ("b", 1, True, None),
        ("b", 2, False, 0),
    ]
    sequences.assert_padded(padded_df, ["key"], 2)
    with pytest.raises(DataCheckError):
        sequences.assert_padded(padded_df, ["key"], 3)


def test_prefixes_end_at_first_stop_value(steps):
    df = steps(
        usual=[None, 1, 2, 2],
        stop_first=[2, 1],
        unwarned=[0, 2],
        too_long=[1, 2, 0, 0, 0],
    ).repartition(2)
    prefixes_df = sequences.prefixes_until(
        df, ["key"], ["step"], "flag", required=[1, 2], stop_value=2, max_rows=4
    )
    assert collect_sorted_rows(prefixes_df.select("key", "stage", "records.step")) == [
        ("stop_first", 2, [1]),
        ("usual", 1, [1, 2]),
        ("usual", 2, [1, 2, 3]),
    ]
    assert "row_number(), 5, Partial" in get_query_plan(prefixes_df)


def test_prefix_lookup_respects_requested_length(frame, steps):
    requests_df = frame(
        [("a", -1), ("a", 2), ("a", 2**40), ("unknown", 1), (None, 1)],
        "key string, head_length long",
    )
    records_df = steps(a=[7, None, 9])
    prefixes_df = sequences.lookup_sequence_prefixes(
        requests_df, records_df.union(records_df), ["key"], ["step"]
    )
    actual = [
        row[-1]
        for row in collect_sorted_rows(
            prefixes_df.select("key", "head_length", "records.flag")
        )
    ]
    assert actual == [[], [], [7, None], [7, None, 9], []]
