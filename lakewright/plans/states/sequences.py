"""Encode each machine's state history as a fixed-length sequence."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null
from lakewright.operators.encoding import CategoryCodes
from lakewright.operators.ordered import group_size, ordered_scan, position
from lakewright.operators.quantiles import group_size_quantile
from lakewright.operators.sampling import group_split
from lakewright.operators.sequences import assert_padded, pad_sequences
from lakewright.plans.states.records import RECORD_ORDER, load_states
from lakewright.session import run_concurrently
from lakewright.storage.scratch import scratch_folder
from lakewright.storage.tables import VersionedFolder, write_folder

STATE_CODE_COLUMNS = {
    "from_state": "from_code",
    "to_state": "to_code",
    "sku_id": "sku_code",
    "cluster_type": "cluster_code",
}


class StateSteps(NamedTuple):
    """Encoded records with ``split`` and ``step`` columns, the fitted codes, and the training sequence length."""

    rows: DataFrame
    codes: CategoryCodes
    length: int


def encode_state_steps(
    states: DataFrame,
    folder: str,
    code_columns: Mapping[str, str],
    length_quantile: float = 0.95,
    seed: int = 42,
) -> StateSteps:
    """Number each machine's records, encode the columns in ``code_columns``, and save the codes in ``folder``.

    The sequence length is the given quantile of per-machine record counts in the train split,
    so that a few very long histories do not cause excessive padding in all other sequences.
    """
    valid_states = states.filter(all_not_null("node_id")).select(
        "node_id", *RECORD_ORDER, *code_columns
    )
    records = group_split(valid_states, "node_id", {"train": 0.9, "test": 0.1}, seed)
    train = records.filter(F.col("split") == "train")
    measures = {"step": position(), "sequence_length": group_size()}
    codes, max_length, steps = run_concurrently(
        states.sparkSession,
        lambda: CategoryCodes.fit(train, list(code_columns), folder),
        lambda: group_size_quantile(
            train.select("node_id", "record_id").distinct(),
            ["node_id"],
            length_quantile,
        ),
        lambda: ordered_scan(
            records, ["node_id"], RECORD_ORDER, measures, drop_copies=True
        ),
    )
    return StateSteps(
        codes.transform(steps, code_columns).drop("from_ts", *code_columns),
        codes,
        max_length,
    )


def write_padded_sequences(
    states: DataFrame, folder: str, length_quantile: float = 0.95, seed: int = 42
) -> DataFrame:
    """Write and return the padded ``sequences``, partitioned by split, and save their ``codes`` alongside them."""
    encoded, _, max_length = encode_state_steps(
        states, f"{folder}/codes", STATE_CODE_COLUMNS, length_quantile, seed
    )
    padded = pad_sequences(
        encoded,
        max_length,
        carried=["node_id", "split"],
        fills=dict.fromkeys(STATE_CODE_COLUMNS.values(), 0),
    )
    saved_sequences = write_folder(
        padded, f"{folder}/sequences", partition_by=["split"]
    )
    assert_padded(saved_sequences, ["node_id"], max_length)
    return saved_sequences


def padded_state_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an encoded, fixed-length state sequence and padding mask per machine, split into train and test."""
    with VersionedFolder(
        spark, output or scratch_folder(spark, "state-sequences")
    ).new_version() as folder:
        padded = write_padded_sequences(load_states(spark, data_dir), folder)
    return padded.select(
        "node_id", "step", "split", "record_id", "mask", *STATE_CODE_COLUMNS.values()
    )
