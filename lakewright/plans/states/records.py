"""Per-record features and profiles of the state log, the largest table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakewright.functions.json_text import json_items_to_text
from lakewright.functions.text import array_to_text
from lakewright.models.text_encoder import Encoder, embed_text, hashed_word_encoder
from lakewright.operators.aggregates import collapse_rare
from lakewright.operators.profiling import estimate_cardinalities
from lakewright.operators.running import salted_cumsum
from lakewright.sources.scans import load_table
from lakewright.storage.scratch import materialize

RECORD_ORDER = ("from_ts", "record_id")

# Placeholder value that marks an empty hardware log.
EMPTY_LOG_PLACEHOLDER = "Sentinel Value"

# Fault lists that occur in less than this fraction of records are collapsed into "Other".
RARE_FAULT_SHARE = 0.0001


def load_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the state log. Rows with the same ``record_id`` are duplicates."""
    return load_table(spark, data_dir, "node_states")


def skewed_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's running total of minutes, using salting because the default machine ID is a hot key."""
    totals = salted_cumsum(
        load_states(spark, data_dir),
        ["node_id"],
        ["from_ts"],
        "duration_minutes",
        "running_minutes",
    )
    return totals.select("record_id", "node_id", "from_ts", "running_minutes")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to choose encodings when exact distinct counts are too expensive."""
    return estimate_cardinalities(load_states(spark, data_dir))


def rare_fault_lists(
    spark: SparkSession, data_dir: str, min_share: float = RARE_FAULT_SHARE
) -> DataFrame:
    """Convert each record's fault list to a single category, collapsing rare lists into ``Other``."""
    faults = load_states(spark, data_dir).select(
        "record_id", array_to_text("repeated_fault_codes").alias("fault_list")
    )
    return collapse_rare(materialize(faults.distinct()), "fault_list", min_share)


def event_log_embedding(
    spark: SparkSession,
    data_dir: str,
    load_encoder: Callable[[], Encoder] = hashed_word_encoder,
) -> DataFrame:
    """Flatten each record's hardware log to text and embed it as input for a sequence model."""
    logs = load_states(spark, data_dir).select("record_id", "log_entries").distinct()
    texts = logs.select(
        "record_id",
        json_items_to_text("log_entries", EMPTY_LOG_PLACEHOLDER).alias("log_text"),
    )
    return texts.withColumn("embedding", embed_text("log_text", load_encoder))
