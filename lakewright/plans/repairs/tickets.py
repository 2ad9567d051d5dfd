"""Clean raw tickets, sessionise repairs into chains, and build dataset splits and sequences by machine."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null, log1p_label, fill_null
from lakewright.functions.json_text import is_json_array
from lakewright.functions.text import bool_text_to_int, contains_any_flag
from lakewright.functions.times import hours_between, parse_iso
from lakewright.functions.vectors import vector_or_null
from lakewright.operators.aggregates import entropy_by, first_per_key, flag_singletons
from lakewright.operators.checks import assert_disjoint
from lakewright.operators.ordered import OrderedGroups
from lakewright.operators.reshape import filter_rows
from lakewright.operators.running import (
    sessionise_events,
    joined_json_arrays,
    aggregate_chains,
)
from lakewright.operators.sampling import group_split
from lakewright.operators.sequences import augment_sequences, collect_sequences
from lakewright.sources.scans import load_table
from lakewright.storage.published import publish
from lakewright.storage.scratch import materialize, scratch_folder

TICKET_ORDER = ("created_at", "ticket_id")
ACTION_VECTOR_SIZE = 24
CHAIN_GAP = timedelta(hours=24)
SPLIT_SHARES = {"train": 0.85, "valid": 0.075, "test": 0.075}

# Repairs involving any of these parts are flagged as severe.
SEVERE_PARTS = ("Motherboard", "CPU", "GPU", "FPGA")


def parse_ticket_dates(tickets: DataFrame) -> DataFrame:
    """Parse ``created_date`` into a UTC ``created_at`` column and drop tickets where it is missing or invalid."""
    return tickets.withColumn("created_at", parse_iso("created_date")).filter(
        all_not_null("created_at")
    )


def load_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "repair_tickets")


def merge_repairs(
    tickets: DataFrame, extra_cols: Sequence[str] = (), with_actions: bool = False
) -> DataFrame:
    """Merge each chain of part replacements on a machine into one row, with ``extra_cols`` from its last ticket.

    Repairs filed under multiple ticket IDs are deduplicated. Chains with an unknown outcome are dropped.
    ``with_actions`` adds all ``actions`` of a chain as one JSON string, which grows with the chain length.
    """
    dedup_keys = ["node_id", "fault_code", "minutes_in_production", "repair_actions"]
    replacements = parse_ticket_dates(
        filter_rows(tickets, contains={"repair_actions": "Replace"})
    )
    node_groups = OrderedGroups.of(replacements, ["node_id"], TICKET_ORDER)
    valid_tickets = replacements.filter(is_json_array("repair_actions"))
    repairs = valid_tickets.select(
        *dedup_keys, *TICKET_ORDER, "first_seen", "root_caused", "censored", *extra_cols
    )
    sessionised = sessionise_events(
        first_per_key(repairs, dedup_keys, TICKET_ORDER), node_groups, CHAIN_GAP
    ).drop("chained")
    agg_exprs = {"severe": F.max(contains_any_flag("repair_actions", SEVERE_PARTS))}
    agg_exprs |= (
        {"actions": joined_json_arrays("repair_actions", TICKET_ORDER)}
        if with_actions
        else {}
    )
    chains = aggregate_chains(sessionised, ["node_id"], TICKET_ORDER, agg_exprs)
    derived_cols = {
        "minutes": fill_null("minutes_in_production", 0),
        "root_caused": bool_text_to_int("root_caused"),
        "device_age_hours": hours_between("first_seen", "created_at"),
    }
    return chains.filter(all_not_null("censored")).withColumns(derived_cols)


def split_by_machine(tickets: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``singleton`` and ``split`` columns, and assert that splits share no machines and no rows are lost.

    A fault that occurs only once for a SKU must appear in training, so its machine is assigned to the train split.
    """
    flagged_df = materialize(
        flag_singletons(tickets, ["fault_code", "sku_id"], "ticket_id")
    )
    split_df = materialize(
        group_split(
            flagged_df, "node_id", SPLIT_SHARES, seed, always_train=F.col("singleton")
        )
    )
    assert_disjoint(split_df, "node_id", "split", expected_rows=tickets.count())
    return split_df


def repair_chain_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive repairs at most 24 hours apart into one row, since only the last reflects the outcome."""
    return merge_repairs(load_tickets(spark, data_dir), with_actions=True).select(
        "ticket_id",
        "node_id",
        "chain_number",
        "chain_size",
        "created_at",
        "actions",
        "minutes",
        "severe",
        "root_caused",
        "device_age_hours",
    )


def node_disjoint_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tickets into train, validation and test sets by machine to prevent leakage between splits."""
    tickets = load_tickets(spark, data_dir).select(
        "ticket_id", "node_id", "fault_code", "sku_id"
    )
    return split_by_machine(tickets).select(
        "ticket_id", "node_id", "singleton", "split"
    )


def sequence_augmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full, reversed and two-step sliding-window ticket sequences per machine to augment training data."""
    tickets = parse_ticket_dates(load_tickets(spark, data_dir))
    sequences = augment_sequences(
        tickets, "node_id", TICKET_ORDER, outcome="minutes_in_production"
    )
    return sequences.select(
        "sequence_id", "slice_number", "step", "node_id", "sequence_type", "ticket_id"
    )


def repair_sequences(
    spark: SparkSession, data_dir: str, tickets_per_row: int | None = None
) -> DataFrame:
    """Return one row per machine with aligned arrays of ticket IDs, fault codes, features and labels.

    If a machine has too many tickets for one row, set ``tickets_per_row`` to split them into numbered chunks.
    """
    zero_vector = F.array_repeat(F.lit(0).cast("float"), ACTION_VECTOR_SIZE)
    action_vector = fill_null(
        vector_or_null("action_embedding", ACTION_VECTOR_SIZE), zero_vector
    )
    sequence_cols = {
        "ticket_ids": F.col("ticket_id"),
        "fault_codes": fill_null("fault_code", 0),
        "features": F.array_prepend(
            action_vector, fill_null("ticket_agility", 0).cast("float")
        ),
        "labels": log1p_label("minutes_in_production"),
    }
    return collect_sequences(
        parse_ticket_dates(load_tickets(spark, data_dir)),
        ["node_id"],
        TICKET_ORDER,
        sequence_cols,
        tickets_per_row,
    )


def sku_fault_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each SKU's fault code distribution. Zero means the SKU has a single fault code."""
    entropy_df = entropy_by(load_tickets(spark, data_dir), ["sku_id"], "fault_code")
    return entropy_df.withColumnsRenamed(
        {"rows": "tickets", "distinct_values": "fault_codes"}
    )


def fault_first_hops(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a lookup table mapping each fault code to its first fault path, by node and ticket order."""
    tickets = parse_ticket_dates(load_tickets(spark, data_dir)).filter(
        all_not_null("fault_code") & (F.col("top_fault_hops") != "")
    )
    first_tickets = first_per_key(tickets, ["fault_code"], ["node_id", *TICKET_ORDER])
    hops = first_tickets.select("fault_code", "top_fault_hops", "ticket_id")
    return publish(hops, output or scratch_folder(spark, "fault-hops"))
