"""Point-in-time machine, technician and fault history features for each ticket.

The ``continue_*`` functions take tickets with a ``created_at`` column and save their running
aggregates to the ``state`` path. With ``resume``, they start from the previously saved state.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null, fill_null
from lakewright.functions.times import hours_between, parse_iso
from lakewright.operators import running
from lakewright.operators.ordered import OrderedGroups, position, previous
from lakewright.plans.repairs.tickets import (
    TICKET_ORDER,
    parse_ticket_dates,
    load_tickets,
)
from lakewright.session import run_concurrently
from lakewright.storage.scratch import scratch_folder
from lakewright.storage.tables import VersionedFolder

MACHINE_FAULT_KEYS = ("node_id", "fault_code")

# A function that takes tickets and an optional ``saved`` state.
Step = Callable[..., DataFrame]


def device_history(tickets: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """Add ``repair_number``, ``fault_number``, ``previous_end`` and ``hours_since_repair``.

    ``saved`` is the :func:`device_state` of earlier tickets to resume from.
    """
    node_groups = OrderedGroups.of(tickets, ["node_id"], TICKET_ORDER)
    df = node_groups.scan(
        tickets,
        {
            "repair_number": position(),
            "previous_end": previous(parse_iso("work_end_date")),
        },
    )
    df = node_groups.divided_by(tickets, ["fault_code"]).scan(
        df, {"fault_number": position()}
    )
    if saved is not None:
        agg_exprs = [
            F.sum("saved_count").alias("saved_count"),
            F.max("last_ticket")["work_end"].alias("_last_end"),
        ]
        df = df.withColumn("_is_first", F.col("repair_number") == 1)
        df = running.resume_count(
            df, ["node_id"], "repair_number", saved.groupBy("node_id").agg(*agg_exprs)
        )
        df = running.resume_count(
            df, MACHINE_FAULT_KEYS, "fault_number", saved.drop("last_ticket")
        )
        previous_end = F.when(F.col("_is_first"), F.col("_last_end")).otherwise(
            F.col("previous_end")
        )
        df = df.withColumn("previous_end", previous_end).drop("_is_first", "_last_end")
    return df.withColumn(
        "hours_since_repair",
        fill_null(hours_between("previous_end", "created_at"), 0.0),
    )


def device_state(tickets: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """Return the ticket count and latest ticket per machine and fault. Sum ``saved_count`` for a machine's total."""
    ticket_struct = F.struct(
        *TICKET_ORDER, parse_iso("work_end_date").alias("work_end")
    )
    df = tickets.select(
        *MACHINE_FAULT_KEYS,
        F.lit(1).cast("long").alias("saved_count"),
        ticket_struct.alias("last_ticket")
    )
    df = df if saved is None else df.unionByName(saved)
    return df.groupBy(*MACHINE_FAULT_KEYS).agg(
        F.sum("saved_count").alias("saved_count"),
        F.max("last_ticket").alias("last_ticket"),
    )


def _compute_incremental_features(
    tickets: DataFrame, state: str, resume: bool, feature_fn: Step, state_fn: Step
) -> DataFrame:
    spark = tickets.sparkSession
    state_store = VersionedFolder(spark, state)
    saved = state_store.read() if resume else None
    features, _ = run_concurrently(
        spark,
        lambda: feature_fn(tickets, saved=saved),
        lambda: state_store.publish(state_fn(tickets, saved=saved)),
    )
    return features


def continue_device_history(
    tickets: DataFrame, state: str, resume: bool = False
) -> DataFrame:
    """Add the :func:`device_history` columns."""
    return _compute_incremental_features(
        tickets, state, resume, device_history, device_state
    )


def continue_agility(tickets: DataFrame, state: str, resume: bool = False) -> DataFrame:
    """Add the count and mean of the technician's prior repair durations."""
    column_args = {"keys": ["technician"], "value": "ticket_agility"}
    feature_fn = partial(running.running_mean_before, order=TICKET_ORDER, **column_args)
    assigned_tickets = tickets.filter(all_not_null("technician"))
    return _compute_incremental_features(
        assigned_tickets,
        state,
        resume,
        feature_fn,
        partial(running.mean_state, **column_args),
    )


def continue_usual_repairs(
    tickets: DataFrame, state: str, resume: bool = False
) -> DataFrame:
    """Return the most frequent prior repair for each ticket's SKU and fault as ``usual_actions`` and ``times_used``."""
    keys = ["sku_id", "fault_code"]
    column_args = {"keys": keys, "order": TICKET_ORDER, "value": "repair_actions"}
    valid_tickets = tickets.filter(all_not_null(*keys)).select(
        *keys, *TICKET_ORDER, "repair_actions"
    )
    steps = partial(running.running_mode_before, **column_args), partial(
        running.mode_state, **column_args
    )
    action_modes = _compute_incremental_features(valid_tickets, state, resume, *steps)
    return action_modes.select(
        "ticket_id", F.col("usual_value").alias("usual_actions"), "times_used"
    )


def device_history_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return machine history features for each ticket. Missing device ages are imputed with the maximum age."""
    tickets = parse_ticket_dates(load_tickets(spark, data_dir)).withColumn(
        "age", hours_between("first_seen", "created_at")
    )
    features = continue_device_history(
        tickets, output or scratch_folder(spark, "device-state")
    )
    device_age = fill_null("age", tickets.agg(F.max("age")).scalar()).alias(
        "device_age_hours"
    )
    return features.select(
        "ticket_id",
        "node_id",
        "repair_number",
        "fault_number",
        "previous_end",
        "hours_since_repair",
        device_age,
    )


def technician_running_agility(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the technician's running mean repair duration, excluding the current ticket to prevent leakage."""
    features = continue_agility(
        parse_ticket_dates(load_tickets(spark, data_dir)),
        output or scratch_folder(spark, "agility-state"),
    )
    return features.select("ticket_id", "technician", "earlier_values", "mean_before")


def usual_repair_before(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the most frequent prior repair for each ticket's SKU and fault, as a recommender baseline."""
    return continue_usual_repairs(
        parse_ticket_dates(load_tickets(spark, data_dir)),
        output or scratch_folder(spark, "repair-counts"),
    )
