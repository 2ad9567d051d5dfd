"""Jobs on spells: the state records of one continuous period in which a machine was out of service."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null, map_values, fill_null
from lakewright.functions.json_text import parse_json_array
from lakewright.operators import sampling
from lakewright.operators.ordered import (
    differs_from_previous,
    group_size,
    last_non_null,
    ordered_scan,
    position,
)
from lakewright.operators.sequences import prefixes_until, lookup_sequence_prefixes
from lakewright.plans.states.records import RECORD_ORDER, load_states
from lakewright.sources.scans import load_table
from lakewright.storage.scratch import materialize

SPELL_KEY = ("node_id", "spell_number")

# Status codes in the ``repeat_offender`` column.
WARNED, REPEAT_OFFENDER = 1, 2
MAX_OFFENDER_SPELL_LENGTH = 23


def select_spell_records(states: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the spell key, sort columns and ``columns`` from records that belong to a spell, keeping duplicates."""
    return states.filter(all_not_null(*SPELL_KEY)).select(
        *SPELL_KEY, *RECORD_ORDER, *columns
    )


def extract_offender_prefixes(records: DataFrame) -> DataFrame:
    """Return the spell prefixes that lead to a transition from warned to repeat offender.

    ``stage`` 1 ends just before the transition, and ``stage`` 2 includes it.
    """
    statuses = (WARNED, REPEAT_OFFENDER)
    return prefixes_until(
        records.distinct(),
        SPELL_KEY,
        RECORD_ORDER,
        "repeat_offender",
        statuses,
        REPEAT_OFFENDER,
        MAX_OFFENDER_SPELL_LENGTH,
    )


def explode_pair_members(pairs: DataFrame) -> DataFrame:
    """Explode pairs into one row per member: ``member_number`` 0 is the query, 1 the positive, the rest negatives."""
    query_spell = F.struct(
        F.col("node_id").alias("NodeId"), F.col("spell_number").alias("SpellNumber")
    )
    negatives = fill_null(
        parse_json_array(
            "negative_examples", "struct<NodeId: string, SpellNumber: int>"
        ),
        F.array(),
    )
    members = pairs.select(
        "*",
        F.posexplode(F.concat(F.array(query_spell, query_spell), negatives)).alias(
            "member_number", "spell"
        ),
    )
    kind = fill_null(
        map_values("member_number", {0: "query", 1: "positive"}), "negative"
    ).alias("kind")
    key_columns = [
        F.col("spell.NodeId").alias("node_id"),
        F.col("spell.SpellNumber").alias("spell_number"),
    ]
    return members.select(
        "pair_id", "test_split", "sequence_length", "member_number", kind, *key_columns
    )


def join_member_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Join each pair member to its spell's first ``sequence_length + 1`` records, dropping the last for the query."""
    members = materialize(
        explode_pair_members(pairs).withColumn(
            "head_length", F.col("sequence_length").cast("long") + 1
        )
    )
    prefix_length = F.greatest(
        F.size("records") - (F.col("kind") == "query").cast("int"), F.lit(0)
    )
    return lookup_sequence_prefixes(
        members, records, SPELL_KEY, RECORD_ORDER
    ).withColumn("records", F.slice("records", 1, prefix_length))


def spell_step_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's step, spell length, forward-filled fault code and offender status change flag."""
    features = {
        "step": position(),
        "spell_length": group_size(),
        "last_fault_code": last_non_null("fault_code"),
        "offender_changed": differs_from_previous("repeat_offender"),
    }
    records = select_spell_records(
        load_states(spark, data_dir), "fault_code", "repeat_offender"
    )
    steps = ordered_scan(records, SPELL_KEY, RECORD_ORDER, features, drop_copies=True)
    return steps.select("record_id", *features).withColumn(
        "offender_changed", F.col("offender_changed").cast("int")
    )


def repeat_offender_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sequences ending just before and at the transition to repeat offender, to learn what triggers it."""
    prefixes = extract_offender_prefixes(
        select_spell_records(
            load_states(spark, data_dir), "repeat_offender", "fault_code"
        )
    )
    last_fault = F.element_at("records", -1)["fault_code"].alias("fault_code")
    return prefixes.select(
        *SPELL_KEY,
        "stage",
        "sequence_length",
        F.col("records.record_id").alias("record_ids"),
        last_fault
    )


def contrastive_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query, positive and negative sequences referenced by each contrastive training pair."""
    pairs = load_table(spark, data_dir, "contrastive_pairs")
    members = join_member_records(
        pairs, select_spell_records(load_states(spark, data_dir), "to_state")
    )
    sequence_columns = [
        F.col("records.record_id").alias("record_ids"),
        F.col("records.to_state").alias("to_states"),
    ]
    return members.select(
        "pair_id", "member_number", "kind", *SPELL_KEY, *sequence_columns
    )


def curriculum_sample(
    spark: SparkSession, data_dir: str, epochs: int = 10, seed: int = 42
) -> DataFrame:
    """Sample training pairs for each epoch, shifting gradually from easy to hard examples.

    :func:`curriculum_draw_counts` reports the sample count per difficulty level.
    """
    train_pairs = load_table(spark, data_dir, "contrastive_pairs").filter(
        F.col("test_split") == "train"
    )
    return sampling.curriculum_sample(
        train_pairs, "curriculum", "pair_id", epochs, seed
    )


def curriculum_draw_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sampled pairs per epoch and difficulty level, to size the training schedule."""
    return sampling.curriculum_counts(curriculum_sample(spark, data_dir), "curriculum")
