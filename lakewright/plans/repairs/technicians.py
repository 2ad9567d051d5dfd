"""Technician performance profiles and machine familiarity features."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import all_of, all_not_null
from lakewright.functions.times import utc_time
from lakewright.models.text_encoder import Encoder, hashed_word_encoder, text_cosine
from lakewright.operators.aggregates import profile_workers
from lakewright.operators.quantiles import join_with_median_default
from lakewright.plans.repairs.tickets import parse_ticket_dates, load_tickets
from lakewright.storage.published import publish
from lakewright.storage.scratch import scratch_folder

# Number of tokens per phrase pooled by the default encoder.
PHRASE_TOKENS = 55


def profile_technicians(tickets: DataFrame) -> DataFrame:
    """Aggregate the given tickets into one profile row per technician."""
    mean_cols = {
        "mean_agility": "ticket_agility",
        "mean_minutes": "minutes_in_production",
    }
    return profile_workers(
        tickets, "technician", mean_cols, topic="fault_code", action="repair_actions"
    )


def technician_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each technician's mean repair duration, mean uptime, experience, action diversity and fault entropy."""
    return profile_technicians(load_tickets(spark, data_dir))


def technician_node_familiarity(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2023, 7, 1)
) -> DataFrame:
    """Count repairs before ``cutoff`` for each ticket's technician-machine pair. Unseen pairs get the median count."""
    tickets = load_tickets(spark, data_dir)
    join_keys = ["technician", "node_id"]
    prior_tickets = parse_ticket_dates(tickets).filter(
        all_not_null("technician") & (F.col("created_at") < utc_time(cutoff))
    )
    pair_counts = prior_tickets.groupBy(*join_keys).agg(
        F.count("*").alias("repairs_on_node")
    )
    return join_with_median_default(
        tickets, pair_counts, join_keys, "repairs_on_node"
    ).select("ticket_id", "seen", "repairs_on_node")


def text_pair_similarity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_encoder: Callable[[], Encoder] = partial(hashed_word_encoder, PHRASE_TOKENS),
) -> DataFrame:
    """Write and return the cosine similarity between each ticket's ``fault_component`` and ``technician_focus``."""
    text_cols = ["fault_component", "technician_focus"]
    both_have_words = all_of(F.col(name).rlike(r"[\p{L}\p{N}]") for name in text_cols)
    similarity = F.when(both_have_words, text_cosine(*text_cols, load_encoder)).alias(
        "similarity"
    )
    scores = load_tickets(spark, data_dir).select("ticket_id", *text_cols, similarity)
    return publish(scores, output or scratch_folder(spark, "similarity"))
