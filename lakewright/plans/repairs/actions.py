"""Features derived from repair action text embeddings generated by an external model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null
from lakewright.functions.vectors import truncate_vector, vector_or_null
from lakewright.models.clustering import Clusters
from lakewright.operators.vectors import fill_vector, impute_vectors
from lakewright.plans.repairs.tickets import ACTION_VECTOR_SIZE, load_tickets
from lakewright.storage.filesystem import save_json
from lakewright.storage.scratch import materialize, scratch_folder
from lakewright.storage.tables import VersionedFolder, write_folder


def _with_validated_vector(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn(
        "action_vector", vector_or_null("action_embedding", ACTION_VECTOR_SIZE)
    )


def deduplicate_actions(tickets: DataFrame) -> DataFrame:
    """Return one row per action text, with its ``tickets`` count and the first valid vector by ``ticket_id``."""
    first_vector = F.min_by(
        "action_vector", F.when(all_not_null("action_vector"), F.col("ticket_id"))
    )
    by_action = _with_validated_vector(
        tickets.filter(all_not_null("repair_actions"))
    ).groupBy("repair_actions")
    return by_action.agg(
        F.count("*").alias("tickets"), first_vector.alias("action_vector")
    )


def mean_action_vector(tickets: DataFrame) -> list[float] | None:
    """Compute the mean vector over distinct action texts, so frequent repairs do not bias imputation."""
    return fill_vector(deduplicate_actions(tickets), "action_vector")


def with_action_vectors(
    tickets: DataFrame, fill_value: list[float] | None, size: int = 256
) -> DataFrame:
    """Add ``action_vector``, truncated to ``size`` dimensions, and flag rows that use ``fill_value`` as ``imputed``."""
    imputed = impute_vectors(
        _with_validated_vector(tickets), "action_vector", fill_value
    )
    return imputed.withColumn(
        "action_vector", truncate_vector("action_vector", size)
    ).drop("action_embedding")


def action_vector_impute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a truncated, mean-imputed action vector per ticket, and save the mean for use on new data."""
    tickets = load_tickets(spark, data_dir)
    mean_vector = mean_action_vector(tickets)
    with VersionedFolder(
        spark, output or scratch_folder(spark, "action-fill")
    ).new_version() as folder:
        save_json(spark, f"{folder}/fill_vector.json", mean_vector)
    return with_action_vectors(tickets, mean_vector, size=8).select(
        "ticket_id", "imputed", "action_vector"
    )


def action_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster action texts into repair categories, and save the model, its silhouette score and the labels."""
    actions = materialize(deduplicate_actions(load_tickets(spark, data_dir)))
    model = Clusters.fit(actions, "action_vector")
    with VersionedFolder(
        spark, output or scratch_folder(spark, "action-clusters")
    ).new_version() as folder:
        model.save(spark, f"{folder}/model.npz")
        save_json(
            spark,
            f"{folder}/report.json",
            {"clusters": model.noise_label, "silhouette": model.silhouette},
        )
        return write_folder(
            model.assign(actions, "action_vector").drop("action_vector"),
            f"{folder}/labels",
        )
