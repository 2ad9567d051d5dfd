"""Classify ticket faults from technician notes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null
from lakewright.models.naive_bayes import NaiveBayes
from lakewright.operators.sampling import group_split
from lakewright.plans.repairs.tickets import load_tickets
from lakewright.storage.filesystem import save_json
from lakewright.storage.published import PublishedTable
from lakewright.storage.scratch import scratch_folder
from lakewright.storage.tables import write_folder


def classify_tickets(
    tickets: DataFrame,
    output: str,
    label: str,
    texts: Sequence[str],
    categories: Sequence[str] = (),
    numbers: Sequence[str] = (),
    seed: int = 42,
) -> DataFrame:
    """Train a ``label`` classifier on 80% of machines and publish each ticket's ``split`` and ``predicted`` label.

    Accuracy on the labelled tickets of the held-out machines is saved to ``_report.json`` in the table folder.
    """
    split_df = group_split(tickets, "node_id", {"train": 0.8, "test": 0.2}, seed)
    model = NaiveBayes.fit(
        split_df.filter(F.col("split") == "train"), label, texts, categories, numbers
    )
    predictions = model.predict(split_df, ["ticket_id"], "predicted")
    table = PublishedTable(tickets.sparkSession, output)
    with table.replacing() as folder:
        output_df = write_folder(
            predictions.select("ticket_id", "node_id", "split", label, "predicted"),
            folder,
        )
        test_df = output_df.filter((F.col("split") == "test") & all_not_null(label))
        accuracy = F.avg(F.col(label).eqNullSafe(F.col("predicted")).cast("int")).alias(
            "accuracy"
        )
        report = test_df.agg(F.count("*").alias("test_rows"), accuracy).first()
        save_json(table.spark, f"{folder}/_report.json", report.asDict())
    return table.read()


def ticket_text_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each ticket's fault code from its free text, SKU and repair duration, to route uncoded tickets."""
    predictions = classify_tickets(
        load_tickets(spark, data_dir),
        output or scratch_folder(spark, "ticket-faults"),
        label="fault_code",
        texts=["fault_component", "technician_focus"],
        categories=["sku_id"],
        numbers=["ticket_agility"],
    )
    return predictions.withColumnRenamed("predicted", "predicted_code")
