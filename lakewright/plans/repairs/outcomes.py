"""Predict post-repair uptime and measure its correlation with repair duration."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import (
    all_not_null,
    expm1_label,
    log1p_label,
    fill_null,
)
from lakewright.functions.json_text import parse_json_array
from lakewright.operators.checks import require
from lakewright.operators.kendall import kendall_tau_b
from lakewright.operators.metrics import regression_errors
from lakewright.operators.partitioning import spread
from lakewright.operators.salting import salted_lookup
from lakewright.operators.sampling import group_split
from lakewright.plans.repairs.tickets import load_tickets
from lakewright.session import run_concurrently
from lakewright.storage.filesystem import save_json
from lakewright.storage.scratch import materialize, scratch_folder
from lakewright.storage.tables import VersionedFolder, read_folder, write_folder


def repair_terms() -> Column:
    """Build an array of feature terms available when a repair is chosen. Fault-action interactions matter most."""

    def build_term(prefix: str, *parts: Column) -> Column:
        return F.concat_ws("|", F.lit(prefix), *[part.cast("string") for part in parts])

    def build_action_terms(step: Column) -> Column:
        action = step["Action"]
        part = step["Component"]
        fault = F.col("fault_code")
        is_faulty_part = F.contains(F.lower("fault_component"), F.lower(part))
        return F.array(
            build_term("action", action, is_faulty_part),
            build_term("part", fault, part),
            build_term("remedy", fault, action, part),
        )

    steps = fill_null(
        parse_json_array("repair_actions", "struct<Action: string, Component: string>"),
        F.array(),
    )
    return F.concat(
        F.array(build_term("fault", F.col("fault_code"))),
        F.flatten(F.transform(steps, build_action_terms)),
    )


@dataclass(frozen=True)
class OutcomeModel:
    """A ridge regression on fault and action terms, plus a per-SKU effect.

    SKU cardinality grows with the fleet, so SKU effects are stored in a table of smoothed mean residuals.
    """

    regression: PipelineModel
    sku_effects: DataFrame

    @staticmethod
    def fit(train: DataFrame, folder: str, prior_rows: float = 10.0) -> None:
        """Fit ``label`` on ``terms`` and ``sku_id``. Weights with about ``prior_rows`` samples are shrunk by half."""
        row_count, label_stddev = train.agg(F.count("*"), F.stddev("label")).first()
        require(row_count > 0, "there are no labelled rows to train on")
        vectorizer = CountVectorizer(
            inputCol="terms", outputCol="features", vocabSize=2**31 - 1, binary=True
        )
        ridge = LinearRegression(
            regParam=prior_rows * (label_stddev or 0.0) / row_count,
            standardization=False,
            maxIter=15,
            solver="l-bfgs",
        )
        regression = Pipeline(stages=[vectorizer, ridge]).fit(train)
        effect = (
            F.sum(F.col("label") - F.col("prediction")) / (F.count("*") + prior_rows)
        ).alias("sku_effect")
        run_concurrently(
            train.sparkSession,
            lambda: regression.save(f"{folder}/model"),
            lambda: write_folder(
                regression.transform(train).groupBy("sku_id").agg(effect),
                f"{folder}/sku_effects",
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "OutcomeModel":
        return cls(
            PipelineModel.load(f"{folder}/model"),
            read_folder(spark, f"{folder}/sku_effects"),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Unseen terms and SKUs contribute zero."""
        join_options = {
            "nulls_match": True,
            "scatter_by": ["ticket_id"],
            "table_rows": self.sku_effects.count(),
        }
        with_effects = salted_lookup(
            df, self.sku_effects, ["sku_id"], {"sku_effect": 0}, **join_options
        )
        scored = self.regression.transform(with_effects)
        return scored.withColumn(
            "prediction", F.col("prediction") + F.col("sku_effect")
        ).drop("features", "sku_effect")


def _evaluate_test_set(test_df: DataFrame) -> dict[str, float | None]:
    correlation = kendall_tau_b(test_df, ["split"], "prediction", "label").first()
    errors = regression_errors(test_df, [], "label", "prediction").first()
    return {
        "mean_absolute_error": errors.mae,
        "kendall_tau_b": correlation.tau_b if correlation else None,
    }


def repair_outcome_regression(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict post-repair uptime and save the model, scores and an evaluation report on held-out machines."""
    labelled_tickets = spread(
        load_tickets(spark, data_dir).filter(F.col("minutes_in_production") >= 0)
    )
    dataset = group_split(
        labelled_tickets, "node_id", {"train": 0.85, "test": 0.15}, seed=42
    ).select(
        "ticket_id",
        "node_id",
        "split",
        "sku_id",
        log1p_label("minutes_in_production").alias("label"),
        repair_terms().alias("terms"),
    )
    dataset = materialize(dataset)
    with VersionedFolder(
        spark, output or scratch_folder(spark, "outcome-model")
    ).new_version() as folder:
        OutcomeModel.fit(dataset.filter(F.col("split") == "train"), folder)
        scored = (
            OutcomeModel.load(spark, folder).predict(dataset).drop("terms", "sku_id")
        )
        scores = write_folder(
            scored.withColumn("predicted_minutes", expm1_label("prediction")),
            f"{folder}/scores",
        )
        save_json(
            spark,
            f"{folder}/report.json",
            _evaluate_test_set(scores.filter(F.col("split") == "test")),
        )
    return scores


def rank_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau-b between repair duration and post-repair uptime for each SKU."""
    tickets = load_tickets(spark, data_dir).filter(all_not_null("sku_id"))
    correlations = kendall_tau_b(
        tickets, ["sku_id"], "ticket_agility", "minutes_in_production"
    )
    return correlations.withColumnRenamed("rows", "tickets")
