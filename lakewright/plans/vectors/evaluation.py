"""Evaluate the stored embeddings and class scores of a sequence model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null, bucket_label
from lakewright.functions.scores import info_nce, log_loss, reciprocal_rank
from lakewright.functions.vectors import argmax, cosine, is_vector
from lakewright.operators import metrics
from lakewright.operators.conformal import AdaptivePredictionSets, empirical_coverage
from lakewright.operators.salting import salted_join
from lakewright.plans.states.spells import explode_pair_members
from lakewright.plans.vectors.search import PREFIX_KEY, load_latest_vectors
from lakewright.sources.scans import load_table

CONFIDENCE_BANDS = ((0.7, "high"), (0.4, "medium"), (0.1, "low"))


def _load_scored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "spell_vectors").filter(
        is_vector("class_scores")
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per fault class, using the highest-scoring class as the prediction."""
    predictions = _load_scored_vectors(spark, data_dir).withColumn(
        "predicted", argmax("class_scores")
    )
    return metrics.classification_report(predictions, "fault_class", "predicted")


def confidence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's log loss and perplexity, by true-class probability band and overall."""
    true_class_prob = F.get("class_scores", F.col("fault_class")).cast("double")
    probabilities = (
        load_table(spark, data_dir, "spell_vectors")
        .select("eval_split", true_class_prob.alias("p"))
        .filter(F.col("p").between(0, 1))
    )
    bands = F.explode(
        F.array(bucket_label("p", CONFIDENCE_BANDS, "none"), F.lit("all"))
    )
    return metrics.perplexity_by(
        probabilities.withColumn("confidence_band", bands),
        ["eval_split", "confidence_band"],
        log_loss("p"),
    )


def conformal_sets(
    spark: SparkSession, data_dir: str, coverage: float = 0.9
) -> DataFrame:
    """Build a conformal prediction set of fault classes for each test spell at the target ``coverage``.

    :func:`conformal_coverage` reports the empirical coverage.
    """
    scored_vectors = _load_scored_vectors(spark, data_dir)
    predictor = AdaptivePredictionSets("class_scores", "fault_class", coverage)
    threshold = predictor.calibrate(
        scored_vectors.filter(F.col("eval_split") == "calibration")
    )
    prediction_sets = predictor.predict(
        scored_vectors.filter(F.col("eval_split") == "test"), threshold
    )
    return prediction_sets.select("vector_id", "prediction_set", "covered", "qhat")


def conformal_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the empirical coverage and mean size of the prediction sets."""
    return empirical_coverage(conformal_sets(spark, data_dir))


def contrastive_metrics(
    spark: SparkSession, data_dir: str, temperature: float = 1.0
) -> DataFrame:
    """Compute the reciprocal rank and InfoNCE loss per pair, where the positive is the query spell one step later.

    :func:`contrastive_split_means` reports the means per split.
    """
    members = explode_pair_members(load_table(spark, data_dir, "contrastive_pairs"))
    member_prefixes = members.withColumn(
        "sequence_length",
        F.try_add("sequence_length", (F.col("kind") != "query").cast("int")),
    )
    member_vectors = salted_join(
        member_prefixes,
        load_latest_vectors(spark, data_dir),
        PREFIX_KEY,
        scatter_by=["pair_id"],
    )
    query, positive, negative = (
        F.when(F.col("kind") == kind, F.col("embedding"))
        for kind in ("query", "positive", "negative")
    )
    pairs = member_vectors.groupBy("pair_id", "test_split").agg(
        F.max(query).alias("query"),
        F.max(positive).alias("positive"),
        F.collect_list(negative).alias("negatives"),
    )
    complete_pairs = pairs.filter(
        all_not_null("query", "positive") & (F.size("negatives") > 0)
    )
    negative_scores = F.sort_array(
        F.transform("negatives", lambda embedding: cosine("query", embedding))
    )
    scored_pairs = complete_pairs.withColumns(
        {
            "positive_score": cosine("query", "positive"),
            "negative_scores": negative_scores,
        }
    )
    return scored_pairs.select(
        "pair_id",
        "test_split",
        F.size("negative_scores").alias("negatives"),
        reciprocal_rank("positive_score", "negative_scores").alias("reciprocal_rank"),
        info_nce("positive_score", "negative_scores", temperature).alias("loss"),
    )


def contrastive_split_means(
    spark: SparkSession, data_dir: str, temperature: float = 1.0
) -> DataFrame:
    """Return the mean reciprocal rank and mean loss per split, to compare encoders and detect overfitting."""
    return (
        contrastive_metrics(spark, data_dir, temperature)
        .groupBy("test_split")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("reciprocal_rank").alias("mean_reciprocal_rank"),
            F.avg("loss").alias("mean_loss"),
        )
    )
