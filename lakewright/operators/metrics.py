"""Model evaluation metrics, computed as grouped aggregations over predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null, safe_divide
from lakewright.functions.scores import token_overlap
from lakewright.functions.text import ascii_words
from lakewright.operators.joins import lookup
from lakewright.operators.profiling import build_column_structs
from lakewright.operators.quantiles import interpolated_quantile
from lakewright.storage.scratch import materialize

FORECAST_METRICS = ("mae", "rmse", "mape", "smape", "pinball", "mase")


def classification_report(
    df: DataFrame, label_col: str, prediction_col: str, mask: Column | None = None
) -> DataFrame:
    """Return support, precision, recall and F1 per class (keyed by ``label_col``), with the overall accuracy.

    Rows with a null label or prediction, or excluded by ``mask``, are ignored. Undefined ratios are 0.
    """
    valid_df = df.filter(
        all_not_null(label_col, prediction_col)
        & (F.lit(True) if mask is None else mask)
    )
    confusion_df = valid_df.groupBy(label_col, prediction_col).count()
    row_count = F.col("count")
    zero = F.lit(0).cast("long")
    correct_count = F.when(
        F.col(label_col) == F.col(prediction_col), row_count
    ).otherwise(zero)

    def build_class_counts(
        class_col: str, support: Column, predicted_count: Column, true_positives: Column
    ) -> Column:
        return F.struct(
            F.col(class_col).alias(label_col),
            support.alias("support"),
            predicted_count.alias("chosen"),
            true_positives.alias("correct"),
        )

    counts_df = confusion_df.select(
        F.inline(
            F.array(
                build_class_counts(label_col, row_count, zero, correct_count),
                build_class_counts(prediction_col, zero, row_count, zero),
            )
        )
    )
    support = F.sum("support")
    predicted_count = F.sum("chosen")
    true_positives = F.sum("correct")
    report_df = counts_df.groupBy(label_col).agg(
        support.alias("support"),
        predicted_count.alias("predicted_rows"),
        safe_divide(true_positives, predicted_count).alias("class_precision"),
        safe_divide(true_positives, support).alias("class_recall"),
        safe_divide(2 * true_positives, support + predicted_count).alias("f1"),
    )
    return report_df.withColumn(
        "accuracy", confusion_df.agg(F.sum(correct_count) / F.sum(row_count)).scalar()
    )


def compute_auc(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    probability_col: str,
    num_bins: int = 10_000,
) -> DataFrame:
    """Compute precision-recall AUC (``pr_area``) and ROC AUC (``roc_area``) per key for a 0/1 label.

    Probabilities are first bucketed into ``num_bins`` bins to limit the number of points on each curve.
    """
    histogram = df.groupBy(
        *keys, F.floor(F.col(probability_col) * num_bins).alias("_bin")
    )
    histogram = histogram.agg(
        F.sum(F.col(label_col).cast("double")).alias("hits"),
        F.count(label_col).alias("rows"),
    )
    cumulative_window = Window.partitionBy(*keys).orderBy(F.desc("_bin"))
    curve_df = histogram.withColumns(
        {
            "hits_above": F.sum("hits").over(cumulative_window),
            "rows_above": F.sum("rows").over(cumulative_window),
        }
    )
    positives = F.col("hits")
    negatives = F.col("rows") - F.col("hits")
    return curve_df.groupBy(*keys).agg(
        F.try_divide(
            F.sum(positives * safe_divide("hits_above", "rows_above")), F.sum(positives)
        ).alias("pr_area"),
        F.try_divide(
            F.sum(negatives * (F.col("hits_above") - positives / 2)),
            F.sum(positives) * F.sum(negatives),
        ).alias("roc_area"),
    )


def _error_aggregates(error: Column) -> list[Column]:
    mse = F.avg(error * error)
    return [
        F.avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
    ]


def regression_errors(
    df: DataFrame, keys: Sequence[str], label_col: str, prediction_col: str
) -> DataFrame:
    """Compute ``mae``, ``mse`` and ``rmse`` per key, or overall if there are no keys."""
    return df.groupBy(*keys).agg(
        *_error_aggregates(F.col(label_col).cast("double") - F.col(prediction_col))
    )


def forecast_errors(
    series_df: DataFrame, keys: Sequence[str], forecast_col: str, quantile: float = 0.95
) -> DataFrame:
    """Evaluate ``forecast_col`` against ``y`` over each series' ``is_holdout`` periods.

    ``pinball`` is the loss at ``quantile``. ``mase`` scales the MAE by the mean absolute change
    between consecutive training periods. A metric with a zero denominator is null.
    """
    actual = F.col("y").cast("double")
    predicted = F.col(forecast_col)
    is_holdout = F.col("is_holdout")
    naive_error = F.abs(
        actual - F.lag(actual).over(Window.partitionBy(*keys).orderBy("ds"))
    )
    error = F.when(is_holdout, actual - predicted)

    def compute_percentage_error(denominator: Column) -> Column:
        relative_error = F.try_divide(F.abs(error), denominator)
        return F.when(
            F.count(relative_error) == F.count(error), 100 * F.avg(relative_error)
        )

    scores_df = (
        series_df.withColumn("_change", F.when(~is_holdout, naive_error))
        .groupBy(*keys)
        .agg(
            *_error_aggregates(error),
            compute_percentage_error(F.abs(actual)).alias("mape"),
            compute_percentage_error((F.abs(actual) + F.abs(predicted)) / 2).alias(
                "smape"
            ),
            F.avg(F.greatest(quantile * error, (quantile - 1) * error)).alias(
                "pinball"
            ),
            F.try_divide(F.avg(F.abs(error)), F.avg("_change")).alias("mase"),
        )
    )
    return scores_df.select(*keys, *FORECAST_METRICS)


def summarise_metrics(
    scores_df: DataFrame, metrics: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the mean, exact median, non-null count and null count for each key and ``metric``."""
    unpivoted_df = materialize(
        scores_df.select(
            *keys,
            F.inline(
                build_column_structs(metrics, lambda name: {"value": F.col(name)})
            ),
        )
    )
    group_cols = [*keys, "column_name"]
    stats_df = unpivoted_df.groupBy(*group_cols).agg(
        F.avg("value").alias("mean_value"),
        F.count("value").alias("defined"),
        F.count_if(F.col("value").isNull()).alias("undefined"),
    )
    summary_df = lookup(
        stats_df,
        interpolated_quantile(unpivoted_df, group_cols, "value", 0.5),
        group_cols,
        nulls_match=True,
    )
    return summary_df.withColumnsRenamed(
        {"column_name": "metric", "quantile": "median_value"}
    )


def rouge1(df: DataFrame, prediction_col: str, reference_col: str) -> DataFrame:
    """Add ``rouge_precision`` and ``rouge_recall`` based on unigram overlap, without stemming."""
    tokenized_df = df.withColumns(
        {
            "_predicted": ascii_words(prediction_col),
            "_recorded": ascii_words(reference_col),
        }
    )
    scores = {
        "rouge_precision": safe_divide("_shared", F.size("_predicted")),
        "rouge_recall": safe_divide("_shared", F.size("_recorded")),
    }
    scored_df = tokenized_df.withColumn(
        "_shared", token_overlap("_predicted", "_recorded")
    ).withColumns(scores)
    return scored_df.drop("_predicted", "_recorded", "_shared")


def perplexity_by(df: DataFrame, keys: Sequence[str], loss: Column) -> DataFrame:
    """Return ``row_count``, ``mean_loss`` and ``perplexity`` per key.

    Perplexity is ``exp(mean_loss)`` and may overflow to infinity.
    """
    mean_loss = F.avg(loss)
    return df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        mean_loss.alias("mean_loss"),
        F.exp(mean_loss).alias("perplexity"),
    )
