"""An additive logistic model with exact Shapley values that need no sampling.

Each feature has its own piecewise-linear shape function. Because the model is additive, a feature's
Shapley value is the value of its shape function minus that function's mean over the training set.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import fill_non_finite, sum_of
from lakewright.functions.vectors import dot
from lakewright.operators.checks import assert_empty, require
from lakewright.operators.profiling import build_column_structs
from lakewright.operators.scaling import Standardiser
from lakewright.storage.scratch import materialize

# Knot positions in standard deviations. Shape functions are constant beyond the outermost knots.
KNOTS = (-6.0, -1.0, 0.0, 1.0, 6.0)
_PIECES = len(KNOTS) - 1
_MAX_MARGIN = 30.0


def _with_piecewise_terms(df: DataFrame, scaler: Standardiser) -> DataFrame:
    """Add ``_terms``: each feature standardised, mean-imputed and clamped to each interval between knots."""
    values = F.array(
        *[fill_non_finite(scaler.scaled(name), 0.0) for name in scaler.means]
    )

    def expand_basis(value: Column) -> Column:
        return F.array(
            *[
                F.least(F.greatest(value, F.lit(low)), F.lit(high))
                for low, high in zip(KNOTS, KNOTS[1:])
            ]
        )

    return df.withColumn("_terms", F.flatten(F.transform(values, expand_basis)))


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted additive model, holding the weight and training mean of each piecewise-linear term."""

    scaler: Standardiser
    weights: np.ndarray
    intercept: float
    mean_terms: np.ndarray

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], label: str
    ) -> "AdditiveModel":
        scaler = Standardiser.fit(train, features)
        prepared_df = materialize(
            _with_piecewise_terms(train, scaler).select(
                array_to_vector("_terms").alias("features"), F.col(label).alias("label")
            )
        )
        require(not prepared_df.isEmpty(), "there are no labelled rows to train on")
        model = LogisticRegression(maxIter=15, regParam=1e-3).fit(prepared_df)
        # Clip the intercept, which is infinite when the training data has only one class.
        intercept = float(np.clip(model.intercept, -_MAX_MARGIN, _MAX_MARGIN))
        return cls(
            scaler,
            model.coefficients.toArray(),
            intercept,
            prepared_df.agg(Summarizer.mean(F.col("features"))).first()[0].toArray(),
        )

    def explain(self, df: DataFrame, kept: Sequence[str]) -> DataFrame:
        """Return the ``contribution``, ``base_value`` and log-odds ``margin`` for each input row and ``feature``."""
        features = list(self.scaler.means)

        def compute_contribution(name: str) -> Mapping[str, Column]:
            start = features.index(name) * _PIECES
            indices = range(start, start + _PIECES)
            return {
                "contribution": sum_of(
                    (F.col("_terms")[i] - self.mean_terms[i]) * self.weights[i]
                    for i in indices
                )
            }

        scored = _with_piecewise_terms(df, self.scaler).withColumn(
            "margin", dot("_terms", F.lit(self.weights)) + self.intercept
        )
        base_value = F.lit(
            self.intercept + float(self.weights @ self.mean_terms)
        ).alias("base_value")
        exploded = scored.select(
            *kept,
            F.inline(build_column_structs(features, compute_contribution)),
            base_value,
            "margin"
        )
        return exploded.withColumnRenamed("column_name", "feature")


def assert_additive(
    contributions: DataFrame, id_column: str, tolerance: float = 0.01
) -> None:
    """Assert that each row's base value plus its contributions equals its margin, within ``tolerance``."""
    residuals = contributions.groupBy(id_column).agg(
        (F.sum("contribution") + F.max("base_value") - F.max("margin")).alias("gap")
    )
    assert_empty(
        residuals.filter(F.abs("gap") > tolerance),
        "contributions do not add up to the margin",
    )


def attribution_summary(contributions: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each feature's ``mean_absolute`` contribution and ``feature_rank``; ``is_top`` flags the ``top_k``."""
    means = contributions.groupBy("feature").agg(
        F.avg(F.abs("contribution")).alias("mean_absolute")
    )
    ranking = means.agg(
        F.sort_array(
            F.collect_list(F.struct("mean_absolute", "feature")), asc=False
        ).alias("features")
    )
    ranked = ranking.select(F.posexplode("features")).select(
        "col.*", (F.col("pos") + 1).alias("feature_rank")
    )
    return ranked.withColumn("is_top", F.col("feature_rank") <= top_k)
