"""Combine any number of base forecasts with least-squares weights learned per series."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import all_not_null, fill_null, sum_of
from lakewright.models.arrays import to_lists, to_matrix


def _solve(equations: np.ndarray) -> np.ndarray:
    """Solve a batch of normal equations given as augmented matrices. Singular systems get equal weights."""
    gram = equations[..., :-1]
    rhs = equations[..., -1:]
    num_forecasts = gram.shape[1]
    is_full_rank = (
        np.linalg.matrix_rank(gram, rtol=1e-13, hermitian=True) == num_forecasts
    )
    weights = np.full((len(gram), num_forecasts), 1 / num_forecasts)
    weights[is_full_rank] = np.linalg.solve(gram[is_full_rank], rhs[is_full_rank])[
        ..., 0
    ]
    return weights


def ensemble(
    series_df: DataFrame,
    keys: Sequence[str],
    forecast_columns: Sequence[str],
    is_fitting: Column,
) -> DataFrame:
    """Fit ensemble weights against ``y`` on the ``is_fitting`` periods and return the remaining periods.

    Adds a ``weight_<forecast>`` column per base forecast and the weighted sum as ``prediction``.
    """

    @F.arrow_udf("array<double>")
    def solve_weights_udf(sums: pa.Array) -> pa.Array:
        return to_lists(
            _solve(to_matrix(sums).reshape(len(sums), len(forecast_columns), -1))
        )

    is_training_row = is_fitting & all_not_null(*forecast_columns, "y")
    products = [
        F.col(left).cast("double") * F.col(right)
        for left in forecast_columns
        for right in (*forecast_columns, "y")
    ]
    sums = F.array(
        *[
            fill_null(F.sum(F.when(is_training_row, product)), 0.0)
            for product in products
        ]
    )
    scoring_row = F.when(
        ~is_fitting, F.struct(*[name for name in series_df.columns if name not in keys])
    )
    aggregated_df = series_df.groupBy(*keys).agg(
        sums.alias("sums"), F.collect_list(scoring_row).alias("periods")
    )
    scoring_df = aggregated_df.withColumn("_weights", solve_weights_udf("sums")).select(
        *keys, "_weights", F.inline("periods")
    )
    weights = {
        f"weight_{name}": F.col("_weights")[index]
        for index, name in enumerate(forecast_columns)
    }
    prediction = sum_of(
        weight * F.col(name) for weight, name in zip(weights.values(), forecast_columns)
    )
    return scoring_df.withColumns({**weights, "prediction": prediction}).drop(
        "_weights"
    )
