"""Regularised adaptive prediction sets (RAPS; Angelopoulos et al., 2021), without randomised tie-breaking."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.operators.quantiles import exact, table_order_statistic


@dataclass(frozen=True)
class AdaptivePredictionSets:
    """Conformal prediction sets that contain the true class with probability at least ``coverage``.

    Classes are indices into the ``scores`` array. They are added to a set in descending score
    order until the cumulative mass exceeds a calibrated threshold. Each class beyond the first
    ``free_classes`` adds ``penalty`` to the mass, which excludes unlikely classes.
    """

    scores: str
    label: str
    coverage: float = 0.9
    penalty: float = 0.0001
    free_classes: int = 3

    def _ranked(self, df: DataFrame) -> DataFrame:
        """Add ``_classes`` in descending score order and ``_mass``, where element k is the penalised top-k mass."""
        scores = F.col(self.scores).cast("array<double>")
        ranked = F.sort_array(
            F.transform(
                scores, lambda score, index: F.struct(-score, index.alias("class"))
            )
        )

        def append_cumulative_sum(acc: Column, score: Column) -> Column:
            return F.array_append(acc, F.element_at(acc, -1) + score)

        cumulative_sums = F.aggregate(
            F.sort_array(scores, asc=False), F.array(F.lit(0.0)), append_cumulative_sum
        )
        mass = F.transform(
            cumulative_sums,
            lambda total, size: total
            + self.penalty * F.greatest(size - self.free_classes, F.lit(0)),
        )
        return df.withColumns({"_classes": ranked["class"], "_mass": mass})

    def calibrate(self, calibration_df: DataFrame) -> float | None:
        """Compute the threshold from the cumulative mass at each true label. Return None if no rows are labelled."""
        labelled_df = self._ranked(
            calibration_df.filter(F.col(self.label).between(0, F.size(self.scores) - 1))
        )
        nonconformity = F.get(
            "_mass", F.array_position("_classes", F.col(self.label)).cast("int")
        )
        return table_order_statistic(
            labelled_df.select(nonconformity.alias("mass")),
            "mass",
            lambda n: F.ceil(exact(self.coverage) * (n + 1)) - 1,
        )

    def predict(self, df: DataFrame, threshold: float | None) -> DataFrame:
        """Add ``qhat`` (the threshold), ``prediction_set`` and ``covered`` (whether the set contains the label).

        Return an empty DataFrame if ``threshold`` is None.
        """
        ranked_df = (
            self._ranked(df)
            .withColumn("qhat", F.lit(threshold).cast("double"))
            .filter(F.col("qhat").isNotNull())
        )
        with_preceding_mass = F.slice(
            F.arrays_zip("_classes", "_mass"), 1, F.size(self.scores)
        )
        selected = F.filter(
            with_preceding_mass,
            lambda entry, rank: (rank == 0) | (entry["_mass"] <= F.col("qhat")),
        )
        ranked_df = ranked_df.withColumn("prediction_set", selected["_classes"]).drop(
            "_classes", "_mass"
        )
        return ranked_df.withColumn(
            "covered", F.array_contains("prediction_set", F.col(self.label))
        )


def empirical_coverage(predictions_df: DataFrame) -> DataFrame:
    """Return a single row with the labelled row count, empirical coverage and mean prediction set size."""
    return predictions_df.agg(
        F.count("covered").alias("labelled_rows"),
        F.avg(F.col("covered").cast("double")).alias("coverage"),
        F.avg(F.size("prediction_set")).alias("mean_set_size"),
    )
