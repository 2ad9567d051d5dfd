"""Cluster vectors by cosine similarity and label outliers as noise."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.columns import fill_null
from lakewright.functions.vectors import is_nonzero, l2_normalise
from lakewright.models.arrays import to_matrix
from lakewright.models.centres import fit_centres, nearest_centre
from lakewright.session import map_concurrently
from lakewright.storage.filesystem import load_arrays, save_arrays
from lakewright.storage.scratch import materialize

CLUSTER_COUNTS = (6, 16, 40, 100)

# A vector is noise if the distance to its centre is more than this many standard deviations above the mean.
# By Cantelli's inequality, at most 20% of vectors exceed this threshold.
NOISE_DEVIATIONS = 2

# Trials whose noise fraction exceeds this limit rank below all trials within it.
MAX_NOISE_FRACTION = 0.3


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _assign_centre(vector: Column, centres: np.ndarray) -> Column:
    """Return a struct with the vector's nearest ``centre`` and the cosine ``distance`` to it."""

    @F.arrow_udf("centre int, distance double")
    def assign_batch(vectors: pa.Array) -> pa.Array:
        points = _normalise_rows(to_matrix(vectors))
        nearest = nearest_centre(points, centres)
        return pa.StructArray.from_arrays(
            [nearest, 1 - (points * centres[nearest]).sum(axis=1)],
            ["centre", "distance"],
        )

    return assign_batch(vector)


@dataclass(frozen=True)
class Clusters:
    """Unit-length ``centres``, their labels (noise for undersized clusters) and the noise distance threshold."""

    centres: np.ndarray
    labels: np.ndarray
    noise_label: int
    max_distance: float
    silhouette: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        vector: str,
        counts: Sequence[int] = CLUSTER_COUNTS,
        min_size: int = 5,
        seed: int = 42,
    ) -> "Clusters":
        """Fit a model for each cluster count and return the one with the best cosine silhouette score."""
        unit_df = materialize(
            df.filter(is_nonzero(vector)).select(l2_normalise(vector).alias("unit"))
        )
        num_rows = unit_df.count()
        if num_rows < min_size:
            return cls(np.empty((0, 0)), np.empty(0, np.int32), 0, 0.0, float("nan"))

        def score_trial(trial: tuple[int, "Clusters"]) -> tuple[bool, float]:
            num_clustered, model = trial
            return (
                num_rows - num_clustered <= MAX_NOISE_FRACTION * num_rows,
                np.nan_to_num(model.silhouette, nan=-1),
            )

        k_values = [k for k in counts if k * min_size <= num_rows] or [2]
        trials = map_concurrently(
            df.sparkSession, lambda k: cls._trial(unit_df, k, min_size, seed), k_values
        )
        return max(trials, key=score_trial)[1]

    @classmethod
    def _trial(
        cls, unit_df: DataFrame, k: int, min_size: int, seed: int
    ) -> tuple[int, "Clusters"]:
        """Fit ``k`` centres and return the number of non-noise vectors along with the model."""
        centres = _normalise_rows(
            fit_centres(unit_df, "unit", k, seed, spread_start=True)
        )
        assigned = materialize(
            unit_df.withColumn("place", _assign_centre(F.col("unit"), centres)).select(
                "unit", "place.*"
            )
        )
        max_distance = assigned.agg(
            F.avg("distance") + NOISE_DEVIATIONS * F.stddev_pop("distance") + 1e-9
        ).first()[0]
        inliers = assigned.filter(F.col("distance") <= max_distance)
        sizes = dict(
            inliers.groupBy("centre")
            .count()
            .filter(F.col("count") >= min_size)
            .collect()
        )
        labels = np.full(len(centres), len(sizes), np.int32)
        labels[sorted(sizes)] = np.arange(len(sizes))
        members = inliers.filter(F.col("centre").isin(list(sizes))).select(
            array_to_vector("unit").alias("features"), "centre"
        )
        evaluator = ClusteringEvaluator(
            predictionCol="centre", distanceMeasure="cosine"
        )
        silhouette = evaluator.evaluate(members) if len(sizes) > 1 else float("nan")
        return sum(sizes.values()), cls(
            centres, labels, len(sizes), max_distance, silhouette
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_arrays(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clusters":
        return cls(
            **{
                name: array if array.ndim else array.item()
                for name, array in load_arrays(spark, path).items()
            }
        )

    def assign(self, df: DataFrame, vector: str) -> DataFrame:
        """Add ``cluster_label`` and ``is_noise`` columns. Null and zero vectors are labelled as noise."""
        label = F.lit(self.noise_label)
        if self.noise_label:
            df = df.withColumn(
                "_place",
                _assign_centre(
                    fill_null(vector, np.zeros(self.centres.shape[1])), self.centres
                ),
            )
            is_inlier = is_nonzero(vector) & (
                F.col("_place.distance") <= self.max_distance
            )
            label = F.when(
                is_inlier, F.get(F.lit(self.labels), "_place.centre")
            ).otherwise(label)
        return df.withColumns(
            {"cluster_label": label, "is_noise": label == self.noise_label}
        ).drop("_place")
