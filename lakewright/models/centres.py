"""k-means centre fitting and assignment, shared by clustering, the vector index and the quantiser."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of point-to-centre distances a task holds in memory at once.
_DISTANCES_PER_BATCH = 4_000_000


def fit_centres(
    df: DataFrame,
    vector: str,
    k: int,
    seed: int,
    iterations: int = 10,
    spread_start: bool = False,
) -> np.ndarray:
    """Fit k-means and return at most ``max(k, 2)`` centres as the rows of a matrix.

    Centres are initialised from random rows, which should be distinct. ``spread_start`` uses k-means||
    initialisation instead, which takes extra passes to pick well-separated centres.
    """
    min_vector, max_vector = df.agg(F.min(vector), F.max(vector)).first()
    if min_vector == max_vector:
        # Spark's k-means fails with fewer than two distinct points.
        return np.array([min_vector])
    kmeans = KMeans(
        k=max(k, 2),
        seed=seed,
        maxIter=iterations,
        initMode="k-means||" if spread_start else "random",
    )
    return np.unique(
        kmeans.fit(
            df.select(array_to_vector(F.col(vector)).alias("features"))
        ).clusterCenters(),
        axis=0,
    )


def batch_points(points: np.ndarray, centres: np.ndarray) -> list[np.ndarray]:
    """Split the points into batches small enough to compare with all centres at once."""
    return np.array_split(
        points, len(points) * len(centres) // _DISTANCES_PER_BATCH + 1
    )


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre.

    Unlike a blocked matrix product, ``einsum`` sums in the same order for every row, so identical
    points are always assigned the same centre.
    """
    sq_norms = (centres**2).sum(axis=1)
    indices = [
        (sq_norms - 2 * np.einsum("pd,cd->pc", batch, centres)).argmin(axis=1)
        for batch in batch_points(points, centres)
    ]
    return np.concatenate(indices).astype(np.int32)
