"""A two-level inverted-file (IVF) index for approximate inner-product search.

Vectors are grouped into fixed-size leaves, and leaves into regions, with one partition directory per
region. A query selects the top regions by centroid score, then the top leaves within them, and scans
only those leaves' vectors. The number of regions and leaves to probe is calibrated at build time.

Only the region centroids are broadcast. Their count is the square root of the leaf count: about
180,000 for a trillion vectors. Leaf centroids are stored in a table, like the entries.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.hashing import seeded_hash
from lakewright.models import search
from lakewright.models.arrays import to_lists, to_matrix
from lakewright.models.centres import fit_centres
from lakewright.models.leaves import (
    top_regions,
    home_region,
    rank_among_centres,
    leaf_region,
    with_leaves,
)
from lakewright.models.probing import (
    IndexLevel,
    search_leaves,
    with_score_thresholds,
    with_probed_leaves,
)
from lakewright.models.quantiser import ProductQuantiser
from lakewright.operators.aggregates import top_n_per_key
from lakewright.operators.reshape import union_all
from lakewright.operators.salting import salted_join
from lakewright.session import run_concurrently
from lakewright.storage.filesystem import exists, load_arrays, save_arrays
from lakewright.storage.scratch import (
    Stager,
    checkpoints,
    materialize,
    stage,
    workspace,
)
from lakewright.storage.sinks import rebalance_partitions
from lakewright.storage.tables import read_folder, write_folder

# Used to decide whether a table of vectors is small enough to broadcast.
_MAX_NARROW_ROW_ELEMENTS = 32


@dataclass(frozen=True)
class IndexSettings:
    """Build settings. The index is tuned to reach the target ``recall`` for the ``k`` nearest neighbours.

    Recall is measured against an exact search for ``trial_queries`` indexed vectors. If ``code_bytes`` is set,
    each entry stores its residual from the region centroid, product-quantised to that many bytes, instead of a vector.
    """

    k: int = 10
    recall: float = 0.95
    leaf_size: int = 32
    trial_queries: int = 400
    code_bytes: int | None = None
    seed: int = 42


def _centroid_residual(vector: Column, centroids_bc: Broadcast) -> Column:
    """Return the vector minus the centroid of its ``region``."""

    @F.arrow_udf("array<double>")
    def subtract_centroid(vectors: pa.Array, regions: pa.Array) -> pa.Array:
        return to_lists(to_matrix(vectors) - centroids_bc.value[regions.to_numpy()])

    return subtract_centroid(vector, "region")


def _find_ground_truth_pairs(
    vectors: DataFrame, assigned: DataFrame, settings: IndexSettings
) -> pa.Table:
    """Pair sampled queries with the region and leaf centroid of each true neighbour. Duplicate vectors count once."""
    sample = materialize(
        vectors.orderBy(seeded_hash(settings.seed, "id")).limit(settings.trial_queries)
    )
    candidates = assigned.withColumn("id", F.xxhash64("vector"))
    ground_truth = search.topk_exact(
        sample, candidates, settings.k + 1, "inner_product"
    )
    neighbours = F.broadcast(
        ground_truth.join(
            F.broadcast(sample.withColumnRenamed("vector", "query")), "id"
        ).drop("id")
    )
    pairs = F.broadcast(
        candidates.select(F.col("id").alias("neighbour_id"), "leaf").join(
            neighbours, "neighbour_id"
        )
    )
    with_centroids = assigned.select("leaf", "centre").dropna().join(pairs, "leaf")
    return with_centroids.select(
        "query", leaf_region(F.col("leaf")).alias("region"), "centre"
    ).toArrow()


def _estimate_probe_counts(
    pairs: pa.Table, centroids: np.ndarray, leaves: DataFrame, recall: float
) -> np.ndarray:
    """Estimate how many regions and leaves to probe. Region pruning gets a quarter of the allowed recall loss."""
    if not pairs.num_rows:
        return np.zeros(2, int)
    queries = to_matrix(pairs["query"])
    all_scores = (centroids @ query for query in queries)
    region_ranks = [
        (scores >= scores[region]).sum()
        for scores, region in zip(all_scores, pairs["region"].to_numpy())
    ]
    leaf_ranks = rank_among_centres(
        leaves, queries, (queries * to_matrix(pairs["centre"])).sum(axis=1)
    )
    miss_rate = (1 - recall) / 4
    return np.ceil(
        [
            np.quantile(region_ranks, 1 - miss_rate),
            np.quantile(leaf_ranks, 1 - 3 * miss_rate),
        ]
    ).astype(int)


def _drop_excess_duplicates(entries: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` lowest ids among duplicates, as no others can be neighbours. Rewrite only affected regions."""
    dedup_keys = entries.drop("id").columns
    over_limit = (
        entries.groupBy("region", F.xxhash64(*dedup_keys))
        .count()
        .filter(F.col("count") > limit)
    )
    regions = over_limit.select("region").distinct().toArrow()[0].to_pylist()
    if not regions:
        return entries
    is_affected = F.col("region").isin(regions)
    capped = top_n_per_key(
        entries.filter(is_affected), dedup_keys, ["id"], limit, "copy"
    ).drop("copy")
    return entries.filter(~is_affected).unionByName(stage(capped, "index-copies"))


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index with region ``centres``, region ``sizes`` (leaves, entries) and ``probes`` (regions, leaves)."""

    centres: np.ndarray
    sizes: np.ndarray
    probes: np.ndarray
    leaves: DataFrame
    entries: DataFrame
    quantiser: ProductQuantiser | None

    @classmethod
    def build(
        cls, vectors: DataFrame, folder: str, settings: IndexSettings = IndexSettings()
    ) -> None:
        """Index every ``id`` and ``vector`` and write the result to ``folder``. Clustering counts duplicates once."""
        # Seeded k-means initialisation depends on row order, which checkpoints preserve.
        with checkpoints(vectors.sparkSession) as stager:
            cls._build(
                vectors.select(F.col("id").cast("long"), "vector"),
                folder,
                settings,
                stager,
            )

    @staticmethod
    def _build(
        vectors: DataFrame, folder: str, settings: IndexSettings, stager: Stager
    ) -> None:
        spark = vectors.sparkSession
        has_duplicates = F.col("copies") > 1
        distinct = stager(
            vectors.groupBy("vector").agg(
                F.min("id").alias("id"), F.count("*").alias("copies")
            )
        )
        num_distinct, num_duplicated = distinct.agg(
            F.count("*"), F.count_if(has_duplicates)
        ).first()
        num_regions = math.ceil(math.sqrt(num_distinct / settings.leaf_size))
        centroids = (
            fit_centres(distinct, "vector", num_regions, settings.seed, iterations=5)
            if num_regions
            else np.empty((0, 0))
        )
        centroids_bc = spark.sparkContext.broadcast(centroids)
        with_regions = distinct.withColumn(
            "region", home_region("vector", centroids_bc)
        )
        assigned = stager(with_leaves(with_regions, settings.leaf_size, settings.seed))

        def write_and_count(df: DataFrame, name: str) -> np.ndarray:
            written = write_folder(
                rebalance_partitions(df, ["region"]), f"{folder}/{name}", ["region"]
            )
            counts = written.groupBy("region").count().toArrow()
            return np.bincount(
                counts[0].to_numpy(), counts[1].to_numpy(), len(centroids)
            ).astype(int)

        def build_entries() -> DataFrame:
            df = assigned.drop("centre").withColumn(
                "region", leaf_region(F.col("leaf"))
            )
            if settings.code_bytes and num_regions:
                residuals = df.withColumn(
                    "offset", _centroid_residual(F.col("vector"), centroids_bc)
                )
                quantiser = ProductQuantiser.fit(
                    residuals, "offset", centroids.shape[1], settings.code_bytes
                )
                quantiser.save(spark, f"{folder}/codebooks.npz")
                df = residuals.withColumn(
                    "codes", quantiser.encode_bytes("offset")
                ).drop("offset")
            # Unique vectors already have their id. Only duplicated vectors need a join to recover all of theirs.
            unique = df.filter(~has_duplicates).drop("copies")
            duplicated = df.filter(has_duplicates).drop("id", "copies")
            effective_rows = num_duplicated * math.ceil(
                centroids.shape[1] / _MAX_NARROW_ROW_ELEMENTS
            )
            joined = salted_join(
                vectors,
                duplicated,
                ["vector"],
                scatter_by=["id"],
                right_rows=effective_rows,
            )
            entries = joined.unionByName(unique)
            return entries.drop("vector") if "codes" in entries.columns else entries

        leaves = assigned.select(
            F.col("leaf").alias("id"), F.col("centre").alias("vector")
        ).dropna()
        *counts, probes = run_concurrently(
            spark,
            lambda: write_and_count(
                leaves.withColumn("region", leaf_region(F.col("id"))), "leaves"
            ),
            lambda: write_and_count(build_entries(), "entries"),
            lambda: _estimate_probe_counts(
                _find_ground_truth_pairs(vectors, assigned, settings),
                centroids,
                leaves,
                settings.recall,
            ),
        )
        sizes = np.transpose(counts)
        save_arrays(
            spark,
            f"{folder}/regions.npz",
            {"centres": centroids, "sizes": sizes, "probes": probes},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        codebooks_path = f"{folder}/codebooks.npz"
        return cls(
            **load_arrays(spark, f"{folder}/regions.npz"),
            leaves=read_folder(spark, f"{folder}/leaves"),
            entries=read_folder(spark, f"{folder}/entries"),
            quantiser=(
                ProductQuantiser.load(spark, codebooks_path)
                if exists(spark, codebooks_path)
                else None
            ),
        )

    def _route(
        self, queries: DataFrame, num_regions: int, stager: Stager
    ) -> tuple[DataFrame, IndexLevel]:
        """Return the queries with their top ``regions``, and the leaves of all those regions."""
        centroids_bc = queries.sparkSession.sparkContext.broadcast(self.centres)
        regions_col = top_regions(
            "vector", centroids_bc, min(num_regions, len(self.centres))
        ).alias("regions")
        routed = stager(queries.select(F.col("id").cast("long"), "vector", regions_col))
        probed_regions = np.sort(
            routed.select(F.explode("regions")).distinct().toArrow()[0].to_numpy()
        )

        candidates = self.leaves.filter(F.col("region").isin(probed_regions.tolist()))
        candidates = candidates.withColumnsRenamed({"id": "leaf", "vector": "centre"})
        return routed, IndexLevel(
            candidates, probed_regions, self.centres, self.sizes[:, 0]
        )

    def probed_leaves(self, queries: DataFrame) -> DataFrame:
        """Return each query with the ``leaves`` that a search would probe."""
        num_regions, num_leaves = map(int, self.probes)
        routed, leaves = self._route(queries, num_regions, materialize)
        return with_probed_leaves(
            materialize(with_score_thresholds(routed, leaves, max(num_leaves, 1))),
            leaves,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        skip_self: bool = False,
        probes: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Return each query's top ``k`` neighbours, reading only the partitions of the probed regions.

        ``score`` is the inner product with the neighbour's vector, or with its reconstruction if quantised.
        Large query sets run in batches, each of which releases its shuffle files before the next starts.
        """
        spark = queries.sparkSession
        quantiser = self.quantiser
        num_regions, num_leaves = map(int, self.probes if probes is None else probes)
        centroids_bc = spark.sparkContext.broadcast(self.centres)

        def decode_vectors(entries: pa.Table) -> np.ndarray:
            if not quantiser:
                return to_matrix(entries["vector"])
            return (
                quantiser.rebuild(entries["codes"])
                + centroids_bc.value[entries["region"].to_numpy()]
            )

        with workspace(spark, "index-search") as search_stager:
            routed, leaves = self._route(queries, num_regions, search_stager)
            candidates = self.entries.filter(
                F.col("region").isin(leaves.regions.tolist())
            )
            candidates = _drop_excess_duplicates(candidates, k + skip_self).unionByName(
                leaves.rows, allowMissingColumns=True
            )
            entry_level = IndexLevel(
                candidates, leaves.regions, self.centres, self.sizes[:, 1]
            )

            def search_batch(batch: DataFrame, stager: Stager) -> DataFrame:
                with_thresholds = stager(
                    with_score_thresholds(batch, leaves, max(num_leaves, 1))
                )
                return search_leaves(
                    with_thresholds, entry_level, decode_vectors, k, skip_self
                )

            def search_and_stage(batch: DataFrame) -> DataFrame:
                with workspace(spark, "index-portion") as batch_stager:
                    return stage(search_batch(batch, batch_stager), "neighbours")

            *earlier_batches, last_batch = entry_level.portions(routed)
            return union_all(
                [
                    *map(search_and_stage, earlier_batches),
                    search_batch(last_batch, materialize),
                ]
            )
