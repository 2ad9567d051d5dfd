"""Connected components via edge contraction within tasks and pointer jumping across them.

Implements the small-star and large-star steps of Kiveris et al. ("Connected Components in
MapReduce and Beyond", 2014), with the small-star step extended to all edges in a task.
Edges are partitioned by their larger endpoint, so the root of a large component is not a hot key.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.similarity.batches import rebatch_by_group
from lakewright.llm.similarity.joins import salted_join
from lakewright.storage.scratch import Stager

_EDGES_PER_BATCH = 1_000_000


def min_reachable_nodes(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each of the nodes 0 to ``n_nodes - 1`` over undirected edges."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_labels := labels[labels]) != labels).any():
            labels = next_labels
        src, dst = labels[src], labels[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_group(batches, ["id"], _EDGES_PER_BATCH):
        nodes, endpoints = np.unique(
            np.concatenate([edges["id"], edges["parent"]]), return_inverse=True
        )
        roots = nodes[min_reachable_nodes(*np.split(endpoints, 2), len(nodes))]
        yield pa.record_batch(
            {"id": nodes[roots < nodes], "parent": roots[roots < nodes]}
        )


def connected_components(edges: DataFrame, stage: Stager) -> DataFrame:
    """Reduce ``(id, parent)`` edges with ``parent < id`` to one edge from each node to its component's smallest node.

    The smallest node itself has no row. The number of iterations is logarithmic in the length of the longest chain.
    """
    while True:
        partitioned = edges.repartition("id").sortWithinPartitions("id")
        forest = stage(
            partitioned.mapInArrow(_contract_edges, "id long, parent long").distinct()
        )
        endpoints = forest.unionByName(
            forest.select(F.col("parent").alias("id")), allowMissingColumns=True
        )
        nodes = endpoints.groupBy("id").agg(
            F.min("parent").alias("least"), F.count("*").alias("edges")
        )
        unconverged = stage(
            nodes.filter(F.col("least").isNotNull() & (F.col("edges") > 1))
        )
        if unconverged.isEmpty():
            return forest
        shortcuts = salted_join(
            forest,
            unconverged.withColumnRenamed("id", "parent"),
            "parent",
            "edges",
            "left",
        )
        edges = shortcuts.select("id", F.coalesce("least", "parent").alias("parent"))
