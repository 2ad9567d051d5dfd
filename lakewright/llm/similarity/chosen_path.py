"""Jaccard similarity self-join of texts using the Chosen Path algorithm.

Each run starts with all sets at the root. A node samples one or two token positions and partitions
its sets by the token at each. Splitting continues until a bucket is small, or too homogeneous to
shrink further. These leaf buckets are searched by brute force, first by sketch and then on the full
shingle sets. Runs are added until the target recall is met for the depth reached (Christiani, Pagh
and Sivertsen, "Scalable and Robust Set Similarity Join", 2018).
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.columns import as_column
from lakewright.functions.hashing import bucket, seeded_hash, uniform
from lakewright.llm.similarity.buckets import (
    Tiling,
    compare_in_buckets,
    filter_shared_buckets,
)
from lakewright.llm.similarity.classes import (
    Copies,
    deduplicate_by_class,
    with_payloads,
)
from lakewright.llm.similarity.cliques import ROUNDING_MARGIN, Cliques
from lakewright.llm.similarity.joins import salted_join
from lakewright.llm.similarity.shingles import (
    EMBEDDING_TYPE,
    SKETCH_BYTES,
    TOKENS,
    jaccard_comparer,
    sketch_comparer,
    embed,
)
from lakewright.operators.reshape import union_all
from lakewright.storage.scratch import Stager, stage, workspace

# The first batch of runs is sized for paths of this depth, so a second batch is rarely needed.
_USUAL_DEPTH = 6


@dataclass(frozen=True)
class ChosenPaths:
    """Similarity threshold and recall settings for the Chosen Path join.

    A pair exactly at ``threshold`` is found with probability ``recall``, more similar pairs with higher
    probability, and identical texts always. A bucket is small if it fits in one block of ``tiling``.
    """

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.9999
    seed: int = 0
    tiling: Tiling = Tiling()

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.words >= 1):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and a shingle takes at least one word"
            )
        if not self.min_agreement:
            raise ValueError(
                f"{TOKENS} tokens cannot reach this recall at so low a threshold"
            )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial distribution of the number of matching tokens for a pair at the threshold."""
        p_match = self.threshold
        p_mismatch = 1 - self.threshold
        return np.array(
            [
                math.comb(TOKENS, k) * p_match**k * p_mismatch ** (TOKENS - k)
                for k in range(TOKENS + 1)
            ]
        )

    @property
    def min_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair. This cutoff uses a tenth of the false-negative budget."""
        return int(
            np.searchsorted(self._agreement_odds().cumsum(), (1 - self.recall) / 10)
        )

    def runs_for(self, depth: int) -> int:
        """Return the number of runs needed for the target recall if a pair must share a bucket for ``depth`` splits."""
        p_extra, branches = math.modf(1 / self.threshold)
        agreement, p_miss = np.arange(TOKENS + 1) / TOKENS, 0.0
        for _ in range(depth):
            p_branch_miss = 1 - agreement * (1 - p_miss)
            p_miss = p_branch_miss**branches * (1 - p_extra + p_extra * p_branch_miss)
        p_miss[: self.min_agreement] = 1
        agreement_pmf = self._agreement_odds()
        return next(
            runs for runs in count(1) if agreement_pmf @ p_miss**runs <= 1 - self.recall
        )

    def _children(self, path: Column) -> Column:
        """Return a set's child buckets. Nodes average ``1 / threshold`` branches, so a similar pair tends to share one."""

        def hash_child(branch: Column) -> Column:
            position = bucket(TOKENS, self.seed, path, branch).cast("int")
            return seeded_hash(self.seed, path, branch, F.get("tokens", position))

        return F.transform(
            F.sequence(
                F.lit(1), F.floor(1 / self.threshold + uniform(self.seed, path))
            ),
            hash_child,
        )

    def _splitting(self, nodes: DataFrame, active_items: DataFrame) -> DataFrame:
        """Return the oversized buckets to split again, skipping those whose min-id and max-id members are similar."""
        oversized = nodes.filter(F.col("rows") > self.tiling.rows).select(
            "bucket", F.explode("ends").alias("id")
        )
        matches = F.zip_with(
            F.min_by("tokens", "id"),
            F.max_by("tokens", "id"),
            lambda left, right: left == right,
        )
        should_split = F.size(F.array_remove(matches, False)) < self.min_agreement
        return (
            oversized.join(active_items, "id")
            .groupBy("bucket")
            .agg(should_split.alias("splits"))
            .filter("splits")
        )

    def _split(
        self, items: DataFrame, runs: range, stage_temp: Stager
    ) -> list[DataFrame]:
        """Return the leaf bucket memberships for ``runs``, as one DataFrame per tree level."""
        active_items = items.withColumn("paths", F.lit(np.array(runs)))
        leaves = []
        while True:
            child_buckets = F.flatten(F.transform("paths", self._children)).alias(
                "buckets"
            )
            active_items = stage_temp(
                active_items.select("id", "tokens", child_buckets)
            )
            members = active_items.select("id", F.explode("buckets").alias("bucket"))
            id_range = F.array(F.min("id"), F.max("id")).alias("ends")
            nodes = stage_temp(
                members.groupBy("bucket")
                .agg(F.count("*").alias("rows"), id_range)
                .filter("rows > 1")
            )
            buckets_to_split = stage_temp(self._splitting(nodes, active_items))

            blocks = self.tiling.blocks(
                F.col("rows"), F.col("rows") * SKETCH_BYTES
            ).alias("blocks")
            bucket_stats = nodes.select("bucket", "rows", blocks).join(
                buckets_to_split, "bucket", "left"
            )
            memberships = salted_join(members, bucket_stats, "bucket", "rows")
            if buckets_to_split.isEmpty():
                return [*leaves, memberships.drop("splits")]
            memberships = stage_temp(memberships)
            leaves.append(memberships.filter(F.col("splits").isNull()).drop("splits"))
            next_paths = (
                memberships.filter("splits")
                .groupBy("id")
                .agg(F.collect_list("bucket").alias("paths"))
            )
            active_items = active_items.join(next_paths, "id")

    def leaves(self, items: DataFrame, stage_temp: Stager) -> DataFrame:
        """Return ``(id, bucket, blocks)`` for the leaf buckets of enough runs to reach the target recall."""
        leaves = []
        completed_runs = 0
        depth = _USUAL_DEPTH
        while completed_runs < (required_runs := self.runs_for(depth)):
            levels = self._split(
                items, range(completed_runs, required_runs), stage_temp
            )
            leaves = leaves + levels
            completed_runs = required_runs
            depth = max(depth, len(levels))
        return union_all(leaves)


def _text_digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def jaccard_classes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    paths: ChosenPaths = ChosenPaths(),
) -> DataFrame:
    """Link texts whose word shingles reach the Jaccard threshold, and return one row per id.

    The columns are the id, ``n_links`` (number of directly linked documents), ``component_id`` (minimum
    id in the connected component) and ``kept`` (whether the row has that id). Every link is verified on
    the full texts, either directly or through a clique's pivot.

    Null texts and texts without words have no links. Rows with the same id count as one, and rows
    with a null id are dropped. Other columns are ignored, and empty input gives empty output.
    """

    def embed_texts(texts: pa.Array) -> pa.Array:
        return embed(texts, paths.words, paths.seed)

    text = as_column(text_column)
    rows = docs.select(
        as_column(id_column).cast("long"), _text_digest(text), F.make_valid_utf8(text)
    )
    rows = rows.toDF("id", "digest", "payload").filter(F.col("id").isNotNull())
    embedded = rows.withColumn(
        "embedding", F.arrow_udf(embed_texts, EMBEDDING_TYPE)("payload")
    ).select(
        "id",
        F.when(F.col("embedding").isNotNull(), F.col("digest")).alias("digest"),
        F.octet_length("payload").alias("size"),
        "embedding.*",
    )

    with workspace(docs.sparkSession, "chosen-paths") as stage_temp:
        embedded = stage_temp(embedded)
        copies = Copies.of(embedded, stage_temp)
        items = stage_temp(with_payloads(copies.representatives(), embedded))

        def get_texts(ids: DataFrame) -> DataFrame:
            return with_payloads(
                items.select("id", "digest", "weight", "size").join(
                    ids, "id", "left_semi"
                ),
                rows,
            )

        sketch_size = F.lit(SKETCH_BYTES).alias("size")
        leaves = stage_temp(paths.leaves(items, stage_temp)).select("*", sketch_size)
        pivot_comparer = jaccard_comparer(
            (1 + paths.threshold) / 2 + ROUNDING_MARGIN, paths.words
        )
        cliques = Cliques.find(
            leaves, get_texts, pivot_comparer, paths.tiling, stage_temp
        )

        sketches = items.select(
            "id", "weight", sketch_size, F.col("sketch").alias("payload")
        )
        candidates = compare_in_buckets(
            cliques.places(leaves), sketches, sketch_comparer(paths.min_agreement)
        )
        # Shuffle a full text only to the buckets where one of its candidate pairs first occurs.
        candidates = stage_temp(
            candidates.select("id", "bucket")
            .join(items.select("id", "size"), "id")
            .distinct()
        )

        assignments = cliques.places(
            filter_shared_buckets(candidates, paths.tiling, stage_temp)
        )
        matches = compare_in_buckets(
            assignments,
            get_texts(candidates),
            jaccard_comparer(paths.threshold, paths.words),
        )
        classes = copies.classes(stage_temp(cliques.add_links(matches)), stage_temp)
        return stage(classes.withColumnRenamed("id", id_column), "jaccard-classes")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    paths: ChosenPaths = ChosenPaths(),
) -> DataFrame:
    """Keep one row, with all its columns, per :func:`jaccard_classes` component. Rows with a null id are retained."""
    classes = jaccard_classes(docs, id_column, text_column, paths)
    text = as_column(text_column)
    return deduplicate_by_class(
        docs, classes, id_column, F.when(text.rlike(r"\S"), _text_digest(text))
    )
