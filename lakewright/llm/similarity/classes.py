"""Collapse exact duplicates before a similarity search, and expand its results to one row per item."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.columns import as_column, fill_null, unique_column_name
from lakewright.llm.similarity.components import connected_components
from lakewright.llm.similarity.joins import salted_join
from lakewright.storage.scratch import Stager


@dataclass(frozen=True)
class Copies:
    """Items as ``(id, digest)``. Equal digests mark exact duplicates, and a null digest never matches."""

    members: DataFrame

    @classmethod
    def of(cls, items: DataFrame, stage: Stager) -> "Copies":
        """Deduplicate ``items`` by id, keeping the minimum digest."""
        return cls(stage(items.groupBy("id").agg(F.min("digest").alias("digest"))))

    def representatives(self) -> DataFrame:
        """Return ``(id, digest, weight)`` with the minimum id and member count of each exact-duplicate group."""
        groups = self.members.filter(F.col("digest").isNotNull()).groupBy("digest")
        return groups.agg(F.min("id").alias("id"), F.count("*").alias("weight"))

    def classes(self, matches: DataFrame, stage: Stager) -> DataFrame:
        """Return ``(id, n_links, component_id, kept)`` for all members, given the ``matches`` among representatives."""
        edges = matches.select(
            F.greatest("id", "parent").alias("id"),
            F.least("id", "parent").alias("parent"),
        )
        components = connected_components(
            edges.filter(F.col("parent") < F.col("id")), stage
        )
        link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
        groups = (
            self.representatives()
            .join(link_counts, "id", "left")
            .join(components, "id", "left")
        )
        groups = groups.select(
            "digest",
            "weight",
            (F.col("weight") - 1 + fill_null("links", 0)).alias("n_links"),
            F.coalesce("parent", "id").alias("component_id"),
        )
        has_digest = F.col("digest").isNotNull()
        linked_groups = stage(groups.filter(F.col("n_links") > 0))
        members = salted_join(
            self.members.filter(has_digest), linked_groups, "digest", "weight", "left"
        )
        members = members.unionByName(
            self.members.filter(~has_digest), allowMissingColumns=True
        )
        component_id = F.coalesce("component_id", "id")
        return members.select(
            "id",
            fill_null("n_links", 0).alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("id")).alias("kept"),
        )


def with_payloads(representatives: DataFrame, payloads: DataFrame) -> DataFrame:
    """Join each representative to its row in ``payloads``, dropping any duplicate matches."""
    return representatives.join(payloads, ["id", "digest"]).dropDuplicates(
        ["id", "digest"]
    )


def deduplicate_by_class(
    df: DataFrame, classes: DataFrame, id_column: str, digest: Column
) -> DataFrame:
    """Return the row with the minimum digest for each id marked ``kept`` in ``classes``, plus rows with a null id."""
    key = as_column(id_column)
    rank = unique_column_name(df, "rank")
    retained = df.filter(key.isNotNull()).join(
        classes.filter("kept").select(key), id_column, "left_semi"
    )
    ranked = retained.withColumn(
        rank,
        F.row_number().over(Window.partitionBy(key).orderBy(digest.asc_nulls_last())),
    )
    return df.filter(key.isNull()).unionByName(
        ranked.filter(F.col(rank) == 1).drop(rank)
    )
